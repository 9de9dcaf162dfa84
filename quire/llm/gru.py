"""A gated recurrent language model in numpy with a class-factored softmax.

Words are numbered by falling frequency. Blocks of successive numbers form classes:
the model first predicts the class of the next word, then the word within it, so a
prediction costs about the square root of the vocabulary.
"""

from __future__ import annotations

import numpy as np

Parameters = dict[str, np.ndarray]


def new_parameters(log_odds: np.ndarray, width: int, class_size: int, seed: int = 3) -> Parameters:
    """A model that starts out predicting each word by its frequency alone.

    ``log_odds`` holds the natural logarithm of each word's probability; its length must
    be a multiple of ``class_size``.
    """
    random = np.random.default_rng(seed)
    words = len(log_odds)
    in_class = log_odds.reshape(-1, class_size)
    classes = np.log(np.exp(in_class).sum(axis=1))
    shapes = {
        "inputs": (words, 3 * width),
        "states": (width, 3 * width),
        "class_weights": (width, len(classes)),
        "word_weights": (len(classes), width, class_size),
    }
    drawn = {name: random.normal(0, 0.1, shape) for name, shape in shapes.items()}
    values = drawn | {"class_bias": classes, "word_bias": in_class - classes[:, None]}
    return {name: value.astype(np.float32) for name, value in values.items()}


def _sigmoid(values: np.ndarray) -> np.ndarray:
    result = np.negative(values)
    np.exp(result, out=result)
    result += 1
    return np.divide(1, result, out=result)


def _step(p: Parameters, words: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
    """The state after reading a word each, and what going backward needs."""
    width = state.shape[1]
    read, kept = p["inputs"][words], state @ p["states"]
    gates = _sigmoid(read[:, : 2 * width] + kept[:, : 2 * width])
    hold, reset = gates[:, :width], gates[:, width:]
    new = np.tanh(read[:, 2 * width :] + reset * kept[:, 2 * width :])
    return new + hold * (state - new), hold, reset, new, kept[:, 2 * width :]


def _odds(weights: np.ndarray, bias: np.ndarray, states: np.ndarray) -> np.ndarray:
    """Logarithms of the odds of each word, a column per state; the greatest is 0."""
    odds = weights.T @ states.T
    odds += bias[:, None]
    odds -= odds.max(axis=0)
    return odds


def _softmax(weights: np.ndarray, bias: np.ndarray, states: np.ndarray) -> np.ndarray:
    """The probability of each word, a column per state."""
    odds = _odds(weights, bias, states)
    np.exp(odds, out=odds)
    odds /= odds.sum(axis=0)
    return odds


def _log_chances(weights: np.ndarray, bias: np.ndarray, states: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Natural log-probability of each target after its state."""
    odds = _odds(weights, bias, states)
    chosen = odds[targets, np.arange(len(states))]
    np.exp(odds, out=odds)
    return chosen - np.log(odds.sum(axis=0))


def _by_class(classes: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """An order that brings words of one class together, and each class that occurs with its place there."""
    order = np.argsort(classes, kind="stable")
    found, starts = np.unique(classes[order], return_index=True)
    ends = [*starts[1:].tolist(), len(classes)]
    return order, [(number, slice(*place)) for number, *place in zip(found.tolist(), starts.tolist(), ends, strict=True)]


def _word_scores(p: Parameters, states: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Natural log-probability of each word, given the state before it."""
    classes, within = np.divmod(words, p["word_bias"].shape[1])
    scores = _log_chances(p["class_weights"], p["class_bias"], states, classes)
    order, places = _by_class(classes)
    states, within, inner = states[order], within[order], np.empty_like(scores)
    for number, at in places:
        inner[at] = _log_chances(p["word_weights"][number], p["word_bias"][number], states[at], within[at])
    scores[order] += inner
    return scores


def score_texts(p: Parameters, texts: list[np.ndarray], window_words: int = 1 << 14) -> np.ndarray:
    """Natural log-probability of every whole text, given as word numbers.

    Texts advance side by side in windows; each one's state is carried from window to
    window to its end.
    """
    totals = np.zeros(len(texts))
    order = sorted(range(len(texts)), key=lambda k: -len(texts[k]))
    lengths = np.array([len(texts[k]) for k in order])
    words = np.concatenate([*(texts[k] for k in order), np.zeros(0, np.int64)])
    starts = np.cumsum(lengths) - lengths
    state = np.zeros((len(texts), p["states"].shape[0]), np.float32)
    at, longest, everyone = 0, int(lengths.max(initial=0)), np.arange(len(texts))
    running = np.searchsorted(-lengths, -np.arange(longest), side="left").tolist()  # texts that reach each place
    while at < longest:
        before, targets, owners = [], [], []
        for at in range(at, min(longest, at + max(1, window_words // running[at]))):
            active = running[at]
            now = words[starts[:active] + at]
            before.append(state[:active])
            targets.append(now)
            owners.append(everyone[:active])
            state = _step(p, now, state[:active])[0]
        scores = _word_scores(p, np.concatenate(before), np.concatenate(targets))
        totals[: len(owners[0])] += np.bincount(np.concatenate(owners), scores, len(owners[0]))
        at += 1
    result = np.zeros(len(texts))
    result[order] = totals
    return result


def train(p: Parameters, words: np.ndarray, end: int, streams: int = 256, window: int = 16, rate: float = 0.15) -> None:
    """One pass of stochastic gradient descent over running text, in place.

    The text is cut into parallel streams. Gradients go back through one window at a
    time; the state runs on, and starts anew after each ``end``.
    """
    streams = max(1, min(streams, len(words) // window))
    steps = len(words) // streams
    grid = words[: streams * steps].reshape(streams, steps).T
    state = np.zeros((streams, p["states"].shape[0]), np.float32)
    spent = {name: np.full_like(value, 1e-3) for name, value in p.items()}
    for at in range(0, steps, window):
        slopes, state = _gradients(p, grid[at : at + window], state, end)
        for name, (rows, slope) in slopes.items():
            slope = slope / np.float32(streams)
            spent[name][rows] += slope**2
            p[name][rows] -= rate * slope / np.sqrt(spent[name][rows])


def _gradients(p: Parameters, grid: np.ndarray, state: np.ndarray, end: int) -> tuple[dict, np.ndarray]:
    """Slopes of the loss over one window, by parameter and its touched rows; the last state."""
    width = state.shape[1]
    states, tape = [], []
    for words in grid:
        states.append(state)
        after, *saved = _step(p, words, state)
        running = (words != end)[:, None]
        tape.append((words, state, running, *saved))
        state = after * running
    flat, targets = np.concatenate(states), grid.reshape(-1)
    classes, within = np.divmod(targets, p["word_bias"].shape[1])
    error = _softmax(p["class_weights"], p["class_bias"], flat)
    error[classes, np.arange(len(targets))] -= 1
    word_weights, word_bias = np.zeros_like(p["word_weights"]), np.zeros_like(p["word_bias"])
    order, places = _by_class(classes)
    ordered, within, inner_back = flat[order], within[order], np.empty_like(flat)
    for number, at in places:
        inner = _softmax(p["word_weights"][number], p["word_bias"][number], ordered[at])
        inner[within[at], np.arange(inner.shape[1])] -= 1
        word_weights[number], word_bias[number] = (inner @ ordered[at]).T, inner.sum(axis=1)
        inner_back[at] = inner.T @ p["word_weights"][number].T
    back = error.T @ p["class_weights"].T
    back[order] += inner_back
    back = back.reshape(len(grid), -1, width)
    everything = slice(None)
    recurrent = np.zeros_like(p["states"])
    carried, read = np.zeros_like(state), []
    for at in range(len(grid) - 1, -1, -1):
        words, before, running, hold, reset, new, kept = tape[at]
        carried = carried * running
        to_new = carried * (1 - hold) * (1 - new**2)
        to_hold = carried * (before - new) * hold * (1 - hold)
        to_reset = to_new * kept * reset * (1 - reset)
        read.append(np.concatenate([to_hold, to_reset, to_new], axis=1))
        through = np.concatenate([to_hold, to_reset, to_new * reset], axis=1)
        recurrent += before.T @ through
        carried = carried * hold + through @ p["states"].T + back[at]
    read_words = grid[::-1].reshape(-1)
    order = np.argsort(read_words, kind="stable")
    rows, starts = np.unique(read_words[order], return_index=True)
    inputs = np.add.reduceat(np.concatenate(read)[order], starts, axis=0)
    return {
        "inputs": (rows, inputs),
        "states": (everything, recurrent),
        "class_weights": (everything, (error @ flat).T),
        "class_bias": (everything, error.sum(axis=1)),
        "word_weights": (everything, word_weights),
        "word_bias": (everything, word_bias),
    }, state
