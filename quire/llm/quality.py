"""Quality rules: base counts of each text, and classifiers for poor and for toxic text.

The classifiers are logistic regressions on hashed features of words: each word, its
byte n-grams, and each pair of neighbouring words. They are trained on labelled
documents, calibrated on labelled documents kept from training, and applied to
whole texts in Arrow batches against fixed thresholds.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.batches import WordTable, fingerprints, lengths_of, map_batches, subwords, sums_by_part, utf8
from quire.llm.language import labelled_sample

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Least probability of good text, and the probability of toxic text that rejects it.
MIN_GOOD = 0.5
MAX_TOXIC = 0.5
SYMBOLS = b"#*$%&|<>"
#: Bytes that start no code point in a word: white space and UTF-8 continuation bytes.
_NOT_CHARS = b" \t\n\x0b\f\r" + bytes(range(0x80, 0xC0))

BASE_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


@dataclass(frozen=True)
class QualityModel:
    """Weights by feature hash, one column for good and one for toxic text, with calibration."""

    weights: np.ndarray
    slope: np.ndarray
    offset: np.ndarray

    def word_rows(self, words: list[bytes]) -> np.ndarray:
        """Summed weights of each word's own features."""
        return _word_sums(words, self.weights)

    def probabilities(self, totals: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        margins = totals / np.maximum(lengths, 1)[:, None]
        return 1 / (1 + np.exp(-np.clip(margins * self.slope + self.offset, -30, 30)))


def _word_features(words: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Feature hashes of words and n-grams, with the index of their word."""
    hashes, owner = subwords(words)
    whole = fingerprints(words, len(words))
    return np.concatenate([whole, hashes]) % np.uint64(size), np.concatenate([np.arange(len(words)), owner])


def _word_sums(words: list[bytes], weights: np.ndarray) -> np.ndarray:
    rows, owner = _word_features(words, len(weights))
    return np.stack([np.bincount(owner, weights[rows, k], len(words)) for k in range(weights.shape[1])], axis=1)


def _pair_features(prints: np.ndarray, size: int) -> np.ndarray:
    """Feature hashes of neighbouring words, given the words' fingerprints."""
    mixed = prints[:-1] * np.uint64(0x9E3779B97F4A7C15) ^ prints[1:]
    return (mixed >> np.uint64(17)) % np.uint64(size)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_label: int = 700,
    max_bytes: int = 50_000,
    features: int = 1 << 18,
    epochs: int = 5,
    rate: float = 0.5,
) -> QualityModel:
    """Train on a bounded sample of labelled texts of up to ``max_bytes`` each.

    The sample holds about ``rows_per_label`` texts of each pair of labels, so that rare
    toxic texts weigh as much as clean ones. Labels with a null are left out. A fifth of
    the sample is kept for calibration.
    """
    known = labels.select("doc_id", "quality", "toxic", F.struct("quality", "toxic").alias("kind")).dropna()
    chosen = labelled_sample(known, "kind", rows_per_label).select("doc_id", "quality", "toxic")
    texts = docs.select("doc_id", "text").filter(f"octet_length(text) between 1 and {max_bytes}")
    sample = texts.join(F.broadcast(chosen), "doc_id").collect()
    random = np.random.default_rng(7)
    bags, answers = [], []
    for _, text, good, toxic in sorted(map(tuple, sample)):
        words = text.encode().split()
        if words:
            own, _ = _word_features(words, features)
            pairs = _pair_features(fingerprints(words, len(words)), features)
            rows, counts = np.unique(np.concatenate([own, pairs]), return_counts=True)
            bags.append((rows.astype(np.int64), counts / len(words)))
            answers.append((good, toxic))
    truth = np.array(answers, float).reshape(-1, 2)
    held, used = np.split(random.permutation(len(bags)), [len(bags) // 5])
    weights, spent = np.zeros((features, 2)), np.full((features, 2), 1e-4)
    for _ in range(epochs):
        for k in random.permutation(used):
            rows, counts = bags[k]
            error = 1 / (1 + np.exp(-np.clip(counts @ weights[rows], -30, 30))) - truth[k]
            slope = counts[:, None] * error
            spent[rows] += slope**2
            weights[rows] -= rate * slope / np.sqrt(spent[rows])
    margins = np.array([bags[k][1] @ weights[bags[k][0]] for k in held]).reshape(-1, 2)
    fits = [_calibrate(margins[:, k], truth[held, k]) for k in range(2)]
    return QualityModel(weights, *np.array(fits).T)


def _calibrate(margins: np.ndarray, truth: np.ndarray) -> tuple[float, float]:
    """Slope and offset that make the margins' sigmoid a probability (Platt's method)."""
    slope, offset = 1.0, 0.0
    if not 0 < truth.sum() < len(truth):
        return slope, offset
    target = np.where(truth > 0, (truth.sum() + 1) / (truth.sum() + 2), 1 / (len(truth) - truth.sum() + 2))
    inputs = np.stack([margins, np.ones_like(margins)], axis=1)
    fit = np.array([slope, offset])
    for _ in range(50):
        odds = 1 / (1 + np.exp(-np.clip(inputs @ fit, -30, 30)))
        bend = (inputs * (odds * (1 - odds))[:, None]).T @ inputs + 1e-3 * np.eye(2)
        fit -= np.clip(np.linalg.solve(bend, inputs.T @ (odds - target)), -1, 1)
    return float(max(fit[0], 1e-3)), float(fit[1])


def repeated_words(numbers: np.ndarray) -> int:
    """Words inside 3-word windows that the text holds twice or more, the first one included."""
    if len(numbers) < 4:
        return 0
    span = int(numbers.max()) + 1
    if span >= 1 << 21:  # keep the key of three words within 63 bits
        numbers = np.unique(numbers, return_inverse=True)[1]
        span = int(numbers.max()) + 1
    keys = numbers[:-2] * span + numbers[1:-1]
    if span >= 1 << 21:
        keys = np.unique(keys, return_inverse=True)[1]
    keys = keys * span + numbers[2:]
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    if not same.any():
        return 0
    found = np.zeros(len(numbers), bool)
    for at in (order[1:][same], order[:-1][same]):
        for shift in range(3):
            found[at + shift] = True
    return int(found.sum())


def base_counts(text: bytes, numbers: np.ndarray) -> tuple[int, int, int, int, int]:
    """Values of ``BASE_SCHEMA`` for one text whose words have these numbers."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return (
        len(numbers),
        len(text.translate(None, _NOT_CHARS)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(numbers),
    )


def _scorer(model: QualityModel, min_good: float, max_toxic: float) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    """A function from batches of documents to their scores."""
    size = len(model.weights)

    def describe(words: list[bytes]) -> np.ndarray:
        return np.column_stack([fingerprints(words, len(words)).view(np.float64), model.word_rows(words)])

    table = WordTable(describe)

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = utf8(batch)
        numbers = [table.numbers(text.split()) for text in texts]
        lengths = lengths_of(numbers)
        rows = table.values()[np.concatenate([*numbers, np.zeros(0, np.int64)])]
        totals = sums_by_part(rows[:, 1:], lengths)
        prints = np.ascontiguousarray(rows[:, 0]).view(np.uint64)
        if len(prints) > 1:
            pairs = model.weights[_pair_features(prints, size)]
            ends = np.cumsum(lengths)[:-1] - 1
            pairs[ends[(ends >= 0) & (ends < len(pairs))]] = 0  # no pair reaches into the next text
            totals += sums_by_part(np.concatenate([pairs, np.zeros((1, 2))]), lengths)
        odds = model.probabilities(totals, lengths)
        base = np.array([base_counts(*one) for one in zip(texts, numbers, strict=True)], np.int64).reshape(-1, 5)
        table.trim()
        failed = (base[:, 0] < MIN_WORDS) | (100 * base[:, 4] > MAX_REPEATED_PERCENT * base[:, 0])
        names = [column.split()[0] for column in BASE_SCHEMA.split(", ")]
        return pa.record_batch(
            {"doc_id": batch.column("doc_id")}
            | {name: pa.array(base[:, k]) for k, name in enumerate(names)}
            | {
                "base_failed": pa.array(failed),
                "kept": pa.array(~failed & (odds[:, 0] >= min_good) & (odds[:, 1] < max_toxic)),
                "good": pa.array(odds[:, 0]),
                "toxic": pa.array(odds[:, 1]),
            }
        )

    return score


def score_quality(
    docs: DataFrame, model: QualityModel, min_good: float = MIN_GOOD, max_toxic: float = MAX_TOXIC
) -> DataFrame:
    """Base counts, probabilities ``good`` and ``toxic``, and the verdict ``kept`` per document.

    ``base_failed``: under 50 words, or over half of them in repeated 3-word windows.
    ``kept``: not failed, ``good`` reaches ``min_good`` and ``toxic`` stays under
    ``max_toxic``. A null or empty text has no words and fails. Repeated rows give
    repeated results; other columns are not read.
    """
    schema = f"doc_id long, {BASE_SCHEMA}, base_failed boolean, kept boolean, good double, toxic double"
    return map_batches(docs.select("doc_id", "text"), schema, lambda: _scorer(model, min_good, max_toxic))


def keep_good(
    docs: DataFrame, model: QualityModel, min_good: float = MIN_GOOD, max_toxic: float = MAX_TOXIC
) -> DataFrame:
    """The rows of ``docs`` that ``score_quality`` keeps, unchanged and with all their columns."""

    def start():
        score = _scorer(model, min_good, max_toxic)
        return lambda batch: batch.filter(score(batch).column("kept"))

    return map_batches(docs, docs.schema, start)
