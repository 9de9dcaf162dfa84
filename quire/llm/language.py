"""Language identification with averaged subword embeddings and a linear softmax.

Every word gives hashed byte n-grams; a text is the mean of their embeddings, and a
linear layer with softmax turns the mean into a probability per language. Both
layers are trained by stochastic gradient descent. As all of this is linear up to
the softmax, a trained model reduces to one row of scores per n-gram, and a word's
rows are summed once however often the word occurs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.batches import WordTable, lengths_of, map_batches, subwords, sums_by_part, utf8

UNDETERMINED = "und"
_LETTER = regex.compile(r"\p{L}")


@dataclass(frozen=True)
class LanguageModel:
    """``gram_scores``: a row per n-gram hash and a column per language."""

    languages: list[str]
    gram_scores: np.ndarray
    bias: np.ndarray
    temperature: float
    reject_below: float

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        """Summed scores of each word's n-grams, and their number in the last column."""
        hashes, owner = subwords(words)
        rows = hashes % np.uint64(len(self.gram_scores))
        columns = [np.bincount(owner, self.gram_scores[rows, k], len(words)) for k in range(len(self.languages))]
        return np.stack([*columns, np.bincount(owner, minlength=len(words))], axis=1)

    def probabilities(self, totals: np.ndarray) -> np.ndarray:
        """Calibrated probabilities from the summed word scores of each text."""
        logits = totals[:, :-1] / np.maximum(totals[:, -1:], 1) + self.bias
        return _softmax(logits / self.temperature)


def _softmax(logits: np.ndarray) -> np.ndarray:
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def labelled_sample(docs: DataFrame, label: str, rows: int) -> DataFrame:
    """About ``rows`` rows per value of ``label``, chosen by hash of ``doc_id``; all if there are fewer."""
    shares = docs.groupBy(label).agg(F.least(F.lit(1.0), rows / F.count("*")).alias("share"))
    chance = F.pmod(F.xxhash64("doc_id", F.lit(17)), F.lit(1_000_003)) / 1_000_003
    return docs.join(F.broadcast(shares), label).filter(chance < F.col("share")).drop("share")


def train_language_model(
    docs: DataFrame,
    rows_per_language: int = 400,
    max_bytes: int = 50_000,
    buckets: int = 1 << 17,
    width: int = 16,
    epochs: int = 4,
    rate: float = 0.3,
    precision: float = 0.99,
) -> LanguageModel:
    """Train on ``text`` and ``lang`` of a bounded sample of ``docs``.

    The sample holds about ``rows_per_language`` texts of up to ``max_bytes`` each. A fifth
    of it is kept from the gradient steps: on it the softmax temperature is fitted, and
    the least probability at which accepted predictions reach ``precision``.
    """
    labelled = docs.select("doc_id", "text", "lang").filter(
        "lang is not null and octet_length(text) between 1 and " + str(max_bytes)
    )
    sample = sorted(map(tuple, labelled_sample(labelled, "lang", rows_per_language).collect()))
    languages = sorted({lang for lang, _, _ in sample}) or [UNDETERMINED]
    random = np.random.default_rng(5)
    grams = random.normal(0, 0.1, (buckets, width)).astype(np.float32)
    layer = np.zeros((width, len(languages)), np.float32)
    bias = np.zeros(len(languages), np.float32)
    bags, answers = [], []
    for lang, _, text in sample:
        hashes, _ = subwords(text.encode().split())
        if len(hashes):
            rows, counts = np.unique(hashes % np.uint64(buckets), return_counts=True)
            bags.append((rows.astype(np.int64), (counts / counts.sum()).astype(np.float32)))
            answers.append(languages.index(lang))
    order = random.permutation(len(bags))
    held, used = np.split(order, [len(order) // 5])
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for k in random.permutation(used):
            rows, weights = bags[k]
            mean = weights @ grams[rows]
            error = _softmax((mean @ layer + bias)[None])[0]
            error[answers[k]] -= 1
            slope = layer @ error
            layer -= step * np.outer(mean, error)
            bias -= step * 0.1 * error
            grams[rows] -= step * len(rows) * weights[:, None] * slope / 10
    scores = grams @ layer
    model = LanguageModel(languages, scores, bias, 1.0, 0.0)
    if not len(held):
        return model
    logits = np.stack([bags[k][1] @ scores[bags[k][0]] for k in held]) + bias
    right = np.array([answers[k] for k in held])
    temperature = min(
        np.geomspace(0.05, 20, 60), key=lambda t: -np.log(_softmax(logits / t)[range(len(right)), right] + 1e-12).sum()
    )
    odds = _softmax(logits / temperature)
    best, hit = odds.max(axis=1), odds.argmax(axis=1) == right
    order = np.argsort(-best)
    enough = np.flatnonzero(np.cumsum(hit[order]) >= precision * np.arange(1, len(order) + 1))
    reject = float(best[order[enough[-1]]]) if len(enough) else 1.0
    return LanguageModel(languages, scores, bias, float(temperature), reject)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, the likeliest language ``lang_pred``, its probability ``score``, and ``accepted``.

    ``accepted`` is false where the probability lies below the model's rejection limit.
    A text that is null or has no letter is ``und`` with score 0. Whole texts count;
    repeated rows give repeated results; other columns are not read.
    """

    def start():
        table = WordTable(model.word_scores)
        names = np.array([*model.languages, UNDETERMINED], object)

        def score(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = utf8(batch)
            numbers = [table.numbers(text.split()) for text in texts]
            rows = table.values()[np.concatenate([*numbers, np.zeros(0, np.int64)])]
            odds = model.probabilities(sums_by_part(rows, lengths_of(numbers)))
            table.trim()
            lettered = np.array([bool(_LETTER.search(text.decode())) for text in texts], bool)
            best = np.where(lettered, odds.argmax(axis=1), len(model.languages))
            sure = np.where(lettered, odds.max(axis=1), 0.0)
            return pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "lang_pred": pa.array(names[best], pa.string()),
                    "score": pa.array(sure),
                    "accepted": pa.array(lettered & (sure >= model.reject_below)),
                }
            )

        return score

    schema = "doc_id long, lang_pred string, score double, accepted boolean"
    return map_batches(docs.select("doc_id", "text"), schema, start)
