"""Document likelihood under a recurrent language model fitted to the corpus.

Word counts come from all training texts. The model's vocabulary is the most frequent
words and one sign for all others; the probability of such another word is that of
the sign, shared out by the words' counts. So every text has a true probability,
whatever words it holds.

Training runs side by side: each task trains a copy on its share of the texts, and the
copies are averaged in groups, level by level, until one is left.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm import gru
from quire.llm.batches import map_batches, utf8

#: The token after the last word; no word is empty.
END = b""
SMOOTHING = 0.1
#: Words counted by a task before it hands them on.
MAX_COUNTED = 1_000_000


def tokens(text: bytes) -> list[bytes]:
    """Words in lower-case ASCII, then the end."""
    return [*text.lower().split(), END]


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` (UTF-8) and its count ``n`` over all texts, ends included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in utf8(batch):
                counts.update(tokens(text))
            if len(counts) > MAX_COUNTED:
                yield _count_batch(counts)
                counts.clear()
        yield _count_batch(counts)

    partial = docs.select("text").mapInArrow(run, "word binary, n long")
    return partial.groupBy("word").agg(F.sum("n").alias("n"))


def _count_batch(counts: Counter[bytes]) -> pa.RecordBatch:
    return pa.record_batch({"word": pa.array(counts.keys(), pa.binary()), "n": pa.array(counts.values(), pa.int64())})


@dataclass(frozen=True)
class Vocabulary:
    """``logs``: base log10 probability of the most frequent words; the first ``modelled`` are the model's."""

    numbers: dict[bytes, int]
    logs: np.ndarray
    modelled: int
    total: int
    distinct: int

    @property
    def floor(self) -> float:
        """log10 of what all counts are divided by."""
        return float(np.log10(self.total + SMOOTHING * (self.distinct + 1)))

    @property
    def other(self) -> float:
        """Probability of all words that the model doesn't know by themselves."""
        return max(1 - float((10 ** self.logs[: self.modelled]).sum()), 1e-9)


def read_vocabulary(counts: DataFrame, common: int, modelled: int) -> Vocabulary:
    """Totals over all words, and by name the most frequent ones: up to ``common`` of them.

    Words are taken by steps of their count, so that none beyond ``common`` reach the driver.
    If the first steps hold too many equally frequent words, only ``modelled`` are taken.
    """
    modelled = min(modelled, common)
    step = F.floor(F.log2("n") * 64)
    steps = counts.groupBy(step.alias("step")).agg(F.count("*").alias("words"), F.sum("n").alias("n"))
    found = sorted(steps.collect(), reverse=True)  # at most 64 for each doubling of the count
    total, distinct = sum(row.n for row in found), sum(row.words for row in found)
    sizes = np.cumsum([row.words for row in found])
    taken = int(np.searchsorted(sizes, common, side="right"))
    if taken and sizes[taken - 1] >= min(modelled, distinct):
        named = counts.filter(step >= found[taken - 1].step)
    else:
        named = counts.orderBy(F.desc("n"), "word").limit(modelled)
    rows = sorted(named.collect(), key=lambda row: (-row.n, bytes(row.word)))
    logs = np.log10(np.array([row.n for row in rows], float) + SMOOTHING)
    logs -= np.log10(total + SMOOTHING * (distinct + 1))
    numbers = {bytes(row.word): number for number, row in enumerate(rows)}
    return Vocabulary(numbers, logs, min(modelled, len(rows)), total, distinct)


def train_model(
    docs: DataFrame, vocabulary: Vocabulary, size: int, width: int, class_size: int, rounds: int, share: float
) -> gru.Parameters:
    """Train on ``share`` of all texts in each round, another share every time."""
    odds = np.full(size, 1e-9)
    odds[: vocabulary.modelled] = 10 ** vocabulary.logs[: vocabulary.modelled]
    odds[-1] = vocabulary.other
    model = gru.new_parameters(np.log(odds / odds.sum()), width, class_size)
    chance = F.pmod(F.xxhash64("doc_id", F.lit(29)), F.lit(1_000_003)) / 1_000_003
    for number in range(rounds):
        part = docs.filter((chance >= number * share) & (chance < (number + 1) * share))
        model = _average(_trained_copies(part, vocabulary, model), model)
    return model


def _number(vocabulary: Vocabulary, other: int, words: list[bytes]) -> np.ndarray:
    """The model's word numbers."""
    find = vocabulary.numbers.get
    numbers = np.array([find(word, other) for word in words], np.int64)
    return np.where(numbers < vocabulary.modelled, numbers, other)


def _trained_copies(docs: DataFrame, vocabulary: Vocabulary, model: gru.Parameters) -> DataFrame:
    """A row per task: its number, how many words it trained on, and its parameters."""
    other = len(model["inputs"]) - 1
    end = vocabulary.numbers.get(END, other)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, trained, member = {name: value.copy() for name, value in model.items()}, 0, 0
        for batch in batches:
            texts = [_number(vocabulary, other, tokens(text)) for text in utf8(batch)]
            if texts:
                words = np.concatenate(texts)
                gru.train(own, words, end)
                trained, member = trained + len(words), batch.column("member")[0].as_py()
        if trained:
            flat = np.concatenate([own[name].ravel() for name in sorted(own)]).tobytes()
            yield pa.record_batch(
                {"member": pa.array([member], pa.int64()), "words": pa.array([trained], pa.int64()), "weights": [flat]}
            )

    rows = docs.select("text", F.spark_partition_id().cast("long").alias("member"))
    return rows.mapInArrow(run, "member long, words long, weights binary")


def _average(copies: DataFrame, model: gru.Parameters, fan: int = 32) -> gru.Parameters:
    """The mean of all copies, each weighted by its words; ``fan`` copies meet in a task."""

    def mean(table: pa.Table) -> pa.Table:
        words = table.column("words").to_pylist()
        total = np.float32(0)
        for count, weights in zip(words, table.column("weights"), strict=True):
            total = total + np.frombuffer(weights.as_py(), np.float32) * np.float32(count / sum(words))
        member = [table.column("member")[0].as_py() // fan]
        return pa.table({"member": pa.array(member, pa.int64()), "words": [sum(words)], "weights": [total.tobytes()]})

    copies = copies.checkpoint()
    last = copies.agg(F.max("member")).first()[0]
    if last is None:
        return model
    while True:
        copies = copies.groupBy(F.floor(F.col("member") / fan)).applyInArrow(mean, copies.schema)
        last //= fan
        if not last:
            break
    flat, parts, at = np.frombuffer(copies.first().weights, np.float32), {}, 0
    for name in sorted(model):
        parts[name] = flat[at : at + model[name].size].reshape(model[name].shape).copy()
        at += model[name].size
    return parts


def score_documents(
    docs: DataFrame,
    training: DataFrame,
    common: int = 200_000,
    size: int = 2_048,
    width: int = 16,
    class_size: int = 64,
    rounds: int = 2,
    share: float = 0.5,
) -> DataFrame:
    """Log10 probability of every whole text of ``docs``, learning from ``training``.

    Returns ``doc_id``, ``n_tokens`` (words and the end), ``n_known`` (tokens that occur in
    training), ``train_tokens``, ``base_score`` (by word counts alone) and ``score`` (by the
    recurrent model). Words are counted over all training texts; the model of ``size``
    words trains on ``share`` of them in each round, by default on every text once. A null
    text is empty: its end is its only token. Repeated rows give repeated results; other columns are not read.
    """
    counts = count_words(training).checkpoint()
    vocabulary = read_vocabulary(counts, common, size - 1)
    model = train_model(training, vocabulary, size, width, class_size, rounds, share)
    found = _score_common(docs, vocabulary, model).checkpoint()
    # words beyond the common ones get their counts by a join, in groups by word
    rare = found.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times"))
    looked_up = (
        rare.join(counts, "word", "left")
        .groupBy("row")
        .agg(
            F.sum(F.col("times") * (F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING) - vocabulary.floor)).alias("rare_log"),
            F.sum(F.when(F.col("n").isNotNull(), F.col("times"))).alias("rare_known"),
        )
    )
    rare_log = F.coalesce("rare_log", F.lit(0.0))
    return found.drop("rare").join(looked_up, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (F.col("base_log") + rare_log).alias("base_score"),
        (F.col("model_log") + rare_log).alias("score"),
    )


def _score_common(docs: DataFrame, vocabulary: Vocabulary, model: gru.Parameters) -> DataFrame:
    """Scores without the rare words' own parts, and the rare words."""
    other = len(model["inputs"]) - 1
    share = np.log10(vocabulary.other)

    def start():
        logs = np.append(vocabulary.logs, 0.0)
        rare = len(vocabulary.logs)

        def score(batch: pa.RecordBatch) -> pa.RecordBatch:
            find, texts, known, base, outside, unknown = vocabulary.numbers.get, [], [], [], [], []
            for text in utf8(batch):
                words = tokens(text)
                numbers = np.array([find(word, rare) for word in words], np.int64)
                beyond = numbers >= vocabulary.modelled
                texts.append(np.where(beyond, other, numbers))
                own = logs[numbers]
                base.append(own.sum())
                outside.append(own[beyond].sum() - share * beyond.sum())
                missing = np.flatnonzero(numbers == rare)
                known.append(len(words) - len(missing))
                unknown.append([words[k] for k in missing.tolist()])
            modelled = gru.score_texts(model, texts) / np.log(10)
            return pa.record_batch(
                {
                    "row": batch.column("row"),
                    "doc_id": batch.column("doc_id"),
                    "n_tokens": pa.array(map(len, texts), pa.int64()),
                    "n_known": pa.array(known, pa.int64()),
                    "base_log": pa.array(base, pa.float64()),
                    "model_log": pa.array(modelled + np.array(outside)),
                    "rare": pa.array(unknown, pa.list_(pa.binary())),
                }
            )

        return score

    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    schema = (
        "row long, doc_id long, n_tokens long, n_known long, base_log double, model_log double, rare array<binary>"
    )
    return map_batches(rows, schema, start)
