"""Helpers for operators that score documents in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Words kept between batches before a table of words starts anew; bounds a worker's memory.
MAX_WORDS = 300_000
#: Arrow batches end near this size, whatever they hold; a single longer row stays whole.
MAX_BATCH_BYTES = 4 << 20


def map_batches(
    frame: DataFrame, schema: str | StructType, start: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]]
) -> DataFrame:
    """Apply to every Arrow batch, in parts of bounded size, the function that ``start`` makes once per task.

    The session's limit on the bytes of an Arrow batch is set for it, so that neither side
    ever holds many long texts at once.
    """
    frame.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", MAX_BATCH_BYTES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = start()
        for batch in batches:
            yield from map(score, parts(batch))

    return frame.mapInArrow(run, schema)


def parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch's rows in order, halved until each part is small or a single row."""
    if batch.num_rows < 2 or batch.nbytes <= MAX_BATCH_BYTES:
        yield batch
    else:
        half = batch.num_rows // 2
        yield from parts(batch.slice(0, half))
        yield from parts(batch.slice(half))


def utf8(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """A text column as UTF-8; null counts as empty."""
    return [text or b"" for text in batch.column(column).cast(pa.binary()).to_pylist()]


def fingerprints(words: Iterable[bytes], count: int) -> np.ndarray:
    """A 64-bit hash per word, the same in every process."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, count)


class WordTable(dict):
    """Numbers words as they appear and keeps one row of values per word.

    ``describe`` turns a list of new words into an array with a row each, so that
    costly features are computed once per word and for many words at a time.
    """

    def __init__(self, describe: Callable[[list[bytes]], np.ndarray], max_words: int = MAX_WORDS):
        super().__init__()
        self.describe, self.max_words = describe, max_words
        self.new: list[bytes] = []
        self.rows = describe([])

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number

    def numbers(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))

    def values(self) -> np.ndarray:
        """Rows of all words numbered so far."""
        if self.new:
            self.rows = np.concatenate([self.rows, self.describe(self.new)])
            self.new = []
        return self.rows

    def trim(self) -> None:
        """Forget all words if there are too many; call it between batches."""
        if len(self) > self.max_words:
            self.clear()
            self.new = []
            self.rows = self.describe([])


def subwords(words: list[bytes], sizes: range = range(3, 6)) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each word's byte n-grams, its ends marked, with the index of the word."""
    if not words:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    data = np.frombuffer(b"".join([b"<%b>" % word for word in words]), np.uint8).astype(np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    owner = np.repeat(np.arange(len(words)), lengths)
    base, spread = np.uint64(0x100000001B3), np.uint64(0x9E3779B97F4A7C15)
    rolling, hashes, owners = np.zeros(len(data), np.uint64), [], []
    for size in range(1, sizes.stop):
        starts = len(data) - size + 1
        if starts <= 0:
            break
        rolling = rolling[:starts] * base + data[size - 1 :] + np.uint64(1)
        if size in sizes:
            inside = owner[:starts] == owner[size - 1 :]
            hashes.append((rolling[inside] * spread) >> np.uint64(20))
            owners.append(owner[:starts][inside])
    return np.concatenate(hashes), np.concatenate(owners)


def lengths_of(parts: list[np.ndarray]) -> np.ndarray:
    return np.fromiter(map(len, parts), np.int64, len(parts))


def sums_by_part(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum of each part's rows, where the parts lie one after another; an empty part gives 0."""
    totals = np.zeros((len(lengths), *values.shape[1:]))
    filled = lengths > 0
    if filled.any():
        starts = np.cumsum(lengths) - lengths
        totals[filled] = np.add.reduceat(values, starts[filled], axis=0, dtype=np.float64)
    return totals

