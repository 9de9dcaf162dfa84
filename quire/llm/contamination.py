"""Benchmark decontamination: find test items inside training texts and take them out.

A generalised suffix automaton holds every run of words of the test items. Training
words stream through it; after each word its state tells the longest run ending
there that some item holds too. Runs of a full window mark their words as hit.

Test items are taken in blocks of bounded size, an automaton each, so that neither
the driver nor a task ever holds an unbounded set.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.batches import map_batches, utf8

WINDOW = 13
#: A document is contaminated if one word in so many is hit.
COVERAGE = 20
#: Words of test items in one automaton.
BLOCK_WORDS = 1_000_000

_KEPT = frozenset(b"0123456789abcdefghijklmnopqrstuvwxyz") | frozenset(range(0x80, 0x100))
#: Lower-cases A-Z and blanks every other ASCII byte that is no letter or digit.
_FOLD = bytes(low if (low := byte + 32 * (65 <= byte <= 90)) in _KEPT else 32 for byte in range(256))


def normal_words(text: bytes) -> list[bytes]:
    """Lower-case runs of ASCII letters, digits and any characters beyond ASCII."""
    return text.translate(_FOLD).split()


class ItemAutomaton:
    """Suffix automaton over the words of several items, and which items hold each window."""

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        items = [(name, words) for name, words in items if words]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        #: By state: (length, item) of each window that ends in the state's runs.
        self.windows: dict[int, set[tuple[int, str]]] = {}
        for name, words in items:
            size = min(window, len(words))
            for _, state, _ in self.runs(words, size):
                self.windows.setdefault(self._suffix(state, size), set()).add((size, name))
        self.least = min((min(window, len(words)) for _, words in items), default=window)
        self._found: dict[int, list[tuple[int, str]]] = {}

    def _extend(self, last: int, word: bytes) -> int:
        """The state of the run that ends in ``word``, where ``last`` is the run's before it."""
        target = self.next[last].get(word)
        if target is not None and self.length[target] == self.length[last] + 1:
            return target
        if target is not None:
            return self._split(last, word, target)
        state = self._add({}, self.length[last] + 1, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            target = self.next[last][word]
            exact = self.length[target] == self.length[last] + 1
            self.link[state] = target if exact else self._split(last, word, target)
        return state

    def _add(self, following: dict[bytes, int], length: int, link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, last: int, word: bytes, target: int) -> int:
        """Part the shorter runs of ``target`` from its longer ones."""
        short = self._add(dict(self.next[target]), self.length[last] + 1, self.link[target])
        self.link[target] = short
        while last >= 0 and self.next[last].get(word) == target:
            self.next[last][word] = short
            last = self.link[last]
        return short

    def _suffix(self, state: int, length: int) -> int:
        """The state of the last ``length`` words of a longer run."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def runs(self, words: list[bytes], least: int) -> Iterator[tuple[int, int, int]]:
        """Where each run of ``least`` words or more that an item holds ends: end, state, length.

        The run is the longest one that ends there.
        """
        following, link, lengths = self.next, self.link, self.length
        state = length = 0
        for end, word in enumerate(words, 1):
            target = following[state].get(word)
            if target is None:
                while state and target is None:
                    state = link[state]
                    target = following[state].get(word)
                length = lengths[state]
                if target is None:
                    continue
            state = target
            length += 1
            if length >= least:
                yield end, state, length

    def windows_of(self, state: int) -> list[tuple[int, str]]:
        """Windows that end a run of this state, shorter ones included."""
        found = self._found.get(state)
        if found is None:
            found = [*self.windows.get(state, ())]
            if self.link[state] > 0:
                found += self.windows_of(self.link[state])
            self._found[state] = found
        return found

    def spans(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word ranges of the text that lie inside windows, and the items of those windows."""
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        for end, state, length in self.runs(words, self.least):
            for size, item in self.windows_of(state):
                if size <= length:
                    items.add(item)
                    start = end - size
                    while spans and spans[-1][1] >= start:
                        start = min(start, spans.pop()[0])
                    spans.append((start, end))
        return spans, items


def _automata(items: DataFrame, window: int, block_words: int) -> Iterator[ItemAutomaton]:
    """An automaton for each block of items; the driver holds one block at a time."""
    total = items.select(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // (2 * block_words) + 1  # a word and its space take two bytes at least
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    for number in range(blocks):
        rows = items.filter(block == number).select(F.col("item_id").cast("string"), "text").toLocalIterator()
        yield ItemAutomaton(((name, normal_words(text.encode())) for name, text in rows), window)


def find_contamination(
    docs: DataFrame, items: DataFrame, window: int = WINDOW, coverage: int = COVERAGE, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Per document: ``n_words``, ``n_hit``, ``n_items``, ``items_sha256``, ``contaminated`` and ``spans``.

    A window is ``window`` successive words of an item, or a shorter item whole. ``spans``
    lists the hit ranges of words as [start, end). ``items_sha256`` digests the ids of the
    items found, sorted as strings and joined by commas. A text is contaminated if
    at least one word in ``coverage`` is hit. Null texts have no words and are clean;
    items without id or words are left out. ``doc_id`` must be unique if there is
    more than one block of items; other columns are not read.
    """
    parts = [
        _scan(docs, automaton)
        for automaton in _automata(items.select("item_id", "text").dropna(), window, block_words)
    ]
    found = parts[0] if len(parts) == 1 else _merge(parts)

    def start():
        def score(batch: pa.RecordBatch) -> pa.RecordBatch:
            spans, items = batch.column("spans").to_pylist(), batch.column("items").to_pylist()
            hit = np.array([sum(end - start for start, end in one) for one in spans], np.int64)
            words = batch.column("n_words").to_numpy()
            digests = [hashlib.sha256(",".join(sorted(one)).encode()).hexdigest() for one in items]
            return pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "n_words": batch.column("n_words"),
                    "n_hit": pa.array(hit),
                    "n_items": pa.array([len(one) for one in items], pa.int64()),
                    "items_sha256": pa.array(digests, pa.string()),
                    "contaminated": pa.array((hit > 0) & (coverage * hit >= words)),
                    "spans": batch.column("spans"),
                }
            )

        return score

    schema = (
        "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean, "
        "spans array<array<long>>"
    )
    return map_batches(found, schema, start)


def _scan(docs: DataFrame, automaton: ItemAutomaton) -> DataFrame:
    """Spans and items of one automaton in every document."""

    def start():
        def score(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = [normal_words(text) for text in utf8(batch)]
            found = [automaton.spans(words) for words in texts]
            return pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "n_words": pa.array(map(len, texts), pa.int64()),
                    "spans": pa.array([spans for spans, _ in found], pa.list_(pa.list_(pa.int64()))),
                    "items": pa.array([sorted(items) for _, items in found], pa.list_(pa.string())),
                }
            )

        return score

    schema = "doc_id long, n_words long, spans array<array<long>>, items array<string>"
    return map_batches(docs.select("doc_id", "text"), schema, start)


def _merge(parts: list[DataFrame]) -> DataFrame:
    """Join what each block found in a document; overlapping spans become one."""
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    joined = rows.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
    )
    none = F.array().cast("array<array<long>>")
    merged = F.aggregate(
        "spans",
        none,
        lambda done, span: F.when(
            (F.size(done) > 0) & (F.element_at(F.element_at(done, -1), 2) >= span[0]),
            F.concat(
                F.slice(done, 1, F.size(done) - 1),
                F.array(F.array(F.element_at(done, -1)[0], F.greatest(F.element_at(done, -1)[1], span[1]))),
            ),
        ).otherwise(F.concat(done, F.array(span))),
    )
    return joined.withColumn("spans", F.when(F.size("spans") > 0, merged).otherwise(none))


def without_spans(text: bytes, spans: list[list[int]]) -> bytes:
    """The text without the words in these ranges and what stands between them; all else stays."""
    words = [word.span() for word in re.finditer(rb"[^ ]+", text.translate(_FOLD))]
    for start, end in sorted(spans, reverse=True):
        text = text[: words[start][0]] + text[words[end - 1][1] :]
    return text


def cut_spans(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` without the ``spans`` that ``found`` lists by ``doc_id``, and ``n_cut``, the characters taken out.

    ``doc_id`` must be unique. All other columns stay as they are; a clashing ``n_cut`` is replaced.
    """

    def start():
        def score(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows = zip(utf8(batch), batch.column("spans").to_pylist(), strict=True)
            texts = pa.array([without_spans(text, spans) for text, spans in rows], pa.binary())
            return pa.record_batch({"doc_id": batch.column("doc_id"), "_cut_text": texts.cast(pa.string())})

        return score

    hit = found.filter(F.size("spans") > 0).select("doc_id", "spans")
    cut = map_batches(docs.select("doc_id", "text").join(hit, "doc_id"), "doc_id long, _cut_text string", start)
    length = F.length("text") - F.length(F.coalesce("_cut_text", "text"))
    joined = docs.join(cut, "doc_id", "left").withColumns(
        {"text": F.coalesce("_cut_text", "text"), "n_cut": F.coalesce(length, F.lit(0)).cast("long")}
    )
    return joined.select([column for column in docs.columns if column != "n_cut"] + ["n_cut"])


def remove_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, what they hold of the items cut out.

    Adds ``n_cut`` as ``cut_spans`` does. ``doc_id`` must be unique. Words that only meet
    by a cut are not searched again.
    """
    found = find_contamination(docs, items).filter("n_hit > 0").select("doc_id", "contaminated", "spans").checkpoint()
    clean = docs.join(found.filter("contaminated").select("doc_id"), "doc_id", "left_anti")
    return cut_spans(clean, found.filter("not contaminated"))
