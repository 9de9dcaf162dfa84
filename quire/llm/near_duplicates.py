"""N-gram Jaccard join: all texts whose sets of word 5-grams are at least 80% alike.

The MinHash signature of every text is cut into bands, here called trees, of equal
length. Texts with the same values in a band meet in one of its nodes. The length is
the longest at which a pair at the wanted similarity meets in some band with the target
recall; it is computed once and is the same for all texts. Texts that meet are then
compared exactly.

Equal texts count as one. A large node is compared in blocks of rows, each pair of
blocks in a task of its own, and only totals per text leave a block, never pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.batches import WordTable, fingerprints, map_batches, utf8
from quire.operators.graph import connected_components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TREES = 16
#: Hash functions of a tree: its longest prefix.
DEPTH = 10
RECALL = 0.99
#: Texts of a node that are compared side by side.
BLOCK_ROWS = 256


def prefix_length(similarity: float, trees: int = TREES, depth: int = DEPTH, recall: float = RECALL) -> int:
    """The longest prefix at which a pair of this similarity meets in some tree with the target recall."""
    while depth > 1 and 1 - (1 - similarity**depth) ** trees < recall:
        depth -= 1
    return depth


def shingles(prints: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of the ``size``-word windows of a text, given its words' hashes; a shorter text is one window."""
    if not len(prints):
        return prints
    size = min(size, len(prints))
    count = len(prints) - size + 1
    mixed = np.zeros(count, np.uint64)
    for at in range(size):
        mixed = (mixed ^ prints[at : at + count]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(31)
    return mixed


def _signature(hashes: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a text's shingles."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), 4096):
        np.minimum(least, (short[at : at + 4096] * factors[:, None]).min(axis=1), out=least)
    return least


def sketch(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id``, ``digest`` of the words, and ``nodes``: the text's node in every tree.

    Texts without words are left out: they are like nothing.
    """
    length = prefix_length(similarity)

    def start():
        factors = np.random.default_rng(11).integers(0, 1 << 31, TREES * length, dtype=np.uint32) * 2 + 1
        table = WordTable(lambda words: fingerprints(words, len(words)))

        def score(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = [text.lower().split() for text in utf8(batch)]
            numbers = [table.numbers(words) for words in texts]
            prints = table.values()
            nodes = [
                [xxhash.xxh3_64_intdigest(prefix.tobytes()) - (1 << 63) for prefix in
                 _signature(shingles(prints[own]), factors).reshape(TREES, length)] if len(own) else None
                for own in numbers
            ]
            table.trim()
            digests = [xxhash.xxh3_128_digest(b" ".join(words)) for words in texts]
            return pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "digest": pa.array(digests, pa.binary()),
                    "nodes": pa.array(nodes, pa.list_(pa.int64())),
                }
            )

        return score

    return map_batches(docs.select("doc_id", "text"), "doc_id long, digest binary, nodes array<long>", start).filter(
        "nodes is not null"
    )


def compare(
    texts: list[bytes], nodes: list[set[int]], node: int, similarity: float, sides: list[bool] | None = None
) -> np.ndarray:
    """Which pairs of texts are alike enough, as a symmetric matrix.

    If there are two ``sides``, only pairs across them count; and a pair counts only in
    the least node that both share, hence once overall.
    """
    words = [text.lower().split() for text in texts]
    sets = [np.unique(shingles(fingerprints(own, len(own)))) for own in words]
    sizes = np.array([len(own) for own in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[place] > 1
    place, owner = (np.cumsum(times > 1) - 1)[place[shared]], owner[shared]
    order = np.argsort(place, kind="stable")
    place, owner = place[order], owner[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    cuts = np.searchsorted(place, np.arange(0, (place[-1] if len(place) else -1) + width + 1, width))
    for number, (start, stop) in enumerate(zip(cuts, cuts[1:], strict=False)):
        present = np.zeros((len(sets), width), np.float32)
        present[owner[start:stop], place[start:stop] - number * width] = 1
        common += present @ present.T
    alike = common >= similarity * (sizes[:, None] + sizes - common) - 1e-3
    if sides:
        alike &= np.not_equal.outer(sides, sides)
    np.fill_diagonal(alike, False)
    for one, two in zip(*np.nonzero(np.triu(alike)), strict=True):
        if min(nodes[one] & nodes[two]) != node:
            alike[one, two] = alike[two, one] = False
    return alike


def _centres(alike: np.ndarray) -> np.ndarray:
    """For each text the first text that it is linked with over any chain."""
    labels = np.arange(len(alike))
    while True:
        least = np.minimum(labels, np.where(alike, labels, len(alike)).min(axis=1))
        least = least[least]
        if (least == labels).all():
            return labels
        labels = least


def _links(blocks: DataFrame, similarity: float) -> DataFrame:
    """Per text and block: how many texts it is linked with, and the first of its chain."""

    def finish(key: tuple, rows: list[tuple]) -> list[tuple]:
        rows.sort()
        ids = [row[0] for row in rows]
        node, low, high = key
        sides = [row[1] for row in rows] if low != high else None
        alike = compare([row[3] for row in rows], [set(row[2]) for row in rows], node, similarity, sides)
        found = zip(ids, _centres(alike), alike.sum(axis=1).tolist(), strict=True)
        return [(doc, ids[centre], links) for doc, centre, links in found if links]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.record_batch([pa.array(column, pa.int64()) for column in columns], ["doc_id", "value", "links"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, rows = None, []
        for batch in batches:
            done = []
            keys = zip(*(batch.column(name).to_pylist() for name in ("node", "low", "high")), strict=True)
            values = zip(*(batch.column(name).to_pylist() for name in ("doc_id", "second", "all_nodes")), utf8(batch))
            for own, row in zip(keys, values, strict=True):
                if own != key:
                    done += finish(key, rows) if len(rows) > 1 else []
                    key, rows = own, []
                rows.append(row)
            yield batch_of(done)
        yield batch_of(finish(key, rows) if len(rows) > 1 else [])

    keys = ["node", "low", "high"]
    return blocks.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "doc_id long, value long, links long")


def join_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id``, ``n_links`` and ``n_copies``.

    ``class_id`` is the least ``doc_id`` that the document reaches over links and copies.
    ``n_links`` counts the other distinct texts whose Jaccard similarity to this one is at
    least ``similarity``; ``n_copies`` the other documents with the same words, letter case
    and white space aside. Null and wordless texts stand alone. ``doc_id`` should be
    unique; a repeated one counts as a copy. Other columns are not read.
    """
    sketches = sketch(docs, similarity).checkpoint()
    texts = sketches.groupBy("digest").agg(F.min(F.struct("doc_id", "nodes")).alias("first"), F.count("*").alias("copies"))
    texts = texts.select("digest", "first.doc_id", "first.nodes", "copies")
    entries = texts.select("doc_id", F.posexplode("nodes").alias("tree", "prefix"))
    # nodes with the same texts in several trees become one
    nodes = (
        entries.groupBy("tree", "prefix")
        .agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("doc_id")).alias("mixed"), F.min("doc_id").alias("least"))
        .filter("size > 1")
        .select("tree", "prefix", "size", F.xxhash64("size", "mixed", "least").alias("node"))
    )
    met = entries.join(nodes, ["tree", "prefix"]).groupBy("doc_id").agg(F.collect_set(F.struct("node", "size")).alias("met"))
    parts = F.ceil(F.col("one.size") / BLOCK_ROWS)
    part = F.pmod(F.xxhash64("doc_id"), parts)
    blocks = (
        docs.select("doc_id", "text")
        .join(met, "doc_id")
        .dropDuplicates(["doc_id"])
        .select("doc_id", "text", F.col("met.node").alias("all_nodes"), F.explode("met").alias("one"))
        .select("*", part.alias("part"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
        .select(
            "doc_id",
            "text",
            "all_nodes",
            F.col("one.node").alias("node"),
            F.least("part", "other").alias("low"),
            F.greatest("part", "other").alias("high"),
            (F.col("part") > F.col("other")).alias("second"),
        )
    )
    links = _links(blocks, similarity).checkpoint()
    linked = links.groupBy("doc_id").agg(F.sum("links").alias("n_links"))
    centres = links.select("doc_id", "value").union(links.select(F.col("value").alias("doc_id"), "value"))
    classes = connected_components(linked, "doc_id", centres).join(linked, "doc_id")
    by_text = texts.join(classes, "doc_id", "left").select(
        "digest",
        F.coalesce("component", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        (F.col("copies") - 1).alias("n_copies"),
    )
    with_words = sketches.select("doc_id", "digest").join(by_text, "digest").drop("digest")
    alone = docs.select("doc_id").join(sketches.select("doc_id"), "doc_id", "left_anti")
    nothing = F.lit(0).cast("long")
    return with_words.unionByName(
        alone.select("doc_id", F.col("doc_id").alias("class_id"), nothing.alias("n_links"), nothing.alias("n_copies"))
    )


def keep_one_of_each(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs``, unchanged, without those that have a near duplicate of lower ``doc_id``."""
    later = join_near_duplicates(docs, similarity).filter("doc_id != class_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)
