"""Prefix trie of conversations that branch off one another.

A branch takes over the first turns of its base conversation and goes on with turns of
its own. Its texts are never put together: a sequence of turns has a fingerprint, a
polynomial in the turns' digests, and the fingerprint of two sequences one after another
follows from theirs. So every prefix of a branch gets its fingerprint from stored
fingerprints of the base's head and of the branch's own turns.

Prefixes with equal fingerprints are a node. Taking the last turn off a fingerprint gives
the parent's, so if all members of each node end in the same turn, the nodes hold equal
sequences from the root on. This is tested on the stored digests; should it ever fail, the
polynomial is evaluated elsewhere.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Fingerprints are numbers modulo this prime.
PRIME = (1 << 127) - 1
#: Conversation ids are written out in blocks of so many possible ids.
BLOCK_IDS = 4096
NODE = ["depth", "print"]


def _pack(number: int) -> bytes:
    return number.to_bytes(16)


def join_prints(head: int, tail: int, tail_turns: int, point: int) -> int:
    """The fingerprint of two sequences of turns, one after the other."""
    return (head * pow(point, tail_turns, PRIME) + tail) % PRIME


def without_last(whole: int, digest: bytes, point: int) -> int:
    """The fingerprint of a sequence without its last turn, of which the digest is given."""
    return (whole - int.from_bytes(digest)) * pow(point, -1, PRIME) % PRIME


def _map_rows(frame: DataFrame, schema: str, change: Callable[..., tuple]) -> DataFrame:
    """Apply a function of a row's values to every row, in Arrow batches."""
    kinds = {"long": pa.int64(), "binary": pa.binary(), "int": pa.int32()}
    names, types = zip(*(column.split() for column in schema.split(", ")), strict=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = map(change, *(column.to_pylist() for column in batch.columns))
            columns = list(zip(*rows, strict=True)) or [()] * len(names)
            yield pa.record_batch([pa.array(c, kinds[t]) for c, t in zip(columns, types, strict=True)], names)

    return frame.mapInArrow(run, schema)


def turn_references(turns: DataFrame, point: int) -> DataFrame:
    """``conv_id``, ``at`` (from 1), ``digest``, ``n_words`` and ``print``, the fingerprint up to this turn.

    Turns are sorted over all partitions, so a conversation may be cut by any number of
    them. Each part is fingerprinted on its own; what lies before it is joined on later.
    """
    role, text = (F.coalesce(column, F.lit("")) for column in ("role", "text"))
    digest = F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(" "), role, text), 256))
    small = turns.filter("conv_id is not null").select(
        "conv_id", "turn", digest.alias("digest"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("n_words")
    )
    order = ["conv_id", "turn", "digest"]

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, at, value = None, 0, 0
        for batch in batches:
            places, prints = [], []
            for conv, last in zip(batch.column("conv_id").to_pylist(), batch.column("digest").to_pylist(), strict=True):
                if conv != current:
                    current, at, value = conv, 0, 0
                at, value = at + 1, join_prints(value, int.from_bytes(last), 1, point)
                places.append(at)
                prints.append(_pack(value))
            columns = {name: batch.column(name) for name in ("part", "conv_id", "digest", "n_words")}
            yield pa.record_batch(columns | {"at": pa.array(places, pa.int64()), "print": pa.array(prints, pa.binary())})

    cut = small.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id())
    parts = cut.mapInArrow(fold, "part int, conv_id long, digest binary, n_words long, at long, print binary").checkpoint()
    before = _prints_before(parts, point)

    def join(conv: int, part: int, at: int, own: bytes, digest: bytes, n_words: int) -> tuple:
        if (conv, part) in before:
            turns_before, head = before[conv, part]
            own = _pack(join_prints(head, int.from_bytes(own), at, point))
            at += turns_before
        return conv, at, digest, n_words, own

    columns = ["conv_id", "part", "at", "print", "digest", "n_words"]
    return _map_rows(parts.select(columns), "conv_id long, at long, digest binary, n_words long, print binary", join)


def _prints_before(parts: DataFrame, point: int) -> dict[tuple[int, int], tuple[int, int]]:
    """Turns and fingerprint that come before each part of a cut conversation: at most one entry per partition."""
    ends = parts.groupBy("conv_id", "part").agg(F.max(F.struct("at", "print")).alias("end"))
    several = ends.groupBy("conv_id").agg(F.min("part").alias("low"), F.max("part").alias("high")).filter("low < high")
    before, current, turns, value = {}, None, 0, 0
    for row in ends.join(several, "conv_id", "left_semi").orderBy("conv_id", "part").collect():
        if row.conv_id != current:
            current, turns, value = row.conv_id, 0, 0
        before[row.conv_id, row.part] = turns, value
        turns, value = turns + row.end.at, join_prints(value, int.from_bytes(row.end.print), row.end.at, point)
    return before


def branch_prefixes(references: DataFrame, branches: DataFrame, point: int) -> tuple[DataFrame, DataFrame]:
    """All prefixes of one turn and more, and the length of each branch.

    Prefixes have ``conv_id``, ``depth``, ``print``, and ``digest`` and ``n_words`` of their last turn.
    """
    inherited = branches.filter("n_inherited > 0").select("conv_id", "base_id", F.explode(F.expr("sequence(1, n_inherited)")).alias("at"))
    heads = (
        references.withColumnRenamed("conv_id", "base_id")
        .join(inherited, ["base_id", "at"])
        .select("conv_id", F.col("at").alias("depth"), "print", "digest", "n_words")
    )
    taken = heads.groupBy("conv_id").agg(F.max(F.struct("depth", "print")).alias("head"))
    own = references.join(branches.select("conv_id", "n_inherited"), "conv_id")
    replaced = own.filter("at = n_inherited").select("conv_id", F.col("print").alias("replaced"))
    seams = branches.join(taken, "conv_id", "left").join(replaced, "conv_id", "left")
    seams = seams.select("conv_id", "n_inherited", "head", "replaced")

    def append(conv, at, digest, n_words, whole, inherited, head, replaced) -> tuple:
        turns, head_print = (head["depth"], int.from_bytes(head["print"])) if head else (0, 0)
        # the head takes the place of the turns that the branch doesn't keep
        change = head_print - int.from_bytes(replaced or b"")
        value = join_prints(change, int.from_bytes(whole), at - inherited, point)
        return conv, turns + at - inherited, _pack(value), digest, n_words

    tails = _map_rows(
        references.join(seams, "conv_id").filter("at > n_inherited"),
        "conv_id long, depth long, print binary, digest binary, n_words long",
        append,
    )
    prefixes = heads.unionByName(tails).checkpoint()
    lengths = prefixes.groupBy("conv_id").agg(F.max(F.struct("depth", "print")).alias("last"))
    root = F.struct(F.lit(0).cast("long").alias("depth"), F.lit(_pack(0)).alias("print"))
    ends = branches.select("conv_id").join(lengths, "conv_id", "left")
    return prefixes, ends.select("conv_id", F.coalesce("last", root).alias("last")).select("conv_id", "last.*")


def _digest_ends(ends: DataFrame) -> DataFrame:
    """Per node, the digest of the ids of all branches that end there.

    Ids are sorted and written out in blocks; a node's blocks then stream through one digest.
    """
    block = F.floor(F.col("conv_id") / BLOCK_IDS).alias("block")
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    blocks = ends.groupBy(*NODE, block).agg(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = digest = None
        for batch in batches:
            done = []
            for depth, print_, ids in zip(*(batch.column(name).to_pylist() for name in (*NODE, "ids")), strict=True):
                if (depth, print_) != node:
                    done += [(*node, digest.hexdigest())] if node else []
                    node, digest = (depth, print_), hashlib.sha256(ids.encode())
                else:
                    digest.update(b"," + ids.encode())
            yield batch_of(done)
        if node:
            yield batch_of([(*node, digest.hexdigest())])

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else ((), (), ())
        kinds = pa.int64(), pa.binary(), pa.string()
        return pa.record_batch([pa.array(c, kind) for c, kind in zip(columns, kinds)], [*NODE, "ends_sha256"])

    ordered = blocks.repartition(*NODE).sortWithinPartitions(*NODE, "block")
    return ordered.mapInArrow(run, "depth long, print binary, ends_sha256 string")


def _over_subtrees(shared: DataFrame) -> DataFrame:
    """``n_leaves`` and ``saved_tokens`` of each node added up over the nodes below it.

    Every round doubles the depth to which a node's sums reach, and how far up they are
    passed on next.
    """
    sums = ["n_leaves", "saved_tokens"]
    parent = F.struct((F.col("depth") - 1).alias("depth"), F.col("above").alias("print"))
    reach = shared.select(*NODE, F.when(F.col("depth") > 0, parent).alias("up"), *sums).checkpoint()
    while not reach.filter("up is not null").isEmpty():
        passed = reach.filter("up is not null").groupBy("up").agg(*(F.sum(name).alias(f"more_{name}") for name in sums))
        passed = passed.select("up.*", *(f"more_{name}" for name in sums))
        further = reach.select(F.struct(*NODE).alias("up"), F.col("up").alias("next"))
        added = [(F.col(name) + F.coalesce(f"more_{name}", F.lit(0))).alias(name) for name in sums]
        reach = reach.join(passed, NODE, "left").select(*NODE, "up", *added)
        reach = reach.join(further, "up", "left").select(*NODE, F.col("next").alias("up"), *sums).checkpoint()
    return reach.drop("up")


def prefix_trie(turns: DataFrame, branches: DataFrame, point: int = 0x9E3779B97F4A7C15F39CC0605CEDC835) -> DataFrame:
    """One row per node: a distinct sequence of first turns of the branches.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; conversations are ordered by
    ``turn``, null first, ties by the digest of role and text. Null role or text counts as
    empty; turns without a conversation are left out. Other columns are not read.
    ``branches`` has a distinct ``conv_id``, a ``base_id`` and ``n_inherited``: how many of
    the base's first turns take the place of as many own ones. A base that is too short or
    absent gives what it has.

    Returns ``conv_id`` (the node's smallest member), ``depth`` in turns, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` below or at the node, ``saved_tokens`` (words
    that need not be read again for members after the first, summed over the subtree) and
    ``ends_sha256``, a digest of the members that end at the node. The root has depth 0; it
    is there unless ``branches`` is empty.
    """
    branches = branches.select("conv_id", "base_id", "n_inherited").checkpoint()
    while True:
        point = point % (PRIME - 1) + 1
        references = turn_references(turns, point).checkpoint()
        prefixes, ends = branch_prefixes(references, branches, point)
        nodes = prefixes.groupBy(*NODE).agg(
            F.min("conv_id").alias("conv_id"),
            F.count("*").alias("n_convs"),
            F.min("digest").alias("digest"),
            F.max("digest").alias("other_digest"),
            F.max("n_words").alias("n_words"),
        )
        nodes = nodes.checkpoint()
        if nodes.filter("digest != other_digest").isEmpty():
            return _describe_nodes(nodes, branches, ends, point)
        point = int.from_bytes(hashlib.sha256(str(point).encode()).digest())


def _describe_nodes(nodes: DataFrame, branches: DataFrame, ends: DataFrame, point: int) -> DataFrame:
    def above(depth, print_, conv, n_convs, digest, n_words) -> tuple:
        return depth, print_, conv, n_convs, n_words, _pack(without_last(int.from_bytes(print_), digest, point))

    schema = "depth long, print binary, conv_id long, n_convs long, n_words long, above binary"
    nodes = _map_rows(nodes.select(*NODE, "conv_id", "n_convs", "digest", "n_words"), schema, above)
    root = branches.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).filter("n_convs > 0")
    root = root.selectExpr("0L depth", "cast(null as binary) print", "conv_id", "n_convs", "0L n_words", "cast(null as binary) above")
    nodes = nodes.unionByName(root.withColumn("print", F.lit(_pack(0)))).checkpoint()

    parts = nodes.filter("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("above").alias("print"))
    children = parts.agg(F.count("*").alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("single"))
    known = nodes.join(children, NODE, "left").na.fill(0, ["n_children", "single"]).checkpoint()
    # below a node with one member there is one leaf and nothing to save
    own_leaves = F.when(F.col("n_children") == 0, 1).otherwise(F.col("single")).cast("long").alias("n_leaves")
    saved = ((F.col("n_convs") - 1) * F.col("n_words")).alias("saved_tokens")
    totals = _over_subtrees(known.filter("n_convs > 1 or depth = 0").select(*NODE, "above", own_leaves, saved))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("print").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    return (
        known.join(totals, NODE, "left")
        .join(parents, ["depth", "above"], "left")
        .join(_digest_ends(ends), NODE, "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            F.coalesce("n_leaves", F.lit(1)).cast("long").alias("n_leaves"),
            F.coalesce("saved_tokens", F.lit(0)).cast("long").alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
