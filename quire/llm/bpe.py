"""Byte-level BPE: texts to token ids by a public rank file, and back to bytes.

A piece of text starts as single bytes. The adjacent pair with the lowest rank is
merged, leftmost first, until no pair has a rank. A segment tree over the byte
positions, with many children to a node, holds the lowest pair below each node. So
the next merge stands at the root and a merge updates three leaves and their
ancestors: a piece of n bytes takes O(n log n) steps, also if a text is one long
run of letters.

Texts are cut at single spaces where the split pattern would cut too, and the ids
of such chunks are kept for the next text that holds them.
"""

from __future__ import annotations

import base64
import functools
import re
import struct

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from quire.llm.batches import map_batches, utf8

#: How the published rank files split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space that holds a space and more: here the pattern looks beyond a chunk.
_MIXED_SPACE = re.compile(r" \s|\s ")
#: Chunks whose ids a worker remembers.
MAX_CHUNKS = 400_000
#: Above rank * length of any piece; marks pairs that never merge.
_NO_RANK = 1 << 45
#: Children of a node of the segment tree.
FAN = 32


def space_chunks(text: str) -> list[str] | None:
    """The text cut before each single space, or None if chunks would depend on their neighbours."""
    if _MIXED_SPACE.search(text):
        return None
    head, *rest = text.split(" ")
    return [head, *[" " + chunk for chunk in rest]]


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece, merging the lowest-ranked pair first, leftmost among equals."""
    return [ranks[token] for token in merged_tokens(piece, ranks)]


def merged_tokens[Text: (bytes, str)](piece: Text, ranks: dict[Text, int]) -> list[Text]:
    """The tokens that are left of a piece, bytes or characters, when no pair has a rank."""
    end = len(piece)
    rank_of = ranks.get
    after = list(range(1, end + 2))  # where the token that starts here ends
    before = list(range(-1, end))
    # leaf: rank * end + position of the pair that starts here; above, the least of each FAN nodes
    leaves = top = [rank_of(piece[start : start + 2], _NO_RANK) * end + start for start in range(end - 1)] or [_NO_RANK]
    levels = [leaves]
    while len(top) > FAN:
        top = [min(top[node : node + FAN]) for node in range(0, len(top), FAN)]
        levels.append(top)

    while (first := min(top)) < _NO_RANK:
        start = first % end
        gone = after[start]
        after[start] = behind = after[gone]
        if behind < end:
            leaves[gone] = _NO_RANK
            before[behind] = start
            leaves[start] = rank_of(piece[start : after[behind]], _NO_RANK) * end + start
        else:
            leaves[start] = _NO_RANK
        ahead = before[start]
        if ahead >= 0:
            leaves[ahead] = rank_of(piece[ahead:behind], _NO_RANK) * end + ahead
        if leaves is not top:
            nodes = {start, min(gone, end - 2), max(ahead, 0)}
            for below, above in zip(levels, levels[1:], strict=False):
                nodes = {node // FAN for node in nodes}
                for node in nodes:
                    above[node] = min(below[node * FAN : node * FAN + FAN])

    tokens, start = [], 0
    while start < end:
        tokens.append(piece[start : after[start]])
        start = after[start]
    return tokens


class Codec:
    """Encodes and decodes texts by the ranks of one vocabulary."""

    def __init__(self, rank_file: bytes, split_pattern: str = SPLIT_PATTERN):
        pairs = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.pieces = regex.compile(split_pattern).findall
        # ids by chunk; once half of what may be kept is new, chunks not met since then go
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _encode_chunk(self, chunk: str) -> bytes:
        ids: list[int] = []
        for piece in map(str.encode, self.pieces(chunk)):
            rank = self.ranks.get(piece)
            ids += merge_pairs(piece, self.ranks) if rank is None else [rank]
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """Ids of the whole text as little-endian unsigned 32-bit integers."""
        chunks = space_chunks(text)
        if chunks is None:
            chunks = self.pieces(text)
        known, older, ids = self.known, self.older, []
        for chunk in chunks:
            found = known.get(chunk)
            if found is None:
                found = older.get(chunk)
                if found is None:
                    found = self._encode_chunk(chunk)
                if len(chunk) < 100:
                    known[chunk] = found
                if len(known) >= MAX_CHUNKS // 2:
                    self.older, self.known = older, known = known, {}
            ids.append(found)
        return b"".join(ids)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I").tolist()))


@functools.lru_cache(maxsize=2)
def _codec(rank_file: bytes) -> Codec:
    """One codec per worker process, so that tasks share the chunks it knows."""
    return Codec(rank_file)


def read_rank_file(spark: SparkSession, path: str) -> bytes:
    """The vocabulary file, from any store that Spark reads (under a few MB)."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


def encode_documents(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """``doc_id`` and ``token_ids`` (binary, little-endian unsigned 32-bit) of every text.

    A null or empty text has no tokens. Repeated rows give repeated results; other
    columns of ``docs`` are not read.
    """

    def start():
        encode = _codec(rank_file).encode

        def score(batch: pa.RecordBatch) -> pa.RecordBatch:
            ids = [encode(text) if text else b"" for text in batch.column("text").to_pylist()]
            return pa.record_batch({"doc_id": batch.column("doc_id"), "token_ids": pa.array(ids, pa.binary())})

        return score

    return map_batches(docs.select("doc_id", "text"), "doc_id long, token_ids binary", start)


def decode_documents(encoded: DataFrame, rank_file: bytes) -> DataFrame:
    """``doc_id``, ``token_ids`` and the bytes they stand for, ``decoded``; null ids give no bytes."""

    def start():
        decode = _codec(rank_file).decode

        def score(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = [decode(ids) for ids in utf8(batch, "token_ids")]
            columns = {name: batch.column(name) for name in ("doc_id", "token_ids")}
            return pa.record_batch(columns | {"decoded": pa.array(texts, pa.binary())})

        return score

    return map_batches(encoded.select("doc_id", "token_ids"), "doc_id long, token_ids binary, decoded binary", start)


def round_trip_digests(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """Encode every text, decode the ids, and return both as digests with the number of tokens."""
    decoded = decode_documents(encode_documents(docs, rank_file), rank_file)
    return decoded.selectExpr(
        "doc_id",
        "cast(octet_length(token_ids) / 4 as long) as n_tokens",
        "sha2(token_ids, 256) as ids_sha256",
        "sha2(decoded, 256) as decoded_sha256",
    )
