"""SentencePiece BPE models: texts to piece ids with the bytes that each stands for, and back.

A text is normalised first: at every place, the longest entry of the model's character map
that fits is replaced, spaces become visible marks and one is set in front. For each byte
of the result it is recorded where in the text it came from. So a piece, whose place in the
normalised text is known, is projected to a span of the original bytes.

Merges never reach across the start of a word unless the vocabulary holds such pieces, so
texts are cut there and the ids of parts are kept for the next text that holds them.
"""

from __future__ import annotations

import codecs
import functools
import itertools
import re
import struct
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quire.llm.batches import map_batches, utf8
from quire.llm.bpe import MAX_CHUNKS, merged_tokens

#: Stands for a space in pieces.
SPACE = "▁"
#: Kinds of pieces in a model file.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
#: What an unknown piece is decoded to.
UNKNOWN_TEXT = " ⁇ ".encode()
#: Characters up to which a plain search for the next merge is faster than a tree.
SHORT = 32


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Numbers and values of a protocol buffer message's fields."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            at += 1
            value |= (message[at - 1] & 127) << shift
            shift += 7
            if message[at - 1] < 128:
                return value

    while at < len(message):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or number()
            yield key >> 3, message[at : at + size]
            at += size


class CharacterMap:
    """The compiled map of a normaliser: a double-array trie of texts, and what each is replaced by."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if compiled else []
        self.replacements = compiled[4 + size :]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest entry that stands at a place of the text."""
        found, node = None, 0
        if self.units:
            node = _children(self.units[0])
        for place in range(at, len(text) if self.units else at):
            node ^= text[place]
            unit = self.units[node]
            if unit & 0x800000FF != text[place]:
                break
            node ^= _children(unit)
            if unit & 0x100:  # an entry ends here; its value is the first child
                found = place + 1 - at, self.units[node] & 0x7FFFFFFF
        if found is None:
            return None
        return found[0], self.replacements[found[1] : self.replacements.index(0, found[1])]


def _children(unit: int) -> int:
    return (unit >> 10) << ((unit & 0x200) >> 6)


class Normalised(NamedTuple):
    """A normalised text, and for each of its bytes and its end the place in the original."""

    text: str
    sources: np.ndarray


class Normaliser:
    """Applies a model's character map and its rules on white space."""

    def __init__(self, spec: dict[int, int | bytes]):
        self.map = CharacterMap(spec.get(2, b""))
        self.prefix, self.trim, self.marks = (bool(spec.get(field, 1)) for field in (3, 4, 5))

    def __call__(self, text: str) -> Normalised:
        data = text.encode()
        if self.map.units or self.trim or not self.marks:
            return self._by_character(data)
        if not data:
            return Normalised("", np.zeros(1, np.uint32))
        bytes_ = np.frombuffer(data, np.uint8)
        sources = np.repeat(np.arange(len(data), dtype=np.uint32), np.where(bytes_ == 32, 3, 1))
        front = np.zeros(3 * self.prefix, np.uint32)
        marked = SPACE * self.prefix + text.replace(" ", SPACE)
        return Normalised(marked, np.concatenate([front, sources, np.array([len(data)], np.uint32)]))

    def _by_character(self, data: bytes) -> Normalised:
        space = (SPACE if self.marks else " ").encode()
        out, sources = bytearray(), []
        at, after_space = 0, self.trim
        while at < len(data):
            length, new = self.map.longest(data, at) or (_character_bytes(data[at]), None)
            new = data[at : at + length] if new is None else new
            if after_space:
                new = new.lstrip(b" ")
            if new:
                if not out and self.prefix:
                    out += space
                    sources += [at] * len(space)
                after_space = self.trim and new.endswith(b" ")
                new = new.replace(b" ", space)
                out += new
                sources += [at] * len(new)
            at += length
        end = len(data) if out else 0
        while self.trim and out.endswith(space):
            end = sources[-len(space)]
            del out[-len(space) :], sources[-len(space) :]
        return Normalised(out.decode(), np.array([*sources, end], np.uint32))


def _character_bytes(first: int) -> int:
    """Bytes of the UTF-8 character that begins with this one."""
    return 1 if first < 0xC0 else 2 if first < 0xE0 else 3 if first < 0xF0 else 4


def _replace_each_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("replace-each-byte", _replace_each_byte)


def merge_word(word: str, ranks: dict[str, int]) -> list[str]:
    """The tokens that are left of a short word when no pair has a rank; the same as ``merged_tokens``."""
    tokens, rank_of, none = list(word), ranks.get, len(ranks)
    pairs = [rank_of(one + two, none) for one, two in itertools.pairwise(tokens)]
    while pairs and (first := min(pairs)) < none:
        at = pairs.index(first)
        tokens[at] += tokens.pop(at + 1)
        del pairs[at]
        if at < len(pairs):
            pairs[at] = rank_of(tokens[at] + tokens[at + 1], none)
        if at:
            pairs[at - 1] = rank_of(tokens[at - 1] + tokens[at], none)
    return tokens


class _KnownParts(dict):
    """What parts of a text are encoded to; once half of what may be kept is new, parts not met since then go."""

    def __init__(self, encode: Callable[[str], bytes], older: dict[str, bytes]):
        super().__init__()
        self.encode, self.older = encode, older

    def __missing__(self, part: str) -> bytes:
        found = self.older.get(part) or self.encode(part)
        if len(part) < 100:
            self[part] = found
        return found


class PieceCodec:
    """Encodes and decodes texts by one model file of the BPE kind, with bytes for unknown characters."""

    def __init__(self, model: bytes):
        pieces, spec, trainer = [], {}, {}
        for field, value in _fields(model):
            if field == 1:
                piece = dict(_fields(value))
                score = struct.unpack("<f", piece.get(2, bytes(4)))[0]
                pieces.append((piece[1].decode(), score, piece.get(3, NORMAL)))
            elif field == 2:
                trainer = dict(_fields(value))
            elif field == 3:
                spec = dict(_fields(value))
        kinds = [kind for *_, kind in pieces]
        if trainer.get(3) != 2 or kinds.count(BYTE) != 256 or {USER_DEFINED, UNUSED} & set(kinds):
            raise ValueError("the model isn't a BPE model with byte pieces and without user-defined or unused ones")
        self.normalise = Normaliser(spec)
        self.end_id = next(number for number, (text, _, kind) in enumerate(pieces) if kind == CONTROL and text == "</s>")
        self.ids = {text: number for number, (text, _, kind) in enumerate(pieces) if kind == NORMAL}
        scores = sorted({pieces[number][1] for number in self.ids.values()}, reverse=True)
        order = {score: rank for rank, score in enumerate(scores)}
        self.ranks = {text: order[pieces[number][1]] for text, number in self.ids.items()}
        self.byte_ids = [0] * 256
        self.texts = []
        for number, (text, _, kind) in enumerate(pieces):
            if kind == BYTE:
                value = int(text[3:5], 16)
                self.byte_ids[value] = number
                self.texts.append(bytes([value]))
            else:
                self.texts.append({UNKNOWN: UNKNOWN_TEXT, CONTROL: b""}.get(kind, text.encode()))
        # a word begins at its marks, if no piece holds a mark behind anything else
        words_apart = not any(SPACE in text.lstrip(SPACE) for text in self.ids)
        self.parts = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if words_apart else "(?s:.+)").findall
        self.known = _KnownParts(self._encode_part, {})

    def _encode_part(self, part: str) -> bytes:
        """Pairs of packed numbers: each piece's id and its length in bytes."""
        pairs = []
        for piece in (merge_word if len(part) <= SHORT else merged_tokens)(part, self.ranks):
            known = self.ids.get(piece)
            if known is None:
                for byte in piece.encode():
                    pairs += self.byte_ids[byte], 1
            else:
                pairs += known, len(piece.encode())
        return struct.pack(f"<{len(pairs)}I", *pairs)

    def encode(self, text: str) -> tuple[bytes, bytes]:
        """Ids of the whole text, and for each the byte of the text at which its span ends."""
        marked, sources = self.normalise(text)
        if len(self.known) >= MAX_CHUNKS // 2:
            self.known = _KnownParts(self._encode_part, dict(self.known))
        found = b"".join(map(self.known.__getitem__, self.parts(marked)))
        ids, lengths = np.frombuffer(found, "<u4").reshape(-1, 2).T
        return ids.tobytes(), sources[np.cumsum(lengths, dtype=np.int64)].astype("<u4").tobytes()

    def decode(self, ids: np.ndarray) -> str:
        """The text that the ids stand for, without the space that normalising sets in front.

        Each byte that is part of no character gives a replacement character.
        """
        data = b"".join(map(self.texts.__getitem__, ids.tolist()))
        if self.normalise.prefix or self.normalise.trim:
            data = data.removeprefix(SPACE.encode())
        return data.decode("utf-8", "replace-each-byte").replace(SPACE, " ")


@functools.lru_cache(maxsize=2)
def _codec(model: bytes) -> PieceCodec:
    """One codec per worker process, so that tasks share the parts it knows."""
    return PieceCodec(model)


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, ``token_ids`` and ``span_ends`` of every text.

    Both are binary, little-endian unsigned 32-bit numbers: a piece's id, and the byte of the
    UTF-8 text at which its span ends; it starts where the one before ends. A null or empty
    text has no pieces. Repeated rows give repeated results; other columns are not read.
    """

    def start():
        encode = _codec(model).encode

        def score(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = [encode(text) if text else (b"", b"") for text in batch.column("text").to_pylist()]
            ids, ends = zip(*found, strict=True) if found else ((), ())
            columns = {"token_ids": pa.array(ids, pa.binary()), "span_ends": pa.array(ends, pa.binary())}
            return pa.record_batch({"doc_id": batch.column("doc_id")} | columns)

        return score

    return map_batches(docs.select("doc_id", "text"), "doc_id long, token_ids binary, span_ends binary", start)


def piece_digests(encoded: DataFrame, model: bytes) -> DataFrame:
    """Decode each row of ids, closed by the end id, to digests of the ids and of the text.

    ``ids_sha256`` digests the decimal ids, a space between them, ``decoded_sha256`` the text in UTF-8.
    """

    def start():
        codec = _codec(model)
        names = [str(number) for number in range(len(codec.texts))]

        def score(batch: pa.RecordBatch) -> pa.RecordBatch:
            counts, ids, texts = [], [], []
            for packed in utf8(batch, "token_ids"):
                numbers = np.append(np.frombuffer(packed, "<u4"), codec.end_id)
                counts.append(len(numbers))
                ids.append(" ".join(map(names.__getitem__, numbers.tolist())))
                texts.append(codec.decode(numbers))
            columns = {"n_tokens": pa.array(counts, pa.int64()), "ids": pa.array(ids, pa.string())}
            return pa.record_batch({"doc_id": batch.column("doc_id")} | columns | {"decoded": pa.array(texts, pa.string())})

        return score

    decoded = map_batches(encoded.select("doc_id", "token_ids"), "doc_id long, n_tokens long, ids string, decoded string", start)
    return decoded.selectExpr("doc_id", "n_tokens", "sha2(ids, 256) ids_sha256", "sha2(decoded, 256) decoded_sha256")
