"""Piece ids, spans and normalising against the public library; texts are made up for the test."""

from __future__ import annotations

import hashlib
import os
import random
from itertools import product
from pathlib import Path

import numpy as np
import pytest
import sentencepiece

from quire.llm import pieces
from quire.llm.pieces import Normaliser, PieceCodec, encode_pieces, merge_word, piece_digests

ODD = [None, "", " ", "  a", "word " * 30_000, "a" * 5_000, "\0a\0", "<s>x</s><unk><0x41>", "a▁b ▁", "é́ 日本 ٣٤　𓀀\x85"]


@pytest.fixture(scope="module")
def path():
    return Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model"


def draw_texts(number: int) -> list[str]:
    draw = random.Random(7)
    return ["".join(draw.choices(" \n\tab'1é!s▁𓀀日ﬁⅧｶﾞ", k=15)) for _ in range(number)]


def test_ids_equal_the_library_and_decode_to_its_text(spark, path):
    library = sentencepiece.SentencePieceProcessor(model_file=str(path))
    texts = ODD + draw_texts(300)
    docs = spark.createDataFrame([(n, text, 1, "x") for n, text in enumerate(texts)], "doc_id long, text string, ids long, span_ends string")
    model = path.read_bytes()
    encoded = encode_pieces(docs.union(docs.limit(1)), model)
    spans = {row.doc_id: row for row in encoded.collect()}
    rows = piece_digests(encoded, model).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        text = texts[row.doc_id] or ""
        ids = library.encode(text, add_eos=True)
        assert np.frombuffer(spans[row.doc_id].token_ids, "<u4").tolist() == ids[:-1]
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
        ends = np.frombuffer(spans[row.doc_id].span_ends, "<u4").tolist()
        start = 0
        for piece, end in zip(library.encode(text, return_type="proto").pieces, ends, strict=True):
            if not piece.piece.startswith("<0x"):  # here the library gives whole characters
                assert text.encode()[start:end].decode() == piece.surface
            start = end
        assert start == len(text.encode())
    assert piece_digests(encode_pieces(docs.limit(0), model), model).count() == 0


def test_normalising_equals_the_library():
    for rule, *flags in product(("nmt_nfkc", "nfkc_cf", "identity"), *[(False, True)] * 3):
        names = "add_dummy_prefix", "escape_whitespaces", "remove_extra_whitespaces"
        library = sentencepiece.SentencePieceNormalizer(rule_name=rule, **dict(zip(names, flags, strict=True)))
        normalise = Normaliser(dict(pieces._fields(library.serialized_normalizer_spec())))
        for text in draw_texts(100) + ["", "   ", "  ①\t a ", "ẞ"]:
            expected, characters = library.normalize(text, with_offsets=True)
            got = normalise(text)
            starts = np.cumsum([0, *(len(letter.encode()) for letter in got.text)])
            assert got.text == expected
            assert [len(text.encode()[: got.sources[at]].decode()) for at in starts] == characters


def test_short_words_merge_like_long_ones(path):
    ranks = PieceCodec(path.read_bytes()).ranks
    for text in draw_texts(300) + ["", "a", "aaaaaaaaaa", "▁▁▁▁▁the"]:
        assert merge_word(text, ranks) == pieces.merged_tokens(text, ranks)
