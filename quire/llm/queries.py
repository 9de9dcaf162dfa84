"""Entry points of the corpus operators: each takes a session and the folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.bpe import read_rank_file, round_trip_digests
from quire.llm.contamination import find_contamination
from quire.llm.language import identify_language, train_language_model
from quire.llm.language_model import score_documents
from quire.llm.near_duplicates import join_near_duplicates
from quire.llm.page_text import extract_text
from quire.llm.pieces import encode_pieces, piece_digests
from quire.llm.quality import score_quality, train_quality_model
from quire.llm.token_counts import count_tokens
from quire.session import new_work_dir


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def vocabulary_file(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """A document's fold, by checksum of its id, for holding documents back from training."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class, links and copies of every document."""
    return join_near_duplicates(read(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from training."""
    docs = read(spark, folder, "documents")
    predicted = identify_language(docs, train_language_model(docs.filter(_fold(4) != 2)))
    return predicted.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score", "accepted")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Base counts and verdict of every document."""
    docs = read(spark, folder, "documents")
    return score_quality(docs, train_quality_model(docs, read(spark, folder, "labels")))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """What every document holds of the benchmark items."""
    return find_contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def document_token_counts(spark: SparkSession, folder: str, limit: int = 512) -> DataFrame:
    """Tokens of every document, counted through a new cache, and whether they pass a context limit."""
    cache = new_work_dir(spark, "token-counts")
    counts = count_tokens(read(spark, folder, "documents"), vocabulary_file("byte_bpe_50k.json"), cache)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(read(spark, folder, "pages"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document; a tenth of them is held out from training."""
    docs = read(spark, folder, "documents")
    scored = score_documents(docs, docs.filter(_fold(10) != 0))
    return scored.select("doc_id", (_fold(10) == 0).alias("held_out"), *scored.columns[1:])


def document_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    ranks = read_rank_file(spark, f"file://{vocabulary_file('byte_bpe_multi_50k.tiktoken')}")
    return round_trip_digests(read(spark, folder, "documents"), ranks)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text that they decode to."""
    model = read_rank_file(spark, f"file://{vocabulary_file('piece_bpe_32k.model')}")
    return piece_digests(encode_pieces(read(spark, folder, "documents"), model), model)
