"""From crawled documents to token ids, in five stages.

Poor and toxic texts go first, then lines and whole documents that repeat, then
documents that are full of benchmark items, and such items inside others; the rest is encoded. Each stage is stored as
Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.bpe import decode_documents, encode_documents, read_rank_file
from quire.llm.contamination import remove_contaminated
from quire.llm.line_dedup import remove_repeated_lines
from quire.llm.near_duplicates import keep_one_of_each
from quire.llm.quality import keep_good, train_quality_model
from quire.llm.queries import read, vocabulary_file
from quire.session import new_work_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the base rules and both classifiers."""
    return keep_good(docs, train_quality_model(docs, read(spark, sf_dir, "labels")))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out repeated lines; a document of nothing else goes."""
    changed = F.col("n_removed") > 0
    cleaned = remove_repeated_lines(docs).filter(~changed | (F.trim("text") != ""))
    length = F.when(changed, F.length("text")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", length.cast("long")).select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are contaminated with benchmark items, and cut such items out of the others."""
    cleaned = remove_contaminated(docs, read(spark, sf_dir, "benchmark"))
    return cleaned.withColumn("n_chars", F.col("n_chars") - F.col("n_cut")).select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and a digest of the text that they decode to."""
    ranks = read_rank_file(spark, f"file://{vocabulary_file('byte_bpe_multi_50k.tiktoken')}")
    return decode_documents(encode_documents(docs, ranks), ranks).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        "token_ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents; returns what the last one stored."""
    folder = new_work_dir(spark, "corpus")
    docs = read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
