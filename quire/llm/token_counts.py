"""Token counts of texts, kept in a cache keyed by digest of content and tokenizer.

Texts repeat within a crawl and between runs, and encoding is the dear step. So
every text is named by a digest, digests are joined with the stored counts, only
distinct texts without a count are encoded, and their counts are appended.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import json
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.batches import map_batches
from quire.llm.bpe import MAX_CHUNKS, space_chunks

CACHE_SCHEMA = "digest binary, n_tokens long, tokenizer string"


class TokenCounter:
    """Counts tokens as the library for the vocabulary file does, without begin or end tokens."""

    def __init__(self, path: str):
        self.known: dict[str, int] = {}
        if path.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self.encode, self.by_chunk = lambda texts: model.encode(texts, num_threads=1), False
            return
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one process per core
        from tokenizers import Tokenizer

        model = Tokenizer.from_file(path)
        model.no_truncation()
        model.no_padding()
        self.encode = lambda texts: model.encode_batch_fast(texts, add_special_tokens=False)
        spec = json.loads(model.to_str())
        split = spec["pre_tokenizer"] or {}
        # then no token spans a single space, and chunks led by one can be counted apart
        self.by_chunk = spec["normalizer"] is None and all(
            split.get(key) == value for key, value in (("type", "ByteLevel"), ("use_regex", True), ("add_prefix_space", False))
        ) and not any(" " in token["content"] or token["lstrip"] or token["rstrip"] for token in spec["added_tokens"])

    def count(self, texts: list[str]) -> list[int]:
        if not self.by_chunk:
            return list(map(len, self.encode(texts)))
        known = self.known
        if len(known) > MAX_CHUNKS:
            known.clear()
        units = [space_chunks(text) or [text] for text in texts]
        missing = list(set(itertools.chain.from_iterable(units)).difference(known))
        known.update(zip(missing, map(len, self.encode(missing)), strict=True))
        return [sum(map(known.__getitem__, parts)) for parts in units]


@functools.lru_cache(maxsize=2)
def _counter(path: str) -> TokenCounter:
    """One counter per worker process, so that tasks share what it knows."""
    return TokenCounter(path)


def tokenizer_version(path: str) -> str:
    """Digest of the vocabulary file: a changed tokenizer never meets old counts."""
    with open(path, "rb") as file:
        return hashlib.sha256(file.read()).hexdigest()


def count_tokens(docs: DataFrame, tokenizer: str, cache: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every text.

    ``tokenizer`` is a vocabulary file at the same path on every machine; ``cache`` is
    a table of counts that is made if absent and grows by the texts not seen before.
    Null counts as the empty text, which has no tokens. No normalisation beyond that
    is applied before the digest, since byte-level counts depend on every byte.
    Repeated rows give repeated results; other columns are not read.
    """
    spark = docs.sparkSession
    version = tokenizer_version(tokenizer)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "digest", F.unhex(F.sha2("text", 256))
    )
    stored = _stored_counts(spark, cache, version)
    misses = texts.select("digest", "text") if stored is None else texts.join(stored, "digest", "left_anti")
    distinct = misses.groupBy("digest").agg(F.first("text").alias("text"))

    def start():
        count = _counter(tokenizer).count

        def score(batch: pa.RecordBatch) -> pa.RecordBatch:
            counts = count(batch.column("text").to_pylist())
            return pa.record_batch({"digest": batch.column("digest"), "n_tokens": pa.array(counts, pa.int64())})

        return score

    fresh = map_batches(distinct, "digest binary, n_tokens long", start)
    fresh.withColumn("tokenizer", F.lit(version)).write.mode("append").partitionBy("tokenizer").parquet(cache)
    sizes = texts.select("doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes"))
    counts = _stored_counts(spark, cache, version)
    if counts is None:
        return sizes.select("doc_id", "n_bytes", F.lit(0).cast("long").alias("n_tokens"))
    return sizes.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens")


def _stored_counts(spark: SparkSession, cache: str, version: str) -> DataFrame | None:
    """Counts of one tokenizer; runs that append side by side may have stored a digest twice."""
    from pyspark.errors import AnalysisException

    try:
        table = spark.read.schema(CACHE_SCHEMA).parquet(cache)
    except AnalysisException:  # no such table yet
        return None
    return table.filter(F.col("tokenizer") == version).groupBy("digest").agg(F.first("n_tokens").alias("n_tokens"))
