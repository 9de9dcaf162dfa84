"""Entry points of the streaming jobs over the access log.

Each job reads the log folder as a stream, drains it with ``availableNow``
triggers (stopping and restarting once on the way, as an operator would), and
returns the destination table it maintains. Progress and state live under the
cluster's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.session import new_work_dir, use_job_settings
from quire.sources.extracts import ACCESS_LOG_DDL, table_path
from quire.streaming import clickstream as ST


def log_path(source_dir: str) -> str:
    """Glob of the access log's files, which the stream source lists and tracks."""
    return table_path(source_dir, "access_log") + "*"


def clickstream_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy every shipped line into a destination table exactly once, across a restart."""
    use_job_settings(spark)
    work = new_work_dir(spark, "ingest")
    dest, ckpt = f"{work}/access_log", f"{work}/_checkpoint"
    for _ in range(2):
        ST.run_until_drained(ST.ingest(ST.log_stream(spark, log_path(source_dir)), dest, ckpt))
    return spark.read.schema(ACCESS_LOG_DDL).parquet(dest)


def clickstream_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """First deliveries of well-formed lines plus every malformed line, kept by a stateful stream."""
    use_job_settings(spark)
    work = new_work_dir(spark, "dedup")
    dest, ckpt = f"{work}/kept", f"{work}/_checkpoint"
    for _ in range(2):
        ST.run_until_drained(ST.dedup_into(ST.log_stream(spark, log_path(source_dir)), dest, ckpt))
    return ST.read_kept(spark, dest)


def events_per_minute(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requests and users per minute and event type, maintained by a stream of deduplicated lines."""
    use_job_settings(spark)
    work = new_work_dir(spark, "minutes")
    kept, result = f"{work}/kept", f"{work}/minutes"
    ckpt = f"{work}/_checkpoint"
    for _ in range(2):
        ST.run_until_drained(ST.minute_counts(ST.log_stream(spark, log_path(source_dir)), kept, result, ckpt))
    return ST.read_minute_counts(spark, result)


def watermarked_route_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Closed per-minute route counts emitted by a watermarked stream into a table."""
    use_job_settings(spark)
    work = new_work_dir(spark, "route-minutes")
    dest, ckpt = f"{work}/route_minutes", f"{work}/_checkpoint"
    counts = ST.route_counts_closed(ST.log_stream(spark, log_path(source_dir)))
    query = (
        counts.writeStream.format("parquet")
        .option("path", dest)
        .option("checkpointLocation", ckpt)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    ST.run_until_drained(query)
    return spark.read.schema(
        "window_start timestamp, window_end timestamp, route string, requests bigint"
    ).parquet(dest).orderBy(F.col("window_start"), "route")
