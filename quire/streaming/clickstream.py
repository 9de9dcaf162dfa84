"""Structured Streaming jobs over the shipped access log.

The log arrives as rotated files of ``(seq_no, log_file, arrival_time, line)``
rows. Every job keeps its progress in a checkpoint folder on shared storage,
so it can be stopped and restarted any number of times:

* ``ingest`` copies every row, unchanged and exactly once, to a table.
* ``dedup_into`` keeps the first delivery of each line, however late its copies
  come; its state is the kept-lines table itself. A batch reads the digests of
  the event days that it holds and adds the lines that are new.
* ``minute_counts`` keeps per-minute request and user counts complete however
  late a line arrives, by recounting the minutes the batch changed.
* ``route_counts_closed`` emits per-minute route counts once a minute closes,
  dropping lines later than the allowed lateness.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quire.plans.clickstream import flag_malformed, parse_access_log, request_routes
from quire.sources.extracts import ACCESS_LOG_DDL
from quire.sources.layers import scan_or_empty
from quire.sources.tables import Folder


def log_stream(spark: SparkSession, path: str, files_per_batch: int = 100) -> DataFrame:
    """The access log as a stream, oldest files first.

    ``path`` is a folder of rotated Parquet files or a glob of them.
    """
    return (
        spark.readStream.schema(ACCESS_LOG_DDL)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(path)
    )


def run_until_drained(query: StreamingQuery) -> None:
    """Block until an ``availableNow`` query has processed everything, re-raising failures."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest(stream: DataFrame, destination: str, checkpoint: str) -> StreamingQuery:
    """Deliver every row to a Parquet table; the file sink's log makes each batch commit once."""
    return (
        stream.writeStream.format("parquet")
        .option("path", destination)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


#: ``digest`` stands for the text; ``first`` is false if an earlier batch kept a later delivery of the line.
KEPT_DDL = "seq_no bigint, line string, digest binary, minute timestamp, first boolean, month date, batch_id bigint"
MINUTES_DDL = "window_start timestamp, event_type string, requests bigint, users bigint, month date, batch_id bigint"


def _store(rows: DataFrame, batch_id: int, path: str, time: str) -> None:
    """Add a batch's rows; folders are by month and batch, so a replay replaces its own output only."""
    (
        rows.withColumns({"month": F.to_date(F.trunc(time, "month")), "batch_id": F.lit(batch_id).cast("bigint")})
        .hint("rebalance", "month")
        .sortWithinPartitions("month", time)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month", "batch_id")
        .parquet(path)
    )


def _kept_in(spark: SparkSession, kept_path: str, days: list[date]) -> DataFrame:
    """Kept lines of some days; folders of other months aren't even listed."""
    wanted = {f"month={day.replace(day=1)}" for day in days}
    folders = [f"{kept_path}/{name}" for name in sorted(wanted & set(Folder(spark, kept_path).names()))]
    if not folders:
        return spark.createDataFrame([], KEPT_DDL)
    kept = spark.read.schema(KEPT_DDL).option("basePath", kept_path).parquet(*folders)
    return kept.filter(F.to_date("minute").isin(days))


def _first_only(kept: DataFrame) -> DataFrame:
    """Leave out deliveries that a later batch found to be copies of an earlier one."""
    earlier = kept.filter("not first").groupBy("digest").agg(F.min("seq_no").alias("_earliest"))
    return kept.join(earlier, "digest", "left").filter("_earliest is null or seq_no = _earliest").drop("_earliest")


def keep_first_deliveries(batch: DataFrame, batch_id: int, kept_path: str) -> list[date]:
    """Add a micro-batch's new lines to the kept-lines table; return the event days that it holds.

    Copies of a well-formed line have the same text, hence the same event day. So each line
    is looked up among the digests of the batch's days. It is added if it isn't there, or if
    only deliveries with a greater seq_no are. Nothing is rewritten but the batch's own
    output when a restart replays it, and no state ever expires: the table grows with the
    lines that it keeps, not with the number of batches.
    """
    spark = batch.sparkSession
    parsed = flag_malformed(batch, ("seq_no",), minute="minute").persist()
    try:
        day = F.to_date("minute")
        days = [row.day for row in parsed.filter("minute is not null").select(day.alias("day")).distinct().collect()]
        digest = F.unhex(F.substring(F.sha2("line", 256), 1, 32)).alias("digest")
        dated = parsed.filter("minute is not null").select("seq_no", "line", digest, "minute")
        arrived = dated.groupBy("digest").agg(F.min(F.struct("seq_no", "line", "minute")).alias("own"))
        held = _kept_in(spark, kept_path, days).filter(F.col("batch_id") < batch_id)
        held = held.groupBy("digest").agg(F.min("seq_no").alias("held"))
        new = arrived.join(held, "digest", "left").filter("held is null or own.seq_no < held")
        new = new.select("own.seq_no", "own.line", "digest", "own.minute", F.col("held").isNull().alias("first"))
        malformed = parsed.filter("minute is null").select("seq_no", "line", digest, "minute", F.lit(True).alias("first"))
        _store(new.unionByName(malformed), batch_id, kept_path, "minute")
    finally:
        parsed.unpersist()
    return days


def dedup_into(stream: DataFrame, kept_path: str, checkpoint: str) -> StreamingQuery:
    """Maintain the table of first deliveries from the log stream."""

    def write(batch: DataFrame, batch_id: int) -> None:
        keep_first_deliveries(batch, batch_id, kept_path)

    return (
        stream.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_kept(spark: SparkSession, kept_path: str) -> DataFrame:
    kept = scan_or_empty(spark, kept_path, KEPT_DDL)
    dated = _first_only(kept.filter("minute is not null")).select("seq_no", "line")
    return dated.unionByName(kept.filter("minute is null").select("seq_no", "line"))


def _minute_merger(kept_path: str, result_path: str):
    def merge(batch: DataFrame, batch_id: int) -> None:
        days = keep_first_deliveries(batch, batch_id, kept_path)
        kept = _kept_in(batch.sparkSession, kept_path, days).filter(F.col("batch_id") <= batch_id)
        changed = kept.filter((F.col("batch_id") == batch_id) & F.col("first")).select("minute").distinct()
        requests = parse_access_log(_first_only(kept.join(changed, "minute", "left_semi")).select("seq_no", "line"))
        minutes = requests.groupBy(F.date_trunc("minute", "event_time").alias("window_start"), "event_type").agg(
            F.count(F.lit(1)).alias("requests"), F.count_distinct(F.lower("user_email")).alias("users")
        )
        _store(minutes, batch_id, result_path, "window_start")

    return merge


def minute_counts(stream: DataFrame, kept_path: str, result_path: str, checkpoint: str) -> StreamingQuery:
    """Requests and distinct users per (minute, event type) of first deliveries, complete for late lines."""
    return (
        stream.writeStream.foreachBatch(_minute_merger(kept_path, result_path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_minute_counts(spark: SparkSession, result_path: str) -> DataFrame:
    """Each count as the last batch that changed its minute left it; no event type leaves a minute again."""
    last = F.max(F.struct("batch_id", "requests", "users")).alias("last")
    counts = scan_or_empty(spark, result_path, MINUTES_DDL).groupBy("window_start", "event_type").agg(last)
    return counts.select("window_start", "event_type", "last.requests", "last.users")


def route_counts_closed(stream: DataFrame, lateness: str = "10 minutes") -> DataFrame:
    """Per-minute route counts, final once the watermark passes the minute's end."""
    requests = request_routes(parse_access_log(stream).filter(~F.col("is_malformed")))
    return (
        requests.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 minute").alias("w"), "route")
        .agg(F.count(F.lit(1)).alias("requests"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "route", "requests")
    )
