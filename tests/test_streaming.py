"""Streaming jobs equal their batch counterparts across batches and restarts."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from quire.plans import clickstream as K
from quire.sources.extracts import ACCESS_LOG_DDL
from quire.streaming import clickstream as ST

# Made-up log lines: a template filled per row, with re-deliveries and junk.
TEMPLATE = '10.0.0.{ip} - u{user}@shop.test [05/Mar/2024:14:{m:02d}:{s:02d} +0000] "GET /books/{isbn} HTTP/1.1" 200 {size} "-" "a" "session_id=s{n} event_type=book_view"'


def _rows():
    rows, seq = [], 0
    start = dt.datetime(2024, 3, 5, 14, 0, tzinfo=dt.timezone.utc)
    for n in range(120):
        line = TEMPLATE.format(ip=n % 7, user=n % 5, m=n % 60, s=n % 50, isbn=n % 9, size=100 + n, n=n)
        copies = 3 if n % 10 == 0 else 1
        for _ in range(copies):
            rows.append((seq, f"f{seq // 40}", start + dt.timedelta(seconds=seq), line))
            seq += 1
        if n % 25 == 0:
            rows.append((seq, f"f{seq // 40}", start + dt.timedelta(seconds=seq), "junk"))
            seq += 1
    return rows


def _write_files(spark, rows, folder, names):
    df = spark.createDataFrame(rows, ACCESS_LOG_DDL)
    for name in names:
        df.filter(F.col("log_file") == name).coalesce(1).write.mode("append").parquet(folder)


def test_stream_dedup_and_ingest_match_batch_across_restart(spark):
    rows = _rows()
    files = sorted({r[1] for r in rows})
    work = tempfile.mkdtemp(prefix="quire-stream-")
    src = f"{work}/log"
    _write_files(spark, rows, src, files[:2])

    def run_once():
        stream = ST.log_stream(spark, src, files_per_batch=1)
        ST.run_until_drained(ST.dedup_into(stream, f"{work}/kept", f"{work}/ckpt-dedup"))
        ST.run_until_drained(ST.ingest(ST.log_stream(spark, src, 1), f"{work}/copy", f"{work}/ckpt-copy"))

    run_once()
    _write_files(spark, rows, src, files[2:])  # more rotated files arrive after a stop
    run_once()
    run_once()  # a restart with nothing new adds nothing

    batch = spark.createDataFrame(rows, ACCESS_LOG_DDL)
    expected = sorted(tuple(r) for r in K.dedup_lines(batch).collect())
    got = sorted(tuple(r) for r in ST.read_kept(spark, f"{work}/kept").collect())
    assert got == expected
    copied = spark.read.schema(ACCESS_LOG_DDL).parquet(f"{work}/copy")
    assert sorted(r.seq_no for r in copied.collect()) == [r[0] for r in rows]


def test_stream_dedup_keeps_the_smallest_seq_no_whatever_the_batch_order(spark):
    """A later copy arrives first, another one nine days late; a replayed batch changes nothing."""
    when = dt.datetime(2024, 3, 5, 14, 0, tzinfo=dt.timezone.utc)
    line = TEMPLATE.format(ip=1, user=1, m=1, s=1, isbn=1, size=3_000_000_000, n=1)
    other = TEMPLATE.format(ip=2, user=2, m=1, s=9, isbn=1, size=5, n=2)
    batches = [
        [(10, "a", when, line), (11, "a", when, "junk")],
        [(1, "b", when, line), (2, "b", when, "junk"), (3, "b", when, other)],
        [(20, "c", when + dt.timedelta(days=9), line)],
    ]
    work = tempfile.mkdtemp(prefix="quire-stream-")
    merge = ST._minute_merger(f"{work}/kept", f"{work}/minutes")
    for number in (0, 1, 1, 2):
        merge(spark.createDataFrame(batches[number], ACCESS_LOG_DDL), number)
    got = sorted(tuple(r) for r in ST.read_kept(spark, f"{work}/kept").collect())
    assert got == [(1, line), (2, "junk"), (3, other), (11, "junk")]
    minutes = ST.read_minute_counts(spark, f"{work}/minutes").collect()
    assert [(r.requests, r.users) for r in minutes] == [(2, 2)]


def test_state_grows_with_kept_lines_not_with_batches(spark):
    """Many small batches over one hour, each with copies of earlier lines, stay near the kept lines."""
    when = dt.datetime(2024, 3, 5, 14, 0, tzinfo=dt.timezone.utc)
    lines = [TEMPLATE.format(ip=n % 7, user=n % 5, m=n % 60, s=1, isbn=1, size=n, n=n) for n in range(60)]
    work = tempfile.mkdtemp(prefix="quire-stream-")
    merge = ST._minute_merger(f"{work}/kept", f"{work}/minutes")
    rows = [(100 * n + copy, "a", when, lines[max(n - 3 * copy, 0)]) for n in range(60) for copy in range(3)]
    for number in range(12):
        merge(spark.createDataFrame(rows[number * 15 : number * 15 + 15], ACCESS_LOG_DDL), number)
    assert spark.read.parquet(f"{work}/kept").count() == len(lines)
    assert spark.read.parquet(f"{work}/minutes").count() == len(lines)
    batch = spark.createDataFrame(rows, ACCESS_LOG_DDL)
    assert sorted(map(tuple, ST.read_kept(spark, f"{work}/kept").collect())) == sorted(map(tuple, K.dedup_lines(batch).collect()))
    expected = K.events_per_minute(K.kept_requests(batch))
    assert sorted(map(tuple, ST.read_minute_counts(spark, f"{work}/minutes").collect())) == sorted(map(tuple, expected.collect()))
