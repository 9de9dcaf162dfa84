"""Star schema, price changes, restocking, web activity, reconciliation and withdrawn nights.

All rows that the tests build are made up.
"""

from __future__ import annotations

import random
import re
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quire.operators.gates import curate, land
from quire.plans import lake as L
from quire.plans import upkeep as U
from quire.plans.reconciliation import reconcile_orders
from quire.plans.shop import DEFAULT_RUN_TIME
from quire.plans.web_activity import daily_activity, web_activity
from quire.session import new_work_dir
from quire.sources import tables
from quire.sources.extracts import read_extract
from quire.sources.layers import raw_append_sink, scan_curated, scan_raw, snapshot_sink

START = datetime(2024, 3, 1, tzinfo=timezone.utc)
LINES = "book_id string, order_timestamp timestamp, quantity int, unit_price decimal(10,2)"


def at(day: float) -> datetime:
    return START + timedelta(days=day)


def plain(moment: datetime) -> datetime:
    return moment.replace(tzinfo=None)


def line(user: str, when: datetime, url: str) -> str:
    """A log line made up for the tests."""
    stamp = when.strftime("%d/%b/%Y:%H:%M:%S +0000")
    return f'1.2.3.4 - {user} [{stamp}] "GET {url} HTTP/1.1" 200 9 "-" "agent" "session_id=1 event_type=search"'


def test_lines_count_once_from_their_first_known_arrival(spark):
    delivered = [
        (line("A@x.org", at(1.2), "/search?q=x"), at(5)), (line("A@x.org", at(1.2), "/search?q=x"), at(3.5)),
        (line("A@x.org", at(1.2), "/search?q=x"), None),  # a copy of unknown arrival doesn't make the line known earlier
        (line("a@x.org", at(1.2), "/search?q=x"), at(3.1)),  # another text, hence another request
        (line("a@x.org", at(1.9), "/home"), None), (line("a@x.org", at(2), "/home"), at(1)), (None, at(1)),
    ]
    log = spark.createDataFrame([(arrived, text) for text, arrived in delivered], "arrival_time timestamp, line string")
    found = daily_activity(log).select("email", "day", F.to_date("known_at"), "requests_30d", "searches_30d").collect()
    first, second, later = (at(day).date() for day in (1, 2, 3))
    assert sorted(map(tuple, found)) == [
        ("a@x.org", first, first, 1, 0), ("a@x.org", first, later, 2, 2), ("a@x.org", second, second, 1, 0),
    ]
    customers = spark.createDataFrame([("1", date(2024, 4, 1), "a@x.org")], "customer_id string, snapshot_date date, email string")
    activity = web_activity(customers, log, [date(2024, 4, 1)])
    assert [tuple(row[2:]) for row in activity.collect()] == [(29, 4, 2, 2, 0, 0)]
    plan = activity._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"Exchange hashpartitioning\(email#\d+, snapshot_date#\d+, day#", plan)  # days aren't moved one by one


def test_web_activity_counts_what_was_known(spark):
    april, may = date(2024, 4, 1), date(2024, 5, 1)
    delivered = [
        (line("A@x.org", at(1), "/search?q=x"), at(1)),  # 30 days before April
        (line("A@x.org", at(0.9), "/home"), at(1)),  # a day too old for April's counts
        (line("a@x.org", at(20), "/search?q=y"), at(20)),
        (line("a@x.org", at(20), "/search?q=y"), at(40)),  # the same line again
        (line("a@x.org", at(30), "/books/9780000000001"), at(31)),  # arrives when April has begun
        (line("-", at(20), "/home"), at(20)),
        ("broken", at(20)),
    ]
    log = spark.createDataFrame(
        [(n, "f", arrived, text) for n, (text, arrived) in enumerate(delivered)],
        "seq_no bigint, log_file string, arrival_time timestamp, line string",
    )
    people = [(who, day, mail) for who, mail in (("1", "a@x.org"), ("2", "a@x.org"), ("3", "b@x.org")) for day in (april, may)]
    customers = spark.createDataFrame(people, "customer_id string, snapshot_date date, email string")
    got = {tuple(row[:2]): tuple(row[2:]) for row in web_activity(customers, log, [april, may]).collect()}
    assert got["1", april] == got["2", april] == (11, 2, 2, 2, 0, 0)
    assert got["1", may] == (31, 0, 0, 0, 0, 0)
    assert got["3", april] == (None, 0, 0, 0, 0, 0) and len(got) == 6


def test_orders_are_compared_with_the_source(spark):
    columns = ["order_id", "customer_id", "order_status", "total_amount", "order_timestamp", "created_at", "updated_at", "deleted_at"]
    time, later = "2024-03-01 10:00:00+00", "2024-03-02 10:00:00+00"
    stored = [(key, "c", "paid", Decimal(5), at(0), at(0), plain_time, None) for key in "abcdefgh" for plain_time in [at(10 / 24)]]
    newest = spark.createDataFrame(
        stored, "order_id string, customer_id string, order_status string, total_amount decimal(12,2), order_timestamp timestamp, "
        "created_at timestamp, updated_at timestamp, deleted_at timestamp",
    )
    day = "2024-03-01 00:00:00+00"
    exported = [
        ("a", "c", "paid", "5.00", day, day, "2024-03-01 05:00:00-05", ""),  # the same instant
        ("b", "c", "Paid", "5.00", day, day, time, None),
        ("c", None, "paid", "5 EUR", day, day, time, None),
        ("d", "c", "paid", "6", day, day, later, time),
        ("e", "x", "paid", "5", day, day, time, None), ("e", "c", "void", "5", day, day, time, None),
        ("f", "x", "paid", "7", day, day, time, None), ("f", "y", "paid", "5", day, day, time, None),
        ("g", "c", "paid", "5", day, day, None, None), ("g", "x", "paid", "9", day, day, "0000-00-00 00:00:00+00", None),
        ("new", "c", "paid", "5", day, day, time, None),
    ]
    result = reconcile_orders(newest, spark.createDataFrame(exported, ", ".join(f"{name} string" for name in columns)))
    assert {row.order_id: (row.difference, row.differing_columns) for row in result.collect()} == {
        "b": ("different", "order_status"),
        "c": ("different", "customer_id"),
        "d": ("outdated", "total_amount,updated_at,deleted_at"),
        "f": ("different", "customer_id"),
        "h": ("missing_in_source", None),
        "new": ("missing_in_lake", None),
    }


def test_withdrawn_nights_leave_no_trace(spark, data_dir, monkeypatch):
    source, lake = f"{data_dir}/sf0.001", new_work_dir(spark, "test")
    nights = [date(2024, 11, 10) + timedelta(days=day) for day in range(20)]
    snapshots = [date(2024, 11, 5), date(2024, 12, 15)]

    def all_rows(name):
        return land(read_extract(spark, source, name), name).filter("ingestion_date >= '2024-10-25'")

    def kept(name):
        return all_rows(name).filter(~F.col("ingestion_date").isin(nights))

    def rows(frame):
        return sorted(map(str, frame.drop("curated_timestamp", "curated_date", "feature_timestamp").collect()))

    for name in L.ENTITY_ORDER:
        raw_append_sink(all_rows(name), lake, name)
        L.curate_stored(spark, lake, name, DEFAULT_RUN_TIME)
    snapshot_sink(L.snapshots_as_of(all_rows, snapshots, DEFAULT_RUN_TIME), L.snapshot_table(lake))
    before = {name: {row.key: row.updated_at for row in _versions(spark, lake, name)} for name in L.ENTITY_ORDER}
    landed = {name: scan_raw(spark, lake, name).count() for name in L.ENTITY_ORDER}

    add, changes = tables.Folder.add, []

    def stop_at_fifth(folder, name, content):
        changes.append(name)
        if len(changes) == 5:
            raise InterruptedError
        return add(folder, name, content)

    with monkeypatch.context() as patched:
        patched.setattr(tables.Folder, "add", stop_at_fifth)
        with pytest.raises(InterruptedError):
            U.withdraw_nights(spark, lake, nights, DEFAULT_RUN_TIME)
    with pytest.raises(ValueError, match="repeated first"):
        U.withdraw_nights(spark, lake, nights[:1], DEFAULT_RUN_TIME)
    counts = {row.entity: tuple(row[1:]) for row in U.withdraw_nights(spark, lake, nights, DEFAULT_RUN_TIME).collect()}

    for name in L.ENTITY_ORDER:
        assert rows(scan_raw(spark, lake, name)) == rows(kept(name))
        assert rows(scan_curated(spark, lake, name)) == rows(curate(kept(name), name, DEFAULT_RUN_TIME))
        old, new = before[name], {row.key: row.updated_at for row in _versions(spark, lake, name)}
        assert counts[name] == (
            landed[name] - kept(name).count(), len(old.keys() - new.keys()), len(new.keys() - old.keys()),
            sum(old[key] != new[key] for key in old.keys() & new.keys()),
        )
    assert counts["orders"][0] > 0
    assert rows(L.read_snapshots(spark, lake)) == rows(L.snapshots_as_of(kept, snapshots, DEFAULT_RUN_TIME).select(*L.FEATURE_COLUMNS))
    again = U.withdraw_nights(spark, lake, nights, DEFAULT_RUN_TIME).collect()
    assert {tuple(row[1:]) for row in again} == {(0, 0, 0, 0)}


def _versions(spark, lake, name):
    key = F.struct(*L.entity(name).key).cast("string")
    return scan_curated(spark, lake, name).select(key.alias("key"), "updated_at").collect()
