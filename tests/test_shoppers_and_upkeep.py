"""Carts, recommendations, search, snapshot trends, and jobs that change stored tables."""

import math
import random
import re
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quire.jobs import upkeep
from quire.operators.gates import land
from quire.operators.versions import version_spans
from quire.plans import lake as L
from quire.plans import upkeep as U
from quire.plans.clickstream import label_sessions
from quire.plans.imports import import_orders
from quire.plans.models import MODEL_FEATURES
from quire.plans.shop import DEFAULT_RUN_TIME, Shop
from quire.plans.trends import expected_spend, feature_drift
from quire.session import new_work_dir
from quire.sources.extracts import ACCESS_LOG_DDL, read_extract
from quire.sources.layers import curated_overwrite_sink, scan_curated, scan_raw
from quire.sources.tables import StoredTable

UTC = timezone.utc
NOON = datetime(2024, 3, 1, 12, tzinfo=UTC)


def test_drift_is_the_greatest_gap_between_shares(spark):
    old, new = [1.0, 1.0, 5.0, None], [-3.0, 1.0, 5.0, 900.0, 1e7]
    other = ", ".join(f"{name} double" for name in MODEL_FEATURES)
    rows = [(day, *[x] * len(MODEL_FEATURES)) for day, xs in ((date(2024, 1, 1), old), (date(2024, 2, 1), new)) for x in xs]
    rows.append((date(2024, 3, 1), *[None] * len(MODEL_FEATURES)))
    result = feature_drift(spark.createDataFrame(rows, f"snapshot_date date, {other}")).collect()
    assert len(result) == 2 * len(MODEL_FEATURES)
    known = [x for x in old if x is not None]
    gap = max(abs(sum(y <= x for y in known) / len(known) - sum(y <= x for y in new) / len(new)) for x in known + new)
    for row in result:
        if row.snapshot_date.month == 2:
            assert (row.customers, row.previous_customers) == (5, 4)
            assert row.drift == pytest.approx(gap) and row.previous_mean == pytest.approx(7 / 3)
        else:
            assert row.drift is None and row.mean is None and row.previous_customers == 5


def test_expected_spend_without_history_is_zero(spark):
    snapshot = spark.createDataFrame([("a", date(2024, 7, 1))], "customer_id string, snapshot_date date")
    for name in MODEL_FEATURES:
        snapshot = snapshot.withColumn(name, snapshot.customer_id.cast("binary").isNull().cast("int"))
    orders = spark.createDataFrame([], "customer_id string, total_amount decimal(12,2), order_timestamp timestamp")
    assert [r.expected_spend for r in expected_spend(snapshot, orders, date(2024, 7, 1)).collect()] == [0.0]


def test_requests_know_when_their_session_began(spark):
    random.seed(4)
    gaps = [0, 1, 29, 30, 30, 31, 61, 200]  # minutes; sessions last for hours, and some requests share their time
    events, expected = [(None, NOON, "home_view")], []
    for user in ("a", "b"):
        time = begun = NOON
        for gap in [0, *random.choices(gaps, k=300)]:
            time += timedelta(minutes=gap)
            begun = time if gap > 30 else begun
            events.append((user.upper(), time, "home_view"))
            expected.append((user, time.replace(tzinfo=None), begun.replace(tzinfo=None)))
    requests = spark.createDataFrame(events, "user_email string, event_time timestamp, route string")
    found = label_sessions(requests).select("user", "event_time", "session_start").collect()
    assert sorted(map(tuple, found)) == sorted(expected)


def _ranked(scores, k=10):
    best = sorted(((-round(score, 6), book) for book, score in scores.items()))[:k]
    return [(rank, book, pytest.approx(-score, abs=2e-6)) for rank, (score, book) in enumerate(best, 1)]


def test_spans_hold_until_a_newer_version_is_known(spark):
    days = [date(2024, month, 1) for month in (1, 2, 3, 4)]
    known = [("a", 1, "2023-12-05"), ("a", 2, "2024-02-05"), ("a", 1, "2024-03-05"), ("b", 1, "2024-01-09"), ("c", 1, "2024-04-01")]
    rows = spark.createDataFrame(known, "key string, version int, at string").withColumn("at", F.col("at").cast("timestamp"))
    spans = version_spans(rows, ["key"], ["version"], "at", days).select("key", "version", "_from", "_until")
    held = sorted(map(tuple, spans.collect()))
    assert held == [("a", 1, 0, 2), ("a", 2, 2, 3), ("a", 2, 3, 4), ("b", 1, 1, 4)]


def test_text_export_lands_with_nulls_for_unreadable_values(spark):
    time = "2024-03-05 14:22:07.5+00"
    good = ["o1", "c1", " Paid", "124.505", time, "2024-03-05 09:22:07.5-05", time, ""]
    rows = [good, good] + [[*good[:3], bad, *good[4:]] for bad in ("n/a", "", "124.50 EUR", "99999999999999", None)]
    rows += [[*good[:4], "0000-00-00 00:00:00+00", *good[5:]]]
    names = "order_id customer_id order_status total_amount order_timestamp created_at updated_at deleted_at".split()
    landed = land(spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names)), "orders", NOON).collect()
    assert len(landed) == 2 and landed[0] == landed[1]
    assert landed[0].total_amount == Decimal("124.51") and landed[0].order_status == " Paid"
    assert landed[0].order_timestamp == landed[0].created_at and landed[0].deleted_at is None
    assert landed[0].ingestion_date == date(2024, 3, 1)


def test_hard_deletes_take_orders_and_their_lines_once(spark, data_dir):
    shop, lake = Shop(spark, str(data_dir / "sf0.001")), new_work_dir(spark, "test")
    for name in ("orders", "order_items"):
        curated_overwrite_sink(shop.curated(name), lake, name)
    orders, items = (scan_curated(spark, lake, name).collect() for name in ("orders", "order_items"))
    gone = set(sorted(row.order_id for row in orders)[::7])
    export = spark.createDataFrame([(row.order_id,) for row in orders if row.order_id not in gone] * 2, "order_id string")
    removed = {row.order_id: row.lines_removed for row in U.propagate_hard_deletes(spark, lake, export).collect()}
    assert removed == {order: sum(item.order_id == order for item in items) for order in gone}
    for name, before in (("orders", orders), ("order_items", items)):
        assert sorted(scan_curated(spark, lake, name).collect(), key=repr) == sorted((r for r in before if r.order_id not in gone), key=repr)
    assert U.propagate_hard_deletes(spark, lake, export).count() == 0


def test_compaction_merges_files_and_keeps_rows(spark, data_dir):
    lake, folder = new_work_dir(spark, "test"), str(data_dir / "odd")
    for name in (*L.ENTITY_ORDER, "books"):  # books twice: two files a night, each row repeated
        L.raw_ingest(spark, folder, lake, name)
    before = sorted(scan_raw(spark, lake, "books").collect(), key=repr)
    result = U.compact_raw(spark, lake, date(2024, 6, 1)).collect()
    assert all(row.files_after == 1 for row in result) and max(row.files_before for row in result) > 1
    assert max(row.ingestion_date for row in result) < date(2024, 6, 1)
    assert sorted(scan_raw(spark, lake, "books").collect(), key=repr) == before
    again = U.compact_raw(spark, lake, date(2024, 6, 1)).collect()
    assert all(row.files_before == row.files_after == 1 for row in again)


def test_erasure_clears_tables_and_log(spark, data_dir):
    # made up for the test: two log lines with a deleted customer's address, one of them malformed
    lake, folder = new_work_dir(spark, "test"), str(data_dir / "sf0.001")
    for name in L.ENTITY_ORDER:
        L.raw_ingest(spark, folder, lake, name)
        L.curate_stored(spark, lake, name, DEFAULT_RUN_TIME)
    L.features_stored(spark, lake, date(2025, 1, 1), DEFAULT_RUN_TIME)
    extract = read_extract(spark, folder, "customers").filter("email is not null")
    row = extract.first().asDict()
    gone = {**row, "email": " Gone@Example.com ", "deleted_at": NOON, "updated_at": datetime(2030, 1, 1, tzinfo=UTC)}
    customers = extract.filter("deleted_at is null").unionByName(spark.createDataFrame([gone], extract.schema))
    lines = ["1 - GONE@example.com  [x]", "gone@example.com", "not-gone@example.com gone@example.com.", ""]
    log = StoredTable(f"{lake}/log", ACCESS_LOG_DDL)
    log.append(spark.createDataFrame([(i, "f", NOON, line) for i, line in enumerate(lines)], ACCESS_LOG_DDL))
    receipt = U.erase_customers(spark, lake, log, customers).collect()
    assert [(r.customer_id, r.log_lines) for r in receipt] == [(row["customer_id"], 2)]
    cleaned = log.read(spark).orderBy("seq_no").collect()
    assert [r.line for r in cleaned] == ["1 - -  [x]", "-", lines[2], ""]
    own_rows = f"customer_id = '{row['customer_id']}'"
    assert scan_raw(spark, lake, "customers").filter(own_rows).isEmpty()
    assert U.erase_customers(spark, lake, log, customers).collect() == []
    L.raw_ingest(spark, folder, lake, "customers")  # the raw layer is filled again
    assert [r.customer_id for r in U.erase_customers(spark, lake, log, customers).collect()] == [row["customer_id"]]
    assert scan_raw(spark, lake, "customers").filter(own_rows).isEmpty()


def test_import_adds_each_new_order_once(spark):
    # made-up customers, books and orders
    customers = spark.createDataFrame([("k2", "a@x"), ("k1", "a@x"), ("k3", "b@x")], "customer_id string, email string")
    books = spark.createDataFrame([("b1", "1"), ("b2", "2")], "book_id string, isbn string")
    work = new_work_dir(spark, "test")
    orders = "order_id string, customer_id string, order_status string, total_amount decimal(12,2), order_timestamp timestamp"
    spark.createDataFrame(
        [("t1", "k2", "paid", Decimal(10), NOON), ("t2", "k3", "shipped", Decimal(10), NOON)], orders
    ).write.parquet(f"{work}/orders")
    spark.createDataFrame([("t1", "b1", 1)], "order_id string, book_id string, quantity int").write.parquet(f"{work}/lines")
    one, bad = [("1", 2)], [("1", 1), (None, 1)]
    batch = spark.createDataFrame(
        [("o1", "a@x", Decimal(10), NOON, one), ("o2", "b@x", Decimal(10), NOON, one), ("o3", "b@x", Decimal(10), NOON, one),
         ("o4", None, Decimal(5), NOON, one), ("o5", "b@x", Decimal(5), NOON, bad), ("o6", "b@x", Decimal(5), NOON, None),
         ("o7", "b@x", Decimal(5), NOON, one)],
        "order_id string, email string, total_amount decimal(12,2), order_timestamp timestamp, lines array<struct<isbn string, quantity int>>",
    )

    def run(number):
        result = import_orders(batch, f"{work}/orders", f"{work}/lines", customers, books, f"{work}/outcomes{number}")
        return {row.order_id: (row.customer_id, row.outcome) for row in result.collect()}

    first = run(1)
    assert first == {
        "o1": ("k1", "exists"), "o2": ("k3", "inserted"), "o3": ("k3", "exists"), "o4": (None, "unknown_customer"),
        "o5": ("k3", "unknown_book"), "o6": ("k3", "unknown_book"), "o7": ("k3", "inserted"),
    }
    assert "inserted" not in {outcome for _, outcome in run(2).values()}
    assert spark.read.parquet(f"{work}/lines").count() == 3 and spark.read.parquet(f"{work}/orders").count() == 4


def test_export_job_lands_only_the_export(spark, data_dir):
    landed = upkeep.raw_export_ingest(spark, str(data_dir / "odd"))
    assert {row.source_table for row in landed.select("source_table").distinct().collect()} == {"orders"}
