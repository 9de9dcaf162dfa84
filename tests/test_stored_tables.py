"""Versioned tables: stops at every step, readers of old versions, merges that touch few files.

All rows are made up for the tests.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quire.operators.gates import curate, land
from quire.plans import lake as L
from quire.plans import upkeep as U
from quire.plans.shop import DEFAULT_RUN_TIME
from quire.session import new_work_dir
from quire.sources import tables
from quire.sources.layers import curated_table, raw_table, scan_curated, scan_raw
from quire.sources.tables import ConcurrentChange, StoredTable

NIGHT = datetime(2024, 3, 1, 2, tzinfo=timezone.utc)
ORDERS = (
    "order_id string, customer_id string, order_status string, total_amount decimal(12,2), order_timestamp timestamp, "
    "created_at timestamp, updated_at timestamp, deleted_at timestamp, extracted_at timestamp"
)


class Stopped(Exception):
    """Stands for a run that ends at this point."""


def table_of(spark, partition="part") -> StoredTable:
    return StoredTable(new_work_dir(spark, "test"), "id long, part string", partition)


def rows(spark, *pairs):
    return spark.createDataFrame(pairs, "id long, part string")


def content(frame):
    return sorted(tuple(row) for row in frame.collect())


@pytest.mark.parametrize("partition", ["part", None])
def test_versions_of_a_table(spark, partition):
    table = table_of(spark, partition)
    assert content(table.read(spark)) == [] and table.superseded(spark) == []
    table.append(rows(spark, (1, "a"), (2, "b")), nights=["x"])
    first = table.current(spark)
    table.append(rows(spark, (3, "b"), (3, "b")))
    assert table.current(spark).notes == {"nights": ["x"]}
    assert content(table.read(spark)) == [(1, "a"), (2, "b"), (3, "b"), (3, "b")]
    assert content(table.read(spark, version=first)) == [(1, "a"), (2, "b")]
    table.replace(table.read(spark).filter("id > 1"))
    assert content(table.read(spark)) == [(2, "b"), (3, "b"), (3, "b")]
    assert table.current(spark).notes == {} and len(table.superseded(spark)) == 2
    table.replace(rows(spark).limit(0))
    assert content(table.read(spark)) == []


def test_partitions_are_replaced_one_by_one(spark):
    table = table_of(spark)
    table.append(rows(spark, (1, "a"), (2, "b"), (3, "c d/é=1")))
    table.append(rows(spark, (4, "a"), (5, "d")))
    assert content(table.read(spark, ["a", "absent"])) == [(1, "a"), (4, "a")]
    table.replace_parts(rows(spark, (6, "a")), ["b"])
    assert content(table.read(spark)) == [(3, "c d/é=1"), (5, "d"), (6, "a")]
    assert len(table.superseded(spark)) == 3

    def refuse(written):
        assert content(written) == [(7, "d")]
        raise Stopped

    with pytest.raises(Stopped):
        table.replace_parts(rows(spark, (7, "d")), check=refuse)
    assert content(table.read(spark)) == [(3, "c d/é=1"), (5, "d"), (6, "a")]


def test_later_of_two_writers_fails(spark):
    table = table_of(spark)
    version = table.current(spark)
    table.append(rows(spark, (1, "a")))
    with pytest.raises(ConcurrentChange):
        table.append(rows(spark, (2, "a")), version)
    assert content(table.read(spark)) == [(1, "a")]


@pytest.fixture
def stop_before_version(monkeypatch):
    """Lets runs end just before their n-th table change becomes visible."""
    add = tables.Folder.add

    def stop(number: int) -> None:
        done = []

        def add_or_stop(folder, name, content):
            done.append(name)
            if len(done) == number:
                raise Stopped
            return add(folder, name, content)

        monkeypatch.setattr(tables.Folder, "add", add_or_stop)

    yield stop
    monkeypatch.undo()


def order(number, version=0, status="paid", night=0, amount=5):
    at = NIGHT - timedelta(days=9) + timedelta(hours=version)
    return f"o{number}", "c", status, Decimal(amount), at, at, at, None, NIGHT + timedelta(days=night)


def extract_of(spark, orders) -> str:
    folder = new_work_dir(spark, "extract")
    spark.createDataFrame(orders, ORDERS).write.parquet(f"{folder}/book_orders.parquet")
    return folder


def test_stopped_compaction_loses_and_doubles_nothing(spark, stop_before_version):
    lake = new_work_dir(spark, "test")
    landed = land(spark.createDataFrame([order(n) for n in range(30)], ORDERS), "orders").repartition(3)
    raw_table(lake, "orders").append(landed)
    stop_before_version(1)
    with pytest.raises(Stopped):
        U.compact_raw(spark, lake, date(2025, 1, 1))
    stop_before_version(0)
    raw_table(lake, "orders").append(landed)  # rows landed between the stop and the next run
    report = U.compact_raw(spark, lake, date(2025, 1, 1)).collect()
    assert [(row.rows, row.files_before, row.files_after) for row in report] == [(60, 6, 1)]
    assert scan_raw(spark, lake, "orders").groupBy("order_id").count().filter("count != 2").isEmpty()


def test_stopped_hard_deletes_are_repeated(spark, stop_before_version):
    items = "order_item_id string, order_id string, book_id string, quantity int, unit_price decimal(10,2), line_total decimal(12,2), created_at timestamp, updated_at timestamp, extracted_at timestamp"
    lines = [(f"i{n}", f"o{n}", "b", 1, Decimal(1), None, NIGHT, NIGHT, NIGHT) for n in range(4)]
    for stop in (1, 2):
        lake = new_work_dir(spark, "test")
        for name, frame in (("orders", spark.createDataFrame([order(n) for n in range(3)], ORDERS)), ("order_items", spark.createDataFrame(lines, items))):
            curated_table(lake, name).replace(curate(land(frame, name), name, DEFAULT_RUN_TIME))
        export = spark.createDataFrame([("o0",), ("o1",)], "order_id string")
        stop_before_version(stop)
        with pytest.raises(Stopped):
            U.propagate_hard_deletes(spark, lake, export)
        stop_before_version(0)
        assert [row.order_id for row in U.propagate_hard_deletes(spark, lake, export).collect()] == ["o2"]
        assert {row.order_id for row in scan_curated(spark, lake, "orders").collect()} == {"o0", "o1"}
        assert {row.order_id for row in scan_curated(spark, lake, "order_items").collect()} == {"o0", "o1", "o3"}


def test_nights_land_once_whatever_stops(spark, data_dir, stop_before_version):
    source, lake = str(data_dir / "sf0.001"), new_work_dir(spark, "test")
    for stop, up_to in ((1, date(2023, 6, 1)), (3, date(2023, 6, 1)), (0, date(2024, 1, 1)), (4, None), (0, None), (1, None)):
        stop_before_version(stop)
        try:
            L.raw_incremental_ingest(spark, source, lake, up_to)
        except Stopped:
            pass
    stop_before_version(0)
    whole = new_work_dir(spark, "test")
    for name in L.ENTITY_ORDER:
        L.raw_ingest(spark, source, whole, name)
    assert content(L.raw_night_counts(spark, lake)) == content(L.raw_night_counts(spark, whole))


def merged_orders(spark, lake):
    return content(scan_curated(spark, lake, "orders").drop("curated_timestamp", "curated_date"))


def test_order_merge_equals_rebuild_and_rewrites_touched_buckets_only(spark, stop_before_version):
    orders = [order(n) for n in range(400)] + [order(400, 0, "void")]
    orders += [order(1, 5, "shipped", 1), order(2, 5, "paid", 1, amount=-1), order(400, 2, "paid", 1)]
    orders += [order(2, 3, "paid", 2), order(1, 5, "shipped", 2), order(900, 1, "paid", 2)]  # late, repeated, new
    source, lake = extract_of(spark, orders), new_work_dir(spark, "test")
    curated, files = curated_table(lake, "orders", "bucket"), []
    for night in range(3):
        for stop in (1, 2, 0, 0):  # stopped before either table changes, then run twice
            stop_before_version(stop)
            try:
                L.curated_orders_merge(spark, source, lake, DEFAULT_RUN_TIME, (NIGHT + timedelta(days=night)).date())
            except Stopped:
                pass
        files.append(set(curated.read(spark).inputFiles()))
        seen = spark.createDataFrame([row for row in orders if row[-1] <= NIGHT + timedelta(days=night)], ORDERS)
        rebuilt = curate(land(seen, "orders"), "orders", DEFAULT_RUN_TIME).drop("curated_timestamp", "curated_date")
        assert merged_orders(spark, lake) == content(rebuilt)
    for before, after in zip(files, files[1:], strict=False):
        assert len(before - after) <= 3 < len(before & after)


def test_full_rebuild_and_merge_take_turns(spark):
    source, lake = extract_of(spark, [order(n, night=n % 2) for n in range(9)]), new_work_dir(spark, "test")
    L.curated_orders_merge(spark, source, lake, DEFAULT_RUN_TIME, NIGHT.date())
    L.raw_ingest(spark, source, lake, "orders")
    L.curate_stored(spark, lake, "orders", DEFAULT_RUN_TIME)
    rebuilt = merged_orders(spark, lake)
    L.curated_orders_merge(spark, source, lake, DEFAULT_RUN_TIME)
    assert merged_orders(spark, lake) == rebuilt and len(rebuilt) == 9


def test_repeated_nightly_run(spark, data_dir):
    source, lake = str(data_dir / "sf0.001"), new_work_dir(spark, "test")
    old = L.snapshot_table(lake)
    lineage = ["ingestion_timestamp", "curated_timestamp", "curated_date"]

    def state():
        curated = [content(scan_curated(spark, lake, name).drop(*lineage)) for name in L.ENTITY_ORDER]
        return [scan_raw(spark, lake, name).count() for name in L.ENTITY_ORDER], curated

    first = L.nightly_lake_refresh(spark, source, lake, DEFAULT_RUN_TIME)
    before, snapshot = state(), content(first.drop("feature_timestamp"))
    old.append(first.withColumn("snapshot_date", F.lit(date(2024, 12, 1))))
    second = L.nightly_lake_refresh(spark, source, lake, DEFAULT_RUN_TIME + timedelta(hours=1))
    after = state()
    assert after == ([2 * count for count in before[0]], before[1])
    assert content(second.drop("feature_timestamp")) == snapshot
    assert old.read(spark, ["2024-12-01"]).count() == len(snapshot)
