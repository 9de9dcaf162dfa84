"""Validation report, audits, cohorts and write-time changes on small tables made up for the tests."""

from __future__ import annotations

import random
import statistics
from collections import Counter
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quire.entities import entity
from quire.operators import cohorts, integrity, maintain, profile
from quire.operators.gates import conform_schema
from quire.plans.lake import snapshot_table

NOW = datetime(2025, 1, 1, tzinfo=timezone.utc)
OLD = datetime(2024, 1, 1, tzinfo=timezone.utc)


def rows_of(frame):
    return sorted((tuple(row) for row in frame.collect()), key=repr)


# ---------------------------------------------------------------- validation report


# ---------------------------------------------------------------- audits

def test_constraints_are_counted_row_by_row(spark):
    spec = entity("order_items")
    rows = [("i1", "o", "b", 1, Decimal(1)), ("i1", "o", "b", 1, Decimal(1)), ("i2", None, "b", 0, Decimal(-1)), (None, "o", "b", None, None)]
    table = spark.createDataFrame(rows, "order_item_id string, order_id string, book_id string, quantity int, unit_price decimal(10,2)")
    table = table.withColumns({"created_at": F.lit(OLD), "updated_at": F.lit(None).cast("timestamp")})
    found = {row.constraint_name: row.violations for row in integrity.constraint_counts(table, spec, "order_items").collect()}
    assert found == {
        "order_item_id not null": 1, "order_id not null": 1, "book_id not null": 0, "quantity not null": 1, "unit_price not null": 1,
        "created_at not null": 0, "updated_at not null": 4, "unit_price >= 0": 1, "quantity > 0": 1,
    }


def test_unique_violations_compare_exactly(spark):
    people = spark.createDataFrame([(1, "a@x"), (2, "a@x"), (3, "A@x"), (4, None), (5, None)], "id int, email string")
    found = integrity.unique_violations({"people": people}, [("people", "id"), ("people", "email")])
    assert rows_of(found) == [("people.email", "a@x", 2)]


# ---------------------------------------------------------------- write-time changes

def test_insert_if_absent_adds_each_new_key_once(spark):
    ddl = "customer_id string, email string"
    target = spark.createDataFrame([("t1", "a"), ("t2", "a"), ("t3", None)], ddl)
    batch = spark.createDataFrame([("b1", "a"), ("b2", "B"), ("b3", "B"), ("b4", None), ("b5", None), ("b6", "A")], ddl)
    loaded = maintain.insert_if_absent(target, batch, "email")
    found = rows_of(loaded)
    assert [row for row in found if row[2] == "target"] == [("t1", "a", "target"), ("t2", "a", "target"), ("t3", None, "target")]
    assert sorted(row[1] or "" for row in found if row[2] == "batch") == ["", "", "A", "B"]
    again = maintain.insert_if_absent(loaded.drop("origin"), batch.filter("email is not null"), "email")
    assert again.filter("origin = 'batch'").isEmpty()


def test_updates_stamp_matched_rows_only(spark):
    target = spark.createDataFrame([("b1", None, OLD), ("b2", "x", OLD), ("b3", "y", None)], "book_id string, category string, updated_at timestamp")
    changes = spark.createDataFrame([("b1", "new", OLD), ("b2", None, OLD), ("b9", "z", OLD)], target.schema)
    found = maintain.update_and_touch(target, changes, "book_id", ["category"], NOW).select("book_id", "category", F.col("updated_at") == F.lit(NOW), "touched")
    assert rows_of(found) == [("b1", "new", True, True), ("b2", None, True, True), ("b3", "y", None, False)]


def test_deletes_cascade_to_lines_of_deleted_orders_only(spark):
    orders = spark.createDataFrame([("o1",), ("o2",)], "order_id string")
    lines = spark.createDataFrame([("i1", "o1"), ("i2", "o1"), ("i3", "o2"), ("i4", "unknown"), ("i5", None)], "item string, order_id string")
    kept, left = maintain.cascade_delete(orders, lines, spark.createDataFrame([("o1",), ("o1",), ("o9",)], "order_id string"))
    assert rows_of(kept) == [("o2",)] and {row.item for row in left.collect()} == {"i3", "i4", "i5"}


def test_defaults_fill_omitted_columns_only(spark):
    batch = spark.createDataFrame([("c1", None), ("c1", None)], "customer_id string, total_amount decimal(12,2)")
    defaults = {"order_status": "pending", "created_at": "run_time", "total_amount": 0}
    found = maintain.column_defaults(batch, "orders", defaults, NOW)
    assert found.columns == entity("orders").column_names
    first, second = found.select("*", (F.col("created_at") == F.lit(NOW)).alias("now")).collect()
    assert first.order_id != second.order_id and len(first.order_id) == 36
    assert (first.order_status, first.total_amount, first.deleted_at, first.now) == ("pending", None, None, True)


def test_conformed_rows_have_the_declared_columns(spark):
    names = entity("order_items").column_names
    loose = spark.createDataFrame([("extra", *range(len(names)))], ", ".join(["note string", *(f"{name} int" for name in reversed(names))]))
    found = conform_schema(loose, "order_items")
    assert found.columns == names and tuple(found.first()) == tuple(reversed(range(len(names))))
    with pytest.raises(ValueError, match="lacks declared columns"):
        conform_schema(loose.drop(names[0]), "order_items")


# ---------------------------------------------------------------- histories


# ---------------------------------------------------------------- cohorts and first rows

def test_matching_customers_come_once(spark):
    customers = spark.createDataFrame([("a",), ("b",), ("c",)], "customer_id string")
    orders = spark.createDataFrame([("a", 5), ("a", 9), ("b", 1), (None, 9), ("c", None)], "customer_id string, amount int")
    assert rows_of(cohorts.customers_with_matching_order(customers, orders, F.col("amount") >= 5)) == [("a",)]


def test_ranks_follow_the_order(spark):
    people = spark.createDataFrame([(n, f"m{n * 7 % 50:02}") for n in range(50)], "id int, email string").repartition(5)
    found = cohorts.rank_segments(people, [F.desc("email"), F.asc("id")], [(2, "top"), (5, "next")], "rest")
    expected = sorted(((n, f"m{n * 7 % 50:02}") for n in range(50)), key=lambda row: row[1], reverse=True)
    ranks = {row.id: (row["rank"], row.segment) for row in found.collect()}
    assert ranks == {n: (at, "top" if at < 3 else "next" if at < 6 else "rest") for at, (n, _) in enumerate(expected, 1)}


def test_samples_are_repeatable_rows_of_each_key(spark):
    lines = [(f"o{n % 5}", n) for n in range(60)] + [("lone", 1)]
    table = spark.createDataFrame(lines, "order_id string, book int")
    first = rows_of(cohorts.sample_per_key(table, "order_id", ["book"], 3, 42))
    assert first == rows_of(cohorts.sample_per_key(table.repartition(7), "order_id", ["book"], 3, 42))
    assert Counter(key for key, _ in first) == {"lone": 1} | {f"o{n}": 3 for n in range(5)} and set(first) <= set(lines)
    assert first != rows_of(cohorts.sample_per_key(table, "order_id", ["book"], 3, 43))


def test_preview_is_the_first_page(spark):
    table = spark.range(50).selectExpr("id", "50 - id as place", "'x' as other").repartition(4)
    assert [tuple(row) for row in profile.preview(table, ["id", "place"], ["place"], 3).collect()] == [(49, 1), (48, 2), (47, 3)]
