"""Whole-table versions of the source database's write-time maintenance.

The database applies these per row on write. Here they transform whole
tables and return DataFrames; none overwrites a path it reads.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.entities import entity


def line_total(order_items: DataFrame) -> DataFrame:
    """Recompute quantity × unit_price as decimal(12,2); NULL when a factor is NULL or it overflows."""
    product = F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")
    recomputed = product.try_cast("decimal(12,2)")
    return order_items.select(
        "order_item_id", "order_id", "book_id", "quantity", "unit_price",
        recomputed.alias("line_total"),
        F.col("line_total").alias("given_line_total"),
    ).withColumn(
        "differs",
        F.when(
            F.col("line_total").isNotNull() & F.col("given_line_total").isNotNull(),
            F.col("line_total") != F.col("given_line_total"),
        ),
    )


# Column defaults of the source's orders table.
ORDER_DEFAULTS: Mapping[str, object] = {
    "order_status": "pending",
    "total_amount": "0.00",
    "created_at": "run_time",
    "updated_at": "run_time",
    "deleted_at": None,
}


def column_defaults(batch: DataFrame, entity_name: str, defaults: Mapping[str, object], run_time: datetime) -> DataFrame:
    """Fill the entity columns a batch omits with their defaults.

    A column present in the batch is never filled, even where it is NULL. A
    missing key column gets a new random UUID per row.
    """
    spec = entity(entity_name)
    types = dict(spec.columns)
    cols: list[Column] = []
    for name, typ in spec.columns:
        if name in batch.columns:
            cols.append(F.col(name).cast(typ).alias(name))
        elif name == spec.primary_key:
            cols.append(F.expr("uuid()").alias(name))
        else:
            value = defaults.get(name)
            lit = F.lit(run_time) if value == "run_time" else F.lit(value)
            cols.append(lit.cast(types[name]).alias(name))
    return batch.select(*cols)


def order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Each order's total as the sum of its lines' stored line_total; 0.00 without any."""
    sums = items.groupBy("order_id").agg(F.sum("line_total").alias("s"))
    return orders.select("order_id").join(sums, "order_id", "left").select(
        "order_id", F.coalesce("s", F.lit(0)).cast("decimal(22,2)").alias("computed_total")
    )


def order_total_reconciliation(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Header total against the value of the order's lines, classified."""
    sums = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")).alias("s"),
    )
    out = orders.select("order_id", F.col("total_amount").alias("header_total")).join(
        sums, "order_id", "left"
    )
    lines_total = F.coalesce("s", F.lit(0)).cast("decimal(22,2)")
    return (
        out.select(
            "order_id", "header_total",
            F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
            lines_total.alias("lines_total"),
        )
        .withColumn("difference", (F.col("header_total") - F.col("lines_total")).cast("decimal(23,2)"))
        .withColumn(
            "outcome",
            F.when(F.col("line_count") == 0, "no_lines")
            .when(F.col("difference") == 0, "match")
            .otherwise("mismatch"),
        )
    )


def update_and_touch(target: DataFrame, changes: DataFrame, key: str, columns: Sequence[str], now: datetime) -> DataFrame:
    """Apply keyed updates; every matched row gets ``updated_at = now``, overriding a supplied value.

    ``changes`` must hold at most one row per key.
    """
    incoming = changes.select(key, *[F.col(c).alias(f"_new_{c}") for c in columns]).withColumn(
        "_matched", F.lit(True)
    )
    joined = target.join(incoming, key, "left")
    matched = F.coalesce(F.col("_matched"), F.lit(False))
    updates = {c: F.when(matched, F.col(f"_new_{c}")).otherwise(F.col(c)) for c in columns}
    updates["updated_at"] = F.when(matched, F.lit(now).cast("timestamp")).otherwise(F.col("updated_at"))
    return (
        joined.withColumns(updates)
        .withColumn("touched", matched)
        .select(*target.columns, "touched")
    )


def insert_if_absent(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Idempotent load on a natural key: existing rows win, one row per new key.

    NULL keys never conflict, so batch rows with a NULL key are all added.
    ``origin`` tells target rows from added ones. One batch row per new key is
    chosen deterministically (the greatest by its other columns).
    """
    cols = target.columns
    new_keys = batch.filter(F.col(key).isNotNull()).join(
        target.select(key).filter(F.col(key).isNotNull()).distinct(), key, "left_anti"
    )
    rest = [c for c in cols if c != key]
    one_per_key = new_keys.groupBy(key).agg(F.max(F.struct(*rest)).alias("_r")).select(key, "_r.*")
    added = one_per_key.select(*cols).unionByName(batch.filter(F.col(key).isNull()).select(*cols))
    return target.select(*cols, F.lit("target").alias("origin")).unionByName(
        added.select(*cols, F.lit("batch").alias("origin"))
    )


def cascade_delete(orders: DataFrame, items: DataFrame, deleted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove the given orders and, as a cascading foreign key would, their lines.

    ``deleted`` holds the order_id values to remove. Lines of orders that do not
    exist at all are kept; only deletion cascades.
    """
    gone = deleted.select("order_id").distinct()
    return orders.join(gone, "order_id", "left_anti"), items.join(gone, "order_id", "left_anti")
