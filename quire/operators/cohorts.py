"""Customer selections: by pattern, by their orders, by rank, and seeded samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.operators.ranking import global_position


def cohort_filter(df: DataFrame, column: str, wanted: str | Sequence[str]) -> DataFrame:
    """Rows whose column matches a SQL LIKE pattern, or equals one of several values (case-sensitive)."""
    key = F.col(column)
    return df.filter(key.like(wanted) if isinstance(wanted, str) else key.isin(list(wanted)))


def customers_with_matching_order(customers: DataFrame, orders: DataFrame, condition: Column) -> DataFrame:
    """Customers with at least one order meeting ``condition``; each once."""
    return customers.join(orders.filter(condition).select("customer_id"), "customer_id", "left_semi")


def customers_without_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers no order refers to, whatever its status or version."""
    refs = orders.select("customer_id").filter(F.col("customer_id").isNotNull())
    return customers.join(refs, "customer_id", "left_anti")


def customers_below_order_count(customers: DataFrame, orders: DataFrame, n: int) -> DataFrame:
    """Customers with fewer than n distinct orders, those with none included."""
    counts = (
        orders.filter(F.col("customer_id").isNotNull())
        .select("customer_id", "order_id").distinct()
        .groupBy("customer_id").agg(F.count(F.lit(1)).alias("order_count"))
    )
    return (
        customers.select("customer_id")
        .join(counts, "customer_id", "left")
        .select("customer_id", F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"))
        .filter(F.col("order_count") < n)
    )


def rank_segments(df: DataFrame, order: Sequence[Column], cutoffs: Sequence[tuple[int, str]], otherwise: str) -> DataFrame:
    """Band rows by their position in a total order: rank <= cutoff gets that band."""
    ranked = global_position(df, order, "rank")
    band = None
    for limit, name in cutoffs:
        band = (F.when(F.col("rank") <= limit, name) if band is None else band.when(F.col("rank") <= limit, name))
    return ranked.withColumn("segment", band.otherwise(otherwise) if band is not None else F.lit(otherwise))


def sample_per_key(df: DataFrame, key: str, row_id: Sequence[str], k: int, seed: int) -> DataFrame:
    """Up to k distinct rows per key, chosen by a seeded hash: repeatable on any partitioning.

    ``row_number() <= k`` lets Spark keep only k rows per key on each side of the
    shuffle, so a key with very many rows never travels whole.
    """
    draw = F.xxhash64(F.lit(seed), F.col(key), *[F.col(c) for c in row_id])
    w = Window.partitionBy(key).orderBy(draw, *row_id)
    return df.withColumn("_draw", F.row_number().over(w)).filter(F.col("_draw") <= k).drop("_draw")
