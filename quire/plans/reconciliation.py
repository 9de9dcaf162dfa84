"""Comparison of the lake with what the source holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.entities import entity
from quire.operators.gates import cast_to_entity


def reconcile_orders(newest: DataFrame, exported: DataFrame) -> DataFrame:
    """Orders whose newest state in the lake differs from a full text export of the source.

    Of several exported rows for an order, those with the greatest ``updated_at`` count, and a
    column differs only if it does in all of them. Text that can't be converted tells nothing,
    so it is no difference.
    """
    spec = entity("orders")
    compared = [name for name in spec.column_names if name != "order_id"]
    converted = dict(zip(spec.column_names, cast_to_entity(exported, spec), strict=True))
    source = exported.filter("order_id is not null").distinct().select(
        "order_id",
        F.lit(True).alias("_exported"),
        *[
            F.struct(
                converted[name].alias("value"),
                (converted[name].isNull() & (F.coalesce(F.length(name), F.lit(0)) > 0)).alias("unreadable"),
            ).alias(f"_{name}")
            for name in compared
        ],
    )
    lake = newest.filter("order_id is not null").select("order_id", *compared, F.lit(True).alias("_stored"))
    same = [(F.col(f"_{name}.unreadable") | F.col(name).eqNullSafe(F.col(f"_{name}.value"))).alias(name) for name in compared]
    # rows of the same time are merged first; the latest time is then unique in each order
    per_time = (
        lake.join(source, "order_id", "full")
        .select("order_id", "_stored", "_exported", F.col("updated_at").alias("_lake_time"), F.col("_updated_at.value").alias("_time"), *same)
        .groupBy("order_id", "_time")
        .agg(*[F.max(name).alias(name) for name in ("_stored", "_exported", "_lake_time", *compared)])
    )
    state = per_time.groupBy("order_id").agg(
        F.max(F.struct("_time", "_stored", "_exported", "_lake_time", *compared)).alias("s")
    ).select("order_id", "s.*")
    both = F.col("_stored").isNotNull() & F.col("_exported").isNotNull()
    names = F.array_join(F.array(*[F.when(~F.col(name), F.lit(name)) for name in compared]), ",")
    difference = (
        F.when(F.col("_stored").isNull(), "missing_in_lake")
        .when(F.col("_exported").isNull(), "missing_in_source")
        .when(F.col("_time") > F.col("_lake_time"), "outdated")
        .when(names != "", "different")
    )
    return state.select(
        "order_id",
        difference.alias("difference"),
        F.when(both, names).alias("differing_columns"),
        F.col("_lake_time").alias("lake_updated_at"),
        F.col("_time").alias("source_updated_at"),
    ).filter("difference is not null")
