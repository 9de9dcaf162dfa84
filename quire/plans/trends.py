"""What the history of feature snapshots tells: drift of the features, and spend to expect."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.plans.models import MODEL_FEATURES

SPEND_DAYS = 180


def feature_drift(snapshots: DataFrame) -> DataFrame:
    """Greatest gap between each feature's distributions in a monthly snapshot and the one before.

    Equal values are counted first. Their running shares are then built within ranges of
    values and joined by one total per range, so no task sorts a whole snapshot.
    """
    values = F.explode(
        F.array(*[F.struct(F.lit(name).alias("feature"), F.col(name).cast("double").alias("x")) for name in MODEL_FEATURES])
    )
    counted = snapshots.select("snapshot_date", values.alias("v")).groupBy("snapshot_date", "v.feature", "v.x").count()
    # each snapshot is the newer side of its own month and the older side of the next
    none = F.lit(0).cast("long")
    sides = counted.select("snapshot_date", "feature", "x", F.col("count").alias("new"), none.alias("old")).unionByName(
        counted.select(F.add_months("snapshot_date", 1).alias("snapshot_date"), "feature", "x", none.alias("new"), F.col("count").alias("old"))
    )
    months = ["snapshot_date", "feature"]
    merged = sides.groupBy(*months, "x").agg(F.sum("new").alias("new"), F.sum("old").alias("old"))
    merged = merged.withColumn("range", F.floor(F.asinh("x") * 64))

    def known(side: str) -> F.Column:
        return F.when(F.col("x").isNotNull(), F.col(side))

    def mean(side: str) -> F.Column:
        return F.sum(F.col("x") * F.col(side)) / F.nullif(F.sum(known(side)), F.lit(0))

    totals = merged.groupBy(months).agg(
        F.sum("new").alias("customers"), F.sum("old").alias("previous_customers"),
        F.sum(known("new")).alias("n_new"), F.sum(known("old")).alias("n_old"),
        mean("new").alias("mean"), mean("old").alias("previous_mean"),
    ).filter("customers > 0 and previous_customers > 0")

    valued = merged.filter("x is not null")
    by_range = Window.partitionBy(months).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    earlier = valued.groupBy(*months, "range").agg(F.sum("new").alias("a"), F.sum("old").alias("b")).select(
        *months, "range", *[F.coalesce(F.sum(c).over(by_range), none).alias(f"before_{c}") for c in ("a", "b")]
    )
    inside = Window.partitionBy(*months, "range").orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
    running = valued.select(*months, "range", F.sum("new").over(inside).alias("a"), F.sum("old").over(inside).alias("b"))
    shares = [(F.col(f"before_{c}") + F.col(c)) / F.nullif(F.col(n), F.lit(0)) for c, n in (("a", "n_new"), ("b", "n_old"))]
    drift = (
        running.join(earlier, [*months, "range"])
        .join(totals.select(*months, "n_new", "n_old"), months)
        .groupBy(months)
        .agg(F.max(F.abs(shares[0] - shares[1])).alias("drift"))
    )
    return totals.join(drift, months, "left").select(
        "snapshot_date", "feature", "customers", "previous_customers", "drift", "mean", "previous_mean"
    )


def spend_after(valid_orders: DataFrame, dates: Sequence[date], days: int = SPEND_DAYS) -> DataFrame:
    """Each customer's ``spend`` from each date until so many days later; no row if none."""
    starts = F.array(*[F.lit(day) for day in dates])
    end = F.expr(f"make_dt_interval({days})")

    def covers(day: F.Column) -> F.Column:
        start = day.cast("timestamp")
        return (F.col("order_timestamp") >= start) & (F.col("order_timestamp") < start + end)

    return (
        valid_orders.select("customer_id", "total_amount", F.explode(F.filter(starts, covers)).alias("snapshot_date"))
        .groupBy("snapshot_date", "customer_id")
        .agg(F.sum("total_amount").cast("double").alias("spend"))
    )


def expected_spend(snapshots: DataFrame, known_orders: DataFrame, snapshot: date) -> DataFrame:
    """Predicted spend of the snapshot's customers over the next 180 days.

    A random forest learns from the snapshots whose 180 days had passed by then and the
    spend that followed; ``known_orders`` must hold nothing extracted later. Its
    predictions are means of past spends, so never negative. Without such history, 0.
    """
    now = snapshots.filter(F.col("snapshot_date") == F.lit(snapshot))
    past = [row[0] for row in snapshots.select("snapshot_date").distinct().collect()]  # one per month
    past = sorted(day for day in past if day + timedelta(days=SPEND_DAYS) <= snapshot)
    inputs = ["snapshot_date", "customer_id", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in MODEL_FEATURES]]
    if not past:
        return now.select("customer_id", "snapshot_date", F.lit(0.0).alias("expected_spend"))
    history = (
        snapshots.filter(F.col("snapshot_date").isin(past))
        .select(inputs)
        .join(spend_after(known_orders, past), ["snapshot_date", "customer_id"], "left")
        .fillna(0.0, ["spend"])
    )
    forest = RandomForestRegressor(labelCol="spend", numTrees=30, maxDepth=6, minInstancesPerNode=10, seed=7)
    model = Pipeline(stages=[VectorAssembler(inputCols=list(MODEL_FEATURES), outputCol="features"), forest]).fit(history)
    return model.transform(now.select(inputs)).select("customer_id", "snapshot_date", F.col("prediction").alias("expected_spend"))
