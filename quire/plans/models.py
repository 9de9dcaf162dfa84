"""Churn model, customer segments and identity clusters.

Models train with Spark ML on the cluster; only model parameters (a
coefficient vector, k centroids) ever reach the driver.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.text import phone_key
from quire.operators.graph import connected_components

# Numeric snapshot columns the churn model reads; the 60-day label is left out
# because it restates days_since_last_order.
MODEL_FEATURES = (
    "days_since_last_order", "days_as_customer", "total_orders", "total_spent",
    "avg_order_value", "distinct_books_purchased", "total_items_purchased",
)


def future_order_label(features: DataFrame, valid_orders: DataFrame, cutoff: date, horizon_days: int = 90) -> DataFrame:
    """Label 1 when the customer places no valid order in [cutoff, cutoff + horizon)."""
    start = F.lit(cutoff).cast("timestamp")
    end = F.lit(cutoff + timedelta(days=horizon_days)).cast("timestamp")
    buyers = valid_orders.filter(
        (F.col("order_timestamp") >= start) & (F.col("order_timestamp") < end)
    ).select("customer_id").distinct().withColumn("_bought", F.lit(True))
    return features.join(buyers, "customer_id", "left").withColumn(
        "label", F.when(F.col("_bought"), 0.0).otherwise(1.0)
    ).drop("_bought")


def _model_input(features: DataFrame) -> DataFrame:
    return features.select("customer_id", *[F.col(c).cast("double").alias(c) for c in MODEL_FEATURES])


def is_holdout(customer_id: str = "customer_id") -> F.Column:
    return F.substring(F.col(customer_id), -1, 1).isin("0", "1", "2")


def train_churn_model(labelled: DataFrame, model_path: str) -> tuple[PipelineModel, DataFrame]:
    """Fit standardized logistic regression on non-holdout rows, save it, report holdout quality."""
    data = _model_input(labelled).join(labelled.select("customer_id", "label"), "customer_id").na.fill(0.0)
    train, holdout = data.filter(~is_holdout()), data.filter(is_holdout())
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(MODEL_FEATURES), outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
        ]
    )
    model = pipeline.fit(train)
    model.write().overwrite().save(model_path)
    scored = model.transform(holdout)
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="rawPrediction", labelCol="label", metricName="areaUnderROC"
    ).evaluate(scored)
    stats = data.agg(
        F.count_if(~is_holdout()).alias("train_rows"),
        F.count_if(is_holdout()).alias("holdout_rows"),
        F.avg(F.when(is_holdout(), F.col("label"))).alias("holdout_positive_rate"),
    )
    report = stats.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                    for m in ("train_rows", "holdout_rows", "holdout_positive_rate")
                ],
                F.struct(F.lit("holdout_auc").alias("metric"), F.lit(float(auc)).alias("value")),
            )
        ).alias("r")
    ).select("r.*")
    return model, report


def score_churn(features: DataFrame, model_path: str) -> DataFrame:
    """Churn probability of every snapshot row from the stored model."""
    model = PipelineModel.load(model_path)
    scored = model.transform(_model_input(features).na.fill(0.0))
    return scored.select("customer_id", vector_to_array("probability")[1].alias("churn_probability"))


def standardized_behaviour(features: DataFrame) -> tuple[DataFrame, list[str]]:
    """Recency, frequency and log spend, each scaled to mean 0 and population std 1."""
    raw = features.select(
        "customer_id",
        F.col("days_since_last_order").cast("double").alias("recency"),
        F.col("total_orders").cast("double").alias("frequency"),
        F.log1p(F.col("total_spent").cast("double")).alias("monetary"),
    )
    cols = ["recency", "frequency", "monetary"]
    stats = raw.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    scaled = raw.select(
        "customer_id",
        *[
            (
                (F.col(c) - F.lit(stats[f"m_{c}"])) / F.lit(stats[f"s_{c}"])
                if stats[f"s_{c}"] not in (None, 0.0)
                else F.lit(0.0)
            ).alias(c)
            for c in cols
        ],
    )
    return scaled, cols


def _nearest(cols: list[str], centers: list[list[float]]) -> F.Column:
    dists = [
        sum(((F.col(c) - F.lit(center[j])) ** 2 for j, c in enumerate(cols)), F.lit(0.0))
        for center in centers
    ]
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    seg = F.lit(None).cast("int")
    for i in reversed(range(len(dists))):
        seg = F.when(dists[i] <= best + F.lit(1e-12), F.lit(i)).otherwise(seg)
    return seg


def stable_kmeans(points: DataFrame, cols: list[str], k: int = 4, seed: int = 7) -> DataFrame:
    """k-means segments where every point is nearest to its own segment's mean.

    Spark ML's k-means gives the starting centres; then assignment to the
    nearest mean and recomputation of the means repeat until no point moves,
    which is exactly the stability condition. Only k centres reach the driver.
    """
    vec = VectorAssembler(inputCols=cols, outputCol="v").transform(points)
    km = KMeans(k=k, seed=seed, featuresCol="v", maxIter=50, tol=0.0).fit(vec)
    centers = [list(map(float, c)) for c in km.clusterCenters()]
    assigned = points.withColumn("segment", _nearest(cols, centers)).checkpoint()
    while True:
        means = assigned.groupBy("segment").agg(*[F.avg(c).alias(c) for c in cols]).collect()
        by_seg = {r["segment"]: [r[c] for c in cols] for r in means}
        if len(by_seg) < len(centers):
            # Re-seed an empty segment with the point farthest from its centre.
            own_distance = F.lit(0.0)
            for seg, center in by_seg.items():
                d = sum(((F.col(c) - F.lit(center[j])) ** 2 for j, c in enumerate(cols)), F.lit(0.0))
                own_distance = F.when(F.col("segment") == seg, d).otherwise(own_distance)
            far = assigned.withColumn("_d", own_distance).orderBy(F.desc("_d"), "customer_id").first()
            for i in range(len(centers)):
                if i not in by_seg:
                    by_seg[i] = [far[c] for c in cols]
                    break
        new_centers = [by_seg[i] for i in range(len(centers))]
        moved = assigned.withColumn("_new", _nearest(cols, new_centers))
        changes = moved.filter(F.col("_new") != F.col("segment")).limit(1).count()
        assigned = moved.withColumn("segment", F.col("_new")).drop("_new").checkpoint()
        centers = new_centers
        if changes == 0:
            return assigned


def customer_segments(features: DataFrame, k: int = 4) -> DataFrame:
    points, cols = standardized_behaviour(features)
    return stable_kmeans(points, cols, k).select("customer_id", F.col("segment").cast("int"))


def identity_clusters(curated_customers: DataFrame) -> DataFrame:
    """Customers linked by equal e-mail or equal phone key, chained into clusters."""
    links = curated_customers.select(
        "customer_id", F.concat(F.lit("e:"), F.col("email")).alias("value")
    ).unionByName(
        curated_customers.select("customer_id", F.concat(F.lit("p:"), phone_key("phone")).alias("value"))
    )
    comps = connected_components(curated_customers.select("customer_id"), "customer_id", links)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(sizes, "component").select(
        "customer_id", F.col("component").alias("cluster_id"), "cluster_size"
    )

