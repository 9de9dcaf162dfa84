"""Table profiles and the feature-table validation report.

The column profile folds a table into one row per (column, value) with a
count, with map-side combining, and derives null counts, distinct counts and
numeric moments from those rows: one scan and one shuffle however many
columns the table has.

The validation report rests on partial profiles per snapshot, which add up. They can be
stored, so that a new snapshot costs one pass over its own rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.sources.tables import StoredTable

NUMERIC = (T.IntegerType, T.LongType, T.ShortType, T.ByteType, T.DecimalType, T.FloatType, T.DoubleType)


def is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, NUMERIC)


def _sample_stddev(n, s1, s2):
    var = (s2 - s1 * s1 / n) / (n - 1)
    return F.when(n >= 2, F.sqrt(F.greatest(var, F.lit(0.0))))


def table_profile(df: DataFrame) -> DataFrame:
    """Per column: type, nulls, null percentage, exact distinct count and numeric summary."""
    fields = df.schema.fields
    cells = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(i).alias("pos"),
                    F.col(f.name).cast("string").alias("value"),
                    (F.col(f.name).cast("double") if is_numeric(f.dataType) else F.lit(None).cast("double")).alias("num"),
                )
                for i, f in enumerate(fields)
            ]
        )
    ).alias("cell")
    values = (
        df.select(cells)
        .select("cell.*")
        .groupBy("pos", "value")
        .agg(F.count(F.lit(1)).alias("n"), F.first("num").alias("num"))
    )
    n = F.col("n")
    per_column = values.groupBy("pos").agg(
        F.sum(n).alias("rows"),
        F.sum(F.when(F.col("value").isNull(), n).otherwise(0)).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.sum(F.when(F.col("num").isNotNull(), n)).alias("k"),
        F.sum(F.col("num") * n).alias("s1"),
        F.sum(F.col("num") * F.col("num") * n).alias("s2"),
        F.min("num").alias("min"),
        F.max("num").alias("max"),
    )
    spark = df.sparkSession
    meta = spark.createDataFrame(
        [(i, f.name, f.dataType.simpleString(), is_numeric(f.dataType)) for i, f in enumerate(fields)],
        "pos int, column_name string, data_type string, numeric boolean",
    )
    k = F.col("k").cast("double")
    numeric = F.col("numeric")
    return meta.join(per_column, "pos", "left").orderBy("pos").select(
        "column_name",
        "data_type",
        F.coalesce("null_count", F.lit(0)).cast("bigint").alias("null_count"),
        F.when(F.col("rows") > 0, 100.0 * F.col("null_count") / F.col("rows")).alias("null_pct"),
        F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"),
        F.when(numeric, F.col("s1") / k).alias("mean"),
        F.when(numeric, _sample_stddev(k, F.col("s1"), F.col("s2"))).alias("stddev"),
        F.when(numeric, F.col("min")).alias("min"),
        F.when(numeric, F.col("max")).alias("max"),
    )


CLASS_MEAN_COLUMNS = (
    "days_since_last_order", "days_as_customer", "total_orders", "total_spent",
    "avg_order_value", "distinct_books_purchased", "total_items_purchased",
)
LABEL = "churn_label_60d"
SNAPSHOT = "snapshot_date"
KEYS = ("customer_id", SNAPSHOT)
CATEGORICAL = ("city", "country", "preferred_category")

#: What a snapshot adds to the report: ``n`` values with their mean, sum of squared deviations, least and greatest.
PARTS_DDL = (
    "snapshot_date date, kind string, column_name string, key string, n bigint, mean double, m2 double, low double, high double"
)


def _numeric_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, (T.IntegerType, T.LongType, T.DecimalType))]


def _part(kind: str, column: str | Column | None, key: Column | None, n: Column, *numbers: Column) -> Column:
    """A row of ``PARTS_DDL`` but for its snapshot."""
    texts = F.lit(kind), column if isinstance(column, Column) else F.lit(column), F.lit(None) if key is None else key
    values = [*texts, n, *numbers, *[F.lit(None)] * (4 - len(numbers))]
    types = ["string"] * 3 + ["bigint"] + ["double"] * 4
    names = [column.split()[0] for column in PARTS_DDL.split(", ")[1:]]
    return F.struct(*(value.cast(kind).alias(name) for value, kind, name in zip(values, types, names, strict=True)))


def profile_snapshots(features: DataFrame) -> DataFrame:
    """Partial counts and moments of each snapshot, in ``PARTS_DDL``; those of several snapshots add up."""
    schema, number = features.schema, F.col("_rows")
    aggregates, parts = [F.count("*").alias("_rows")], [_part("rows", None, None, number)]
    for i, name in enumerate(schema.names):
        aggregates.append(F.count(name).alias(f"_known_{i}"))
        parts.append(_part("nulls", name, None, number - F.col(f"_known_{i}")))
        if name in _numeric_columns(schema):
            x = F.col(name).cast("double")
            aggregates += [f(x).alias(f"_{n}_{i}") for f, n in ((F.avg, "mean"), (F.var_pop, "var"), (F.min, "min"), (F.max, "max"))]
            known, mean, var, low, high = (F.col(f"_{n}_{i}") for n in ("known", "mean", "var", "min", "max"))
            parts.append(_part("numeric", name, None, known, mean, var * known, low, high))
    columns = features.groupBy(SNAPSHOT).agg(*aggregates).select(SNAPSHOT, F.inline(F.array(*parts)))

    cells = F.array(*(F.struct(F.lit(name).alias("name"), F.col(name).cast("string").alias("value")) for name in (LABEL, *CATEGORICAL)))
    values = features.select(SNAPSHOT, F.inline(cells)).groupBy(SNAPSHOT, "name", "value").count()
    values = values.select(SNAPSHOT, F.inline(F.array(_part("value", F.col("name"), F.col("value"), F.col("count")))))

    means = [(F.count(name).alias(f"_n_{name}"), F.avg(F.col(name).cast("double")).alias(f"_mean_{name}")) for name in CLASS_MEAN_COLUMNS]
    classes = features.groupBy(SNAPSHOT, LABEL).agg(*(column for pair in means for column in pair))
    parts = [_part("class_mean", f"avg_{name}", F.col(LABEL), F.col(f"_n_{name}"), F.col(f"_mean_{name}")) for name in CLASS_MEAN_COLUMNS]
    classes = classes.select(SNAPSHOT, F.inline(F.array(*parts)))

    repeated = features.groupBy(*KEYS).count().filter("count > 1").groupBy(SNAPSHOT).agg(F.count("*").alias("keys"))
    repeated = repeated.select(SNAPSHOT, F.inline(F.array(_part("duplicates", ",".join(KEYS), None, F.col("keys")))))
    return columns.union(values).union(classes).union(repeated)


def validation_report(parts: DataFrame, schema: T.StructType, top_k: int = 20) -> DataFrame:
    """The report on all snapshots whose partial profiles are given; ``schema`` is that of the features.

    Returns ``check``, ``column_name``, ``metric`` and ``value``: shape, label balance, nulls,
    duplicate keys, numeric summaries, frequent values and class means. Without snapshots,
    counts are 0 and all else is null.
    """
    group = ["kind", "column_name", "key"]
    mean = (F.sum(F.col("n") * F.col("mean")).over(Window.partitionBy(*group)) / F.sum("n").over(Window.partitionBy(*group)))
    merged = (
        parts.withColumn("_mean", mean)
        .groupBy(*group)
        .agg(
            F.sum("n").alias("n"),
            F.max("_mean").alias("mean"),
            F.sum(F.col("m2") + F.col("n") * (F.col("mean") - F.col("_mean")) ** 2).alias("m2"),
            F.min("low").alias("min"),
            F.max("high").alias("max"),
        )
        .checkpoint()  # a few rows per column, value and label
    )
    count = F.coalesce("n", F.lit(0)).cast("double")
    measures = {
        "count": count, "rows": count, "keys": count, "columns": F.lit(float(len(schema))),
        "percent": F.when(F.col("_rows") > 0, 100.0 * count / F.col("_rows")),
        "mean": F.col("mean"), "stddev": F.when(F.col("n") > 1, F.sqrt(F.col("m2") / (F.col("n") - 1))),
        "min": F.col("min"), "max": F.col("max"),
    }
    wanted = [("shape", None, "rows", "rows"), ("shape", None, "columns", "rows"), ("duplicates", ",".join(KEYS), "keys", "duplicates")]
    wanted += [("nulls", name, metric, "nulls") for name in schema.names for metric in ("count", "percent")]
    wanted += [("numeric", name, metric, "numeric") for name in _numeric_columns(schema) for metric in ("count", "mean", "stddev", "min", "max")]
    rows = parts.sparkSession.createDataFrame(wanted, "check string, column_name string, metric string, kind string")
    total = merged.agg(F.sum(F.when(F.col("kind") == "rows", F.col("n"))).alias("_rows"))
    same = (rows["kind"] == merged["kind"]) & rows["column_name"].eqNullSafe(merged["column_name"])
    value = F.coalesce(*(F.when(F.col("metric") == metric, measure) for metric, measure in measures.items()))
    fixed = rows.join(merged.drop("key"), same, "left").crossJoin(total).select("check", rows["column_name"], "metric", value.alias("value"))

    frequent = Window.partitionBy("column_name").orderBy(F.desc("n"), F.asc_nulls_first("key"))
    values = merged.filter("kind = 'value'").withColumn("rank", F.row_number().over(frequent))
    is_label = F.col("column_name") == LABEL
    values = values.filter(is_label | (F.col("rank") <= top_k)).select(
        F.when(is_label, "label").otherwise("top").alias("check"), "column_name", F.col("key").alias("metric"), F.col("n").cast("double")
    )
    classes = merged.filter("kind = 'class_mean'").select("kind", "column_name", "key", "mean")
    return fixed.union(values).union(classes)


def feature_validation_report(features: DataFrame) -> DataFrame:
    """``validation_report`` of the given feature rows."""
    return validation_report(profile_snapshots(features), features.schema)


def refresh_profiles(spark: SparkSession, features: StoredTable, profiles: StoredTable) -> None:
    """Bring stored partial profiles up to date, reading only snapshots written since the last time.

    The notes of ``profiles`` tell which data folders each snapshot was profiled from.
    """
    sources, known = features.sources(spark), profiles.current(spark).notes.get("sources", {})
    changed = [value for value in sources if sources[value] != known.get(value)]
    gone = [value for value in known if value not in sources]
    if changed or gone:
        profiles.replace_parts(profile_snapshots(features.read(spark, changed)), [*changed, *gone], sources=sources)


def preview(df: DataFrame, columns: Sequence[str], order: Sequence[str], n: int = 20) -> DataFrame:
    """A repeatable first page: the n smallest rows by ``order``."""
    return df.select(*columns).orderBy(*order).limit(n)
