"""Versioned tables: newest row per key, distinct versions and their sequences.

Extracts hold one row per captured version of a key, repeats included. The
newest row per key is an aggregate, ``max(struct(order columns..., rest...))``
grouped by the key, rather than a ``row_number`` window: the aggregate combines
map-side, so a key with a huge number of versions is reduced to one row per
input partition before the shuffle, and the struct's remaining fields make the
choice among full ties deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_version(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per distinct key: the greatest by ``order_by`` (all descending).

    Rows tied on every ``order_by`` column are told apart by the remaining
    columns, so the result does not depend on input order or partitioning, and
    applying it to its own output returns the same rows.
    """
    keys, order_by = list(keys), list(order_by)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    packed = F.max(F.struct(*order_by, *rest)).alias("_newest")
    return df.groupBy(*keys).agg(packed).select(*keys, "_newest.*").select(*df.columns)


def version_spans(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], known_at: str, dates: Sequence[date]
) -> DataFrame:
    """``latest_version`` of the rows known before each date, a row for all successive dates that it holds for.

    These are the sorted dates from number ``_from`` to before number ``_until``. One pass
    serves all dates: rows are reduced per key and first date that sees them, and each
    key's newest version holds until a later date sees a newer one. Rows move once, to
    their keys' partitions, and stay there: a key has no more than a few rows a night.
    """
    keys, order_by = list(keys), list(order_by)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    days = F.array(*[F.lit(day) for day in sorted(dates)])
    unseen_by = F.size(F.filter(days, lambda day: day.cast("timestamp") <= F.col(known_at)))
    reduced = (
        df.withColumn("_from", unseen_by)
        .filter(F.col("_from") < len(dates))
        .repartition(*keys)
        .groupBy(*keys, "_from")
        .agg(F.max(F.struct(*order_by, *rest)).alias("_newest"))
    )
    in_time = Window.partitionBy(*keys).orderBy("_from")
    held = reduced.select(
        *keys,
        F.max("_newest").over(in_time.rowsBetween(Window.unboundedPreceding, 0)).alias("_newest"),
        "_from",
        F.lead("_from", 1, len(dates)).over(in_time).alias("_until"),
    )
    return held.select(*keys, "_newest.*", "_from", "_until").select(*df.columns, "_from", "_until")


def at_each_date(spans: DataFrame, dates: Sequence[date]) -> DataFrame:
    """The rows of ``version_spans`` once for each date that they hold for, their ``snapshot_date``."""
    days = F.array(*[F.lit(day) for day in sorted(dates)])
    span = F.slice(days, F.col("_from") + 1, F.col("_until") - F.col("_from"))
    return spans.withColumn("snapshot_date", F.explode(span)).drop("_from", "_until")


def versions_as_of(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], known_at: str, dates: Sequence[date]
) -> DataFrame:
    """``latest_version`` of the rows known before each date, with that date as ``snapshot_date``."""
    return at_each_date(version_spans(df, keys, order_by, known_at, dates), dates)


def distinct_versions(df: DataFrame, key: str, version_col: str, pick_by: Sequence[str]) -> DataFrame:
    """One row per distinct (key, version), valued from the row greatest by ``pick_by``."""
    return latest_version(df, [key, version_col], pick_by)


def with_previous(df: DataFrame, key: str, order_col: str, cols: Sequence[str]) -> DataFrame:
    """Add ``prev_<col>`` (the previous version's value) and ``version_no`` per key."""
    w = Window.partitionBy(key).orderBy(order_col)
    out = df.withColumn("version_no", F.row_number().over(w))
    return out.withColumns({f"prev_{c}": F.lag(c).over(w) for c in [order_col, *cols]})
