"""Audits of whole tables against the source database's constraints.

Each audit returns its violations as rows instead of rejecting a write. Counts
come from one aggregate pass per table; key checks are grouped counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.entities import EntitySpec


def constraint_counts(df: DataFrame, spec: EntitySpec, table_name: str) -> DataFrame:
    """Violations per NOT NULL, length and range constraint, zero counts included.

    A NULL passes length and range checks, as in SQL.
    """
    checks: list[tuple[str, F.Column]] = []
    for c in spec.not_null:
        checks.append((f"{c} not null", F.col(c).isNull()))
    for c, n in spec.max_lengths:
        checks.append((f"{c} length <= {n}", F.coalesce(F.length(c) > n, F.lit(False))))
    for check in spec.ranges:
        checks.append((check.name, F.coalesce(~check.passes(), F.lit(False))))
    counts = df.agg(*[F.count_if(cond).alias(f"c{i}") for i, (_, cond) in enumerate(checks)])
    stack = ", ".join(f"'{name}', c{i}" for i, (name, _) in enumerate(checks))
    return counts.selectExpr(
        f"'{table_name}' AS table_name",
        f"stack({len(checks)}, {stack}) AS (constraint_name, violations)",
    )


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Non-null key values held by more than one row, with their count."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.filter(cond).groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences")).filter(
        F.col("occurrences") > 1
    )


def unique_violations(current: Mapping[str, DataFrame], constraints: Sequence[tuple[str, str]]) -> DataFrame:
    """Values that break each (table, column) uniqueness constraint, as ``table.column``."""
    parts = [
        duplicate_keys(current[table], [col]).select(
            F.lit(f"{table}.{col}").alias("constraint_name"),
            F.col(col).cast("string").alias("key_value"),
            "occurrences",
        )
        for table, col in constraints
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rows_with_orphans(child: DataFrame, references: list[tuple[DataFrame, str]]) -> DataFrame:
    """Child rows of which at least one non-null reference matches no parent, each row once.

    ``references`` holds each parent with the key column that both sides share.
    """
    marked, broken = child, F.lit(False)
    for number, (parent, column) in enumerate(references):
        found = f"_found_{number}"
        parents = parent.select(column).distinct().withColumn(found, F.lit(True))
        marked = marked.join(parents, column, "left")
        broken = broken | (F.col(column).isNotNull() & F.col(found).isNull())
    return marked.filter(broken).select(child.columns)


def foreign_key_orphans(child: DataFrame, parent: DataFrame, column: str, parent_key: str, child_id: str, relation: str) -> DataFrame:
    """Child rows whose non-null reference matches no parent key."""
    parents = parent.select(F.col(parent_key).alias(column)).filter(F.col(column).isNotNull()).distinct()
    return (
        child.filter(F.col(column).isNotNull())
        .join(parents, column, "left_anti")
        .select(
            F.lit(relation).alias("relation"),
            F.col(child_id).alias("child_id"),
            F.col(column).alias("missing_value"),
        )
    )
