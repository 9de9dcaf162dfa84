"""Layers of the stored lake, one versioned table per entity and layer.

* raw layer: append-only, partitioned by ``ingestion_date``; a re-run appends
  the same rows again.
* curated layer: replaced whole on every run, partitioned by ``curated_date``,
  so no older curated date survives.
* feature snapshots: partitioned by ``snapshot_date``; a run replaces only the
  dates that it writes and keeps the other snapshots.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from quire.entities import curated_ddl, entity, raw_ddl
from quire.sources.tables import StoredTable, Version


def layer_path(base: str, layer: str, name: str) -> str:
    return f"{base.rstrip('/')}/{layer}/{name}"


def raw_table(base: str, entity_name: str) -> StoredTable:
    spec = entity(entity_name)
    return StoredTable(layer_path(base, "raw", spec.name), raw_ddl(spec), "ingestion_date")


def curated_table(base: str, entity_name: str, partition: str = "curated_date") -> StoredTable:
    spec = entity(entity_name)
    return StoredTable(layer_path(base, "curated", spec.name), curated_ddl(spec), partition)


def scan_or_empty(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """A plain Parquet folder with its declared schema; one not created yet reads as empty."""
    try:
        return spark.read.schema(ddl).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc.getCondition() or exc):
            raise
        return spark.createDataFrame([], ddl)


def scan_raw(spark: SparkSession, base: str, entity_name: str) -> DataFrame:
    return raw_table(base, entity_name).read(spark)


def scan_curated(spark: SparkSession, base: str, entity_name: str) -> DataFrame:
    return curated_table(base, entity_name).read(spark)


def raw_append_sink(
    df: DataFrame, base: str, entity_name: str, since: Version | None = None, **notes: object
) -> None:
    """Append a landed batch to the raw table, partitioned by ``ingestion_date``.

    Rows are range-clustered on (ingestion_date, key) first: a batch spanning
    many extract nights writes one file per night and task rather than one per
    night in every input split, and a single huge night is still spread over
    many tasks by key.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    clustered = df.repartitionByRange(parts, "ingestion_date", entity(entity_name).key[0])
    raw_table(base, entity_name).append(clustered, since, **notes)


def curated_overwrite_sink(df: DataFrame, base: str, entity_name: str) -> None:
    """Replace the whole curated table, partitioned by ``curated_date``."""
    curated_table(base, entity_name).replace(df)


def snapshot_sink(df: DataFrame, table: StoredTable, replace_all: bool = False) -> None:
    """Write feature snapshots by ``snapshot_date``.

    By default only the dates present in ``df`` are replaced; ``replace_all``
    drops every earlier snapshot instead.
    """
    (table.replace if replace_all else table.replace_parts)(df)
