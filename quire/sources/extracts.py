"""Readers for the nightly source extracts and the web access log.

Each extract table sits in a folder as ``<table>.parquet`` (a file or a folder
of part files). Reads always pass a declared schema, so a file whose footer
drifts fails loudly instead of silently changing types, and column pruning and
filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.entities import ENTITIES, EntitySpec, entity

ACCESS_LOG_DDL = "seq_no bigint, log_file string, arrival_time timestamp, line string"


def extract_ddl(spec: EntitySpec) -> str:
    """Schema of an entity's extract: its columns plus the extract time."""
    return f"{spec.ddl}, extracted_at timestamp"


def table_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_extract(spark: SparkSession, source_dir: str, entity_name: str) -> DataFrame:
    """All extracted rows of one entity, every version and repeat included."""
    spec = entity(entity_name)
    return spark.read.schema(extract_ddl(spec)).parquet(table_path(source_dir, spec.source))


def read_access_log(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.schema(ACCESS_LOG_DDL).parquet(table_path(source_dir, "access_log"))


def read_extracts(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {name: read_extract(spark, source_dir, name) for name in ENTITIES}
