"""Entry points of the lake jobs: each takes a session and the folder of extracts.

Jobs that store tables write them under a fresh folder inside the cluster's
shared folder (``spark.checkpoint.dir``) and return what they stored, read back.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.entities import entity
from quire.operators.gates import cast_to_entity, conform_schema, raw_gate, raw_gate_reasons
from quire.operators.versions import latest_version
from quire.plans import lake as L
from quire.plans.shop import DEFAULT_RUN_TIME, Shop
from quire.session import new_work_dir, use_job_settings
from quire.sources.extracts import read_extract
from quire.sources.layers import curated_overwrite_sink, scan_curated, scan_raw

SNAPSHOT = date(2025, 1, 1)


def _lake(spark: SparkSession, purpose: str) -> str:
    use_job_settings(spark)
    return new_work_dir(spark, purpose)


def _raw_ingest(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    lake = _lake(spark, f"raw-{name}")
    L.raw_ingest(spark, source_dir, lake, name)
    return scan_raw(spark, lake, name)


def raw_ingest_books(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the books extract in a new raw table and return it."""
    return _raw_ingest(spark, source_dir, "books")


def raw_ingest_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the customers extract in a new raw table and return it."""
    return _raw_ingest(spark, source_dir, "customers")


def raw_ingest_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the order-header extract in a new raw table and return it."""
    return _raw_ingest(spark, source_dir, "orders")


def raw_ingest_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the order-line extract in a new raw table and return it."""
    return _raw_ingest(spark, source_dir, "order_items")


def _curate(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    lake = _lake(spark, f"curated-{name}")
    L.raw_ingest(spark, source_dir, lake, name)
    L.curate_stored(spark, lake, name, DEFAULT_RUN_TIME)
    return scan_curated(spark, lake, name)


def curate_books(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land books in raw, then rebuild and return the curated books table."""
    return _curate(spark, source_dir, "books")


def curate_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land customers in raw, then rebuild and return the curated customers table."""
    return _curate(spark, source_dir, "customers")


def curate_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land orders in raw, then rebuild and return the curated orders table."""
    return _curate(spark, source_dir, "orders")


def curate_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land order lines in raw, then rebuild and return the curated order lines."""
    return _curate(spark, source_dir, "order_items")


def customer_churn_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn feature snapshot for 2025-01-01 computed from the four stored curated tables.

    The curated tables are rebuilt from the extracts in one plan per entity
    (raw gate, newest version, rules) and stored; the snapshot is computed from
    what was stored and written to its own snapshot_date partition.
    """
    lake = _lake(spark, "features")
    shop = Shop(spark, source_dir, run_time=DEFAULT_RUN_TIME)
    for name in L.ENTITY_ORDER:
        curated_overwrite_sink(shop.curated(name), lake, name)
    L.features_stored(spark, lake, SNAPSHOT, DEFAULT_RUN_TIME)
    return L.read_snapshots(spark, lake).filter(F.col("snapshot_date") == F.lit(SNAPSHOT))


def nightly_lake_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nightly run started 2025-01-01 03:00 UTC; returns the day's stored snapshot."""
    lake = _lake(spark, "nightly")
    return L.nightly_lake_refresh(spark, source_dir, lake, DEFAULT_RUN_TIME)


def raw_layer_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the four extracts side by side; rows read, landed and dropped per entity."""
    lake = _lake(spark, "raw-refresh")
    return L.raw_layer_refresh(spark, source_dir, lake)


def curated_layer_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill raw once, rebuild the four curated tables; raw rows, keys and curated rows."""
    lake = _lake(spark, "curated-refresh")
    for name in L.ENTITY_ORDER:
        L.raw_ingest(spark, source_dir, lake, name)
    return L.curated_layer_refresh(spark, lake, DEFAULT_RUN_TIME)


def _extract_night_bounds(spark: SparkSession, source_dir: str) -> tuple[date, date]:
    nights = read_extract(spark, source_dir, "orders").agg(
        F.min(F.to_date("extracted_at")), F.max(F.to_date("extracted_at"))
    ).first()
    return nights[0], nights[1]


def _quarter_horizons(first: date, last: date) -> list[date | None]:
    """Run horizons of a catch-up schedule: every half-year start, then everything."""
    horizons: list[date | None] = [d for d in L.month_starts(first, last) if d.month in (1, 7) and d > first]
    return [*horizons, None]


def raw_incremental_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the extracts night by night over repeated runs; rows per entity and night.

    The runs follow a half-yearly catch-up schedule and repeat one run, as a
    restart would; the ledger makes each night land exactly once.
    """
    lake = _lake(spark, "raw-incremental")
    first, last = _extract_night_bounds(spark, source_dir)
    horizons = _quarter_horizons(first, last)
    for i, up_to in enumerate(horizons):
        L.raw_incremental_ingest(spark, source_dir, lake, up_to)
        if i == 0:
            L.raw_incremental_ingest(spark, source_dir, lake, up_to)
    return L.raw_night_counts(spark, lake)


def curated_incremental_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the order extract into curated orders over repeated runs; the final table."""
    lake = _lake(spark, "curated-merge")
    first, last = _extract_night_bounds(spark, source_dir)
    for i, up_to in enumerate(_quarter_horizons(first, last)):
        L.curated_orders_merge(spark, source_dir, lake, DEFAULT_RUN_TIME, up_to)
        if i == 0:
            L.curated_orders_merge(spark, source_dir, lake, DEFAULT_RUN_TIME, up_to)
    return scan_curated(spark, lake, "orders").drop("curated_entity", "curated_timestamp", "curated_date")


SNAPSHOT_DATES = L.month_starts(date(2023, 2, 1), SNAPSHOT)


def store_monthly_snapshots(spark: SparkSession, source_dir: str, lake: str) -> None:
    L.feature_snapshot_backfill(spark, source_dir, L.snapshot_table(lake), SNAPSHOT_DATES, DEFAULT_RUN_TIME)


def feature_snapshot_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly churn snapshots from 2023-02-01 to 2025-01-01, each as the lake stood then."""
    lake = _lake(spark, "backfill")
    store_monthly_snapshots(spark, source_dir, lake)
    return L.read_snapshots(spark, lake)


def latest_version_of_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest extracted row per order_id, by updated_at then extracted_at; no gate or rules."""
    use_job_settings(spark)
    orders = read_extract(spark, source_dir, "orders")
    return latest_version(orders, ["order_id"], ["updated_at", "extracted_at"])


def conform_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order-line extract projected onto the declared order_items columns."""
    use_job_settings(spark)
    return conform_schema(read_extract(spark, source_dir, "order_items"), "order_items")


def raw_gate_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine the rows the raw gates drop, with every reason, beside a new raw layer."""
    lake = _lake(spark, "rejects")
    parts = []
    for name in L.ENTITY_ORDER:
        spec = entity(name)
        extract = read_extract(spark, source_dir, name)
        typed = extract.select(*cast_to_entity(extract, spec), "extracted_at")
        parts.append(
            typed.filter(~raw_gate(spec)).select(
                F.lit(name).alias("entity"),
                F.col(spec.column_names[0]).alias("record_id"),
                "extracted_at",
                raw_gate_reasons(spec).alias("reasons"),
            )
        )
    rejects = parts[0]
    for p in parts[1:]:
        rejects = rejects.unionByName(p)
    path = f"{lake}/quarantine/raw_rejects"
    rejects.write.mode("overwrite").partitionBy("entity").parquet(path)
    ddl = "record_id string, extracted_at timestamp, reasons array<string>, entity string"
    return spark.read.schema(ddl).parquet(path).select("entity", "record_id", "extracted_at", "reasons")

