"""Entry points of jobs that change stored tables: each takes a session and the folder of extracts.

They first store the tables that they work on under a new folder of the cluster's shared folder.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from quire.jobs.lake import latest_version_of_orders, store_monthly_snapshots
from quire.plans import lake as L
from quire.plans import upkeep as U
from quire.plans.reconciliation import reconcile_orders
from quire.plans.shop import DEFAULT_RUN_TIME, Shop
from quire.session import new_work_dir, use_job_settings
from quire.sources.extracts import ACCESS_LOG_DDL, read_access_log, read_extract, table_path
from quire.sources.layers import curated_overwrite_sink, scan_raw
from quire.sources.tables import StoredTable

EXPORT_RUN_TIME = datetime(2025, 3, 1, 3, 0, tzinfo=timezone.utc)
COMPACT_BEFORE = date(2025, 1, 1)
FAULTY_NIGHTS = [date(2024, 11, 1) + timedelta(days=day) for day in range(7)]


def _lake(spark: SparkSession, purpose: str) -> str:
    use_job_settings(spark)
    return new_work_dir(spark, purpose)


def raw_export_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the text-only orders export in raw orders as one run at 2025-03-01 03:00 UTC."""
    lake = _lake(spark, "export")
    L.ingest_table(spark.read.parquet(table_path(source_dir, "orders_export")), lake, "orders", EXPORT_RUN_TIME)
    return scan_raw(spark, lake, "orders")


def hard_delete_propagation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove curated orders that a full export no longer holds, with their lines; what was removed."""
    lake = _lake(spark, "hard-deletes")
    shop = Shop(spark, source_dir)
    for name in ("orders", "order_items"):
        curated_overwrite_sink(shop.curated(name), lake, name)
    return U.propagate_hard_deletes(spark, lake, spark.read.parquet(table_path(source_dir, "orders_export")))


def customer_erasure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Erase deleted customers from raw, curated and feature tables and the log; a receipt for each."""
    lake = _lake(spark, "erasure")
    for name in L.ENTITY_ORDER:
        L.raw_ingest(spark, source_dir, lake, name)
        L.curate_stored(spark, lake, name, DEFAULT_RUN_TIME)
    L.features_stored(spark, lake, DEFAULT_RUN_TIME.date(), DEFAULT_RUN_TIME)
    log = StoredTable(f"{lake}/access_log", ACCESS_LOG_DDL)
    log.append(read_access_log(spark, source_dir))
    return U.erase_customers(spark, lake, log, read_extract(spark, source_dir, "customers"))


def raw_layer_file_compaction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the small files of raw nights before 2025; rows and files per entity and night."""
    lake = _lake(spark, "compaction")
    for name in L.ENTITY_ORDER:
        L.raw_ingest(spark, source_dir, lake, name)
    return U.compact_raw(spark, lake, COMPACT_BEFORE)


def extract_night_withdrawal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Take the nights of the first week of November 2024 back out of all layers; what changed."""
    lake = _lake(spark, "withdrawal")
    for name in L.ENTITY_ORDER:
        L.raw_ingest(spark, source_dir, lake, name)
        L.curate_stored(spark, lake, name, DEFAULT_RUN_TIME)
    store_monthly_snapshots(spark, source_dir, lake)
    return U.withdraw_nights(spark, lake, FAULTY_NIGHTS, DEFAULT_RUN_TIME)


def lake_source_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders that the nightly extracts missed or hold otherwise than a full export of the source."""
    return reconcile_orders(latest_version_of_orders(spark, source_dir), spark.read.parquet(table_path(source_dir, "orders_export")))
