"""Jobs over the stored lake: raw landing, curation, feature snapshots.

Every step reads what the previous one stored, so each can be rerun on its
own, and a run is a sequence of steps that stops at the first failure.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.entities import entity, raw_ddl
from quire.operators.gates import apply_rules, cast_to_entity, curate, curation_rules, land, raw_gate
from quire.operators.versions import at_each_date, latest_version, version_spans
from quire.plans.features import FEATURE_COLUMNS, FEATURE_DDL, build_customer_features, features_of_sales
from quire.plans.shop import sold_lines, valid_orders
from quire.session import new_work_dir
from quire.sources.extracts import read_extract
from quire.sources.layers import (
    curated_overwrite_sink,
    curated_table,
    layer_path,
    raw_append_sink,
    raw_table,
    scan_curated,
    scan_raw,
    snapshot_sink,
)
from quire.sources.tables import StoredTable

ENTITY_ORDER = ("books", "customers", "orders", "order_items")


def raw_ingest(spark: SparkSession, source_dir: str, lake: str, entity_name: str) -> None:
    """Land one entity's extract and append it to the raw layer."""
    landed = land(read_extract(spark, source_dir, entity_name), entity_name)
    raw_append_sink(landed, lake, entity_name)


def ingest_table(rows: DataFrame, lake: str, entity_name: str, run_time: datetime) -> None:
    """Land rows from any tabular source, text columns included, as one run at ``run_time``."""
    raw_append_sink(land(rows, entity_name, run_time), lake, entity_name)


def curate_stored(spark: SparkSession, lake: str, entity_name: str, run_time: datetime) -> None:
    """Rebuild one curated table from the entity's whole raw history."""
    curated = curate(scan_raw(spark, lake, entity_name), entity_name, run_time)
    curated_overwrite_sink(curated, lake, entity_name)


def snapshot_table(lake: str) -> StoredTable:
    """The customer feature snapshots of a lake."""
    return StoredTable(layer_path(lake, "features", "customer_features"), FEATURE_DDL, "snapshot_date")


def features_stored(
    spark: SparkSession, lake: str, snapshot: date, run_time: datetime, churn_window_days: int = 60
) -> None:
    """Compute the snapshot from the stored curated tables and replace its partition."""
    cur = {name: scan_curated(spark, lake, name) for name in ENTITY_ORDER}
    features = build_customer_features(
        cur["customers"], cur["orders"], cur["order_items"], cur["books"],
        snapshot, run_time, churn_window_days,
    )
    snapshot_sink(features, snapshot_table(lake))


def read_snapshots(spark: SparkSession, lake: str) -> DataFrame:
    return snapshot_table(lake).read(spark).select(*FEATURE_COLUMNS)


def nightly_lake_refresh(
    spark: SparkSession, source_dir: str, lake: str, run_time: datetime, churn_window_days: int = 60
) -> DataFrame:
    """The nightly run: raw ×4, curated ×4, then the day's feature snapshot.

    Steps run in order and an exception stops the run before later steps. The
    snapshot date is the UTC date of the run start. Returns the stored snapshot.
    """
    snapshot = run_time.date()
    for name in ENTITY_ORDER:
        raw_ingest(spark, source_dir, lake, name)
    for name in ENTITY_ORDER:
        curate_stored(spark, lake, name, run_time)
    features_stored(spark, lake, snapshot, run_time, churn_window_days)
    return read_snapshots(spark, lake).filter(F.col("snapshot_date") == F.lit(snapshot))


@dataclass(frozen=True)
class LandingReport:
    entity: str
    rows_read: int
    rows_landed: int


def raw_layer_refresh(
    spark: SparkSession, source_dir: str, lake: str, entities: Iterable[str] = ENTITY_ORDER
) -> DataFrame:
    """Land several extracts side by side; report rows read, landed and dropped.

    Names are checked before anything is read. The entities land in parallel
    Spark jobs; each append commits on its own, so one failure leaves the
    others' data in place (the first error is raised after all finish).
    """
    names = [entity(n).name for n in entities]

    def one(name: str) -> LandingReport:
        extract = read_extract(spark, source_dir, name)
        raw_append_sink(land(extract, name), lake, name)
        spec = entity(name)
        typed = extract.select(*cast_to_entity(extract, spec))
        counts = typed.agg(F.count(F.lit(1)), F.count_if(raw_gate(spec))).first()
        return LandingReport(name, counts[0], counts[1])

    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        futures = [pool.submit(one, n) for n in names]
    reports, errors = [], []
    for f in futures:
        try:
            reports.append(f.result())
        except Exception as exc:
            errors.append(exc)
    if errors:
        raise errors[0]
    rows = [(r.entity, r.rows_read, r.rows_landed, r.rows_read - r.rows_landed) for r in reports]
    return spark.createDataFrame(
        rows, "entity string, rows_read bigint, rows_landed bigint, rows_dropped bigint"
    )


def curated_layer_refresh(spark: SparkSession, lake: str, run_time: datetime) -> DataFrame:
    """Rebuild the four curated tables; report raw rows, distinct keys and curated rows."""
    parts = []
    for name in ENTITY_ORDER:
        spec = entity(name)
        curate_stored(spark, lake, name, run_time)
        raw = scan_raw(spark, lake, name)
        key_ok = F.lit(True)
        for k in spec.key:
            key_ok = key_ok & F.col(k).isNotNull()
        raw_stats = raw.agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.count_distinct(F.when(key_ok, F.struct(*spec.key))).alias("distinct_keys"),
        )
        cur = scan_curated(spark, lake, name).agg(F.count(F.lit(1)).alias("curated_rows"))
        parts.append(raw_stats.crossJoin(cur).select(F.lit(name).alias("entity"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- incremental landing

def _pending(extract: DataFrame, up_to: date | None, done: Iterable[str]) -> tuple[DataFrame, list[str]]:
    """Rows of the extract nights up to a date that aren't done, and these nights as text."""
    if up_to is not None:
        extract = extract.filter(F.col("extracted_at") < F.lit(up_to + timedelta(days=1)).cast("timestamp"))
    night = F.to_date("extracted_at")
    # one value per calendar day: a bounded list, safe to hold on the driver
    nights = sorted({row.night for row in extract.select(night.alias("night")).distinct().collect()} - {None})
    new = [day for day in nights if day.isoformat() not in set(done)]
    if not new:
        return extract.limit(0), []
    # the plain range reaches the file scan
    start, end = (F.lit(day).cast("timestamp") for day in (new[0], new[-1] + timedelta(days=1)))
    rows = extract.filter((F.col("extracted_at") >= start) & (F.col("extracted_at") < end) & night.isin(new))
    return rows, [day.isoformat() for day in new]


def raw_incremental_ingest(
    spark: SparkSession, source_dir: str, lake: str, up_to: date | None = None
) -> None:
    """Land only extract nights not landed before, for all four entities.

    Each raw table's notes list the nights that were landed in this way. They change
    together with the rows, so a run stopped anywhere lands a night wholly or not at all.
    """
    for name in ENTITY_ORDER:
        version = raw_table(lake, name).current(spark)
        done = version.notes.get("nights", [])
        rows, nights = _pending(read_extract(spark, source_dir, name), up_to, done)
        if nights:
            raw_append_sink(land(rows, name), lake, name, version, nights=[*done, *nights])


def raw_night_counts(spark: SparkSession, lake: str) -> DataFrame:
    parts = [
        scan_raw(spark, lake, n).groupBy("ingestion_date").count().select(
            F.lit(n).alias("entity"), "ingestion_date", F.col("count").alias("rows")
        )
        for n in ENTITY_ORDER
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- incremental curation

#: Orders are spread over so many buckets by id; a merge rewrites those that it touches.
MERGE_BUCKETS = 256


def withheld_orders(lake: str) -> StoredTable:
    """Newest versions of orders that fail the rules, kept so that no older version comes back."""
    return StoredTable(layer_path(lake, "withheld", "orders"), raw_ddl(entity("orders")), "bucket")


def curated_orders_merge(
    spark: SparkSession, source_dir: str, lake: str, run_time: datetime, up_to: date | None = None
) -> None:
    """Merge the extract nights not yet merged into the stored curated orders.

    Curated and withheld orders together hold the newest version of every order. Merging
    is ``max`` over versions, hence idempotent and order-free: several pending nights merge
    in one pass, and re-merging a night changes nothing. Only buckets with orders of these
    nights are read and written. The merged nights are noted with the curated table, which
    changes last: a run stopped before that is repeated. A table that a full rebuild
    replaced has no such notes and is merged anew from all nights.
    """
    spec, withheld = entity("orders"), withheld_orders(lake)
    curated = curated_table(lake, "orders", "bucket")
    version = curated.current(spark)
    done = version.notes.get("nights")
    rows, nights = _pending(read_extract(spark, source_dir, "orders"), up_to, done or [])
    if not nights:
        return
    bucket = F.pmod(F.xxhash64("order_id"), F.lit(MERGE_BUCKETS)).alias("bucket")
    incoming = land(rows, "orders")
    touched = [row.bucket for row in incoming.select(bucket).distinct().collect()]
    versions = incoming
    if done is not None:
        for table in (curated, withheld):
            versions = versions.unionByName(table.read(spark, touched).select(incoming.columns))
    work = new_work_dir(spark, "merge")
    latest_version(versions, spec.key, ["updated_at", "ingestion_timestamp"]).write.parquet(work)
    newest = spark.read.schema(withheld.ddl).parquet(work)
    failing, passing = (
        part.select("*", bucket).hint("rebalance", "bucket")
        for part in (newest.filter(~curation_rules(spec)), apply_rules(newest, "orders", run_time))
    )
    if done is None:
        withheld.replace(failing)
        curated.replace(passing, version, nights=nights)
    else:
        withheld.replace_parts(failing, touched)
        curated.replace_parts(passing, touched, version, nights=[*done, *nights])


# ---------------------------------------------------------------- backfill

def month_starts(first: date, last: date) -> list[date]:
    out, d = [], first
    while d <= last:
        out.append(d)
        d = date(d.year + (d.month // 12), d.month % 12 + 1, 1)
    return out


def feature_snapshot_backfill(
    spark: SparkSession,
    source_dir: str,
    table: StoredTable,
    snapshots: Iterable[date],
    run_time: datetime,
    churn_window_days: int = 60,
) -> None:
    """Rebuild snapshots as the lake stood on each date.

    For snapshot S only rows extracted before S 00:00 UTC count; they pass the raw
    gate and curation exactly as the nightly jobs would. The extracts are read once
    for all dates. A snapshot replaces only its own ``snapshot_date`` partition.
    """
    def raw(name: str) -> DataFrame:
        return land(read_extract(spark, source_dir, name), name)

    snapshot_sink(snapshots_as_of(raw, list(snapshots), run_time, churn_window_days), table)


def curated_spans(raw: DataFrame, entity_name: str, dates: Sequence[date], run_time: datetime) -> DataFrame:
    """An entity's curated rows as they stood at each date, one for all successive dates with the same row."""
    spec = entity(entity_name)
    order = ["updated_at", "ingestion_timestamp", *spec.tie_breakers]
    return apply_rules(version_spans(raw, spec.key, order, "ingestion_timestamp", dates), entity_name, run_time)


def curated_as_of(raw: DataFrame, entity_name: str, dates: Sequence[date], run_time: datetime) -> DataFrame:
    """An entity's curated rows as they stood at each date, which is their ``snapshot_date``."""
    return at_each_date(curated_spans(raw, entity_name, dates, run_time), dates)


def _lines_in_time(items: DataFrame, orders: DataFrame) -> DataFrame:
    """What each order's customer bought, for the dates at which both the line and the order held."""
    own = sold_lines(items).select("order_id", "book_id", "quantity", "_from", "_until")
    other = orders.select("order_id", "customer_id", F.col("_from").alias("_start"), F.col("_until").alias("_end"))
    first, end = F.greatest("_from", "_start"), F.least("_until", "_end")
    return own.join(other, "order_id").filter(first < end).select(
        "customer_id", "book_id", "quantity", first.alias("_from"), end.alias("_until")
    )


def snapshots_as_of(
    raw: Callable[[str], DataFrame], dates: Sequence[date], run_time: datetime, churn_window_days: int = 60
) -> DataFrame:
    """Feature snapshots of several dates from the raw rows that ``raw`` gives for each entity.

    Orders and lines travel to their customers once for all dates, and are repeated for each date there.
    """
    orders = valid_orders(curated_spans(raw("orders"), "orders", dates, run_time))
    lines = _lines_in_time(curated_spans(raw("order_items"), "order_items", dates, run_time), orders)
    # orders are only counted from here on, so their long ids stay behind
    counted = orders.select(
        "customer_id", F.when(F.col("order_id").isNotNull(), 1).alias("order_id"), "order_timestamp", "total_amount", "_from", "_until"
    )
    parts = int(orders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    features = features_of_sales(
        curated_as_of(raw("customers"), "customers", dates, run_time),
        *(at_each_date(sales.repartition(parts, "customer_id"), dates) for sales in (counted, lines)),
        curated_as_of(raw("books").drop("description"), "books", dates, run_time),
        None, run_time, churn_window_days,
    )
    return features.hint("rebalance", "snapshot_date")


__all__ = [
    "raw_gate",
    "raw_ingest",
    "curate_stored",
    "features_stored",
    "nightly_lake_refresh",
    "raw_layer_refresh",
    "curated_layer_refresh",
    "raw_incremental_ingest",
    "curated_orders_merge",
    "feature_snapshot_backfill",
]
