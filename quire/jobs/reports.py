"""Entry points of the reporting, audit and model jobs.

Each takes a session and the folder holding the shop's extracts, curates what
it needs in the same plan, and returns its result as a DataFrame.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.entities import ENTITIES, entity
from quire.operators import cohorts as C
from quire.operators import integrity as I
from quire.operators import maintain as M
from quire.operators.gates import cast_to_entity, raw_gate
from quire.operators.profile import PARTS_DDL, refresh_profiles, validation_report
from quire.operators.profile import preview as _preview
from quire.operators.profile import table_profile as _table_profile
from quire.operators.versions import latest_version
from quire.plans import clickstream as K
from quire.plans import history as H
from quire.plans import models as ML
from quire.plans import sales as S
from quire.plans.features import build_customer_features
from quire.plans.lake import feature_snapshot_backfill, snapshot_table
from quire.plans.shop import DEFAULT_RUN_TIME, Shop, valid_orders
from quire.session import new_work_dir, use_job_settings
from quire.sources.layers import layer_path, snapshot_sink
from quire.sources.tables import StoredTable

SNAPSHOT = date(2025, 1, 1)
SOURCE_TABLES = ("books", "customers", "book_orders", "order_items")
TABLE_ENTITY = {"books": "books", "customers": "customers", "book_orders": "orders", "order_items": "order_items"}


def _shop(spark: SparkSession, source_dir: str) -> Shop:
    use_job_settings(spark)
    return Shop(spark, source_dir)


def snapshot_features(shop: Shop, snapshot: date = SNAPSHOT) -> DataFrame:
    return build_customer_features(
        shop.curated("customers"), shop.curated("orders"), shop.curated("order_items"),
        shop.catalog(), snapshot, shop.run_time,
    )


# ---------------------------------------------------------------- sales

def category_revenue_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue, units, orders and buyers per book category."""
    shop = _shop(spark, source_dir)
    return S.category_revenue_monthly(shop.valid_lines(), shop.catalog())


def bestsellers_top_k(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best-selling books of each month by units."""
    shop = _shop(spark, source_dir)
    return S.bestsellers_top_k(shop.valid_lines(), shop.catalog(), 10)


def customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and monetary quintile scores of the 2025-01-01 snapshot."""
    return S.customer_rfm_scores(snapshot_features(_shop(spark, source_dir)))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly retention of first-order cohorts."""
    return S.cohort_retention(_shop(spark, source_dir).valid_orders())


def repeat_purchase_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gaps between consecutive orders of repeat buyers: mean, median, longest."""
    return S.repeat_purchase_intervals(_shop(spark, source_dir).valid_orders())


def book_copurchase_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Book pairs bought together in at least five orders."""
    return S.book_copurchase_pairs(_shop(spark, source_dir).valid_lines(), 5)


def churn_rate_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn rate of the 2025-01-01 snapshot per country and city."""
    return S.churn_rate_by_city(snapshot_features(_shop(spark, source_dir)))


def approx_distinct_buyers_per_book(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct buyers per book."""
    return S.approx_distinct_buyers_per_book(_shop(spark, source_dir).valid_lines())


# ---------------------------------------------------------------- histories

def book_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every captured price change of every book."""
    return H.book_price_history(_shop(spark, source_dir).raw("books"))


def customer_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validity intervals of each customer version."""
    return H.customer_version_history(_shop(spark, source_dir).raw("customers"))


def order_status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Captured status changes of each order with hours in the previous status."""
    return H.order_status_transitions(_shop(spark, source_dir).extract("orders"))


# ---------------------------------------------------------------- maintenance

def line_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines with their total recomputed beside the stored one."""
    return M.line_total(_shop(spark, source_dir).extract("order_items"))


COLUMN_DEFAULTS_RUN_TIME = datetime(2025, 1, 1, tzinfo=timezone.utc)


def column_defaults(spark: SparkSession, source_dir: str) -> DataFrame:
    """An order batch of id, customer and time, completed with the columns' defaults."""
    batch = _shop(spark, source_dir).extract("orders").select("order_id", "customer_id", "order_timestamp")
    return M.column_defaults(batch, "orders", M.ORDER_DEFAULTS, COLUMN_DEFAULTS_RUN_TIME)


def order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each curated order's total summed from its curated lines."""
    shop = _shop(spark, source_dir)
    return M.order_totals(shop.curated("orders"), shop.curated("order_items"))


def order_total_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Header totals against line values, classified."""
    shop = _shop(spark, source_dir)
    return M.order_total_reconciliation(shop.curated("orders"), shop.curated("order_items"))


UPDATE_TIME = datetime(2025, 1, 1, tzinfo=timezone.utc)


def update_and_touch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Set a category on uncategorised curated books and stamp them updated."""
    books = _shop(spark, source_dir).curated("books")
    changes = books.filter(F.col("category").isNull()).select(
        "book_id",
        F.lit("Uncategorized").alias("category"),
        F.lit(datetime(2000, 1, 1, tzinfo=timezone.utc)).cast("timestamp").alias("updated_at"),
    )
    out = M.update_and_touch(books, changes, "book_id", ["category"], UPDATE_TIME)
    return out.select("book_id", "category", "updated_at", "touched")


INSERT_CUTOFF = datetime(2024, 1, 1, tzinfo=timezone.utc)


def insert_if_absent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load customers extracted from 2024 on into the state before it, keyed on e-mail."""
    rows = _shop(spark, source_dir).extract("customers")
    cut = F.lit(INSERT_CUTOFF).cast("timestamp")
    target = latest_version(rows.filter(F.col("extracted_at") < cut), ["customer_id"], ["updated_at", "extracted_at"])
    batch = rows.filter(F.col("extracted_at") >= cut)
    cols = ["customer_id", "email", "first_name", "last_name", "updated_at"]
    return M.insert_if_absent(target.select(*cols), batch.select(*cols), "email")


def cascade_delete(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curated lines left after removing soft-deleted curated orders with their lines."""
    shop = _shop(spark, source_dir)
    orders = shop.curated("orders")
    _, items = M.cascade_delete(orders, shop.curated("order_items"), orders.filter(F.col("deleted_at").isNotNull()))
    return items.select("order_item_id", "order_id", "book_id")


# ---------------------------------------------------------------- audits

def check_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations per source-database constraint in every extracted row."""
    shop = _shop(spark, source_dir)
    parts = [I.constraint_counts(shop.extract(TABLE_ENTITY[t]), entity(TABLE_ENTITY[t]), t) for t in SOURCE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _current_state(shop: Shop, table: str) -> DataFrame:
    spec = entity(TABLE_ENTITY[table])
    return latest_version(shop.extract(spec.name), [spec.primary_key], ["updated_at", "extracted_at"])


def unique_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values breaking primary-key and unique constraints in the current source state."""
    shop = _shop(spark, source_dir)
    current = {t: _current_state(shop, t) for t in SOURCE_TABLES}
    constraints = [
        ("books", "book_id"), ("books", "isbn"), ("customers", "customer_id"), ("customers", "email"),
        ("book_orders", "order_id"), ("order_items", "order_item_id"),
    ]
    return I.unique_violations(current, constraints)


def _orphans(shop: Shop) -> DataFrame:
    cur = {n: shop.curated(n) for n in ENTITIES}
    return (
        I.foreign_key_orphans(cur["orders"], cur["customers"], "customer_id", "customer_id", "order_id", "orders.customer_id")
        .unionByName(I.foreign_key_orphans(cur["order_items"], cur["orders"], "order_id", "order_id", "order_item_id", "order_items.order_id"))
        .unionByName(I.foreign_key_orphans(cur["order_items"], cur["books"], "book_id", "book_id", "order_item_id", "order_items.book_id"))
    )


def foreign_key_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curated rows referring to a parent missing from the curated layer."""
    return _orphans(_shop(spark, source_dir))


def data_quality_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """One quality line per source table: volume, versions, duplicates, gate losses, yield."""
    shop = _shop(spark, source_dir)
    orders, items = shop.curated("orders"), shop.curated("order_items")
    broken = {
        "orders": I.rows_with_orphans(orders, [(shop.curated("customers"), "customer_id")]),
        "order_items": I.rows_with_orphans(items, [(orders, "order_id"), (shop.catalog(), "book_id")]),
    }
    parts = []
    for table in SOURCE_TABLES:
        name = TABLE_ENTITY[table]
        spec = entity(name)
        extract = shop.extract(name)
        first = extract.columns[0]
        stats = extract.select(*cast_to_entity(extract, spec), "extracted_at")
        summary = stats.agg(
            F.count(F.lit(1)).alias("source_rows"),
            F.count_distinct(F.col(first)).alias("distinct_keys"),
            F.count_if(raw_gate(spec)).alias("raw_rows"),
        )
        distinct_rows = extract.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
        curated = shop.curated(name).agg(F.count(F.lit(1)).alias("curated_rows"))
        orphans = broken[name] if name in broken else shop.curated(name).limit(0)
        orphan_rows = orphans.agg(F.count(F.lit(1)).alias("orphan_rows"))
        # one row each, so these joins pair a single row with a single row
        row = summary.crossJoin(distinct_rows).crossJoin(curated).crossJoin(orphan_rows).select(
            F.lit(table).alias("table_name"), "source_rows", "distinct_rows", "distinct_keys",
            "raw_rows", "curated_rows", "orphan_rows",
        )
        parts.append(row)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column profile of the books extract."""
    return _table_profile(_shop(spark, source_dir).extract("books"))


def feature_validation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validation report of the 2025-01-01 feature snapshot, by way of stored partial profiles."""
    lake = new_work_dir(spark, "validation")
    snapshots = snapshot_table(lake)
    profiles = StoredTable(layer_path(lake, "profiles", "customer_features"), PARTS_DDL, "snapshot_date")
    snapshot_sink(snapshot_features(_shop(spark, source_dir)), snapshots)
    refresh_profiles(spark, snapshots, profiles)
    return validation_report(profiles.read(spark), snapshots.read(spark).schema)


def preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """First page of curated customers by id."""
    return _preview(_shop(spark, source_dir).curated("customers"), ["customer_id", "email", "city"], ["customer_id"], 20)


# ---------------------------------------------------------------- cohorts

def customers_with_matching_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with a completed curated order of at least 500.00."""
    shop = _shop(spark, source_dir)
    cond = (F.col("order_status") == "completed") & (F.col("total_amount") >= 500)
    return C.customers_with_matching_order(shop.curated("customers"), shop.curated("orders"), cond).select(
        "customer_id", "email"
    )


def customers_without_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curated customers no extracted order refers to."""
    shop = _shop(spark, source_dir)
    return C.customers_without_orders(shop.curated("customers"), shop.extract("orders")).select(
        "customer_id", F.to_date("created_at").alias("signup_date")
    )


def customers_below_order_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curated customers with fewer than six distinct extracted orders."""
    shop = _shop(spark, source_dir)
    return C.customers_below_order_count(shop.curated("customers"), shop.extract("orders"), 6)


def rank_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curated customers banded by their rank in e-mail order."""
    customers = _shop(spark, source_dir).curated("customers").select("customer_id", "email")
    bands = [(120, "active"), (240, "at_risk"), (340, "churned")]
    return C.rank_segments(customers, [F.asc("email"), F.asc("customer_id")], bands, "new_low_activity").select(
        "customer_id", "email", F.col("rank").cast("bigint"), "segment"
    )


def cohort_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curated customers on the example.org e-mail domain."""
    customers = _shop(spark, source_dir).curated("customers")
    return C.cohort_filter(customers, "email", "%@example.org").select("customer_id", "email")


def sample_per_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two seeded, repeatable lines per curated order."""
    shop = _shop(spark, source_dir)
    lines = shop.curated("order_items").join(shop.curated("orders").select("order_id"), "order_id")
    return C.sample_per_key(lines.select("order_id", "book_id"), "order_id", ["book_id"], 2, 42)


# ---------------------------------------------------------------- clickstream (batch)

def _requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return K.kept_requests(_shop(spark, source_dir).access_log())


def access_log_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every log line as a typed request row, malformed lines flagged."""
    return K.parse_access_log(_shop(spark, source_dir).access_log())


def request_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Route, ISBN and search text of every well-formed line."""
    parsed = K.parse_access_log(_shop(spark, source_dir).access_log()).filter(~F.col("is_malformed"))
    return K.request_routes(parsed).select("seq_no", "route", "isbn", "search_text", "matches_trailer")


def conversion_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily distinct users viewing, adding, checking out and ordering."""
    # copies of a line hold the same user, day and route, so distinct users need no dedup
    lines = K.parse_access_log(_shop(spark, source_dir).access_log().select("seq_no", "line"))
    return K.conversion_funnel(K.request_routes(lines.filter(~F.col("is_malformed"))))


def search_terms_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten most searched normalized terms per day."""
    return K.search_terms_daily(_requests(spark, source_dir))


def error_rate_by_route(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly requests and errors per route."""
    return K.error_rate_by_route(_requests(spark, source_dir))


def hot_user_detection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts with over 5% of a day's lines."""
    return K.hot_user_detection(_requests(spark, source_dir))


def late_line_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrival delay of log lines per event day."""
    log = _shop(spark, source_dir).access_log()
    return K.late_line_audit(K.parse_access_log(log, ("seq_no", "arrival_time")))


def sliding_route_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requests and users per route in 10-minute windows sliding by 5."""
    return K.sliding_route_activity(_requests(spark, source_dir))


def user_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each user's requests cut into sessions at 30 minutes of inactivity."""
    return K.user_sessions(_requests(spark, source_dir))


def clickstream_customer_link(spark: SparkSession, source_dir: str) -> DataFrame:
    """Web users matched to curated customers by e-mail."""
    shop = _shop(spark, source_dir)
    return K.clickstream_customer_link(K.kept_requests(shop.access_log()), shop.curated("customers"))


def book_view_to_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    """Views and cart adds per ISBN beside units sold."""
    shop = _shop(spark, source_dir)
    return K.book_view_to_purchase(K.kept_requests(shop.access_log()), shop.catalog(), shop.valid_lines())


def approx_daily_visitors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct visitors per day."""
    return K.approx_daily_visitors(K.parse_access_log(_shop(spark, source_dir).access_log()))


def approx_response_size_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile response size per route."""
    return K.approx_response_size_quantiles(_requests(spark, source_dir))


def approx_top_viewed_books(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty most viewed ISBNs."""
    return K.top_viewed_books(_requests(spark, source_dir), 20)


# ---------------------------------------------------------------- models

TRAINING_CUTOFF = date(2024, 7, 1)


def model_dir(spark: SparkSession) -> str:
    return new_work_dir(spark, "churn-model")


def train_churn(spark: SparkSession, source_dir: str, model_path: str) -> DataFrame:
    """Train on the snapshot as the lake stood on 2024-07-01; label: no order in the next 90 days."""
    use_job_settings(spark)
    table = snapshot_table(new_work_dir(spark, "training-snapshot"))
    feature_snapshot_backfill(spark, source_dir, table, [TRAINING_CUTOFF], DEFAULT_RUN_TIME)
    features = table.read(spark)
    labelled = ML.future_order_label(features, valid_orders(Shop(spark, source_dir).curated("orders")), TRAINING_CUTOFF)
    _, report = ML.train_churn_model(labelled, model_path)
    return report


def churn_model_training(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train and store the churn model; report held-out quality."""
    return train_churn(spark, source_dir, model_dir(spark))


def churn_risk_scoring(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train the churn model, then score every customer of the 2025-01-01 snapshot."""
    path = model_dir(spark)
    train_churn(spark, source_dir, path)
    return ML.score_churn(snapshot_features(_shop(spark, source_dir)), path)


def customer_segments_kmeans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Four behaviour segments of the 2025-01-01 snapshot."""
    return ML.customer_segments(snapshot_features(_shop(spark, source_dir)), 4)


def customer_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curated customers clustered by shared e-mail or phone."""
    return ML.identity_clusters(_shop(spark, source_dir).curated("customers"))

