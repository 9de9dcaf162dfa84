"""Customers' web activity before each snapshot date, to stand beside the churn features."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.operators.versions import versions_as_of
from quire.plans.clickstream import parse_access_log, request_routes, user_of, utc_day
from quire.sources.layers import layer_path
from quire.sources.tables import StoredTable

ACTIVE_DAYS = 30
ROUTE_COUNTS = {"searches_30d": "search", "book_views_30d": "book_view", "cart_adds_30d": "add_to_cart"}
ACTIVITY_DDL = (
    "customer_id string, snapshot_date date, days_since_last_visit int, requests_30d bigint, active_days_30d bigint, "
    "searches_30d bigint, book_views_30d bigint, cart_adds_30d bigint"
)


def activity_table(lake: str) -> StoredTable:
    return StoredTable(layer_path(lake, "features", "web_activity"), ACTIVITY_DDL, "snapshot_date")


def daily_activity(log: DataFrame) -> DataFrame:
    """Requests per user, day and the day from whose end on they were known (``known_at``).

    Lines of the same text count once, from their first arrival on. They are told apart by a
    digest, so the text itself isn't shuffled, and of its times only the days are.
    """
    digested = log.withColumn("_digest", F.unhex(F.md5("line")))
    requests = request_routes(parse_access_log(digested, ("arrival_time", "_digest")))
    once = (
        requests.filter("not is_malformed and user_email is not null")
        .select("_digest", user_of().alias("email"), utc_day().alias("day"), "route", utc_day("arrival_time").alias("_arrived"))
        .groupBy("_digest", "email", "day", "route")
        .agg(F.min("_arrived").alias("_arrived"))
    )
    known = F.greatest("_arrived", "day")
    return once.groupBy("email", "day", known.alias("known_at")).agg(
        F.count("*").alias("requests_30d"), *[F.count_if(F.col("route") == route).alias(name) for name, route in ROUTE_COUNTS.items()]
    )


def web_activity(customers: DataFrame, log: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Visits of each customer as known at each date.

    ``customers`` holds ``customer_id``, ``snapshot_date`` and the ``email`` of that date. Those
    who share an address each get its lines. Without visits, the counts are 0.
    """
    daily, counts = daily_activity(log), ["requests_30d", *ROUTE_COUNTS]
    days = F.array(*[F.lit(day) for day in dates])
    counting = F.filter(
        days, lambda day: (day.cast("timestamp") > F.col("known_at")) & (F.col("day") >= F.date_sub(day, ACTIVE_DAYS))
    )
    recent = (
        daily.select("email", "day", *counts, F.explode(counting).alias("snapshot_date"))
        .groupBy("email", "snapshot_date")
        .agg(F.size(F.collect_set("day")).alias("active_days_30d"), *[F.sum(name).alias(name) for name in counts])
    )
    last = versions_as_of(daily.select("email", "day", "known_at"), ["email"], ["day"], "known_at", dates)
    found = customers.join(last.drop("known_at"), ["email", "snapshot_date"], "left").join(recent, ["email", "snapshot_date"], "left")
    return found.select(
        "customer_id", "snapshot_date", F.date_diff("snapshot_date", "day").alias("days_since_last_visit"),
        *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("requests_30d", "active_days_30d", *ROUTE_COUNTS)],
    )
