"""Batch analytics over the web access log.

``parse_access_log`` and ``request_routes`` are stateless column expressions
and serve both batch and streaming input. ``kept_lines`` drops re-deliveries
(identical well-formed text) keeping the first delivery; it is the input of
most reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.accesslog import PARSED_COLUMNS, field, line_fields, typed_fields, well_formed, with_routes
from quire.functions.text import clean_email, normalize_term

PARSED_DDL = (
    "seq_no bigint, ip string, user_email string, event_time timestamp, method string, "
    "url string, protocol string, status int, size int, referrer string, user_agent string, "
    "session_id string, event_type string, is_malformed boolean"
)


def _staged_parse(log: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Fields array, then typed fields, then the well-formed flag.

    The expensive parts (the regex rewrite, the conversions) come out of generators. A
    filter on a column derived from them is not pushed below, where it would repeat them,
    so each runs once per line however many columns and filters read it.
    """
    typed = {"event_time": "_event_time", "status": "_status", "size": "_size"}
    parts = log.select(*keep, "line", F.explode(F.array(line_fields("line"))).alias("_parts"))
    fields = F.struct(*(column.alias(typed[name]) for name, column in typed_fields("_parts").items()))
    converted = parts.select(*keep, "line", "_parts", F.inline(F.array(fields)))
    return converted.withColumn("_ok", well_formed("_parts", typed["event_time"]))


def parse_access_log(log: DataFrame, keep: tuple[str, ...] = ("seq_no",)) -> DataFrame:
    """Typed request rows; lines that do not match the format are flagged and kept."""
    staged = _staged_parse(log, keep)
    ok = F.col("_ok")

    def kept(c: F.Column) -> F.Column:
        return F.when(ok, c)

    user = field("_parts", "user")
    referrer = field("_parts", "referrer")
    columns = {
        "ip": kept(field("_parts", "ip")),
        "user_email": kept(F.when(user != "-", user)),
        "event_time": kept(F.col("_event_time")),
        "method": kept(field("_parts", "method")),
        "url": kept(field("_parts", "url")),
        "protocol": kept(field("_parts", "protocol")),
        "status": kept(F.col("_status")),
        "size": kept(F.col("_size")),
        "referrer": kept(F.when(referrer != "-", referrer)),
        "user_agent": kept(field("_parts", "user_agent")),
        "session_id": kept(field("_parts", "session_id")),
        "event_type": kept(field("_parts", "event_type")),
    }
    return staged.select(
        *keep, *[columns[c].alias(c) for c in PARSED_COLUMNS], (~ok).alias("is_malformed")
    )


def flag_malformed(log: DataFrame, keep: tuple[str, ...], minute: str | None = None) -> DataFrame:
    """The kept columns and ``line`` plus ``is_malformed``, and the event's minute if a name for it is given."""
    staged = _staged_parse(log, keep)
    times = [F.when(F.col("_ok"), F.date_trunc("minute", "_event_time")).alias(minute)] if minute else []
    return staged.select(*keep, "line", (~F.col("_ok")).alias("is_malformed"), *times)


def request_routes(parsed: DataFrame) -> DataFrame:
    """Add route, ISBN, decoded search text and whether the route agrees with the trailer."""
    return with_routes(parsed).withColumn("matches_trailer", F.col("route") == F.col("event_type"))


def first_deliveries_flagged(log: DataFrame) -> DataFrame:
    """``dedup_lines`` with each kept line's ``is_malformed`` flag."""
    flagged = flag_malformed(log, ("seq_no",))
    # Malformed lines group by their own seq_no as well, so every one survives.
    own_key = F.when(F.col("is_malformed"), F.col("seq_no"))
    return flagged.groupBy("line", own_key.alias("_own"), "is_malformed").agg(
        F.min("seq_no").alias("seq_no")
    ).select("seq_no", "line", "is_malformed")


def dedup_lines(log: DataFrame) -> DataFrame:
    """Keep the first delivery (smallest seq_no) of each well-formed line; keep every malformed line.

    Duplicates combine map-side before the shuffle on the line text, so a line
    delivered very many times costs one row per input partition.
    """
    return first_deliveries_flagged(log).select("seq_no", "line")


def kept_requests(log: DataFrame) -> DataFrame:
    """Parsed, routed, well-formed requests of the lines that dedup keeps."""
    kept = first_deliveries_flagged(log).filter(~F.col("is_malformed")).select("seq_no", "line")
    return request_routes(parse_access_log(kept))


def user_of(c: str = "user_email") -> F.Column:
    return F.lower(F.col(c))


def utc_day(c: str = "event_time") -> F.Column:
    return F.to_date(F.col(c))


def events_per_minute(requests: DataFrame) -> DataFrame:
    return requests.groupBy(
        F.date_trunc("minute", "event_time").alias("window_start"), "event_type"
    ).agg(F.count(F.lit(1)).alias("requests"), F.count_distinct(user_of()).alias("users"))


def sliding_route_activity(requests: DataFrame, length: str = "10 minutes", slide: str = "5 minutes") -> DataFrame:
    w = F.window("event_time", length, slide)
    return requests.groupBy(w.start.alias("window_start"), "route").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct(user_of()).alias("users")
    )


def conversion_funnel(requests: DataFrame) -> DataFrame:
    """Distinct users per day at each funnel stage, counted independently."""
    stages = ("book_view", "add_to_cart", "checkout", "order_created")
    names = ("viewed", "added", "checked_out", "ordered")
    stage = F.when(F.col("route").isin(*stages), F.col("route"))
    out = (
        requests.filter(F.col("user_email").isNotNull())
        .select(utc_day().alias("day"), user_of().alias("user"), stage.alias("stage"))
        .distinct()
        .groupBy("day")
        .agg(*[F.count_if(F.col("stage") == s).alias(n) for s, n in zip(stages, names)])
    )
    return out.withColumn(
        "view_to_order_rate", F.when(F.col("viewed") > 0, F.col("ordered") / F.col("viewed"))
    )


def search_terms_daily(requests: DataFrame, k: int = 10) -> DataFrame:
    terms = (
        requests.filter(F.col("route") == "search")
        .select(utc_day().alias("day"), normalize_term(F.col("search_text")).alias("term"))
        .filter(F.col("term").isNotNull() & (F.col("term") != ""))
        .groupBy("day", "term")
        .agg(F.count(F.lit(1)).alias("searches"))
    )
    w = Window.partitionBy("day").orderBy(F.desc("searches"), "term")
    return terms.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k).select(
        "day", "rank", "term", "searches"
    )


def error_rate_by_route(requests: DataFrame) -> DataFrame:
    return (
        requests.groupBy(F.date_trunc("hour", "event_time").alias("hour"), "route")
        .agg(F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status") >= 400).alias("errors"))
        .withColumn("error_rate", F.col("errors") / F.col("requests"))
    )


def hot_user_detection(requests: DataFrame, share: float = 0.05) -> DataFrame:
    """Accounts whose lines exceed ``share`` of all of the day's lines."""
    day = requests.select(utc_day().alias("day"), user_of().alias("user"))
    totals = day.groupBy("day").agg(F.count(F.lit(1)).alias("total"))
    per_user = day.filter(F.col("user").isNotNull()).groupBy("day", "user").agg(
        F.count(F.lit(1)).alias("requests")
    )
    return (
        per_user.join(totals, "day")
        .withColumn("share", F.col("requests") / F.col("total"))
        .filter(F.col("share") > share)
        .select("day", "user", "requests", "share")
    )


def late_line_audit(parsed: DataFrame) -> DataFrame:
    """Arrival delay per event day: lines, late (>10 min), very late (>1 day), worst delay."""
    delay = (F.unix_micros("arrival_time") - F.unix_micros("event_time")) / 1e6
    return (
        parsed.filter(~F.col("is_malformed"))
        .select(utc_day().alias("day"), delay.alias("delay"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("delay") > 600).alias("late_lines"),
            F.count_if(F.col("delay") > 86400).alias("very_late_lines"),
            F.max("delay").alias("max_delay_seconds"),
        )
    )


def clickstream_customer_link(requests: DataFrame, curated_customers: DataFrame) -> DataFrame:
    users = (
        requests.filter(F.col("user_email").isNotNull())
        .groupBy(clean_email("user_email").alias("user"))
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    emails = curated_customers.filter(F.col("email").isNotNull()).groupBy(
        F.col("email").alias("user")
    ).agg(F.min("customer_id").alias("customer_id"))
    return users.join(emails, "user", "left").withColumn("matched", F.col("customer_id").isNotNull())


def _isbn_key(c: str) -> F.Column:
    """ISBN with every hyphen removed, so written forms compare equal."""
    return F.regexp_replace(F.col(c), "-", "")


def book_view_to_purchase(requests: DataFrame, curated_books: DataFrame, lines: DataFrame) -> DataFrame:
    """Views and cart adds per ISBN from the log beside units sold of the book with that ISBN."""
    web = (
        requests.filter(F.col("route").isin("book_view", "add_to_cart") & F.col("isbn").isNotNull())
        .groupBy(_isbn_key("isbn").alias("isbn"))
        .agg(
            F.count_if(F.col("route") == "book_view").alias("views"),
            F.count_if(F.col("route") == "add_to_cart").alias("adds"),
        )
    )
    books = curated_books.filter(F.col("isbn").isNotNull()).select("book_id", _isbn_key("isbn").alias("isbn"))
    catalog = books.groupBy("isbn").agg(F.min("book_id").alias("book_id"))
    sold = lines.join(books, "book_id").groupBy("isbn").agg(F.sum("quantity").alias("ordered_units"))
    return (
        web.join(catalog, "isbn", "full")
        .join(sold, "isbn", "left")
        .select(
            "isbn", "book_id",
            F.coalesce("views", F.lit(0)).cast("bigint").alias("views"),
            F.coalesce("adds", F.lit(0)).cast("bigint").alias("adds"),
            F.coalesce("ordered_units", F.lit(0)).cast("bigint").alias("ordered_units"),
        )
    )


def approx_daily_visitors(parsed: DataFrame, rsd: float = 0.01) -> DataFrame:
    return (
        parsed.filter(~F.col("is_malformed") & F.col("user_email").isNotNull())
        .groupBy(utc_day().alias("day"))
        .agg(F.approx_count_distinct(user_of(), rsd).cast("double").alias("visitors"))
    )


def approx_response_size_quantiles(requests: DataFrame, accuracy: int = 10_000) -> DataFrame:
    q = F.percentile_approx(F.col("size"), [0.5, 0.9, 0.99], accuracy)
    return requests.groupBy("route").agg(q.alias("q")).select(
        "route",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )


def top_viewed_books(requests: DataFrame, k: int = 20) -> DataFrame:
    """The k most viewed ISBNs: a combined count per ISBN, then a top-k that keeps k rows per task."""
    return (
        requests.filter(F.col("route") == "book_view")
        .groupBy("isbn")
        .agg(F.count(F.lit(1)).cast("double").alias("views"))
        .orderBy(F.desc("views"), "isbn")
        .limit(k)
    )


def label_sessions(requests: DataFrame, *keep: str, gap_minutes: int = 30, bucket: str = "1 hour") -> DataFrame:
    """Each user's requests with ``session_start``, the time of the first request in the same session.

    A session ends at a gap longer than ``gap_minutes``; ``keep`` names further columns to return.

    Sessions are cut inside (user, time bucket) groups first, so one very busy
    account is spread over many tasks. Then one summary row per (user, bucket)
    decides whether a bucket's first session continues the previous bucket's
    last one, and every request is labelled with the session it belongs to.
    """
    gap = gap_minutes * 60 * 1_000_000
    ev = requests.filter(F.col("user_email").isNotNull()).select(
        user_of().alias("user"), "event_time", "route", *keep, F.window("event_time", bucket).start.alias("bucket")
    )
    in_bucket = Window.partitionBy("user", "bucket").orderBy("event_time")
    local = ev.withColumn("_before", F.lag("event_time").over(in_bucket)).withColumn(
        "_start", F.max(F.when(_gap_over(gap, "event_time", "_before") == 1, F.col("event_time"))).over(in_bucket)
    )
    buckets = local.groupBy("user", "bucket").agg(
        F.min("event_time").alias("_first"), F.max("event_time").alias("_last"), F.max("_start").alias("_last_start")
    )
    per_user = Window.partitionBy("user").orderBy("bucket")
    # a bucket that only continues a session has no start of its own
    own_start = F.when((F.col("_last_start") > F.col("_first")) | (F.col("_apart") == 1), F.col("_last_start"))
    linked = (
        buckets.withColumn("_before", F.lag("_last").over(per_user))
        .withColumn("_apart", _gap_over(gap, "_first", "_before"))
        .withColumn("_latest", F.max(own_start).over(per_user))
        .withColumn("_continued", F.when(F.col("_apart") == 0, F.lag("_latest").over(per_user)))
        .select("user", "bucket", "_first", "_continued")
    )
    start = F.when(F.col("_start") == F.col("_first"), F.coalesce("_continued", "_start")).otherwise(F.col("_start"))
    return local.join(linked, ["user", "bucket"]).select("user", "event_time", "route", *keep, start.alias("session_start"))


def user_sessions(requests: DataFrame, gap_minutes: int = 30, bucket: str = "1 hour") -> DataFrame:
    """Start, end and activity of each user's sessions; a session ends at a gap longer than ``gap_minutes``.

    Requests are first folded to sessions inside (user, time bucket) groups, so one very busy
    account is spread over many tasks. Only these few rows per user are then put in order and
    joined where the gap between them is short enough.
    """
    gap = gap_minutes * 60 * 1_000_000
    by_bucket = Window.partitionBy("user", "bucket").orderBy("event_time")
    by_user = Window.partitionBy("user").orderBy("start")
    events = requests.filter(F.col("user_email").isNotNull()).select(
        user_of().alias("user"), "event_time", "route", F.window("event_time", bucket).start.alias("bucket")
    )
    pieces = (
        events.withColumn("_before", F.lag("event_time").over(by_bucket))
        .withColumn("piece", F.sum(_gap_over(gap, "event_time", "_before")).over(by_bucket))
        .groupBy("user", "bucket", "piece")
        .agg(
            F.min("event_time").alias("start"),
            F.max("event_time").alias("end"),
            F.count(F.lit(1)).alias("events"),
            F.collect_set("route").alias("routes"),
        )
    )
    routes = F.array_distinct(F.flatten(F.collect_list("routes")))
    return (
        pieces.withColumn("_before", F.lag("end").over(by_user))
        .withColumn("session", F.sum(_gap_over(gap, "start", "_before")).over(by_user))
        .groupBy("user", "session")
        .agg(
            F.min("start").alias("session_start"),
            F.max("end").alias("session_end"),
            F.sum("events").alias("events"),
            F.size(routes).cast("bigint").alias("routes"),
            F.array_contains(routes, "order_created").alias("ordered"),
        )
        .drop("session")
    )


def _gap_over(gap: int, time: str, before: str) -> F.Column:
    """1 where a time follows the one before it by more than ``gap`` microseconds, or none does."""
    apart = F.unix_micros(time) - F.unix_micros(before)
    return F.when(apart <= gap, 0).otherwise(1)
