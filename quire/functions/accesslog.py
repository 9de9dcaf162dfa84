"""Expressions that parse the shop's web access log.

A line is the combined access-log format plus a trailer naming the event:

    IP - USER [dd/Mon/yyyy:HH:mm:ss +zzzz] "METHOD URL PROTOCOL" STATUS SIZE "REFERRER" "AGENT" "session_id=S event_type=T"

Everything is built from Spark SQL functions, so parsing runs inside
whole-stage code generation and works the same on batch and streaming input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The whole line, one capture group per field; \z anchors at the very end, so a
# trailing newline makes the line malformed.
LINE_PATTERN = (
    r"^([^ ]+) - ([^ ]+) \[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\] "
    r'"([^ ]+) ([^ ]+) ([^ ]+)" (\d+) (\d+) "([^"]*)" "([^"]*)" '
    r'"session_id=([^ ]+) event_type=([^ ]+)"\z'
)
TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"
SEPARATOR = "\u0001"

FIELDS = (
    "ip", "user", "time", "method", "url", "protocol", "status", "size",
    "referrer", "user_agent", "session_id", "event_type",
)

PARSED_COLUMNS = (
    "ip", "user_email", "event_time", "method", "url", "protocol", "status", "size",
    "referrer", "user_agent", "session_id", "event_type",
)

# The shop's routes with a fixed path: method and path, route name.
ROUTES = {
    "GET /home": "home_view",
    "GET /search": "search",
    "GET /books": "book_list_view",
    "POST /cart/add": "add_to_cart",
    "GET /cart": "cart_view",
    "POST /checkout": "checkout",
    "POST /api/orders": "order_created",
}
# One book's page; the group is its ISBN.
BOOK_PAGE = r"^GET /books/([^/]+)\z"


def line_fields(line: str | Column = "line") -> Column:
    """The twelve raw fields of a matching line as an array; NULL when the line does not match.

    One regex pass rewrites a matching line into its fields joined by a
    separator byte; the rare line that already holds that byte falls back to
    one extraction per field.
    """
    text = F.col(line) if isinstance(line, str) else line
    joined = F.split(
        F.regexp_replace(text, LINE_PATTERN, SEPARATOR.join(f"${i + 1}" for i in range(len(FIELDS)))),
        SEPARATOR,
    )
    extracted = F.array(*[F.regexp_extract(text, LINE_PATTERN, i + 1) for i in range(len(FIELDS))])
    return F.when(
        F.coalesce(text.rlike(LINE_PATTERN), F.lit(False)),
        F.when(~text.contains(SEPARATOR), joined).otherwise(extracted),
    )


def field(parts: str, name: str) -> Column:
    """One raw field out of a ``line_fields`` array."""
    return F.get(F.col(parts), FIELDS.index(name))


def typed_fields(parts: str) -> dict[str, Column]:
    """The three fields that need conversion, NULL when they do not convert.

    The pattern admits any number of digits, so a status or size beyond an int is NULL.
    """
    return {
        "event_time": F.try_to_timestamp(field(parts, "time"), F.lit(TIME_FORMAT)),
        "status": field(parts, "status").try_cast("int"),
        "size": field(parts, "size").try_cast("int"),
    }


def well_formed(parts: str, event_time: str) -> Column:
    """A line matches the format and records a time that exists."""
    return F.col(parts).isNotNull() & F.col(event_time).isNotNull()


def query_param(query: Column, name: str) -> Column:
    """Raw value of the first ``name`` parameter of a query string; NULL when absent."""
    present = query.rlike(f"(^|&){name}=")
    return F.when(present, F.regexp_extract(query, f"(?:^|&){name}=([^&]*)", 1))


def form_decode(value: Column) -> Column:
    """Decode a form-encoded value: '+' is a space, %XX escapes are UTF-8 bytes.

    NULL when the bytes are not valid UTF-8. A '%' not followed by two hex
    digits is kept as it is.
    """
    spaced = F.regexp_replace(value, r"\+", " ")
    tokens = F.regexp_extract_all(spaced, F.lit(r"%[0-9A-Fa-f]{2}|[^%]+|%"), F.lit(0))
    as_hex = F.transform(
        tokens,
        lambda t: F.when(
            t.rlike(r"^%[0-9A-Fa-f]{2}$"), F.substring(t, 2, 2)
        ).otherwise(F.hex(F.encode(t, "UTF-8"))),
    )
    raw_bytes = F.unhex(F.array_join(as_hex, ""))
    return F.try_validate_utf8(raw_bytes.cast("string"))


def with_routes(requests: DataFrame) -> DataFrame:
    """Add route name, requested ISBN and decoded search text to rows with ``method`` and ``url``.

    The target and then the route are columns of their own before others refer to them,
    so each is worked out once per request.
    """
    url = F.col("url")
    query = F.when(F.instr(url, "?") > 0, F.substring(url, F.instr(url, "?") + 1, F.length(url)))
    target = F.concat("method", F.lit(" "), F.substring_index(url, "?", 1))
    known = F.create_map(*(F.lit(text) for pair in ROUTES.items() for text in pair))
    route = F.when(F.col("_target").rlike(BOOK_PAGE), "book_view").otherwise(F.try_element_at(known, "_target"))
    isbn = F.when(F.col("route") == "book_view", F.regexp_extract("_target", BOOK_PAGE, 1)).when(
        F.col("route") == "add_to_cart", query_param(F.col("_query"), "book_id")
    )
    return (
        requests.withColumns({"_target": target, "_query": query})
        .withColumn("route", F.coalesce(route, F.lit("other")))
        .withColumns({"isbn": isbn, "_q": F.when(F.col("route") == "search", query_param(F.col("_query"), "q"))})
        .withColumn("search_text", form_decode(F.col("_q")))
        .drop("_target", "_query", "_q")
    )
