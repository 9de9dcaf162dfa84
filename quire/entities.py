"""Declarative specs of the shop's four source entities.

One ``EntitySpec`` per entity holds what the generic operators need: the
declared columns and types, the raw-layer gate, the curation key and rules, and
the source database's constraints. Adding an entity means adding a spec.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.text import clean_email, title_case

TS = "timestamp"


@dataclass(frozen=True)
class Check:
    """A row predicate with the text reported when a row fails it.

    ``passes`` must be true for a good row; a NULL counts as passing, so that
    null handling stays with the not-null checks.
    """

    name: str
    passes: Callable[[], Column]


@dataclass(frozen=True)
class EntitySpec:
    name: str                      # entity name, also the raw layer's source_table value
    source: str                    # name of the source table it is extracted from
    columns: tuple[tuple[str, str], ...]
    required: tuple[str, ...]      # raw gate: columns that must be non-null
    key: tuple[str, ...]           # curation key
    tie_breakers: tuple[str, ...] = ()   # extra descending order after updated_at, ingestion_timestamp
    raw_checks: tuple[Check, ...] = ()   # raw gate checks beyond not-null
    rule_required: tuple[str, ...] = ()  # curation: non-null columns
    rule_checks: tuple[Check, ...] = ()  # curation: other conditions
    cleaner: Callable[[DataFrame], DataFrame] | None = None
    not_null: tuple[str, ...] = ()       # source database NOT NULL columns
    max_lengths: tuple[tuple[str, int], ...] = ()
    ranges: tuple[Check, ...] = ()
    unique: tuple[str, ...] = ()          # unique columns besides the primary key
    primary_key: str = ""
    parents: tuple[tuple[str, str, str], ...] = field(default=())  # (column, parent entity, parent key)

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{c} {t}" for c, t in self.columns)


def _clean_customers(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "email": clean_email("email"),
            "first_name": title_case("first_name"),
            "last_name": title_case("last_name"),
            "city": title_case("city"),
            "country": title_case("country"),
        }
    )


BOOKS = EntitySpec(
    name="books",
    source="books",
    columns=(
        ("book_id", "string"), ("isbn", "string"), ("title", "string"), ("author", "string"),
        ("category", "string"), ("publisher", "string"), ("publication_year", "int"),
        ("price", "decimal(10,2)"), ("stock", "int"), ("description", "string"),
        ("created_at", TS), ("updated_at", TS), ("deleted_at", TS),
    ),
    required=("book_id", "title", "author", "price", "stock", "created_at", "updated_at"),
    key=("book_id",),
    rule_required=("book_id", "isbn", "title", "author"),
    rule_checks=(
        Check("price > 0", lambda: F.col("price") > 0),
        Check("stock >= 0", lambda: F.col("stock") >= 0),
    ),
    not_null=("book_id", "title", "author", "price", "stock", "created_at", "updated_at"),
    max_lengths=(("isbn", 20), ("title", 255), ("author", 255), ("category", 120), ("publisher", 180)),
    ranges=(
        Check("price >= 0", lambda: F.col("price") >= 0),
        Check("stock >= 0", lambda: F.col("stock") >= 0),
    ),
    unique=("isbn",),
    primary_key="book_id",
)

CUSTOMERS = EntitySpec(
    name="customers",
    source="customers",
    columns=(
        ("customer_id", "string"), ("first_name", "string"), ("last_name", "string"),
        ("email", "string"), ("phone", "string"), ("city", "string"), ("country", "string"),
        ("created_at", TS), ("updated_at", TS), ("deleted_at", TS),
    ),
    required=("customer_id", "first_name", "last_name", "email", "created_at", "updated_at"),
    key=("customer_id",),
    cleaner=_clean_customers,
    rule_required=("customer_id",),
    rule_checks=(Check("email not empty", lambda: F.length("email") > 0),),
    not_null=("customer_id", "first_name", "last_name", "email", "created_at", "updated_at"),
    max_lengths=(
        ("first_name", 120), ("last_name", 120), ("email", 255), ("phone", 30),
        ("city", 120), ("country", 120),
    ),
    unique=("email",),
    primary_key="customer_id",
)

# Order statuses that count as a sale.
BILLABLE_STATUSES = ("paid", "completed", "shipped")

ORDERS = EntitySpec(
    name="orders",
    source="book_orders",
    columns=(
        ("order_id", "string"), ("customer_id", "string"), ("order_status", "string"),
        ("total_amount", "decimal(12,2)"), ("order_timestamp", TS), ("created_at", TS),
        ("updated_at", TS), ("deleted_at", TS),
    ),
    required=(
        "order_id", "customer_id", "order_status", "total_amount", "order_timestamp",
        "created_at", "updated_at",
    ),
    key=("order_id",),
    rule_required=("order_id", "customer_id", "order_timestamp"),
    rule_checks=(
        Check("total_amount >= 0", lambda: F.col("total_amount") >= 0),
        Check("billable status", lambda: F.col("order_status").isin(*BILLABLE_STATUSES)),
    ),
    not_null=(
        "order_id", "customer_id", "order_status", "total_amount", "order_timestamp",
        "created_at", "updated_at",
    ),
    max_lengths=(("order_status", 30),),
    ranges=(Check("total_amount >= 0", lambda: F.col("total_amount") >= 0),),
    primary_key="order_id",
    parents=(("customer_id", "customers", "customer_id"),),
)

ORDER_ITEMS = EntitySpec(
    name="order_items",
    source="order_items",
    columns=(
        ("order_item_id", "string"), ("order_id", "string"), ("book_id", "string"),
        ("quantity", "int"), ("unit_price", "decimal(10,2)"), ("line_total", "decimal(12,2)"),
        ("created_at", TS), ("updated_at", TS),
    ),
    required=(
        "order_item_id", "order_id", "book_id", "quantity", "unit_price", "created_at",
        "updated_at",
    ),
    raw_checks=(
        Check("quantity <= 0", lambda: F.col("quantity") > 0),
        Check("unit_price < 0", lambda: F.col("unit_price") >= 0),
    ),
    key=("order_id", "book_id"),
    tie_breakers=("order_item_id",),
    rule_required=("order_id", "book_id"),
    rule_checks=(
        Check("quantity > 0", lambda: F.col("quantity") > 0),
        Check("unit_price > 0", lambda: F.col("unit_price") > 0),
    ),
    not_null=(
        "order_item_id", "order_id", "book_id", "quantity", "unit_price", "created_at",
        "updated_at",
    ),
    ranges=(
        Check("unit_price >= 0", lambda: F.col("unit_price") >= 0),
        Check("quantity > 0", lambda: F.col("quantity") > 0),
    ),
    primary_key="order_item_id",
    parents=(("order_id", "orders", "order_id"), ("book_id", "books", "book_id")),
)

ENTITIES: dict[str, EntitySpec] = {s.name: s for s in (BOOKS, CUSTOMERS, ORDERS, ORDER_ITEMS)}

# Lineage columns the raw and curated layers append.
RAW_LINEAGE = (("source_table", "string"), ("ingestion_timestamp", TS), ("ingestion_date", "date"))
CURATED_LINEAGE = (("curated_entity", "string"), ("curated_timestamp", TS), ("curated_date", "date"))


def entity(name: str) -> EntitySpec:
    """Look up a spec by entity name; unknown names are an error."""
    try:
        return ENTITIES[name]
    except KeyError:
        raise ValueError(f"unknown entity {name!r}; known: {sorted(ENTITIES)}") from None


def raw_ddl(spec: EntitySpec) -> str:
    return ", ".join(f"{c} {t}" for c, t in (*spec.columns, *RAW_LINEAGE))


def curated_ddl(spec: EntitySpec) -> str:
    return ", ".join(f"{c} {t}" for c, t in (*spec.columns, *RAW_LINEAGE, *CURATED_LINEAGE))
