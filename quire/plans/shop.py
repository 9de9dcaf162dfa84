"""The shop's layers as lazy DataFrames over a folder of source extracts.

``Shop`` lands and curates the extracts in one plan, without writing, for jobs
that only need the curated state; the stored-lake jobs in ``quire.plans.lake``
write the same layers to disk. Both use the same operators.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.entities import BILLABLE_STATUSES
from quire.operators.gates import curate, land
from quire.sources.extracts import read_access_log, read_extract

DEFAULT_RUN_TIME = datetime(2025, 1, 1, 3, 0, tzinfo=timezone.utc)


def valid_orders(curated_orders: DataFrame) -> DataFrame:
    """Orders that count as sales: not soft-deleted, billable status."""
    return curated_orders.filter(
        F.col("deleted_at").isNull() & F.col("order_status").isin(*BILLABLE_STATUSES)
    )


def sold_lines(curated_items: DataFrame) -> DataFrame:
    """Lines with a price and a quantity, whatever their order."""
    return curated_items.filter((F.col("quantity") > 0) & (F.col("unit_price") > 0))


def valid_lines(curated_items: DataFrame, orders: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Curated lines of the given orders, priced and counted, with the order's fields.

    ``by`` names further columns on which lines and orders must agree.
    """
    lines = sold_lines(curated_items).select(
        *by, "order_item_id", "order_id", "book_id", "quantity", "unit_price", "line_total"
    )
    return lines.join(orders.select(*by, "order_id", "customer_id", "order_timestamp"), [*by, "order_id"])


def live_books(curated_books: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    return curated_books.filter(F.col("deleted_at").isNull()).select(*by, "book_id", "category")


@dataclass
class Shop:
    spark: SparkSession
    source_dir: str
    run_time: datetime = DEFAULT_RUN_TIME
    extracted_before: datetime | None = None

    def extract(self, entity_name: str) -> DataFrame:
        df = read_extract(self.spark, self.source_dir, entity_name)
        if self.extracted_before is not None:
            df = df.filter(F.col("extracted_at") < F.lit(self.extracted_before))
        return df

    def raw(self, entity_name: str) -> DataFrame:
        return land(self.extract(entity_name), entity_name)

    def curated(self, entity_name: str, without: tuple[str, ...] = ()) -> DataFrame:
        """The entity's curated rows; columns named in ``without`` are neither read nor moved."""
        return curate(self.raw(entity_name).drop(*without), entity_name, self.run_time)

    def catalog(self) -> DataFrame:
        """Curated books without their long descriptions."""
        return self.curated("books", without=("description",))

    def valid_orders(self) -> DataFrame:
        return valid_orders(self.curated("orders"))

    def valid_lines(self) -> DataFrame:
        return valid_lines(self.curated("order_items"), self.valid_orders())

    def access_log(self) -> DataFrame:
        return read_access_log(self.spark, self.source_dir)
