"""Import of orders that name customers by e-mail and books by ISBN."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def import_outcomes(batch: DataFrame, orders: DataFrame, customers: DataFrame, books: DataFrame) -> DataFrame:
    """What becomes of each order of a batch: ``order_id``, ``customer_id`` and ``outcome``.

    ``batch`` holds ``order_id``, ``email``, ``total_amount`` and ``lines``, an array of
    structs with an ``isbn``. An order is inserted if its customer and books are known
    and neither a paid order of that e-mail and amount nor an earlier such order of the
    batch exists. E-mails and ISBNs are compared exactly.
    """
    known = customers.groupBy("email").agg(F.min("customer_id").alias("customer_id"))
    isbns = books.select("isbn").distinct()
    lines = batch.select("order_id", F.explode("lines").alias("line")).select("order_id", "line.isbn")
    unknown = lines.join(isbns, "isbn", "left_anti").select("order_id").distinct().withColumn("_unknown", F.lit(True))
    paid = (
        orders.filter("order_status = 'paid'")
        .join(customers.select("customer_id", "email"), "customer_id")
        .select("email", "total_amount")
        .distinct()
        .withColumn("_paid", F.lit(True))
    )
    checked = (
        batch.join(known, "email", "left")
        .join(unknown, "order_id", "left")
        .join(paid, ["email", "total_amount"], "left")
        .withColumn("_no_book", F.col("_unknown").isNotNull() | (F.coalesce(F.size("lines"), F.lit(0)) <= 0))
        .withColumn("_new", F.col("customer_id").isNotNull() & ~F.col("_no_book") & F.col("_paid").isNull())
    )
    first = checked.filter("_new").groupBy("email", "total_amount").agg(F.min("order_id").alias("_first"))
    outcome = (
        F.when(F.col("customer_id").isNull(), "unknown_customer")
        .when(F.col("_no_book"), "unknown_book")
        .when(F.col("_new") & (F.col("order_id") == F.col("_first")), "inserted")
        .otherwise("exists")
    )
    return checked.join(first, ["email", "total_amount"], "left").select(
        "order_id", "customer_id", outcome.alias("outcome")
    )


def inserted_rows(batch: DataFrame, outcomes: DataFrame, books: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The orders to add to the target, as paid, and their lines with book ids."""
    new = batch.join(outcomes.filter("outcome = 'inserted'"), "order_id")
    by_isbn = books.groupBy("isbn").agg(F.min("book_id").alias("book_id"))
    lines = new.select("order_id", F.explode("lines").alias("line")).select("order_id", "line.*")
    orders = new.select("order_id", "customer_id", F.lit("paid").alias("order_status"), "total_amount", "order_timestamp")
    return orders, lines.join(by_isbn, "isbn").drop("isbn")


def import_orders(
    batch: DataFrame, orders_path: str, lines_path: str, customers: DataFrame, books: DataFrame, outcomes_path: str
) -> DataFrame:
    """Add a batch's new orders and lines to the stored target; returns every order's outcome.

    Outcomes are stored first, lines next and orders last: until an order is there, the
    next run inserts it again.
    """
    spark = batch.sparkSession
    import_outcomes(batch, spark.read.parquet(orders_path), customers, books).write.parquet(outcomes_path)
    outcomes = spark.read.parquet(outcomes_path)
    orders, lines = inserted_rows(batch, outcomes, books)
    lines.write.mode("append").parquet(lines_path)
    orders.write.mode("append").parquet(orders_path)
    return outcomes
