"""Reading a source table straight from the shop's transactional database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    predicates: list[str] | None = None,
) -> DataFrame:
    """Read one whole table over JDBC, split into parallel range reads.

    Numeric keys split with ``partition_column`` and bounds; UUID keys, which
    have no numeric range, split with ``predicates`` such as
    ``["substr(id, 1, 1) < '8'", "substr(id, 1, 1) >= '8'"]``. Each partition is
    one database connection, so size ``num_partitions`` to what the database
    can serve, not to the cluster.
    """
    props = dict(properties or {})
    if predicates:
        return spark.read.jdbc(url, table, predicates=predicates, properties=props)
    if partition_column:
        return spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=props,
        )
    return spark.read.jdbc(url, table, properties=props)
