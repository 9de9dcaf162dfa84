"""Global positions over a total order, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here rows are range-partitioned on the order, numbered inside each partition,
and shifted by the row counts of the partitions before them; only one count
per partition reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def global_position(df: DataFrame, order: Sequence[Column], name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row in the total order ``order``.

    ``order`` must be a total order (end it with a unique key) so positions are
    repeatable. Rows are shuffled once: sorted partitions are numbered where they
    are, by ids that hold the partition and the row within it. They are checkpointed
    so the partition counts and the final rows come from the same partitioning.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    row_bits = 33  # of monotonically_increasing_id; the partition number stands above
    ranged = (
        df.repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_id", F.monotonically_increasing_id())
        .withColumns({"_part": F.shiftright("_id", row_bits), "_local": F.col("_id").bitwiseAND((1 << row_bits) - 1) + 1})
        .drop("_id")
        .checkpoint()
    )
    counts = sorted(ranged.groupBy("_part").count().collect())
    starts = [0, *accumulate(c["count"] for c in counts)][:-1]
    offsets = spark.createDataFrame(
        [(c["_part"], s) for c, s in zip(counts, starts)], "_part long, _offset long"
    )
    # One row per partition: bounded by the partition count, safe to broadcast.
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_local"))
        .drop("_part", "_local", "_offset")
    )
