"""Connected components of records linked through shared attribute values.

Records and attribute values form a bipartite graph. Each round, every value
takes the smallest label of its records and every record the smallest label
of its values (two grouped minimums, combined map-side), so a value shared by
a huge number of records costs one partial minimum per input partition. Then
every record takes over the label of the record that its own label names, which
about doubles the distance a label travels: long chains need few rounds. No
pair of records is ever materialised. Labels are checkpointed every round to
keep the plan short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(records: DataFrame, id_col: str, links: DataFrame) -> DataFrame:
    """Label each record with the smallest id of its component.

    ``links`` holds ``(id_col, value)`` rows: records sharing a value are
    linked, chains included. Returns ``(id_col, component)``.
    """
    members = links.select(id_col, "value").filter(F.col("value").isNotNull()).distinct().checkpoint()
    labels = records.select(id_col, F.col(id_col).alias("component")).distinct().checkpoint()
    while True:
        value_min = members.join(labels, id_col).groupBy("value").agg(F.min("component").alias("vmin"))
        offered = members.join(value_min, "value").groupBy(id_col).agg(F.min("vmin").alias("offer"))
        hooked = labels.join(offered, id_col, "left").select(
            id_col,
            F.least("component", F.coalesce("offer", "component")).alias("component"),
            (F.col("offer") < F.col("component")).alias("changed"),
        )
        if not (hooked := hooked.checkpoint()).filter("changed").limit(1).count():
            return labels
        named = hooked.select(F.col(id_col).alias("component"), F.col("component").alias("further"))
        labels = (
            hooked.join(named, "component", "left")
            .select(id_col, F.coalesce("further", "component").alias("component"))
            .checkpoint()
        )
