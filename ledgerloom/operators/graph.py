"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.sources.store import stored


def components(links: DataFrame) -> DataFrame:
    """``id, component`` (the smallest id reachable) for every id in ``links``
    (``a, b``).

    Each round gives every id the smallest label among its neighbours and then
    the label of its label, so labels travel twice as far each time and long
    chains take few rounds.  Each round is stored: nothing is collected and a
    lost executor repeats one round at most.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("id")).agg(F.least(F.first("a"), F.min("b")).alias("component")), "labels")
    while True:
        near = both.join(labels, both.b == labels.id).groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        lower = labels.join(near, "id").select("id", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        root = labels.select(F.col("id").alias("component"), F.col("component").alias("root"))
        moved = stored(lower.join(root, "component", "left").select("id", "old", F.least("component", "root").alias("component")), "labels")
        labels = moved.select("id", "component")
        if moved.where("component < old").isEmpty():
            return labels
