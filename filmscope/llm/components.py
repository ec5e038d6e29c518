"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmscope.llm.tables import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for all nodes of ``edges``.

    ``edges`` has columns a and b.  Every round gives a node the smallest label among its
    neighbours and itself, then that label's own label, so labels travel twice as far each round.
    """
    both = edges.where("a <> b").select(F.col("a").alias("node"), F.col("b").alias("other"))
    both = saved(both.unionByName(both.select(F.col("other").alias("node"), F.col("node").alias("other"))).distinct(), "edges")
    labels = saved(both.groupBy("node").agg(F.least("node", F.min("other")).alias("component")), "labels")
    while True:
        of_others = labels.select(F.col("node").alias("other"), F.col("component").alias("theirs"))
        least = both.join(of_others, "other").groupBy("node").agg(F.min("theirs").alias("theirs"))
        nearer = labels.join(least, "node").select("node", "component", F.least("component", "theirs").alias("nearer"))
        nearer = saved(nearer, "labels")
        jump = nearer.select(F.col("node").alias("nearer"), F.col("nearer").alias("further"))
        moved = saved(nearer.join(jump, "nearer").select("node", "further", (F.col("further") < F.col("component")).alias("moved")), "labels")
        labels = moved.select("node", F.col("further").alias("component"))
        if moved.where("moved").isEmpty():
            return labels
