"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomrates.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (``a``, ``b``).

    Each turn takes the smallest label among a node's neighbours and then that label's own label,
    so the distance to the smallest node halves. A node with very many links is one row per task
    before anything moves.
    """
    both = stored(links.select("a", "b").unionAll(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select(
        "node", F.least("node", "near").alias("component"), F.lit(True).alias("changed")), "labels")
    while not labels.where("changed").isEmpty():
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        closer = labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("component").alias("before"), F.least("component", "near").alias("component")
        )
        further = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
        labels = stored(
            closer.join(further, "component").select(
                "node",
                F.least("component", "further").alias("component"),
                (F.least("component", "further") != F.col("before")).alias("changed"),
            ),
            "labels",
        )
    return labels.select("node", "component")
