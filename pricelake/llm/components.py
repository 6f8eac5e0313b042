"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in the edges ``(a, b)``; the component is its smallest id.

    Each turn gives every id the smallest component among its neighbours and
    then follows that component's own one, so long chains close quickly.
    Turns are cut from each other by checkpoints.
    """
    both = edges.select("a", "b").union(edges.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("component"))
    while True:
        near = both.join(labels, both["b"] == labels["id"]).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near, labels["id"] == near["a"]).select(
            "id", "component", F.least("component", "near").alias("next")
        )
        parents = labels.select(F.col("id").alias("next"), F.col("component").alias("above"))
        jumped = lower.join(parents, "next").select("id", "component", F.least("next", "above").alias("next")).checkpoint()
        labels = jumped.select("id", F.col("next").alias("component"))
        if jumped.where("next < component").isEmpty():
            return labels
