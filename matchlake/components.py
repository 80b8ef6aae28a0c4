"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(edges: DataFrame) -> DataFrame:
    """The least reachable node (``label``) of every ``node`` in ``edges`` (``a``, ``b``).

    Each round, a node takes the least label among its neighbours, and then the
    label of that label, so a chain shrinks by more than half. Nodes without
    edges don't appear.
    """
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a <> b")
    both = both.distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label"))
    labels = labels.select("node", F.least("node", "label").alias("label")).checkpoint()
    while True:
        near = (both.join(labels, F.col("b") == F.col("node")).groupBy(F.col("a").alias("to"))
                .agg(F.min("label").alias("nearest")))
        lower = (labels.join(near, F.col("node") == F.col("to"))
                 .select("node", F.col("label").alias("old"), F.least("label", "nearest").alias("label")))
        jump = labels.select(F.col("node").alias("via"), F.col("label").alias("beyond"))
        new = (lower.join(jump, F.col("label") == F.col("via"), "left")
               .select("node", "old", F.least("label", F.coalesce("beyond", "label")).alias("label"))).checkpoint()
        changed = new.where("label <> old").limit(1).count()
        labels = new.select("node", "label")
        if not changed:
            return labels
