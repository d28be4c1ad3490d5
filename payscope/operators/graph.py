"""Groups of things that are linked, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node``, ``component`` (the smallest node reachable) for every node of
    the edges ``a``, ``b`` (of one ordered type, either direction).

    In every pass a node takes the smallest label among its neighbours and then
    the label of that label, so distances shrink by more than half each time.
    Labels live in stored tables; only whether any changed reaches the driver.
    """
    both = edges.select("a", "b").unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = stored(both, "edges")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "labels")
    while True:
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("near"))
        hooked = labels.join(near, labels.node == near.a).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("label")
        )
        above = labels.select(F.col("node").alias("label"), F.col("component").alias("above"))
        new = hooked.join(above, "label", "left").select("node", "old", F.coalesce("above", "label").alias("component"))
        new = stored(new, "labels")
        changed = new.filter("old != component").limit(1).count()
        labels = new.select("node", "component")
        if not changed:
            return labels
