"""Connected components of a link table, by minimum labels and pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import discard, materialize


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Label every node of ``links`` with the smallest node it can reach.

    Returns (node, component), one row per node that has a link.  Each pass takes the
    smallest label among a node's neighbours and then the label of that label, so
    chains shorten by half or more; every pass is written to the shared folder, which
    keeps the plan short and survives lost executors.  All tables here grow with the links
    and their files say little about their size in memory, so none is broadcast.
    """
    both = materialize(
        links.select(F.col(a).alias("node"), F.col(b).alias("other"))
        .union(links.select(F.col(b), F.col(a))).where("node <> other").distinct(),
        "links",
    )
    labels = materialize(both.groupBy("node").agg(F.least("node", F.min("other")).alias("component")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("node", "other").hint("merge"), "other").groupBy("node").agg(F.min("component").alias("near"))
        hopped = labels.join(near.hint("merge"), "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("next"))
        parents = labels.select(F.col("node").alias("next"), F.col("component").alias("above"))
        passed = materialize(
            hopped.join(parents.hint("merge"), "next", "left").select("node", "old", F.least("next", F.coalesce("above", "next")).alias("component")),
            "labels",
        )
        changed = passed.where("old <> component").limit(1).count()
        discard(labels)
        labels = passed.drop("old")
        if not changed:
            discard(both)
            return labels
