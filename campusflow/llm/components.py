"""Connected components of a table of links, by distributed minimum labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.llm.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Return (id, component) for every id in `links` (a, b); component is its smallest id.

    Each round takes the smallest label among a node's neighbours and then follows that
    label to its own label, which halves the length of chains. Links of a node to itself,
    repeated links and links with a null end are ignored. No links give no rows.
    """
    links = links.where("a <> b").select("a", "b").distinct()
    edges = stored(links.union(links.select("b", "a")).distinct(), "component-edges")
    labels = stored(
        edges.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("near"))
        .select("id", F.least("id", "near").alias("component")), "component-labels")
    while True:
        near = edges.join(labels.withColumnRenamed("id", "b"), "b") \
            .groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        lower = labels.join(near, "id").select(
            "id", F.col("component").alias("before"), F.least("component", "near").alias("at"))
        target = labels.select(F.col("id").alias("at"), F.col("component").alias("next"))
        moved = stored(
            lower.join(target, "at")
            .select("id", F.least("at", "next").alias("component"), "before"), "component-labels")
        labels = moved.select("id", "component")
        if moved.where("component <> before").isEmpty():
            return labels
