"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import cut_lineage


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (a long, b long) to the smallest node that
    can be reached from it, as (node, component).

    Two steps alternate until nothing changes: every node passes the smallest
    of its neighbours to its larger neighbours, then to its smaller ones. Both
    are a minimum per node joined back to the links, so a node with very many
    links costs no single task, and the number of rounds grows with the
    logarithm of the longest chain. No links give no rows.
    """
    edges = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct())
    seen = _fingerprint(edges)
    while seen[0]:
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.min("low").alias("least"))
        edges = cut_lineage(both.join(least, "high").where("low > high")
                            .select(F.col("low").alias("high"), F.least("high", "least").alias("low")).distinct())
        least = edges.groupBy("high").agg(F.min("low").alias("least"))
        nearer = edges.join(least, "high")
        edges = cut_lineage(nearer.select("high", F.col("least").alias("low"))
                            .union(nearer.where("low > least").select("low", "least")).distinct())
        now = _fingerprint(edges)
        if now == seen:
            break
        seen = now
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        edges.select("low", "low").distinct())
