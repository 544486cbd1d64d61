"""Connected components of a graph kept as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from croplens.llm.staging import staged


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id that occurs in ``links`` (u, v), where component is
    the smallest id reachable.

    Alternates two steps: each node hangs its larger neighbours, then its smaller ones,
    under the smallest node it knows, until every component is one star.  The number of
    rounds grows with the logarithm of the longest path.  A node's neighbours are never
    gathered: only their minimum is joined back, so hubs of any size are fine.  Each
    round is a written table.  NULL ids and links of a node to itself are ignored."""
    edges = staged(links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("v", "u"))
        large = (both.join(_smallest_neighbour(both), "u").where("v > u")
                 .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())
        low = large.groupBy("u").agg(F.min("v").alias("low"))
        small = (large.join(low, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
                 .union(low.select("u", F.col("low").alias("v"))).distinct())
        edges = staged(small, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return (edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
            .union(edges.select("v", "v").distinct()))
