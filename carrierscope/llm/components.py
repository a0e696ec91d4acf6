"""Connected components of a graph that no single machine can hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrierscope.llm.text import stored


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Joins every edge (u, v) with the smallest v of its u."""
    return edges.join(edges.groupBy("u").agg(F.min("v").alias("least")), "u")


def components(links: DataFrame) -> DataFrame:
    """One row per linked id: id and component, the smallest id that it reaches.

    `links` has the columns a and b. In turn, every node hands its larger and
    then its smaller neighbours to the smallest one, until the edges form stars
    around the smallest id of each component. The number of turns grows with
    the logarithm of the graph's size. Each turn's edges are written to the
    shared folder, so a lost executor costs one turn at most.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges = stored(edges, "component_edges")
    seen = None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == seen:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct()
            )
        seen = mark
        both = edges.union(edges.select("v", "u"))
        large = _to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.least("u", "least").alias("v"))
        small = _to_smallest(large.distinct())
        edges = stored(
            small.where("v <> least").select(F.col("v").alias("u"), F.col("least").alias("v"))
            .union(small.select("u", "least"))
            .distinct(),
            "component_edges",
        )
