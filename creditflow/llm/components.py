"""Connected components of a large graph, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.llm.tables import stored


def _to_lowest(edges: DataFrame) -> DataFrame:
    """Each edge's node with the lowest neighbour of that node; combined before the shuffle, so hub nodes are cheap."""
    return edges.groupBy("u").agg(F.min("v").alias("low"))


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Per node with an edge to another one: ``node`` and ``component``, the lowest node reachable.

    Large-star steps link a node's higher neighbours to its lowest one,
    small-star steps its lower neighbours; both keep the components and end in
    stars after about log(n) rounds. Each round is a stored table, so neither
    nodes nor edges reach the driver. The lowest nodes themselves are listed.
    """
    pairs = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter("u > v").distinct()
    state, before = stored(pairs, "edges"), None
    while True:
        seen = state.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == before:
            break
        before = seen
        both = state.union(state.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (
            both.join(_to_lowest(both), "u").filter("v > u")
            .select(F.col("v").alias("u"), F.least("u", "low").alias("v")).distinct()
        )
        large = stored(large, "edges")
        low = _to_lowest(large)
        small = large.join(low, "u").filter("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        state = stored(small.union(low.select("u", F.col("low").alias("v"))).distinct(), "edges")
    nodes = state.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.union(state.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
