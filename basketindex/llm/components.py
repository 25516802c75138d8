"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketindex.llm.storage import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Give each linked node the smallest node of its component.

    ``links`` has two columns of comparable ids, in any direction; self links
    and nulls are ignored. Returns ``node, root`` for every node except the
    roots themselves. Alternates large-star and small-star steps, which keep
    the number of links from growing and need about log(n) rounds. Nodes with
    many neighbours only meet partial minima and joins that Spark can split.
    """
    a, b = links.columns
    edges = saved(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
                  .filter("node > root").distinct())
    state = _state(edges)
    while True:
        both = edges.union(edges.select("root", "node"))
        low = both.groupBy("node").agg(F.min("root").alias("low"))
        large = (both.filter("root > node").join(low, "node")
                 .select(F.col("root").alias("node"), F.least("node", "low").alias("root")).distinct())
        low = large.groupBy("node").agg(F.min("root").alias("low"))
        small = (large.join(low, "node")
                 .select(F.explode(F.array("node", "root")).alias("node"), F.col("low").alias("root"))
                 .filter("node > root").distinct())
        edges = saved(small)
        before, state = state, _state(edges)
        if state == before:
            return edges


def _state(edges: DataFrame) -> tuple:
    """A fingerprint of the set of links that doesn't depend on their order."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())
