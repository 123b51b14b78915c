"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links (a, b)``; the root is the smallest node reachable.

    Each step hangs every node and its neighbours on the smallest node among
    them, first for the larger neighbours and then for the smaller ones.  The
    trees flatten to stars in a number of steps that grows with the logarithm
    of the graph.  Each step's links are written to shared storage.  Minima are
    combined before the shuffle, so a node with very many links costs no more
    than others there.
    """
    a, b = F.col("a"), F.col("b")
    edges = stored(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a != b").distinct(), "links")
    while True:
        both = edges.union(edges.select(b.alias("a"), a.alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), a).alias("root"))
        outward = both.join(smallest, "a").filter("b > a").select(b.alias("a"), F.col("root").alias("b"))
        up = stored(outward.distinct(), "links")
        lowest = up.groupBy("a").agg(F.min("b").alias("root"))
        inward = up.join(lowest, "a").filter("b != root").select(b.alias("a"), F.col("root").alias("b"))
        closer = stored(lowest.select("a", F.col("root").alias("b")).union(inward).distinct(), "links")
        # Done when every node has one link and no link leads to a node that has one itself.
        roots = closer.select(F.col("b").alias("a")).distinct()
        if closer.count() == lowest.count() and closer.join(roots, "a", "left_semi").isEmpty():
            heads = roots.select(F.col("a").alias("node"), F.col("a").alias("root"))
            return closer.select(F.col("a").alias("node"), F.col("b").alias("root")).union(heads)
        edges = closer
