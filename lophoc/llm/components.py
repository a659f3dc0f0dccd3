"""Connected components of a graph that no single task could hold.

Alternates two steps until every component is a star around its smallest
node: first each node tells its larger neighbours of the smallest node it
knows, then its smaller ones.  The number of rounds grows with the logarithm
of the longest path.  Each step reduces neighbours to their minimum before
they are shuffled, so a node with very many neighbours is no large group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lophoc.llm.common import dealt_anew, written


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """One step on edges (a, b) with a > b."""
    if larger:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = edges
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    told = both.join(dealt_anew(least), "a")
    if larger:
        out = told.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = told.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
    return out.filter("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Nodes (node, component) of links (a, b); the component is its smallest node, which has no row itself."""
    edges = written(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        edges = written(_star(_star(edges, larger=True), larger=False), "links")
        inner = edges.select(F.col("b").alias("a")).distinct().join(edges, "a", "left_semi")
        several = edges.groupBy("a").agg(F.count("*").alias("n")).filter("n > 1").select("a")
        if inner.unionByName(several).isEmpty():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
