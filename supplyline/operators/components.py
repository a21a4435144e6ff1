"""Connected components of an edge table.

Large-star and small-star steps alternate: the first links every node's larger
neighbours to its smallest neighbour, the second links its smaller ones.  Both
keep the components and shorten paths, so that long chains need few rounds.
A node with very many neighbours only takes part in a minimum, which Spark
combines before the shuffle, and in a join, whose skewed partitions adaptive
execution splits.  Each round is written to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyline.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges(a, b)``; the component is its smallest node.

    Edges may repeat, point either way or join a node to itself; edges with a
    null end are ignored.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), F.expr("a = b").alias("loop"))
    edges = edges.filter("loop is not null").distinct()
    nodes = edges.filter("loop").select("a")
    links = materialize(edges.filter("not loop").select("a", "b"), "links")
    before = None
    while before != (now := _summary(links)):
        before = now
        links = materialize(_small_star(_large_star(links)), "links")
    found = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = links.select("b").union(nodes).distinct().join(links.select("a"), F.expr("b = a"), "left_anti")
    return found.unionByName(roots.select(F.col("b").alias("node"), F.col("b").alias("component")))


def _summary(links: DataFrame) -> tuple:
    """Changes when the edge set changes."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select(F.col("a").alias("u"), F.col("b").alias("v")).union(links.select("b", "a"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.filter("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return least.select("a", F.col("m").alias("b")).union(moved).distinct()
