"""Connected components by alternating large-star and small-star steps.

Each step links nodes to the smallest neighbour they know, so paths shrink
until every component is a star around its smallest node. A node's neighbours
are never gathered: a step is a grouped minimum joined back to the links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.scratch import Scratch


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    return down.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least)


def connected_components(edges: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, of every node that has a link.

    ``edges`` has ``a`` and ``b``; direction, repeats and links to oneself don't matter.
    """
    tidy = lambda e: e.where("a <> b").distinct()
    state = lambda e: tuple(e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
    edges = scratch.write(tidy(edges), f"{name}-0")
    before, step = state(edges), 0
    while before[0]:
        step += 1
        edges = scratch.write(tidy(_small_star(_large_star(edges).where("a <> b"))), f"{name}-{step}")
        scratch.drop(f"{name}-{step - 1}")
        after = state(edges)
        if after == before:
            break
        before = after
    # Now each link leads from a node to its component's smallest node.
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
