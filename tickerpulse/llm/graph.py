"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from .staging import stage


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the least node around it."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    return (both.join(least, "a").where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b > least").select(F.col("b").alias("a"), "least")
    return moved.union(least).toDF("a", "b").distinct()


def _all_stars(edges: DataFrame) -> bool:
    """Whether each node has one link and none that is linked to has a link of its own."""
    links = edges.groupBy("a").agg(F.count("*").alias("links"))
    again = links.where("links > 1").select("a")
    chained = edges.select(F.col("b").alias("a")).join(links, "a", "left_semi")
    return not again.union(chained).limit(1).count()


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node's component, by alternating large-star and small-star steps.

    ``edges`` has two long columns ``a`` and ``b``; direction, repeats, loops and nulls
    do not matter. Returns ``node`` and ``component`` (the least node of the component)
    for every node that has an edge, but not for the component's least node itself.
    A hub's edges are never gathered in one task: each step aggregates and joins.
    """
    current = stage(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .where("a > b").distinct(), "components")
    while not _all_stars(current):
        current = stage(_small_star(_large_star(current)), "components")
    return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
