"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billreach.llm.tables import written


def _nearest(edges: DataFrame, at: str, other: str) -> DataFrame:
    """The smallest neighbour of every node that has a smaller one."""
    return edges.groupBy(F.col(at).alias("node")).agg(F.min(other).alias("root")).where("root < node")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to its smallest neighbour.

    Edges run from the larger to the smaller end, so a node with no smaller
    neighbour keeps its edges as they are, however many it has.
    """
    nearest = written(_nearest(edges, "high", "low"), "nearest")
    moved = edges.join(nearest, edges.low == nearest.node, "left")
    kept = moved.select("high", F.coalesce("root", "low").alias("low"))
    return kept.union(nearest.select(F.col("node").alias("high"), F.col("root").alias("low"))).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    nearest = written(_nearest(edges, "high", "low"), "nearest")
    pairs = edges.join(nearest, edges.high == nearest.node)
    return (pairs.select(F.col("low").alias("high"), F.col("root").alias("low")).where("high > low")
            .union(nearest.select(F.col("node").alias("high"), F.col("root").alias("low"))).distinct())


def _unfinished(edges: DataFrame) -> bool:
    """Whether any node still has two smaller neighbours, or smaller and larger ones."""
    if not edges.groupBy("high").count().where("count > 1").isEmpty():
        return True
    return not edges.join(edges.select(F.col("low").alias("high")), "high", "left_semi").isEmpty()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Label every node that has an edge with the smallest node it can reach.

    Alternates the large-star and small-star steps until every node is linked
    with the smallest of its component and no other; a graph of n nodes needs
    about log(n) rounds, one of pairs alone none. Returns ``node`` and
    ``component``. Edges may repeat, point either way or join a node to itself.
    """
    current = written(edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                      .where("high > low").distinct(), "edges")
    while _unfinished(current):
        current = written(_small_star(written(_large_star(current), "large-star")), "small-star")
    return current.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        current.select("low", "low").distinct())
