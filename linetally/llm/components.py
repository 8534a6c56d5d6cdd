"""Connected components of an edge list, by rounds of joins with small per-row state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.plans.common import materialize


def _star(edges: DataFrame, both: DataFrame, larger: bool) -> DataFrame:
    """Point each node's neighbours (the larger ones, or the smaller ones and itself) to its smallest neighbour."""
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    least = least.select("a", F.least("a", "m").alias("m"))
    if larger:
        return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    # Every edge of ``edges`` goes from a larger node a to a smaller node b.
    down = edges.join(least, "a")
    return down.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node points to one smaller node at most, and to none that points on."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        edges.select("b", F.lit(0), F.lit(1)))
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.agg(F.count_if(F.col("up") + F.col("down") > 1)).first()[0] == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it reaches, for every node of ``edges`` (a, b).

    Rounds of large-star and small-star steps, until all edges point straight to a root; every round is saved, and a node
    with very many neighbours costs no more memory than any other. Loops and repeated edges do no harm; no edges give no rows.
    """
    spark = edges.sparkSession
    edges = materialize(spark, edges.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _all_stars(edges):
        both = edges.union(edges.select("b", "a"))
        edges = materialize(spark, _star(edges, both, True).where("a != b").distinct())
        edges = materialize(spark, _star(edges, edges, False).where("a != b").distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
