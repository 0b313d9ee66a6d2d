"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from handlog.plans.staging import stored


def components(links: DataFrame) -> DataFrame:
    """node, component: for each linked node but the smallest of its component, that smallest node.

    `links` has the columns a and b; direction, repeats and links of a node to
    itself don't matter. Each round points the larger neighbours of every node
    to the smallest one, then does the same from the other end, so that long
    chains fold up in a logarithmic number of rounds. Neighbours are never
    gathered in one row or task: a node with very many links costs one minimum
    and one join. Every round is stored, and the loop ends when a round changes
    nothing.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges, before = stored(edges, "links"), None
    while (now := _fingerprint(edges)) != before:
        edges, before = stored(_small_star(_large_star(edges)), "links"), now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _fingerprint(edges: DataFrame) -> tuple:
    mark = F.xxhash64("u", "v").cast("decimal(20,0)")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(mark)).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()
