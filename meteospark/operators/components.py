"""Connected components of a graph given as tables of nodes and edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteospark.session import checkpoint_root


def _lowest_neighbor(pairs: DataFrame) -> DataFrame:
    """Per node ``u`` the smallest of itself and its neighbours, as ``m``."""
    return pairs.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest one. ``edges`` have u > v."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return (both.join(_lowest_neighbor(both), "u").filter("v > u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("u").agg(F.min("v").alias("m"))
    return (edges.join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(lowest.select("u", F.col("m").alias("v")))
            .filter("u != v").distinct())


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """The component of every ``node`` as its smallest member, from edges (u, v).

    Alternates large-star and small-star steps (Kiveris et al., 2014) until the
    edges no longer change; that takes about the logarithm of the longest path.
    Each step's edges are checkpointed to the shared checkpoint folder, which
    cuts the lineage and lets a lost executor resume from the last one.
    """
    checkpoint_root(nodes.sparkSession)

    def settled(e: DataFrame):
        return e.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()

    e = (edges.filter("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
         .distinct().checkpoint())
    before, now = None, settled(e)
    while now != before:
        e = _small_star(_large_star(e)).checkpoint()
        before, now = now, settled(e)
    # Every node that is not the smallest of its component now has one edge, to that smallest.
    return nodes.join(e.select(F.col("u").alias("node"), F.col("v").alias("component")),
                      "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))
