"""Connected components of an edge table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmill.session import cut_lineage


def _toward_least(pairs: DataFrame) -> DataFrame:
    """Link every neighbour of a node, and the node, to the least of them; ``pairs`` has node and neighbour."""
    least = pairs.groupBy("node").agg(F.least(F.min("neighbour"), F.first("node")).alias("least"))
    moved = pairs.join(least, "node").select(F.col("neighbour").alias("node"), F.col("least").alias("neighbour"))
    return moved.unionByName(least.select("node", F.col("least").alias("neighbour")))


def _settled(pairs: DataFrame) -> bool:
    """Whether every node has one neighbour, which has none itself: all components are stars around their least node."""
    ends = pairs.select("node", F.lit(1).alias("links"), F.lit(0).alias("linked")).unionByName(
        pairs.select(F.col("neighbour").alias("node"), F.lit(0).alias("links"), F.lit(1).alias("linked")))
    counts = ends.groupBy("node").agg(F.sum("links").alias("links"), F.max("linked").alias("linked"))
    return counts.agg(F.coalesce(F.max(F.col("links") + F.col("linked")), F.lit(0))).first()[0] <= 1


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (columns ``a`` and ``b``); a component is named by its least node.

    Each step keeps at most as many edges as before and pulls them towards the
    least node around. Minima are aggregated before the shuffle, so a node with
    very many edges is no burden.
    """
    def whole(pairs: DataFrame) -> DataFrame:
        return pairs.where("node != neighbour").distinct()

    pairs = cut_lineage(whole(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("neighbour"))),
                        "links")
    while not _settled(pairs):
        both = pairs.unionByName(pairs.select(F.col("neighbour").alias("node"), F.col("node").alias("neighbour")))
        least = both.groupBy("node").agg(F.least(F.min("neighbour"), F.first("node")).alias("least"))
        larger = both.join(least, "node").where("neighbour > node").select(
            F.col("neighbour").alias("node"), F.col("least").alias("neighbour"))
        pairs = cut_lineage(whole(_toward_least(whole(larger))), "links")
    roots = pairs.select(F.col("neighbour").alias("node")).distinct()
    return pairs.select("node", F.col("neighbour").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component")))


def between_groups(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The ``pairs`` (columns ``a`` and ``b``) whose nodes are in different groups, with these as ``group_a`` < ``group_b``.

    ``groups`` has node and component; a node that it doesn't list is a group of its own.
    """
    sides = [groups.select(F.col("node").alias(x), F.col("component").alias(f"now_{x}")) for x in ("a", "b")]
    now = [F.coalesce(f"now_{x}", x) for x in ("a", "b")]
    return pairs.join(sides[0], "a", "left").join(sides[1], "b", "left").where(now[0] != now[1]).select(
        "a", "b", F.least(*now).alias("group_a"), F.greatest(*now).alias("group_b"))


def merge_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` after all that ``links`` join have become one. Only the links between groups are searched."""
    joined = connected_components(between_groups(links, groups).select(F.col("group_a").alias("a"), F.col("group_b").alias("b")))
    named = joined.select(F.col("node").alias("component"), F.col("component").alias("merged"))
    moved = groups.join(named, "component", "left").select("node", F.coalesce("merged", "component").alias("component"))
    return cut_lineage(moved.unionByName(joined.join(groups.select("node"), "node", "left_anti")), "groups")
