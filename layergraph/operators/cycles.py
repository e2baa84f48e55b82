"""Triangles and four-cycles through each node of an undirected network.

Nodes are numbered by their number of neighbours.  Every ring is found once, from its ends of lower
rank, so a hub with very many neighbours is only ever the top of a ring and its neighbours are never
paired with each other.  With m links at most about m * sqrt(m) half-rings are looked at, whatever the
distribution of neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layergraph.operators.dictionary import dense_ids
from layergraph.session import cut


def ranked_links(links: DataFrame, nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes (node, rank, neighbours) and distinct links between ranks (lo, hi).

    ``links`` has a and b in any order, repeats and loops allowed; ``nodes`` has all nodes.
    """
    pairs = cut(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("neighbours"))
    counted = nodes.join(ends, "node", "left").select("node", F.coalesce("neighbours", F.lit(0)).alias("neighbours"))
    ranked = cut(dense_ids(counted, [F.col("neighbours"), F.col("node")], "rank"), "ranked-nodes")
    rank_of = lambda end: ranked.select(F.col("node").alias(end), F.col("rank").alias(f"rank_{end}"))
    numbered = pairs.join(rank_of("a"), "a").join(rank_of("b"), "b")
    return ranked, cut(numbered.select(F.least("rank_a", "rank_b").alias("lo"), F.greatest("rank_a", "rank_b").alias("hi")), "ranked-links")


def triangles(links: DataFrame) -> DataFrame:
    """rank, triangles of every node on a triangle."""
    one, two = links.toDF("low", "middle"), links.toDF("low", "top")
    closing = links.toDF("middle", "top")
    found = one.join(two, "low").where("middle < top").join(closing, ["middle", "top"])
    return found.select(F.explode(F.array("low", "middle", "top")).alias("rank")).groupBy("rank").agg(F.count("*").alias("triangles"))


def squares(links: DataFrame) -> DataFrame:
    """rank, squares of every node on a four-cycle.

    A half-ring leads from the ring's highest node over a side to the opposite node.  Two half-rings
    with the same ends make a ring.
    """
    both = links.toDF("side", "opposite").unionByName(links.toDF("opposite", "side"))
    halves = links.toDF("side", "top").join(both, "side").where("opposite < top")
    met = cut(halves.groupBy("top", "opposite").agg(F.count("*").alias("n")).where("n > 1"), "half-rings")
    ends = met.select(F.explode(F.array("top", "opposite")).alias("rank"), (F.col("n") * (F.col("n") - 1) / 2).cast("long").alias("n"))
    sides = halves.join(met, ["top", "opposite"]).select(F.col("side").alias("rank"), F.col("n") - 1)
    return ends.union(sides).groupBy("rank").agg(F.sum("n").alias("squares"))


def node_cycles(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """node, neighbours, triangles, squares of every node."""
    ranked, between = ranked_links(links, nodes)
    counts = ranked.join(triangles(between), "rank", "left").join(squares(between), "rank", "left")
    return counts.select("node", "neighbours", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("triangles", "squares")))
