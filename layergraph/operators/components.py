"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layergraph.session import cut


def _one_round(edges: DataFrame) -> DataFrame:
    """Hang every node's higher neighbours, then its lower ones, on its least neighbour."""
    least = edges.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("least"))
    large = (
        edges.join(least, F.col("lo") == F.col("node"), "left")
        .select("hi", F.coalesce("least", "lo").alias("lo"))
        .distinct()
    )
    least = large.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("least"))
    moved = (
        large.join(least, F.col("hi") == F.col("node"))
        .where(F.col("lo") != F.col("least"))
        .select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
    )
    return moved.union(least).distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every linked node but the roots; a root is its component's least node.

    ``links`` has two columns of one orderable type.  Every round is written to the shared
    checkpoint folder; rounds end when the edges no longer change.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = cut(
        links.where(a != b).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct(), "links"
    )
    state = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if now == state or now[0] == 0:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("root"))
        state, edges = now, cut(_one_round(edges), "links")
