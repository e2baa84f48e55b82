"""Triple patterns over a visible state, and joins of patterns.

A visible state is a frame of (subject, predicate, object_kind, object).  A pattern binds any of
the four places to constants; equality filters on the state are pushed by Catalyst below the
aggregate that builds the state, down to the Parquet scan.  Graph patterns join node objects to
subjects of equal text; the join key is the node text, so AQE's skew handling splits hub nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layergraph import TRIPLE
from layergraph.session import cut


def match(
    state: DataFrame,
    subject: str | None = None,
    predicate: str | None = None,
    object_kind: str | None = None,
    obj: str | None = None,
) -> DataFrame:
    """Rows of ``state`` equal to every given constant (byte-exact; the object tag counts)."""
    cond = F.lit(True)
    for col, value in (("subject", subject), ("predicate", predicate), ("object_kind", object_kind), ("object", obj)):
        if value is not None:
            cond = cond & (F.col(col) == F.lit(value))
    return state.where(cond)


def self_loops(state: DataFrame, predicate: str | None = None) -> DataFrame:
    """Triples whose object is the node named like the subject (one variable used twice)."""
    rows = state.where((F.col("object_kind") == "node") & (F.col("object") == F.col("subject")))
    return match(rows, predicate=predicate)


def edges(state: DataFrame, predicate: str, src: str, dst: str) -> DataFrame:
    """Node-object triples of one predicate as (src, dst)."""
    return state.where((F.col("predicate") == predicate) & (F.col("object_kind") == "node")).select(
        F.col("subject").alias(src), F.col("object").alias(dst)
    )


def path2(state: DataFrame, p1: str, p2: str) -> DataFrame:
    """Distinct solutions (x, y, z_kind, z) of  x p1 node y . y p2 (z_kind, z).

    A state holds no triple twice and every joined column is kept, so no solution comes twice.
    """
    first = edges(state, p1, "x", "y")
    second = state.where(F.col("predicate") == p2).select(
        F.col("subject").alias("y"), F.col("object_kind").alias("z_kind"), F.col("object").alias("z")
    )
    return first.join(second, "y").select("x", "y", "z_kind", "z")


def path3(state: DataFrame, p1: str, p2: str, p3: str) -> DataFrame:
    """Distinct solutions (x, y, z, w_kind, w) of  x p1 y . y p2 z . z p3 (w_kind, w)."""
    first = edges(state, p1, "x", "y")
    second = edges(state, p2, "y", "z")
    third = state.where(F.col("predicate") == p3).select(
        F.col("subject").alias("z"), F.col("object_kind").alias("w_kind"), F.col("object").alias("w")
    )
    return first.join(second, "y").join(third, "z").select("x", "y", "z", "w_kind", "w")


def lacking(state: DataFrame, p1: str, p2: str) -> DataFrame:
    """Triples with predicate p1 whose subject has no triple with predicate p2."""
    having = state.where(F.col("predicate") == p2).select("subject")
    return state.where(F.col("predicate") == p1).join(having, "subject", "left_anti").select(*TRIPLE)


def reachable(state: DataFrame, start: str, predicate: str, max_rounds: int | None = None) -> DataFrame:
    """Nodes reachable from ``start`` over ``predicate`` edges, with the least number of hops.

    Breadth-first search as iterated joins: each round joins only the new frontier with the
    edges and keeps nodes not seen before; rounds stop when the frontier is empty.  Each round
    is checkpointed, so the plan does not grow with the depth of the graph.
    """
    graph = cut(edges(state, predicate, "src", "node"))
    frontier = cut(
        graph.where(F.col("src") == start).select("node").distinct().withColumn("hops", F.lit(1).cast("long"))
    )
    seen = frontier
    hops = 1
    while not frontier.isEmpty():
        if max_rounds is not None and hops >= max_rounds:
            break
        hops += 1
        step = (
            frontier.select(F.col("node").alias("src"))
            .join(graph, "src")
            .select("node")
            .distinct()
            .join(seen.select("node"), "node", "left_anti")
            .withColumn("hops", F.lit(hops).cast("long"))
        )
        frontier = cut(step)
        seen = cut(seen.unionByName(frontier))
    return seen
