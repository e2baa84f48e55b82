"""Periods of visibility: from which version of a graph to which each triple was visible.

From one version to the next only the layers in which the two heads' ancestries differ are applied or
undone, so a long history is read once and not once per version.  The periods answer questions about
any version by a range condition, without replaying anything (:func:`visible_in`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from layergraph import TRIPLE
from layergraph.operators.algebra import net_along
from layergraph.operators.lineage import Lineage

GRAPH = ["store", "graph"]


def version_steps(versions: DataFrame, lineage: Lineage) -> DataFrame:
    """store, graph, version, layer_id, weight: layers applied (1) or undone (-1) to reach each version.

    ``versions`` holds store, graph, version and the head layer_id then.
    """
    stacks = lineage.layers.select("layer_id", "stack")
    before = Window.partitionBy(*GRAPH).orderBy("version")
    both = versions.withColumn("old_id", F.lag("layer_id").over(before)).join(stacks, "layer_id").join(
        stacks.select(F.col("layer_id").alias("old_id"), F.col("stack").alias("old")), "old_id", "left"
    )
    old = F.coalesce("old", F.array().cast("array<string>"))
    signed = lambda ids, weight: F.transform(ids, lambda i: F.struct(i.alias("layer_id"), F.lit(weight).alias("weight")))
    steps = F.concat(signed(F.array_except("stack", old), 1), signed(F.array_except(old, "stack"), -1))
    return both.select(*GRAPH, "version", F.explode(steps).alias("step")).select(*GRAPH, "version", "step.*")


def triple_periods(changes: DataFrame, versions: DataFrame, lineage: Lineage) -> DataFrame:
    """store, graph, triple, from_version, to_version, valid_from, valid_to.

    ``versions`` also has ``event_ts``, when each version was made.  The last two are null where the
    triple is still visible.
    """
    steps = net_along(changes, version_steps(versions, lineage), [*GRAPH, "version"])
    along = Window.partitionBy(*GRAPH, *TRIPLE).orderBy("version")
    # Appearing and vanishing take turns, so the next step of a triple ends the period.
    runs = steps.withColumn("until", F.lead("version").over(along)).where("is_add = 1")
    times = versions.select(*GRAPH, "version", "event_ts")
    return (
        runs.join(times.withColumnRenamed("event_ts", "valid_from"), [*GRAPH, "version"])
        .join(times.select(*GRAPH, F.col("version").alias("until"), F.col("event_ts").alias("valid_to")), [*GRAPH, "until"], "left")
        .select(*GRAPH, *TRIPLE, F.col("version").alias("from_version"), (F.col("until") - 1).alias("to_version"), "valid_from", "valid_to")
    )


def visible_in(periods: DataFrame, asked: DataFrame) -> DataFrame:
    """The triples visible at each asked (store, graph, version)."""
    wanted = asked.select(*GRAPH, "version").distinct()
    inside = F.col("version").between(F.col("from_version"), F.coalesce("to_version", "version"))
    return periods.join(wanted, GRAPH).where(inside).select(*GRAPH, "version", *TRIPLE)
