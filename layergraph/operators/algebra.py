"""Set algebra over visible states and change sets.

* ``diff``: one union of both states with a side flag and one aggregate by triple (a single
  shuffle), instead of two anti-joins.
* ``stack_changes``: kept changes of every layer of one stack.  Along a single stack the parent
  state of a winning op is the previous winning op on the same triple, so a ``lag`` over
  (triple ordered by depth) replaces the tree as-of join.  Window groups are bounded by the depth.
* ``net_changes``: per triple, the first and last kept change above the lower layer; kept changes
  alternate, so they agree exactly when the triple changed state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from layergraph import TRIPLE
from layergraph.operators.history import stack_ops, winners


def diff(state_a: DataFrame, state_b: DataFrame) -> DataFrame:
    """Rows turning state A into state B: is_add 1 for B-only triples, 0 for A-only triples."""
    sides = state_a.select(*TRIPLE, F.lit(1).alias("in_a"), F.lit(0).alias("in_b")).unionByName(
        state_b.select(*TRIPLE, F.lit(0).alias("in_a"), F.lit(1).alias("in_b"))
    )
    both = sides.groupBy(*TRIPLE).agg(F.max("in_a").alias("in_a"), F.max("in_b").alias("in_b"))
    return both.where(F.col("in_a") != F.col("in_b")).select(F.col("in_b").cast("tinyint").alias("is_add"), *TRIPLE)


def intersect(state_a: DataFrame, state_b: DataFrame) -> DataFrame:
    """Triples visible in both states."""
    return state_a.select(*TRIPLE).intersect(state_b.select(*TRIPLE))


def except_(state_a: DataFrame, state_b: DataFrame) -> DataFrame:
    """Triples visible in A and not in B."""
    return state_a.select(*TRIPLE).join(state_b.select(*TRIPLE), TRIPLE, "left_anti")


def same_content(layer_a: str, layer_b: str, state_a: DataFrame, state_b: DataFrame) -> DataFrame:
    """One row: whether A and B are the same layer and whether their visible states are equal."""
    return diff(state_a, state_b).agg(
        F.lit(layer_a).alias("layer_a"),
        F.lit(layer_b).alias("layer_b"),
        F.lit(layer_a == layer_b).alias("same_layer"),
        (F.count(F.lit(1)) == 0).alias("same_content"),
    )


def stack_changes(ops: DataFrame, stack: Sequence[tuple[str, int]]) -> DataFrame:
    """Kept changes of every layer of ``stack``: layer_id, depth, is_add, triple."""
    won = winners(stack_ops(ops, stack))
    w = Window.partitionBy(*TRIPLE).orderBy("depth")
    with_prev = won.withColumn("prev", F.coalesce(F.lag("is_add").over(w), F.lit(0).cast("tinyint")))
    return with_prev.where(F.col("is_add") != F.col("prev")).select(
        "layer_id", "depth", F.col("is_add").cast("tinyint"), *TRIPLE
    )


def net_changes(changes: DataFrame, above_depth: int) -> DataFrame:
    """Net effect of the kept changes deeper than ``above_depth`` (a stack's changes)."""
    code = F.col("depth") * 2 + F.col("is_add")
    later = changes.where(F.col("depth") > above_depth)
    ends = later.groupBy(*TRIPLE).agg(F.min(code).alias("first"), F.max(code).alias("last"))
    return ends.where((F.col("first") % 2) == (F.col("last") % 2)).select(
        (F.col("last") % 2).cast("tinyint").alias("is_add"), *TRIPLE
    )


def net_along(changes: DataFrame, paths: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Net effect of walking many paths of layers at once: keys, is_add and the triple.

    ``paths`` has the columns ``keys`` that name a path, layer_id, and weight: 1 for a layer whose
    kept changes are applied, -1 for one whose changes are undone.
    """
    effect = F.when(F.col("is_add") == 1, F.col("weight")).otherwise(-F.col("weight"))
    walked = changes.join(paths, "layer_id").groupBy(*keys, *TRIPLE).agg(F.sum(effect).alias("effect"))
    return walked.where(F.col("effect") != 0).select(*keys, (F.col("effect") > 0).cast("tinyint").alias("is_add"), *TRIPLE)


def visible_at(changes: DataFrame, closure: DataFrame, layers: DataFrame) -> DataFrame:
    """at_layer and every triple visible there, for each distinct layer_id of ``layers``."""
    wanted = layers.select(F.col("layer_id").alias("at_layer")).distinct()
    paths = closure.withColumnRenamed("layer_id", "at_layer").join(wanted, "at_layer")
    walked = paths.select("at_layer", F.col("ancestor_id").alias("layer_id"), F.lit(1).alias("weight"))
    return net_along(changes, walked, ["at_layer"]).drop("is_add")


def apply_changes(state: DataFrame, changes: DataFrame) -> DataFrame:
    """State with change rows applied: removals taken out, additions put in."""
    removed = changes.where(F.col("is_add") == 0).select(*TRIPLE)
    added = changes.where(F.col("is_add") == 1).select(*TRIPLE)
    return state.select(*TRIPLE).join(removed, TRIPLE, "left_anti").unionByName(added).distinct()


def delta_on(own_changes: DataFrame, base_state: DataFrame) -> DataFrame:
    """A layer's own kept changes replayed on another state, as the changes of a new child.

    Additions of triples not visible in the base, removals of triples visible there.
    """
    flagged = own_changes.join(base_state.select(*TRIPLE, F.lit(True).alias("in_base")), TRIPLE, "left")
    keep = ((F.col("is_add") == 1) & F.col("in_base").isNull()) | ((F.col("is_add") == 0) & F.col("in_base"))
    return flagged.where(keep).select(F.col("is_add").cast("tinyint"), *TRIPLE)


def squash_rows(state: DataFrame) -> DataFrame:
    """Changes of a new base layer holding ``state``: one addition per triple."""
    return state.select(F.lit(1).cast("tinyint").alias("is_add"), *TRIPLE)
