"""Commit normalisation and visible states.

Rules.  An operation row is valid when its layer is valid, ``op`` is exactly 'add' or 'remove',
``object_kind`` is exactly 'node' or 'value' and no term is null.  Rows sharing an op_id are
copies.  Within a layer the operation with the highest (seq, op_id) on a triple wins.  A winning
add is kept when the triple is not visible in the parent, a winning remove when it is.

Two facts keep the jobs cheap:

* After a layer, a triple is visible iff the layer's winning op on it is an add (whether or not
  it was kept).  So the state of layer L is decided by the deepest winning op in L's stack, and
  a snapshot is one hash aggregate over the operations of the stack (a max over a packed code).
* The parent state of a winning op is the winning op of the nearest ancestor that touched the
  same triple, found for all layers at once by the tree as-of join in
  :func:`layergraph.operators.lineage.nearest_in_tree`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layergraph import TRIPLE
from layergraph.functions.codes import code_is_add, code_op_id, op_code, stacked_op_code
from layergraph.operators.lineage import (
    ChainLayout,
    Lineage,
    broadcast_if_small,
    by_tree,
    nearest_in_tree,
    with_layer_ids,
)
from layergraph.operators.publish import layer_bucket

VALID_OPS = ("add", "remove")
VALID_KINDS = ("node", "value")


def op_reason(layer_known: Column, layer_valid: Column) -> Column:
    """First failing check of an operation row, null for a valid row."""
    return (
        F.when(~layer_known, F.lit("unknown_layer"))
        .when(~layer_valid, F.lit("broken_lineage"))
        .when(~F.coalesce(F.col("op").isin(*VALID_OPS), F.lit(False)), F.lit("bad_op"))
        .when(~F.coalesce(F.col("object_kind").isin(*VALID_KINDS), F.lit(False)), F.lit("bad_kind"))
        .when(
            F.col("subject").isNull() | F.col("predicate").isNull() | F.col("object").isNull(),
            F.lit("null_term"),
        )
    )


def judge_ops(ops: DataFrame, commits: DataFrame, lineage: Lineage) -> DataFrame:
    """Every distinct operation row with ``reason`` (null when valid)."""
    return judged(ops.dropDuplicates(["op_id"]), commits, lineage)


def judged(ops: DataFrame, commits: DataFrame, lineage: Lineage) -> DataFrame:
    """Every operation row, repeated ones included, with ``reason`` (null when valid)."""
    known = broadcast_if_small(commits.select("layer_id").distinct().withColumn("known", F.lit(True)))
    valid = lineage.small_layers("layer_id").withColumn("valid", F.lit(True))
    return (
        ops.join(known, "layer_id", "left")
        .join(valid, "layer_id", "left")
        .withColumn(
            "reason",
            op_reason(F.coalesce(F.col("known"), F.lit(False)), F.coalesce(F.col("valid"), F.lit(False))),
        )
        .drop("known", "valid")
    )


def quarantine_ops(ops: DataFrame, commits: DataFrame, lineage: Lineage) -> DataFrame:
    """op_id, layer_id, reason of every operation that cannot be committed.

    Rows are judged first, so that only the few rejected ones are de-duplicated, without their texts.
    """
    rejected = judged(ops, commits, lineage).where(F.col("reason").isNotNull())
    return rejected.select("op_id", "layer_id", "reason").dropDuplicates(["op_id"])


def valid_ops(ops: DataFrame, layers: DataFrame, n_layers: int | None = None) -> DataFrame:
    """Operation rows that can be committed, with ``is_add`` and the layer's ``depth``.

    Copies (same op_id) are kept: every use below is a max, which copies do not change.
    """
    meta = broadcast_if_small(layers.select("layer_id", "depth"), n_layers)
    return (
        ops.where(
            F.col("op").isin(*VALID_OPS)
            & F.col("object_kind").isin(*VALID_KINDS)
            & F.col("subject").isNotNull()
            & F.col("predicate").isNotNull()
            & F.col("object").isNotNull()
        )
        .join(meta, "layer_id")
        .withColumn("is_add", (F.col("op") == "add").cast("tinyint"))
    )


def winners(valid: DataFrame) -> DataFrame:
    """Winning operation per (layer, triple): layer_id, triple, depth, is_add, op_id."""
    won = valid.groupBy("layer_id", "depth", *TRIPLE).agg(
        F.max(op_code(F.col("seq"), F.col("op_id"), F.col("is_add"))).alias("code")
    )
    return won.select(
        "layer_id", *TRIPLE, "depth", code_is_add(F.col("code")).alias("is_add"),
        code_op_id(F.col("code")).alias("op_id"),
    )


def coded_ops(ops: DataFrame, lineage: Lineage, layout: ChainLayout) -> DataFrame:
    """tree, number, triple and order code of every valid operation, those on one triple in a tree together."""
    valid = valid_ops(ops, lineage.layers, lineage.n_layers)
    code = op_code(F.col("seq"), F.col("op_id"), F.col("is_add")).alias("code")
    return by_tree(valid.select("layer_id", *TRIPLE, code), TRIPLE, layout)


def with_parent_state(won: DataFrame, layout: ChainLayout) -> DataFrame:
    """Winners (tree, number, triple, code) with is_add, op_id and ``parent_visible``: whether the triple is visible in the parent."""
    is_add = code_is_add(F.col("code"))
    rows = won.select(
        "tree", "number", *TRIPLE, is_add.cast("long").alias("value"), F.lit(True).alias("asks"),
        is_add.alias("is_add"), code_op_id(F.col("code")).alias("op_id"),
    )
    near = nearest_in_tree(rows, TRIPLE, layout, radix=2, carry=["is_add", "op_id"])
    return near.select(
        "number", "tree", *TRIPLE, "is_add", "op_id", F.coalesce(F.col("found_value") == 1, F.lit(False)).alias("parent_visible")
    )


def kept_changes(won_with_parent: DataFrame) -> DataFrame:
    """layer_id, is_add, triple of every kept change."""
    return won_with_parent.where(
        (F.col("is_add") == 1) != F.col("parent_visible")
    ).select("layer_id", F.col("is_add").cast("tinyint"), *TRIPLE)


def commit_all(ops: DataFrame, lineage: Lineage, layout: ChainLayout) -> DataFrame:
    """The kept changes of every valid layer: layer_id, is_add, subject, predicate, object_kind, object.

    Operations are shuffled once, by triple and tree; all later steps work where they lie.
    """
    won = coded_ops(ops, lineage, layout).groupBy("tree", "number", *TRIPLE).agg(F.max("code").alias("code"))
    changed = with_parent_state(won, layout).where((F.col("is_add") == 1) != F.col("parent_visible"))
    return with_layer_ids(changed, layout).select("layer_id", F.col("is_add").cast("tinyint"), *TRIPLE)


def noop_reasons(ops: DataFrame, lineage: Lineage, layout: ChainLayout) -> DataFrame:
    """op_id, layer_id, reason for each valid operation that did not become a kept change."""
    on_triple = Window.partitionBy("tree", *TRIPLE, "number")
    ranked = coded_ops(ops, lineage, layout).distinct().withColumn("top", F.max("code").over(on_triple))
    superseded = ranked.where("code < top").select("number", "tree", code_op_id(F.col("code")).alias("op_id"), F.lit("superseded").alias("reason"))
    won = with_parent_state(ranked.where("code = top"), layout)
    reason = F.when((F.col("is_add") == 1) & F.col("parent_visible"), F.lit("already_visible")).when(
        (F.col("is_add") == 0) & ~F.col("parent_visible"), F.lit("not_visible")
    )
    useless = won.select("number", "tree", "op_id", reason.alias("reason")).where(F.col("reason").isNotNull())
    return with_layer_ids(superseded.unionByName(useless), layout).select("op_id", "layer_id", "reason")


def stack_frame(spark, stack: Sequence[tuple[str, int]]) -> DataFrame:
    """A small frame (layer_id, depth) of one layer stack, for broadcast joins."""
    return spark.createDataFrame(list(stack), "layer_id string, depth long")


def stack_ops(ops: DataFrame, stack: Sequence[tuple[str, int]]) -> DataFrame:
    """Valid operations of the layers of one stack.

    The id list goes into the Parquet scan; in a written store it also chooses the buckets to open.
    """
    ids = [layer for layer, _ in stack]
    scoped = ops.where(F.col("layer_id").isin(ids)) if ids else ops.where(F.lit(False))
    if ids and "layer_bucket" in ops.columns:
        scoped = scoped.where(F.col("layer_bucket").isin([layer_bucket(F.lit(layer)) for layer in ids]))
    return valid_ops(scoped, stack_frame(ops.sparkSession, stack), len(stack))


def state_of_stack(ops: DataFrame, stack: Sequence[tuple[str, int]]) -> DataFrame:
    """Triples touched in the stack with ``visible`` from the deepest winning operation."""
    last = stack_ops(ops, stack).groupBy(*TRIPLE).agg(
        F.max(stacked_op_code(F.col("depth"), F.col("seq"), F.col("op_id"), F.col("is_add"))).alias("code")
    )
    return last.select(*TRIPLE, (code_is_add(F.col("code")) == 1).alias("visible"))


def snapshot_of_stack(ops: DataFrame, stack: Sequence[tuple[str, int]]) -> DataFrame:
    """Visible triples of the last layer of ``stack`` (an empty stack gives no rows)."""
    return state_of_stack(ops, stack).where("visible").select(*TRIPLE)


def commit_one(ops: DataFrame, stack: Sequence[tuple[str, int]]) -> DataFrame:
    """Kept changes of the last layer of ``stack`` against the state of its parent."""
    if not stack:
        return ops.sparkSession.createDataFrame(
            [], "layer_id string, is_add tinyint, subject string, predicate string, object_kind string, object string"
        )
    layer, _ = stack[-1]
    own = winners(stack_ops(ops, stack[-1:]))
    parent = snapshot_of_stack(ops, stack[:-1]).withColumn("parent_visible", F.lit(True))
    joined = own.join(parent, TRIPLE, "left").withColumn(
        "parent_visible", F.coalesce(F.col("parent_visible"), F.lit(False))
    )
    return kept_changes(joined)
