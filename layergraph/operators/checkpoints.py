"""Checkpoints of visible states, keyed by layer id.

A checkpoint table is a Parquet folder partitioned by a hash bucket of ``layer_id`` and sorted by layer
inside each file, so any number of checkpoints makes a fixed number of folders, and reading one opens one
bucket and skips row groups of other layers.

Every call writes under a new run id, and the table of checkpointed layers beside the states names the run
of each checkpoint.  Its rows are written last, so a reader never sees a half-written state, and a
checkpoint that is written again takes the place of the earlier one.

Reading a layer starts from the deepest checkpointed layer of its stack and applies only the
operations of the layers above it: a triple touched there takes the state of its deepest winning
operation, every other triple keeps the checkpointed state.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layergraph import TRIPLE
from layergraph.operators.history import state_of_stack
from layergraph.operators.publish import layer_bucket
from layergraph.session import read_or_empty

REGISTRY_SCHEMA = "layer_id string, run_id string, written_at timestamp"
STATES_SCHEMA = ", ".join(f"{c} string" for c in [*TRIPLE, "layer_id", "run_id"]) + ", layer_bucket int"


def write_checkpoint(state: DataFrame, layer_id: str, folder: str) -> None:
    """Store ``state`` as the checkpoint of ``layer_id`` (replacing an earlier one)."""
    layer = state.sparkSession.range(1).select(F.lit(layer_id).alias("layer_id"))
    write_checkpoints(state.select(*TRIPLE, F.lit(layer_id).alias("layer_id")), layer, folder)


def write_checkpoints(states: DataFrame, layers: DataFrame, folder: str) -> None:
    """Store the states (layer_id, triple) of all ``layers`` (layer_id) as their checkpoints."""
    run_id = F.lit(uuid.uuid4().hex).alias("run_id")
    (
        states.select(*TRIPLE, "layer_id", run_id, layer_bucket(F.col("layer_id")).alias("layer_bucket"))
        .hint("rebalance", "layer_bucket")
        .sortWithinPartitions("layer_bucket", "layer_id")
        .write.mode("append")
        .partitionBy("layer_bucket")
        .parquet(folder)
    )
    # Written last: a checkpoint counts only when its state is complete.
    layers.select("layer_id", run_id, F.current_timestamp().alias("written_at")).write.mode("append").parquet(_registry(folder))


def _registry(folder: str) -> str:
    """The table of checkpointed layers beside the states; an empty state leaves no rows there."""
    return f"{folder.rstrip('/')}-layers"


def checkpointed_layers(spark: SparkSession, folder: str, among: Sequence[str]) -> set[str]:
    """Which of the layers ``among`` have a complete checkpoint."""
    rows = read_or_empty(spark, _registry(folder), REGISTRY_SCHEMA).where(F.col("layer_id").isin(list(among)))
    return {r["layer_id"] for r in rows.select("layer_id").distinct().collect()}


def read_checkpoint(spark: SparkSession, folder: str, layer_id: str) -> DataFrame:
    """Rows of one checkpoint, read from its bucket; none for an empty state."""
    runs = read_or_empty(spark, _registry(folder), REGISTRY_SCHEMA).where(F.col("layer_id") == layer_id)
    last = runs.orderBy(F.desc("written_at")).first()
    if last is None:
        raise ValueError(f"layer {layer_id} has no checkpoint in {folder}")
    rows = read_or_empty(spark, folder, STATES_SCHEMA).where(F.col("layer_bucket") == layer_bucket(F.lit(layer_id)))
    return rows.where((F.col("layer_id") == layer_id) & (F.col("run_id") == last["run_id"])).select(*TRIPLE)


def roll_forward(base_rows: DataFrame, ops: DataFrame, upper: Sequence[tuple[str, int]]) -> DataFrame:
    """State after the layers ``upper`` (depth-ordered, deeper than the base) applied on ``base_rows``."""
    if not upper:
        return base_rows.select(*TRIPLE)
    touched = state_of_stack(ops, upper)
    kept = base_rows.select(*TRIPLE).join(touched.select(*TRIPLE), TRIPLE, "left_anti")
    return kept.unionByName(touched.where("visible").select(*TRIPLE))


def read_from_checkpoints(
    spark: SparkSession, ops: DataFrame, stack: Sequence[tuple[str, int]], folder: str
) -> DataFrame:
    """Visible state of the last layer of ``stack``, starting from its deepest checkpoint."""
    available = checkpointed_layers(spark, folder, [layer for layer, _ in stack])
    start = max((i for i, (layer, _) in enumerate(stack) if layer in available), default=None)
    if start is None:
        return state_of_stack(ops, stack).where("visible").select(*TRIPLE)
    base = read_checkpoint(spark, folder, stack[start][0])
    return roll_forward(base, ops, stack[start + 1:])


def merge_checkpoint(
    spark: SparkSession, ops: DataFrame, stack: Sequence[tuple[str, int]], from_layer: str, folder: str
) -> DataFrame:
    """Checkpoint rows of ``from_layer`` brought up to the last layer of ``stack``.

    Net removals between the two layers are dropped, net additions inserted, the rest kept.
    Returns the new rows (layer_id = last layer of the stack); :func:`write_checkpoint` stores them.
    """
    ids = [layer for layer, _ in stack]
    if from_layer not in ids:
        raise ValueError(f"{from_layer} is not in the stack of {ids[-1] if ids else None}")
    upper = stack[ids.index(from_layer) + 1:]
    rows = roll_forward(read_checkpoint(spark, folder, from_layer), ops, upper)
    return rows.select(F.lit(ids[-1]).alias("layer_id"), *TRIPLE)
