"""Stores that the library wrote itself, read like a raw one.

A written store (see :mod:`layergraph.operators.publish`) holds kept changes in hash buckets of the
layer id.  Kept changes are operations that all had an effect, so :class:`WrittenStore` offers them as
operations and the layer rows as commits, and every job runs on such a store unchanged.  Choosing
layers opens only their buckets (``PartitionFilters`` in the plan); inside a bucket, rows are sorted
by layer and subject, so Parquet skips the row groups of other layers and subjects (``PushedFilters``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layergraph import TRIPLE
from layergraph.operators.lineage import broadcast_if_small
from layergraph.operators.publish import CHANGES_SCHEMA
from layergraph.session import path_exists, read_or_empty
from layergraph.sources.tables import COMMIT_COLUMNS, EVENT_COLUMNS, OPS_COLUMNS, StoreTables

HEADS_SCHEMA = "store string, graph string, layer_id string, version long"


@dataclass(frozen=True)
class WrittenStore:
    """The tables of one written store folder, in the form of a raw store's tables."""

    spark: SparkSession
    root: str

    @cached_property
    def _layers(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/layers")

    @cached_property
    def _published(self) -> DataFrame:
        """Layer and run ids; changes of stopped runs have no such pair."""
        return broadcast_if_small(self._layers.select("layer_id", "run_id"))

    def ops(self, columns: Sequence[str] = OPS_COLUMNS) -> DataFrame:
        """Kept changes as operations, with the ``layer_bucket`` they lie in."""
        changes = read_or_empty(self.spark, f"{self.root}/changes", CHANGES_SCHEMA)
        return changes.join(self._published, ["layer_id", "run_id"], "left_semi").select(
            F.xxhash64("layer_id", *TRIPLE).alias("op_id"),
            "layer_id",
            F.lit(1).alias("seq"),
            F.when(F.col("is_add") == 1, "add").otherwise("remove").alias("op"),
            *TRIPLE,
            "layer_bucket",
        ).select(*columns, "layer_bucket")

    def commits(self, columns: Sequence[str] = COMMIT_COLUMNS) -> DataFrame:
        return self._layers.select(*columns)

    def head_events(self, columns: Sequence[str] = EVENT_COLUMNS) -> DataFrame:
        """The store's heads as a label log: a graph at version n was created and moved n times."""
        heads = read_or_empty(self.spark, f"{self.root}/heads", HEADS_SCHEMA)
        steps = heads.select("store", "graph", "layer_id", F.explode(F.sequence(F.lit(0), F.col("version"))).alias("seq"))
        moved = F.col("seq") > 0
        return steps.select(
            F.xxhash64("store", "graph", "seq").alias("event_id"),
            "store",
            "graph",
            "seq",
            F.when(moved, "force_set").otherwise("create").alias("event"),
            F.when(moved, F.col("layer_id")).alias("layer_id"),
            F.lit(None).cast("long").alias("expected_version"),
        ).select(*columns)


def open_store(spark: SparkSession, root: str, overrides: Mapping[str, str] | None = None) -> StoreTables | WrittenStore:
    """The tables of a store folder, raw or written."""
    root = root.rstrip("/")
    if not overrides and path_exists(spark, f"{root}/layers"):
        return WrittenStore(spark, root)
    return StoreTables(spark, root, dict(overrides or {}))
