"""Shared state of one job over a store folder, and the choice of job parameters.

Jobs that take a layer, a pair of layers or constants pick them from the data with Spark, by a
fixed rule, so that a run is reproducible and the work grows with the tables:

* the *target* layer is the deepest valid layer (ties: smallest id);
* the *ancestor* of the target is the layer of its stack at half its depth (rounded down, at
  least the base);
* constants of patterns come from the target's visible triples (see :mod:`layergraph.plans.reads`).

The layer registry (lineage and chain layout) is a derived table that every job needs.  It is
built once per Spark application and store folder and then shared by later jobs, until the commit
table's files change.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layergraph.operators import history
from layergraph.operators.lineage import ChainLayout, Lineage, build_lineage, chain_layout
from layergraph.sources.written import open_store


#: The latest registry of each application and store folder, with the state of its commit files.
_REGISTRIES: dict[tuple[str, str], tuple[tuple, dict]] = {}


def _file_states(spark: SparkSession, files: list[str]) -> tuple:
    """Path, modification time and length of each file, so that a replaced file counts as new."""
    conf, states = spark.sparkContext._jsc.hadoopConfiguration(), []
    for file in sorted(files):
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(file)
        status = path.getFileSystem(conf).getFileStatus(path)
        states.append((file, status.getModificationTime(), status.getLen()))
    return tuple(states)


class StoreJob:
    """Lazily built lineage, layout and kept changes of one store folder."""

    def __init__(
        self, spark: SparkSession, root: str, overrides: Mapping[str, str] | None = None, layer: str | None = None
    ):
        """A job on the raw or written store in ``root``; ``layer`` takes the place of the target layer."""
        self.spark = spark
        self.root = root
        self.tables = open_store(spark, root, overrides)
        if layer is not None:
            self.target = layer
        key = (spark.sparkContext.applicationId, root)
        files = _file_states(spark, self.commits().inputFiles())
        if key not in _REGISTRIES or _REGISTRIES[key][0] != files:
            _REGISTRIES[key] = (files, {})
        self._registry = _REGISTRIES[key][1]

    def ops(self) -> DataFrame:
        return self.tables.ops()

    def commits(self) -> DataFrame:
        return self.tables.commits()

    @property
    def lineage(self) -> Lineage:
        if "lineage" not in self._registry:
            self._registry["lineage"] = build_lineage(self.commits())
        return self._registry["lineage"]

    @property
    def layout(self) -> ChainLayout:
        if "layout" not in self._registry:
            self._registry["layout"] = chain_layout(self.lineage)
        return self._registry["layout"]

    def changes(self) -> DataFrame:
        """Kept changes of every valid layer."""
        return history.commit_all(self.ops(), self.lineage, self.layout)

    def stack(self, layer_id: str | None) -> list[tuple[str, int]]:
        return self.lineage.stack(layer_id) if layer_id is not None else []

    def snapshot(self, layer_id: str | None) -> DataFrame:
        return history.snapshot_of_stack(self.ops(), self.stack(layer_id))

    # parameter choice -------------------------------------------------------------------
    @cached_property
    def target(self) -> str | None:
        row = (
            self.lineage.layers.orderBy(F.col("depth").desc(), F.col("layer_id")).select("layer_id").first()
        )
        return row["layer_id"] if row else None

    @cached_property
    def other(self) -> str | None:
        """The deepest valid layer of another tree than the target's (else the target's ancestor)."""
        stack = self.stack(self.target)
        if not stack:
            return None
        row = (
            self.lineage.layers.where(F.col("stack")[0] != stack[0][0])
            .orderBy(F.col("depth").desc(), F.col("layer_id"))
            .select("layer_id")
            .first()
        )
        return row["layer_id"] if row else self.target_ancestor

    @cached_property
    def target_ancestor(self) -> str | None:
        stack = self.stack(self.target)
        if not stack:
            return None
        depth = max(1, len(stack) // 2)
        return stack[depth - 1][0]
