"""Column-pruned readers for the raw tables of a store.

Every table lives as ``<root>/<name>.parquet``.  Readers always select the columns a job needs,
so the Parquet scan reads only those (``ReadSchema`` in the plan), and filters written on the
result are pushed into the scan by Catalyst.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

OPS_COLUMNS = ["op_id", "layer_id", "seq", "op", "subject", "predicate", "object_kind", "object"]
COMMIT_COLUMNS = ["layer_id", "parent_id", "store", "graph", "kind", "committed_at", "author"]
EVENT_COLUMNS = ["event_id", "store", "graph", "seq", "event", "layer_id", "expected_version"]


def read_table(spark: SparkSession, root: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read ``<root>/<name>.parquet``, keeping only ``columns`` when given."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


@dataclass(frozen=True)
class StoreTables:
    """The raw tables of one store folder, read lazily.

    ``overrides`` maps a table name to another path to read it from (a staging folder, or a
    table shared by several stores).
    """

    spark: SparkSession
    root: str
    overrides: Mapping[str, str] = field(default_factory=dict)

    def _read(self, name: str, columns: Sequence[str] | None) -> DataFrame:
        if name in self.overrides:
            df = self.spark.read.parquet(self.overrides[name])
            return df.select(*columns) if columns else df
        return read_table(self.spark, self.root, name, columns)

    def ops(self, columns: Sequence[str] = OPS_COLUMNS) -> DataFrame:
        return self._read("layer_ops", columns)

    def commits(self, columns: Sequence[str] = COMMIT_COLUMNS) -> DataFrame:
        return self._read("layer_commits", columns)

    def head_events(self, columns: Sequence[str] = EVENT_COLUMNS) -> DataFrame:
        return self._read("head_events", columns)

    def csv_files(self, columns: Sequence[str] | None = None) -> DataFrame:
        return self._read("csv_files", columns)

    def csv_uploads(self) -> DataFrame:
        return self._read("csv_uploads", None)

    def csv_pieces(self) -> DataFrame:
        return self._read("csv_pieces", ["upload_id", "byte_offset", "content"])

    def pack_entries(self) -> DataFrame:
        return self._read("pack_entries", ["bundle_id", "layer_id", "parent_id"])

    def pack_requests(self) -> DataFrame:
        return self._read("pack_requests", ["request_id", "bundle_id", "target_store", "layer_ids"])


def store_tables(spark: SparkSession, root: str) -> StoreTables:
    return StoreTables(spark, root)
