"""Streaming jobs over a store folder: the tables are read as streams and processed to the end.

Each job runs its stream with an ``availableNow`` trigger in a new folder below the checkpoint
folder and returns the output table it maintained.  The final output equals the batch job over
the same tables, so each job shares its reference SQL with that batch job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layergraph.plans.changes import COMMIT_CHANGES_SQL
from layergraph.operators import publish
from layergraph.plans.context import StoreJob
from layergraph.plans.heads import GRAPH_VERSIONS_SQL, HEAD_MOVE_AUDIT_SQL, HEAD_SNAPSHOTS_SQL
from layergraph.streaming import head_audit, staged


def _path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def stream_commit_changes(spark: SparkSession, root: str) -> DataFrame:
    """Kept changes of every layer, committed micro-batch by micro-batch as rows arrive."""
    stream = staged.commit_stream(spark, _path(root, "layer_ops"), _path(root, "layer_commits"))
    return staged.read_changes(stream)


STREAM_COMMIT_CHANGES_SQL = COMMIT_CHANGES_SQL


def stream_graph_heads(spark: SparkSession, root: str) -> DataFrame:
    """Head layer and version of every existing graph, kept current as label events arrive."""
    stream = staged.heads_stream(spark, _path(root, "head_events"), _path(root, "layer_commits"))
    return staged.read_heads(stream)


STREAM_GRAPH_HEADS_SQL = GRAPH_VERSIONS_SQL


def stream_head_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Visible triples at every graph's head, kept current as commits and head moves arrive."""
    stream = staged.head_snapshots_stream(
        spark, _path(root, "layer_ops"), _path(root, "layer_commits"), _path(root, "head_events")
    )
    return staged.read_head_snapshots(stream)


STREAM_HEAD_SNAPSHOTS_SQL = HEAD_SNAPSHOTS_SQL


def stream_head_audit(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Every label event judged as it arrives; late events correct the verdicts after them.

    Rejected events are written with their reason to ``quarantine/head_events`` in the stream's folder.
    """
    stream = head_audit.audit_stream(spark, _path(root, "head_events"), StoreJob(spark, root).lineage, folder)
    verdicts = head_audit.read_verdicts(stream)
    rejected = verdicts.where("outcome <> 'applied'").withColumnRenamed("outcome", "reason")
    publish.quarantine(rejected.drop("move", "version"), stream.folder, "head_events")
    return verdicts


STREAM_HEAD_AUDIT_SQL = HEAD_MOVE_AUDIT_SQL
