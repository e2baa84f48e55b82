"""Writing results into an output store folder: changes, layer rows and quarantine tables.

Layout of an output store (all Parquet):

* ``changes``     kept changes with the ``run_id`` that wrote them, partitioned by a hash
                  bucket of ``layer_id`` (``layer_bucket``) and sorted by layer and subject inside
                  each file, so reading one layer opens one bucket and skips row groups by
                  their min/max statistics;
* ``layers``      one row per *published* layer, with the ``run_id`` that published it;
* ``quarantine/<name>``  rows that were refused, with their reason.

A folder per layer would not survive billions of layers; hash buckets keep the number of
folders fixed.  Buckets are gathered by size: a large layer is written by many tasks, and small
buckets share one.

Publication protocol.  Every call gets a new run id.

1. layers that already have a row in ``layers`` are skipped, so a rerun never doubles a layer;
2. the changes of the other layers are appended, tagged with the run id;
3. their layer rows are appended in one job, tagged with the same run id.

A layer's changes are the rows whose run id equals the one in its layer row
(:func:`published_changes`).  Rows that a stopped run appended before step 3 carry a run id that
no layer row names and are never read; the rerun writes the layer again under its own id.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layergraph import TRIPLE
from layergraph.session import read_or_empty

LAYER_BUCKETS = 64
CHANGES_SCHEMA = (
    "is_add tinyint, subject string, predicate string, object_kind string, object string, "
    "layer_id string, run_id string, layer_bucket int"
)


def layer_bucket(layer_id: Column) -> Column:
    return F.pmod(F.xxhash64(layer_id), F.lit(LAYER_BUCKETS)).cast("int")


def _layer_schema(layers: DataFrame):
    return layers.withColumn("run_id", F.lit("").cast("string")).schema


def published_layers(spark: SparkSession, store: str, schema) -> DataFrame:
    """Layer rows already published in ``store`` (empty before the first publication)."""
    return read_or_empty(spark, f"{store}/layers", schema)


def publish(changes: DataFrame, layers: DataFrame, store: str) -> DataFrame:
    """Publish ``layers`` (rows with ``layer_id``) and their ``changes``; returns the rows of
    the layers published by this call (with their run id)."""
    spark = changes.sparkSession
    run_id = uuid.uuid4().hex
    done = published_layers(spark, store, _layer_schema(layers)).select("layer_id")
    todo = layers.join(done, "layer_id", "left_anti").withColumn("run_id", F.lit(run_id))
    write_changes(changes.join(todo.select("layer_id"), "layer_id", "left_semi"), store, run_id)
    todo.write.mode("append").parquet(f"{store}/layers")
    return todo


def write_changes(changes: DataFrame, store: str, run_id: str) -> None:
    """Append changes under a run id; they count once a layer row names it."""
    (
        changes.select(
            "is_add", *TRIPLE, "layer_id", F.lit(run_id).alias("run_id"),
            layer_bucket(F.col("layer_id")).alias("layer_bucket"),
        )
        .hint("rebalance", "layer_bucket")
        .sortWithinPartitions("layer_bucket", "layer_id", "subject")
        .write.mode("append")
        .partitionBy("layer_bucket")
        .parquet(f"{store}/changes")
    )


def published_changes(
    spark: SparkSession, store: str, layer_schema, layer_id: str | None = None, buckets: Sequence[int] | None = None
) -> DataFrame:
    """Changes of published layers only (of one layer or of some buckets when given): layer_id, is_add and the triple."""
    changes = read_or_empty(spark, f"{store}/changes", CHANGES_SCHEMA)
    if buckets is not None:
        changes = changes.where(F.col("layer_bucket").isin(list(buckets)))
    layers = published_layers(spark, store, _with_run(layer_schema)).select("layer_id", "run_id")
    if layer_id is not None:
        changes = changes.where(
            (F.col("layer_bucket") == layer_bucket(F.lit(layer_id))) & (F.col("layer_id") == layer_id)
        )
        layers = layers.where(F.col("layer_id") == layer_id)
    return changes.join(layers, ["layer_id", "run_id"], "left_semi").select("layer_id", "is_add", *TRIPLE)


def _with_run(schema):
    if "run_id" in schema.fieldNames():
        return schema
    return schema.add("run_id", "string")


def commit_once(changes: DataFrame, layer_row: DataFrame, store: str) -> bool:
    """Publish one layer; False (and nothing written) if the layer is already published."""
    spark = changes.sparkSession
    layer_id = layer_row.select("layer_id").first()["layer_id"]
    done = published_layers(spark, store, _layer_schema(layer_row)).where(F.col("layer_id") == layer_id)
    if not done.isEmpty():
        return False
    publish(changes, layer_row, store)
    return True


def quarantine(rows: DataFrame, store: str, name: str) -> DataFrame:
    """Write refused rows (with their reason) as ``quarantine/<name>`` and return them read back."""
    path = f"{store}/quarantine/{name}"
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
