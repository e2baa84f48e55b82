"""Layer bundles: export chosen layers with their changes, list them, import them elsewhere.

A bundle is a set of (bundle_id, layer_id, parent_id) entries; its payload is the kept changes
of its layers.  On disk every bundle is one partition of two Parquet datasets, ``layers`` (the
layer list with parents) and ``changes`` (rows sorted by layer), so moving a bundle is moving
its folders.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layergraph import TRIPLE
from layergraph.operators.algebra import visible_at
from layergraph.operators.lineage import Lineage, build_lineage
from layergraph.operators.publish import layer_bucket
from layergraph.session import read_or_empty

BUNDLE_CHANGES_SCHEMA = (
    "layer_id string, is_add tinyint, subject string, predicate string, object_kind string, object string, bundle_id long"
)


def bundle_layers(entries: DataFrame) -> DataFrame:
    """Distinct (bundle_id, layer_id, parent_id) of the entries (copies collapse)."""
    return entries.dropDuplicates(["bundle_id", "layer_id"]).select("bundle_id", "layer_id", "parent_id")


def manifest(entries: DataFrame, valid_layers: DataFrame) -> DataFrame:
    """Layers of each bundle with parent flags: travels with the bundle, already known."""
    layers = bundle_layers(entries)
    members = layers.select("bundle_id", F.col("layer_id").alias("parent_id"), F.lit(True).alias("in_bundle"))
    known = valid_layers.select(F.col("layer_id").alias("parent_id"), F.lit(True).alias("known"))
    return (
        layers.join(members, ["bundle_id", "parent_id"], "left")
        .join(known, "parent_id", "left")
        .select(
            "bundle_id", "layer_id", "parent_id",
            F.coalesce("in_bundle", F.lit(False)).alias("parent_in_bundle"),
            F.coalesce("known", F.lit(False)).alias("parent_known"),
        )
    )


def split_exportable(entries: DataFrame, valid_layers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(layers of bundles whose layers are all valid, rejected bundles with their missing ids)."""
    layers = bundle_layers(entries)
    flagged = layers.join(valid_layers.select("layer_id", F.lit(True).alias("valid")), "layer_id", "left")
    verdict = flagged.groupBy("bundle_id").agg(
        F.array_sort(F.collect_set(F.when(F.col("valid").isNull(), F.col("layer_id")))).alias("missing")
    )
    ok = verdict.where(F.size("missing") == 0).select("bundle_id")
    rejected = verdict.where(F.size("missing") > 0)
    return layers.join(ok, "bundle_id", "left_semi"), rejected


def export_rows(exportable: DataFrame, changes: DataFrame) -> DataFrame:
    """bundle_id, layer_id, is_add, triple for every kept change of every exported layer."""
    return exportable.select("bundle_id", "layer_id").join(changes, "layer_id").select(
        "bundle_id", "layer_id", "is_add", *TRIPLE
    )


def write_bundles(exportable: DataFrame, rows: DataFrame, folder: str) -> None:
    """Write the layer lists and the changes of exported bundles under ``folder``."""
    exportable.write.mode("overwrite").partitionBy("bundle_id").parquet(f"{folder}/layers")
    (
        rows.hint("rebalance", "bundle_id")
        .sortWithinPartitions("bundle_id", "layer_id")
        .write.mode("overwrite")
        .partitionBy("bundle_id")
        .parquet(f"{folder}/changes")
    )


def with_ancestors(exportable: DataFrame, lineage: Lineage) -> DataFrame:
    """The layers of each bundle and all layers below them, so that an empty store can hold it.

    Columns: bundle_id, layer_id, parent_id, named (false for layers carried as ancestors only).
    """
    stacks = exportable.select("bundle_id", "layer_id").join(lineage.closure, "layer_id")
    carried = stacks.groupBy("bundle_id", F.col("ancestor_id").alias("layer_id")).agg(
        F.max(F.col("layer_id") == F.col("ancestor_id")).alias("named")
    )
    return carried.join(lineage.layers.select("layer_id", "parent_id"), "layer_id").select(
        "bundle_id", "layer_id", "parent_id", "named"
    )


def imported_states(spark: SparkSession, folder: str) -> DataFrame:
    """bundle_id, layer_id and the visible triples of every named layer, from written bundles alone.

    Ancestry is taken from the bundles' own layer lists.  A layer has the same parent and changes in
    every bundle, so each is walked once, whatever the number of bundles that hold it.
    """
    layers = spark.read.schema("layer_id string, parent_id string, named boolean, bundle_id long").parquet(f"{folder}/layers")
    named = layers.where("named").select("bundle_id", "layer_id")
    changes = read_or_empty(spark, f"{folder}/changes", BUNDLE_CHANGES_SCHEMA)
    held = changes.select("layer_id", "is_add", *TRIPLE).distinct()
    states = visible_at(held, build_lineage(layers.select("layer_id", "parent_id")).closure, named)
    return named.join(states.withColumnRenamed("at_layer", "layer_id"), "layer_id").select("bundle_id", "layer_id", *TRIPLE)


def judge_requests(requests: DataFrame, entries: DataFrame, commits: DataFrame) -> DataFrame:
    """Every requested layer with its request verdict.

    Columns: request_id, bundle_id, target_store, layer_id, parent_id, held (the store already
    has the layer), reason (null for accepted requests: 'not_in_bundle' or 'parent_unknown').
    """
    asked = requests.select(
        "request_id", "bundle_id", "target_store", F.explode(F.array_distinct("layer_ids")).alias("layer_id")
    )
    layers = bundle_layers(entries).withColumn("in_bundle", F.lit(True))
    held = commits.select("layer_id", F.col("store").alias("target_store")).distinct().withColumn("held", F.lit(True))
    rows = asked.join(layers, ["bundle_id", "layer_id"], "left").join(held, ["layer_id", "target_store"], "left")
    parent_held = commits.select(
        F.col("layer_id").alias("parent_id"), F.col("store").alias("target_store")
    ).distinct().withColumn("parent_held", F.lit(True))
    parent_asked = asked.select("request_id", F.col("layer_id").alias("parent_id")).withColumn(
        "parent_asked", F.lit(True)
    )
    rows = (
        rows.join(parent_held, ["parent_id", "target_store"], "left")
        .join(parent_asked, ["request_id", "parent_id"], "left")
        .withColumn("held", F.coalesce("held", F.lit(False)))
    )
    imported = ~F.col("held")
    parent_ok = F.col("parent_id").isNull() | F.col("parent_held").isNotNull() | F.col("parent_asked").isNotNull()
    per = rows.groupBy("request_id").agg(
        F.max(F.col("in_bundle").isNull().cast("int")).alias("stray"),
        F.max((imported & F.col("in_bundle").isNotNull() & ~parent_ok).cast("int")).alias("orphan"),
    )
    reason = F.when(F.col("stray") == 1, F.lit("not_in_bundle")).when(F.col("orphan") == 1, F.lit("parent_unknown"))
    return rows.join(per.select("request_id", reason.alias("reason")), "request_id").select(
        "request_id", "bundle_id", "target_store", "layer_id", "parent_id", "held", "reason"
    )


def imports(judged: DataFrame) -> DataFrame:
    """request_id, target_store, layer_id, parent_id of every layer to import."""
    return judged.where(F.col("reason").isNull() & ~F.col("held")).select(
        "request_id", "target_store", "layer_id", "parent_id"
    )


def rejected_requests(judged: DataFrame) -> DataFrame:
    """request_id, reason of every rejected request."""
    return judged.where(F.col("reason").isNotNull()).select("request_id", "reason").distinct()


IMPORTED_LAYER_COLUMNS = ["target_store", "layer_id", "parent_id", "request_id"]


def import_layers(imported: DataFrame, changes: DataFrame, folder: str) -> DataFrame:
    """Append the imported layers to their target stores under ``folder``; returns the layers
    imported by this call.

    The publication protocol of :mod:`layergraph.operators.publish`, keyed by (target_store,
    layer_id): layers a store already received are skipped; the changes of the others are
    appended with this call's run id (in hash buckets of the layer), then their layer rows with
    the same run id.  Readers take a layer's changes under the run id of its row, so rows of a
    stopped run are never read and a rerun never doubles a layer.
    """
    spark = imported.sparkSession
    run_id = uuid.uuid4().hex
    wanted = imported.select(*IMPORTED_LAYER_COLUMNS).dropDuplicates(["target_store", "layer_id"])
    schema = wanted.withColumn("run_id", F.lit("")).schema
    done = read_or_empty(spark, f"{folder}/layers", schema)
    todo = wanted.join(done.select("target_store", "layer_id"), ["target_store", "layer_id"], "left_anti")
    rows = todo.select("target_store", "layer_id").join(changes, "layer_id")
    (
        rows.select(
            "is_add", *TRIPLE, "target_store", "layer_id", F.lit(run_id).alias("run_id"),
            layer_bucket(F.col("layer_id")).alias("layer_bucket"),
        )
        .hint("rebalance", "layer_bucket")
        .sortWithinPartitions("layer_bucket", "target_store", "layer_id")
        .write.mode("append")
        .partitionBy("layer_bucket")
        .parquet(f"{folder}/changes")
    )
    todo = todo.withColumn("run_id", F.lit(run_id))
    todo.write.mode("append").parquet(f"{folder}/layers")
    return todo
