"""Comparing two written stores and bringing one up to date.

Every store keeps digests of what it holds: one per layer, summed up to one per layer bucket.  Two stores
are compared from the top: only buckets whose digests differ have their layers compared, and only layers
that differ have their changes read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layergraph import TRIPLE
from layergraph.operators.publish import layer_bucket, published_changes, write_changes
from layergraph.session import cut

CHANGE = ["layer_id", "is_add", *TRIPLE]


def _sum(column: Column) -> Column:
    return F.sum(column.cast("decimal(38,0)")).cast("decimal(38,0)")


def write_digests(spark: SparkSession, store: str) -> None:
    """Write the table ``digests`` of a store: layer_bucket, layer_id, digest of every published layer.

    A layer's digest sums two hashes of each of its changes, so it does not depend on their order.
    """
    layers = spark.read.parquet(f"{store}/layers")
    own = published_changes(spark, store, layers.schema).groupBy("layer_id").agg(
        _sum(F.xxhash64(F.lit("change"), *CHANGE)).alias("one"), _sum(F.xxhash64(F.lit("other"), *CHANGE)).alias("two")
    )
    digests = layers.select("layer_id").join(own, "layer_id", "left").select(
        layer_bucket(F.col("layer_id")).alias("layer_bucket"), "layer_id", F.sha1(F.concat_ws(":", "layer_id", "one", "two")).alias("digest")
    )
    digests.write.mode("overwrite").partitionBy("layer_bucket").parquet(f"{store}/digests")


def _differing(one: DataFrame, two: DataFrame, keys: list[str]) -> DataFrame:
    """The keys whose digest only one side has."""
    sides = one.withColumn("side", F.lit(1)).unionByName(two.withColumn("side", F.lit(-1)))
    return sides.groupBy(*keys, "digest").agg(F.sum("side").alias("side")).where("side <> 0").select(*keys).distinct()


def differing_layers(spark: SparkSession, source: str, replica: str) -> DataFrame:
    """layer_bucket, layer_id of the layers that two stores do not hold alike."""
    one, two = (spark.read.parquet(f"{store}/digests") for store in (source, replica))
    top = lambda digests: digests.groupBy("layer_bucket").agg(_sum(F.xxhash64("digest")).alias("digest"))
    # At most as many buckets as a store has, so that they can choose the folders to read.
    buckets = [r.layer_bucket for r in _differing(top(one), top(two), ["layer_bucket"]).collect()]
    inside = F.col("layer_bucket").isin(buckets)
    return _differing(one.where(inside), two.where(inside), ["layer_bucket", "layer_id"])


def differences(spark: SparkSession, source: str, replica: str, layers: DataFrame) -> DataFrame:
    """action and change: 'insert' for changes of ``layers`` only in the source, 'delete' for those only in the replica."""
    buckets = [r.layer_bucket for r in layers.select("layer_bucket").distinct().collect()]

    def held(store: str, side: int) -> DataFrame:
        schema = spark.read.parquet(f"{store}/layers").schema
        changes = published_changes(spark, store, schema, buckets=buckets)
        return changes.join(layers, "layer_id", "left_semi").withColumn("side", F.lit(side))

    both = held(source, 1).unionByName(held(replica, -1))
    return both.groupBy(*CHANGE).agg(F.sum("side").alias("side")).where("side <> 0").select(
        F.when(F.col("side") > 0, "insert").otherwise("delete").alias("action"), *CHANGE
    )


def apply_differences(spark: SparkSession, source: str, replica: str, layers: DataFrame, found: DataFrame) -> None:
    """Bring ``layers`` of the replica to the source's content by ``found``, and add layer rows that it lacks.

    The layers are written anew under a new run id, and are read from there once the table of layer rows
    names it; layers that do not differ are not touched.
    """
    run_id = uuid.uuid4().hex
    rows = spark.read.parquet(f"{replica}/layers")
    old = published_changes(spark, replica, rows.schema).join(layers, "layer_id", "left_semi")
    kept = old.join(found.where("action = 'delete'"), CHANGE, "left_anti")
    write_changes(kept.unionByName(found.where("action = 'insert'").select(*kept.columns)), replica, run_id)
    moved = spark.read.parquet(f"{source}/layers").join(layers, "layer_id", "left_semi").withColumn("run_id", F.lit(run_id))
    current = cut(rows.join(layers, "layer_id", "left_anti").unionByName(moved.select(*rows.columns)), "layer-rows")
    current.write.mode("overwrite").parquet(f"{replica}/layers")
    write_digests(spark, replica)
