"""Jobs about the layer registry: validity, depth, parents, stacks and branches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layergraph.operators import publish
from layergraph.plans.context import StoreJob
from layergraph.plans.store_sql import with_store
from layergraph.session import scratch_path


def register_layers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Deduplicated valid layers with their depth.

    Writes the layer registry (``registry``) and the invalid layers with their reason
    (``quarantine/layers``) to the output store, and returns the registry read back.
    """
    job = StoreJob(spark, root)
    store = out or scratch_path(spark, "layer-registry")
    publish.quarantine(job.lineage.invalid, store, "layers")
    registry = job.lineage.layers.select(
        "layer_id", "parent_id", "store", "graph", "kind", "committed_at", F.col("depth").cast("long")
    )
    registry.write.parquet(f"{store}/registry")
    return spark.read.schema(registry.schema).parquet(f"{store}/registry")


REGISTER_LAYERS_SQL = with_store(
    "SELECT v.layer_id, c.parent_id, c.store, c.graph, c.kind, c.committed_at, v.depth "
    "FROM valid_layers v JOIN commits c USING (layer_id)"
)


def layer_parent(spark: SparkSession, root: str) -> DataFrame:
    """Parent of every valid layer that has one."""
    layers = StoreJob(spark, root).lineage.layers
    return layers.where(F.col("parent_id").isNotNull()).select("layer_id", "parent_id")


LAYER_PARENT_SQL = with_store(
    "SELECT v.layer_id, c.parent_id FROM valid_layers v JOIN commits c USING (layer_id) "
    "WHERE c.parent_id IS NOT NULL"
)


def layer_stack(spark: SparkSession, root: str) -> DataFrame:
    """Ancestry of every valid layer as an array of ids, base first and the layer last."""
    return StoreJob(spark, root).lineage.layers.select("layer_id", "stack")


LAYER_STACK_SQL = with_store(
    "SELECT layer_id, list(ancestor_id ORDER BY ancestor_depth) AS stack FROM closure GROUP BY layer_id"
)


def layer_stack_size(spark: SparkSession, root: str) -> DataFrame:
    """Number of layers from each valid layer to its base, both included."""
    layers = StoreJob(spark, root).lineage.layers
    return layers.select("layer_id", F.col("depth").cast("long").alias("size"))


LAYER_STACK_SIZE_SQL = with_store("SELECT layer_id, depth AS size FROM valid_layers")


def branch_points(spark: SparkSession, root: str) -> DataFrame:
    """Valid layers that are the parent of two or more valid layers, with the sorted child ids."""
    layers = StoreJob(spark, root).lineage.layers
    return (
        layers.where(F.col("parent_id").isNotNull())
        .groupBy(F.col("parent_id").alias("layer_id"))
        .agg(F.count("*").alias("n_children"), F.array_sort(F.collect_list("layer_id")).alias("children"))
        .where(F.col("n_children") >= 2)
    )


BRANCH_POINTS_SQL = with_store(
    "SELECT c.parent_id AS layer_id, count(*) AS n_children, list(v.layer_id ORDER BY v.layer_id) AS children "
    "FROM valid_layers v JOIN commits c USING (layer_id) WHERE c.parent_id IS NOT NULL "
    "GROUP BY c.parent_id HAVING count(*) >= 2"
)
