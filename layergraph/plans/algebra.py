"""Jobs of version algebra: differences, net changes, deltas, squash, equality and checkpoints.

Layer pairs are chosen by the rules of :mod:`layergraph.plans.context`: the target layer, its
ancestor at half depth, and the deepest layer of another tree ("other").
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layergraph import TRIPLE
from layergraph.operators import algebra, checkpoints, publish, states
from layergraph.plans.context import StoreJob
from layergraph.plans.store_sql import with_store
from layergraph.session import cut, scratch_path


def diff_layers(spark: SparkSession, root: str) -> DataFrame:
    """Changes turning the other layer's visible state into the target's."""
    job = StoreJob(spark, root)
    return algebra.diff(job.snapshot(job.other), job.snapshot(job.target))


DIFF_LAYERS_SQL = with_store(
    "(SELECT CAST(1 AS TINYINT) AS is_add, * FROM (SELECT * FROM target_state EXCEPT SELECT * FROM other_state)) "
    "UNION ALL (SELECT CAST(0 AS TINYINT), * FROM (SELECT * FROM other_state EXCEPT SELECT * FROM target_state))"
)


def snapshot_intersect(spark: SparkSession, root: str) -> DataFrame:
    """Triples visible in both the target and the other layer."""
    job = StoreJob(spark, root)
    return algebra.intersect(job.snapshot(job.target), job.snapshot(job.other))


SNAPSHOT_INTERSECT_SQL = with_store("SELECT * FROM target_state INTERSECT SELECT * FROM other_state")


def snapshot_except(spark: SparkSession, root: str) -> DataFrame:
    """Triples visible in the target layer and not in the other layer."""
    job = StoreJob(spark, root)
    return algebra.except_(job.snapshot(job.target), job.snapshot(job.other))


SNAPSHOT_EXCEPT_SQL = with_store("SELECT * FROM target_state EXCEPT SELECT * FROM other_state")


def layers_equal(spark: SparkSession, root: str) -> DataFrame:
    """Whether the target and the other layer are the same layer, and hold the same triples."""
    job = StoreJob(spark, root)
    a, b = job.target, job.other
    return algebra.same_content(a, b, job.snapshot(a), job.snapshot(b))


LAYERS_EQUAL_SQL = with_store(
    "SELECT (SELECT layer_id FROM target) AS layer_a, (SELECT layer_id FROM other) AS layer_b, "
    "(SELECT layer_id FROM target) = (SELECT layer_id FROM other) AS same_layer, "
    "NOT EXISTS (SELECT * FROM target_state EXCEPT SELECT * FROM other_state) AND "
    "NOT EXISTS (SELECT * FROM other_state EXCEPT SELECT * FROM target_state) AS same_content"
)


def equal_states(spark: SparkSession, root: str) -> DataFrame:
    """For every valid layer the first layer that shows the same triples, and how many do."""
    job = StoreJob(spark, root)
    return states.equal_states(cut(job.changes(), "changes"), job.lineage, job.layout)


EQUAL_STATES_SQL = with_store(
    """, states AS (
  SELECT v.layer_id, count(s.subject) AS triples,
         list((s.subject, s.predicate, s.object_kind, s.object)
              ORDER BY s.subject, s.predicate, s.object_kind, s.object) AS state
  FROM valid_layers v LEFT JOIN visible s ON s.at_layer = v.layer_id GROUP BY v.layer_id
)
SELECT layer_id, min(layer_id) OVER same AS same_as, count(*) OVER same AS layers, triples
FROM states WINDOW same AS (PARTITION BY state)
"""
)


def net_changes(spark: SparkSession, root: str) -> DataFrame:
    """Net effect of the layers above the target's ancestor up to the target."""
    job = StoreJob(spark, root)
    stack = job.stack(job.target)
    upto = [layer for layer, _ in stack].index(job.target_ancestor) + 1
    return algebra.net_changes(algebra.stack_changes(job.ops(), stack), upto)


NET_CHANGES_SQL = with_store(
    """
SELECT CAST(max(k.is_add + 2 * c.ancestor_depth) % 2 AS TINYINT) AS is_add,
       k.subject, k.predicate, k.object_kind, k.object
FROM kept k JOIN closure c ON c.ancestor_id = k.layer_id
WHERE c.layer_id = (SELECT layer_id FROM target)
  AND c.ancestor_depth > (SELECT a.ancestor_depth FROM closure a
                          WHERE a.layer_id = (SELECT layer_id FROM target)
                            AND a.ancestor_id = (SELECT layer_id FROM target_ancestor))
GROUP BY k.subject, k.predicate, k.object_kind, k.object
HAVING min(k.is_add + 2 * c.ancestor_depth) % 2 = max(k.is_add + 2 * c.ancestor_depth) % 2
"""
)


def apply_delta(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The target layer's own changes replayed on the other layer, as a new child's changes.

    With ``out``, the rows are also published there as a new layer (id: SHA-1 of 'delta:', the
    target's id, ':' and the other layer's id) whose parent is the other layer.
    """
    job = StoreJob(spark, root)
    stack = job.stack(job.target)
    own = algebra.stack_changes(job.ops(), stack).where(F.col("depth") == len(stack))
    rows = algebra.delta_on(own.select("is_add", *TRIPLE), job.snapshot(job.other))
    if out is not None:
        new_id = F.sha1(F.lit(f"delta:{job.target}:{job.other}"))
        parent = job.lineage.layers.where(F.col("layer_id") == job.other)
        layer = parent.select(
            new_id.alias("layer_id"), F.col("layer_id").alias("parent_id"), "store", "graph",
            F.lit("commit").alias("kind"), "committed_at", "author", (F.col("depth") + 1).alias("depth"),
        )
        publish.publish(rows.withColumn("layer_id", new_id), layer, out)
    return rows


APPLY_DELTA_SQL = with_store(
    """
SELECT k.is_add, k.subject, k.predicate, k.object_kind, k.object
FROM kept k LEFT JOIN other_state b USING (subject, predicate, object_kind, object)
WHERE k.layer_id = (SELECT layer_id FROM target)
  AND ((k.is_add = 1 AND b.subject IS NULL) OR (k.is_add = 0 AND b.subject IS NOT NULL))
"""
)


def squash(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Changes of a new base layer holding the target's whole visible state.

    The new layer (id: SHA-1 of 'squash:' and the target's id; no parent; kind 'squash') is
    published with its changes into the output store; existing layers are left as they are.
    Returns the new layer's changes.
    """
    job = StoreJob(spark, root)
    store = out or scratch_path(spark, "squash-store")
    rows = algebra.squash_rows(job.snapshot(job.target))
    source = job.lineage.layers.where(F.col("layer_id") == job.target)
    layer = source.select(
        F.sha1(F.concat(F.lit("squash:"), F.col("layer_id"))).alias("layer_id"),
        F.lit(None).cast("string").alias("parent_id"),
        "store", "graph", F.lit("squash").alias("kind"), "committed_at", "author",
        F.lit(1).cast("long").alias("depth"),
    )
    new_id = F.sha1(F.lit(f"squash:{job.target}"))
    publish.publish(rows.withColumn("layer_id", new_id), layer, store)
    return rows


SQUASH_SQL = with_store("SELECT CAST(1 AS TINYINT) AS is_add, * FROM target_state")


def _scratch_folder(spark: SparkSession, name: str) -> str:
    return scratch_path(spark, name)


def checkpoint_write(spark: SparkSession, root: str) -> DataFrame:
    """Checkpoint of the target layer's visible state, keyed by its id, read back from storage."""
    job = StoreJob(spark, root)
    folder = _scratch_folder(spark, "layer-checkpoints")
    checkpoints.write_checkpoint(job.snapshot(job.target), job.target, folder)
    schema = "layer_id string, subject string, predicate string, object_kind string, object string"
    return spark.read.schema(schema).parquet(folder).select("layer_id", *TRIPLE)


CHECKPOINT_WRITE_SQL = with_store("SELECT (SELECT layer_id FROM target) AS layer_id, * FROM target_state")


def checkpoint_read(spark: SparkSession, root: str) -> DataFrame:
    """The target's visible state read from a checkpoint of its ancestor plus the later layers."""
    job = StoreJob(spark, root)
    folder = _scratch_folder(spark, "layer-checkpoints")
    checkpoints.write_checkpoint(job.snapshot(job.target_ancestor), job.target_ancestor, folder)
    return checkpoints.read_from_checkpoints(spark, job.ops(), job.stack(job.target), folder)


CHECKPOINT_READ_SQL = with_store("SELECT * FROM target_state")


def checkpoint_merge(spark: SparkSession, root: str) -> DataFrame:
    """A checkpoint of the target's ancestor brought up to the target by its net changes."""
    job = StoreJob(spark, root)
    folder = _scratch_folder(spark, "layer-checkpoints")
    checkpoints.write_checkpoint(job.snapshot(job.target_ancestor), job.target_ancestor, folder)
    merged = checkpoints.merge_checkpoint(spark, job.ops(), job.stack(job.target), job.target_ancestor, folder)
    checkpoints.write_checkpoint(merged.select(*TRIPLE), job.target, folder)
    return checkpoints.read_checkpoint(spark, folder, job.target).select(F.lit(job.target).alias("layer_id"), *TRIPLE)


CHECKPOINT_MERGE_SQL = CHECKPOINT_WRITE_SQL
