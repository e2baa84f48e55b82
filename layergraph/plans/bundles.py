"""Bundle jobs: manifests, exports and imports of layers between stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layergraph import TRIPLE
from layergraph.operators import algebra, bundles, publish
from layergraph.plans.context import StoreJob
from layergraph.plans.store_sql import with_store
from layergraph.session import cut, scratch_path


def bundle_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Layers of each bundle with whether the parent travels along or is already known."""
    job = StoreJob(spark, root)
    return bundles.manifest(job.tables.pack_entries(), job.lineage.layers)


_ENTRIES = "(SELECT bundle_id, layer_id, any_value(parent_id) AS parent_id FROM pack_entries GROUP BY ALL)"

BUNDLE_MANIFEST_SQL = with_store(
    f"""
SELECT e.bundle_id, e.layer_id, e.parent_id,
       coalesce(e.parent_id IN (SELECT layer_id FROM {_ENTRIES} b WHERE b.bundle_id = e.bundle_id), false)
         AS parent_in_bundle,
       coalesce(e.parent_id IN (SELECT layer_id FROM valid_layers), false) AS parent_known
FROM {_ENTRIES} e
"""
)


def bundle_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Kept changes of the layers of every bundle whose layers are all valid.

    Writes each exported bundle's layer list and changes to the output folder, and the bundles
    that name layers without a valid ancestry, with the missing ids, to ``quarantine/bundles``.
    Returns the exported changes read back.
    """
    job = StoreJob(spark, root)
    folder = out or scratch_path(spark, "bundles")
    exportable, rejected = bundles.split_exportable(job.tables.pack_entries(), job.lineage.layers)
    rows = bundles.export_rows(exportable, job.changes())
    bundles.write_bundles(exportable, rows, folder)
    publish.quarantine(rejected, folder, "bundles")
    return spark.read.schema(rows.schema).parquet(f"{folder}/changes").select(
        "bundle_id", "layer_id", "is_add", *TRIPLE
    )


BUNDLE_EXPORT_SQL = with_store(
    f"""
SELECT e.bundle_id, e.layer_id, k.is_add, k.subject, k.predicate, k.object_kind, k.object
FROM {_ENTRIES} e JOIN kept k USING (layer_id)
WHERE e.bundle_id NOT IN (SELECT bundle_id FROM {_ENTRIES} x
                          WHERE x.layer_id NOT IN (SELECT layer_id FROM valid_layers))
"""
)


def bundle_roundtrip(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export every bundle with its ancestry, and give its layers' states as an empty store has them.

    The states are read from the written bundles alone.  Rejected bundles go to
    ``quarantine/bundles`` with the layer ids at fault, and triples in which a state differs from the
    source's to ``quarantine/differences``.
    """
    job = StoreJob(spark, root)
    folder = out or scratch_path(spark, "carried-bundles")
    named, rejected = bundles.split_exportable(job.tables.pack_entries(), job.lineage.layers)
    publish.quarantine(rejected, folder, "bundles")
    carried = cut(bundles.with_ancestors(named, job.lineage), "carried")
    changes = cut(job.changes(), "changes")
    bundles.write_bundles(carried, bundles.export_rows(carried, changes), folder)
    states = cut(bundles.imported_states(spark, folder), "imported-states")
    source = algebra.visible_at(changes, job.lineage.closure, named).withColumnRenamed("at_layer", "layer_id")
    expected = named.select("bundle_id", "layer_id").join(source, "layer_id")
    sides = states.withColumn("side", F.lit(1)).unionByName(expected.withColumn("side", F.lit(-1)))
    differing = sides.groupBy("bundle_id", "layer_id", *TRIPLE).agg(F.sum("side").alias("side")).where("side <> 0")
    publish.quarantine(differing, folder, "differences")
    return states


BUNDLE_ROUNDTRIP_SQL = with_store(
    f"""
SELECT e.bundle_id, e.layer_id, s.subject, s.predicate, s.object_kind, s.object
FROM {_ENTRIES} e JOIN visible s ON s.at_layer = e.layer_id
WHERE e.bundle_id NOT IN (SELECT bundle_id FROM {_ENTRIES} x
                          WHERE x.layer_id NOT IN (SELECT layer_id FROM valid_layers))
"""
)


def bundle_import(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Layers each accepted import request brings into its target store.

    Rejected requests go with their reason to ``quarantine/requests``; the imported layers'
    changes and layer rows are appended to their target stores under the output folder (see
    :func:`layergraph.operators.bundles.import_layers`).
    """
    job = StoreJob(spark, root)
    folder = out or scratch_path(spark, "bundle-imports")
    judged = cut(
        bundles.judge_requests(job.tables.pack_requests(), job.tables.pack_entries(), job.commits()),
        "judged-requests",
    )
    publish.quarantine(bundles.rejected_requests(judged), folder, "requests")
    imported = bundles.imports(judged)
    bundles.import_layers(imported, job.changes(), folder)
    return imported


BUNDLE_IMPORT_SQL = f"""
WITH asked AS (
  SELECT DISTINCT request_id, bundle_id, target_store, unnest(layer_ids) AS layer_id FROM pack_requests
),
held AS (SELECT DISTINCT layer_id, store FROM layer_commits),
rows AS (
  SELECT a.*, e.layer_id IS NOT NULL AS in_bundle, e.parent_id,
         EXISTS (SELECT 1 FROM held h WHERE h.layer_id = a.layer_id AND h.store = a.target_store) AS held
  FROM asked a LEFT JOIN {_ENTRIES} e ON e.bundle_id = a.bundle_id AND e.layer_id = a.layer_id
),
bad AS (
  SELECT DISTINCT r.request_id FROM rows r
  WHERE NOT r.in_bundle
     OR (NOT r.held AND r.parent_id IS NOT NULL
         AND NOT EXISTS (SELECT 1 FROM held h WHERE h.layer_id = r.parent_id AND h.store = r.target_store)
         AND NOT EXISTS (SELECT 1 FROM asked q WHERE q.request_id = r.request_id AND q.layer_id = r.parent_id))
)
SELECT request_id, target_store, layer_id, parent_id FROM rows
WHERE NOT held AND request_id NOT IN (SELECT request_id FROM bad)
"""
