"""An older replica is brought up to the store, and unchanged buckets are not read."""

import datetime as dt
import tempfile

from store_fixtures import ops_rows, triples

from layergraph.operators import publish, sync
from layergraph.plans import upkeep

N = "node"
CHANGE = ["layer_id", "is_add", "subject", "predicate", "object_kind", "object"]


def test_replica_follows_late_rows_and_new_layers(spark, make_store):
    parents = {f"l{i}": f"l{i - 1}" if i else None for i in range(30)}
    rows = ops_rows({layer: [("add", layer, "p", N, "o"), ("add", "all", "p", N, "o")] for layer in parents})
    late = dt.datetime(2025, 1, 1)
    # One operation of an early layer arrived late and moves the addition of a shared triple.
    rows = [(*r[:-1], late) if r[1] == "l0" and r[4] == "all" else r for r in rows]
    root = make_store(parents, {}, raw_ops=rows)
    folder = tempfile.mkdtemp(prefix="sync-", dir="/tmp")
    found = triples(upkeep.replica_sync(spark, root, "2024-03-02 00:00:00", folder), "action", *CHANGE)
    moved = [("delete", "l1", 1, "all", "p", N, "o"), ("insert", "l0", 1, "all", "p", N, "o")]
    assert found == sorted(moved + [("insert", f"l{i}", 1, f"l{i}", "p", N, "o") for i in range(24, 30)])

    source, replica = (f"{folder}/{name}" for name in ("source", "replica"))
    held = [publish.published_changes(spark, s, spark.read.parquet(f"{s}/layers").schema) for s in (source, replica)]
    assert triples(held[0], *CHANGE) == triples(held[1], *CHANGE)
    assert triples(spark.read.parquet(f"{replica}/layers"), "layer_id", "depth") == triples(spark.read.parquet(f"{source}/layers"), "layer_id", "depth")
    assert sync.differing_layers(spark, source, replica).count() == 0
    assert spark.read.parquet(f"{folder}/quarantine/differences").count() == 0


def test_only_differing_buckets_are_read(spark, capsys):
    rows = [(f"l{i}", 1, "s", "p", N, str(i)) for i in range(40)]
    schema = "layer_id string, is_add tinyint, subject string, predicate string, object_kind string, object string"
    stores = [tempfile.mkdtemp(prefix="side-", dir="/tmp") for _ in range(2)]
    for store, changed in zip(stores, (rows, [*rows[:-1], ("l39", 1, "s", "p", N, "new")])):
        changes = spark.createDataFrame(changed, schema)
        publish.publish(changes, changes.select("layer_id").distinct(), store)
        sync.write_digests(spark, store)
    layers = sync.differing_layers(spark, *stores).cache()
    assert [r.layer_id for r in layers.collect()] == ["l39"]
    found = sync.differences(spark, *stores, layers)
    assert triples(found, "action", "object") == [("delete", "new"), ("insert", "39")]
    found.explain("formatted")
    bucket = layers.first().layer_bucket
    assert f" = {bucket})" in capsys.readouterr().out
