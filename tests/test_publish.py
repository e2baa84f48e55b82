"""Publishing committed layers: changes before layer rows, reruns skip published layers."""

import tempfile

from store_fixtures import triples
from pyspark.sql import functions as F
from layergraph.operators import publish
from layergraph.plans import algebra as algebra_jobs

N = "node"
LAYERS = {"b": None, "c": "b"}
OPS = {"b": [("add", "s", "p", N, "1"), ("add", "s", "p", N, "2")], "c": [("remove", "s", "p", N, "1")]}


def test_bundle_import_appends_once(spark, data_dir):
    import os

    from layergraph.plans import bundles as bundle_jobs

    root = os.path.join(data_dir, "sf0.001")
    out = tempfile.mkdtemp(prefix="imports-", dir="/tmp")
    first = bundle_jobs.bundle_import(spark, root, out)
    layers = spark.read.parquet(f"{out}/layers").count()
    assert layers == first.select("target_store", "layer_id").distinct().count()
    bundle_jobs.bundle_import(spark, root, out)  # a rerun adds nothing
    assert spark.read.parquet(f"{out}/layers").count() == layers
    assert spark.read.parquet(f"{out}/quarantine/requests").count() >= 0
    exported = tempfile.mkdtemp(prefix="bundles-", dir="/tmp")
    rows = bundle_jobs.bundle_export(spark, root, exported)
    assert rows.count() == spark.read.parquet(f"{exported}/changes").count()


def test_apply_delta_can_publish_a_child_of_the_other_layer(spark, make_store):
    # The deepest layer opens one berth, which is open in the other harbour already, and closes two,
    # of which the other harbour has one.
    berth = lambda op, n: (op, "harbour", "berth", N, n)
    root = make_store(
        {"a1": None, "a2": "a1", "a3": "a2", "b1": None, "b2": "b1"},
        {
            "a1": [berth("add", "1"), berth("add", "2")],
            "a3": [berth("remove", "1"), berth("remove", "2"), berth("add", "3"), berth("add", "4")],
            "b1": [berth("add", "2")],
            "b2": [berth("add", "3")],
        },
    )
    out = tempfile.mkdtemp(prefix="delta-", dir="/tmp")
    rows = triples(algebra_jobs.apply_delta(spark, root, out), "is_add", "object")
    assert rows == [(0, "2"), (1, "4")]
    layer = spark.read.parquet(f"{out}/layers").collect()
    assert [(r.parent_id, r.depth) for r in layer] == [("b2", 3)]
