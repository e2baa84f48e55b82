"""What stores and checkpoints do with empty, missing, replaced and unreadable files."""

import os
import tempfile

import pytest
from store_fixtures import COMMITS_SCHEMA, commit_rows, triples

from layergraph import TRIPLE
from layergraph.operators import checkpoints, publish
from layergraph.plans.context import StoreJob

STATE = "subject string, predicate string, object_kind string, object string"


def test_unreadable_store_raises(spark):
    store = tempfile.mkdtemp(prefix="store-", dir="/tmp")
    layer = spark.createDataFrame([("a",)], "layer_id string")
    changes = spark.createDataFrame([(1, "s", "p", "node", "o", "a")], f"is_add tinyint, {STATE}, layer_id string")
    publish.publish(changes, layer, store)
    for name in os.listdir(f"{store}/layers"):
        if name.endswith(".parquet"):
            with open(f"{store}/layers/{name}", "wb") as f:  # corrupted on purpose for this test
                f.write(b"not parquet")
    with pytest.raises(Exception):
        publish.publish(changes, layer, store)


def test_large_layer_is_written_by_several_tasks(spark):
    store = tempfile.mkdtemp(prefix="store-", dir="/tmp")
    old = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    changes = spark.range(0, 60_000, 1, 8).selectExpr(
        "cast(1 as tinyint) is_add", "sha2(string(id), 256) subject", "'p' predicate", "'node' object_kind", "'o' object", "'a' layer_id"
    )
    publish.publish(changes, spark.createDataFrame([("a",)], "layer_id string"), store)
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", old)
    assert len(spark.read.parquet(f"{store}/changes").inputFiles()) > 3


def test_checkpoints_of_empty_states(spark, make_store):
    layers = {"a": None, "b": "a", "c": "b"}
    root = make_store(layers, {"b": [("add", "s", "p", "node", "o")], "c": [("remove", "s", "p", "node", "o")]})
    job = StoreJob(spark, root)
    folder = tempfile.mkdtemp(prefix="checkpoints-", dir="/tmp") + "/states"
    checkpoints.write_checkpoint(job.snapshot("a"), "a", folder)
    merge = lambda start, end: checkpoints.merge_checkpoint(spark, job.ops(), job.stack(end), start, folder)
    up = merge("a", "b")
    assert triples(up) == [("s", "p", "node", "o")]
    checkpoints.write_checkpoint(up.select(*TRIPLE), "b", folder)
    assert triples(merge("b", "b")) == [("s", "p", "node", "o")]
    checkpoints.write_checkpoint(merge("b", "c").select(*TRIPLE), "c", folder)
    assert triples(checkpoints.read_checkpoint(spark, folder, "c")) == []
    with pytest.raises(ValueError):
        checkpoints.read_checkpoint(spark, folder, "other")


def test_replaced_commit_file_is_seen(spark, make_store):
    root = make_store({"a": None}, {"a": [("add", "s", "p", "node", "o")]})
    path = f"{root}/layer_commits.parquet"
    assert StoreJob(spark, root).lineage.layers.count() == 1
    file = next(f for f in os.listdir(path) if f.endswith(".parquet"))
    new = tempfile.mkdtemp(prefix="commits-", dir="/tmp") + "/new"
    spark.createDataFrame(commit_rows({"a": None, "b": "a", "c": "b"}), COMMITS_SCHEMA).coalesce(1).write.parquet(new)
    source = next(f for f in os.listdir(new) if f.endswith(".parquet"))
    with open(f"{new}/{source}", "rb") as f, open(f"{path}/{file}", "wb") as g:
        g.write(f.read())
    os.remove(f"{path}/.{file}.crc")
    spark.catalog.refreshByPath(path)
    assert StoreJob(spark, root).lineage.layers.count() == 3
