"""Streaming commit and head jobs over several arrival batches, with a restart in between."""

import tempfile

import pytest
from pyspark.sql import functions as F
from store_fixtures import COMMITS_SCHEMA, EVENTS_SCHEMA, OPS_SCHEMA, T0, commit_rows, ops_rows, triples

from layergraph import TRIPLE
from layergraph.plans import heads as head_jobs
from layergraph.plans.context import StoreJob
from layergraph.streaming import staged

N = "node"
LAYERS = {"b": None, "c": "b", "d": "c"}
OPS = {
    "b": [("add", "s", "p", N, "1"), ("add", "s", "p", N, "2")],
    "c": [("remove", "s", "p", N, "1"), ("add", "s", "p", N, "3")],
    "d": [("add", "s", "p", N, "1"), ("remove", "s", "p", N, "3"), ("add", "t", "p", N, "9")],
}


def land(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{name}")


def test_commit_stream_with_late_and_repeated_rows_and_restart(spark, make_store):
    ops = ops_rows(OPS)
    commits = commit_rows(LAYERS)
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    # arrival 1: base and part of c; layer d's commit row has not arrived yet
    land(spark, landing, "ops", [o for o in ops if o[1] == "b"] + [ops[2]], OPS_SCHEMA)
    land(spark, landing, "commits", commits[:2], COMMITS_SCHEMA)
    first = staged.commit_stream(spark, f"{landing}/ops", f"{landing}/commits", folder=out, max_files=1)
    assert triples(staged.read_changes(first), "layer_id", "is_add", *TRIPLE) == [
        ("b", 1, "s", "p", N, "1"), ("b", 1, "s", "p", N, "2"), ("c", 0, "s", "p", N, "1"),
    ]
    # arrival 2 after a restart: d's operations before its commit row, a repeated row, and a
    # late operation of c that changes what d's operations do
    land(spark, landing, "ops", [o for o in ops if o[1] == "d"] + [ops[2]], OPS_SCHEMA)
    land(spark, landing, "ops", [ops[3]], OPS_SCHEMA)
    land(spark, landing, "commits", commits[2:], COMMITS_SCHEMA)
    second = staged.commit_stream(spark, f"{landing}/ops", f"{landing}/commits", folder=out, max_files=1)
    expected = make_store(LAYERS, OPS)
    batch = StoreJob(spark, expected).changes()
    got = triples(staged.read_changes(second), "layer_id", "is_add", *TRIPLE)
    assert got == triples(batch, "layer_id", "is_add", *TRIPLE)
    assert ("d", 0, "s", "p", N, "3") in got  # only right once c's late add is known
    assert staged.current_quarantine(second).count() == 0


def test_commit_stream_quarantines_bad_rows(spark):
    rows = ops_rows({"b": [("add", "s", "p", N, "1"), ("Add", "s", "p", N, "2"), ("add", "s", "p", "lit", "3")]})
    rows.append((99, "nowhere", 1, "add", "s", "p", N, "4", T0, T0))
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    land(spark, landing, "ops", rows, OPS_SCHEMA)
    land(spark, landing, "commits", commit_rows({"b": None}), COMMITS_SCHEMA)
    stream = staged.commit_stream(spark, f"{landing}/ops", f"{landing}/commits")
    written = {(r.op_id, r.reason) for r in spark.read.parquet(f"{stream.folder}/quarantine/layer_ops").collect()}
    assert written == {(2, "bad_op"), (3, "bad_kind")}
    now = {(r.op_id, r.reason) for r in staged.current_quarantine(stream).collect()}
    assert now == {(2, "bad_op"), (3, "bad_kind"), (99, "unknown_layer")}
    assert triples(staged.read_changes(stream), "layer_id", "object") == [("b", "1")]


def test_head_streams_match_batch_jobs(spark, make_store):
    events = [
        (1, "st", "main", 1, "create", None, None, T0),
        (2, "st", "main", 2, "set", "b", 0, T0),
        (3, "st", "main", 3, "set", "c", 1, T0),
        (4, "st", "other", 1, "create", None, None, T0),
        (5, "st", "other", 2, "set", "d", None, T0),
        (6, "st", "other", 3, "set", "b", None, T0),  # not a descendant: rejected
        (3, "st", "main", 3, "set", "c", 1, T0),  # repeated event
        (7, "st", "main", 4, "set", "d", 5, T0),  # wrong version: rejected
        (8, "st", "gone", 1, "create", None, None, T0),
        (9, "st", "gone", 2, "set", "b", None, T0),
        (10, "st", "gone", 3, "delete", None, None, T0),  # arrives last: its rows must go
        (11, "st", "ff", 1, "create", None, None, T0),
        (12, "st", "ff", 2, "set", "b", None, T0),
        (13, "st", "ff", 3, "set", "c", None, T0),  # moves forward in a later batch
        (14, "st", "ff", 4, "set", "d", None, T0),  # and again in the last one
    ]
    root = make_store(LAYERS, OPS, events)
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    land(spark, landing, "events", events[4:9] + events[10:12], EVENTS_SCHEMA)  # later events arrive first
    land(spark, landing, "events", events[:4] + events[12:13], EVENTS_SCHEMA)
    land(spark, landing, "events", events[9:10] + events[13:], EVENTS_SCHEMA)
    heads = staged.heads_stream(spark, f"{landing}/events", f"{root}/layer_commits.parquet", max_files=1)
    expected = head_jobs.graph_versions(spark, root)
    assert triples(staged.read_heads(heads), "store", "graph", "layer_id", "version") == triples(
        expected, "store", "graph", "layer_id", "version"
    )
    assert ("st", "main", "c", 2) in triples(expected, "store", "graph", "layer_id", "version")
    assert "gone" not in {r.graph for r in staged.read_heads(heads).collect()}
    snaps = staged.head_snapshots_stream(
        spark, f"{root}/layer_ops.parquet", f"{root}/layer_commits.parquet", f"{landing}/events", max_files=1
    )
    cols = ("store", "graph", "layer_id", *TRIPLE)
    assert triples(staged.read_head_snapshots(snaps), *cols) == triples(head_jobs.head_snapshots(spark, root), *cols)


def test_label_event_before_its_layers_commit_row(spark, make_store):
    events = [(1, "st", "g", 1, "create", None, None, T0), (2, "st", "g", 2, "set", "d", None, T0)]
    root = make_store(LAYERS, OPS, events)
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    heads_out, snaps_out = (tempfile.mkdtemp(prefix="stream-", dir="/tmp") for _ in range(2))
    land(spark, landing, "events", events, EVENTS_SCHEMA)
    land(spark, landing, "commits", commit_rows(LAYERS)[:2], COMMITS_SCHEMA)

    def run():
        heads = staged.heads_stream(spark, f"{landing}/events", f"{landing}/commits", folder=heads_out)
        snaps = staged.head_snapshots_stream(
            spark, f"{root}/layer_ops.parquet", f"{landing}/commits", f"{landing}/events", folder=snaps_out
        )
        return triples(staged.read_heads(heads), "graph", "layer_id"), staged.read_head_snapshots(snaps)

    assert ("g", "d") not in run()[0]
    land(spark, landing, "commits", commit_rows(LAYERS)[2:], COMMITS_SCHEMA)
    heads, snaps = run()
    assert heads == [("g", "d")]
    cols = ("store", "graph", "layer_id", *TRIPLE)
    assert triples(snaps, *cols) == triples(head_jobs.head_snapshots(spark, root), *cols)


def test_head_states_after_a_stop_between_heads_and_states(spark, make_store, monkeypatch):
    events = [
        (1, "st", "g", 1, "create", None, None, T0),
        (2, "st", "g", 2, "set", "b", None, T0),
        (3, "st", "g", 3, "set", "c", None, T0),
    ]
    root = make_store(LAYERS, OPS, events)
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    args = (spark, f"{root}/layer_ops.parquet", f"{root}/layer_commits.parquet", f"{landing}/events", out)
    land(spark, landing, "events", events[:2], EVENTS_SCHEMA)
    staged.head_snapshots_stream(*args)
    land(spark, landing, "events", events[2:], EVENTS_SCHEMA)
    merge = staged.StagedStream.merge

    def stop_before_states(self, new_rows, partition_col, partitions, replaced_keys, path=None, scope=None):
        if path is None:
            raise RuntimeError("stopped")
        merge(self, new_rows, partition_col, partitions, replaced_keys, path, scope)

    monkeypatch.setattr(staged.StagedStream, "merge", stop_before_states)
    with pytest.raises(Exception, match="stopped"):
        staged.head_snapshots_stream(*args)
    monkeypatch.undo()
    cols = ("store", "graph", "layer_id", *TRIPLE)
    got = triples(staged.read_head_snapshots(staged.head_snapshots_stream(*args)), *cols)
    assert got == triples(head_jobs.head_snapshots(spark, root), *cols)


def test_batches_are_staged_from_their_files_without_being_held(spark, make_store, monkeypatch):
    held, root = [], make_store(LAYERS, OPS)
    monkeypatch.setattr(type(spark.range(1)), "persist", lambda self, *level: held.append(self) or self)
    stream = staged.commit_stream(spark, f"{root}/layer_ops.parquet", f"{root}/layer_commits.parquet")
    assert triples(staged.read_changes(stream)) == triples(StoreJob(spark, root).changes()) and not held


def test_a_crowded_bucket_is_staged_by_several_tasks(spark):
    one_triple = [F.lit(x).alias(c) for c, x in zip(TRIPLE, ("s", "p", N, "o"))]
    rows = spark.range(0, 40_000, 1, 8).select("id", F.xxhash64("id").alias("other"), *one_triple)
    stream = staged.StagedStream(spark)
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64KB")
    try:
        written = stream.stage_batch(rows.select(F.struct("*").alias("layer_ops")), 0, {"layer_ops": rows.schema})["layer_ops"]
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert written.count() == 40_000 and written.select("tb").distinct().count() == 1
    assert len(written.inputFiles()) > 1
