"""Integer triples keep their ids when layers are added, and decode to the changes they came from."""

import os
import tempfile

from store_fixtures import triples

from layergraph.operators import encoding
from layergraph.plans import dictionary
from layergraph.plans.context import StoreJob

N = "node"
PARENTS = {"a": None, "b": "a", "c": "b", "x": "a", "y": "x"}
OPS = {
    "a": [("add", "s", "p", N, "t"), ("add", "s", "p", "value", "t")],
    "b": [("add", "u", "q", N, "s"), ("remove", "s", "p", N, "t")],
    "c": [("add", "s", "p", N, "t"), ("add", "a", "p", N, "z")],
    "x": [("add", "w", "q", N, "w")],
    "y": [("add", "w", "r", "value", "w"), ("add", "a", "q", N, "w")],
}
CHANGE = ["layer_id", "is_add", "subject", "predicate", "object_kind", "object"]


def test_later_layers_go_on_from_written_ids(spark, make_store):
    job = StoreJob(spark, make_store(PARENTS, OPS))
    used = encoding.used_terms(job.changes()).cache()
    whole = triples(encoding.new_terms(used, job.layout), "layer_id", "id", "term_kind", "term")
    assert [r[1:] for r in whole if r[0] == "a"] == [(1, N, "s"), (1, "predicate", "p"), (2, N, "t"), (3, "value", "t")]
    first = encoding.new_terms(used.where("layer_id IN ('a', 'b')"), job.layout)
    rest = encoding.new_terms(used, job.layout, written=first)
    assert not {r[0] for r in triples(rest, "layer_id")} & {"a", "b"}
    assert triples(first.unionByName(rest), "layer_id", "id", "term_kind", "term") == whole


def test_written_ids_decode_to_the_changes(spark, make_store, data_dir):
    for root in (make_store(PARENTS, OPS), os.path.join(data_dir, "odd")):
        folder, job = tempfile.mkdtemp(prefix="ids-", dir="/tmp"), StoreJob(spark, root)
        coded = dictionary.encode_history(spark, root, folder)
        decoded = encoding.decode_changes(coded, spark.read.parquet(f"{folder}/terms"), job.lineage, job.layout)
        assert triples(decoded, *CHANGE) == triples(job.changes(), *CHANGE) != []
        assert spark.read.parquet(f"{folder}/quarantine/differences").count() == 0


def test_a_layer_may_fill_many_packs(spark, make_store):
    job = StoreJob(spark, make_store(PARENTS, OPS))
    changes = job.changes().cache()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    try:
        terms, coded = encoding.encode_changes(changes, job.layout)
        assert triples(coded, "layer_id", "is_add", "subject_id", "predicate_id", "object_id") == [
            ("a", 1, 1, 1, 2), ("a", 1, 1, 1, 3), ("b", 0, 1, 1, 2), ("b", 1, 4, 2, 1), ("c", 1, 1, 1, 2), ("c", 1, 5, 1, 6),
            ("x", 1, 4, 2, 4), ("y", 1, 4, 3, 6), ("y", 1, 5, 2, 4),
        ]
        decoded = encoding.decode_changes(coded, terms, job.lineage, job.layout).cache()
        assert encoding.differences(changes, decoded).count() == 0
        assert triples(encoding.differences(changes, decoded.where("layer_id <> 'x'")), *CHANGE, "side") == [("x", 1, "w", "q", N, "w", 1)]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
