"""The streamed audit of label events equals the batch audit, whatever the order of arrival."""

import random
import tempfile

from store_fixtures import EVENTS_SCHEMA, triples

from layergraph.plans import heads, streams
from layergraph.plans.context import StoreJob
from layergraph.streaming import head_audit

COLUMNS = ["event_id", "store", "graph", "seq", "event", "outcome", "move", "version"]
PARENTS = {"a": None, "b": "a", "c": "b", "x": "a"}


def events(rng, n):
    """Random label events of two graphs, some on unknown layers or with a wrong version."""
    words = ["create", "set", "set", "set", "force_set", "delete"]
    for event_id in range(n):
        word = rng.choice(words)
        layer = rng.choice([*PARENTS, "lost", None]) if "set" in word else None
        expected = rng.choice([None, None, 0, 1, 2]) if layer else None
        yield event_id, "st", rng.choice(["g", "g "]), event_id // 2, word, layer, expected, None


def ordered(df):
    return sorted((tuple(r[c] for c in COLUMNS) for r in df.collect()), key=lambda r: r[0])


def test_late_events_and_restarts(spark, make_store):
    rng = random.Random(8)
    log = list(events(rng, 60))
    root = make_store(PARENTS, {"a": [("add", "s", "p", "node", "o")]}, log)
    want = ordered(heads.head_move_audit(spark, root))
    assert len({r[5] for r in want}) > 4  # most outcomes occur

    late = rng.sample(log, len(log))
    folder, landing = tempfile.mkdtemp(prefix="audit-", dir="/tmp"), tempfile.mkdtemp(prefix="events-", dir="/tmp")
    lineage = StoreJob(spark, root).lineage
    parts = [late[:20], late[20:35] + late[:5], late[35:]]
    for run, part in enumerate(parts):
        for half in (part[::2], part[1::2]):
            spark.createDataFrame(half, EVENTS_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        stream = head_audit.audit_stream(spark, landing, lineage, folder, max_files=1)
        so_far = {r[0] for p in parts[: run + 1] for r in p}
        assert [r[0] for r in ordered(head_audit.read_verdicts(stream))] == sorted(so_far)
    assert ordered(head_audit.read_verdicts(stream)) == want
    again = head_audit.audit_stream(spark, landing, lineage, folder)
    assert ordered(head_audit.read_verdicts(again)) == want


def test_rejected_events_are_quarantined(spark, make_store):
    log = [(1, "st", "g", 1, "set", "a", None, None), (2, "st", "g", 2, "create", None, None, None)]
    folder = tempfile.mkdtemp(prefix="audit-", dir="/tmp")
    streams.stream_head_audit(spark, make_store(PARENTS, {"a": [("add", "s", "p", "node", "o")]}, log), folder)
    assert triples(spark.read.parquet(f"{folder}/quarantine/head_events"), "event_id", "reason") == [(1, "absent")]
