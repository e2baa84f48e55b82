"""Commits, snapshots and history algebra on small stores, compared with a plain replay."""

import random

import pytest
from store_fixtures import triples
from pyspark.sql import functions as F

from layergraph import TRIPLE
from layergraph.operators import algebra, history
from layergraph.plans.context import StoreJob

N, V = "node", "value"


def snap(job, layer):
    return triples(job.snapshot(layer))


def random_history(seed, n_layers=14, n_ops=9):
    """Parents and operations of a made-up tree of layers, and each layer's changes and state by replay.

    Few different terms are used, so that layers often touch the same triples, and texts occur as nodes
    and as values.
    """
    rng = random.Random(seed)
    universe = [(s, p, kind, o) for s in "xy" for p in ("p", "q") for kind in (N, V) for o in "xz"]
    parents, ops, changes, states = {}, {}, {}, {}
    for i in range(n_layers):
        layer = f"L{i:02}"
        parents[layer] = rng.choice(list(parents)[-3:]) if i > 1 else None
        ops[layer] = [(rng.choice(["add", "add", "remove"]), *rng.choice(universe)) for _ in range(rng.randrange(n_ops))]
        before = states.get(parents[layer], frozenset())
        after = set(before)
        for op, *t in ops[layer]:
            (after.add if op == "add" else after.discard)(tuple(t))
        changes[layer] = changed(before, after)
        states[layer] = frozenset(after)
    return parents, ops, changes, states


def changed(before, after):
    return sorted([(1, *t) for t in after - before] + [(0, *t) for t in before - after])


@pytest.mark.parametrize("seed", [1, 2])
def test_random_history_equals_its_replay(spark, make_store, seed):
    parents, ops, expected, states = random_history(seed)
    job = StoreJob(spark, make_store(parents, ops))
    got = triples(job.changes(), "layer_id", "is_add", *TRIPLE)
    assert got == sorted((layer, *c) for layer, rows in expected.items() for c in rows)
    top, low, other = job.target, job.target_ancestor, job.other
    assert snap(job, top) == sorted(states[top])
    stack = [layer for layer, _ in job.lineage.stack(top)]
    assert stack[0] in ("L00", "L01") and all(parents[b] == a for a, b in zip(stack, stack[1:]))
    net = algebra.net_changes(algebra.stack_changes(job.ops(), job.stack(top)), stack.index(low) + 1)
    assert triples(net, "is_add", *TRIPLE) == changed(states[low], states[top])
    difference = algebra.diff(job.snapshot(other), job.snapshot(top))
    assert triples(difference, "is_add", *TRIPLE) == changed(states[other], states[top])
    assert triples(algebra.apply_changes(job.snapshot(other), difference)) == sorted(states[top])
    own = job.changes().where(F.col("layer_id") == top)
    replayed = {t for t in states[other] if (0, *t) not in expected[top]} | {tuple(t) for is_add, *t in expected[top] if is_add}
    assert triples(algebra.delta_on(own, job.snapshot(other)), "is_add", *TRIPLE) == changed(states[other], replayed)
    same = algebra.same_content(top, other, job.snapshot(top), job.snapshot(other)).first()
    assert (same.same_layer, same.same_content) == (top == other, states[top] == states[other])


def test_normalisation_drops_operations_without_effect(spark, make_store):
    root = make_store(
        {"b": None, "c": "b"},
        {
            "b": [("add", "s", "p", V, "1"), ("add", "s", "p", V, "1"), ("remove", "s", "p", V, "absent")],
            "c": [
                ("add", "s", "p", V, "1"),  # superseded by the last add below
                ("remove", "s", "q", V, "2"),  # removes a triple that is not visible
                ("add", "s", "r", V, "3"),
                ("remove", "s", "r", V, "3"),  # last operation on the triple wins
                ("remove", "s", "p", V, "1"),
                ("add", "s", "p", V, "1"),  # winner, but already visible: no change
            ],
        },
    )
    job = StoreJob(spark, root)
    changes = triples(job.changes(), "layer_id", "is_add", *TRIPLE)
    assert changes == [("b", 1, "s", "p", V, "1")]
    reasons = {r.op_id: r.reason for r in history.noop_reasons(job.ops(), job.lineage, job.layout).collect()}
    assert reasons == {
        1: "superseded",  # a later add of the same triple in the batch wins
        3: "not_visible",
        4: "superseded",
        5: "not_visible",
        6: "superseded",
        7: "not_visible",
        8: "superseded",
        9: "already_visible",
    }
    # one layer committed alone gives the same changes as the whole history
    one = history.commit_one(job.ops(), job.stack("c"))
    assert triples(one, "layer_id", "is_add", *TRIPLE) == []


def test_dirty_rows_and_broken_lineage_are_quarantined(spark, make_store):
    from store_fixtures import T0

    rows = [
        (1, "b", 1, "add", "s", "p", V, "ok", T0, T0),
        (1, "b", 1, "add", "s", "p", V, "ok", T0, T0),  # repeated delivery
        (2, "b", 2, "ADD", "s", "p", V, "bad op", T0, T0),
        (3, "b", 3, "add", "s", "p", "literal", "bad kind", T0, T0),
        (4, "b", 4, "add", None, "p", V, "null subject", T0, T0),
        (5, "ghost", 1, "add", "s", "p", V, "unknown layer", T0, T0),
        (6, "orphan", 1, "add", "s", "p", V, "broken", T0, T0),
        (7, "loop1", 1, "add", "s", "p", V, "cycle", T0, T0),
    ]
    root = make_store({"b": None, "orphan": "missing", "loop1": "loop2", "loop2": "loop1"}, {}, raw_ops=rows)
    job = StoreJob(spark, root)
    reasons = {r.op_id: r.reason for r in history.quarantine_ops(job.ops(), job.commits(), job.lineage).collect()}
    assert reasons == {
        2: "bad_op", 3: "bad_kind", 4: "null_term", 5: "unknown_layer", 6: "broken_lineage", 7: "broken_lineage"
    }
    invalid = {r.layer_id: r.reason for r in job.lineage.invalid.collect()}
    assert invalid == {"orphan": "missing_parent", "loop1": "cycle", "loop2": "cycle"}
    assert triples(job.changes(), "layer_id", "object") == [("b", "ok")]


def test_all_layers_are_committed_with_one_shuffle_of_their_operations(spark, make_store):
    parents, ops, _, _ = random_history(3)
    changes = StoreJob(spark, make_store(parents, ops)).changes()
    plan = changes._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
