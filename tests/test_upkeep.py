"""Node names and rolling checkpoints on small stores."""

import tempfile

from store_fixtures import T0, triples

from layergraph import TRIPLE
from layergraph.operators import heads
from layergraph.plans import upkeep
from layergraph.plans.context import StoreJob

N, V = "node", "value"
SAME = upkeep.SAME_AS


def events(*moves):
    return [(i, "st", graph, seq, event, layer, None, T0) for i, (graph, seq, event, layer) in enumerate(moves, 1)]


def test_linked_nodes_take_the_first_name_of_their_group(spark, make_store):
    links = [("add", a, SAME, N, b) for a, b in (("d", "c"), ("b", "c"), ("b", "e"), ("z", "z"))]
    facts = [
        ("add", "e", "p", N, "d"), ("add", "c", "p", N, "b"), ("add", "d", "p", V, "d"),
        ("add", "z", "p", N, "É"), ("add", "c", SAME, V, "z"),
    ]
    root = make_store({"L": None}, {"L": links + facts}, events(("g", 1, "create", None), ("g", 2, "set", "L")))
    assert triples(upkeep.unify_nodes(spark, root), *TRIPLE, "merged") == sorted(
        [("b", "p", N, "b", 2), ("b", "p", V, "d", 1), ("z", "p", N, "É", 1), ("b", SAME, V, "z", 1)]
    )


def test_checkpoints_follow_heads_and_rest_without_moves(spark, make_store):
    fact = lambda op, o: (op, "s", "p", N, o)
    root = make_store(
        {"a": None, "b": "a", "c": "a"},
        {"a": [fact("add", "1"), fact("add", "2")], "b": [fact("remove", "1")], "c": [fact("remove", "2"), fact("add", "3")]},
        events(
            ("g", 1, "create", None), ("g", 2, "set", "b"), ("g", 3, "force_set", "c"),
            ("gone", 1, "create", None), ("gone", 2, "set", "a"), ("gone", 3, "delete", None),
        ),
    )
    job, store = StoreJob(spark, root), tempfile.mkdtemp(prefix="rolled-", dir="/tmp")
    audit = heads.replay_heads(job.tables.head_events(), job.lineage)
    seen = []
    for last_seq in (2, 3, None):
        upkeep.roll_checkpoints(heads.heads_after(audit, last_seq), job.changes(), job.lineage, store)
        number, _, rows = upkeep._latest_run(spark, store)
        seen.append((number, triples(rows, "graph", "object")))
    after = [("g", "1"), ("g", "3")]
    assert seen == [(1, [("g", "2"), ("gone", "1"), ("gone", "2")]), (2, after), (2, after)]
