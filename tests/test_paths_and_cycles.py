"""Paths and rings on random graphs, compared with plain searches."""

import random
from itertools import combinations

import pytest

from layergraph.operators.cycles import node_cycles
from layergraph.operators.paths import connected, many, step

A, B, C = step("a"), step("b"), step("c")


def walk(edges, tree, starts):
    """Ends of a form written as nested tuples, from each start, by plain recursion over the form."""
    kind = tree[0]
    if kind == "step":
        return {(s, o) for s in starts for x, p, o in edges if p == tree[1] and x == s}
    if kind == "back":
        return {(s, x) for s in starts for x, p, o in edges if p == tree[1] and o == s}
    if kind == "or":
        return walk(edges, tree[1], starts) | walk(edges, tree[2], starts)
    if kind == "then":
        first = walk(edges, tree[1], starts)
        rest = walk(edges, tree[2], {m for _, m in first})
        return {(s, e) for s, m in first for x, e in rest if x == m}
    found = {(s, s) for s in starts}
    hops = walk(edges, tree[1], {n for e in edges for n in (e[0], e[2])})
    while more := {(s, e) for s, m in found for x, e in hops if x == m} - found:
        found |= more
    return found


a, b, c = ("step", "a"), ("step", "b"), ("step", "c")
FORMS = {
    "star of either, then one": (many(A | ~B) / C, ("then", ("many", ("or", a, ("back", "b"))), c)),
    "optional ends": (many(A) / B / many(C), ("then", ("then", ("many", a), b), ("many", c))),
    "may be empty": (many(A / B), ("many", ("then", a, b))),
    "turned round": (~(A / many(B)), ("then", ("many", ("back", "b")), ("back", "a"))),
}


@pytest.mark.parametrize("form", sorted(FORMS))
def test_paths_on_random_graphs(spark, form):
    rng, rows, want = random.Random(form), [], set()
    path, tree = FORMS[form]
    for graph in ("g", "g "):
        edges = {(f"n{rng.randrange(9)}", rng.choice("abc"), f"n{rng.randrange(9)}") for _ in range(16)}
        rows += [(graph, s, p, "node", o) for s, p, o in edges] + [(graph, "n0", "a", "value", "n1")]
        nodes = {n for s, _, o in edges for n in (s, o)} | {"n0"}
        want |= {(graph, s, e) for s, e in walk(edges, tree, nodes)}
    table = spark.createDataFrame(rows, "graph string, subject string, predicate string, object_kind string, object string")
    assert {tuple(r) for r in connected(table, path, ["graph"]).collect()} == want


def test_rings_of_a_graph_with_a_hub(spark):
    rng = random.Random(4)
    links = {tuple(rng.sample(range(14), 2)) for _ in range(30)} | {(99, n) for n in range(14)} | {(99, n) for n in range(200, 260)}
    near = {}
    for x, y in links:
        near.setdefault(x, set()).add(y)
        near.setdefault(y, set()).add(x)
    want = {}
    for n, around in near.items():
        triangles = sum(y in near[x] for x, y in combinations(around, 2))
        squares = sum(len((near[x] & near[y]) - {n}) for x, y in combinations(around, 2))
        want[str(n)] = (len(around), triangles, squares)
    want["alone"] = (0, 0, 0)
    rows = [(str(x), str(y)) for x, y in links] + [("alone", "alone")] + [(str(y), str(x)) for x, y in list(links)[:9]]
    nodes = spark.createDataFrame([(n,) for n in want], "node string")
    got = node_cycles(spark.createDataFrame(rows, "a string, b string"), nodes).collect()
    assert {r.node: (r.neighbours, r.triangles, r.squares) for r in got} == want and len(got) == len(want)
