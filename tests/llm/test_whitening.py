"""Whitening against the same computation in exact whole numbers and numpy."""

import math

import numpy as np

from layergraph.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, row string, x int"


def frame(spark, rows):
    return spark.createDataFrame([(i, v, "other", 1) for i, v in rows], SCHEMA).repartition(4)


def test_components_of_odd_vectors(spark):
    rng = np.random.default_rng(5)
    good = [(i * 10**12 - 5, (rng.normal(size=12) * np.arange(1, 13) / 40).astype(np.float32).tolist()) for i in range(300)]
    good += [good[0], good[0], (7, good[1][1])]
    bad = [(1, None), (2, []), (3, [None] * 12), (4, [math.nan] + [0.0] * 11), (5, [math.inf] * 12), (6, [1.0, 2.0])]
    got = whiten(frame(spark, good + bad)).collect()

    x = np.array([[math.floor(1024 * c) + 100_000 for c in v] for _, v in good], dtype=object)
    n, sums = len(x), x.sum(axis=0)
    centred = ((n * x - sums) / n).astype(float)
    covariance = centred.T @ centred / n
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1], vectors[:, ::-1]
    assert len(got) == 8 * n and {r.n for r in got} == {n}
    distances = {i: int(((n * row - sums) ** 2).sum()) for (i, _), row in zip(good, x)}
    assert all(r.deviation == distances[r.vec_id] for r in got)
    for k in range(1, 9):
        mine = sorted((r.vec_id, r.whitened) for r in got if r.component == k)
        want = sorted(zip([i for i, _ in good], centred @ vectors[:, k - 1] / math.sqrt(values[k - 1])))
        ours, theirs = np.array([w for _, w in mine]), np.array([w for _, w in want])
        assert min(np.abs(ours - theirs).max(), np.abs(ours + theirs).max()) < 1e-8
        explained = {r.explained for r in got if r.component == k}
        assert np.allclose(list(explained), values[k - 1] / np.trace(covariance), rtol=1e-9)
    assert max(r.identity_error for r in got) < 1e-9


def test_without_variance(spark):
    assert whiten(frame(spark, [])).count() == 0
    assert whiten(frame(spark, [(1, None), (2, [])])).count() == 0
    assert whiten(frame(spark, [(1, [0.5, 1.0]), (2, [0.5, 1.0])])).count() == 0
    line = whiten(frame(spark, [(1, [0.0, 0.0]), (2, [1.0, 1.0]), (3, [2.0, 2.0])])).collect()
    assert [r.component for r in line] == [1, 1, 1]
