"""Tables whose columns or vectors are not as usual."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from layergraph.llm import nearest_vectors, quality_rules, source_mixing

#: Names that operators also use for columns of their own.
NAMES = ["_m", "_mix", "_words", "_hash", "_id", "_source", "_plan", "_copy", "row", "a.b"]


@pytest.fixture
def named(spark):
    text = " ".join(str(i) for i in range(80))
    table = spark.createDataFrame([(1, text, "s"), (2, None, None), (3, "", "s")], "doc_id long, text string, source string")
    return table.select("*", *(F.lit(i).alias(n) for i, n in enumerate(NAMES)))


def test_rules_keep_columns_of_any_name(named):
    always = (quality_rules.Rule("n_words", "n_words", 0, 1),)
    kept = quality_rules.keep_good(named, always)
    assert kept.columns == named.columns
    assert [r[0] for r in kept.collect()] == [1]


def test_mix_keeps_columns_of_any_name(named):
    mixed = source_mixing.mix(named)
    assert mixed.columns == named.columns
    assert {tuple(r)[3:] for r in mixed.collect()} == {tuple(range(len(NAMES)))}


def test_vectors_of_different_length(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0, 0.0]), (2, [0.0, 1.0, 0.0]), (3, [1.0, 1.0, 0.0, 0.0]), (4, None), (5, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_vectors.nearest(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.vec_id, round(r.score, 6)) for r in found] == [(1, 1.0), (3, 0.707107), (2, 0.0)]
