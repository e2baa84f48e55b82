"""Fuzzy lines in crowded bands against a comparison of all pairs."""

from __future__ import annotations

import time
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from layergraph.llm import line_dedup

#: Letters of several scripts for made-up lines.
LETTERS = list("abcdefgh ") + list("жзийклмн ") + list("가나다라마바사 ")


def family(rng: np.random.Generator, script: int, size: int) -> list[str]:
    """A made-up line and copies with a few letters changed, some of them similar enough and some not."""
    letters = LETTERS[9 * script : 9 * script + 8]
    base = rng.choice(letters, 150)
    copies = []
    for _ in range(size):
        copy = base.copy()
        at = rng.integers(0, len(base) - 14)
        width = int(rng.integers(0, 14))
        copy[at : at + width] = rng.choice(letters, width)
        copies.append("x" + "".join(copy) + "x")
    return copies


def expected_groups(lines: list[str]) -> set[frozenset[str]]:
    """Groups of lines connected by pairs that share a band and have the least similarity."""
    contents = [line_dedup.normal(x) for x in lines]
    sets = [set(line_dedup.shingles(x).tolist()) for x in contents]
    bands = [set(x) for x in line_dedup.signatures(contents).tolist()]
    group = {i: {i} for i in range(len(lines))}
    for i, j in combinations(range(len(lines)), 2):
        if group[i] is not group[j] and bands[i] & bands[j] and 5 * len(sets[i] & sets[j]) >= 4 * len(sets[i] | sets[j]):
            group[i] |= group[j]
            for k in group[j]:
                group[k] = group[i]
    return {frozenset(lines[i] for i in g) for g in group.values()}


@pytest.mark.parametrize("cell_lines", [512, 12])
def test_groups_equal_comparison_of_all_pairs(spark, monkeypatch, cell_lines):
    monkeypatch.setattr(line_dedup, "CELL_LINES", cell_lines)
    rng = np.random.default_rng(3)
    lines = sorted({x for script in range(3) for x in family(rng, script, 60)} | {"short", "Short", "짧은 줄"})
    table = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "doc_id long, text string")
    kept = {r.text for r in line_dedup.drop_copied_lines(table).where("_removed = 0").collect()}
    groups = expected_groups(lines)
    assert 3 < len(groups) < len(lines) / 2
    assert kept == {min(g) for g in groups}


def test_common_shingles_counts_over_several_tables():
    rng = np.random.default_rng(5)
    sets = [np.unique(rng.integers(0, 9000, 6000)).astype(np.uint64) for _ in range(4)]
    common = line_dedup.common_shingles(sets)
    for i, j in combinations(range(4), 2):
        assert common[i, j] == len(np.intersect1d(sets[i], sets[j]))


def test_columns_named_like_own_ones_stay(spark):
    table = spark.createDataFrame([(1, "one line of text", 7), (2, "one line of text", 8)], "doc_id long, text string, removed int")
    named = table.withColumn("_id", F.lit(1)).withColumn("row", F.lit("r")).withColumn("text_hash", F.lit(2)).withColumn("a.b", F.lit(3))
    assert [tuple(r) for r in line_dedup.keep_new_lines(named).collect()] == [(1, "one line of text", 7, 1, "r", 2, 3)]


def test_a_long_text_is_split_once(spark):
    lines = [f"{i:x}" for i in range(60_000)]
    table = spark.createDataFrame([(1, "abc"), (2, "\n".join(lines))], "doc_id long, text string")
    removed = spark.createDataFrame([(2, [0, 2748])], "doc_id long, removed array<int>")
    marked = table.join(removed, "doc_id").select("text", "removed")
    started = time.monotonic()
    text = marked.select(line_dedup.without_lines(F.col("text"), F.col("removed")).alias("text")).first().text
    assert text.split("\n") == [*lines[1:2748], *lines[2749:]]
    assert time.monotonic() - started < 30


def test_only_bands_of_different_lines_are_kept(spark):
    copied, changed = "the same made-up line of a text, word for word", "another made-up line of a text with a last word"
    table = spark.createDataFrame([(copied,), (copied,), (changed,), (changed.upper(),), (f"{copied} {changed}"[::-1],)], "text string")
    bands = line_dedup.shared_bands(table.repartition(3)).collect()
    expected = set(line_dedup.signatures([changed.encode()])[0].tolist())
    assert {r.band for r in bands} == expected and len(bands) == 2 * len(expected)
