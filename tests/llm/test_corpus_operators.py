"""Corpus operators on small made-up tables, compared with plain Python versions."""

import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from layergraph.llm import (
    line_dedup,
    nearest_vectors,
    packing,
    quality_classifier,
    quality_rules,
    simhash,
    source_mixing,
    token_counts,
)
from layergraph.operators.components import components
from layergraph.llm.license_scan import full_texts, scan_licenses
from layergraph.session import scratch_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
VOCABULARY = "the and of to river stone light garden winter letter bridge market silver morning paper".split()
#: The operators must carry columns whose names look like their own.
SCHEMA = "doc_id long, text string, source string, size string, h string, node string"


def prose(seed, n):
    return " ".join(np.random.default_rng(seed).choice(VOCABULARY, n))


TEXTS = [
    prose(1, 80), prose(1, 80), prose(1, 80) + " end", None, "", "   \n", "one two", "é  ß\x1cÅ. <s> ###",
    prose(2, 60) + "\n" + prose(3, 40) + "\n" + prose(2, 60), prose(3, 40) + "\nlast line", prose(4, 3000), "a " * 200,
]
ROWS = [(i, t, ("b", "a", None)[i % 3], None, "x", "y") for i, t in enumerate(TEXTS)]
ROWS += [ROWS[4], ROWS[8], (None, TEXTS[0], None, None, None, None)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_rules(documents, nothing):
    got = {r.doc_id: r["_m"] for r in quality_rules.measure(documents).collect()}
    for doc_id, text, *_ in ROWS[:-1]:
        words = WORD.findall(text or "")
        grams = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if grams[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        m = got[doc_id]
        assert (m.n_words, m.n_repeat_words, m.n_dup_lines) == (len(words), len(repeated), len(lines) - len(set(lines)))
        assert m.word_chars == sum(map(len, words)) and m.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
    kept = quality_rules.keep_good(documents)
    assert kept.columns == documents.columns and {r.doc_id for r in kept.collect()} >= {1, 2}
    assert quality_rules.keep_good(nothing).count() == 0


def test_source_mixing(spark, documents, nothing):
    many = spark.range(900).selectExpr("id doc_id", "repeat('w ', int(id % 50)) text", "case id % 3 when 0 then 'a' when 1 then 'b' end source")
    rows = source_mixing.with_copies(many).collect()
    total = sum(r._mix.size for r in rows)
    for k, source in enumerate(("a", "b", None)):
        mine = [r for r in rows if r.source == source]
        assert abs(mine[0]._mix.target - total * (k + 1) / 6) < 1e-6 * total
        assert abs(sum(r._mix.size * r._mix.copies for r in mine) - mine[0]._mix.target) < 50
        assert max(r._mix.copies for r in mine) <= 3
    assert source_mixing.mix(documents).columns == documents.columns
    assert source_mixing.mix(nothing).count() == 0


def fingerprint(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    h = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def test_simhash(spark, documents, nothing):
    got = simhash.group_near(documents).collect()
    assert len(got) == len(ROWS)
    assert all(r.fp % 2**64 == fingerprint(TEXTS[r.doc_id]) for r in got if r.doc_id is not None)
    assert {r.component_id for r in got if r.doc_id in (3, 4, 5)} == {3}
    assert simhash.keep_first(nothing).count() == 0


def test_near_fingerprints_in_crowded_cells(spark):
    rng = np.random.default_rng(5)
    base = int(rng.integers(1 << 62))
    fps = {base ^ sum(1 << int(b) for b in rng.choice(62, k, False)) for k in rng.integers(0, 5, 300)} | {int(x) for x in rng.integers(1 << 62, size=50)}
    got = components(simhash.near_links(spark.createDataFrame([(x,) for x in fps], "fp long")))
    root = {r.node: r.root for r in got.collect()}
    parent = {x: x for x in fps}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in fps:
        for b in fps:
            if (a ^ b).bit_count() <= 2 and find(a) != find(b):
                parent[max(find(a), find(b))] = min(find(a), find(b))
    assert {x: root.get(x, x) for x in fps} == {x: find(x) for x in fps}


def test_line_dedup(spark, documents, nothing):
    first = prose(7, 60)
    near = [first.replace(w, w + "s", 1) for w in VOCABULARY] * 2
    texts = [first + "\nown words here", "start\n" + first, *(f"{x}\nline {i} alone" for i, x in enumerate(near)), None, ""]
    got = line_dedup.drop_copied_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    text = {r.doc_id: r.text for r in got}
    assert text[0] == texts[0] and text[1] == "start"
    assert all(text[i + 2] == f"line {i} alone" for i in range(len(near)))
    assert text[len(texts) - 2] is None and text[len(texts) - 1] == ""
    assert line_dedup.keep_new_lines(documents).columns == documents.columns
    assert line_dedup.drop_copied_lines(nothing).count() == 0


def test_token_counts(spark, documents, nothing):
    from sentencepiece import SentencePieceProcessor

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoder, cache = SentencePieceProcessor(model_file=model), scratch_path(spark, "test-cache")
    for _ in range(2):
        got = token_counts.count_tokens(documents, model, cache).collect()
        assert len(got) == len(ROWS)
        assert all(r.n_tokens == len(encoder.encode(TEXTS[r.doc_id or 0] or "")) for r in got)
        assert spark.read.parquet(cache).count() == len({t or "" for t in TEXTS})
    assert token_counts.count_tokens(nothing, model, cache).count() == 0


def test_packing(documents, nothing):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder, capacity = Tokenizer.from_file(path), 128
    got = packing.pack(documents, path, capacity).toPandas()
    want = Counter()
    for doc_id, text, *_ in ROWS:
        ids = np.array([*encoder.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        for at in range(0, len(ids), capacity):
            part = ids[at : at + capacity]
            want[doc_id if doc_id is not None else -1, at // capacity, at, len(part), zlib.crc32(part.tobytes())] += 1
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    assert Counter(map(tuple, got.fillna({"doc_id": -1})[columns].astype(int).to_numpy().tolist())) == want
    placed = got.sort_values(["sequence_id", "offset"])
    before = placed.groupby("sequence_id").length.cumsum() - placed.length
    assert (before == placed.offset).all() and (before + placed.length).max() <= capacity
    assert packing.pack(nothing, path).count() == 0


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = [*rng.normal(size=(400, 16)).tolist(), None, [0.0] * 16, [float("nan")] * 16, [None] * 16]
    vectors += [vectors[0]] * 20
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    got = nearest_vectors.nearest(table, nearest_vectors.F.col("vec_id") % 50 == 0).collect()
    assert [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == 0] == [404, 405, 406, 407, 408]
    units = {i: np.array(v) / np.linalg.norm(v) for i, v in enumerate(vectors) if i < 400 or i > 403}
    hits = 0
    for q in range(50, 400, 50):
        near = sorted((-float(units[i] @ units[q]), i) for i in units if i != q)[:5]
        hits += len({i for _, i in near} & {r.vec_id for r in got if r.query_id == q})
    assert hits >= 0.9 * 35
    assert nearest_vectors.nearest(table.limit(0), nearest_vectors.F.lit(True)).count() == 0


def test_quality_classifier(spark, documents):
    rng = np.random.default_rng(4)
    marks = ("### %%%", "nasty", "")
    rows = [(i, prose(i, int(rng.integers(20, 60))) + " " + marks[i % 3], i % 3) for i in range(1500)]
    table = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = quality_classifier.train(table.where("doc_id < 1000"), 3)
    assert (np.diff(model.thresholds) > 0).all()
    judged = quality_classifier.grade(table.where("doc_id >= 1000"), model).collect()
    assert np.mean([round(r.expected_grade) == r.doc_id % 3 for r in judged]) > 0.95
    assert quality_classifier.grade(documents, model).count() == len(ROWS)
    assert quality_classifier.grade(documents, quality_classifier.train(table.limit(0), 3)).count() == len(ROWS)


def test_license_scan(spark):
    files = [
        ("a/LICENSE", "Released under the MIT License."), ("a/b/code.txt", "some code"), ("a/b/c/COPYING", "Licensed under the Apache License, Version 2.0."),
        ("a/b/c/d/x.txt", None), ("own.txt", "text\nLicensed under CC BY-NC 4.0. more text"), ("other.txt", "the license of the driver was taken"), (None, "x"),
    ]
    table = spark.createDataFrame([(p, t, "old") for p, t in files], "path string, text string, license string")
    got = {r.path: (r.license, r.inherited_from) for r in scan_licenses(table).collect()}
    assert got == {
        "a/LICENSE": ("MIT", None), "a/b/code.txt": ("MIT", "a/LICENSE"), "a/b/c/COPYING": ("Apache-2.0", None),
        "a/b/c/d/x.txt": ("Apache-2.0", "a/b/c/COPYING"), "own.txt": ("CC-BY-NC-4.0", None), "other.txt": (None, None), None: (None, None),
    }
    assert scan_licenses(table.limit(0)).count() == 0


def test_license_scan_of_a_very_long_term(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/long.txt", "-".join("a" * 500_000))]
    got = scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()
    assert {r.path: r.license for r in got} == {"a/LICENSE": "MIT", "a/long.txt": "MIT"}


def test_token_counts_of_texts_with_the_space_mark(spark):
    from sentencepiece import SentencePieceProcessor

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoder, texts = SentencePieceProcessor(model_file=model), ["▁ ▁", "a ▁b  ▁", " ▁▁ x y", "plain text"]
    counts = token_counts.ChunkCounts(model)
    assert [counts.count(t) for t in texts] == [len(encoder.encode(t)) for t in texts]


def test_texts_that_share_an_id_both_stay(spark):
    rows = [(1, prose(5, 90)), (1, prose(6, 90)), (1, prose(6, 90)), (2, prose(5, 90))]
    kept = simhash.keep_first(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == sorted(set(rows[:3]))


def test_whole_license_texts_and_headers(spark):
    gnu = """/* {0} - made up for this test
 * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version {1} of the License, or
 * (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
 * GNU General Public License for more details.
 */
int main() {{ return 0; }}
"""
    files = [(f"src{v}/main.c", gnu.format("main.c", v), f"GPL-{v}.0") for v in (2, 3)]
    files += [(f"{name}/COPYING", "Copyright 2020 Some One\n\n" + texts[0], name) for name, texts in full_texts().items()]
    files += [(f"{name}/code.txt", "some code", name) for name in full_texts()]
    files += [(f"prose/{i}", prose(i, 200), None) for i in range(100)]
    got = {r.path: r.license for r in scan_licenses(spark.createDataFrame([f[:2] for f in files], "path string, text string")).collect()}
    assert got == {path: name for path, _, name in files}


def test_families_of_lines_joined_by_one_pair(spark):
    rng, lines, n_groups = np.random.default_rng(11), [], 16

    def edited(line, *places):
        return "".join("#" if i in places else c for i, c in enumerate(line))

    for _ in range(n_groups):
        left = "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 309))
        x = edited(left, 20, 40)
        y = edited(x, 60, 80)
        right = edited(y, 100, 120)
        lines += [x, y, *(edited(base, 140 + i) for base in (left, right) for i in range(150))]
    table = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    kept = line_dedup.drop_copied_lines(table).where("_removed = 0").collect()
    assert sorted(r.doc_id for r in kept) == list(range(0, len(lines), 302))


def test_lines_at_the_very_limit_are_alike():
    rng, mark = np.random.default_rng(12), np.zeros(1 << 18, bool)
    for n in range(1, 60):
        # The longer line has 5 n shingles and the shorter one 4 n of them.
        line = bytes(rng.integers(97, 123, 5 * n + line_dedup.SHINGLE - 1, np.uint8))
        common = np.unique(line_dedup.shingles(line[: 4 * n + line_dedup.SHINGLE - 1]))
        assert line_dedup.alike(line, [common, common[1:]], mark).tolist() == [True, False]


def test_vectors_in_repeated_rows(spark):
    vectors = [[1.0, 0.0], *([1.0, 0.0] for _ in range(3)), *([1.0, 0.1 * i] for i in range(1, 6))]
    table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors) for _ in range(8)], "vec_id long, embedding array<double>")
    got = nearest_vectors.nearest(table, nearest_vectors.F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r["rank"], r.vec_id) for r in got] == [(i, i) for i in range(1, 6)]


def test_source_mixing_goes_on_behind_a_skipped_document(spark):
    # The mix takes source a one and a half times; its long document does not fit into the half.
    rows = [(i, "w " * (20_000 if i == 0 else 40), "a") for i in range(500)] + [(i, "w " * 40, "b") for i in range(500, 3996)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mine = source_mixing.with_copies(table).where("source = 'a'").select("_mix.*").collect()
    assert 0 <= mine[0].target - sum(r.size * r.copies for r in mine) < 40
