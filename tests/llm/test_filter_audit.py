"""The filter audit against a plain replay of every order over made-up texts."""

import re
from itertools import permutations

from layergraph.llm.filter_audit import audit

LONG = " ".join(f"w{i}" for i in range(120))
TEXTS = [
    (1, LONG, "en"), (2, LONG, "en"), (3, LONG, "de"), (4, "short", "en"), (5, "SHORT $", None), (6, None, ""),
    (7, "", "en"), (8, "same " * 150, "en"), (9, LONG + " 50% | X", "en"), (10, ("AB cd " * 90).strip(), "de"),
    (11, "x" * 300_000 + " " + LONG, "en"), (12, "é\x1cß " + LONG, "de"), (12, "é\x1cß " + LONG, "de"), (None, LONG, "en"),
]
LABELS = [(1, 1, 0), (2, 1, 1), (3, None, 1), (4, 0, None), (5, 1, 1), (8, 1, 0), (8, 0, 1), (99, 1, 1), (None, 1, 1)]


def failures(doc_id, text):
    """Letters of the filters a document fails, word for word as they are defined."""
    text = text or ""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    smaller = [d for d, t, _ in TEXTS if (t or "") == text and d is not None and (doc_id is None or d < doc_id)]
    tests = {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text),
        "D": any(c in "#$%&*|" for c in text),
        "E": bool(smaller),
    }
    return {name for name, failed in tests.items() if failed}


def replay():
    rows, good = {}, {d for d, q, _ in LABELS if q == 1 and d is not None}
    toxic = {d for d, _, t in LABELS if t == 1 and d is not None}
    docs = [(d, lang or "", failures(d, text)) for d, text, lang in TEXTS]
    orders = ["".join(o) for o in permutations("ABCDE")]
    for part in {lang for _, lang, _ in docs}:
        mine, gone_by = [(d, f) for d, lang, f in docs if lang == part], dict.fromkeys("ABCDE", 0)
        for order in orders:
            left = list(mine)
            for step, name in enumerate(order, 1):
                gone = [(d, f) for d, f in left if name in f]
                left = [(d, f) for d, f in left if name not in f]
                gone_by[name] += len(gone)
                failing = [f for _, f in mine if name in f]
                rows[part, order, step] = [
                    len(left), len(gone), len(failing) - len(gone), sum(f == {name} for f in failing),
                    sum(d in good for d, _ in gone), sum(d in toxic for d, _ in gone),
                ]
        for (p, order, step), values in rows.items():
            if p == part:
                values.append(gone_by[order[step - 1]])
    return rows


def test_every_order_and_step(spark):
    documents = spark.createDataFrame([(*row, "kept", 7) for row in TEXTS], "doc_id long, text string, lang string, part string, mask int")
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): list(r[3:]) for r in audit(documents.repartition(5), labels).collect()}
    assert got == replay()
    assert len(got) == 3 * 600


def test_no_documents(spark):
    documents = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit(documents, labels).count() == 0
