"""Toxicity scores on made-up texts whose offensive words are invented."""

import numpy as np

from layergraph.llm.toxicity import label_model, score, train

SYLLABLES = "ka lo mi ren su ta vel dor ish un ber go".split()


def made_up(rng, toxic):
    """Invented prose; in toxic texts every tenth word begins with one of two invented stems."""
    words = ["".join(rng.choice(SYLLABLES, rng.integers(1, 4))) for _ in range(rng.integers(20, 300))]
    if toxic:
        for at in range(0, len(words), 10):
            words[at] = str(rng.choice(["zworg", "quibb"])) + str(rng.choice(SYLLABLES))
    return " ".join(words)


def test_held_out_texts_and_wrong_ratings(spark):
    rng = np.random.default_rng(3)
    truth = rng.random(900) < 0.2
    texts = [made_up(rng, t) for t in truth]
    rated = [int(t) if rng.random() > 0.05 else int(not t) for t in truth[:600]]  # one rating in twenty is wrong
    fitted = train(spark.createDataFrame(list(zip(texts[:600], rated)), "text string, toxic int"))
    assert {"zworg", "quibb"} <= {t[:5] for t in fitted.terms}

    odd = [(900, None), (901, ""), (902, "ka lo " * 400_000), (None, "ka"), (0, texts[0])]
    rows = [(i, t, "x", 0.5) for i, t in list(enumerate(texts)) + odd]
    got = score(spark.createDataFrame(rows, "doc_id long, text string, terms string, score double"), fitted).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)
    held_out = [(r.predicted, truth[r.doc_id]) for r in got if r.doc_id is not None and 600 <= r.doc_id < 900]
    assert np.mean([p == t for p, t in held_out]) > 0.98
    assert all(r.predicted == 0 for r in got if r.doc_id is None or r.doc_id >= 900)


def test_known_insults_need_no_ratings(spark):
    nothing = spark.createDataFrame([], "text string, toxic int")
    documents = spark.createDataFrame([(1, "a fine day"), (2, "you pathetic loser, you idiot")], "doc_id long, text string")
    assert {r.doc_id: r.predicted for r in score(documents, train(nothing)).collect()} == {1: 0, 2: 1}
    assert score(documents.where("doc_id > 2"), train(nothing)).count() == 0


def test_repeated_voters_share_their_weight():
    """Estimated accuracies come near the true ones; a voter present three times counts about once."""
    rng = np.random.default_rng(1)
    truth = rng.random(5000) < 0.3
    vote = lambda hit, false: np.where(truth, rng.random(5000) < hit, rng.random(5000) < false).astype(float)
    copied = vote(0.5, 0.10)
    votes = np.column_stack([copied, copied, copied, vote(0.6, 0.05), vote(0.4, 0.02)])
    rated = np.where(rng.random(5000) < 0.9, truth, ~truth)
    model = label_model(votes, rated)
    assert np.allclose(model.independence[:3], 1 / 3, atol=0.05) and (model.independence[3:] > 1.8 * model.independence[0]).all()
    share = [(truth & (v == 1)).sum() / v.sum() for v in votes.T]
    assert np.allclose(model.accuracy, share, atol=0.08)
