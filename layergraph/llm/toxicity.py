"""Toxicity scores by weak supervision.

Many voters, each a word list, a single word or the stem of words, say "toxic" or nothing about a
text.  A generative label model estimates from their votes, without trusting any of them, how
accurate each one is and which of them merely repeat each other, and gives every text the probability
of being toxic.  A linear classifier learned from these probabilities then scores all texts.

Single words and stems are found in rated texts; the ratings themselves join in as one more voter, so
wrong ratings are outvoted.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layergraph.llm.text import read_table
from layergraph.session import cut

#: Rated texts the model is fitted on at most (a fixed random sample), and words and stems it knows at most.
FIT_TEXTS, TERMS = 20_000, 200
#: Tasks that read the rated texts.
FIT_TASKS = 16
#: Word lists, one voter each: common insults in English, German, French and Spanish.
INSULTS = {
    "en": "idiot idiots moron morons stupid loser losers scum trash pathetic worthless disgusting dumb bastard jerk",
    "de": "idiot idioten trottel dumm dummkopf abschaum versager arschloch widerlich wertlos erbärmlich",
    "fr": "idiot idiots imbécile stupide crétin connard ordure minable dégueulasse nul débile",
    "es": "idiota idiotas imbécil estúpido basura escoria patético inútil asqueroso perdedor",
}
#: A stem has this many letters; a blank at its end makes it a whole word.
SHORTEST, LONGEST = 3, 10
#: A term counts in a text if it makes up at least one word in so many.
SPARSE = 1000
#: Rated texts with a term, and standard deviations by which they exceed its share of other texts.
LEAST_TEXTS, TELLING = 5, 5.0
WORD = re.compile(r"[^\W\d_]+")


def word_counts(text: str) -> Counter:
    """How often each lower-case word occurs."""
    return Counter(WORD.findall(text.lower()))


def stems(word: str) -> list[str]:
    """The terms that a word matches."""
    word += " "
    return [word[:k] for k in range(SHORTEST, min(LONGEST, len(word)) + 1)]


def text_terms(text: str) -> set[str]:
    """The terms that make up at least one word in ``SPARSE`` of a text."""
    words, found = word_counts(text), Counter()
    for word, n in words.items():
        for term in stems(word):
            found[term] += n
    size = words.total()
    return {term for term, n in found.items() if n * SPARSE >= size}


def texts_with(texts: DataFrame, terms: set[str] | None = None) -> DataFrame:
    """``(term, n)``: in how many texts each term (of the given ones) counts."""
    shared = texts.sparkSession.sparkContext.broadcast(terms)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.text:
                found = text_terms(text)
                seen.update(found if shared.value is None else found & shared.value)
        yield pd.DataFrame({"term": list(seen.keys()), "n": list(seen.values())})

    return texts.select("text").mapInPandas(run, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))


def find_terms(sample: DataFrame, n_toxic: int, n: int) -> list[str]:
    """Words and stems found in toxic texts far more often than in others, the most telling first.

    Of terms that continue each other only the most telling one is taken, or the longest of equals.
    """
    in_toxic = texts_with(sample.where("toxic")).where(F.col("n") >= LEAST_TEXTS).collect()
    hits = {r.term: r.n for r in in_toxic}
    others = {r.term: r.n for r in texts_with(sample.where("NOT toxic"), set(hits)).collect()}
    telling = {}
    for term, seen in hits.items():
        expected = (seen + others.get(term, 0)) * n_toxic / n
        excess = (seen - expected) / np.sqrt(expected * (1 - n_toxic / n) + 0.1)
        if excess >= TELLING and seen >= 2 * expected:
            telling[term] = excess
    rank = lambda t: (-telling[t], -len(t), t)
    chosen: set[str] = set()
    beginnings: set[str] = set()
    for term in sorted(telling, key=rank):
        starts = {term[:k] for k in range(SHORTEST, len(term))}
        if term not in beginnings and not starts & chosen:
            chosen.add(term)
            beginnings |= starts
    return sorted(chosen, key=rank)[:TERMS]


class Voters:
    """Counts, for any text, the words that each voter knows."""

    def __init__(self, terms: list[str]):
        self.size = len(terms) + len(INSULTS)
        self.terms = {term: [at] for at, term in enumerate(terms)}
        self.lengths = sorted({len(term) for term in terms})
        self.lists: dict[str, list[int]] = {}
        for at, listed in enumerate(INSULTS.values(), len(terms)):
            for word in listed.split():
                self.lists.setdefault(word, []).append(at)
        self.known: dict[str, list[int]] = {}

    def of_word(self, word: str) -> list[int]:
        voters = self.known.get(word)
        if voters is None:
            ended = word + " "
            voters = [v for k in self.lengths if k <= len(ended) for v in self.terms.get(ended[:k], ())]
            voters = voters + self.lists.get(word, [])
            if len(self.known) > 1_000_000:  # a memory of words seen, kept small
                self.known.clear()
            self.known[word] = voters
        return voters

    def counts(self, words: Counter) -> np.ndarray:
        found = np.zeros(self.size)
        for word, n in words.items():
            for voter in self.of_word(word):
                found[voter] += n
        return found

    def table(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """For every text the counts of all voters, and the number of its words."""
        words = [word_counts(t) for t in texts]
        counts = np.array([self.counts(w) for w in words]).reshape(len(words), self.size)
        return counts, np.array([w.total() for w in words], float)


def _logit(p):
    return np.log(p) - np.log1p(-p)


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _with_mean(evidence: np.ndarray, mean: float) -> np.ndarray:
    """Probabilities in the order of the evidence that have the given mean."""
    low, high = -60.0, 60.0
    for _ in range(40):
        shift = (low + high) / 2
        low, high = (low, shift) if _sigmoid(evidence + shift).sum() > mean * len(evidence) else (shift, high)
    return _sigmoid(evidence + shift)


class LabelModel(NamedTuple):
    """What the label model found: accuracy and independence (1: repeats no other) of each voter, and each text's probability."""

    accuracy: np.ndarray
    independence: np.ndarray
    toxic: np.ndarray


def label_model(votes: np.ndarray, rated: np.ndarray, rounds: int = 20) -> LabelModel:
    """Estimate accuracies, correlations and true labels together by expectation maximisation.

    ``votes[i, v]`` is 1 where voter v calls text i toxic; silence says nothing, since toxic texts of
    one language say nothing that voters of another know.  Ratings vote both ways, and their share of
    toxic texts is taken as the true one.  A voter is accurate as far as it speaks up on toxic texts
    more often than on others.  Votes that agree more often than the true labels explain come from
    correlated voters, which share their weight.
    """
    toxic = np.where(rated, 0.9, 0.05)
    prior = (rated.sum() + 1) / (len(rated) + 20)
    independence = np.ones(votes.shape[1])
    for _ in range(rounds):
        other = 1 - toxic
        in_toxic = (votes.T @ toxic + prior) / (toxic.sum() + 1)
        in_other = (votes.T @ other + prior) / (other.sum() + 1)
        hit = (toxic[rated].sum() + 1) / (toxic.sum() + 2)
        miss = (other[rated].sum() + 1) / (other.sum() + 20)
        rating = np.where(rated, np.log(hit / miss), np.log((1 - hit) / (1 - miss)))
        toxic = _with_mean(rating + votes @ (independence * np.log(in_toxic / in_other)), prior)
        other = 1 - toxic
        shared = (votes.T @ toxic) / (toxic.sum() + 1e-9), (votes.T @ other) / (other.sum() + 1e-9)
        rest = votes - np.outer(toxic, shared[0]) - np.outer(other, shared[1])
        spread = np.sqrt((rest * rest).sum(axis=0)) + 1e-9
        correlation = np.maximum(rest.T @ rest / np.outer(spread, spread), 0)
        np.fill_diagonal(correlation, 1)
        independence = 1 / correlation.sum(axis=1)
    accuracy = in_toxic * prior / (in_toxic * prior + in_other * (1 - prior))
    return LabelModel(accuracy, independence, toxic)


def features(counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """What the classifier sees: known words by voter on a log scale, the length of the text, and 1."""
    return np.column_stack([np.log1p(counts), np.log1p(sizes / 100), np.ones(len(sizes))])


def fit_linear(x: np.ndarray, labels: np.ndarray, penalty: float = 0.1, rounds: int = 25) -> np.ndarray:
    """Weights of a logistic regression on labels between 0 and 1, by Newton's method.

    What the labels do not decide stays at the first guess: few texts are toxic, those with several
    words of the insult lists are.
    """
    guess = np.zeros(x.shape[1])
    guess[-2 - len(INSULTS) : -2], guess[-1] = 3.0, -3.0
    weights, shrink = np.zeros(x.shape[1]), np.full(x.shape[1], penalty)
    shrink[-2:] = 1e-3

    def loss(w: np.ndarray) -> float:
        z = x @ w
        return float((np.logaddexp(0, z) - labels * z).sum() + (shrink * (w - guess) ** 2).sum() / 2)

    for _ in range(rounds):
        p = _sigmoid(x @ weights)
        curve = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(shrink)
        step = np.linalg.solve(curve, x.T @ (p - labels) + shrink * (weights - guess))
        best = loss(weights)
        while loss(weights - step) > best and np.abs(step).max() > 1e-9:
            step /= 2
        weights = weights - step
    return weights


class Scorer(NamedTuple):
    """A fitted classifier."""

    terms: list[str]
    weights: np.ndarray

    def scores(self, counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return _sigmoid(features(counts, sizes) @ self.weights)


def train(rated: DataFrame) -> Scorer:
    """Fit on a table (text, toxic); of more than ``FIT_TEXTS`` rows about so many are taken, by their hash.

    Only counts of terms reach the driver, no texts.  Without rated texts only the
    insult lists count.
    """
    rows = rated.where(F.col("toxic").isin(0, 1)).select(
        F.coalesce("text", F.lit("")).alias("text"), (F.col("toxic") == 1).alias("toxic")
    )
    share = min(1.0, FIT_TEXTS / max(1, rows.count()))
    chosen = F.pmod(F.xxhash64("text", "toxic"), F.lit(1 << 20)) < int(share * (1 << 20))
    sample = cut(rows.where(chosen).repartition(FIT_TASKS), "rated-texts")
    n, n_toxic = sample.agg(F.count("*"), F.count_if("toxic")).first()
    terms = find_terms(sample, n_toxic, n) if n_toxic else []
    voters = Voters(terms)
    found = sample.mapInPandas(_count(terms), "toxic boolean, size double, counts array<float>").toPandas()
    counts = np.array(list(found.counts), np.float32).reshape(len(found), voters.size)
    sizes, toxic = found["size"].to_numpy(float), found["toxic"].to_numpy(bool)
    votes = ((counts > 0) & (counts * SPARSE >= sizes[:, None])).astype(float)
    return Scorer(terms, fit_linear(features(counts, sizes), label_model(votes, toxic).toxic))


def _count(terms: list[str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        voters = Voters(terms)
        for batch in batches:
            counts, sizes = voters.table(batch.text)
            yield pd.DataFrame({"toxic": batch.toxic, "size": sizes, "counts": list(counts.astype(np.float32))})

    return run


def score(documents: DataFrame, scorer: Scorer) -> DataFrame:
    """``(doc_id, score, predicted)`` for every document: the probability of toxicity, and 1 from one half on.

    ``documents`` has doc_id and text; other columns are ignored.  Null texts count as empty and are
    scored like any other; repeated rows stay.
    """
    shared = documents.sparkSession.sparkContext.broadcast(scorer)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        voters = Voters(shared.value.terms)
        for batch in batches:
            yield pd.DataFrame(
                {"doc_id": batch.doc_id.astype("Int64"), "score": shared.value.scores(*voters.table(batch.text))}
            )

    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(run, "doc_id long, score double").withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents by a model that never saw the labels of the held-out fifth of them."""
    documents = read_table(spark, folder, "documents", "doc_id", "text")
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    labels = read_table(spark, folder, "labels", "doc_id", "toxic").where((fold != 0) & F.col("toxic").isNotNull())
    # The sample is drawn among the labels, so that only its own texts are joined.
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_TEXTS)
    scored = score(documents, train(documents.join(F.broadcast(chosen), "doc_id")))
    return scored.select("doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"), "score", "predicted")
