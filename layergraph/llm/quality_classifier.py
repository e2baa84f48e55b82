"""Quality classifier: ordinal regression on graded ratings.

One weight per hashed token, shared by all grades, gives a text's score; ordered thresholds cut the
scores into grades (a cumulative link model).  The model gives every text an expected grade and the
probability of reaching a grade, by which texts are selected.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layergraph.llm.text import read_table

#: Hashed features, and rated texts the model is fitted on at most (a fixed random sample).
FEATURES, FIT_TEXTS = 1 << 18, 12_000
#: A feature counts if its share of higher grades is this many standard deviations off the average.
TELLING = 7.0
#: Gradient steps and their size.
STEPS, RATE = 300, 0.1
#: Texts at least this likely to have the highest grade are selected.
SELECT_FROM = 0.5


def token_features(text: Column) -> Column:
    """Hash buckets of the distinct lower-case words and single symbols of a text."""
    tokens = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{M}]+|[^\p{L}\p{M}\s]"), F.lit(0))
    return F.array_distinct(F.transform(tokens, lambda t: F.pmod(F.xxhash64(t), F.lit(FEATURES)).cast("int")))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class OrdinalModel(NamedTuple):
    """``P(grade > k) = sigmoid(score - thresholds[k])`` with rising thresholds."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, features: list[np.ndarray]) -> np.ndarray:
        """For each text the probabilities of exceeding grade 0, 1, ..."""
        scores = np.array([self.weights[f].sum() for f in features])
        return _sigmoid(scores[:, None] - self.thresholds)


def telling(flat: np.ndarray, grades: np.ndarray, all_grades: np.ndarray, n_grades: int) -> np.ndarray:
    """Which features split the texts into lower and higher grades far better than chance.

    ``flat`` and ``grades`` hold a feature and its text's grade for every occurrence.
    """
    texts, chosen = np.bincount(flat, minlength=FEATURES), np.zeros(FEATURES, bool)
    for k in range(1, n_grades):
        higher, share = np.bincount(flat[grades >= k], minlength=FEATURES), (all_grades >= k).mean()
        chosen |= np.abs(higher - texts * share) > 1 + TELLING * np.sqrt(texts * share * (1 - share))
    return chosen


def fit(features: list[np.ndarray], grades: np.ndarray, n_grades: int) -> OrdinalModel:
    """Fit weights and thresholds by Adam on the mean log loss.

    Thresholds are a first value and positive steps, so they stay in order.
    """
    flat = np.concatenate([*features, np.zeros(0, np.int32)]).astype(np.int64)
    row = np.repeat(np.arange(len(features)), [len(f) for f in features])
    used = telling(flat, grades[row], grades, n_grades)[flat] if len(flat) else np.zeros(0, bool)
    flat, row = flat[used], row[used]
    share = 1 / max(1, len(grades))
    params = [np.zeros(FEATURES), np.concatenate([[-1.0], np.zeros(n_grades - 2)])]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    edge = np.arange(n_grades - 1)
    for step in range(1, STEPS + 1):
        weights, raw = params
        thresholds = np.cumsum(np.concatenate([raw[:1], np.exp(raw[1:])]))
        scores = np.bincount(row, weights[flat], len(features))
        above = _sigmoid(scores[:, None] - thresholds)
        padded = np.hstack([np.ones((len(above), 1)), above, np.zeros((len(above), 1))])
        at = np.arange(len(grades))
        likelihood = np.maximum(padded[at, grades] - padded[at, grades + 1], 1e-9)
        slope = above * (1 - above)
        # d log P / d (score - threshold k): up at the grade's lower edge, down at its upper edge.
        side = (edge == (grades - 1)[:, None]).astype(float) - (edge == grades[:, None])
        pull = side * slope / likelihood[:, None] * share
        by_threshold = pull.sum(axis=0)
        later = np.cumsum(by_threshold[::-1])[::-1]
        gradients = [
            -np.bincount(flat, pull.sum(axis=1)[row], FEATURES),
            np.concatenate([later[:1], later[1:] * np.exp(raw[1:])]),
        ]
        for p, g, (m, v) in zip(params, gradients, moments):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    return OrdinalModel(params[0], np.cumsum(np.concatenate([params[1][:1], np.exp(params[1][1:])])))


def train(rated: DataFrame, n_grades: int) -> OrdinalModel:
    """Fit on a table (text, grade) with grades from 0 to ``n_grades - 1``.

    At most ``FIT_TEXTS`` rows are brought to the driver, chosen by a hash of the text; rows without a
    grade in range are left out.  Without any rated text all grades are about equally likely.
    """
    chosen = rated.where(F.col("grade").between(0, n_grades - 1)).select(
        F.xxhash64("text", "grade").alias("order"), F.col("grade").cast("int"), token_features(F.col("text")).alias("features")
    )
    sample = chosen.orderBy("order").limit(FIT_TEXTS).toPandas()
    return fit(list(sample.features), sample.grade.to_numpy(np.int64), n_grades)


def grade(documents: DataFrame, model: OrdinalModel) -> DataFrame:
    """``(doc_id, expected_grade, top_probability, kept)`` for every document.

    Null and empty texts have score 0 and are judged by the thresholds alone; repeated rows stay.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            tails = shared.value.tails(list(batch.features))
            yield pd.DataFrame(
                {"doc_id": batch.doc_id.astype("Int64"), "expected_grade": tails.sum(axis=1), "top_probability": tails[:, -1]}
            )

    graded = documents.select(F.col("doc_id").cast("long"), token_features(F.col("text")).alias("features")).mapInPandas(
        run, "doc_id long, expected_grade double, top_probability double"
    )
    return graded.withColumn("kept", F.col("top_probability") >= SELECT_FROM)


def rate(labels: DataFrame) -> DataFrame:
    """Grades from yes-or-no labels: 0 poor, 1 good prose that is toxic, 2 good and not toxic."""
    good, toxic = F.col("quality") == 1, F.coalesce(F.col("toxic"), F.lit(0)) == 1
    return labels.where(F.col("quality").isNotNull()).select("doc_id", F.when(good & ~toxic, 2).when(good, 1).otherwise(0).alias("grade"))


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on the labelled documents and grade all documents."""
    documents = read_table(spark, folder, "documents", "doc_id", "text")
    labels = rate(read_table(spark, folder, "labels", "doc_id", "quality", "toxic"))
    # The sample is drawn among the labels, so that only its own texts are joined.
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_TEXTS)
    return grade(documents, train(documents.join(chosen, "doc_id"), 3))
