"""Filter interaction audit: what each filter removes in every possible order of the filters.

A document fails some of the five filters, and that set of failures (a mask) decides at which step
it goes in each of the 120 orders.  Every mask therefore stands for one big integer with 600 fields,
one per order and step, that hold 1 where the document is removed.  Adding these integers up counts
all 600 outcomes at once; fields are wider than any count, so no sum runs over into the next field.

Filters are named by letters:

* ``A``: under 100 words;
* ``B``: distinct words make up less than 80 % of the words;
* ``C``: capital letters A-Z make up over 10 % of the characters;
* ``D``: one of the characters ``#$%&*|`` occurs;
* ``E``: a document with a smaller ``doc_id`` has the same text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layergraph.llm.text import read_table
from layergraph.session import cut

FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]
LEAST_WORDS, LEAST_DISTINCT, MOST_CAPITALS = 100, 80, 10
CAPITALS, SYMBOLS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"
#: Bits of a field: sums of long counts fit.
FIELD = 64

AUDIT_SCHEMA = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def own_failures(text: str) -> int:
    """Bits of the filters A to D that a text fails."""
    data = text.encode()
    words = data.split()  # bytes are split at ASCII white space only
    return (
        (len(words) < LEAST_WORDS)
        | (100 * len(set(words)) < LEAST_DISTINCT * len(words)) << 1
        | (100 * (len(data) - len(data.translate(None, CAPITALS))) > MOST_CAPITALS * len(text)) << 2
        | (len(data.translate(None, SYMBOLS)) < len(data)) << 3
    )


def packed_outcomes() -> list[int]:
    """For every mask the integer whose field ``5 * order + step`` is 1 where the mask is removed."""
    outcomes = [0] * (1 << len(FILTERS))
    for mask in range(1, len(outcomes)):
        for at, order in enumerate(ORDERS):
            step = next(s for s, name in enumerate(order) if mask >> FILTERS.index(name) & 1)
            outcomes[mask] |= 1 << FIELD * (len(FILTERS) * at + step)
    return outcomes


def unpack(total: int) -> np.ndarray:
    """The fields of a sum as a table of orders and steps."""
    fields = len(ORDERS) * len(FILTERS)
    return np.frombuffer(total.to_bytes(fields * FIELD // 8, "little"), "<i8").reshape(len(ORDERS), len(FILTERS))


def _judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame(
            {
                "doc_id": batch.doc_id.astype("Int64"),
                "part": batch.part,
                "mask": np.array([own_failures(t) for t in batch.text], np.int32),
                "digest": [hashlib.sha256(t.encode()).digest() for t in batch.text],
            }
        )


def masks(documents: DataFrame) -> DataFrame:
    """``(doc_id, part, mask)`` for every document, bit 0 of the mask standing for filter A.

    Copies are told apart from the first document of their text by a join on text digest and
    ``doc_id`` together, so that a text with very many copies is spread over all tasks.
    """
    text = F.coalesce("text", F.lit("")).alias("text")
    judged = cut(
        documents.select(F.col("doc_id").cast("long"), F.coalesce("lang", F.lit("")).alias("part"), text).mapInPandas(
            _judge, "doc_id long, part string, mask int, digest binary"
        ),
        "masks",
    )
    firsts = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    same = judged.digest.eqNullSafe(firsts.digest) & judged.doc_id.eqNullSafe(firsts.doc_id)
    copy = F.when(firsts["first"], 0).otherwise(1 << FILTERS.index("E"))
    return judged.join(firsts, same, "left").select(judged.doc_id, "part", F.col("mask").bitwiseOR(copy).alias("mask"))


def _add_up():
    outcomes = packed_outcomes()
    at = np.array([[FILTERS.index(name) for name in order] for order in ORDERS])

    def add_up(counts: pd.DataFrame) -> pd.DataFrame:
        def removed(rows: pd.DataFrame) -> np.ndarray:
            return unpack(sum(int(n) * outcomes[mask] for mask, n in zip(rows["mask"], rows["n"])))

        gone = removed(counts)
        by_filter = [gone[at == f] for f in range(len(FILTERS))]
        fails = np.array([gone[at[:, 0] == f, 0][0] for f in range(len(FILTERS))])
        alone = np.array([gone[at[:, -1] == f, -1][0] for f in range(len(FILTERS))])
        columns = {
            "kept": counts["n"].sum() - gone.cumsum(axis=1),
            "removed": gone,
            "redundant": fails[at] - gone,
            "unique_fails": alone[at],
            "good_lost": removed(counts[counts["good"]]),
            "toxic_lost": removed(counts[counts["toxic"]]),
            "shapley": np.array([part.sum() for part in by_filter])[at],
        }
        return pd.DataFrame(
            {
                "part": counts["part"].iloc[0],
                "filter_order": np.repeat(ORDERS, len(FILTERS)),
                "step": np.tile(np.arange(1, len(FILTERS) + 1), len(ORDERS)),
                **{name: values.ravel() for name, values in columns.items()},
            }
        )

    return add_up


def audit(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Outcomes of all orders and steps for every part (the documents of one ``lang``).

    ``documents`` has doc_id, text and lang, ``labels`` doc_id, quality and toxic; other columns are
    ignored.  Null texts count as empty, a null ``lang`` as ''.  Repeated rows count each time and
    are no copies of one another; rows without ``doc_id`` count as later than all others.  If a
    document has several labels, one that says good or toxic counts.  Without documents there are no
    rows.

    Documents are first counted by part, mask and labels: at most 128 counts a part, whose integers
    are then added up.
    """
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    flags = [F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")]
    counts = masks(documents).join(marks, "doc_id", "left").groupBy("part", "mask", *flags).agg(F.count("*").alias("n"))
    return counts.groupBy("part").applyInPandas(_add_up(), AUDIT_SCHEMA)


def filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of all documents by language."""
    return audit(
        read_table(spark, folder, "documents", "doc_id", "text", "lang"),
        read_table(spark, folder, "labels", "doc_id", "quality", "toxic"),
    )
