"""Approximate nearest neighbours with a permutation index.

A vector is represented by its nearest pivots in order.  Inverted files list, for every pivot, the
vectors that have it among their nearest and its place there.  A query reads the files of its own
nearest pivots, ranks the vectors by footrule distance between the two orders, and the best ranked
are compared exactly.  The index is built and searched in parts, one task each.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layergraph.llm.text import read_table
from layergraph.session import cut

NEIGHBOURS = 5
#: Pivots are a fixed sample of this many distinct vectors; each vector keeps its nearest ``PLACES``.
PIVOTS, PLACES = 256, 128
#: Vectors in one part of the index and queries searched together.
PART_VECTORS, BLOCK_QUERIES = 20_000, 2_000
#: Share of a part compared exactly for each query, and the least number.
RERANKED, LEAST_RERANKED = 0.05, 300
RESULT = "query_id long, vec_id long, score double"


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; first by their largest component, so that no square overflows."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def nearest_pivots(units: np.ndarray, pivots: np.ndarray, places: int) -> np.ndarray:
    """Indices of each row's nearest pivots, nearest first."""
    return np.argsort(-(units @ pivots.T), axis=1, kind="stable")[:, :places]


class InvertedFiles:
    """For every pivot the rows that have it among their nearest, with its place in their order."""

    def __init__(self, orders: np.ndarray, n_pivots: int):
        self.n, self.places = orders.shape
        by_pivot = np.argsort(orders, axis=None, kind="stable")
        self.rows, self.place = np.divmod(by_pivot, self.places)
        self.ends = np.cumsum(np.bincount(orders.ravel(), minlength=n_pivots))

    def closeness(self, order: np.ndarray) -> np.ndarray:
        """A number per row that falls as the footrule distance to ``order`` grows.

        A pivot missing from an order counts as standing just behind its last place; the distance is
        then a constant less twice the sum of ``places - max(place, place)`` over shared pivots.
        """
        total = np.zeros(self.n, np.int64)
        for at, pivot in enumerate(order):
            mine = slice(self.ends[pivot - 1] if pivot else 0, self.ends[pivot])
            total[self.rows[mine]] += self.places - np.maximum(self.place[mine], at)
        return total


def search_part(queries: pd.DataFrame, part: pd.DataFrame, pivots: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` nearest vectors of one part for every query, by exact cosine of the best ranked."""
    if not len(queries) or not len(part):
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    vectors, asked = (unit(np.stack(x.vector.to_numpy()).astype(np.float64)) for x in (part, queries))
    places = min(PLACES, len(pivots))
    files = InvertedFiles(nearest_pivots(vectors, pivots, places), len(pivots))
    ids, found = part.vec_id.to_numpy(), []
    reranked = max(LEAST_RERANKED, int(RERANKED * len(part)))
    for query_id, query, order in zip(queries.vec_id, asked, nearest_pivots(asked, pivots, places)):
        near = files.closeness(order)
        best = np.argpartition(-near, reranked)[:reranked] if reranked < len(near) else np.arange(len(near))
        best = best[ids[best] != query_id]
        # Summed row by row, so that equal vectors get equal scores.
        scores = (vectors[best] * query).sum(axis=1)
        top = np.lexsort((ids[best], -scores))[:k]
        found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[best][top], "score": scores[top]}))
    return pd.concat(found)


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` vectors of largest cosine found for each query.

    ``vectors`` has vec_id and embedding; other columns are left out.  Shorter vectors are compared as if
    zeros followed.  Of several vectors under one id all can be found, and the least asks if any does.
    Vectors without a direction take no part, repeated rows count once; ties go to the smaller vec_id; a row with the query's own id is never its neighbour.  Of
    equal vectors only the ``k + 1`` smallest ids can be neighbours, so the others are not indexed.
    """
    directed = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    longest = directed.agg(F.max(F.size("embedding"))).first()[0] or 0
    zeros = F.array_repeat(F.lit(0.0), F.lit(longest) - F.size("embedding"))
    rows = cut(
        directed.select(
            F.col("vec_id").cast("long"), F.concat(F.col("embedding").cast("array<double>"), zeros).alias("vector"), is_query.alias("asked")
        ).groupBy("vec_id", "vector").agg(F.max("asked").alias("asked")),
        "vectors",
    )
    copies = Window.partitionBy("vector").orderBy("vec_id")
    indexed = cut(rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy", "asked"), "indexed")
    sample = indexed.dropDuplicates(["vector"]).orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).toPandas()
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    pivots = unit(np.stack(sample.vector.to_numpy()).astype(np.float64))
    queries = rows.where("asked").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    parts = -(-indexed.count() // PART_VECTORS)
    blocks = -(-queries.count() // BLOCK_QUERIES) or 1

    def dealt(table: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        """Every row with its own part or block, once for each of the other side's."""
        return table.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n_own))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long")))
        )

    found = (
        dealt(queries, "block", blocks, "part", parts)
        .groupBy("part", "block")
        .cogroup(dealt(indexed, "part", parts, "block", blocks).groupBy("part", "block"))
        .applyInPandas(lambda q, p: search_part(q, p, pivots, k), RESULT)
    )
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest neighbours of every fiftieth vector among all embeddings."""
    return nearest(read_table(spark, folder, "embeddings", "vec_id", "embedding"), F.col("vec_id") % 50 == 0)
