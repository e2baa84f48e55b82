"""Embedding whitening: decorrelate vectors and scale their main components to unit variance.

Vectors are first put on a whole-number grid, so that sums over any number of rows are exact.  The
centred rows become a distributed block matrix; its transpose times itself is the scatter matrix,
whose eigenvectors a single machine finds, since its size depends on the dimensions alone.  Another
block multiplication projects all rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layergraph.llm.text import read_table
from layergraph.session import cut

#: Grid steps per unit, and the offset that keeps grid values positive.
STEPS, OFFSET = 1024, 100_000
COMPONENTS = 8
BLOCK_ROWS = 4096
#: Components with less than this share of the greatest eigenvalue are noise of the arithmetic.
LEAST_SHARE = 1e-12


def on_grid(vector: Column) -> Column:
    """Every entry as a whole number of grid steps."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS) + F.lit(OFFSET).cast("long"))


def usable(vector: Column) -> Column:
    """Whether a vector has entries, all of them finite numbers."""
    finite = F.forall(vector, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def _squares(entries: Column) -> Column:
    """The exact sum of squares of whole numbers."""
    wide = lambda c: c.cast("decimal(19,0)")
    return F.aggregate(
        entries, F.lit(0).cast("decimal(38,0)"), lambda total, c: (total + wide(c) * wide(c)).cast("decimal(38,0)")
    )


def numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with ``row`` = 0, 1, ...; the numbering is written, so that it never changes."""
    placed = cut(
        rows.withColumn("task", F.spark_partition_id()).withColumn(
            "row", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
        ),
        "vectors",
    )
    start, starts = 0, []
    for task, n in sorted(placed.groupBy("task").count().collect()):
        starts.append((task, start))
        start += n
    table = rows.sparkSession.createDataFrame(starts, "task int, start long")
    return placed.join(F.broadcast(table), "task").withColumn("row", F.col("row") + F.col("start")).drop("task", "start")


def gram(matrix: BlockMatrix) -> np.ndarray:
    """The product of a matrix's transpose with itself.

    The result is a single block.  The multiplication is split along the rows, so that it is added up
    from one partial product per task instead of bringing all blocks to one task.
    """
    flipped, tasks = matrix.transpose(), max(1, matrix.blocks.getNumPartitions())
    other = matrix._java_matrix_wrapper._java_model
    product = flipped._java_matrix_wrapper.call("multiply", other, tasks)
    return BlockMatrix(product, flipped.rowsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def whitening_matrix(covariance: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """Columns that project centred rows on the first components with unit variance, and the eigenvalues."""
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    real = values > max(LEAST_SHARE * values[0], 0)
    return vectors[:, real] / np.sqrt(values[real]), values[real]


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row for each vector and component: vec_id, component, n, deviation, whitened, explained, identity_error.

    ``vectors`` has vec_id and embedding; other columns are ignored.  Rows whose vector is null, empty
    or holds null or non-finite entries are left out, as are vectors of another length than most
    (the longest such length).  ``deviation`` is the squared distance from the mean times n squared,
    exact, and null if it exceeds a long; the greatest entry times n must stay below 9e15.  Repeated
    rows count each time.  Components without variance do not exist, so fewer than ``components`` can
    come out, and none if all vectors are equal.
    """
    spark = vectors.sparkSession
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    found = vectors.where(usable(F.col("embedding")))
    shape = found.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if shape is None:
        return spark.createDataFrame([], schema)
    size, n = shape
    rows = numbered(
        found.where(F.size("embedding") == size).select(F.col("vec_id").cast("long"), on_grid(F.col("embedding")).alias("x"))
    )
    sums = list(rows.agg(*(F.sum(F.get("x", F.lit(i))) for i in range(size))).first())

    centred = rows.select("row", "vec_id", F.zip_with("x", F.lit(sums).cast("array<long>"), lambda x, s: n * x - s).alias("c"))
    dense = centred.select("row", array_to_vector(F.transform("c", lambda c: c.cast("double") / n)).alias("v"))
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(dense, "v")).toBlockMatrix(BLOCK_ROWS, size)
    covariance = gram(matrix) / n
    projection, values = whitening_matrix(covariance, components)
    if not len(values):
        return spark.createDataFrame([], schema)
    block = Matrices.dense(size, len(values), projection.ravel(order="F"))
    white = matrix.multiply(BlockMatrix(spark.sparkContext.parallelize([((0, 0), block)], 1), size, len(values)))
    error = float(np.abs(gram(white) / n - np.eye(len(values))).max())

    projected = spark.createDataFrame(
        white.toIndexedRowMatrix().rows.map(lambda r: (r.index, r.vector.toArray().tolist())), "row long, white array<double>"
    )
    explained = F.lit([float(v) for v in values / np.trace(covariance)])
    return (
        centred.select("row", "vec_id", _squares(F.col("c")).alias("deviation"))
        .join(projected, "row")
        .select("vec_id", "deviation", F.posexplode("white").alias("at", "whitened"))
        .select(
            "vec_id",
            (F.col("at") + 1).alias("component"),
            F.lit(n).cast("long").alias("n"),
            F.col("deviation").try_cast("long").alias("deviation"),
            "whitened",
            F.get(explained, F.col("at")).alias("explained"),
            F.lit(error).alias("identity_error"),
        )
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first components of all embeddings."""
    return whiten(read_table(spark, folder, "embeddings", "vec_id", "embedding"))
