"""Term dictionaries: integer ids for the nodes, values and predicates known to a layer.

Terms come from the kept additions of a layer's stack.  A term belongs to the first layer of the
stack whose additions contain it.  Nodes and values share one id range and predicates have their
own; both start at 1 and are consecutive.  Within a range terms are ordered by their layer's
depth, then 'node' before 'value', then the term's UTF-8 bytes, so a child's dictionary extends
its parent's: every term of the parent keeps its id.

Consecutive ids need a global order.  A window ``row_number()`` without partitioning would run in
a single task, so :func:`dense_ids` range-partitions and sorts the terms, checkpoints the sorted
frame (range boundaries come from sampling, so two evaluations could split differently), counts
rows per partition, and adds each partition's offset to the row position inside it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layergraph import TRIPLE
from layergraph.operators.lineage import broadcast_if_small
from layergraph.session import cut


def dense_ids(df: DataFrame, order: Sequence, name: str = "id") -> DataFrame:
    """``df`` with ``name`` = 1, 2, ... in the order of ``order`` (ties in an arbitrary order)."""
    spark = df.sparkSession
    # Range partition number and position are taken before the write and stored as columns, so
    # one sampling of the ranges decides every id, whatever order the files are read back in.
    placed = cut(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id()),
        "dense-ids",
    )
    sizes = sorted((r["_part"], r["n"]) for r in placed.groupBy("_part").agg(F.count("*").alias("n")).collect())
    offsets, total = [], 0
    for part, n in sizes:
        offsets.append((part, total))
        total += n
    table = spark.createDataFrame(offsets or [(0, 0)], "_part int, _offset long")
    joined = placed.join(broadcast_if_small(table, len(offsets)), "_part")
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    return joined.withColumn(name, F.col("_offset") + local + 1).drop("_part", "_mono", "_offset")


def stack_terms(own_adds: DataFrame) -> DataFrame:
    """term_kind, term, depth (first layer) of the kept additions of one stack.

    ``own_adds`` holds depth and the triple of every kept addition along the stack.
    """
    subjects = own_adds.select("depth", F.lit("node").alias("term_kind"), F.col("subject").alias("term"))
    objects = own_adds.select("depth", F.col("object_kind").alias("term_kind"), F.col("object").alias("term"))
    predicates = own_adds.select("depth", F.lit("predicate").alias("term_kind"), F.col("predicate").alias("term"))
    return (
        subjects.unionByName(objects)
        .unionByName(predicates)
        .groupBy("term_kind", "term")
        .agg(F.min("depth").alias("depth"))
    )


def build_dictionary(terms: DataFrame) -> DataFrame:
    """term_kind, term, id from the terms of :func:`stack_terms`."""
    kind_rank = F.when(F.col("term_kind") == "node", 0).otherwise(1)
    nodes_values = dense_ids(
        terms.where(F.col("term_kind") != "predicate").withColumn("kind_rank", kind_rank),
        [F.col("depth"), F.col("kind_rank"), F.col("term")],
    ).drop("kind_rank")
    predicates = dense_ids(terms.where(F.col("term_kind") == "predicate"), [F.col("depth"), F.col("term")])
    return nodes_values.unionByName(predicates).select("term_kind", "term", F.col("id").cast("long"))


def encode(triples: DataFrame, dictionary: DataFrame) -> DataFrame:
    """subject_id, predicate_id, object_id of text triples; triples with unknown terms drop out."""
    nodes = dictionary.where(F.col("term_kind") == "node").select(
        F.col("term").alias("subject"), F.col("id").alias("subject_id")
    )
    preds = dictionary.where(F.col("term_kind") == "predicate").select(
        F.col("term").alias("predicate"), F.col("id").alias("predicate_id")
    )
    objs = dictionary.where(F.col("term_kind") != "predicate").select(
        F.col("term_kind").alias("object_kind"), F.col("term").alias("object"), F.col("id").alias("object_id")
    )
    return (
        triples.join(nodes, "subject")
        .join(preds, "predicate")
        .join(objs, ["object_kind", "object"])
        .select("subject_id", "predicate_id", "object_id")
    )


def decode(id_triples: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Text triples of id triples; ids not in the dictionary (or of the wrong kind) drop out."""
    nodes = dictionary.where(F.col("term_kind") == "node").select(
        F.col("id").alias("subject_id"), F.col("term").alias("subject")
    )
    preds = dictionary.where(F.col("term_kind") == "predicate").select(
        F.col("id").alias("predicate_id"), F.col("term").alias("predicate")
    )
    objs = dictionary.where(F.col("term_kind") != "predicate").select(
        F.col("id").alias("object_id"), F.col("term_kind").alias("object_kind"), F.col("term").alias("object")
    )
    return (
        id_triples.join(nodes, "subject_id")
        .join(preds, "predicate_id")
        .join(objs, "object_id")
        .select(*TRIPLE)
    )


def match_ids(
    id_triples: DataFrame,
    subject_id: int | None = None,
    predicate_id: int | None = None,
    object_id: int | None = None,
) -> DataFrame:
    """Id triples equal to every given id."""
    cond = F.lit(True)
    for col, value in (("subject_id", subject_id), ("predicate_id", predicate_id), ("object_id", object_id)):
        if value is not None:
            cond = cond & (F.col(col) == F.lit(value))
    return id_triples.where(cond)


def decode_id_ops(id_ops: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Text operations of operations given as ids, with ``status`` 'decoded' or 'unknown_id'.

    ``id_ops`` holds op_id, op, subject_id, predicate_id, object_id.  An id that the dictionary
    does not hold for its place (subject: a node; predicate: a predicate; object: a node or a
    value) makes the operation 'unknown_id', and its text columns stay null.
    """
    nodes = dictionary.where(F.col("term_kind") == "node").select(
        F.col("id").alias("subject_id"), F.col("term").alias("subject")
    )
    preds = dictionary.where(F.col("term_kind") == "predicate").select(
        F.col("id").alias("predicate_id"), F.col("term").alias("predicate")
    )
    objs = dictionary.where(F.col("term_kind") != "predicate").select(
        F.col("id").alias("object_id"), F.col("term_kind").alias("object_kind"), F.col("term").alias("object")
    )
    joined = (
        id_ops.join(nodes, "subject_id", "left")
        .join(preds, "predicate_id", "left")
        .join(objs, "object_id", "left")
    )
    known = F.col("subject").isNotNull() & F.col("predicate").isNotNull() & F.col("object").isNotNull()
    status = F.when(known, F.lit("decoded")).otherwise(F.lit("unknown_id"))
    return joined.select(
        "op_id", "op", "subject_id", "predicate_id", "object_id",
        *[F.when(known, F.col(c)).alias(c) for c in TRIPLE], status.alias("status"),
    )
