"""Counts per layer and per predicate.

Stack-wide counts for every layer at once use the closure: a per-layer figure joined to the
(layer, ancestor) pairs and summed.  Distinct terms known to a stack are counted without a
distinct over each stack: a term counts at the layers where it is *first* added along the
ancestry (no proper ancestor adds it).  Those layers never lie on one path, so at most one of
them is in any stack, and the number of terms known to L is the sum of the first-additions over
L's stack.  "First" is the tree as-of join of :func:`layergraph.operators.lineage.nearest_ancestor`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layergraph.operators.lineage import ChainLayout, Lineage, nearest_ancestor, sum_over_ancestry

HLL_LG_K = 14


def change_counts(changes: DataFrame, lineage: Lineage) -> DataFrame:
    """layer_id, additions, removals of every valid layer's own kept changes (zeros included)."""
    per = changes.groupBy("layer_id").agg(
        F.sum(F.col("is_add").cast("long")).alias("additions"),
        F.sum((1 - F.col("is_add")).cast("long")).alias("removals"),
    )
    return (
        lineage.small_layers("layer_id")
        .join(per, "layer_id", "left")
        .select(
            "layer_id",
            F.coalesce("additions", F.lit(0)).cast("long").alias("additions"),
            F.coalesce("removals", F.lit(0)).cast("long").alias("removals"),
        )
    )


def total_counts(changes: DataFrame, lineage: Lineage, layout: ChainLayout) -> DataFrame:
    """layer_id, total_additions, total_removals, triples over every valid layer's stack."""
    totals = sum_over_ancestry(change_counts(changes, lineage), ["additions", "removals"], layout)
    return totals.select(
        "layer_id",
        F.col("additions").alias("total_additions"),
        F.col("removals").alias("total_removals"),
        (F.col("additions") - F.col("removals")).alias("triples"),
    )


def added_terms(changes: DataFrame) -> DataFrame:
    """Distinct (layer_id, term_kind, term) of node and value terms in kept additions."""
    adds = changes.where(F.col("is_add") == 1)
    subjects = adds.select("layer_id", F.lit("node").alias("term_kind"), F.col("subject").alias("term"))
    objects = adds.select("layer_id", F.col("object_kind").alias("term_kind"), F.col("object").alias("term"))
    return subjects.unionByName(objects).distinct()


def added_predicates(changes: DataFrame) -> DataFrame:
    """Distinct (layer_id, term) of predicates in kept additions."""
    return changes.where(F.col("is_add") == 1).select("layer_id", F.col("predicate").alias("term")).distinct()


def known_counts(terms: DataFrame, keys: list[str], lineage: Lineage, layout: ChainLayout) -> DataFrame:
    """layer_id, n: distinct keys among the rows of each valid layer's stack (rows: layer_id, *keys)."""
    rows = terms.withColumn("one", F.lit(0).cast("long"))
    near = nearest_ancestor(rows, keys, "one", layout, radix=1)
    firsts = near.where(F.col("found_depth").isNull()).groupBy("layer_id").agg(F.count("*").alias("firsts"))
    return sum_over_ancestry(firsts, ["firsts"], layout).withColumnRenamed("firsts", "n")


def approx_known_counts(terms: DataFrame, lineage: Lineage, lg_k: int = HLL_LG_K) -> DataFrame:
    """layer_id, estimate: HyperLogLog estimate of the distinct terms of each valid layer's stack.

    One sketch per layer, unioned over the closure; the relative standard error is about
    ``1.04 / sqrt(2**lg_k)``.  Stacks without terms estimate 0.
    """
    key = F.concat_ws("\u0000", "term_kind", "term")
    sketches = terms.groupBy("layer_id").agg(F.hll_sketch_agg(key, lg_k).alias("sketch"))
    merged = (
        lineage.closure.join(sketches.withColumnRenamed("layer_id", "ancestor_id"), "ancestor_id")
        .groupBy("layer_id")
        .agg(F.hll_union_agg("sketch", True).alias("sketch"))
    )
    return (
        lineage.small_layers("layer_id")
        .join(merged, "layer_id", "left")
        .select(
            "layer_id",
            F.coalesce(F.hll_sketch_estimate("sketch").cast("double"), F.lit(0.0)).alias("estimate"),
        )
    )


def predicate_churn(changes: DataFrame) -> DataFrame:
    """Per predicate with kept changes: additions, removals, distinct layers and subjects."""
    return changes.groupBy("predicate").agg(
        F.sum(F.col("is_add").cast("long")).alias("additions"),
        F.sum((1 - F.col("is_add")).cast("long")).alias("removals"),
        F.countDistinct("layer_id").alias("layers"),
        F.countDistinct("subject").alias("subjects"),
    )


def sp_card(state: DataFrame) -> DataFrame:
    """subject, predicate, n: visible triples per (subject, predicate)."""
    return state.groupBy("subject", "predicate").agg(F.count("*").alias("n"))


def objects_by_subject(state: DataFrame, predicate: str) -> DataFrame:
    """subject, objects: the sorted distinct (object_kind, object) of one predicate per subject."""
    return (
        state.where(F.col("predicate") == predicate)
        .groupBy("subject")
        .agg(F.array_sort(F.collect_set(F.struct("object_kind", "object"))).alias("objects"))
    )
