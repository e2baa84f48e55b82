"""Near-duplicate documents by SimHash.

Fingerprints are embedded as the bit counts of their 2-bit segments.  The Manhattan distance of two
such vectors never exceeds the number of differing bits, so pairs are looked for among fingerprints
whose vectors meet in a grid cell, pruned by that distance and then verified on the bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layergraph.llm.text import bind, lower_ascii, read_table, words
from layergraph.operators.components import components
from layergraph.session import cut

#: Words in a shingle, and differing bits up to which two fingerprints are linked.
SHINGLE, MAX_BITS = 3, 2
#: Bits of the fingerprint in each segment group; see ``grid_cells``.
SPARE_GROUPS = 3
#: Cells with more fingerprints than this are linked by shared neighbours instead of by pairs.
CROWDED = 32
_LOW_BITS = 0x5555555555555555


def _long(bits: int) -> Column:
    """A 64-bit pattern as a signed literal."""
    return F.lit(bits - (1 << 64) if bits >= 1 << 63 else bits).cast("long")


def shingle_hashes(text: Column, size: int = SHINGLE) -> Column:
    """XXH64 (seed 42) of every run of ``size`` words, repeats included.

    Fewer words than ``size`` give one run of all words; a text without words gives an empty array.
    """

    def of(w: Column) -> Column:
        run = lambda i: F.xxhash64(F.concat_ws(" ", *(F.get(w, i + k) for k in range(size))))
        return (
            F.when(F.size(w) > size, F.transform(F.sequence(F.lit(0), F.size(w) - size), run))
            .when(F.size(w) > 0, F.array(F.xxhash64(F.array_join(w, " "))))
            .otherwise(F.array().cast("array<long>"))
        )

    return bind(words(lower_ascii(text)), of)


def majority_bits(hashes: np.ndarray) -> int:
    """The signed 64-bit number whose bits are those set in over half of the given numbers."""
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        part = np.ascontiguousarray(hashes[at : at + 65536], dtype="<i8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, size: int = SHINGLE) -> DataFrame:
    """``(doc_id, fp)`` for every document; a text without words has fingerprint 0."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fps = [majority_bits(h) for h in batch.hashes]
            yield pd.DataFrame({"doc_id": batch.doc_id, "fp": fps}).astype({"doc_id": "Int64"})

    hashed = documents.select(F.col("doc_id").cast("long"), shingle_hashes(F.col("text"), size).alias("hashes"))
    return hashed.mapInPandas(run, "doc_id long, fp long")


def segment_counts(fingerprint: Column) -> Column:
    """Bit counts of the 32 two-bit segments, each written in unary.

    In unary, counts differ by the number of differing bits, so the Manhattan distance of two
    vectors is the bit count of their exclusive or.
    """
    shifted, low = F.shiftrightunsigned(fingerprint, 1), F.lit(_LOW_BITS)
    both = fingerprint.bitwiseAND(shifted).bitwiseAND(low)
    return F.shiftleft(both, 1).bitwiseOR(fingerprint.bitwiseOR(shifted).bitwiseAND(low))


def grid_cells(counts: Column, max_bits: int = MAX_BITS) -> Column:
    """Keys of the grid cells in which a vector is posted.

    The segments form ``max_bits + SPARE_GROUPS`` groups.  Vectors within ``max_bits`` agree in all
    but ``max_bits`` groups, so they share the cell of at least one choice of ``SPARE_GROUPS`` groups.
    """
    groups = np.array_split(np.arange(32), max_bits + SPARE_GROUPS)
    masks = [sum(3 << (2 * int(s)) for g in chosen for s in g) for chosen in combinations(groups, SPARE_GROUPS)]
    return F.array(*(F.xxhash64(F.lit(k), counts.bitwiseAND(_long(m))) for k, m in enumerate(masks)))


def differing_bits(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def _shared_neighbours(fingerprints: DataFrame) -> DataFrame:
    """Links that connect fingerprints up to two bits apart, without comparing pairs.

    Two fingerprints differ in at most two bits exactly if a number at most one bit away from each
    exists.  Each is posted at the 65 such numbers, and those that meet at one are linked to the
    least of them.
    """
    flips = F.array(*(_long(m) for m in (0, *(1 << i for i in range(64)))))
    posted = fingerprints.select("fp", F.explode(flips).alias("flip")).select(
        "fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("at")
    )
    met = posted.groupBy("at").agg(F.collect_set("fp").alias("fps")).where(F.size("fps") > 1)
    return met.select(F.explode("fps").alias("a"), F.array_min("fps").alias("b")).distinct()


def near_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect exactly the distinct fingerprints ``fp`` up to ``max_bits`` apart."""
    posted = fingerprints.withColumn("counts", segment_counts(F.col("fp"))).withColumn(
        "cell", F.explode(grid_cells(F.col("counts"), max_bits))
    )
    busy = posted.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1")
    met = cut(posted.join(busy, "cell"), "cells")
    few = met.where(F.col("n") <= CROWDED) if max_bits == 2 else met
    other = few.select("cell", F.col("fp").alias("b"), F.col("counts").alias("b_counts"))
    pairs = (
        few.withColumnRenamed("fp", "a")
        .join(other, "cell")
        .where(F.col("a") < F.col("b"))
        .where(differing_bits("counts", "b_counts") <= max_bits)
        .where(differing_bits("a", "b") <= max_bits)
        .select("a", "b")
    )
    if max_bits != 2:
        return pairs
    return pairs.union(_shared_neighbours(met.where(F.col("n") > CROWDED).select("fp").distinct()))


def group_near(documents: DataFrame, size: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fp, component_id)`` for every document.

    Equal fingerprints are linked too; ``component_id`` is the least ``doc_id`` reachable over links,
    null only if no document reached has one.  Null and empty texts have fingerprint 0.  Repeated
    rows stay repeated.
    """
    docs = cut(fingerprints(documents, size), "simhash")
    distinct = docs.groupBy("fp").agg(F.min("doc_id").alias("first"))
    roots = components(near_links(distinct.select("fp"), max_bits))
    rooted = distinct.join(roots, F.col("fp") == F.col("node"), "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root")
    )
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return docs.join(cut(rooted.join(least, "root").select("fp", "component_id"), "groups"), "fp")


def keep_first(documents: DataFrame, size: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """The document with the least ``doc_id`` of each group of near copies, with its own columns.

    Of repeated rows with that id one of each text stays.  Rows without an id cannot be chosen and always stay.
    """
    grouped = group_near(documents, size, max_bits)
    first = grouped.where(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    kept = documents.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.union(documents.where(F.col("doc_id").isNull()))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near copies for every document."""
    return group_near(read_table(spark, folder, "documents", "doc_id", "text")).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
