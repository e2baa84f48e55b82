"""Mix sources to target weights without sorting the corpus.

Every document has a fixed 63-bit hash.  Words are summed by source and hash bucket; the bucket in
which a source's budget runs out is split again and again until it holds few documents.  All
documents below that bucket are taken, and inside it documents are taken in hash order while they
still fit.  What is left of the budget goes to the documents behind it in the same way, until none
fits.  The choice is then a filter on hash and size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layergraph.llm.text import read_table, whole_row, words
from layergraph.session import cut

#: Sources in code point order weigh 1, 2, 3, 1, 2, 3, ...
WEIGHTS = (1, 2, 3)
#: A document is used this many times at most.
MAX_REPEATS = 3
#: Bits by which a boundary bucket is split, and the distinct documents it may hold in the end.
SPLIT_BITS, BOUNDARY_DOCS = 10, 500
HASH_BITS = 63


def n_words(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def document_hash() -> Column:
    """63 random-looking bits, the same on every run; rows equal in id and text share them."""
    return F.shiftrightunsigned(F.xxhash64(F.col("doc_id"), F.col("text")), 64 - HASH_BITS)


def source_targets(sizes: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to a table with one row per source (source, source_size).

    The total is shared by weight; a source gets ``max_repeats`` times its size at most, and what it
    cannot take is shared among the others by weight.  With sources in order of cap per weight, the
    common level is the largest quotient of words still to share and weights still open.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.row_number().over(by_name) - 1) % len(WEIGHTS) + 1)
    before = Window.orderBy("ratio", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    sized = sizes.withColumn("weight", weight.cast("double")).withColumn(
        "cap", max_repeats * F.col("source_size").cast("double")
    )
    levels = sized.withColumn("ratio", F.col("cap") / F.col("weight")).withColumn(
        "level",
        (F.sum(F.col("source_size").cast("double")).over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))),
    )
    target = F.least("cap", F.max("level").over(every) * F.col("weight"))
    return levels.select("source", "source_size", target.alias("target"))


def _fill(entries: Column, budget: Column) -> Column:
    """What is ``left`` of ``budget``, and hashes of the (h, size) entries ``taken`` in order while they fit."""
    start = F.struct(budget.alias("left"), F.array().cast("array<long>").alias("taken"))
    add = lambda s, e: F.struct((s["left"] - e["size"]).alias("left"), F.concat(s["taken"], F.array(e["h"])).alias("taken"))
    return F.aggregate(entries, start, lambda s, e: F.when(e["size"] <= s["left"], add(s, e)).otherwise(s))


def _open_to(h: Column, size: Column, after: Column, most: Column) -> Column:
    """Whether a pass over the hashes behind ``after`` considers a document; later passes skip empty ones."""
    return (h > after) & (size <= most) & ((size > 0) | (after < 0))


def _bucket(h: Column, bits: Column) -> Column:
    return F.call_function("shiftright", h, bits)


def plan_mix(sized: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per source: size, target, whole copies, and which documents get one copy more.

    ``sized`` has source, size and h.  Documents in one of ``ranges`` or in ``extra`` get one copy more
    than ``copies``.  Every pass finds the bucket in which a source's budget runs out, takes all before
    it and fills up inside it; the next pass goes on behind it with documents that fit into the rest.
    """
    per_source = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), max_repeats)
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = cut(
        per_source.withColumn("copies", copies.cast("int")).select(
            "*",
            (F.col("target") - F.col("copies") * F.col("source_size")).alias("budget"),
            F.lit(-1).cast("long").alias("after"),
            F.lit(float("inf")).alias("most"),
            F.lit(0).cast("long").alias("low"),
            F.lit(HASH_BITS).alias("bits"),
            F.array().cast("array<struct<after:bigint,low:bigint,most:double>>").alias("ranges"),
            F.array().cast("array<bigint>").alias("extra"),
        ),
        "mix",
    )
    while True:
        inside = _inside(sized, state)
        count = inside.groupBy("source", "bits").agg(F.count("*").alias("n"))
        fullest = count.agg(F.max(F.when(F.col("bits") > 0, F.col("n")).otherwise(0))).first()[0]
        if fullest is None:
            return state.select("source", "source_size", "target", "copies", "ranges", "extra")
        state = cut(_narrowed(state, inside) if fullest > BOUNDARY_DOCS else _filled(state, inside), "mix")


def _inside(sized: DataFrame, state: DataFrame) -> DataFrame:
    """The documents in the current bucket of their source."""
    at = state.select(F.col("source").alias("_source"), "after", "most", "low", "bits")
    return sized.join(
        at,
        F.col("source").eqNullSafe(F.col("_source"))
        & _open_to(F.col("h"), F.col("size"), F.col("after"), F.col("most"))
        & (_bucket(F.col("h"), F.col("bits")) == _bucket(F.col("low"), F.col("bits"))),
    ).select("source", "size", "h", "bits")


def _narrowed(state: DataFrame, inside: DataFrame) -> DataFrame:
    """Split the buckets that hold too many documents; every source goes by its own bucket only."""
    finer = F.greatest(F.lit(0), F.col("bits") - SPLIT_BITS)
    up_to = Window.partitionBy("_source").orderBy("_low").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (
        inside.groupBy(F.col("source").alias("_source"), F.call_function("shiftleft", _bucket(F.col("h"), finer), finer).alias("_low"))
        .agg(F.sum("size").alias("bucket_size"), F.count("*").alias("n"))
        .withColumn("below", F.coalesce(F.sum("bucket_size").over(up_to), F.lit(0)))
        .withColumn("n", F.sum("n").over(Window.partitionBy("_source")))
        .where(F.col("n") > BOUNDARY_DOCS)
    )
    chosen = (
        state.select("source", "budget", "bits")
        .join(buckets, F.col("source").eqNullSafe(F.col("_source")) & (F.col("below") <= F.col("budget")) & (F.col("bits") > 0))
        .groupBy("_source")
        .agg(F.max(F.struct("_low", "below")).alias("_at"))
    )
    split = F.col("_at").isNotNull()
    changed = {
        "budget": F.when(split, F.col("budget") - F.col("_at.below")).otherwise(F.col("budget")),
        "low": F.coalesce("_at._low", "low"),
        "bits": F.when(split, finer).otherwise(F.col("bits")),
    }
    return state.join(chosen, F.col("source").eqNullSafe(F.col("_source")), "left").select(*(changed.get(c, F.col(c)).alias(c) for c in state.columns))


def _filled(state: DataFrame, inside: DataFrame) -> DataFrame:
    """Fill up inside the buckets and move on behind them with what is left."""
    entries = (
        inside.groupBy("source", "h")
        .agg(F.sum("size").alias("size"))
        .groupBy(F.col("source").alias("_source"))
        .agg(F.sort_array(F.collect_list(F.struct("h", "size"))).alias("entries"))
    )
    filled = _fill(F.coalesce("entries", F.array().cast("array<struct<h:bigint,size:bigint>>")), F.col("budget"))
    last = F.col("low").bitwiseOR(F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("long"), F.col("bits"))))
    changed = {
        "budget": F.col("_filled.left"),
        "after": last,
        "most": F.col("_filled.left"),
        "low": F.lit(0).cast("long"),
        "bits": F.lit(HASH_BITS),
        "ranges": F.concat("ranges", F.array(F.struct("after", "low", "most"))),
        "extra": F.concat("extra", "_filled.taken"),
    }
    joined = state.join(entries, F.col("source").eqNullSafe(F.col("_source")), "left").withColumn("_filled", filled)
    return joined.select(*(changed.get(c, F.col(c)).alias(c) for c in state.columns))


def with_copies(documents: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add a struct ``_mix`` (size, source_size, target, copies) to every document.

    Copies run from 0 to ``max_repeats``.  A null source is a source of its own; texts without words
    have size 0 and count as fitting anywhere; rows equal in id and text are taken together.
    """
    plan = plan_mix(
        cut(documents.select("source", n_words(F.col("text")).alias("size"), document_hash().alias("h")), "sizes"),
        max_repeats,
    ).select(F.struct("*").alias("_plan"))
    h, size, p = F.col("_hash"), F.col("_words"), F.col("_plan")
    ranged = F.exists(p["ranges"], lambda r: _open_to(h, size, r["after"], r["most"]) & (h < r["low"]))
    more = (ranged | F.array_contains(p["extra"], h)).cast("int")
    measured = documents.select("*", n_words(F.col("text")).alias("_words"), document_hash().alias("_hash"))
    return measured.join(plan, F.col("source").eqNullSafe(p["source"]), "left").select(
        *documents.columns,
        F.struct(
            size.alias("size"),
            p["source_size"].alias("source_size"),
            p["target"].alias("target"),
            F.least(F.lit(max_repeats), p["copies"] + more).alias("copies"),
        ).alias("_mix"),
    )


def mix(documents: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with its own columns."""
    rows = documents.select("doc_id", "text", "source", whole_row(documents).alias("row"))
    return with_copies(rows, max_repeats).select(F.explode(F.array_repeat("row", F.col("_mix.copies"))).alias("row")).select("row.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from every document."""
    return with_copies(read_table(spark, folder, "documents", "doc_id", "text", "source")).select(
        "doc_id", "_mix.size", "_mix.source_size", "_mix.target",
        (F.col("_mix.size") * F.col("_mix.copies")).alias("taken"), "source",
    )
