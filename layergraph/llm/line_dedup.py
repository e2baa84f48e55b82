"""Remove fuzzy copies of lines across all documents.

Lines get MinHash signatures of their character shingles.  Lines that agree in a band of a signature
are compared by the exact Jaccard similarity of their shingles; linked lines form components by
distributed union-find, and only the first line of each component stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layergraph.llm.bits import bit_set, bits_for, in_bits, in_buckets, packed, repeated
from layergraph.llm.text import WORD, bind, read_table, whole_row
from layergraph.operators.components import components
from layergraph.session import cut

#: Characters in a shingle and least similarity of linked lines.
SHINGLE, SIMILARITY = 10, Fraction(4, 5)
#: Bands of a signature and minima in each; lines at 0.8 meet in a band with 98.5 %, at 0.9 with 99.98 %.
BANDS, ROWS = 8, 4
#: Bands with more lines than this are compared in cells instead of pair by pair.
CROWDED = 16
#: Lines and bytes that a cell holds on average at most.
CELL_LINES, CELL_BYTES = 512, 4 << 20
_BLOCK_BYTES = 1 << 17
#: Lines whose bands are looked through together for repeated ones.
BUCKET_LINES = 1 << 17


def _power(exponent: int) -> np.uint64:
    return np.uint64(pow(0x9E3779B97F4A7C15, exponent, 1 << 64))


def _run_hashes(codes: np.ndarray) -> np.ndarray:
    """64-bit hash of every run of ``SHINGLE`` codes: a polynomial, put together from those over shorter runs."""
    codes = codes.astype(np.uint64)
    h, width = codes, 1
    for bit in f"{SHINGLE:b}"[1:]:
        h, width = h[:-width] * _power(width) + h[width:], 2 * width
        if bit == "1":
            h, width = h[:-1] * _power(1) + codes[width:], width + 1
    return h ^ (h >> np.uint64(29))


def shingles(line: bytes) -> np.ndarray:
    """64-bit hash of every run of ``SHINGLE`` characters; a shorter line is one run, padded with zeros."""
    codes = np.frombuffer(line, np.uint8) if line.isascii() else np.frombuffer(line.decode().encode("utf-32-le"), "<u4")
    return _run_hashes(np.pad(codes, (0, max(0, SHINGLE - len(codes)))))


def normal(line: str) -> bytes:
    """What is compared of a line: lower case, with single spaces."""
    return " ".join(line.lower().split()).encode()


def signatures(lines: list[bytes]) -> np.ndarray:
    """Band keys of every line, one row per line."""
    rng = np.random.default_rng(7)
    factors = rng.integers(0, 1 << 32, BANDS * ROWS, np.uint32) | np.uint32(1)
    offsets = rng.integers(0, 1 << 32, BANDS * ROWS, np.uint32)
    out, at = np.zeros((len(lines), BANDS), np.int64), 0
    while at < len(lines):
        size, start = 0, at
        while at < len(lines) and (size < _BLOCK_BYTES or at == start):
            size, at = size + len(lines[at]), at + 1
        padded = [x.decode().ljust(SHINGLE, "\0") for x in lines[start:at]]
        ends = np.cumsum([len(x) for x in padded])
        h = (_run_hashes(np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")) >> np.uint64(32)).astype(np.uint32)
        # Runs of a line end where those begin that reach into the next one, whose minima are left out.
        borders = np.stack([np.concatenate([[0], ends[:-1]]), ends - SHINGLE + 1], axis=1).ravel()[:-1]
        minima, values = np.empty((BANDS * ROWS, len(padded)), np.uint32), np.empty_like(h)
        for k, (factor, offset) in enumerate(zip(factors, offsets)):
            np.multiply(h, factor, out=values)
            values += offset
            minima[k] = np.minimum.reduceat(values, borders)[::2]
        keys = np.arange(BANDS, dtype=np.uint64)[:, None]
        for k in range(ROWS):
            keys = (keys ^ minima[k::ROWS]) * np.uint64(0xD6E8FEB86659FD93)
            keys ^= keys >> np.uint64(32)
        out[start:at] = keys.view(np.int64).T
    return out


def _distinct_lines(texts: pd.Series) -> dict[int, str]:
    """Lines with a word in a batch of texts, by the same 64-bit hash that ``line_hash`` gives."""
    found = {line for text in texts if text for line in text.split("\n")}
    return {_signed(xxhash.xxh64_intdigest(x.encode(), 42)): x for x in found if x.strip(" \t\n\r\x0b\x0c")}


def _signed(h: int) -> int:
    return h - (1 << 64) if h >= 1 << 63 else h


def line_hash(line: Column) -> Column:
    """64-bit hash of a line; null for a line without a word."""
    return F.when(line.rlike(WORD), F.xxhash64(line))


def band_table(documents: DataFrame) -> DataFrame:
    """``(line, bands)`` with the signature of every line; a line may come several times."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lines = _distinct_lines(batch.text)
            keys = signatures([normal(x) for x in lines.values()])
            yield pd.DataFrame({"line": list(lines), "bands": list(keys)})

    return documents.select("text").mapInPandas(run, "line long, bands array<long>")


def shared_bands(documents: DataFrame) -> DataFrame:
    """``(band, line)`` of all bands that two or more different lines have.

    Bands that cannot have two lines are first left out by shorter numbers for them.
    """
    table = cut(band_table(documents), "bands")
    buckets = table.count() // BUCKET_LINES + 1
    numbers = lambda bands: in_buckets(bands.view(np.uint64), buckets)

    def post(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = [np.concatenate(batch.drop_duplicates("line").bands.to_numpy()) for batch in batches if len(batch)]
        if found:
            yield packed(numbers(np.concatenate(found)))

    again = cut(repeated(table.mapInPandas(post, "bucket long, packed binary")), "again")
    bits = documents.sparkSession.sparkContext.broadcast(bit_set(again, bits_for(again.count())))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                bands = np.concatenate(batch.bands.to_numpy())
                hit = in_bits(bits.value, numbers(bands))
                yield pd.DataFrame({"band": bands[hit], "line": np.repeat(batch.line.to_numpy(), BANDS)[hit]})

    posted = cut(table.mapInPandas(run, "band long, line long").distinct(), "posted")
    busy = posted.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    return cut(posted.join(busy, "band"), "met")


def texts_of(documents: DataFrame, lines: DataFrame) -> DataFrame:
    """``(line, content, size)``: the compared text of the given line hashes and its bytes."""
    bits = documents.sparkSession.sparkContext.broadcast(bit_set(lines))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = _distinct_lines(batch.text)
            hashes = np.fromiter(found, np.int64, len(found))
            hit = in_bits(bits.value, hashes)
            content = [normal(x) for x, h in zip(found.values(), hit) if h]
            yield pd.DataFrame({"line": hashes[hit], "content": content})

    found = documents.select("text").mapInPandas(run, "line long, content binary").join(lines, "line")
    return found.groupBy("line").agg(F.min("content").alias("content")).withColumn("size", F.octet_length("content"))


def alike(content: bytes, others: list[np.ndarray], mark: np.ndarray) -> np.ndarray:
    """Which shingle sets have at least the required Jaccard similarity to that of ``content``.

    ``mark`` is an all-false table; shingles of ``content`` are marked by their low bits, which gives
    an upper bound of every intersection, and only sets that could reach the similarity are compared.
    """
    own = np.unique(shingles(content))
    at = (own & np.uint64(len(mark) - 1)).astype(np.int64)
    mark[at] = True
    sizes = np.array([len(x) for x in others])
    flat = (np.concatenate(others) & np.uint64(len(mark) - 1)).astype(np.int64)
    most = np.add.reduceat(mark[flat].astype(np.int64), np.cumsum([0, *sizes[:-1]]))
    mark[at] = False
    # Counted in whole numbers, so that pairs at the very limit are kept.
    enough = SIMILARITY.numerator * (sizes + len(own))
    parts = SIMILARITY.numerator + SIMILARITY.denominator
    result = parts * most >= enough
    for i in np.flatnonzero(result):
        result[i] = parts * len(np.intersect1d(own, others[i], assume_unique=True)) >= enough[i]
    return result


def verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose shingle sets have at least the required similarity."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        mark = np.zeros(1 << 18, bool)
        for batch in batches:
            known = {x: np.unique(shingles(x)) for x in set(batch.x)}
            keep = np.zeros(len(batch), bool)
            for rows in batch.groupby("b").indices.values():
                keep[rows] = alike(batch.y.iloc[rows[0]], [known[x] for x in batch.x.iloc[rows]], mark)
            yield batch.loc[keep, ["a", "b"]]

    side = lambda own, text: texts.select(F.col("line").alias(own), F.col("content").alias(text))
    return pairs.join(side("a", "x"), "a").join(side("b", "y"), "b").mapInPandas(run, "a long, b long")


def common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles every two different sets share, as products of 0/1 tables of the shared ones."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, which, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[which] > 1
    column, owner = (np.cumsum(times > 1) - 1)[which[shared]], owner[shared]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common, width = np.zeros((len(sets), len(sets)), np.float32), 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, [start, start + width])
        table = np.zeros((len(sets), min(width, int(column[-1]) + 1 - start)), np.float32)
        table[owner[low:high], column[low:high] - start] = 1
        common += table @ table.T
    return common


def connected(contents: list[bytes]) -> list[tuple[int, int]]:
    """Links that connect exactly the lines which chains of similar lines connect, one less than lines."""
    sets = [np.unique(shingles(x)) for x in contents]
    sizes = np.array([len(x) for x in sets], np.float64)
    parts = SIMILARITY.numerator + SIMILARITY.denominator
    near = parts * common_shingles(sets).astype(np.float64) >= SIMILARITY.numerator * (sizes[:, None] + sizes)
    np.fill_diagonal(near, False)
    links, left = [], near.any(axis=1)
    while left.any():
        first = int(np.argmax(left))
        left[first] = False
        reached = np.array([first])
        while len(reached):
            reached = np.flatnonzero(near[reached].any(axis=0) & left)
            left[reached] = False
            links += [(first, int(i)) for i in reached]
    return links


def links_in_cells(cells: DataFrame, texts: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect the similar lines of every cell; ``cells`` has (cell, line, size)."""

    def run(bucket: pd.DataFrame) -> pd.DataFrame:
        found = []
        for rows in bucket.groupby("cell").indices.values():
            lines = bucket.line.to_numpy()[rows]
            found += [(lines[i], lines[j]) for i, j in connected(list(bucket.content.iloc[rows]))]
        return pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)

    n, size = cells.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    buckets = 1 + max(n // (4 * CELL_LINES), size // (2 * CELL_BYTES))
    keyed = cells.select("cell", "line").join(texts.select("line", "content"), "line")
    return keyed.groupBy(F.pmod(F.xxhash64("cell"), F.lit(buckets))).applyInPandas(run, "a long, b long")


def _cells_needed(share: int = 1) -> Column:
    """Into how many cells the lines of a group have to be dealt."""
    return F.ceil(F.greatest(F.count("*") * share / CELL_LINES, F.sum("size") * share / CELL_BYTES))


def near_lines(documents: DataFrame) -> DataFrame:
    """Links ``(a, b)`` between hashes of different lines that connect all similar lines which meet in a band.

    All pairs of a small band are compared.  A crowded band is dealt into cells, and a task compares the
    lines of a cell at once and gives only as many links as connect them.  Bands of several cells go on
    with ``links_across``, unless all their lines are connected by then.
    """
    met = shared_bands(documents)
    texts = cut(texts_of(documents, met.select("line").distinct()), "texts")
    placed = cut(met.join(texts.select("line", "size"), "line"), "placed")
    sized = placed.join(cut(placed.groupBy("band").agg(F.count("*").alias("n"), _cells_needed().alias("cells")), "sizes"), "band")
    small = sized.where(F.col("n") <= CROWDED).select("band", F.col("line").alias("a"))
    pairs = cut(small.join(small.withColumnRenamed("a", "b"), "band").where("a < b").select("a", "b").distinct(), "pairs")
    crowd = sized.where(F.col("n") > CROWDED)
    cells = crowd.select(F.xxhash64("band", F.pmod(F.xxhash64("line"), "cells")).alias("cell"), "line", "size")
    links = cut(verified(pairs, texts).union(links_in_cells(cells, texts)), "links")
    return links.union(links_across(crowd.where("cells > 1").select("band", "line", "size"), texts, links))


def links_across(bands: DataFrame, texts: DataFrame, links: DataFrame) -> DataFrame:
    """Links between lines of one band that ``links`` do not connect yet; ``bands`` has (band, line, size).

    The largest component of a band needs no comparison within itself.  The lines outside it are dealt into
    parts that meet each other and every part of the component, each two parts in a cell of their own.
    """
    if bands.isEmpty():
        return links.limit(0)
    roots = components(links)
    rooted = cut(bands.join(roots, F.col("line") == F.col("node"), "left").select("band", "line", "size", F.coalesce("root", "line").alias("root")), "rooted")
    main = rooted.groupBy("band", "root").agg(F.count("*").alias("n")).groupBy("band").agg(F.max_by("root", F.struct("n", "root")).alias("main"))
    sided = cut(rooted.join(main, "band").select("band", "line", "size", (F.col("root") != F.col("main")).alias("apart")), "sided")
    parts = sided.groupBy("band", "apart").agg(_cells_needed(2).alias("parts")).groupBy("band").agg(
        F.max(F.when(F.col("apart"), F.col("parts"))).alias("outer"), F.max(F.when(~F.col("apart"), F.col("parts"))).alias("inner")
    )
    dealt = sided.join(cut(parts.where("outer > 0"), "parts"), "band").withColumn("part", F.pmod(F.xxhash64("line"), F.when(F.col("apart"), F.col("outer")).otherwise(F.col("inner"))))
    every = lambda count, cell: F.transform(F.sequence(F.lit(0).cast("long"), F.col(count) - 1), cell)
    part = F.col("part")
    with_inner = every("inner", lambda i: F.xxhash64("band", F.lit("inner"), part, i))
    with_outer = every("outer", lambda i: F.xxhash64("band", F.lit("outer"), F.least(part, i), F.greatest(part, i)))
    from_inner = every("outer", lambda i: F.xxhash64("band", F.lit("inner"), i, part))
    cell = F.explode(F.when(F.col("apart"), F.concat(with_inner, with_outer)).otherwise(from_inner))
    return cut(links_in_cells(cut(dealt.select(cell.alias("cell"), "line", "size"), "cells"), texts), "links")


def removed_lines(documents: DataFrame) -> DataFrame:
    """``(doc_id, text_hash, removed)``: positions of the lines to remove from each document that has any."""
    lines = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n"))).select(
        F.struct("doc_id", "text_hash", "pos").alias("at"), line_hash(F.col("col")).alias("line")
    )
    roots = components(near_lines(documents))
    placed = cut(
        lines.where(F.col("line").isNotNull()).join(roots, F.col("line") == F.col("node"), "left").select("at", F.coalesce("root", "line").alias("group")),
        "lines",
    )
    first = cut(placed.groupBy("group").agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1"), "firsts")
    again = placed.join(first, "group").where(F.col("at") != F.col("first"))
    return again.groupBy("at.doc_id", "at.text_hash").agg(F.collect_set("at.pos").alias("removed"))


def without_lines(text: Column, removed: Column) -> Column:
    """``text`` without the lines at the positions in ``removed``."""
    kept = lambda lines: F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed)
    return bind(F.split(text, "\n"), lambda lines: F.array_join(F.transform(kept(lines), lambda i: F.get(lines, i)), "\n"))


def _cleaned(documents: DataFrame) -> DataFrame:
    """``(row, removed)``: every document as a struct with its text cleaned, and the number of lines taken out."""
    rows = documents.select(whole_row(documents).alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64("row.text") == F.col("text_hash"))
    text = F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(without_lines(F.col("row.text"), F.col("removed")))
    number = F.when(F.col("removed").isNull(), 0).otherwise(F.size("removed")).cast("long")
    return rows.join(removed_lines(documents), same, "left").select(F.col("row").withField("text", text).alias("row"), number.alias("removed"))


def drop_copied_lines(documents: DataFrame) -> DataFrame:
    """All documents with copied lines taken out of ``text``, and a column ``_removed`` with their number.

    The first line of each component, by doc_id and position, stays.  Lines without a word are not
    copies of anything.  Rows equal in doc_id and text are treated as one document and keep the same
    lines.  Null texts stay null; a text may end up empty.  Other columns pass through.
    """
    return _cleaned(documents).select("row.*", F.col("removed").alias("_removed"))


def keep_new_lines(documents: DataFrame) -> DataFrame:
    """The documents without copied lines; those that consisted of copies only are left out."""
    return _cleaned(documents).where((F.col("removed") == 0) | line_hash(F.col("row.text")).isNotNull()).select("row.*")


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without copied lines, and how many were removed."""
    return drop_copied_lines(read_table(spark, folder, "documents", "doc_id", "text")).withColumnRenamed("_removed", "n_removed")
