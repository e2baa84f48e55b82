"""CSV files that arrive in pieces: many tasks split one file into its records.

Pieces are cut anywhere, so whether a line break ends a record or belongs to a quoted cell depends on
all bytes before it.  The work is done in three steps:

1. every piece is outlined by itself: for each state in which a reader may enter it, the state in which
   the reader leaves it and where the first record starts (:func:`outline`);
2. outlines are chained, first within blocks of a file and then from block to block, which gives each
   piece its true entry state (:func:`entries`);
3. bytes before the first record start of a piece go to the piece in which their record began, so every
   piece ends up with whole records and is split like a file of its own (:func:`upload_records`).
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from layergraph.session import cut
from layergraph.sources.landed import split_records, valid_utf8

#: Bytes of a file whose pieces are chained by one task.
BLOCK_BYTES = 1 << 28
#: What a reader is in: a new record, a new cell, an unquoted cell, a quoted cell, or just behind a quote in one.
RECORD, CELL, PLAIN, QUOTED, QUOTE = range(5)
_SPECIAL = re.compile(rb'[",\r\n]')
_CELL = rb'(?:"(?:[^"]++|"")*+"[^,\r\n]*+|[^",\r\n][^,\r\n]*+)?+'
_RECORDS = re.compile(rb"(?:" + _CELL + rb"(?:," + _CELL + rb")*+[\r\n])*+")
BOM = "EFBBBF"


def walk(data: bytes, at: int, state: int) -> tuple[int, int]:
    """Read from ``at`` to behind the end of the record, or of the data; the position and state there."""
    for found in _SPECIAL.finditer(data, at):
        pos, char = found.start(), found[0]
        if pos > at and state in (RECORD, CELL, QUOTE):
            state = PLAIN
        if char == b'"':
            state = {QUOTED: QUOTE, PLAIN: PLAIN}.get(state, QUOTED)
        elif state != QUOTED:
            if char != b",":
                return pos + 1, RECORD
            state = CELL
        at = pos + 1
    return len(data), PLAIN if at < len(data) and state in (RECORD, CELL, QUOTE) else state


def outline(data: bytes) -> tuple[list[int], list[int]]:
    """For every entry state the state at the end, and the position of the first record start (-1: none)."""
    ends, firsts, known = [], [], {}
    for entry in range(5):
        at, state = (0, RECORD) if entry == RECORD else walk(data, 0, entry)
        starts = state == RECORD and at < len(data)
        firsts.append(at if starts else -1)
        if starts and at not in known:
            known[at] = _end(data, at)
        ends.append(known[at] if starts else state)
    return ends, firsts


def _end(data: bytes, at: int) -> int:
    """The state at the end of data that has a record start at ``at``; whole records are skipped at once."""
    state = RECORD
    while state == RECORD and at < len(data):
        at, state = walk(data, _RECORDS.match(data, at).end(), RECORD)
    return state


def _outlines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [outline(bytes(data)) for data in batch.content]
        yield pd.DataFrame(
            {
                "upload_id": batch.upload_id,
                "byte_offset": batch.byte_offset,
                "ends": [ends for ends, _ in found],
                "firsts": [firsts for _, firsts in found],
            }
        )


def _chain(rows: pd.DataFrame, state: int, owner: int) -> Iterator[tuple[int, int]]:
    """The state and last record-starting piece before each of the pieces or blocks, and behind the last."""
    for ends, owners in zip(rows["ends"], rows["owners"]):
        yield state, owner
        owner = owners[state] if owners[state] >= 0 else owner
        state = ends[state]
    yield state, owner


def _with_owners(pieces: pd.DataFrame) -> pd.DataFrame:
    pieces = pieces.sort_values("byte_offset", ignore_index=True)
    pieces["owners"] = [[at if f >= 0 else -1 for f in firsts] for at, firsts in zip(pieces["byte_offset"], pieces["firsts"])]
    return pieces


def _block(pieces: pd.DataFrame) -> pd.DataFrame:
    """One block seen as one large piece."""
    pieces = _with_owners(pieces)
    behind = [list(_chain(pieces, state, -1))[-1] for state in range(5)]
    return pd.DataFrame(
        {
            "upload_id": pieces["upload_id"][:1],
            "block": pieces["block"][:1],
            "ends": [[state for state, _ in behind]],
            "owners": [[owner for _, owner in behind]],
        }
    )


def _file(blocks: pd.DataFrame) -> pd.DataFrame:
    blocks = blocks.sort_values("block", ignore_index=True)
    before = list(_chain(blocks, RECORD, -1))[:-1]
    return blocks[["upload_id", "block"]].assign(state=[s for s, _ in before], owner=[o for _, o in before])


def _pieces(pieces: pd.DataFrame) -> pd.DataFrame:
    pieces = _with_owners(pieces)
    before = list(_chain(pieces, int(pieces["state"][0]), int(pieces["owner"][0])))[:-1]
    firsts = [firsts[state] for firsts, (state, _) in zip(pieces["firsts"], before)]
    return pieces[["upload_id", "byte_offset"]].assign(owner=[o for _, o in before], first=firsts)


def entries(pieces: DataFrame) -> DataFrame:
    """upload_id, byte_offset, owner, first of every piece (upload_id, byte_offset, content).

    ``first`` is the position of the piece's first record start (-1: none); bytes before it belong to a
    record that began in the piece at ``owner``.
    """
    keys = ["upload_id", "block"]
    outlines = cut(
        pieces.select("upload_id", "byte_offset", "content")
        .mapInPandas(_outlines, "upload_id long, byte_offset long, ends array<int>, firsts array<int>")
        .withColumn("block", F.floor(F.col("byte_offset") / BLOCK_BYTES)),
        "outlines",
    )
    blocks = outlines.groupBy(*keys).applyInPandas(_block, "upload_id long, block long, ends array<int>, owners array<long>")
    starts = blocks.groupBy("upload_id").applyInPandas(_file, "upload_id long, block long, state int, owner long")
    return (
        outlines.join(starts, keys)
        .groupBy(*keys)
        .applyInPandas(_pieces, "upload_id long, byte_offset long, owner long, first long")
    )


def whole_uploads(uploads: DataFrame, pieces: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The pieces of complete uploads, once each and without byte-order marks, and the incomplete uploads' ids."""
    once = pieces.select("upload_id", "byte_offset", "content").dropDuplicates(["upload_id", "byte_offset"])
    start = F.struct("byte_offset", F.hex(F.substring("content", 1, 3)).alias("bytes"))
    came = cut(
        once.groupBy("upload_id").agg(
            F.sum(F.octet_length("content")).alias("came"),
            F.sort_array(F.collect_list(F.when(F.col("byte_offset") < 3, start))).alias("start"),
        ),
        "uploads",
    )
    judged = uploads.join(came, "upload_id", "left").select(
        "upload_id",
        (F.coalesce("came", F.lit(0)) == F.col("length")).alias("complete"),
        F.coalesce(F.array_join("start.bytes", "").startswith(BOM), F.lit(False)).alias("marked"),
    )
    skipped = F.when(F.col("marked"), F.greatest(3 - F.col("byte_offset"), F.lit(0))).otherwise(0).cast("int")
    kept = once.join(judged.where("complete"), "upload_id").select(
        "upload_id", "byte_offset", F.substring("content", skipped + 1, F.octet_length("content")).alias("content")
    )
    return kept, judged.where("NOT complete").select("upload_id")


def upload_records(pieces: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The records (upload_id, line, fields) of whole files in pieces, and the ids of those not in UTF-8.

    ``line`` counts records from 0 in file order; blank lines are no records.
    """
    placed = pieces.join(entries(pieces), ["upload_id", "byte_offset"])
    first = F.when(F.col("first") >= 0, F.col("first")).otherwise(F.octet_length("content")).cast("int")
    part = lambda owner, data: F.struct(owner.alias("chunk"), data.alias("data"))
    parts = placed.select(
        "upload_id",
        "byte_offset",
        F.explode(
            F.array(
                part(F.col("owner"), F.substring("content", F.lit(1), first)),
                part(F.col("byte_offset"), F.substring("content", first + 1, F.octet_length("content"))),
            )
        ).alias("part"),
    ).where(F.octet_length("part.data") > 0)
    in_order = F.sort_array(F.collect_list(F.struct("byte_offset", F.hex("part.data").alias("data"))))
    chunks = cut(
        parts.groupBy("upload_id", "part.chunk").agg(in_order.alias("parts")).select(
            F.concat_ws(":", "upload_id", "chunk").alias("path"), F.unhex(F.array_join("parts.data", "")).alias("content")
        ),
        "record-chunks",
    )
    place = F.split("path", ":")
    keys = [place[0].cast("long").alias("upload_id"), place[1].cast("long").alias("chunk")]
    records = cut(split_records(chunks, encoding="utf-8").select(*keys, "line", "fields"), "upload-records")
    counts = records.groupBy("upload_id", "chunk").agg(F.count("*").alias("n")).withColumn("block", F.floor(F.col("chunk") / BLOCK_BYTES))
    before = lambda *group: Window.partitionBy(*group).rowsBetween(Window.unboundedPreceding, -1)
    sizes = counts.groupBy("upload_id", "block").agg(F.sum("n").alias("n")).select(
        "upload_id", "block", F.coalesce(F.sum("n").over(before("upload_id").orderBy("block")), F.lit(0)).alias("earlier")
    )
    starts = counts.join(sizes, ["upload_id", "block"]).select(
        "upload_id", "chunk",
        (F.col("earlier") + F.coalesce(F.sum("n").over(before("upload_id", "block").orderBy("chunk")), F.lit(0))).alias("start"),
    )
    numbered = records.join(starts, ["upload_id", "chunk"]).select("upload_id", (F.col("start") + F.col("line")).alias("line"), "fields")
    return numbered, chunks.where(~valid_utf8(F.col("content"))).select(keys[0]).distinct()
