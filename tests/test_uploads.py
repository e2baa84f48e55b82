"""CSV files in pieces give the same records as one reader over the whole file, wherever they are cut."""

import csv
import io
import os
import random
import tempfile

import pytest
from layergraph.sources import uploads

# Made-up file contents with everything that makes cutting hard.
CONTENTS = [
    'a,b\r\n"x ""q"" ,\n z",2\r\n\r\n5 1/2" pipe,"é\n\n"\n',
    '﻿"a, ""b""",c\n"line\r\nbreak",😀\n,\n\n\n"",""',
    'no end,"open\nquote, to the end\n',
    '"a"b"c,d\n"" "",x\n\r\r\n"",',
    "",
    "\n\n",
    "single",
]


def plain(text):
    return [r for r in csv.reader(io.StringIO(text.removeprefix("﻿"), newline="")) if r]


def pieces_of(data, size_of):
    at = 0
    while at < len(data):
        size = size_of()
        yield at, data[at : at + size]
        at += size


def test_outlines_follow_the_reader():
    """The state after any beginning of a file is the one found from its pieces."""
    for text in CONTENTS:
        data = text.encode()
        for at in range(len(data) + 1):
            whole, state = uploads.outline(data)[0][uploads.RECORD], uploads.RECORD
            for part in (data[:at], data[at:]):
                state = uploads.outline(part)[0][state]
            assert state == whole


@pytest.mark.parametrize("largest, block", [(1, 4), (3, 16), (9, 1 << 28), (1000, 8)])
def test_cuts_do_not_matter(spark, monkeypatch, largest, block):
    monkeypatch.setattr(uploads, "BLOCK_BYTES", block)
    rng, rows = random.Random(largest), []
    for upload_id, text in enumerate(CONTENTS):
        rows += [(upload_id, at, bytearray(part)) for at, part in pieces_of(text.encode(), lambda: rng.randint(1, largest))]
    rows += rng.sample(rows, 3) + [(90, 0, bytearray(b"a,\xff\n")), (91, 4, bytearray(b"late"))]
    rng.shuffle(rows)
    sizes = [(i, len(t.encode())) for i, t in enumerate(CONTENTS)] + [(90, 4), (91, 8), (92, 1)]
    pieces, incomplete = uploads.whole_uploads(
        spark.createDataFrame(sizes, "upload_id long, length long"),
        spark.createDataFrame(rows, "upload_id long, byte_offset long, content binary").repartition(3),
    )
    found, broken = uploads.upload_records(pieces)
    got = {}
    for r in sorted(found.collect()):
        got.setdefault(r.upload_id, []).append(r.fields)
        assert r.line == len(got[r.upload_id]) - 1
    assert got == {i: plain(t) for i, t in enumerate(CONTENTS) if plain(t)}
    assert {r.upload_id for r in incomplete.collect()} == {91, 92}
    assert {r.upload_id for r in broken.collect()} == {90}
