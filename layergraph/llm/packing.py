"""Pack documents into training sequences by best-fit decreasing.

Documents are tokenised once and only their lengths and checksums go on.  Groups of pieces are
packed side by side, each by one task: the next longest piece goes into the open sequence it fills
best, found in a segment tree over remaining capacities.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layergraph.llm.text import read_table
from layergraph.session import cut

#: Tokens in a sequence, and the id that ends a document.
CAPACITY, END = 2048, 0
#: Pieces packed together by one task; each group leaves a few sequences partly filled.
GROUP_PIECES = 100_000
#: Distinct words remembered by one worker.
REMEMBERED = 400_000
PIECES = "piece int, start long, length long, ids_crc32 long"


class WordIds(dict):
    """Little-endian 32-bit token ids of the words of UTF-8 texts, encoded when first asked for.

    The tokenizer drops white space and never forms a token across it, so the ids of a text are those
    of its words in order.  Words of Latin letters, with or without closing punctuation, are lowered
    here and go straight to the model, which wants every byte as one printable character.
    """

    def __init__(self, tokenizer_path: str):
        from tokenizers import Tokenizer

        self.encoder = Tokenizer.from_file(tokenizer_path)
        self.model = self.encoder.model
        # Letters up to U+017F that are their own composed form and have a lower case of one letter.
        self.plain = re.compile("([A-Za-zÀ-ÖØ-öø-įı-ſ]+)([.,!?;:]*)")
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        self.as_character = {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        text = word.decode()
        parts = self.plain.fullmatch(text)
        if parts and parts[2]:
            ids = self[parts[1].encode()] + self[parts[2].encode()]
        elif parts and text != text.lower():
            ids = self[text.lower().encode()]
        elif parts:
            shown = "".join(map(self.as_character.__getitem__, word))
            ids = np.array([t.id for t in self.model.tokenize(shown)], "<u4").tobytes()
        else:
            ids = np.array(self.encoder.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        return b"".join([self[w] for w in (text or "").encode().split()])


@lru_cache(maxsize=2)
def word_ids(tokenizer_path: str) -> WordIds:
    """The worker's ids for one tokenizer, kept between batches."""
    return WordIds(tokenizer_path)


def cut_pieces(documents: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)``: documents cut only where longer than ``capacity``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, end = word_ids(tokenizer_path), np.array([END], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.doc_id, batch.text):
                tokens = ids.encode(text) + end
                for k, at in enumerate(range(0, len(tokens), 4 * capacity)):
                    part = tokens[at : at + 4 * capacity]
                    rows.append((doc_id, k, at // 4, len(part) // 4, zlib.crc32(part)))
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield out.astype({"doc_id": "Int64"})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, f"doc_id long, {PIECES}")


class OpenSequences:
    """Open sequences by remaining capacity, in a segment tree that marks the capacities in use."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.used = bytearray(2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, sequence: int, room: int) -> None:
        self.open[room].append(sequence)
        node = room + self.leaves
        while node and not self.used[node]:
            self.used[node] = 1
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the (sequence, room) with the least room of at least ``length``."""
        node = length + self.leaves
        if not self.used[node]:
            while node > 1 and (node & 1 or not self.used[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.used[2 * node])
        room = node - self.leaves
        sequence = self.open[room].pop()
        if not self.open[room]:
            self.used[node] = 0
            while node > 1 and not self.used[node ^ 1]:
                node >>= 1
                self.used[node] = 0
        return sequence, room


def best_fit(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for every length, placed longest first where they fit tightest."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    free, started = OpenSequences(capacity), 0
    for i in np.argsort(-lengths, kind="stable"):
        n = int(lengths[i])
        found = free.take(n)
        if found is None:
            found, started = (started, capacity), started + 1
        sequence[i], offset[i] = found[0], capacity - found[1]
        if found[1] > n:
            free.add(found[0], found[1] - n)
    return sequence, offset


def pack(documents: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Place of every piece: the columns of ``cut_pieces`` with ``sequence_id`` and ``offset``.

    A null or empty text is the end token alone.  Repeated rows are packed as often as they occur.
    """
    pieces = cut(cut_pieces(documents, tokenizer_path, capacity), "pieces")
    groups = -(-pieces.count() // GROUP_PIECES) or 1

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group = pd.concat(list(batches) or [pd.DataFrame(columns=pieces_columns)])
        if len(group):
            sequence, offset = best_fit(group.length.to_numpy(np.int64), capacity)
            yield group.astype({"doc_id": "Int64"}).assign(sequence_id=(TaskContext.get().partitionId() << 32) + sequence, offset=offset)

    pieces_columns = pieces.columns
    return pieces.repartition(groups).mapInPandas(run, f"doc_id long, {PIECES}, sequence_id long, offset long")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces with their places in the packed sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(read_table(spark, folder, "documents", "doc_id", "text"), tokenizer)
