"""Token counts with a cache keyed by digests of content and tokenizer.

Counts already stored for a text and tokenizer version are joined in; only distinct texts without a
stored count are encoded, and their counts are appended to the cache.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layergraph.llm.text import read_table
from layergraph.session import cut, scratch_path

#: Texts with more tokens than this are marked.
TOKEN_LIMIT = 4096
#: Distinct space-separated chunks remembered by one worker.
REMEMBERED = 400_000
CACHE_SCHEMA = "content_digest binary, tokenizer_digest string, n_tokens long"


class ChunkCounts(dict):
    """Token counts of space-separated chunks, encoded when first asked for.

    A piece never holds a space after another character, so no token spans the gap before a chunk
    and the counts of a text's chunks add up to the text's own.  A chunk's single leading space is
    left out, as the encoder puts one before every input.  The encoder writes spaces as ``▁``, so a
    text that holds this character itself is encoded whole.
    """

    def __init__(self, model_path: str):
        from sentencepiece import SentencePieceProcessor

        self.encoder = SentencePieceProcessor(model_file=model_path)
        pieces = (self.encoder.id_to_piece(i) for i in range(self.encoder.get_piece_size()))
        self.splits = not any(re.search("[^▁]▁", p) for p in pieces)

    def __missing__(self, chunk: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        n = self[chunk] = len(self.encoder.encode(chunk))
        return n

    def count(self, text: str) -> int:
        if not self.splits or "▁" in text:
            return len(self.encoder.encode(text))
        if "  " not in text and text[:1] != " " and text[-1:] != " ":
            return sum(map(self.__getitem__, text.split(" "))) if text else 0
        body = text.rstrip(" ")
        chunks = re.findall(r" *[^ ]+", body) or [""]
        chunks[1:] = [c[1:] for c in chunks[1:]]
        chunks[-1] += text[len(body) :]
        return sum(map(self.__getitem__, chunks))


@lru_cache(maxsize=2)
def chunk_counts(model_path: str) -> ChunkCounts:
    """The worker's counts for one tokenizer, kept between batches."""
    return ChunkCounts(model_path)


def encode_counts(texts: DataFrame, model_path: str) -> DataFrame:
    """``(content_digest, n_tokens)`` of a table (content_digest, text)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = chunk_counts(model_path)
        for batch in batches:
            yield pd.DataFrame({"content_digest": batch.content_digest, "n_tokens": [counts.count(t) for t in batch.text]})

    return texts.select("content_digest", "text").mapInPandas(run, "content_digest binary, n_tokens long")


def count_tokens(documents: DataFrame, model_path: str, cache_path: str) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` for every document; extends the cache at ``cache_path``.

    Null texts count as empty ones; repeated rows stay repeated.  The cache is a Parquet table that
    is only ever appended to; a text stored twice by concurrent runs has one count all the same.
    """
    spark = documents.sparkSession
    with open(model_path, "rb") as f:
        version = hashlib.sha256(f.read()).hexdigest()
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache_path)

    def stored() -> DataFrame:
        table = spark.read.schema(CACHE_SCHEMA).parquet(cache_path).where(F.col("tokenizer_digest") == version)
        return table.groupBy("content_digest").agg(F.max("n_tokens").alias("n_tokens"))

    digested = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "content_digest", F.unhex(F.sha2("text", 256))
    )
    docs = cut(digested.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "content_digest"), "digests")
    missing = docs.join(stored(), "content_digest", "left_anti").groupBy("content_digest").agg(F.min("doc_id").alias("_id"))
    # One document of each distinct text brings the text itself.
    texts = digested.join(missing.withColumnRenamed("content_digest", "_digest"), (F.col("content_digest") == F.col("_digest")) & F.col("doc_id").eqNullSafe(F.col("_id")))
    fresh = encode_counts(texts, model_path).dropDuplicates(["content_digest"])
    fresh.select("content_digest", F.lit(version).alias("tokenizer_digest"), "n_tokens").write.mode("append").parquet(cache_path)
    return docs.join(stored(), "content_digest").select("doc_id", "n_bytes", "n_tokens")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, counted with a new cache in the shared scratch folder."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = count_tokens(read_table(spark, folder, "documents", "doc_id", "text"), model, scratch_path(spark, "token-counts"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
