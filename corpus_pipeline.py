"""Prepare a corpus for training: filter, deduplicate, mix and pack the ``documents`` table.

Every stage takes the documents the one before it kept and returns documents with the same columns;
the last returns the places of their pieces in training sequences.  Stages are written as Parquet in
the shared checkpoint folder and read again, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from layergraph.llm import line_dedup, packing, quality_rules, simhash, source_mixing
from layergraph.session import cut


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.keep_good(docs)


def keep_new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that repeat earlier ones, and documents that consist of such lines only."""
    return line_dedup.keep_new_lines(docs)


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: 3-word shingles, up to 2 differing bits."""
    return simhash.keep_first(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents so often that every source comes near its target share of words."""
    return source_mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", keep_new_lines),
    ("near-duplicate documents", keep_first_copies),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = cut(stage(spark, docs, sf_dir), "corpus")
    return docs
