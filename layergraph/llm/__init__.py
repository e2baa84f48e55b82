"""Operators that prepare text corpora and embeddings for training language models.

Each module holds one operator on DataFrames and, below it, the ready-made job
``job(spark, folder) -> DataFrame`` that applies it to the whole table in that folder.
"""
