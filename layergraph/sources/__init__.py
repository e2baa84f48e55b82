"""Readers for the raw tables of a store and for files landed for import."""

from layergraph.sources.tables import read_table, store_tables

__all__ = ["read_table", "store_tables"]
