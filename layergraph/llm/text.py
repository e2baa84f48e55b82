"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: ASCII white space, the only characters that separate words.
GAP = r"[\x20\x09-\x0D]+"
#: Any character of a word.
WORD = r"[^\x20\x09-\x0D]"


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), GAP), lambda w: w != "")


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character unchanged."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(text, upper, upper.lower())


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def whole_row(table: DataFrame) -> Column:
    """All columns of a table as a struct, so that no column can clash with one that an operator adds."""
    return F.struct(*(F.col(f"`{c}`") for c in table.columns))


def read_table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    """Chosen columns of a Parquet table in ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet").select(*columns)
