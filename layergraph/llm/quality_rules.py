"""Rule-based quality filter: a table of thresholds compiled into one projection.

Every measure is a built-in column expression over the whole text, so the filter runs inside the
scan's own stage: no shuffle and no user function.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layergraph.llm.text import GAP, bind, lower_ascii, read_table, whole_row, words

#: Frequent short words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that it was for on are as with be at by this from or an "
    "der die das und ist im den von zu mit sich des auf für nicht ein eine als auch dem "
    "le la les des et en un une du est que qui dans pour par sur au ce pas "
    "el los las de y que se por con su para es una del al lo como más no"
).split()


class Rule(NamedTuple):
    """``low <= part / whole <= high`` must hold for a text to be kept."""

    part: str
    whole: str
    low: float
    high: float


#: Documents outside any of these bounds are rejected.
RULES = (
    Rule("word_chars", "n_words", 2.0, 15.0),
    Rule("n_symbols", "n_words", 0.0, 0.1),
    Rule("n_stop_words", "n_words", 0.02, 1.0),
    Rule("n_dup_lines", "n_lines", 0.0, 0.5),
)

#: Shorter texts, and texts with more than this share of their words in repeated phrases, fail first.
MIN_WORDS, MAX_REPEAT_PERCENT, PHRASE = 50, 50, 3


def repeated_words(tokens: Column, size: int = PHRASE) -> Column:
    """Number of words inside any window of ``size`` words that occurs at least twice.

    Windows are compared by a 64-bit hash.  Sorting (hash, position) pairs puts equal windows side
    by side; each repeated window then covers the words up to the next repeated window's start.
    """
    starts = F.when(F.size(tokens) >= size, F.sequence(F.lit(0), F.size(tokens) - size)).otherwise(
        F.array().cast("array<int>")
    )
    hashed = F.transform(
        starts, lambda i: F.struct(F.xxhash64(*(F.get(tokens, i + k) for k in range(size))).alias("h"), i.alias("i"))
    )

    def repeated(ordered: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(ordered, i)["h"] == x["h"], F.lit(False))
        return F.transform(F.filter(ordered, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["i"])

    def covered(at: Column) -> Column:
        step = F.transform(at, lambda p, i: F.least(F.lit(size), F.coalesce(F.get(at, i + 1) - p, F.lit(size))))
        return F.aggregate(step, F.lit(0).cast("long"), lambda total, n: total + n)

    return bind(F.sort_array(hashed), lambda ordered: bind(F.sort_array(repeated(ordered)), covered))


def measure(documents: DataFrame) -> DataFrame:
    """Add a struct column ``_m`` with the counts the rules use.

    A null text counts as a text without words.  Lines count if they hold a word; a line repeats if
    it equals an earlier one byte for byte.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.regexp_replace(x, GAP, "") != "")
    counts = bind(
        words(text),
        lambda w: bind(
            lines,
            lambda x: F.struct(
                F.size(w).cast("long").alias("n_words"),
                F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
                F.char_length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
                F.size(x).cast("long").alias("n_lines"),
                (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
                F.size(F.filter(w, lambda y: lower_ascii(y).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
                repeated_words(w).alias("n_repeat_words"),
            ),
        ),
    )
    return documents.withColumn("_m", counts)


def verdict(rules: tuple[Rule, ...] = RULES) -> tuple[Column, Column]:
    """The columns ``base_failed`` and ``kept`` over the struct ``_m``."""
    m = F.col("_m")
    failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])
    inside = [(m[r.part] >= r.low * m[r.whole]) & (m[r.part] <= r.high * m[r.whole]) for r in rules]
    return failed, reduce(lambda a, b: a & b, inside, ~failed)


def keep_good(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that pass every rule, with their own columns.

    Null, empty and short texts are rejected; repeated rows are judged alike; null values in other
    columns and extra columns are carried along.
    """
    return measure(documents.select("text", whole_row(documents).alias("row"))).where(verdict(rules)[1]).select("row.*")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict for every document."""
    failed, kept = verdict()
    shown = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return measure(read_table(spark, folder, "documents", "doc_id", "text")).select(
        "doc_id", *(f"_m.{c}" for c in shown), failed.alias("base_failed"), kept.alias("kept"),
        "_m.n_lines", "_m.n_stop_words",
    )
