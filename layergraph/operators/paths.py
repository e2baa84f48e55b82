"""Nodes connected by a path of a given form.

A form is built from steps with Python operators: ``step("p")`` follows a predicate from subject to
object, ``~`` the other way, ``a / b`` is a followed by b, ``a | b`` either, and ``many(a)`` any number
of times, also none.  Steps are numbered; which step may follow which is all that is needed to walk the
graph and the form together (:func:`connected`).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layergraph.session import cut


@dataclass(frozen=True)
class Path:
    """A form: its steps (predicate, backward), whether it may be empty, and which steps come first, last and after each other."""

    steps: tuple[tuple[str, bool], ...]
    empty: bool
    first: frozenset[int]
    last: frozenset[int]
    after: frozenset[tuple[int, int]]

    def _moved(self, by: int) -> Path:
        return Path(
            self.steps, self.empty, frozenset(i + by for i in self.first), frozenset(i + by for i in self.last),
            frozenset((i + by, j + by) for i, j in self.after),
        )

    def __truediv__(self, other: Path) -> Path:
        then = other._moved(len(self.steps))
        return Path(
            self.steps + then.steps,
            self.empty and then.empty,
            self.first | then.first if self.empty else self.first,
            self.last | then.last if then.empty else then.last,
            self.after | then.after | {(i, j) for i in self.last for j in then.first},
        )

    def __or__(self, other: Path) -> Path:
        also = other._moved(len(self.steps))
        return Path(
            self.steps + also.steps, self.empty or also.empty, self.first | also.first, self.last | also.last, self.after | also.after
        )

    def __invert__(self) -> Path:
        turned = tuple((predicate, not backward) for predicate, backward in self.steps)
        return Path(turned, self.empty, self.last, self.first, frozenset((j, i) for i, j in self.after))


def step(predicate: str) -> Path:
    """One triple with this predicate, from subject to object."""
    one = frozenset([0])
    return Path(((predicate, False),), False, one, one, frozenset())


def many(path: Path) -> Path:
    """The path any number of times; none leads from each node to itself."""
    return Path(path.steps, True, path.first, path.last, path.after | {(i, j) for i in path.last for j in path.first})


def connected(triples: DataFrame, path: Path, keys: Sequence[str] = ()) -> DataFrame:
    """Distinct (*keys, start, end) such that the path leads from start to end, within equal ``keys``.

    ``triples`` has keys, subject, predicate, object_kind and object; only nodes count.  The search runs
    backward from the last steps, so it only follows what leads to an end.  A row says that from a node,
    about to take a certain step, the rest of the path leads to an end; each round extends the rows found
    in the round before and keeps those not seen yet, so rings in the graph end by themselves.
    """
    keys, spark = list(keys), triples.sparkSession
    table = [(i, predicate, backward, i in path.first, i in path.last) for i, (predicate, backward) in enumerate(path.steps)]
    steps = F.broadcast(spark.createDataFrame(table, "step int, predicate string, backward boolean, first boolean, last boolean"))
    nodes = triples.where("object_kind = 'node'")
    turned = lambda a, b: F.when(F.col("backward"), F.col(b)).otherwise(F.col(a))
    edges = cut(
        nodes.join(steps, "predicate").select(*keys, "step", "first", "last", turned("subject", "object").alias("start"), turned("object", "subject").alias("over")).distinct(),
        "path-steps",
    )
    order = F.broadcast(spark.createDataFrame(sorted(path.after), "step int, next int"))
    rows = [*keys, "step", "start", "end"]
    rounds = [cut(edges.where("last").withColumnRenamed("over", "end").select(*rows), "path-round")]
    while not rounds[-1].isEmpty():
        ahead = rounds[-1].select(*keys, F.col("step").alias("next"), F.col("start").alias("over"), "end")
        found = edges.join(order, "step").join(ahead, [*keys, "next", "over"]).select(*rows).distinct()
        seen = reduce(DataFrame.unionByName, rounds)
        rounds.append(cut(found.join(seen, rows, "left_anti"), "path-round"))
    firsts = F.broadcast(spark.createDataFrame([(i,) for i in sorted(path.first)], "step int"))
    pairs = reduce(DataFrame.unionByName, rounds).join(firsts, "step").select(*keys, "start", "end")
    if path.empty:
        ends = triples.select(*keys, F.col("subject").alias("node")).unionByName(nodes.select(*keys, F.col("object").alias("node")))
        pairs = pairs.unionByName(ends.select(*keys, F.col("node").alias("start"), F.col("node").alias("end")))
    return pairs.distinct()
