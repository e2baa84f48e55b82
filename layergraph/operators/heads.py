"""Replay of graph label logs: heads, versions and the audit of every label event.

Rules per graph (store, graph), events in (seq, event_id) order, copies of an event_id once:

* ``create``: an absent graph comes to exist with no head and version 0; else 'exists'.
* ``delete``: an existing graph becomes absent; else 'absent'.
* ``set`` / ``force_set``: 'absent' if the graph does not exist, 'unknown_layer' if the layer is
  null or not valid, 'wrong_version' if an expected version is given and differs; a plain
  ``set`` is also 'not_descendant' when there is a head and the layer is not a proper
  descendant of it.  Applied sets move the head and add one to the version; the move is
  'first' (no head before), 'fast_forward' (old head in the new stack) or 'forced'.
* Any other event word is rejected as 'bad_event'.

The outcome of an event depends on the head and version left by the earlier ones, so the log
is replayed as a fold.  Events are hash-partitioned by graph and sorted within partitions; one
pass of ``mapInPandas`` streams each partition in order and carries only the current graph's
state (a few scalars), so memory does not grow with the length of a graph's log.  Ancestor
tests use pre-order intervals of the layer forest (:func:`euler_intervals`), two longs per layer.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layergraph.operators.lineage import Lineage, broadcast_if_small, euler_intervals

AUDIT_SCHEMA = (
    "event_id long, store string, graph string, seq long, event string, layer_id string, "
    "outcome string, move string, version long, epoch long, exists_after boolean, head_after string, "
    "last boolean"
)


class HeadState(NamedTuple):
    """A graph after some of its events; ``tin`` and ``tout`` are the head's pre-order interval."""

    exists: bool = False
    head: str | None = None
    tin: int | None = None
    tout: int | None = None
    version: int = 0


def judge(
    state: HeadState, event: str, layer_id: str | None, tin: int | None, tout: int | None, expected: int | None
) -> tuple[str, str | None, HeadState]:
    """Outcome and move of one event, and the graph after it.  ``tin`` is None unless the layer is valid."""
    if event == "create":
        return ("exists", None, state) if state.exists else ("applied", None, HeadState(exists=True))
    if event == "delete":
        return ("applied", None, HeadState()) if state.exists else ("absent", None, state)
    if event not in ("set", "force_set"):
        return "bad_event", None, state
    if not state.exists:
        return "absent", None, state
    if layer_id is None or tin is None:
        return "unknown_layer", None, state
    if expected is not None and expected != state.version:
        return "wrong_version", None, state
    under = state.head is not None and state.tin <= tin <= state.tout
    if event == "set" and state.head is not None and (not under or layer_id == state.head):
        return "not_descendant", None, state
    move = "first" if state.head is None else "fast_forward" if under else "forced"
    return "applied", move, HeadState(True, layer_id, tin, tout, state.version + 1)


def whole(value) -> int | None:
    """A number of a pandas row as int, or None if it is missing."""
    return None if pd.isna(value) else int(value)


def _replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    key, state, epoch, pending = None, HeadState(), 0, None
    for pdf in batches:
        out: list[dict] = []
        for row in pdf.itertuples(index=False):
            if (row.store, row.graph) != key:
                if pending is not None:
                    pending["last"] = True
                key, state, epoch = (row.store, row.graph), HeadState(), 0
            if pending is not None:
                out.append(pending)
            outcome, move, state = judge(
                state, row.event, row.layer_id, whole(row.tin), whole(row.tout), whole(row.expected_version)
            )
            epoch += row.event == "create" and outcome == "applied"
            pending = {
                "event_id": row.event_id, "store": row.store, "graph": row.graph, "seq": row.seq,
                "event": row.event, "layer_id": row.layer_id, "outcome": outcome, "move": move,
                "version": state.version if state.exists else None, "epoch": epoch, "exists_after": state.exists,
                "head_after": state.head, "last": False,
            }
        if out:
            yield pd.DataFrame(out, columns=list(pending.keys()))
    if pending is not None:
        pending["last"] = True
        yield pd.DataFrame([pending])


def replay_heads(events: DataFrame, lineage: Lineage) -> DataFrame:
    """The audit of every distinct label event (see the module rules), with the state after it.

    Columns: event_id, store, graph, seq, event, layer_id, outcome, move, version (null while the
    graph is absent), epoch (number of applied creates so far), exists_after, head_after, last.
    """
    intervals = broadcast_if_small(euler_intervals(lineage), lineage.n_layers)
    ordered = (
        events.dropDuplicates(["event_id"])
        .join(intervals, "layer_id", "left")
        .repartition("store", "graph")
        .sortWithinPartitions("store", "graph", "seq", "event_id")
    )
    return ordered.mapInPandas(_replay, AUDIT_SCHEMA).withColumn(
        "version", F.col("version").cast("long")
    )


def final_states(audit: DataFrame) -> DataFrame:
    """store, graph, head (layer or null), version, epoch of every graph that exists at the end."""
    return audit.where(F.col("last") & F.col("exists_after")).select(
        "store", "graph", F.col("head_after").alias("layer_id"), "version", "epoch"
    )


def heads_after(audit: DataFrame, last_seq: int | None = None) -> DataFrame:
    """store, graph, layer_id of every graph that has a head after its events up to ``last_seq``."""
    seen = audit if last_seq is None else audit.where(F.col("seq") <= last_seq)
    state = F.max_by(F.struct("exists_after", "head_after"), F.struct("seq", "event_id"))
    states = seen.groupBy("store", "graph").agg(state.alias("state")).where("state.exists_after AND state.head_after IS NOT NULL")
    return states.select("store", "graph", F.col("state.head_after").alias("layer_id"))


def heads_at_versions(audit: DataFrame, *more: str) -> DataFrame:
    """store, graph, version, layer_id (and more columns) of every applied set since each live graph's last create."""
    live = final_states(audit).select("store", "graph", F.col("epoch").alias("live_epoch"))
    sets = audit.where(F.col("event").isin("set", "force_set") & (F.col("outcome") == "applied"))
    return sets.join(live, ["store", "graph"]).where(F.col("epoch") == F.col("live_epoch")).select(
        "store", "graph", "version", "layer_id", *more
    )
