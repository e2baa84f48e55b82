"""The audit of label events as a stateful stream.

Spark's state store keeps, for every graph, its head and version after the last event, and the events
judged so far with the state after each.  New events are judged from the kept head and version alone.
Only when an event arrives after later ones of its graph are those read back and judged again; their
new verdicts replace the old ones in the output table.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from layergraph.operators.heads import HeadState, judge, whole
from layergraph.operators.lineage import Lineage, euler_intervals
from layergraph.session import cut
from layergraph.sources.tables import EVENT_COLUMNS
from layergraph.streaming.staged import StagedStream, bucket, stream_path

VERDICT_SCHEMA = (
    "event_id long, store string, graph string, seq long, event string, outcome string, move string, version long"
)
_STATE = "exists boolean, head string, head_tin long, head_tout long, version long"
_EVENT = "event string, layer_id string, tin long, tout long, expected long"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class HeadAudit(StatefulProcessor):
    """Judges the events of one graph; places in its log are (seq, event_id)."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getValueState("last", f"seq long, event_id long, {_STATE}")
        self.log = handle.getMapState("log", "seq long, event_id long", f"{_EVENT}, {_STATE}")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        new = {}
        for batch in rows:
            for r in batch.itertuples(index=False):
                place = (int(r.seq), int(r.event_id))
                if place not in new and not self.log.containsKey(place):
                    new[place] = (r.event, r.layer_id, whole(r.tin), whole(r.tout), whole(r.expected_version))
        if not new:
            return
        place, state = (None, HeadState())
        if self.last.exists():
            last = self.last.get()
            place, state = tuple(last[:2]), HeadState(*last[2:])
        if place is not None and min(new) < place:
            state, before = HeadState(), None
            for at, entry in self.log.iterator():
                at = tuple(at)
                if at > min(new):
                    new[at] = tuple(entry[:5])
                elif before is None or at > before:
                    before, state = at, HeadState(*entry[5:])
        verdicts = []
        for place in sorted(new):
            outcome, move, state = judge(state, *new[place])
            self.log.updateValue(place, (*new[place], *state))
            version = state.version if state.exists else None
            verdicts.append((place[1], *key, place[0], new[place][0], outcome, move, version))
        self.last.update((*place, *state))
        out = pd.DataFrame(verdicts, columns=[field.split()[0] for field in VERDICT_SCHEMA.split(", ")])
        yield out.astype({"version": "Int64"})

    def close(self) -> None:
        pass


def audit_stream(
    spark: SparkSession, events_path: str, lineage: Lineage, folder: str | None = None, max_files: int | None = None
) -> StagedStream:
    """Judge all label events at ``events_path`` that no earlier run in ``folder`` has judged.

    Verdicts are kept in the output table, in hash buckets of the graph; each batch rewrites the
    buckets of its graphs.  The stream's checkpoint holds the state, so a run goes on where the last
    one stopped, and a batch that is repeated gives the same verdicts again.
    """
    stream = StagedStream(spark, folder, "head-audit-stream")
    reader = spark.readStream.schema(spark.read.parquet(events_path).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    events = reader.parquet(stream_path(events_path)).select(*EVENT_COLUMNS)
    intervals = cut(euler_intervals(lineage), "intervals")
    judged = (
        events.join(intervals, "layer_id", "left")
        .groupBy("store", "graph")
        .transformWithStateInPandas(HeadAudit(), VERDICT_SCHEMA, "Update", "None")
    )

    def keep(batch: DataFrame, batch_id: int) -> None:
        rows = cut(batch.withColumn("bucket", bucket("store", "graph")), "verdicts")
        if not rows.isEmpty():
            stream.merge(rows, "bucket", rows.select("bucket").distinct(), rows.select("event_id"))

    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    spark.conf.set(provider, ROCKSDB)
    try:
        query = (
            judged.writeStream.outputMode("update")
            .foreachBatch(keep)
            .option("checkpointLocation", stream.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    finally:
        spark.conf.set(provider, before)
    return stream


def read_verdicts(stream: StagedStream) -> DataFrame:
    """The current verdict of every event."""
    return stream.read_output(f"{VERDICT_SCHEMA}, bucket int").drop("bucket")
