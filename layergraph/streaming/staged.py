"""Incremental commit and head tracking as Structured Streaming queries.

All three streams share one pattern:

* The source tables (``layer_ops``, ``layer_commits``, ``head_events``) are read with
  ``readStream`` and unioned into one stream with a column per table, which holds its rows, so
  one micro-batch sees every table's new rows together.
* ``foreachBatch`` first *stages* the batch: each table's rows are written to
  ``<stage>/<table>.parquet/batch=<id>``.  A batch that is replayed after a restart overwrites
  its own folder, and the stream's checkpoint records finished batches, so staging neither loses
  nor doubles rows.  Repeated rows inside the tables are handled by the jobs themselves (copies
  share an id).
* The staging folder has the layout of a store, so the ordinary batch job runs over it.  Its
  result is then written to the output table only for the partitions the batch can have changed
  (dynamic partition overwrite), which is the upsert: changes are partitioned by layer, head
  tables by a hash bucket of (store, graph).

Work per batch follows what the batch touches, not the length of the history:

* Staged operations are partitioned by a hash bucket of their triple.  Kept changes of a triple
  depend only on that triple's operations along a stack, so a batch recomputes just the triples
  it carries (plus all triples of layers whose commit row arrives in it, since those layers
  become valid only now), and reads only their buckets: the touched bucket numbers (at most
  ``TRIPLE_BUCKETS`` values) become a partition filter on the staged scan.  Only layers named by
  the batch and their descendants can change.  The changes table is partitioned by a hash
  bucket of the layer (a folder per layer would not survive billions of layers); the result is
  merged into the buckets of the changed layers.
* Head tables are partitioned by a hash bucket of (store, graph).  Only graphs with new label
  events, or whose head lies below a changed layer, are recomputed; a head's state is read
  from the maintained changes table for the layers of its stack alone.

Late rows are simply part of a later batch and touch what they change, so the final output
equals the batch job over the whole tables.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layergraph import TRIPLE
from layergraph.operators import heads as label_log
from layergraph.operators import history
from layergraph.operators.lineage import broadcast_if_small
from layergraph.operators.publish import layer_bucket
from layergraph.plans.context import StoreJob
from layergraph.sources.tables import OPS_COLUMNS
from layergraph.session import cut, read_or_empty, scratch_path

BUCKETS = 64
TRIPLE_BUCKETS = 256


def stream_path(path: str) -> str:
    """A path a file stream source accepts: folders as they are, one file as a glob naming it."""
    if path.endswith(".parquet") and not path.endswith("/"):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def _all_rows(spark: SparkSession, sources: dict[str, str], schemas: dict, max_files: int | None) -> DataFrame:
    """One stream of all tables' rows: each row is a struct in its table's column, the others are null."""
    streams = []
    for table, path in sources.items():
        reader = spark.readStream.schema(schemas[table])
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        columns = [F.struct("*").alias(t) if t == table else F.lit(None).cast(schemas[t]).alias(t) for t in sources]
        streams.append(reader.parquet(stream_path(path)).select(*columns))
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out


def bucket(*cols: str):
    return F.pmod(F.xxhash64(*cols), F.lit(BUCKETS)).cast("int")


def triple_hash() -> Column:
    return F.xxhash64(*TRIPLE)


def triple_bucket():
    return F.pmod(triple_hash(), F.lit(TRIPLE_BUCKETS)).cast("int")


class StagedStream:
    """Folders of one streaming job: staging store, output table and stream checkpoint."""

    def __init__(self, spark: SparkSession, folder: str | None = None, name: str = "stream"):
        self.spark = spark
        self.folder = folder or scratch_path(spark, name)
        self.stage = f"{self.folder}/stage"
        self.output = f"{self.folder}/output"
        self.checkpoint = f"{self.folder}/checkpoint"

    def stage_batch(self, batch: DataFrame, batch_id: int, schemas: dict) -> dict[str, DataFrame]:
        """Write the batch's rows per table; returns the staged rows of this batch per table.

        The batch is read from its files for each table and never held, so a task's work is bounded by
        the size of a file split.
        """
        staged = {}
        for table in schemas:
            rows = batch.where(F.col(table).isNotNull()).select(f"{table}.*")
            if table == "layer_ops":
                rows = rows.withColumn("tb", triple_bucket())
            if rows.isEmpty():
                # nothing to stage: the table's files, and so the shared layer registry, stay as they are
                staged[table] = self.spark.createDataFrame([], rows.schema)
                continue
            path = f"{self.stage}/{table}.parquet/batch={batch_id}"
            if table == "layer_ops":
                rows.hint("rebalance", "tb").write.mode("overwrite").partitionBy("tb").parquet(path)
            else:
                rows.write.mode("overwrite").parquet(path)
            # read back with the written schema: an empty batch leaves no file to infer it from
            staged[table] = self.spark.read.schema(rows.schema).parquet(path)
        return staged

    def upsert(self, result: DataFrame, partition_cols: Sequence[str], path: str | None = None) -> None:
        (
            result.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_cols)
            .parquet(path or self.output)
        )

    def merge(
        self,
        new_rows: DataFrame,
        partition_col: str,
        partitions: DataFrame,
        replaced_keys: DataFrame,
        path: str | None = None,
        scope: DataFrame | None = None,
    ) -> None:
        """Rewrite ``partitions`` of a table: old rows whose key is not in ``replaced_keys``, plus
        ``new_rows``.  With ``scope`` (a frame of one column), an old row is replaced only when
        it also lies in the scope, so rows of other scopes sharing a partition stay.  A key named
        ``triple`` is the hash of the row's triple.

        Every rewritten partition also gets one marker row (``live`` false, other columns null),
        so a partition whose rows all went away is still overwritten, never left stale; readers
        keep ``live`` rows.  The merged rows are written to a new table first, so the rewrite
        never reads the files it replaces.
        """
        path = path or self.output
        keys = replaced_keys.columns
        fresh = new_rows.withColumn("live", F.lit(True))
        old = self.read_table(path, fresh).where("live").join(partitions, partition_col, "left_semi")
        if "triple" in keys:
            old = old.withColumn("triple", triple_hash())
        hit = old.join(replaced_keys.withColumn("_key", F.lit(True)), keys, "left")
        if scope is not None:
            hit = hit.join(scope.withColumn("_scope", F.lit(True)), scope.columns, "left")
            replaced = F.coalesce(F.col("_key") & F.col("_scope"), F.lit(False))
        else:
            replaced = F.coalesce(F.col("_key"), F.lit(False))
        kept = hit.where(~replaced)
        markers = partitions.select(
            *[
                F.col(c) if c == partition_col else F.lit(None).cast(t).alias(c)
                for c, t in ((f.name, f.dataType) for f in fresh.schema.fields)
            ]
        ).withColumn("live", F.lit(False))
        columns = fresh.columns
        merged = cut(kept.select(*columns).unionByName(fresh).unionByName(markers.select(*columns)), "merge")
        self.upsert(merged, [partition_col], path)

    def read_table(self, path: str, like: DataFrame) -> DataFrame:
        """The table at ``path`` read with the schema of ``like`` (partition values stay text,
        never re-typed by inference); empty before the first write."""
        return read_or_empty(self.spark, path, like.schema)

    def read_live(self, path: str, schema: str) -> DataFrame:
        """Live rows of a merged table (an empty frame of ``schema`` before the first write)."""
        like = self.spark.createDataFrame([], f"{schema}, live boolean")
        return self.read_table(path, like).where("live").drop("live")

    def seed(self, schemas: dict) -> None:
        """Give every staged table one empty file with its schema (in ``batch=-1``), so the
        staging store can be read before a table's first rows arrive."""
        for table, schema in schemas.items():
            empty = self.spark.createDataFrame([], schema)
            path = f"{self.stage}/{table}.parquet/batch=-1"
            if table == "layer_ops":
                path = f"{path}/tb=0"
            empty.coalesce(1).write.mode("overwrite").parquet(path)

    def run(
        self,
        sources: dict[str, str],
        on_batch: Callable[[dict[str, DataFrame], int], None],
        max_files: int | None = None,
    ) -> None:
        """Process everything the sources hold now (and resume from the checkpoint if any)."""
        schemas = {t: self.spark.read.parquet(p).schema for t, p in sources.items()}
        self.seed(schemas)

        def handle(batch: DataFrame, batch_id: int) -> None:
            staged = self.stage_batch(batch, batch_id, schemas)
            on_batch(staged, batch_id)

        query = (
            _all_rows(self.spark, sources, schemas, max_files)
            .writeStream.foreachBatch(handle)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def read_output(self, schema: str) -> DataFrame:
        return self.read_live(self.output, schema)


def _staged_job(stream: StagedStream, sources: dict[str, str], static: dict[str, str]) -> StoreJob:
    overrides = {t: f"{stream.stage}/{t}.parquet" for t in sources}
    overrides.update(static)
    return StoreJob(stream.spark, stream.stage, overrides=overrides)


def _touched_layers(job: StoreJob, staged: dict[str, DataFrame]) -> DataFrame:
    """Valid layers whose changes a batch can alter: layers it names, and their descendants."""
    named = None
    for table in ("layer_ops", "layer_commits"):
        if table in staged:
            ids = staged[table].select("layer_id").distinct()
            named = ids if named is None else named.unionByName(ids).distinct()
    return (
        job.lineage.closure.join(named.withColumnRenamed("layer_id", "ancestor_id"), "ancestor_id")
        .select("layer_id")
        .distinct()
    )


CHANGES_SCHEMA = (
    "layer_id string, is_add tinyint, subject string, predicate string, object_kind string, object string, "
    "layer_bucket int"
)
CHANGES_COLUMNS = ["is_add", *TRIPLE, "layer_id"]


def commit_batch(stream: StagedStream, job: StoreJob, staged: dict[str, DataFrame], path: str) -> DataFrame:
    """Bring the changes table at ``path`` up to date with one staged batch.

    Returns the valid layers whose changes may have changed (named layers and descendants).
    """
    touched = _touched_layers(job, staged)
    new_layers = job.lineage.closure.join(
        staged["layer_commits"].select(F.col("layer_id").alias("ancestor_id")).distinct(), "ancestor_id"
    ).select("layer_id").distinct()
    ops = job.tables.ops(["layer_id", *TRIPLE, "tb"])
    # Triples are named by their hashes: one that shares its hash with a touched triple is worked out
    # again and replaced as a whole too.
    keys = (
        staged["layer_ops"].select("tb", *TRIPLE)
        .unionByName(ops.join(new_layers, "layer_id", "left_semi").select("tb", *TRIPLE))
        .dropna()
        .select("tb", triple_hash().alias("triple"))
        .distinct()
    )
    keys = cut(keys, "touched-triples")
    # at most TRIPLE_BUCKETS numbers: the scan reads only the touched buckets' folders
    buckets = [r["tb"] for r in keys.select("tb").distinct().collect()]
    staged_ops = job.tables.ops([*OPS_COLUMNS, "tb"]).where(F.col("tb").isin(buckets))
    if ops.count() == staged["layer_ops"].count():
        relevant = staged_ops.drop("tb")  # all operations came with this batch
    else:
        relevant = staged_ops.withColumn("triple", triple_hash()).join(keys.select("triple"), "triple", "left_semi").drop("tb", "triple")
    changes = history.commit_all(relevant, job.lineage, job.layout).join(touched, "layer_id", "left_semi")
    rows = changes.select(*CHANGES_COLUMNS).withColumn("layer_bucket", layer_bucket(F.col("layer_id")))
    buckets = touched.select(layer_bucket(F.col("layer_id")).alias("layer_bucket")).distinct()
    stream.merge(rows, "layer_bucket", buckets, keys.select("triple"), path, scope=touched)
    return touched


def quarantine_batch(stream: StagedStream, staged: dict[str, DataFrame], batch_id: int) -> None:
    """Write the batch's operation rows that can never be committed (bad op word, bad object
    kind, null term) to ``quarantine/layer_ops/batch=<id>``; a replayed batch overwrites it."""
    always = F.lit(True)
    reason = history.op_reason(always, always)
    rejected = staged["layer_ops"].withColumn("reason", reason).where(F.col("reason").isNotNull())
    rejected.select("op_id", "layer_id", "reason").write.mode("overwrite").parquet(
        f"{stream.folder}/quarantine/layer_ops/batch={batch_id}"
    )


def current_quarantine(stream: StagedStream) -> DataFrame:
    """Every staged operation that cannot be committed now, with its reason, judged as the
    batch validation does (operations of layers without a valid ancestry are included; they
    leave the quarantine once their commit rows arrive)."""
    job = _staged_job(stream, {"layer_ops": "", "layer_commits": ""}, {})
    return history.quarantine_ops(job.ops(), job.commits(), job.lineage)


def commit_stream(
    spark: SparkSession, ops_path: str, commits_path: str, folder: str | None = None, max_files: int | None = None
) -> StagedStream:
    """Commit layers as operation and commit rows arrive; kept changes partitioned by layer.

    Each batch also writes its never-committable rows to the quarantine (see
    :func:`quarantine_batch` and :func:`current_quarantine`).
    """
    stream = StagedStream(spark, folder, "commit-stream")
    sources = {"layer_ops": ops_path, "layer_commits": commits_path}

    def on_batch(staged: dict[str, DataFrame], batch_id: int) -> None:
        quarantine_batch(stream, staged, batch_id)
        commit_batch(stream, _staged_job(stream, sources, {}), staged, stream.output)

    stream.run(sources, on_batch, max_files)
    return stream


def read_changes(stream: StagedStream) -> DataFrame:
    return stream.read_output(CHANGES_SCHEMA).select("layer_id", F.col("is_add").cast("tinyint"), *TRIPLE)


HEADS_SCHEMA = "store string, graph string, layer_id string, version bigint, bucket int"
GRAPH = ["store", "graph"]


def _versions(job: StoreJob, graphs: DataFrame) -> DataFrame:
    """Head and version of the given graphs, replaying only their label events."""
    events = job.tables.head_events().join(graphs, GRAPH, "left_semi")
    final = label_log.final_states(label_log.replay_heads(events, job.lineage))
    return final.select(*GRAPH, "layer_id", "version", bucket(*GRAPH).alias("bucket"))


def heads_batch(stream: StagedStream, job: StoreJob, staged: dict[str, DataFrame], path: str) -> DataFrame:
    """Bring the heads table at ``path`` up to date; returns the graphs that were replayed.

    These are the graphs with new events, and those with an event that names a layer which the
    batch's commit rows made known or valid: such an event had to be rejected until now.
    """
    new_layers = job.lineage.closure.join(
        staged["layer_commits"].select(F.col("layer_id").alias("ancestor_id")).distinct(), "ancestor_id"
    ).select("layer_id").distinct()
    waiting = job.tables.head_events().join(new_layers, "layer_id", "left_semi").select(*GRAPH)
    graphs = cut(staged["head_events"].select(*GRAPH).unionByName(waiting).distinct(), "touched-graphs")
    touched_buckets = graphs.select(bucket(*GRAPH).alias("bucket")).distinct()
    stream.merge(_versions(job, graphs), "bucket", touched_buckets, graphs, path)
    return graphs


def heads_stream(
    spark: SparkSession, events_path: str, commits_path: str, folder: str | None = None, max_files: int | None = None
) -> StagedStream:
    """Keep (store, graph) -> head layer and version current as label events arrive.

    Only graphs with new events, or with events on newly committed layers, are replayed (their
    whole log, in seq order); their rows are merged into the bucket partitions of the heads table.
    """
    stream = StagedStream(spark, folder, "heads-stream")
    sources = {"head_events": events_path, "layer_commits": commits_path}

    def on_batch(staged: dict[str, DataFrame], batch_id: int) -> None:
        heads_batch(stream, _staged_job(stream, sources, {}), staged, stream.output)

    stream.run(sources, on_batch, max_files)
    return stream


def read_heads(stream: StagedStream) -> DataFrame:
    return stream.read_output(HEADS_SCHEMA).select("store", "graph", "layer_id", F.col("version").cast("long"))


SNAPSHOTS_SCHEMA = (
    "store string, graph string, layer_id string, subject string, predicate string, object_kind string, "
    "object string, bucket int"
)


def head_states(changes: DataFrame, heads: DataFrame, job: StoreJob) -> DataFrame:
    """Visible triples at each given head, from a kept-changes table (layer_id, is_add, triple).

    Only the layers of the heads' stacks are read; a triple is visible when its kept changes
    along the stack add up to one (they alternate, starting with an add).
    """
    head_layers = heads.select(F.col("layer_id").alias("at_layer")).distinct()
    stacks = job.lineage.closure.join(
        broadcast_if_small(head_layers), F.col("layer_id") == F.col("at_layer")
    ).select("at_layer", F.col("ancestor_id").alias("layer_id"))
    per_head = (
        changes.join(stacks, "layer_id")
        .groupBy("at_layer", *TRIPLE)
        .agg(F.sum(F.when(F.col("is_add") == 1, 1).otherwise(-1)).alias("balance"))
        .where(F.col("balance") == 1)
    )
    return heads.join(per_head, heads["layer_id"] == per_head["at_layer"]).select(
        *GRAPH, "layer_id", *TRIPLE, "bucket"
    )


def advanced_states(
    changes: DataFrame, moves: DataFrame, old_states: DataFrame, job: StoreJob
) -> DataFrame:
    """New states of graphs whose head moved forward, from their old states and net changes.

    ``moves`` holds store, graph, old_layer (the previous head, an ancestor of the new one),
    layer_id (the new head), bucket.  Only the layers between the two heads are read: per
    triple, their kept changes alternate, so their sum is +1 (net addition), -1 (net removal) or
    0 (no net change).
    """
    closure = job.lineage.closure
    old_depth = closure.where(F.col("layer_id") == F.col("ancestor_id")).select(
        F.col("layer_id").alias("old_layer"), F.col("ancestor_depth").alias("old_depth")
    )
    segment = (
        moves.join(old_depth, "old_layer")
        .join(closure.withColumnRenamed("ancestor_id", "seg_layer"), "layer_id")
        .where(F.col("ancestor_depth") > F.col("old_depth"))
        .select(*GRAPH, "seg_layer")
    )
    net = (
        changes.join(segment, changes["layer_id"] == segment["seg_layer"])
        .groupBy(*GRAPH, *TRIPLE)
        .agg(F.sum(F.when(F.col("is_add") == 1, 1).otherwise(-1)).alias("net"))
        .where(F.col("net") != 0)
    )
    old = old_states.join(moves.select(*GRAPH), GRAPH, "left_semi").select(*GRAPH, *TRIPLE)
    kept = old.join(net.where(F.col("net") < 0).select(*GRAPH, *TRIPLE), [*GRAPH, *TRIPLE], "left_anti")
    added = net.where(F.col("net") > 0).select(*GRAPH, *TRIPLE)
    return (
        kept.unionByName(added)
        .join(moves.select(*GRAPH, "layer_id", "bucket"), GRAPH)
        .select(*GRAPH, "layer_id", *TRIPLE, "bucket")
    )


def head_snapshots_stream(
    spark: SparkSession,
    ops_path: str,
    commits_path: str,
    events_path: str,
    folder: str | None = None,
    max_files: int | None = None,
) -> StagedStream:
    """Keep the visible state at every graph's head as commits and head moves arrive.

    Each batch updates a kept-changes table (as the commit stream does) and a heads table (as
    the heads stream does).  A graph is touched when it has new label events or its head's
    ancestry holds a layer whose changes changed.  A touched graph whose head moved forward
    (the old head is an ancestor of the new one and nothing in the old head's ancestry changed)
    gets its old state merged with the net changes of the layers in between; any other touched
    graph is rebuilt from the changes of its head's stack.  The rows of touched graphs are then
    merged into the bucket partitions of the state table.
    """
    stream = StagedStream(spark, folder, "head-snapshots-stream")
    sources = {"layer_ops": ops_path, "layer_commits": commits_path, "head_events": events_path}
    changes_path, heads_path = f"{stream.folder}/changes", f"{stream.folder}/heads"

    def on_batch(staged: dict[str, DataFrame], batch_id: int) -> None:
        job = _staged_job(stream, sources, {})
        # The head a stored state belongs to is read from the state itself: after a stop between
        # the writes of heads and states, the heads table is already ahead.
        before = cut(
            stream.read_live(stream.output, SNAPSHOTS_SCHEMA).select(*GRAPH, "layer_id").distinct(), "heads-before"
        )
        layers = commit_batch(stream, job, staged, changes_path)
        by_event = heads_batch(stream, job, staged, heads_path)
        heads = stream.read_live(heads_path, HEADS_SCHEMA).where(F.col("layer_id").isNotNull())
        # graphs whose head's ancestry holds a changed layer
        changed_stacks = job.lineage.closure.join(
            layers.withColumnRenamed("layer_id", "ancestor_id"), "ancestor_id"
        ).select("layer_id").distinct()
        by_layer = heads.join(changed_stacks, "layer_id", "left_semi").select(*GRAPH)
        graphs = cut(by_event.unionByName(by_layer).distinct(), "touched-graphs")
        touched_heads = heads.join(graphs, GRAPH, "left_semi")
        # forward moves of graphs whose old state is still valid
        stale = before.join(changed_stacks, "layer_id", "left_semi").select(*GRAPH)
        ancestry = job.lineage.closure.select(
            "layer_id", F.col("ancestor_id").alias("old_layer")
        )
        moves = cut(
            touched_heads.join(before.select(*GRAPH, F.col("layer_id").alias("old_layer")), GRAPH)
            .join(ancestry, ["layer_id", "old_layer"], "left_semi")
            .join(stale, GRAPH, "left_anti"),
            "forward-moves",
        )
        rebuilt = touched_heads.join(moves.select(*GRAPH), GRAPH, "left_anti")
        changes = stream.read_live(changes_path, CHANGES_SCHEMA)
        old_states = stream.read_live(stream.output, SNAPSHOTS_SCHEMA)
        states = head_states(changes, rebuilt, job).unionByName(
            advanced_states(changes, moves, old_states, job)
        )
        buckets = graphs.select(bucket(*GRAPH).alias("bucket")).distinct()
        stream.merge(states, "bucket", buckets, graphs)

    stream.run(sources, on_batch, max_files)
    return stream


def read_head_snapshots(stream: StagedStream) -> DataFrame:
    return stream.read_output(SNAPSHOTS_SCHEMA).select("store", "graph", "layer_id", *TRIPLE)
