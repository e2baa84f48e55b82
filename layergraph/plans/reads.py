"""Read jobs: the visible state of a layer and triple patterns over it.

Constants of the registered pattern jobs are taken from the target layer's visible state: the
most frequent subject, predicate, object, pair ... (ties: smallest in byte order), so the jobs
always ask for something that exists.  Each job is one Spark plan; the pattern filter lands in
the Parquet scan of ``layer_ops`` as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layergraph import TRIPLE
from layergraph.operators import patterns
from layergraph.operators.algebra import stack_changes
from layergraph.plans.changes import commit_changes, output_store
from layergraph.plans.context import StoreJob
from layergraph.plans.store_sql import with_store


def most_frequent(df: DataFrame, *cols: str) -> tuple | None:
    """The most frequent combination of ``cols`` in ``df`` (ties: smallest values)."""
    row = df.groupBy(*cols).count().orderBy(F.col("count").desc(), *cols).first()
    return None if row is None else tuple(row[c] for c in cols)


def _top_sql(source: str, cols: str) -> str:
    return f"(SELECT {cols} FROM {source} GROUP BY ALL ORDER BY count(*) DESC, {cols} LIMIT 1)"


def snapshot(spark: SparkSession, root: str, layer: str | None = None) -> DataFrame:
    """All triples visible in a layer (the target layer unless given), its whole ancestry applied."""
    job = StoreJob(spark, root, layer=layer)
    return job.snapshot(job.target)


def pattern(
    spark: SparkSession,
    root: str,
    layer: str | None = None,
    subject: str | None = None,
    predicate: str | None = None,
    object_kind: str | None = None,
    obj: str | None = None,
) -> DataFrame:
    """Visible triples of a layer (the target layer unless given) that have all the given terms."""
    return patterns.match(snapshot(spark, root, layer), subject, predicate, object_kind, obj)


def committed_snapshot(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The target layer's triples as read from a store that its whole history was committed to.

    Only the buckets that hold layers of the target's ancestry are opened.
    """
    store = output_store(spark, out, "committed-store")
    commit_changes(spark, root, store)
    return snapshot(spark, store)


SNAPSHOT_SQL = with_store("SELECT * FROM target_state")


def _pattern(spark, root, *cols: str, **fixed) -> DataFrame:
    job = StoreJob(spark, root)
    state = job.snapshot(job.target)
    pick = most_frequent(state, *cols)
    if pick is None:
        return state.limit(0)
    binding = dict(zip(cols, pick))
    return patterns.match(
        state,
        subject=binding.get("subject"),
        predicate=binding.get("predicate"),
        object_kind=binding.get("object_kind"),
        obj=binding.get("object"),
    )


def _pattern_sql(cols: list[str]) -> str:
    top = _top_sql("target_state", ", ".join(cols))
    cond = " AND ".join(f"{c} = (SELECT {c} FROM {top})" for c in cols)
    return with_store(f"SELECT * FROM target_state WHERE {cond}")


def pattern_s(spark: SparkSession, root: str) -> DataFrame:
    """Visible triples of the target layer with its most frequent subject."""
    return _pattern(spark, root, "subject")


PATTERN_S_SQL = _pattern_sql(["subject"])


def pattern_p(spark: SparkSession, root: str) -> DataFrame:
    """Visible triples of the target layer with its most frequent predicate."""
    return _pattern(spark, root, "predicate")


PATTERN_P_SQL = _pattern_sql(["predicate"])


def pattern_o(spark: SparkSession, root: str) -> DataFrame:
    """Visible triples of the target layer with its most frequent tagged object."""
    return _pattern(spark, root, "object_kind", "object")


PATTERN_O_SQL = _pattern_sql(["object_kind", "object"])


def pattern_sp(spark: SparkSession, root: str) -> DataFrame:
    """Objects of the most frequent (subject, predicate) pair of the target layer."""
    return _pattern(spark, root, "subject", "predicate")


PATTERN_SP_SQL = _pattern_sql(["subject", "predicate"])


def pattern_so(spark: SparkSession, root: str) -> DataFrame:
    """Predicates linking the most frequent (subject, tagged object) pair of the target layer."""
    return _pattern(spark, root, "subject", "object_kind", "object")


PATTERN_SO_SQL = _pattern_sql(["subject", "object_kind", "object"])


def pattern_po(spark: SparkSession, root: str) -> DataFrame:
    """Subjects of the most frequent (predicate, tagged object) pair of the target layer."""
    return _pattern(spark, root, "predicate", "object_kind", "object")


PATTERN_PO_SQL = _pattern_sql(["predicate", "object_kind", "object"])


def pattern_spo(spark: SparkSession, root: str) -> DataFrame:
    """Existence test of one exact triple: the smallest visible triple of the target layer."""
    job = StoreJob(spark, root)
    state = job.snapshot(job.target)
    row = state.orderBy(*TRIPLE).first()
    if row is None:
        return state.limit(0)
    return patterns.match(state, row["subject"], row["predicate"], row["object_kind"], row["object"])


PATTERN_SPO_SQL = with_store(
    "SELECT * FROM target_state WHERE (subject, predicate, object_kind, object) = "
    "(SELECT (subject, predicate, object_kind, object) FROM target_state "
    "ORDER BY subject, predicate, object_kind, object LIMIT 1)"
)


def pattern_value_only(spark: SparkSession, root: str) -> DataFrame:
    """Literal-valued triples for the (subject, predicate) pair with the most literals."""
    job = StoreJob(spark, root)
    state = job.snapshot(job.target)
    values = state.where(F.col("object_kind") == "value")
    pick = most_frequent(values, "subject", "predicate")
    if pick is None:
        return values.limit(0)
    return patterns.match(values, subject=pick[0], predicate=pick[1])


PATTERN_VALUE_ONLY_SQL = with_store(
    "SELECT * FROM target_state WHERE object_kind = 'value' AND (subject, predicate) = "
    + "(SELECT (subject, predicate) FROM "
    + _top_sql("(SELECT * FROM target_state WHERE object_kind = 'value')", "subject, predicate")
    + ")"
)


def pattern_self_loop(spark: SparkSession, root: str) -> DataFrame:
    """Visible triples of the target layer whose object node is their own subject."""
    job = StoreJob(spark, root)
    return patterns.self_loops(job.snapshot(job.target))


PATTERN_SELF_LOOP_SQL = with_store(
    "SELECT * FROM target_state WHERE object_kind = 'node' AND object = subject"
)


def _own_changes(job: StoreJob, is_add: int) -> DataFrame:
    stack = job.stack(job.target)
    changes = stack_changes(job.ops(), stack)
    return changes.where((F.col("depth") == len(stack)) & (F.col("is_add") == is_add)).select(*TRIPLE)


def pattern_additions(spark: SparkSession, root: str) -> DataFrame:
    """The target layer's own kept additions with its most added predicate."""
    job = StoreJob(spark, root)
    own = _own_changes(job, 1)
    pick = most_frequent(own, "predicate")
    return own.limit(0) if pick is None else patterns.match(own, predicate=pick[0])


def pattern_removals(spark: SparkSession, root: str) -> DataFrame:
    """The target layer's own kept removals with its most removed predicate."""
    job = StoreJob(spark, root)
    own = _own_changes(job, 0)
    pick = most_frequent(own, "predicate")
    return own.limit(0) if pick is None else patterns.match(own, predicate=pick[0])


def _own_sql(is_add: int) -> str:
    own = (
        f"(SELECT subject, predicate, object_kind, object FROM kept "
        f"WHERE layer_id = (SELECT layer_id FROM target) AND is_add = {is_add})"
    )
    return with_store(
        f"SELECT * FROM {own} WHERE predicate = (SELECT predicate FROM {_top_sql(own, 'predicate')})"
    )


PATTERN_ADDITIONS_SQL = _own_sql(1)
PATTERN_REMOVALS_SQL = _own_sql(0)


def triple_history(spark: SparkSession, root: str) -> DataFrame:
    """Kept changes of one subject along the target layer's stack, with depth and commit time.

    The subject is the one with the most kept changes in the stack (ties: smallest).  Kept
    changes of a triple depend only on that triple's own operations, so once the subject is
    chosen the history reads only that subject's rows (the equality reaches the Parquet scan).
    """
    job = StoreJob(spark, root)
    stack = job.stack(job.target)
    pick = most_frequent(stack_changes(job.ops(), stack), "subject")
    if pick is None:
        return _history(job, stack, job.ops().where(F.lit(False)))
    return _history(job, stack, job.ops().where(F.col("subject") == pick[0]))


def _history(job: StoreJob, stack, ops: DataFrame) -> DataFrame:
    times = job.lineage.small_layers("layer_id", "committed_at")
    return stack_changes(ops, stack).join(times, "layer_id").select(
        "layer_id", F.col("depth").cast("long"), "is_add", *TRIPLE, "committed_at"
    )


TRIPLE_HISTORY_SQL = with_store(
    """
SELECT k.layer_id, c.ancestor_depth AS depth, k.is_add, k.subject, k.predicate, k.object_kind,
       k.object, cm.committed_at
FROM kept k
JOIN closure c ON c.ancestor_id = k.layer_id
JOIN commits cm ON cm.layer_id = k.layer_id
WHERE c.layer_id = (SELECT layer_id FROM target)
  AND k.subject = (
    SELECT k2.subject FROM kept k2 JOIN closure c2 ON c2.ancestor_id = k2.layer_id
    WHERE c2.layer_id = (SELECT layer_id FROM target)
    GROUP BY k2.subject ORDER BY count(*) DESC, k2.subject LIMIT 1)
"""
)
