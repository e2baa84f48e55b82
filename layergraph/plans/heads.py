"""Jobs over graph labels: audit, live graphs, heads, versions, time travel and blame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layergraph import TRIPLE
from layergraph.operators import algebra, heads, periods, publish
from layergraph.operators.lineage import broadcast_if_small
from layergraph.operators.periods import GRAPH
from layergraph.operators.stats import total_counts
from layergraph.plans.context import StoreJob
from layergraph.plans.store_sql import with_store
from layergraph.session import cut, scratch_path

# Replay of the label log by recursion over each graph's events, one event per step.
HEAD_CTES = """,
ev AS (SELECT DISTINCT event_id, store, graph, seq, event, layer_id, expected_version FROM head_events),
evn AS (SELECT *, row_number() OVER (PARTITION BY store, graph ORDER BY seq, event_id) AS rn FROM ev),
replay AS (
  SELECT DISTINCT store, graph, CAST(0 AS BIGINT) AS rn, CAST(NULL AS BIGINT) AS event_id,
         CAST(NULL AS BIGINT) AS seq, CAST(NULL AS VARCHAR) AS event, CAST(NULL AS VARCHAR) AS layer_id,
         CAST(NULL AS VARCHAR) AS outcome, CAST(NULL AS VARCHAR) AS move,
         false AS ex, CAST(NULL AS VARCHAR) AS head, CAST(0 AS BIGINT) AS ver, CAST(0 AS BIGINT) AS ep
  FROM evn
  UNION ALL
  SELECT store, graph, rn, event_id, seq, event, layer_id, outcome,
         CASE WHEN outcome = 'applied' AND event IN ('set', 'force_set') THEN
              CASE WHEN head IS NULL THEN 'first' WHEN under THEN 'fast_forward' ELSE 'forced' END END,
         CASE WHEN event = 'create' THEN true WHEN event = 'delete' THEN false ELSE ex END,
         CASE WHEN outcome = 'applied' AND event IN ('create', 'delete') THEN NULL
              WHEN outcome = 'applied' THEN layer_id ELSE head END,
         CASE WHEN outcome = 'applied' AND event IN ('create', 'delete') THEN 0
              WHEN outcome = 'applied' THEN ver + 1 ELSE ver END,
         CASE WHEN outcome = 'applied' AND event = 'create' THEN ep + 1 ELSE ep END
  FROM (
    SELECT e.store, e.graph, e.rn, e.event_id, e.seq, e.event, e.layer_id, r.ex, r.head, r.ver, r.ep,
           (anc.ancestor_id IS NOT NULL) AS under,
           CASE
             WHEN e.event = 'create' THEN CASE WHEN r.ex THEN 'exists' ELSE 'applied' END
             WHEN e.event = 'delete' THEN CASE WHEN r.ex THEN 'applied' ELSE 'absent' END
             WHEN e.event IN ('set', 'force_set') THEN CASE
               WHEN NOT r.ex THEN 'absent'
               WHEN e.layer_id IS NULL OR v.layer_id IS NULL THEN 'unknown_layer'
               WHEN e.expected_version IS NOT NULL AND e.expected_version <> r.ver THEN 'wrong_version'
               WHEN e.event = 'set' AND r.head IS NOT NULL
                    AND (anc.ancestor_id IS NULL OR e.layer_id = r.head) THEN 'not_descendant'
               ELSE 'applied' END
             ELSE 'bad_event'
           END AS outcome
    FROM replay r
    JOIN evn e ON e.store = r.store AND e.graph = r.graph AND e.rn = r.rn + 1
    LEFT JOIN valid_layers v ON v.layer_id = e.layer_id
    LEFT JOIN closure anc ON anc.layer_id = e.layer_id AND anc.ancestor_id = r.head
  ) s
),
audit AS (SELECT *, CASE WHEN ex THEN ver END AS version FROM replay WHERE rn > 0),
final AS (
  SELECT a.* FROM audit a
  JOIN (SELECT store, graph, max(rn) AS rn FROM audit GROUP BY ALL) m USING (store, graph, rn)
  WHERE a.ex
),
version_heads AS (
  SELECT a.store, a.graph, a.ver AS version, a.layer_id FROM audit a JOIN final f USING (store, graph)
  WHERE a.outcome = 'applied' AND a.event IN ('set', 'force_set') AND a.ep = f.ep
),
chosen AS (SELECT store, graph, ver FROM final ORDER BY ver DESC, store, graph LIMIT 1)
"""


def with_heads(select: str) -> str:
    return with_store(HEAD_CTES + select)


def _audit(job: StoreJob) -> DataFrame:
    return heads.replay_heads(job.tables.head_events(), job.lineage)


def head_move_audit(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every label event judged: applied or the reason it was rejected, the move and the version.

    Rejected events are written with their reason to the quarantine table ``head_events`` of
    the output store.
    """
    audit = cut(
        _audit(StoreJob(spark, root)).select("event_id", "store", "graph", "seq", "event", "outcome", "move", "version"),
        "head-audit",
    )
    publish.quarantine(
        audit.where(F.col("outcome") != "applied").select(
            "event_id", "store", "graph", "seq", "event", F.col("outcome").alias("reason")
        ),
        out or scratch_path(spark, "audited-heads"),
        "head_events",
    )
    return audit


HEAD_MOVE_AUDIT_SQL = with_heads("SELECT event_id, store, graph, seq, event, outcome, move, version FROM audit")


def live_graphs(spark: SparkSession, root: str) -> DataFrame:
    """Graphs that exist after the log, whether they have a head, and their version."""
    final = heads.final_states(_audit(StoreJob(spark, root)))
    return final.select("store", "graph", F.col("layer_id").isNotNull().alias("has_head"), "version")


LIVE_GRAPHS_SQL = with_heads("SELECT store, graph, head IS NOT NULL AS has_head, version FROM final")


def graph_heads(spark: SparkSession, root: str) -> DataFrame:
    """Current head layer and version of every graph that has a head."""
    final = heads.final_states(_audit(StoreJob(spark, root)))
    return final.where(F.col("layer_id").isNotNull()).select("store", "graph", "layer_id", "version")


GRAPH_HEADS_SQL = with_heads("SELECT store, graph, head AS layer_id, version FROM final WHERE head IS NOT NULL")


def versions_of(job: StoreJob) -> DataFrame:
    """store, graph, layer_id (head or null), version of every existing graph of a store."""
    return heads.final_states(_audit(job)).select("store", "graph", "layer_id", "version")


def graph_versions(spark: SparkSession, root: str) -> DataFrame:
    """Version of every existing graph, with its head or null."""
    return versions_of(StoreJob(spark, root))


GRAPH_VERSIONS_SQL = with_heads("SELECT store, graph, head AS layer_id, version FROM final")


def _chosen_graph(job: StoreJob):
    audit = _audit(job)
    row = (
        heads.final_states(audit)
        .orderBy(F.col("version").desc(), "store", "graph")
        .select("store", "graph", "version")
        .first()
    )
    return audit, row


def _head_at(audit: DataFrame, store: str, graph: str, version: int) -> str | None:
    if version <= 0:
        return None
    row = (
        heads.heads_at_versions(audit)
        .where((F.col("store") == store) & (F.col("graph") == graph) & (F.col("version") == version))
        .select("layer_id")
        .first()
    )
    return None if row is None else row["layer_id"]


def graph_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Visible triples of the graph with the highest version, as they were at half that version."""
    job = StoreJob(spark, root)
    audit, row = _chosen_graph(job)
    if row is None:
        return job.snapshot(None)
    layer = _head_at(audit, row["store"], row["graph"], (row["version"] + 1) // 2)
    return job.snapshot(layer)


def _state_at_version(version_expr: str) -> str:
    return (
        "(SELECT subject, predicate, object_kind, object FROM visible WHERE at_layer = "
        "(SELECT h.layer_id FROM version_heads h JOIN chosen c USING (store, graph) "
        f"WHERE h.version = {version_expr}))"
    )


GRAPH_AS_OF_SQL = with_heads("SELECT * FROM " + _state_at_version("(c.ver + 1) // 2"))


def version_diff(spark: SparkSession, root: str) -> DataFrame:
    """Changes between half the current version and the current version of the most moved graph."""
    job = StoreJob(spark, root)
    audit, row = _chosen_graph(job)
    if row is None:
        return algebra.diff(job.snapshot(None), job.snapshot(None))
    v2 = row["version"]
    old = job.snapshot(_head_at(audit, row["store"], row["graph"], v2 // 2))
    new = job.snapshot(_head_at(audit, row["store"], row["graph"], v2))
    return algebra.diff(old, new)


VERSION_DIFF_SQL = with_heads(
    f"""
SELECT CAST(1 AS TINYINT) AS is_add, * FROM
  (SELECT * FROM {_state_at_version('c.ver')} EXCEPT SELECT * FROM {_state_at_version('c.ver // 2')})
UNION ALL
SELECT CAST(0 AS TINYINT), * FROM
  (SELECT * FROM {_state_at_version('c.ver // 2')} EXCEPT SELECT * FROM {_state_at_version('c.ver')})
"""
)


def triple_periods(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """From when to when each triple was visible in each live graph, in versions and in time.

    The periods are written to the table ``periods`` of the output folder, in the order of graph and
    subject, where :func:`layergraph.operators.periods.visible_in` asks for the state at any version.
    """
    job = StoreJob(spark, root)
    audit = cut(_audit(job), "head-audit")
    times = job.tables.head_events(["event_id", "event_ts"]).dropDuplicates(["event_id"])
    versions = cut(heads.heads_at_versions(audit, "event_id").join(times, "event_id").drop("event_id"), "versions")
    found = periods.triple_periods(job.changes(), versions, job.lineage)
    folder = f"{out or scratch_path(spark, 'triple-periods')}/periods"
    found.repartitionByRange(*GRAPH, "subject").sortWithinPartitions(*GRAPH, "subject").write.parquet(folder)
    return spark.read.parquet(folder)


TRIPLE_PERIODS_SQL = with_heads(
    """
, made AS (
  SELECT a.store, a.graph, a.ver AS version, a.layer_id, e.event_ts
  FROM audit a JOIN final f USING (store, graph)
  JOIN (SELECT event_id, any_value(event_ts) AS event_ts FROM head_events GROUP BY event_id) e ON e.event_id = a.event_id
  WHERE a.outcome = 'applied' AND a.event IN ('set', 'force_set') AND a.ep = f.ep
),
seen AS (
  SELECT m.store, m.graph, m.version, s.subject, s.predicate, s.object_kind, s.object,
         m.version - row_number() OVER (PARTITION BY m.store, m.graph, s.subject, s.predicate, s.object_kind, s.object
                                        ORDER BY m.version) AS run
  FROM made m JOIN visible s ON s.at_layer = m.layer_id
),
runs AS (
  SELECT store, graph, subject, predicate, object_kind, object, min(version) AS lo, max(version) AS hi
  FROM seen GROUP BY store, graph, subject, predicate, object_kind, object, run
)
SELECT r.store, r.graph, r.subject, r.predicate, r.object_kind, r.object, r.lo AS from_version,
       CASE WHEN n.version IS NOT NULL THEN r.hi END AS to_version, b.event_ts AS valid_from, n.event_ts AS valid_to
FROM runs r JOIN made b ON b.store = r.store AND b.graph = r.graph AND b.version = r.lo
LEFT JOIN made n ON n.store = r.store AND n.graph = r.graph AND n.version = r.hi + 1
"""
)


def graph_version_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Triples held by each existing graph at each version since its last create."""
    job = StoreJob(spark, root)
    at = heads.heads_at_versions(_audit(job))
    sizes = total_counts(job.changes(), job.lineage, job.layout).select("layer_id", "triples")
    return at.join(sizes, "layer_id").select("store", "graph", "version", "layer_id", "triples")


GRAPH_VERSION_SIZES_SQL = with_heads(
    """
SELECT h.store, h.graph, h.version, h.layer_id,
       CAST(coalesce(sum(CASE WHEN k.is_add = 1 THEN 1 ELSE -1 END) FILTER (WHERE k.layer_id IS NOT NULL), 0)
            AS BIGINT) AS triples
FROM version_heads h JOIN closure c ON c.layer_id = h.layer_id
LEFT JOIN kept k ON k.layer_id = c.ancestor_id
GROUP BY ALL
"""
)


def _head_states(job: StoreJob) -> tuple[DataFrame, DataFrame]:
    """Current heads and, per head layer, its visible triples with the depth of the last add."""
    final = heads.final_states(_audit(job)).where(F.col("layer_id").isNotNull())
    head_layers = final.select(F.col("layer_id").alias("at_layer")).distinct()
    stacks = job.lineage.closure.join(
        broadcast_if_small(head_layers, job.lineage.n_layers), F.col("layer_id") == F.col("at_layer")
    ).select("at_layer", "ancestor_id", "ancestor_depth")
    changes = job.changes()
    per = (
        changes.join(stacks, changes["layer_id"] == stacks["ancestor_id"])
        .groupBy("at_layer", *TRIPLE)
        .agg(
            F.sum(F.when(F.col("is_add") == 1, 1).otherwise(-1)).alias("balance"),
            F.max(F.when(F.col("is_add") == 1, F.col("ancestor_depth"))).alias("added_at"),
        )
        .where(F.col("balance") == 1)
    )
    return final, per


def head_states_of(job: StoreJob) -> DataFrame:
    """store, graph, layer_id and every triple visible at the head of each graph with a head."""
    final, per = _head_states(job)
    return final.join(per, final["layer_id"] == per["at_layer"]).select("store", "graph", "layer_id", *TRIPLE)


def head_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Visible triples at the current head of every graph that has one."""
    return head_states_of(StoreJob(spark, root))


HEAD_SNAPSHOTS_SQL = with_heads(
    "SELECT f.store, f.graph, f.head AS layer_id, s.subject, s.predicate, s.object_kind, s.object "
    "FROM final f JOIN visible s ON s.at_layer = f.head"
)


def triple_blame(spark: SparkSession, root: str) -> DataFrame:
    """For every triple visible at a head: the deepest layer of the head's stack that added it."""
    job = StoreJob(spark, root)
    final, per = _head_states(job)
    by_depth = job.lineage.closure.select(
        F.col("layer_id").alias("at_layer"), F.col("ancestor_depth").alias("added_at"),
        F.col("ancestor_id").alias("blame_layer"),
    )
    info = job.lineage.layers.select(F.col("layer_id").alias("blame_layer"), "committed_at", "author")
    blamed = per.join(by_depth, ["at_layer", "added_at"]).join(info, "blame_layer")
    return final.join(blamed, final["layer_id"] == blamed["at_layer"]).select(
        "store", "graph", *TRIPLE, F.col("blame_layer").alias("layer_id"), "committed_at", "author"
    )


TRIPLE_BLAME_SQL = with_heads(
    """
SELECT f.store, f.graph, s.subject, s.predicate, s.object_kind, s.object,
       arg_max(k.layer_id, c.ancestor_depth) AS layer_id,
       arg_max(m.committed_at, c.ancestor_depth) AS committed_at,
       arg_max(m.author, c.ancestor_depth) AS author
FROM final f JOIN visible s ON s.at_layer = f.head
JOIN closure c ON c.layer_id = f.head
JOIN kept k ON k.layer_id = c.ancestor_id AND k.is_add = 1 AND k.subject = s.subject
  AND k.predicate = s.predicate AND k.object_kind = s.object_kind AND k.object = s.object
JOIN commits m ON m.layer_id = k.layer_id
GROUP BY ALL
"""
)


def unreachable_layers(spark: SparkSession, root: str) -> DataFrame:
    """Valid layers outside the stack of every current head: candidates for clean-up."""
    job = StoreJob(spark, root)
    final = heads.final_states(_audit(job)).where(F.col("layer_id").isNotNull())
    reached = job.lineage.closure.join(final.select("layer_id").distinct(), "layer_id").select(
        F.col("ancestor_id").alias("layer_id")
    )
    return job.lineage.layers.join(reached, "layer_id", "left_anti").select("layer_id", "store", "graph")


UNREACHABLE_LAYERS_SQL = with_heads(
    "SELECT v.layer_id, c.store, c.graph FROM valid_layers v JOIN commits c USING (layer_id) "
    "WHERE v.layer_id NOT IN (SELECT a.ancestor_id FROM closure a JOIN final f ON a.layer_id = f.head)"
)
