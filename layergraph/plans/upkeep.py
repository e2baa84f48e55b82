"""Jobs that keep a store in order: merging branches, compaction, rolling checkpoints, one name per node."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layergraph import TRIPLE
from layergraph.operators import algebra, checkpoints, heads, history, placement, publish, sync
from layergraph.operators.components import components
from layergraph.operators.lineage import Lineage, build_lineage, chain_layout
from layergraph.operators.stats import added_terms, total_counts
from layergraph.plans.changes import LAYER_ROW
from layergraph.plans.context import StoreJob
from layergraph.plans.heads import head_states_of, versions_of, with_heads
from layergraph.plans.store_sql import with_store
from layergraph.session import cut, read_or_empty, scratch_path
from layergraph.sources.tables import OPS_COLUMNS

GRAPH = ["store", "graph"]
#: Predicate that says that two nodes are the same.
SAME_AS = "urn:v:sameAs"


def side_branches(lineage: Lineage, current: DataFrame) -> DataFrame:
    """store, graph, head_id, branch_id, fork_depth: the ends of branches beside each graph's head.

    ``fork_depth`` is the depth of the deepest layer shared with the head's ancestry, or null.
    """
    parents = lineage.layers.select(F.col("parent_id").alias("layer_id"))
    tips = lineage.layers.join(parents, "layer_id", "left_anti").select(*GRAPH, F.col("layer_id").alias("branch_id"))
    pairs = tips.join(current.select(*GRAPH, F.col("layer_id").alias("head_id")), GRAPH).where("branch_id <> head_id")
    below = lineage.closure.select(F.col("layer_id").alias("branch_id"), "ancestor_id", "ancestor_depth")
    shared = lineage.closure.select(F.col("layer_id").alias("head_id"), "ancestor_id")
    forks = pairs.join(below, "branch_id").join(shared, ["head_id", "ancestor_id"])
    return pairs.join(forks.groupBy("branch_id").agg(F.max("ancestor_depth").alias("fork_depth")), "branch_id", "left")


def _above_fork(lineage: Lineage, pairs: DataFrame, end: str, keys: list[str]) -> DataFrame:
    """The layers from each fork up to the layer in column ``end``, as paths named by ``keys``."""
    return pairs.select(*keys).distinct().join(lineage.closure, F.col(end) == F.col("layer_id")).where("ancestor_depth > fork_depth").select(
        *keys, F.col("ancestor_id").alias("layer_id"), F.lit(1).alias("weight")
    )


def merge_branches(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge every side branch of a live graph into its head; the changes that each merge makes.

    A three-way merge with the fork as base: what the branch changed since the fork, unless the head
    made the same change.  Only changes above forks are read.  Each merge is published as a child of
    the head; branches that share no layer with it go to ``quarantine/branches``.
    """
    job = StoreJob(spark, root)
    store = out or scratch_path(spark, "merges")
    current = cut(versions_of(job).where("layer_id IS NOT NULL"), "heads")
    found = cut(side_branches(job.lineage, current), "branches")
    publish.quarantine(found.where("fork_depth IS NULL").drop("fork_depth"), store, "branches")
    pairs = found.where("fork_depth IS NOT NULL")
    changes = cut(job.changes(), "changes")
    fork, branch = ["head_id", "fork_depth"], [*GRAPH, "head_id", "branch_id", "fork_depth"]
    by_branch = algebra.net_along(changes, _above_fork(job.lineage, pairs, "branch_id", branch), branch)
    by_head = algebra.net_along(changes, _above_fork(job.lineage, pairs, "head_id", fork), fork)
    merged = cut(by_branch.join(by_head, [*fork, "is_add", *TRIPLE], "left_anti"), "merged")
    merge_id = F.sha1(F.concat_ws(":", F.lit("merge"), "head_id", "branch_id")).alias("layer_id")
    above = job.lineage.layers.select(F.col("layer_id").alias("head_id"), "committed_at", "author", (F.col("depth") + 1).alias("depth"))
    layers = pairs.join(above, "head_id").select(
        merge_id, F.col("head_id").alias("parent_id"), *GRAPH, F.lit("commit").alias("kind"), "committed_at", "author", "depth"
    )
    publish.publish(merged.select(merge_id, "is_add", *TRIPLE), layers, store)
    return merged.select(*GRAPH, "head_id", "branch_id", "is_add", *TRIPLE)


MERGE_BRANCHES_SQL = with_heads(
    """
, tips AS (
  SELECT v.layer_id AS branch_id, c.store, c.graph FROM valid_layers v JOIN commits c USING (layer_id)
  WHERE v.layer_id NOT IN (SELECT p.parent_id FROM commits p JOIN valid_layers USING (layer_id)
                           WHERE p.parent_id IS NOT NULL)
),
pairs AS (
  SELECT f.store, f.graph, f.head AS head_id, t.branch_id, arg_max(a.ancestor_id, a.ancestor_depth) AS fork_id
  FROM final f JOIN tips t USING (store, graph)
  JOIN closure a ON a.layer_id = f.head
  JOIN closure b ON b.layer_id = t.branch_id AND b.ancestor_id = a.ancestor_id
  WHERE f.head <> t.branch_id GROUP BY ALL
),
states AS (
  SELECT p.*, s.subject, s.predicate, s.object_kind, s.object, bool_or(s.at_layer = p.head_id) AS h,
         bool_or(s.at_layer = p.branch_id) AS b, bool_or(s.at_layer = p.fork_id) AS f
  FROM (SELECT *, unnest([head_id, branch_id, fork_id]) AS at_layer FROM pairs) p JOIN visible s USING (at_layer)
  GROUP BY p.store, p.graph, p.head_id, p.branch_id, p.fork_id, p.at_layer, s.subject, s.predicate, s.object_kind, s.object
),
votes AS (
  SELECT store, graph, head_id, branch_id, subject, predicate, object_kind, object,
         bool_or(h) AS h, bool_or(b) AS b, bool_or(f) AS f FROM states GROUP BY ALL
)
SELECT store, graph, head_id, branch_id, CAST(NOT h AS TINYINT) AS is_add, subject, predicate, object_kind, object
FROM votes WHERE ((h AND b) OR (h <> b AND NOT f)) <> h
"""
)


def compact_store(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write a store in which every graph's history is one base layer, and compare it with the old.

    Layers and changes are published first; the table ``heads``, written last, makes the store
    complete.  Counts of the new store are taken from what was written.
    """
    job = StoreJob(spark, root)
    store = out or scratch_path(spark, "compact-store")
    changes = cut(job.changes(), "changes")
    base_id = F.sha1(F.concat_ws(":", F.lit("compact"), F.col("old_head"), F.sha1("store"), F.sha1("graph")))
    old = versions_of(job).where("layer_id IS NOT NULL").withColumnRenamed("layer_id", "old_head")
    moved = cut(old.withColumn("layer_id", base_id).withColumn("version", F.col("version") + 1), "heads")
    states = algebra.visible_at(changes, job.lineage.closure, moved.select(F.col("old_head").alias("layer_id")))
    origin = job.lineage.layers.select(F.col("layer_id").alias("old_head"), "committed_at", "author")
    layers = moved.join(origin, "old_head").select(
        "layer_id", F.lit(None).cast("string").alias("parent_id"), *GRAPH, F.lit("squash").alias("kind"),
        "committed_at", "author", F.lit(1).cast("long").alias("depth"),
    )
    added = moved.select("layer_id", F.col("old_head").alias("at_layer")).join(states, "at_layer")
    publish.publish(added.select("layer_id", F.lit(1).cast("tinyint").alias("is_add"), *TRIPLE), layers, store)
    moved.select(*GRAPH, "layer_id", "version").write.mode("overwrite").parquet(f"{store}/heads")

    written = publish.published_changes(spark, store, layers.schema)
    triples = written.groupBy("layer_id").agg(F.count("*").alias("triples"))
    terms = added_terms(written).groupBy("layer_id").agg(F.count("*").alias("nodes_and_values"))
    history = total_counts(changes, job.lineage, job.layout).join(job.lineage.layers.select("layer_id", "depth"), "layer_id").select(
        F.col("layer_id").alias("old_head"), F.col("depth").alias("old_layers"),
        (F.col("total_additions") + F.col("total_removals")).alias("old_changes"),
    )
    new_heads = spark.read.parquet(f"{store}/heads")
    result = new_heads.join(moved.select("layer_id", "old_head"), "layer_id").join(history, "old_head")
    return result.join(triples, "layer_id", "left").join(terms, "layer_id", "left").select(
        *GRAPH, "old_head", "version", "old_layers", "old_changes",
        F.coalesce("triples", F.lit(0)).cast("long").alias("triples"),
        F.coalesce("nodes_and_values", F.lit(0)).cast("long").alias("nodes_and_values"),
    )


COMPACT_STORE_SQL = with_heads(
    """
, terms AS (
  SELECT at_layer, 'node' AS kind, subject AS term FROM visible UNION SELECT at_layer, object_kind, object FROM visible
)
SELECT f.store, f.graph, f.head AS old_head, f.version + 1 AS version, v.depth AS old_layers,
       (SELECT count(*) FROM kept k JOIN closure c ON c.ancestor_id = k.layer_id WHERE c.layer_id = f.head) AS old_changes,
       (SELECT count(*) FROM visible s WHERE s.at_layer = f.head) AS triples,
       (SELECT count(*) FROM terms t WHERE t.at_layer = f.head) AS nodes_and_values
FROM final f JOIN valid_layers v ON v.layer_id = f.head
"""
)


RUNS_SCHEMA = "number long, folder string"
CHECKPOINT_SCHEMA = "store string, graph string, subject string, predicate string, object_kind string, object string"
HEADS_SCHEMA = "store string, graph string, layer_id string"


def _latest_run(spark: SparkSession, store: str) -> tuple[int, DataFrame, DataFrame]:
    """Number, heads and rows of the last finished run of a checkpoint store."""
    last = read_or_empty(spark, f"{store}/runs", RUNS_SCHEMA).orderBy(F.desc("number")).first()
    if last is None:
        return 0, spark.createDataFrame([], HEADS_SCHEMA), spark.createDataFrame([], CHECKPOINT_SCHEMA)
    return last["number"], spark.read.parquet(f"{last['folder']}/heads"), spark.read.parquet(f"{last['folder']}/rows")


def roll_checkpoints(current: DataFrame, changes: DataFrame, lineage: Lineage, store: str) -> None:
    """Bring the checkpoints in ``store`` to the heads in ``current`` (store, graph, layer_id).

    Layers only in the new head's ancestry are applied and those only in the old one's undone, so
    shared history is not read.  A run counts once its row in ``runs`` is written; a stopped one is
    never read.  Without a moved head nothing is written.
    """
    spark = current.sparkSession
    number, before, rows = _latest_run(spark, store)
    ends = before.withColumn("weight", F.lit(-1)).unionByName(current.withColumn("weight", F.lit(1)))
    moved = ends.groupBy(*GRAPH, "layer_id").agg(F.sum("weight").alias("weight")).where("weight <> 0")
    if moved.isEmpty():
        return
    paths = moved.join(lineage.closure, "layer_id").groupBy(*GRAPH, F.col("ancestor_id").alias("layer_id")).agg(
        F.sum("weight").alias("weight")
    )
    net = cut(algebra.net_along(changes, paths.where("weight <> 0"), GRAPH), "net")
    kept = rows.join(net.where("is_add = 0"), [*GRAPH, *TRIPLE], "left_anti")
    folder = f"{store}/run-{uuid.uuid4().hex}"
    kept.unionByName(net.where("is_add = 1").drop("is_add")).write.parquet(f"{folder}/rows")
    current.write.parquet(f"{folder}/heads")
    spark.createDataFrame([(number + 1, folder)], RUNS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{store}/runs")


def checkpoint_roll(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The visible triples at every graph head, kept as checkpoints while heads move.

    The label log is taken in two runs; the second starts from the checkpoints of the first.
    """
    job = StoreJob(spark, root)
    store = out or scratch_path(spark, "rolled-checkpoints")
    audit = cut(heads.replay_heads(job.tables.head_events(), job.lineage), "head-audit")
    changes = cut(job.changes(), "changes")
    half = (audit.agg(F.max("seq")).first()[0] or 0) // 2
    for last_seq in (half, None):
        roll_checkpoints(cut(heads.heads_after(audit, last_seq), "heads"), changes, job.lineage, store)
    _, current, rows = _latest_run(spark, store)
    return current.join(rows, GRAPH).select(*GRAPH, "layer_id", *TRIPLE)


def unify_nodes(spark: SparkSession, root: str) -> DataFrame:
    """Every head's triples with one name for nodes that are stated to be the same.

    Groups follow ``SAME_AS`` links in both directions; the first name by code point stands for the
    group.  ``merged`` counts the visible triples that became one.
    """
    rows = cut(head_states_of(StoreJob(spark, root)).drop("layer_id"), "head-states")
    link = (F.col("predicate") == SAME_AS) & (F.col("object_kind") == "node")
    node = lambda name: F.struct(*GRAPH, F.col(name).alias("name"))
    groups = components(rows.where(link).select(node("subject").alias("a"), node("object").alias("b")))
    names = groups.select("node.store", "node.graph", F.col("node.name").alias("old"), F.col("root.name").alias("new"))

    def renamed(table: DataFrame, column: str, is_node) -> DataFrame:
        match = [F.col(f"t.{c}") == F.col(f"n.{c}") for c in GRAPH]
        joined = table.alias("t").join(names.alias("n"), [*match, F.col(f"t.{column}") == F.col("n.old"), is_node], "left")
        return joined.select(*(F.coalesce("n.new", f"t.{c}").alias(c) if c == column else F.col(f"t.{c}") for c in table.columns))

    unified = renamed(renamed(rows.where(~link), "subject", F.lit(True)), "object", F.col("t.object_kind") == "node")
    return unified.groupBy(*GRAPH, *TRIPLE).agg(F.count("*").alias("merged"))


UNIFY_NODES_SQL = with_heads(
    f"""
, rows AS (
  SELECT f.store, f.graph, s.subject, s.predicate, s.object_kind, s.object,
         s.predicate = '{SAME_AS}' AND s.object_kind = 'node' AS link
  FROM final f JOIN visible s ON s.at_layer = f.head
),
links AS (
  SELECT store, graph, subject AS a, object AS b FROM rows WHERE link
  UNION SELECT store, graph, object, subject FROM rows WHERE link
),
reach AS (
  SELECT store, graph, a, b FROM links
  UNION SELECT r.store, r.graph, r.a, l.b FROM reach r JOIN links l ON l.store = r.store AND l.graph = r.graph AND l.a = r.b
),
names AS (SELECT store, graph, a AS old, least(a, min(b)) AS new FROM reach GROUP BY store, graph, a)
SELECT r.store, r.graph, coalesce(s.new, r.subject) AS subject, r.predicate, r.object_kind,
       coalesce(o.new, r.object) AS object, count(*) AS merged
FROM rows r LEFT JOIN names s ON s.store = r.store AND s.graph = r.graph AND s.old = r.subject
LEFT JOIN names o ON o.store = r.store AND o.graph = r.graph AND o.old = r.object AND r.object_kind = 'node'
WHERE NOT r.link GROUP BY ALL
"""
)


#: A replica as of this time lacks later layers, and operations that arrived later.
REPLICA_TIME = "2024-05-01 00:00:00"


def replica_sync(spark: SparkSession, root: str, before: str = REPLICA_TIME, out: str | None = None) -> DataFrame:
    """Find what an older replica of the store lacks or holds in excess, and bring it up to date.

    The replica stands for a copy that stopped following the store at ``before`` (UTC).  Both are written
    as stores, ``source`` and ``replica``, below the output folder.  After the differences are applied to
    the replica, both are compared again; what still differs goes to ``quarantine/differences``.
    """
    job, folder = StoreJob(spark, root), out or scratch_path(spark, "replicas")
    source, replica = f"{folder}/source", f"{folder}/replica"
    time = F.lit(before).cast("timestamp")
    publish.publish(job.changes(), job.lineage.layers.select(*LAYER_ROW), source)
    then = build_lineage(job.commits().where(F.col("committed_at") < time))
    ops = job.tables.ops([*OPS_COLUMNS, "ingested_at"]).where(F.col("ingested_at") < time)
    publish.publish(history.commit_all(ops, then, chain_layout(then)), then.layers.select(*LAYER_ROW), replica)
    for store in (source, replica):
        sync.write_digests(spark, store)

    layers = cut(sync.differing_layers(spark, source, replica), "differing-layers")
    found = cut(sync.differences(spark, source, replica, layers), "differences")
    sync.apply_differences(spark, source, replica, layers, found)
    left = sync.differences(spark, source, replica, cut(sync.differing_layers(spark, source, replica), "differing-layers"))
    publish.quarantine(left, folder, "differences")
    return found


_NOW = "(" + with_store("SELECT * FROM kept") + ")"
_THEN = _NOW.replace("FROM layer_ops", f"FROM (SELECT * FROM layer_ops WHERE ingested_at < TIMESTAMP '{REPLICA_TIME}')").replace(
    "FROM layer_commits", f"FROM (SELECT * FROM layer_commits WHERE committed_at < TIMESTAMP '{REPLICA_TIME}')"
)
REPLICA_SYNC_SQL = f"""
SELECT 'insert' AS action, * FROM (SELECT * FROM {_NOW} EXCEPT SELECT * FROM {_THEN})
UNION ALL SELECT 'delete', * FROM (SELECT * FROM {_THEN} EXCEPT SELECT * FROM {_NOW})
"""


def place_checkpoints(spark: SparkSession, root: str, budget: int = 3, out: str | None = None) -> DataFrame:
    """Write the checkpoints, at most ``budget`` in each tree of layers, that save the most replay.

    Gives each tree's chosen layers and the changes replayed when each of its layers is read once.
    """
    job, folder = StoreJob(spark, root), out or scratch_path(spark, "placed-checkpoints")
    changes = cut(job.changes(), "changes")
    own = changes.groupBy("layer_id").agg(F.count("*").alias("changes"))
    placed = cut(placement.place_checkpoints(own, job.lineage, budget), "placement")
    chosen = placed.select(F.explode("checkpoints").alias("layer_id"))
    states = algebra.visible_at(changes, job.lineage.closure, chosen).withColumnRenamed("at_layer", "layer_id")
    checkpoints.write_checkpoints(states, chosen, folder)
    return placed
