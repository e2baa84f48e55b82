"""Graph-pattern jobs over the target layer's visible state.

Predicates are chosen from the data: for chains, the predicate pair with the most two-step
paths (counted from per-node degrees, never by listing the paths); for negation, the two most
frequent predicates; for reachability, the predicate that chains most with itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layergraph.operators import cycles, patterns
from layergraph.operators.paths import Path, connected, many, step
from layergraph.plans.context import StoreJob
from layergraph.plans.heads import head_states_of, with_heads
from layergraph.plans.reads import most_frequent
from layergraph.plans.store_sql import with_store
from layergraph.session import cut


def _top_pair(state: DataFrame, node_second: bool) -> tuple[str, str] | None:
    second = state.where(F.col("object_kind") == "node") if node_second else state
    into = (
        state.where(F.col("object_kind") == "node")
        .groupBy(F.col("object").alias("y"), F.col("predicate").alias("p1"))
        .agg(F.count("*").alias("n_in"))
    )
    out = second.groupBy(F.col("subject").alias("y"), F.col("predicate").alias("p2")).agg(
        F.count("*").alias("n_out")
    )
    row = (
        into.join(out, "y")
        .groupBy("p1", "p2")
        .agg(F.sum(F.col("n_in") * F.col("n_out")).alias("paths"))
        .orderBy(F.col("paths").desc(), "p1", "p2")
        .first()
    )
    return None if row is None else (row["p1"], row["p2"])


_PAIR_SQL = """
pair AS (
  SELECT e1.predicate AS p1, e2.predicate AS p2 FROM target_state e1
  JOIN target_state e2 ON e1.object_kind = 'node' AND e2.subject = e1.object {extra}
  GROUP BY ALL ORDER BY count(*) DESC, p1, p2 LIMIT 1
)"""


def graph_pattern_2(spark: SparkSession, root: str) -> DataFrame:
    """Solutions of  x p1 node y . y p2 z  for the most connected predicate pair."""
    job = StoreJob(spark, root)
    state = job.snapshot(job.target)
    pick = _top_pair(state, node_second=False)
    if pick is None:
        return patterns.path2(state, "", "").limit(0)
    return patterns.path2(state, *pick)


GRAPH_PATTERN_2_SQL = with_store(
    ", " + _PAIR_SQL.format(extra="")
    + """
SELECT DISTINCT e1.subject AS x, e1.object AS y, e2.object_kind AS z_kind, e2.object AS z
FROM target_state e1 JOIN target_state e2 ON e1.object_kind = 'node' AND e2.subject = e1.object
WHERE e1.predicate = (SELECT p1 FROM pair) AND e2.predicate = (SELECT p2 FROM pair)
"""
)


def _third_predicate(state: DataFrame, p1: str, p2: str) -> str | None:
    ys = patterns.edges(state, p1, "x", "y").select("y").distinct()
    zs = patterns.edges(state, p2, "y", "z").join(ys, "y").select(F.col("z").alias("subject")).distinct()
    pick = most_frequent(state.join(zs, "subject"), "predicate")
    return None if pick is None else pick[0]


def graph_pattern_3(spark: SparkSession, root: str) -> DataFrame:
    """Solutions of  x p1 y . y p2 z . z p3 w  (y, z nodes) for the most connected chain."""
    job = StoreJob(spark, root)
    state = job.snapshot(job.target)
    return chain3(state)


def chain3(state: DataFrame) -> DataFrame:
    pick = _top_pair(state, node_second=True)
    p3 = None if pick is None else _third_predicate(state, *pick)
    if p3 is None:
        return patterns.path3(state, "", "", "").limit(0)
    return patterns.path3(state, pick[0], pick[1], p3)


GRAPH_PATTERN_3_SQL = with_store(
    ", " + _PAIR_SQL.format(extra="AND e2.object_kind = 'node'")
    + """,
ys AS (SELECT DISTINCT object AS y FROM target_state WHERE predicate = (SELECT p1 FROM pair) AND object_kind = 'node'),
zs AS (SELECT DISTINCT object AS z FROM target_state
       WHERE predicate = (SELECT p2 FROM pair) AND object_kind = 'node' AND subject IN (SELECT y FROM ys)),
third AS (SELECT predicate AS p3 FROM target_state WHERE subject IN (SELECT z FROM zs)
          GROUP BY ALL ORDER BY count(*) DESC, predicate LIMIT 1)
SELECT DISTINCT e1.subject AS x, e1.object AS y, e2.object AS z, e3.object_kind AS w_kind, e3.object AS w
FROM target_state e1
JOIN target_state e2 ON e2.subject = e1.object
JOIN target_state e3 ON e3.subject = e2.object
WHERE e1.predicate = (SELECT p1 FROM pair) AND e1.object_kind = 'node'
  AND e2.predicate = (SELECT p2 FROM pair) AND e2.object_kind = 'node'
  AND e3.predicate = (SELECT p3 FROM third)
"""
)


def pattern_not_exists(spark: SparkSession, root: str) -> DataFrame:
    """Triples of the most frequent predicate whose subject lacks the second most frequent one."""
    job = StoreJob(spark, root)
    state = job.snapshot(job.target)
    top = state.groupBy("predicate").count().orderBy(F.col("count").desc(), "predicate").limit(2).collect()
    if len(top) < 2:
        return state.limit(0)
    return patterns.lacking(state, top[0]["predicate"], top[1]["predicate"])


PATTERN_NOT_EXISTS_SQL = with_store(
    """,
ranked AS (SELECT predicate, row_number() OVER (ORDER BY count(*) DESC, predicate) AS r
           FROM target_state GROUP BY predicate)
SELECT * FROM target_state t
WHERE predicate = (SELECT predicate FROM ranked WHERE r = 1)
  AND NOT EXISTS (SELECT 1 FROM target_state u WHERE u.subject = t.subject
                  AND u.predicate = (SELECT predicate FROM ranked WHERE r = 2))
  AND (SELECT count(*) FROM ranked) >= 2
"""
)


def transitive_objects(spark: SparkSession, root: str) -> DataFrame:
    """Nodes reachable from a start node over the predicate that chains most with itself."""
    job = StoreJob(spark, root)
    state = job.snapshot(job.target)
    nodes = state.where(F.col("object_kind") == "node")
    into = nodes.groupBy(F.col("object").alias("y"), "predicate").agg(F.count("*").alias("n_in"))
    out = nodes.groupBy(F.col("subject").alias("y"), "predicate").agg(F.count("*").alias("n_out"))
    row = (
        into.join(out, ["y", "predicate"])
        .groupBy("predicate")
        .agg(F.sum(F.col("n_in") * F.col("n_out")).alias("paths"))
        .orderBy(F.col("paths").desc(), "predicate")
        .first()
    )
    if row is None:
        return spark.createDataFrame([], "node string, hops bigint")
    predicate = row["predicate"]
    start = most_frequent(nodes.where(F.col("predicate") == predicate), "subject")[0]
    return patterns.reachable(state, start, predicate)


TRANSITIVE_OBJECTS_SQL = with_store(
    """,
edges AS (SELECT subject AS u, predicate AS p, object AS v FROM target_state WHERE object_kind = 'node'),
pick AS (SELECT e1.p FROM edges e1 JOIN edges e2 ON e2.u = e1.v AND e2.p = e1.p
         GROUP BY ALL ORDER BY count(*) DESC, e1.p LIMIT 1),
start AS (SELECT u FROM edges WHERE p = (SELECT p FROM pick) GROUP BY u ORDER BY count(*) DESC, u LIMIT 1),
bfs(node, hops) AS (
  SELECT v, 1 FROM edges WHERE p = (SELECT p FROM pick) AND u = (SELECT u FROM start)
  UNION
  SELECT e.v, b.hops + 1 FROM bfs b JOIN edges e ON e.u = b.node AND e.p = (SELECT p FROM pick)
  WHERE b.hops < (SELECT count(*) FROM edges)
)
SELECT node, CAST(min(hops) AS BIGINT) AS hops FROM bfs GROUP BY node
"""
)


#: The licenses of everything that a node is part of or cited by, at any distance.
LICENSES_ABOVE = many(step("urn:v:partOf") | ~step("urn:v:cites")) / step("urn:v:license")


def path_pattern(spark: SparkSession, root: str, path: Path = LICENSES_ABOVE) -> DataFrame:
    """Pairs of nodes that a path of a given form connects, at the head of each live graph."""
    rows = cut(head_states_of(StoreJob(spark, root)).drop("layer_id"), "head-states")
    return connected(rows, path, ["store", "graph"])


PATH_PATTERN_SQL = with_heads(
    """
, links AS (
  SELECT f.store, f.graph, s.subject, s.predicate, s.object_kind, s.object FROM final f JOIN visible s ON s.at_layer = f.head
),
hops AS (
  SELECT store, graph, subject AS a, object AS b FROM links WHERE object_kind = 'node' AND predicate = 'urn:v:partOf'
  UNION SELECT store, graph, object, subject FROM links WHERE object_kind = 'node' AND predicate = 'urn:v:cites'
),
reach AS (
  SELECT store, graph, subject AS a, subject AS b FROM links
  UNION SELECT store, graph, object, object FROM links WHERE object_kind = 'node'
  UNION SELECT r.store, r.graph, r.a, h.b FROM reach r JOIN hops h ON h.store = r.store AND h.graph = r.graph AND h.a = r.b
)
SELECT DISTINCT r.store, r.graph, r.a AS start, l.object AS "end"
FROM reach r JOIN links l ON l.store = r.store AND l.graph = r.graph AND l.subject = r.b
WHERE l.predicate = 'urn:v:license' AND l.object_kind = 'node'
"""
)


def node_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Neighbours, triangles and four-cycles of each node of all live graphs, taken as one network."""
    rows = cut(head_states_of(StoreJob(spark, root)).select("subject", "object_kind", "object").distinct(), "network")
    links = rows.where("object_kind = 'node'").select(F.col("subject").alias("a"), F.col("object").alias("b"))
    nodes = rows.select(F.col("subject").alias("node")).union(links.select("b")).distinct()
    return cycles.node_cycles(links, nodes)


NODE_CYCLES_SQL = with_heads(
    """
, network AS (
  SELECT s.subject, s.object_kind, s.object FROM final f JOIN visible s ON s.at_layer = f.head
),
nodes AS (SELECT subject AS node FROM network UNION SELECT object FROM network WHERE object_kind = 'node'),
links AS (
  SELECT subject AS a, object AS b FROM network WHERE object_kind = 'node' AND subject <> object
  UNION SELECT object, subject FROM network WHERE object_kind = 'node' AND subject <> object
),
shared AS (SELECT x.a, y.b, count(*) AS n FROM links x JOIN links y ON y.a = x.b WHERE x.a <> y.b GROUP BY ALL)
SELECT n.node, (SELECT count(*) FROM links l WHERE l.a = n.node) AS neighbours,
       CAST(coalesce((SELECT sum(s.n) FROM shared s JOIN links l ON l.a = s.a AND l.b = s.b WHERE s.a = n.node), 0) // 2 AS BIGINT) AS triangles,
       CAST(coalesce((SELECT sum(s.n * (s.n - 1) // 2) FROM shared s WHERE s.a = n.node), 0) AS BIGINT) AS squares
FROM nodes n
"""
)
