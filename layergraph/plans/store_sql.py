"""Reference SQL (DuckDB) for the store jobs, written independently of the Spark plans.

The views ``layer_ops``, ``layer_commits``, ``head_events`` ... are the raw tables.  The common
part derives, by plain recursion and brute-force joins, the valid layers, their closure, the
winning operations and the kept changes; each job's statement appends its final SELECT.  It is
meant for small folders: the closure walk and the ancestor join grow with depth squared.
"""

STORE_CTES = """
WITH RECURSIVE
commits AS (
  SELECT layer_id, any_value(parent_id) AS parent_id, any_value(store) AS store,
         any_value(graph) AS graph, any_value(kind) AS kind,
         any_value(committed_at) AS committed_at, any_value(author) AS author
  FROM layer_commits GROUP BY layer_id
),
walk AS (
  SELECT layer_id, layer_id AS cur, 1 AS hops FROM commits
  UNION ALL
  SELECT w.layer_id, c.parent_id, w.hops + 1
  FROM walk w JOIN commits c ON c.layer_id = w.cur
  WHERE c.parent_id IS NOT NULL AND w.hops <= (SELECT count(*) FROM commits)
),
valid_layers AS (
  SELECT w.layer_id, CAST(w.hops AS BIGINT) AS depth
  FROM walk w JOIN commits c ON c.layer_id = w.cur
  WHERE c.parent_id IS NULL
),
closure AS (
  SELECT w.layer_id, w.cur AS ancestor_id, CAST(v.depth - w.hops + 1 AS BIGINT) AS ancestor_depth
  FROM walk w JOIN valid_layers v USING (layer_id)
),
ops AS (
  SELECT DISTINCT op_id, layer_id, seq, op, subject, predicate, object_kind, object FROM layer_ops
),
vops AS (
  SELECT o.*, v.depth, CASE WHEN o.op = 'add' THEN 1 ELSE 0 END AS is_add
  FROM ops o JOIN valid_layers v USING (layer_id)
  WHERE o.op IN ('add', 'remove') AND o.object_kind IN ('node', 'value')
    AND o.subject IS NOT NULL AND o.predicate IS NOT NULL AND o.object IS NOT NULL
),
win AS (
  SELECT * FROM vops
  QUALIFY row_number() OVER (
    PARTITION BY layer_id, subject, predicate, object_kind, object ORDER BY seq DESC, op_id DESC) = 1
),
prev AS (
  SELECT w.layer_id, w.subject, w.predicate, w.object_kind, w.object,
         arg_max(a.is_add, c.ancestor_depth) AS prev_add
  FROM win w
  JOIN closure c ON c.layer_id = w.layer_id AND c.ancestor_id <> w.layer_id
  JOIN win a ON a.layer_id = c.ancestor_id AND a.subject = w.subject AND a.predicate = w.predicate
            AND a.object_kind = w.object_kind AND a.object = w.object
  GROUP BY ALL
),
kept AS (
  SELECT w.layer_id, CAST(w.is_add AS TINYINT) AS is_add,
         w.subject, w.predicate, w.object_kind, w.object
  FROM win w LEFT JOIN prev p USING (layer_id, subject, predicate, object_kind, object)
  WHERE w.is_add <> coalesce(p.prev_add, 0)
),
target AS (
  SELECT layer_id FROM valid_layers ORDER BY depth DESC, layer_id LIMIT 1
),
target_ancestor AS (
  SELECT c.ancestor_id AS layer_id FROM closure c JOIN target t USING (layer_id)
  WHERE c.ancestor_depth = greatest(1, (SELECT depth FROM valid_layers JOIN target USING (layer_id)) // 2)
),
visible AS (
  SELECT c.layer_id AS at_layer, k.subject, k.predicate, k.object_kind, k.object
  FROM kept k JOIN closure c ON c.ancestor_id = k.layer_id
  GROUP BY ALL
  HAVING sum(CASE WHEN k.is_add = 1 THEN 1 ELSE -1 END) = 1
),
target_state AS (
  SELECT subject, predicate, object_kind, object FROM visible WHERE at_layer = (SELECT layer_id FROM target)
),
ancestor_state AS (
  SELECT subject, predicate, object_kind, object FROM visible
  WHERE at_layer = (SELECT layer_id FROM target_ancestor)
),
other AS (
  SELECT coalesce(
    (SELECT v.layer_id FROM valid_layers v JOIN closure c ON c.layer_id = v.layer_id AND c.ancestor_depth = 1
     WHERE c.ancestor_id <> (SELECT b.ancestor_id FROM closure b JOIN target t USING (layer_id)
                             WHERE b.ancestor_depth = 1)
     ORDER BY v.depth DESC, v.layer_id LIMIT 1),
    (SELECT layer_id FROM target_ancestor)) AS layer_id
),
other_state AS (
  SELECT subject, predicate, object_kind, object FROM visible WHERE at_layer = (SELECT layer_id FROM other)
)
"""


def with_store(select: str) -> str:
    """A full statement: the common part followed by ``select``."""
    return STORE_CTES + select
