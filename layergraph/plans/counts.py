"""Counting jobs: per layer, per stack, per predicate and per subject."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from layergraph.operators import stats
from layergraph.plans.context import StoreJob
from layergraph.plans.reads import most_frequent
from layergraph.plans.store_sql import with_store


def layer_change_counts(spark: SparkSession, root: str) -> DataFrame:
    """Additions and removals each valid layer itself made."""
    job = StoreJob(spark, root)
    return stats.change_counts(job.changes(), job.lineage)


LAYER_CHANGE_COUNTS_SQL = with_store(
    "SELECT v.layer_id, CAST(coalesce(sum(k.is_add), 0) AS BIGINT) AS additions, "
    "CAST(coalesce(sum(1 - k.is_add), 0) AS BIGINT) AS removals "
    "FROM valid_layers v LEFT JOIN kept k USING (layer_id) GROUP BY v.layer_id"
)


def layer_total_counts(spark: SparkSession, root: str) -> DataFrame:
    """Additions, removals and visible triples over every valid layer's stack."""
    job = StoreJob(spark, root)
    return stats.total_counts(job.changes(), job.lineage, job.layout)


LAYER_TOTAL_COUNTS_SQL = with_store(
    """
SELECT c.layer_id,
  CAST(count(k.is_add) FILTER (WHERE k.is_add = 1) AS BIGINT) AS total_additions,
  CAST(count(k.is_add) FILTER (WHERE k.is_add = 0) AS BIGINT) AS total_removals,
  CAST(count(k.is_add) FILTER (WHERE k.is_add = 1) - count(k.is_add) FILTER (WHERE k.is_add = 0) AS BIGINT)
    AS triples
FROM closure c LEFT JOIN kept k ON k.layer_id = c.ancestor_id
GROUP BY c.layer_id
"""
)


def node_value_count(spark: SparkSession, root: str) -> DataFrame:
    """Distinct nodes and values ever added along every valid layer's stack."""
    job = StoreJob(spark, root)
    return stats.known_counts(stats.added_terms(job.changes()), ["term_kind", "term"], job.lineage, job.layout)


_TERMS_SQL = (
    "(SELECT layer_id, 'node' AS term_kind, subject AS term FROM kept WHERE is_add = 1 "
    "UNION SELECT layer_id, object_kind, object FROM kept WHERE is_add = 1)"
)

NODE_VALUE_COUNT_SQL = with_store(
    f"""
SELECT v.layer_id, CAST(count(t.term) AS BIGINT) AS n
FROM valid_layers v LEFT JOIN (
  SELECT DISTINCT c.layer_id, t.term_kind, t.term
  FROM closure c JOIN {_TERMS_SQL} t ON t.layer_id = c.ancestor_id
) t USING (layer_id)
GROUP BY v.layer_id
"""
)


def predicate_count(spark: SparkSession, root: str) -> DataFrame:
    """Distinct predicates ever added along every valid layer's stack."""
    job = StoreJob(spark, root)
    return stats.known_counts(stats.added_predicates(job.changes()), ["term"], job.lineage, job.layout)


PREDICATE_COUNT_SQL = with_store(
    """
SELECT v.layer_id, CAST(count(DISTINCT k.predicate) AS BIGINT) AS n
FROM valid_layers v LEFT JOIN closure c USING (layer_id)
LEFT JOIN kept k ON k.layer_id = c.ancestor_id AND k.is_add = 1
GROUP BY v.layer_id
"""
)


def approx_node_value_count(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog estimate of the distinct nodes and values of every valid layer's stack."""
    job = StoreJob(spark, root)
    return stats.approx_known_counts(stats.added_terms(job.changes()), job.lineage)


def predicate_churn(spark: SparkSession, root: str) -> DataFrame:
    """Kept additions, removals, layers and subjects per predicate over the whole store."""
    return stats.predicate_churn(StoreJob(spark, root).changes())


PREDICATE_CHURN_SQL = with_store(
    "SELECT predicate, CAST(sum(is_add) AS BIGINT) AS additions, CAST(sum(1 - is_add) AS BIGINT) AS removals, "
    "count(DISTINCT layer_id) AS layers, count(DISTINCT subject) AS subjects FROM kept GROUP BY predicate"
)


def sp_card(spark: SparkSession, root: str) -> DataFrame:
    """Visible triples per (subject, predicate) in the target layer."""
    job = StoreJob(spark, root)
    return stats.sp_card(job.snapshot(job.target))


SP_CARD_SQL = with_store("SELECT subject, predicate, count(*) AS n FROM target_state GROUP BY ALL")


def objects_by_subject(spark: SparkSession, root: str) -> DataFrame:
    """Sorted objects per subject under the target layer's most frequent predicate."""
    job = StoreJob(spark, root)
    state = job.snapshot(job.target)
    pick = most_frequent(state, "predicate")
    if pick is None:
        return stats.objects_by_subject(state, "").limit(0)
    return stats.objects_by_subject(state, pick[0])


OBJECTS_BY_SUBJECT_SQL = with_store(
    """
SELECT subject, list({'object_kind': object_kind, 'object': object} ORDER BY object_kind, object) AS objects
FROM target_state
WHERE predicate = (SELECT predicate FROM target_state GROUP BY ALL ORDER BY count(*) DESC, predicate LIMIT 1)
GROUP BY subject
"""
)
