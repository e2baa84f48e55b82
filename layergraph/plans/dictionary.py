"""Dictionary jobs for the target layer: ids of terms, and triples encoded as ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layergraph import TRIPLE
from layergraph.operators import dictionary as dic
from layergraph.operators import encoding, publish
from layergraph.operators.algebra import stack_changes
from layergraph.plans.context import StoreJob
from layergraph.plans.reads import most_frequent
from layergraph.plans.store_sql import with_store
from layergraph.session import cut, scratch_path


def layer_dictionary(job: StoreJob, layer_id: str | None) -> DataFrame:
    """Dictionary (term_kind, term, id) of any layer; no layer gives an empty dictionary."""
    changes = stack_changes(job.ops(), job.stack(layer_id))
    return cut(dic.build_dictionary(dic.stack_terms(changes.where(F.col("is_add") == 1))), "dictionary")


def target_dictionary(job: StoreJob) -> DataFrame:
    """Dictionary of the target layer (built once per job object)."""
    if not hasattr(job, "_dictionary"):
        job._dictionary = layer_dictionary(job, job.target)
    return job._dictionary


def decode_for_commit(job: StoreJob, layer_id: str, id_ops: DataFrame) -> DataFrame:
    """Id operations meant for ``layer_id``, decoded against the dictionary of its parent.

    ``id_ops`` holds op_id, op, subject_id, predicate_id, object_id.  Ids the parent does not
    know make the operation 'unknown_id' (see :func:`layergraph.operators.dictionary.decode_id_ops`).
    """
    stack = job.stack(layer_id)
    parent = stack[-2][0] if len(stack) > 1 else None
    return dic.decode_id_ops(id_ops, layer_dictionary(job, parent))


DICTIONARY_CTES = """,
stack_adds AS (
  SELECT k.*, c.ancestor_depth AS depth FROM kept k JOIN closure c ON c.ancestor_id = k.layer_id
  WHERE c.layer_id = (SELECT layer_id FROM target) AND k.is_add = 1
),
terms AS (
  SELECT term_kind, term, min(depth) AS depth FROM (
    SELECT 'node' AS term_kind, subject AS term, depth FROM stack_adds
    UNION ALL SELECT object_kind, object, depth FROM stack_adds
    UNION ALL SELECT 'predicate', predicate, depth FROM stack_adds
  ) GROUP BY ALL
),
dict AS (
  SELECT term_kind, term, CAST(row_number() OVER (
           ORDER BY depth, CASE WHEN term_kind = 'node' THEN 0 ELSE 1 END, term) AS BIGINT) AS id
  FROM terms WHERE term_kind <> 'predicate'
  UNION ALL
  SELECT term_kind, term, CAST(row_number() OVER (ORDER BY depth, term) AS BIGINT)
  FROM terms WHERE term_kind = 'predicate'
),
encoded AS (
  SELECT s.id AS subject_id, p.id AS predicate_id, o.id AS object_id
  FROM target_state t
  JOIN dict s ON s.term_kind = 'node' AND s.term = t.subject
  JOIN dict p ON p.term_kind = 'predicate' AND p.term = t.predicate
  JOIN dict o ON o.term_kind = t.object_kind AND o.term = t.object
)
"""


def with_dictionary(select: str) -> str:
    return with_store(DICTIONARY_CTES + select)


def term_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Ids of every node, value and predicate known to the target layer."""
    return target_dictionary(StoreJob(spark, root))


TERM_DICTIONARY_SQL = with_dictionary("SELECT * FROM dict")


def subject_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids of the subjects of kept additions in the target's stack."""
    job = StoreJob(spark, root)
    adds = stack_changes(job.ops(), job.stack(job.target)).where(F.col("is_add") == 1)
    subjects = adds.select(F.col("subject").alias("term")).distinct()
    nodes = target_dictionary(job).where(F.col("term_kind") == "node")
    return nodes.join(subjects, "term").select(F.col("term").alias("subject"), "id")


SUBJECT_IDS_SQL = with_dictionary(
    "SELECT term AS subject, id FROM dict WHERE term_kind = 'node' AND term IN (SELECT subject FROM stack_adds)"
)


def predicate_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids of the predicates known to the target layer."""
    d = target_dictionary(StoreJob(spark, root))
    return d.where(F.col("term_kind") == "predicate").select(F.col("term").alias("predicate"), "id")


PREDICATE_IDS_SQL = with_dictionary("SELECT term AS predicate, id FROM dict WHERE term_kind = 'predicate'")


def object_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids of the tagged objects of kept additions in the target's stack."""
    job = StoreJob(spark, root)
    adds = stack_changes(job.ops(), job.stack(job.target)).where(F.col("is_add") == 1)
    objects = adds.select(F.col("object_kind").alias("term_kind"), F.col("object").alias("term")).distinct()
    return target_dictionary(job).join(objects, ["term_kind", "term"]).select(
        F.col("term_kind").alias("object_kind"), F.col("term").alias("object"), "id"
    )


OBJECT_IDS_SQL = with_dictionary(
    "SELECT d.term_kind AS object_kind, d.term AS object, d.id FROM dict d "
    "WHERE (d.term_kind, d.term) IN (SELECT (object_kind, object) FROM stack_adds)"
)


def encode_triples(spark: SparkSession, root: str) -> DataFrame:
    """The target layer's visible triples as id triples."""
    job = StoreJob(spark, root)
    return dic.encode(job.snapshot(job.target), target_dictionary(job))


ENCODE_TRIPLES_SQL = with_dictionary("SELECT * FROM encoded")


def decode_triples(spark: SparkSession, root: str) -> DataFrame:
    """Id triples of the target layer turned back into text triples."""
    job = StoreJob(spark, root)
    d = target_dictionary(job)
    return dic.decode(dic.encode(job.snapshot(job.target), d), d)


DECODE_TRIPLES_SQL = with_store("SELECT * FROM target_state")


def id_pattern(spark: SparkSession, root: str) -> DataFrame:
    """Id triples of the target layer with the id of its most frequent predicate."""
    job = StoreJob(spark, root)
    state = job.snapshot(job.target)
    d = target_dictionary(job)
    pick = most_frequent(state, "predicate")
    encoded = dic.encode(state, d)
    if pick is None:
        return encoded.limit(0)
    row = d.where((F.col("term_kind") == "predicate") & (F.col("term") == pick[0])).select("id").first()
    return dic.match_ids(encoded, predicate_id=row["id"])


ID_PATTERN_SQL = with_dictionary(
    "SELECT * FROM encoded WHERE predicate_id = (SELECT id FROM dict WHERE term_kind = 'predicate' AND term = "
    "(SELECT predicate FROM target_state GROUP BY ALL ORDER BY count(*) DESC, predicate LIMIT 1))"
)


def _own_encoded(spark: SparkSession, root: str, is_add: int) -> DataFrame:
    job = StoreJob(spark, root)
    stack = job.stack(job.target)
    own = stack_changes(job.ops(), stack).where((F.col("depth") == len(stack)) & (F.col("is_add") == is_add))
    return dic.encode(own.select(*TRIPLE), target_dictionary(job))


def id_additions(spark: SparkSession, root: str) -> DataFrame:
    """The target layer's own kept additions as id triples."""
    return _own_encoded(spark, root, 1)


def id_removals(spark: SparkSession, root: str) -> DataFrame:
    """The target layer's own kept removals as id triples."""
    return _own_encoded(spark, root, 0)


def _own_encoded_sql(is_add: int) -> str:
    return with_dictionary(
        f"""
SELECT s.id AS subject_id, p.id AS predicate_id, o.id AS object_id
FROM kept t
JOIN dict s ON s.term_kind = 'node' AND s.term = t.subject
JOIN dict p ON p.term_kind = 'predicate' AND p.term = t.predicate
JOIN dict o ON o.term_kind = t.object_kind AND o.term = t.object
WHERE t.layer_id = (SELECT layer_id FROM target) AND t.is_add = {is_add}
"""
    )


ID_ADDITIONS_SQL = _own_encoded_sql(1)
ID_REMOVALS_SQL = _own_encoded_sql(0)


def encode_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every layer's kept changes as integer triples, written with the terms that each layer is first to add.

    The output folder holds ``terms`` (each layer's new terms with their ids) and ``triples``, and in
    ``quarantine/differences`` the changes that do not come back when the written ids are decoded.
    """
    job, folder = StoreJob(spark, root), out or scratch_path(spark, "encoded-history")
    changes = cut(job.changes(), "changes")
    terms, triples = encoding.encode_changes(changes, job.layout)
    terms.write.parquet(f"{folder}/terms")
    triples.write.parquet(f"{folder}/triples")
    coded = spark.read.parquet(f"{folder}/triples")
    decoded = encoding.decode_changes(coded, spark.read.parquet(f"{folder}/terms"), job.lineage, job.layout)
    publish.quarantine(encoding.differences(changes, decoded), folder, "differences")
    return coded


ENCODE_HISTORY_SQL = with_store(
    """
, adds AS (
  SELECT c.layer_id, c.ancestor_depth AS depth, k.subject, k.predicate, k.object_kind, k.object
  FROM kept k JOIN closure c ON c.ancestor_id = k.layer_id WHERE k.is_add = 1
),
known AS (
  SELECT layer_id, term_kind, term, min(depth) AS depth FROM (
    SELECT layer_id, 'node' AS term_kind, subject AS term, depth FROM adds
    UNION ALL SELECT layer_id, object_kind, object, depth FROM adds
    UNION ALL SELECT layer_id, 'predicate', predicate, depth FROM adds
  ) GROUP BY ALL
),
ids AS (
  SELECT layer_id, term_kind, term, row_number() OVER (
           PARTITION BY layer_id, term_kind = 'predicate'
           ORDER BY depth, CASE WHEN term_kind = 'node' THEN 0 ELSE 1 END, term) AS id
  FROM known
)
SELECT k.layer_id, k.is_add, s.id AS subject_id, p.id AS predicate_id, o.id AS object_id
FROM kept k
JOIN ids s ON s.layer_id = k.layer_id AND s.term_kind = 'node' AND s.term = k.subject
JOIN ids p ON p.layer_id = k.layer_id AND p.term_kind = 'predicate' AND p.term = k.predicate
JOIN ids o ON o.layer_id = k.layer_id AND o.term_kind = k.object_kind AND o.term = k.object
"""
)
