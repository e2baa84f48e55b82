"""Dense ids follow the term order exactly, however the range partitions are stored."""

from pyspark.sql import functions as F

from layergraph.operators.dictionary import dense_ids


def test_dense_ids_follow_the_order_over_many_partitions(spark):
    n = 5000
    # terms of uneven length, shuffled into many input partitions
    terms = spark.range(n).select(
        F.concat(F.lit("t"), F.lpad(F.col("id").cast("string"), F.lit(1) + F.col("id") % 7, "0")).alias("term")
    ).distinct().repartition(37)
    spark.conf.set("spark.sql.shuffle.partitions", "23")
    try:
        ids = dense_ids(terms, ["term"]).select("term", "id").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    ordered = sorted(ids, key=lambda r: r.term.encode())
    assert [r.id for r in ordered] == list(range(1, len(ids) + 1))
