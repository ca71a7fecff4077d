"""Union order, standardisation laws and independence from partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F
from revlens.plans import landed_queries


def test_union_sequence_is_dense_and_ordered(spark, sf001):
    u = landed_queries.union_sources(spark, sf001)
    seqs = sorted(r.ingest_seq for r in u.select("ingest_seq").collect())
    assert seqs == list(range(1, len(seqs) + 1))
    first_non_play = u.where(F.col("source") != "Google Play").agg(F.min("ingest_seq")).first()[0]
    last_play = u.where(F.col("source") == "Google Play").agg(F.max("ingest_seq")).first()[0]
    assert last_play < first_non_play


def test_standardize_laws(spark, odd):
    std = landed_queries.standardize_reviews(spark, odd)
    rows = std.collect()
    keys = [(r.app_id, r.text) for r in rows]
    assert len(keys) == len(set(keys))
    assert all(len(r.text) > 10 and r.date is not None and 1 <= r.rating <= 5 for r in rows)
    assert all(r.week.count("/") == 1 for r in rows)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from revlens.plans import store_queries

    def key(t):
        return tuple((x is None, str(x)) for x in t)

    base = sorted(map(tuple, store_queries.prioritize_issues(spark, sf001).collect()), key=key)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        again = sorted(map(tuple, store_queries.prioritize_issues(spark, sf001).collect()), key=key)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert base == again
