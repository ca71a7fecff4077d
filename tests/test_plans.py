"""Physical plans: filters reach the scan, no Python in the hot path, top-k limits before shuffles."""

from __future__ import annotations

import pytest

from revlens.llm.repeated_bytes import drop_repeated_passages
from revlens.plans import landed_queries, store_queries


def plan_of(df) -> str:
    """The formatted physical plan, as ``DataFrame.explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = plan_of(store_queries.filter_reviews(spark, sf001))
    for pushed in ["GreaterThanOrEqual(date,2026-01-01)", "LessThanOrEqual(date,2026-03-31)",
                   "In(source, [App Store,Google Play])", "In(sentiment_label, [negative,neutral])",
                   "GreaterThanOrEqual(rating,2)"]:
        assert pushed in plan
    assert "ReadSchema: struct<id:bigint,review_id:string,source:string,date:date,rating:int," in plan


@pytest.mark.parametrize(
    "name",
    ["daily_sentiment", "sentiment_summary", "prioritize_issues", "term_frequencies", "language_distribution",
     "trends_snapshot", "enrich_with_model_outputs", "report_recommendations", "segment_summary", "store_stats"],
)
def test_no_python_evaluation(spark, sf001, name):
    plan = plan_of(getattr(store_queries, name)(spark, sf001))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan and "MapInPandas" not in plan


@pytest.mark.parametrize(
    "name", ["recent_reviews", "browse_reviews", "segment_samples", "term_frequencies", "issue_candidates", "issue_quotes"]
)
def test_top_k_is_limited_before_the_shuffle(spark, sf001, name):
    df = getattr(store_queries, name)(spark, sf001)
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in text


def test_store_stats_is_one_scan(spark, sf001):
    text = store_queries.store_stats(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert text.count("FileScan parquet") == 1 and "Expand" in text


@pytest.mark.parametrize("name", ["prioritize_issues", "issue_quotes", "report_recommendations", "roi_totals",
                                  "trends_snapshot", "rating_forecast", "enrich_with_model_outputs"])
def test_joins_are_keyed(spark, sf001, name):
    plan = plan_of(getattr(store_queries, name)(spark, sf001))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_month_partitions_are_pruned_by_date_filters(spark, sf001):
    import tempfile

    from revlens.operators import browse
    from revlens.sources.store import write_review_table

    path = f"{tempfile.mkdtemp(prefix='revlens-months-')}/reviews"
    write_review_table(store_queries.stored(spark, sf001), path)
    table = spark.read.parquet(path)
    picked = browse.filter_reviews(table, date_from="2026-01-01", date_to="2026-03-31")
    plan = plan_of(picked)
    assert "PartitionFilters: [isnotnull(month" in plan and "2026-01" in plan and "2026-03" in plan
    want = store_queries.stored(spark, sf001).where("date between '2026-01-01' and '2026-03-31'").count()
    assert picked.count() == want


def test_issue_matching_shuffles_no_review_text(spark, sf001):
    from revlens.operators import issues

    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        neg = issues.cleaned_negatives(store_queries.stored(spark, sf001))
        matches = issues._matches(neg, issues.issue_candidates(neg, negatives=neg), issues.BY)
        plan = matches._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "FileScan" not in plan
    assert "text" not in matches.columns


def test_later_pages_start_behind_the_last_row_seen(spark, sf001):
    from revlens.operators import browse

    reviews = store_queries.stored(spark, sf001)
    page, after = [], None
    for _ in range(4):
        rows = browse.list_reviews(reviews, "Google Play", limit=7, after=after).collect()
        page += [r.id for r in rows]
        after = (rows[-1].date, rows[-1].id)
    assert page == [r.id for r in browse.list_reviews(reviews, "Google Play", limit=28).collect()]
    assert page[14:21] == [r.id for r in browse.list_reviews(reviews, "Google Play", limit=7, offset=14).collect()]
    assert "LessThanOrEqual(date," in plan_of(browse.list_reviews(reviews, limit=7, after=after))


@pytest.mark.parametrize("name, key", [("ingest_csv_reviews", "upload_id"), ("split_mailboxes", "mailbox_id")])
def test_landed_files_are_dealt_out_before_parsing(spark, sf001, name, key):
    assert f"hashpartitioning({key}#" in plan_of(getattr(landed_queries, name)(spark, sf001))


def test_passages_are_cut_and_decoded_in_one_python_step(spark):
    documents = spark.createDataFrame([(1, "a text made up for this test")], "doc_id long, text string")
    plan = plan_of(drop_repeated_passages(documents))
    assert "FlatMapCoGroupsInArrow" in plan and "MapInArrow" not in plan
