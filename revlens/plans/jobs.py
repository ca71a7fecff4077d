"""Whole jobs that write tables: ingestion with store appends, dashboard analysis,
issue snapshots, range reports, competitor benchmarks and exports.

Each job function takes explicit input DataFrames and output folders. The
``(spark, data_dir)`` wrappers run a job into a fresh folder under the
session's shared output folder and return its main table, read back from
what was written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import compare, issues, labelled, prepare, refresh, releases, reports, sentiment, trends
from revlens.plans import landed_queries as landed
from revlens.plans import params
from revlens.schemas import ENRICHED_COLUMNS
from revlens.session import new_run_dir
from revlens.sources import export, play
from revlens.sources.store import (
    ReviewStore,
    first_per_key,
    read_issue_snapshot,
    write_issue_snapshot,
    write_review_table,
)
from revlens.sources.tables import read_table


def enriched_candidates(unioned: DataFrame) -> DataFrame:
    """Standardise unioned rows and add rating sentiment and simple keywords."""
    std = prepare.standardize_reviews(unioned)
    return sentiment.enrich_reviews(std).select(*ENRICHED_COLUMNS)


def one_per_review_id(candidates: DataFrame) -> DataFrame:
    """A review id repeated among candidates keeps its row with the smallest ingest_seq."""
    return first_per_key(candidates, ["review_id"], ["ingest_seq"])


@dataclass
class AppendResult:
    appended: int
    batch_path: str


def append_and_report(candidates: DataFrame, store: ReviewStore) -> AppendResult:
    """Append the candidates the store does not hold yet; their number is also written beside the batches."""
    n, path = store.append(candidates)
    report = store.spark.range(1).select(F.lit(n).cast("bigint").alias("appended"), F.lit(path).alias("batch_path"))
    report.write.mode("append").json(f"{store.append_path}/reports")
    return AppendResult(n, path)


def ingest_into_store(candidates: DataFrame, store: ReviewStore) -> AppendResult:
    """Append the enriched candidates the store does not hold yet, one row per review id; report the count."""
    return append_and_report(one_per_review_id(candidates), store)


def _read_batch(spark: SparkSession, path: str, columns) -> DataFrame:
    return spark.read.parquet(path).select(*columns)


def _store(spark: SparkSession, data_dir: str, run: str) -> ReviewStore:
    return ReviewStore(spark, f"{run}/store_appends", base=read_table(spark, data_dir, "stored_reviews"))


def ingest_reviews_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """All landed sources -> standardised, enriched reviews the store lacks, appended once."""
    run = new_run_dir(spark, "ingest_reviews_batch")
    result = ingest_into_store(enriched_candidates(landed.unioned(spark, data_dir)), _store(spark, data_dir, run))
    return _read_batch(spark, result.batch_path, ENRICHED_COLUMNS)


def upload_csv_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded CSV files -> standardised, enriched reviews the store lacks, appended once."""
    run = new_run_dir(spark, "upload_csv_reviews")
    unioned = prepare.union_sources(csv=landed.csv_reviews(spark, data_dir))
    result = ingest_into_store(enriched_candidates(unioned), _store(spark, data_dir, run))
    return _read_batch(spark, result.batch_path, ENRICHED_COLUMNS)


STORE_FORM = ["review_id", "app_id", "source", "date", "rating", "text", "thumbs_up"]


def append_new_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play review rows whose id the store lacks, appended; the output is what was appended."""
    run = new_run_dir(spark, "append_new_reviews")
    store = _store(spark, data_dir, run)
    result = append_and_report(landed.play_candidates(spark, data_dir), store)
    return _read_batch(spark, result.batch_path, STORE_FORM)


def analyse_landed(enriched: DataFrame, out: str, as_of, by=("app_id",)) -> DataFrame:
    """Write the enriched review table once, then daily, trend, spike and issue tables beside it."""
    spark = enriched.sparkSession
    write_review_table(enriched, f"{out}/reviews")
    reviews = spark.read.parquet(f"{out}/reviews").select(*enriched.columns)
    trends.daily_sentiment(reviews, by).write.parquet(f"{out}/daily")
    daily = spark.read.parquet(f"{out}/daily")
    trends.period_trend(daily, by).write.parquet(f"{out}/trend")
    trends.negative_spikes(daily, by=by).write.parquet(f"{out}/spikes")
    neg = issues.cleaned_negatives(reviews, order="ingest_seq", by=by)
    scored = issues.score_issues(reviews, as_of, order="ingest_seq", by=by, negatives=neg)
    issues.prioritize_issues(scored, by).write.parquet(f"{out}/issues")
    return reviews


def analyse_landed_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard run: landed sources to one enriched table plus daily, trend, spike and issue tables."""
    out = new_run_dir(spark, "analyse_landed_reviews")
    return analyse_landed(enriched_candidates(landed.unioned(spark, data_dir)), out, params.AS_OF)


def issue_snapshot(reviews: DataFrame, out: str, snapshot_path: str, as_of, by=("app_id",)) -> DataFrame:
    """Prioritise issues of every app, write them, and replace those apps' snapshot rows."""
    spark = reviews.sparkSession
    neg = issues.cleaned_negatives(reviews, by=by)
    prioritized = issues.prioritize_issues(issues.score_issues(reviews, as_of, by=by, negatives=neg), by)
    prioritized.write.parquet(f"{out}/issues")
    written = spark.read.parquet(f"{out}/issues")
    write_issue_snapshot(written, snapshot_path)
    return written


def issue_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review store -> ranked issues per app, written as the current issue snapshot."""
    out = new_run_dir(spark, "issue_snapshot_job")
    written = issue_snapshot(read_table(spark, data_dir, "stored_reviews"), out, f"{out}/snapshot", params.AS_OF)
    return written.select("app_id", *issues.ISSUE_COLUMNS)


def replace_issue_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prioritised issues written into an empty snapshot; returns the snapshot after the write."""
    out = new_run_dir(spark, "replace_issue_snapshot")
    reviews = read_table(spark, data_dir, "stored_reviews")
    prioritized = issues.prioritize_issues(issues.score_issues(reviews, params.AS_OF))
    write_issue_snapshot(prioritized, f"{out}/snapshot")
    return read_issue_snapshot(spark, f"{out}/snapshot")


def range_report_tables(reviews: DataFrame, out: str, date_from, date_to, as_of, by=("app_id",)) -> DataFrame:
    """Write summary, issue table and recommendations for a range; returns the summary."""
    spark = reviews.sparkSession
    scope = reports.report_scope(reviews, date_from, date_to)
    neg = issues.cleaned_negatives(scope, by=by)
    scored = issues.score_issues(scope, as_of, by=by, negatives=neg)
    issues.prioritize_issues(scored, by).write.parquet(f"{out}/issues")
    reports.report_summary(scope, by).write.parquet(f"{out}/summary")
    summary = spark.read.parquet(f"{out}/summary")
    reports.report_issue_table(spark.read.parquet(f"{out}/issues"), by).write.parquet(f"{out}/issue_table")
    table = spark.read.parquet(f"{out}/issue_table")
    reports.report_recommendations(summary, table, by).write.parquet(f"{out}/recommendations")
    return summary


def range_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tables for the bundled range, recomputed from in-range rows only."""
    out = new_run_dir(spark, "range_report_job")
    return range_report_tables(
        read_table(spark, data_dir, "stored_reviews"), out, params.REPORT_FROM, params.REPORT_TO, params.AS_OF
    )


def competitor_benchmark(play_reviews: DataFrame, apps: DataFrame, out: str) -> DataFrame:
    """Write competitor reviews, metrics and rating histograms; return head-to-head rows."""
    spark = play_reviews.sparkSession
    compare.standardize_play_rows(play_reviews).write.parquet(f"{out}/benchmark_rows")
    rows = spark.read.parquet(f"{out}/benchmark_rows")
    comp = apps.where(F.col("role") == "competitor").select(
        "app_id", F.col("name").alias("competitor_name"), "rival_of"
    )
    rows.join(comp, "app_id").select(
        "review_id", "app_id", "competitor_name", "rival_of",
        F.lit(compare.COMPETITOR_SOURCE).alias("source"), "date", "rating", "text", "sentiment_label", "sentiment_score",
    ).write.parquet(f"{out}/competitor_reviews")
    compare.competitor_metrics(rows, apps).write.parquet(f"{out}/metrics")
    compare.competitor_rating_distribution(rows, apps).write.parquet(f"{out}/rating_distribution")
    return compare.competitor_head_to_head(spark.read.parquet(f"{out}/metrics"), apps)


def competitor_benchmark_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Own and competitor apps benchmarked in one run."""
    out = new_run_dir(spark, "competitor_benchmark_job")
    return competitor_benchmark(landed.play_reviews(spark, data_dir), read_table(spark, data_dir, "apps"), out)


def release_health_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed Play reviews -> ratings, negative share and top complaints per app version."""
    out = new_run_dir(spark, "release_health_job")
    records = read_table(spark, data_dir, "play_records")
    reviews = play.ingest_play_reviews(records, params.AS_OF, extra=["reviewCreatedVersion"])
    reviews.select("app_id", F.col("reviewCreatedVersion").alias("version"), "date", "rating", "text").write.parquet(f"{out}/reviews")
    releases.release_health(spark.read.parquet(f"{out}/reviews")).write.parquet(f"{out}/releases")
    return spark.read.parquet(f"{out}/releases")


def refresh_edited_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored Play reviews that their authors have edited since, re-scored and taken over by the store."""
    store = _store(spark, data_dir, new_run_dir(spark, "refresh_edited_reviews"))
    return refresh.refresh_store(read_table(spark, data_dir, "play_records"), store)


def backfill_review_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Older store rows without app, category, language, sentiment or keywords, completed; returns the changed rows."""
    store = _store(spark, data_dir, new_run_dir(spark, "backfill_review_store"))
    return refresh.complete_store(store, landed.play_reviews(spark, data_dir), read_table(spark, data_dir, "apps"))


def train_sentiment_classifier(reviews: DataFrame, labels: DataFrame, held_out_from, out: str) -> DataFrame:
    """Learn from labelled reviews, classify all; writes ``model``, ``predictions`` and ``accuracy`` under ``out``."""
    spark = reviews.sparkSession
    known = labelled.labelled_reviews(reviews.select("id", "review_id", "text"), labels, held_out_from)
    model = labelled.fit_sentiment_classifier(known)
    if model is not None:
        model.save(f"{out}/model")
    predictions = labelled.classify_reviews(known, model).select("id", "predicted_label", "true_label", "held_out")
    predictions.write.parquet(f"{out}/predictions")
    predictions = spark.read.parquet(f"{out}/predictions")
    labelled.held_out_accuracy(predictions).write.parquet(f"{out}/accuracy")
    return predictions


def train_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Human labels -> a saved sentiment classifier, its held-out accuracy and a label for every stored review."""
    out = new_run_dir(spark, "train_sentiment_model")
    reviews, labels = (read_table(spark, data_dir, t) for t in ("stored_reviews", "review_labels"))
    return train_sentiment_classifier(reviews, labels, params.HELD_OUT_FROM, out)


def export_reviews_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored review exported as CSV; returns the rows read back from the files."""
    out = new_run_dir(spark, "export_reviews_csv")
    export.export_reviews_csv(read_table(spark, data_dir, "stored_reviews"), out)
    return export.read_reviews_csv(spark, out)


def export_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored review as one JSON object per line; returns the records read back."""
    out = new_run_dir(spark, "export_json_records")
    export.export_json_records(read_table(spark, data_dir, "stored_reviews"), out)
    return export.read_json_records(spark, out)


def export_issue_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prioritised issues of every app as JSON lines; returns (issue, record) read back."""
    out = new_run_dir(spark, "export_issue_records")
    reviews = read_table(spark, data_dir, "stored_reviews")
    prioritized = issues.prioritize_issues(issues.score_issues(reviews, params.AS_OF))
    table = prioritized.select("app_id", *issues.ISSUE_COLUMNS)
    export.export_table_records(table, "issue", out)
    return export.read_table_records(spark, out, "issue").select(
        F.get_json_object("record", "$.app_id").alias("app_id"), "issue", "record"
    )


def export_daily_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily sentiment series of every app as JSON lines; returns (date, record) read back."""
    out = new_run_dir(spark, "export_daily_records")
    daily = trends.daily_sentiment(read_table(spark, data_dir, "stored_reviews"))
    export.export_table_records(daily, "date", out)
    return export.read_table_records(spark, out, "date").select(
        F.get_json_object("record", "$.app_id").alias("app_id"), "date", "record"
    )
