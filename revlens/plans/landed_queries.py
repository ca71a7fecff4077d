"""Queries over landed source tables: ingestion, standardisation and benchmarking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.operators import compare, prepare, support
from revlens.plans import params
from revlens.schemas import REVIEW_COLUMNS
from revlens.sources import appstore, csv_files, email, play
from revlens.sources.tables import read_table


def play_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return play.ingest_play_reviews(read_table(spark, data_dir, "play_records"), params.AS_OF)


def app_store_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return appstore.ingest_app_store_feed(
        read_table(spark, data_dir, "appstore_pages"), read_table(spark, data_dir, "apps"), params.AS_OF
    )


def csv_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_files.ingest_csv_reviews(read_table(spark, data_dir, "csv_uploads"), params.AS_OF)


def mailbox_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return email.split_mailboxes(read_table(spark, data_dir, "mailboxes"))


def email_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return email.ingest_email_feedback(mailbox_messages(spark, data_dir), params.AS_OF)


def ingest_play_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """One review row per Play review id, latest version kept."""
    return play_reviews(spark, data_dir)


def ingest_app_store_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review rows from App Store feed pages."""
    return app_store_reviews(spark, data_dir)


def ingest_csv_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review rows from uploaded CSV files."""
    return csv_reviews(spark, data_dir)


def split_mailboxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages of mailbox files."""
    return mailbox_messages(spark, data_dir)


def ingest_email_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review rows from mailbox messages."""
    return email_reviews(spark, data_dir)


def unioned(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.union_sources(
        play_reviews(spark, data_dir),
        app_store_reviews(spark, data_dir),
        csv_reviews(spark, data_dir),
        email_reviews(spark, data_dir),
    )


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four landed sources as one review table with a global ingest order."""
    return unioned(spark, data_dir)


def standardize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, filtered, de-duplicated review rows with the week label."""
    std = prepare.standardize_reviews(unioned(spark, data_dir))
    return std.select(*REVIEW_COLUMNS, "week", "ingest_seq")


def ingest_competitor_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised, rating-scored reviews of competitor apps."""
    return compare.ingest_competitor_reviews(play_reviews(spark, data_dir), read_table(spark, data_dir, "apps"))


def _benchmark_rows(spark, data_dir):
    return compare.standardize_play_rows(play_reviews(spark, data_dir))


def competitor_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per app (own or competitor): totals, mean rating and sentiment shares."""
    return compare.competitor_metrics(_benchmark_rows(spark, data_dir), read_table(spark, data_dir, "apps"))


def competitor_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star histogram per app."""
    return compare.competitor_rating_distribution(_benchmark_rows(spark, data_dir), read_table(spark, data_dir, "apps"))


def competitor_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Own apps against their rivals."""
    apps = read_table(spark, data_dir, "apps")
    metrics = compare.competitor_metrics(_benchmark_rows(spark, data_dir), apps)
    return compare.competitor_head_to_head(metrics, apps)


def play_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play review rows in store form, the candidates of an append."""
    return play_reviews(spark, data_dir).select(
        "review_id", "app_id", "source", "date", "rating", "text", "thumbs_up"
    )


def support_reply_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reply rate and median hours to reply per app and star rating."""
    return support.support_replies(read_table(spark, data_dir, "play_records"))
