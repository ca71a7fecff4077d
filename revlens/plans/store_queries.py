"""Queries over the review store (``stored_reviews``), one function per query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.language import language_first_match, language_last_match
from revlens.functions.segments import segment
from revlens.functions.text import clean_text, keywords_leading as leading_tokens, keywords_simple as simple_keywords
from revlens.operators import browse, inference, issues, keyphrases, labelled, reports, roi, sentiment, summary, trends
from revlens.operators.prepare import dedupe_reviews as dedupe
from revlens.plans import params
from revlens.session import output_root
from revlens.sources.index import ReviewIndex, fingerprint
from revlens.sources.store import read_review_store as typed_store
from revlens.sources.tables import read_table, table_path


def stored(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_reviews")


def indexed(spark: SparkSession, data_dir: str) -> ReviewIndex:
    """The store's indexed copy under the session's output folder, made at first use and again when the store changes."""
    source = table_path(data_dir, "stored_reviews")
    return ReviewIndex(spark, f"{output_root(spark)}/revlens/index/{fingerprint(spark, source)}").build(stored(spark, data_dir))


# --- projections and enrichment -------------------------------------------------

def clean_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned text of every stored review."""
    return stored(spark, data_dir).select("id", clean_text(F.col("text")).alias("clean_text"))


def rating_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment label and confidence from each review's stars."""
    df = sentiment.rating_sentiment(stored(spark, data_dir).select("id", "rating"))
    return df.select("id", "sentiment_label", "sentiment_score", "sentiment_method")


def keywords_simple(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five non-stopword words of 4+ ASCII letters per review."""
    return stored(spark, data_dir).select("id", simple_keywords(F.col("text")).alias("keywords"))


def keywords_leading(spark: SparkSession, data_dir: str) -> DataFrame:
    """First four lower-cased whitespace tokens per review."""
    return stored(spark, data_dir).select("id", leading_tokens(F.col("text")).alias("keywords"))


def tag_language_first_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language by the summary rule profile (first match wins)."""
    return stored(spark, data_dir).select("id", language_first_match(F.col("text")).alias("language"))


def tag_language_last_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language by the dashboard rule profile (last match wins)."""
    return stored(spark, data_dir).select("id", language_last_match(F.col("text")).alias("language"))


def segment_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewer segment of every review."""
    s = stored(spark, data_dir)
    return s.select("id", segment(F.col("rating"), F.col("sentiment_label")).alias("segment"))


def read_review_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store as one typed table with defaults for rows of older schema versions."""
    return typed_store(stored(spark, data_dir))


def dedupe_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """First stored review per exact text within each app."""
    s = stored(spark, data_dir).select("id", "review_id", "app_id", "source", "date", "text")
    return dedupe(s).select("id", "review_id", "app_id", "source", "date", "text")


def normalize_sentiment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw model outputs mapped to three labels with a three-decimal confidence."""
    return sentiment.normalize_sentiment_labels(read_table(spark, data_dir, "model_outputs"))


def enrich_with_model_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest normalised model sentiment per stored review, else the rating rule."""
    s = stored(spark, data_dir).select("id", "review_id", "rating")
    e = sentiment.enrich_with_model_outputs(s, read_table(spark, data_dir, "model_outputs"))
    return e.select(
        "id",
        "review_id",
        F.col("model_sentiment_label").alias("sentiment_label"),
        F.col("model_sentiment_score").alias("sentiment_score"),
        F.col("model_sentiment_method").alias("sentiment_method"),
    )


# --- aggregations ----------------------------------------------------------------

def daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per app and observed day: sentiment, rating, counts and 7-row rolling mean."""
    return trends.daily_sentiment(stored(spark, data_dir))


def _daily(spark, data_dir):
    return trends.daily_sentiment(stored(spark, data_dir))


def rolling_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """7-row rolling mean of daily sentiment per app."""
    return _daily(spark, data_dir).select("app_id", "date", "rolling_sentiment")


def recent_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily series of the last 30 days, filtered before rolling."""
    return trends.recent_daily_sentiment(stored(spark, data_dir), params.AS_OF, params.RECENT_DAYS)


def weekly_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per app and week: totals, mean rating, positive and negative shares."""
    return summary.weekly_breakdown(stored(spark, data_dir))


def sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per app: totals, label shares, mean rating, sources and date range."""
    return summary.sentiment_summary(stored(spark, data_dir))


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per sentiment label and app."""
    return summary.sentiment_distribution(stored(spark, data_dir))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per star rating and app."""
    return summary.rating_distribution(stored(spark, data_dir))


def source_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per source and sentiment label for each app."""
    return summary.source_sentiment(stored(spark, data_dir))


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 100 words of each app's negative reviews."""
    return summary.term_frequencies(stored(spark, data_dir))


def language_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per detected language (summary rule profile) for each app; English always listed."""
    return summary.language_distribution(stored(spark, data_dir))


def language_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per detected language (dashboard rule profile) and sentiment label for each app."""
    return summary.language_sentiment(stored(spark, data_dir))


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per app and reviewer segment: count, share, mean rating and engagement action."""
    return summary.segment_summary(stored(spark, data_dir))


def store_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store totals overall, per source and per label."""
    return summary.store_stats(stored(spark, data_dir))


# --- time series -----------------------------------------------------------------

def period_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent change of mean daily sentiment from the first to the last half of each app's series."""
    return trends.period_trend(_daily(spark, data_dir))


def negative_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose negative count lies more than two sample SDs above the app's daily mean."""
    return trends.negative_spikes(_daily(spark, data_dir), 2.0)


def sentiment_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low-recent-sentiment and negative-spike alerts per app."""
    return trends.sentiment_alerts(_daily(spark, data_dir), -0.3)


def sentiment_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fourteen-day least-squares forecast of rolling sentiment per app."""
    return trends.sentiment_forecast(_daily(spark, data_dir), 14)


def rating_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projected mean rating per app from the sentiment forecast."""
    return trends.rating_forecast(_daily(spark, data_dir), 14)


def trends_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per app: trend direction, change and message, spike count and earliest spike days."""
    return trends.trends_snapshot(_daily(spark, data_dir))


# --- issues ------------------------------------------------------------------------

def issue_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 keywords of each app's negative reviews."""
    return issues.issue_candidates(stored(spark, data_dir))


def _scored(spark, data_dir):
    return issues.score_issues(stored(spark, data_dir), params.AS_OF)


def _prioritized(spark, data_dir):
    return issues.prioritize_issues(_scored(spark, data_dir))


def score_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, recency, confidence and a quote for each candidate issue."""
    return _scored(spark, data_dir).drop("rank")


def prioritize_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted priority score and tier of each issue."""
    return _prioritized(spark, data_dir).select("app_id", *issues.ISSUE_COLUMNS)


def issue_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """First three negative reviews quoted per scored issue."""
    s = stored(spark, data_dir)
    neg = issues.cleaned_negatives(s)
    return issues.issue_quotes(s, issues.score_issues(s, params.AS_OF, negatives=neg), negatives=neg)


def issue_weekly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per app, scored issue and week: how many negative reviews mention the issue."""
    s = stored(spark, data_dir)
    return issues.issue_weekly_counts(s, issues.score_issues(s, params.AS_OF))


def top_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 10 Critical issues per app."""
    return issues.top_issues(_prioritized(spark, data_dir), "Critical", 10)


def priority_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issues per priority tier for each app."""
    return issues.priority_counts(_prioritized(spark, data_dir))


def issue_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROI estimate for each app's top five Critical issues."""
    s = stored(spark, data_dir)
    p = issues.prioritize_issues(issues.score_issues(s, params.AS_OF))
    return roi.issue_roi(s, p, read_table(spark, data_dir, "apps"))


def roi_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per app: summed revenue gain and net return, and current mean rating."""
    s = stored(spark, data_dir)
    p = issues.prioritize_issues(issues.score_issues(s, params.AS_OF))
    r = roi.issue_roi(s, p, read_table(spark, data_dir, "apps"))
    return roi.roi_totals(s, p, r)


# --- selections ---------------------------------------------------------------------

def filter_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored reviews of Q1 2026 from the two stores, negative or neutral, with 2+ stars."""
    f = browse.filter_reviews(
        stored(spark, data_dir),
        date_from=params.FILTER_FROM,
        date_to=params.FILTER_TO,
        sources=params.FILTER_SOURCES,
        sentiments=params.FILTER_SENTIMENTS,
        min_rating=params.FILTER_MIN_RATING,
    )
    return f.select("id", "review_id", "app_id", "source", "date", "rating", "sentiment_label")


def search_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored reviews whose text mentions 'crash', ignoring case; skips files that cannot hold the word."""
    f = browse.search_reviews(indexed(spark, data_dir).candidates(params.SEARCH_QUERY), params.SEARCH_QUERY)
    return f.select("id", "review_id", "app_id", "date", "text")


def review_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored reviews for the review ids that appear in model outputs; reads only the partitions of these ids."""
    requested = read_table(spark, data_dir, "model_outputs").select("review_id")
    found = typed_store(indexed(spark, data_dir).look_up(requested))
    return found.select(
        "ingest_seq", "review_id", "app_id", "source", "date", "rating", "text", "sentiment_label", "sentiment_score"
    )


def list_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """First page (500) of negative Play reviews, newest first."""
    page = browse.list_reviews(stored(spark, data_dir), "Google Play", "negative", 1, 500, 0)
    return page.select("position", "id", "review_id", "app_id", "date", "rating", "text", "sentiment_label")


def recent_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five newest reviews of each app."""
    r = browse.recent_reviews(stored(spark, data_dir), 5)
    return r.select("app_id", "position", "id", "date", "source", "rating", "sentiment_label", "text")


def browse_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 500 most confident reviews per app (sentiment_score descending)."""
    b = browse.browse_reviews(stored(spark, data_dir), "sentiment_score", True, 500)
    return b.select("app_id", "position", "id", "date", "rating", "sentiment_label", "sentiment_score", "text")


def segment_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first three reviews of each reviewer segment per app."""
    s = browse.segment_samples(stored(spark, data_dir), 3)
    return s.select("app_id", "segment", "sample_no", "id", "text", "rating", "date", "source")


# --- range report ----------------------------------------------------------------------

def _report_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_scope(stored(spark, data_dir), params.REPORT_FROM, params.REPORT_TO)


def report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline numbers of the Q2 2026 report per app, recomputed from in-range rows."""
    return reports.report_summary(_report_scope(spark, data_dir))


def report_issue_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five Critical and Moderate issues of the Q2 2026 report per app."""
    return reports.scope_issue_table(_report_scope(spark, data_dir), params.AS_OF)


def report_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered rule-based actions of the Q2 2026 report per app."""
    scope = _report_scope(spark, data_dir)
    return reports.report_recommendations(reports.report_summary(scope), reports.scope_issue_table(scope, params.AS_OF))


# --- model inference ---------------------------------------------------------------------

def model_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment of every stored review; with no model configured, the star-rating rule."""
    s = stored(spark, data_dir).select("id", "review_id", "rating", "text")
    return inference.model_sentiment(s).select("id", "review_id", "sentiment_label", "sentiment_score", "sentiment_method")


def insight_briefs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One insight prompt per app; completions are empty until a language model is supplied."""
    return inference.insight_briefs(stored(spark, data_dir), params.AS_OF)


def reply_drafts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reply prompt per negative review; replies are empty until a language model is supplied."""
    return inference.reply_drafts(stored(spark, data_dir))


def keyphrases_statistical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five best key phrases of up to two words per stored review."""
    return keyphrases.keyphrases(stored(spark, data_dir).select("id", "text"))


# --- how good the models are ------------------------------------------------------

def sentiment_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of every sentiment model and of the star rule against human labels, per source."""
    outputs = read_table(spark, data_dir, "model_outputs").unionByName(read_table(spark, data_dir, "other_model_outputs"))
    return labelled.compare_models(stored(spark, data_dir), read_table(spark, data_dir, "review_labels"), outputs)


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the fourteen-day sentiment forecast over each app's history, per step."""
    return trends.forecast_backtest(trends.daily_sentiment(stored(spark, data_dir)))
