"""Declared schemas of the landed tables, the review store and review rows."""

from __future__ import annotations

from pyspark.sql import types as T

APPS = T.StructType([
    T.StructField("app_id", T.StringType()),
    T.StructField("store_app_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("rival_of", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("monthly_active_users", T.LongType()),
    T.StructField("revenue_per_user", T.DoubleType()),
])

PLAY_RECORDS = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("app_id", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("reviewId", T.StringType()),
    T.StructField("userName", T.StringType()),
    T.StructField("at", T.TimestampType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("content", T.StringType()),
    T.StructField("thumbsUpCount", T.IntegerType()),
    T.StructField("reviewCreatedVersion", T.StringType()),
    T.StructField("replyContent", T.StringType()),
    T.StructField("repliedAt", T.TimestampType()),
])

APPSTORE_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("store_app_id", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

CSV_UPLOADS = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("uploaded_at", T.TimestampType()),
    T.StructField("app_id", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("content", T.StringType()),
])

MAILBOXES = T.StructType([
    T.StructField("mailbox_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("app_id", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("raw", T.BinaryType()),
])

STORED_REVIEWS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("review_id", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("thumbs_up", T.IntegerType()),
    T.StructField("sentiment_label", T.StringType()),
    T.StructField("sentiment_score", T.DoubleType()),
    T.StructField("keywords", T.StringType()),
    T.StructField("is_flagged", T.BooleanType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("app_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("is_urgent", T.BooleanType()),
])

MODEL_OUTPUTS = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("scored_at", T.TimestampType()),
])

REVIEW_LABELS = T.StructType([
    T.StructField("label_id", T.LongType()),
    T.StructField("review_id", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("reader", T.StringType()),
    T.StructField("labelled_at", T.TimestampType()),
])

LANDED = {
    "apps": APPS,
    "play_records": PLAY_RECORDS,
    "appstore_pages": APPSTORE_PAGES,
    "csv_uploads": CSV_UPLOADS,
    "mailboxes": MAILBOXES,
    "stored_reviews": STORED_REVIEWS,
    "model_outputs": MODEL_OUTPUTS,
    "other_model_outputs": MODEL_OUTPUTS,
    "review_labels": REVIEW_LABELS,
}

# Columns every source contributes to the unioned review table, in order.
REVIEW_COLUMNS = ["review_id", "app_id", "source", "date", "rating", "text", "thumbs_up", "subject", "sender"]

REVIEW_TYPES = {
    "review_id": "string",
    "app_id": "string",
    "source": "string",
    "date": "date",
    "rating": "int",
    "text": "string",
    "thumbs_up": "int",
    "subject": "string",
    "sender": "string",
    "week": "string",
    "ingest_seq": "bigint",
    "sentiment_label": "string",
    "sentiment_score": "double",
    "sentiment_method": "string",
    "keywords": "array<string>",
}

# Enriched review rows, as appended to the store by the ingestion jobs.
ENRICHED_COLUMNS = REVIEW_COLUMNS + [
    "week", "ingest_seq", "sentiment_label", "sentiment_score", "sentiment_method", "keywords",
]
