"""Sinks: CSV export of reviews and JSON-lines records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.dates import utc_text

EXPORT_COLUMNS = ["date", "source", "rating", "sentiment_label", "sentiment_score", "text"]
EXPORT_SCHEMA = "date date, source string, rating int, sentiment_label string, sentiment_score double, text string"

# RFC 4180 style: a header row; fields holding a delimiter, quote or line break
# are quoted, inner quotes doubled; nulls are empty and empty strings are "".
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
}


def export_reviews_csv(reviews: DataFrame, path: str) -> None:
    """Write date, source, rating, label, confidence and text of every row as CSV."""
    reviews.select(*EXPORT_COLUMNS).write.options(**CSV_OPTIONS).csv(path)


def read_reviews_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an export back with the same dialect (records may span lines).

    Nulls were written as unquoted empty fields and empty strings as ``""``;
    the reader maps only unquoted empty fields to null, so both survive.
    """
    opts = {**CSV_OPTIONS, "multiLine": "true", "emptyValue": "", "nullValue": "\u0000"}
    return spark.read.schema(EXPORT_SCHEMA).options(**opts).csv(path)


RECORD_FIELDS = [
    "review_id", "source", "date", "rating", "text", "thumbs_up",
    "sentiment_label", "sentiment_score", "is_flagged", "created_at",
]


def review_records(reviews: DataFrame) -> DataFrame:
    """(review_id, record): each review as the text of one JSON object, nulls kept."""
    spark = reviews.sparkSession
    ts = F.col("created_at")
    created = F.when(
        F.unix_micros(ts) % 1000000 == 0, utc_text(ts, spark, "yyyy-MM-dd HH:mm:ss")
    ).otherwise(utc_text(ts, spark, "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    fields = [
        F.col(c) if c not in ("date", "created_at") else None for c in RECORD_FIELDS
    ]
    fields[RECORD_FIELDS.index("date")] = F.date_format("date", "yyyy-MM-dd").alias("date")
    fields[RECORD_FIELDS.index("created_at")] = created.alias("created_at")
    record = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return reviews.select("review_id", record.alias("record"))


def export_json_records(reviews: DataFrame, path: str) -> None:
    """Write one JSON object per line."""
    review_records(reviews).select(F.col("record").alias("value")).write.text(path)


def read_json_records(spark: SparkSession, path: str) -> DataFrame:
    """(review_id, record) from a JSON-lines export."""
    lines = spark.read.text(path)
    return lines.select(F.get_json_object("value", "$.review_id").alias("review_id"), F.col("value").alias("record"))


def json_records(df: DataFrame, key: str) -> DataFrame:
    """(key, record): every row of any table as the text of one JSON object, nulls kept.

    Dates are written as ``yyyy-MM-dd``, arrays as JSON lists.
    """
    cols = [F.date_format(c, "yyyy-MM-dd").alias(c) if t == "date" else F.col(c) for c, t in df.dtypes]
    return df.select(F.col(key), F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("record"))


def export_table_records(df: DataFrame, key: str, path: str) -> None:
    """Write any table as JSON lines, one object per row."""
    json_records(df, key).select(F.col("record").alias("value")).write.text(path)


def read_table_records(spark: SparkSession, path: str, key: str) -> DataFrame:
    """(key, record) from a JSON-lines export of any table."""
    lines = spark.read.text(path)
    return lines.select(F.get_json_object("value", f"$.{key}").alias(key), F.col("value").alias("record"))
