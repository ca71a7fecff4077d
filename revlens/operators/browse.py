"""Selecting and paging reviews: filters, search, lookups, newest-first and sorted lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.operators.common import top_per_group
from revlens.operators.filters import filter_reviews
from revlens.operators.summary import with_segment

BY = ("app_id",)


def search_reviews(reviews: DataFrame, query: str, regex: bool = False) -> DataFrame:
    """Rows whose text contains ``query`` ignoring case; literal unless ``regex``."""
    if regex:
        return reviews.where(F.col("text").rlike("(?iu)" + query))
    return reviews.where(F.instr(F.lower("text"), F.lower(F.lit(query))) > 0)


def reviews_by_id(reviews: DataFrame, requested: DataFrame, key: str = "review_id") -> DataFrame:
    """Rows whose ``key`` is requested, once each however often requested (a semi join)."""
    return reviews.join(requested.select(key), key, "left_semi")


def list_reviews(
    reviews: DataFrame,
    source: str | None = None,
    sentiment: str | None = None,
    min_rating: int = 1,
    limit: int = 500,
    offset: int = 0,
    order: str = "id",
    after: tuple | None = None,
) -> DataFrame:
    """One page of matching rows, newest first (date, then ``order`` descending).

    ``after`` is the (date, ``order``) of the last row seen and starts the page behind it. The scan skips
    newer rows by their dates, so a deep page costs no more than the first; an ``offset`` sorts all before it.
    """
    f = filter_reviews(
        reviews,
        sources=None if source is None else [source],
        sentiments=None if sentiment is None else [sentiment],
        min_rating=min_rating if min_rating and min_rating > 1 else None,
    )
    if after is not None:
        date, last = after
        f = f.where((F.col("date") <= date) & ((F.col("date") < date) | (F.col(order) < last)))
    keys = [F.col("date").desc(), F.col(order).desc()]
    page = f.orderBy(*keys)
    page = (page.offset(offset) if offset else page).limit(limit)
    # The page holds at most ``limit`` rows, so numbering it in one task is cheap.
    return page.withColumn("position", F.row_number().over(Window.orderBy(*keys)).cast("int"))


def recent_reviews(reviews: DataFrame, n: int = 5, order: str = "id", by: Sequence[str] = BY) -> DataFrame:
    """The ``n`` newest rows per group (date, then ``order`` descending)."""
    return top_per_group(reviews, by, [F.col("date").desc(), F.col(order).desc()], n, "position").withColumn(
        "position", F.col("position").cast("int")
    )


def browse_reviews(
    reviews: DataFrame,
    sort_by: str = "date",
    descending: bool = True,
    limit: int = 500,
    order: str = "id",
    by: Sequence[str] = BY,
) -> DataFrame:
    """The first ``limit`` rows per group sorted by ``sort_by`` (nulls last), then ``order``."""
    key = F.col(sort_by).desc_nulls_last() if descending else F.col(sort_by).asc_nulls_last()
    return top_per_group(reviews, by, [key, F.col(order)], limit, "position").withColumn(
        "position", F.col("position").cast("int")
    )


def segment_samples(reviews: DataFrame, n: int = 3, order: str = "id", by: Sequence[str] = BY) -> DataFrame:
    """The first ``n`` rows (by ``order``) of each reviewer segment per group."""
    return top_per_group(with_segment(reviews), [*by, "segment"], [F.col(order)], n, "sample_no").withColumn(
        "sample_no", F.col("sample_no").cast("int")
    )
