"""Issue detection: candidate keywords of negative reviews, substring matching,
priority scoring, quotes and top lists.

Negative reviews are cleaned once and checkpointed. The candidates, at most
``top`` keywords per group, are counted and broadcast to them up to
``BROADCAST_ROWS``; beyond that, Spark picks the join. Matches carry numbers and
review ids; only the reviews that are quoted give their text afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.dates import as_date, week_label
from revlens.functions.numbers import round_half_up
from revlens.functions.sentiment import NEGATIVE
from revlens.functions.text import clean_text, keywords_simple, leading_words, truncate
from revlens.operators.common import join_by, top_per_group
from revlens.session import ensure_checkpoint_dir

BY = ("app_id",)
TOP_CANDIDATES = 20
BROADCAST_ROWS = 500_000  # rows of a few short columns
RECENT_DAYS = 7
QUOTE_CHARS = 150
CRITICAL, MODERATE, LOW = "Critical", "Moderate", "Low"
CRITICAL_AT, MODERATE_AT = 0.65, 0.35
# Weights of normalised frequency, mean confidence and normalised recency.
W_FREQUENCY, W_CONFIDENCE, W_RECENCY = 0.4, 0.4, 0.2


def cleaned_negatives(reviews: DataFrame, order: str = "id", by: Sequence[str] = BY) -> DataFrame:
    """:func:`negative_reviews` computed once and checkpointed to the shared folder."""
    ensure_checkpoint_dir(reviews.sparkSession)
    return negative_reviews(reviews, order, by).checkpoint(eager=True)


def negative_reviews(reviews: DataFrame, order: str = "id", by: Sequence[str] = BY) -> DataFrame:
    """Negative reviews with cleaned text (``text``) and its lower-cased form (``ltext``)."""
    neg = reviews.where(F.col("sentiment_label") == NEGATIVE)
    cleaned = clean_text(F.col("text"))
    extra = [c for c in ("date", "source", "rating", "sentiment_score") if c in reviews.columns]
    return neg.select(*by, F.col(order).alias("_order"), *extra, cleaned.alias("text")).withColumn(
        "ltext", F.lower("text")
    )


def issue_candidates(
    reviews: DataFrame, order: str = "id", top: int = TOP_CANDIDATES, by: Sequence[str] = BY, negatives=None
) -> DataFrame:
    """The ``top`` most frequent keywords of each group's negative reviews.

    Keywords are those of :func:`keywords_simple`; a group whose negative
    reviews have none uses each review's first three words of 4+ letters.
    Ties go to the keyword seen first by (``order``, place in the list).
    """
    neg = negative_reviews(reviews, order, by) if negatives is None else negatives
    def tagged(words, kind):
        return F.transform(words, lambda w, i: F.struct(F.lit(kind).alias("kind"), i.alias("pos"), w.alias("issue")))

    # Both keyword kinds come from one pass: one scan, one cleaning, one explode.
    both = F.concat(tagged(keywords_simple(F.col("text")), 0), tagged(leading_words(F.col("text"), 3), 1))
    words = neg.select(*by, "_order", F.explode(both).alias("w")).select(*by, "_order", "w.*")
    counts = words.groupBy(*by, "kind", "issue").agg(
        F.count(F.lit(1)).alias("frequency"), F.min(F.struct("_order", "pos")).alias("_first")
    )
    order_cols = [F.col("frequency").desc(), F.col("_first")]
    ranked = top_per_group(counts, [*by, "kind"], order_cols, top, "rank")
    has_primary = F.min("kind").over(Window.partitionBy(*by))
    chosen = ranked.withColumn("_use", has_primary).where(F.col("kind") == F.col("_use"))
    return chosen.select(*by, "issue", "frequency", F.col("rank").cast("int"))


def _broadcast_if_small(rows: DataFrame) -> DataFrame:
    """``rows``, computed once, with a broadcast hint when their measured number allows it."""
    ensure_checkpoint_dir(rows.sparkSession)
    rows = rows.checkpoint(eager=True)
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def _matches(negatives: DataFrame, candidates: DataFrame, by: Sequence[str]) -> DataFrame:
    """Every negative review, without its text, with each candidate issue that the text contains."""
    renamed = [F.col(k).alias(f"_c_{k}") for k in by]
    c = _broadcast_if_small(candidates.select(*renamed, *[x for x in candidates.columns if x not in by]))
    cond = [F.col(k).eqNullSafe(F.col(f"_c_{k}")) for k in by] + [F.instr("ltext", F.col("issue")) > 0]
    return negatives.join(c, cond, "inner").drop(*[f"_c_{k}" for k in by], "text", "ltext")


def _with_text(matches: DataFrame, negatives: DataFrame, by: Sequence[str], order: str) -> DataFrame:
    """Add the ``text`` of the review that column ``order`` of each row names."""
    keys = [*by, "_order"]
    chosen = _broadcast_if_small(matches.select(*by, F.col(order).alias("_order")).distinct())
    texts = join_by(negatives.select(*keys, "text"), chosen, keys, "left_semi").groupBy(*keys).agg(F.min("text").alias("text"))
    return join_by(matches, texts.withColumnRenamed("_order", order), [*by, order])


def score_issues(
    reviews: DataFrame,
    as_of,
    order: str = "id",
    top: int = TOP_CANDIDATES,
    by: Sequence[str] = BY,
    negatives: DataFrame | None = None,
) -> DataFrame:
    """Count, date and quote every candidate issue by substring match on negative text.

    Keeps the candidate ``rank`` for ordering. Issues without a match are dropped.
    ``negatives`` may pass in :func:`negative_reviews` already computed (for
    example checkpointed by a job), so the text is cleaned once for both the
    candidate counts and the matching.
    """
    neg = cleaned_negatives(reviews, order, by) if negatives is None else negatives
    cand = issue_candidates(reviews, order, top, by, negatives=neg)
    m = _matches(neg, cand, by)
    recent_from = F.date_sub(as_date(as_of), RECENT_DAYS)
    agg = m.groupBy(*by, "issue").agg(
        F.first("frequency").alias("frequency"),
        F.first("rank").alias("rank"),
        F.count(F.lit(1)).alias("total_reviews"),
        F.count_if(F.col("date") >= recent_from).alias("recent_count"),
        F.avg(F.col("sentiment_score").cast("decimal(30,15)")).alias("_avg"),
        F.min("_order").alias("_first"),
    )
    ensure_checkpoint_dir(neg.sparkSession)
    return _with_text(agg.checkpoint(eager=True), neg, by, "_first").select(
        *by,
        "issue",
        F.col("frequency").cast("bigint"),
        "total_reviews",
        "recent_count",
        round_half_up(F.col("_avg").cast("double"), 3).alias("avg_sentiment_score"),
        truncate(F.col("text"), QUOTE_CHARS, "…").alias("sample_quote"),
        "rank",
    )


def prioritize_issues(scored: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Weighted priority score and tier; ``priority_rank`` orders issues within a group.

    score = 0.4 * frequency / max frequency + 0.4 * mean confidence
    + 0.2 * recent / max recent (a zero maximum counts as 1), six decimals.
    """
    g = Window.partitionBy(*by)
    f_max = F.max("frequency").over(g)
    c_max = F.max("recent_count").over(g)
    f_max = F.when(f_max == 0, 1).otherwise(f_max)
    c_max = F.when(c_max == 0, 1).otherwise(c_max)
    score = round_half_up(
        W_FREQUENCY * F.col("frequency") / f_max
        + W_CONFIDENCE * F.coalesce(F.col("avg_sentiment_score"), F.lit(0.0))
        + W_RECENCY * F.col("recent_count") / c_max,
        6,
    )
    s = scored.withColumn("priority_score", score).withColumn(
        "priority",
        F.when(F.col("priority_score") >= CRITICAL_AT, CRITICAL)
        .when(F.col("priority_score") >= MODERATE_AT, MODERATE)
        .otherwise(LOW),
    )
    order = Window.partitionBy(*by).orderBy(F.col("priority_score").desc(), F.col("frequency").desc(), F.col("rank"))
    return s.withColumn("priority_rank", F.row_number().over(order))


ISSUE_COLUMNS = [
    "issue", "frequency", "total_reviews", "recent_count", "avg_sentiment_score",
    "sample_quote", "priority_score", "priority",
]


def issue_quotes(
    reviews: DataFrame, scored: DataFrame, n: int = 3, order: str = "id", by: Sequence[str] = BY, chars: int = 200,
    negatives: DataFrame | None = None,
) -> DataFrame:
    """The first ``n`` negative reviews (by ``order``) quoted for each scored issue."""
    neg = cleaned_negatives(reviews, order, by) if negatives is None else negatives
    m = _matches(neg, scored.select(*by, "issue"), by)
    top = top_per_group(m, [*by, "issue"], [F.col("_order")], n, "quote_no")
    return _with_text(top, neg, by, "_order").select(
        *by,
        "issue",
        F.col("quote_no").cast("int"),
        F.col("_order").alias(order),
        F.substring("text", 1, chars).alias("quote"),
        "date",
        "source",
        "rating",
    )


def top_issues(prioritized: DataFrame, tier: str = CRITICAL, limit: int = 10, by: Sequence[str] = BY) -> DataFrame:
    """The first ``limit`` issues of ``tier`` per group in priority order."""
    t = prioritized.where(F.col("priority") == tier)
    ranked = top_per_group(t, by, [F.col("priority_rank")], limit, "position")
    return ranked.select(*by, F.col("position").cast("int"), "issue", "frequency", "priority_score", "priority")


def priority_counts(prioritized: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    return prioritized.groupBy(*by, "priority").agg(F.count(F.lit(1)).alias("issues"))


def issue_weekly_counts(reviews: DataFrame, scored: DataFrame, order: str = "id", by: Sequence[str] = BY) -> DataFrame:
    """Per group, issue and Monday-Sunday week: negative reviews matching the issue.

    Uses the same keyed substring match as the issue scoring, then a grouped count,
    so a hot issue is reduced map-side before the shuffle.
    """
    neg = negative_reviews(reviews, order, by)
    m = _matches(neg, scored.select(*by, "issue"), by)
    return m.groupBy(*by, "issue", week_label(F.col("date")).alias("week")).agg(
        F.count(F.lit(1)).alias("reviews")
    )
