"""Return-on-investment estimates for fixing the top Critical issues."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.numbers import round_half_up
from revlens.functions.sentiment import NEGATIVE
from revlens.operators.common import join_by, top_per_group
from revlens.operators.issues import CRITICAL

BY = ("app_id",)
# Defaults when an app's audience and revenue are unknown.
DEFAULT_MONTHLY_ACTIVE_USERS = 100000
DEFAULT_REVENUE_PER_USER = 9.99
DEFAULT_FIX_COST = 5000.0
CONVERSION_RATE = 0.3
RATING_GAIN_PER_SHARE = 0.5
TOP_CRITICAL = 5


def review_totals(reviews: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Per group: review count, negative count and mean rating."""
    return reviews.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_total"),
        F.count_if(F.col("sentiment_label") == NEGATIVE).alias("_negative"),
        F.avg(F.col("rating").cast("double")).alias("_avg_rating"),
    )


def issue_roi(
    reviews: DataFrame,
    prioritized: DataFrame,
    apps: DataFrame | None = None,
    fix_cost: float = DEFAULT_FIX_COST,
    by: Sequence[str] = BY,
) -> DataFrame:
    """Users affected, revenue gain and return for each group's top five Critical issues."""
    crit = top_per_group(prioritized.where(F.col("priority") == CRITICAL), by, [F.col("priority_rank")], TOP_CRITICAL, "_p")
    base = join_by(crit, review_totals(reviews, by), by, "inner")
    if apps is not None and list(by) == ["app_id"]:
        base = base.join(apps.select("app_id", "monthly_active_users", "revenue_per_user"), "app_id", "left")
        mau = F.coalesce(F.col("monthly_active_users").cast("double"), F.lit(float(DEFAULT_MONTHLY_ACTIVE_USERS)))
        arpu = F.coalesce(F.col("revenue_per_user"), F.lit(DEFAULT_REVENUE_PER_USER))
    else:
        mau = F.lit(float(DEFAULT_MONTHLY_ACTIVE_USERS))
        arpu = F.lit(DEFAULT_REVENUE_PER_USER)
    share = F.col("frequency") / F.col("_total")
    affected = F.floor(mau * (F.col("_negative") / F.col("_total")) * share).cast("bigint")
    out = base.select(*by, "issue", "_p", share.alias("_share"), affected.alias("users_affected"), arpu.alias("_arpu"))
    out = out.withColumn("users_converted", F.floor(F.col("users_affected") * CONVERSION_RATE).cast("bigint"))
    out = out.withColumn("revenue_gain", round_half_up(F.col("users_converted") * F.col("_arpu"), 2))
    out = out.withColumn("fix_cost", F.lit(float(fix_cost)))
    out = out.withColumn("net_roi", round_half_up(F.col("revenue_gain") - F.col("fix_cost"), 2))
    return out.select(
        *by,
        "issue",
        "users_affected",
        "users_converted",
        "revenue_gain",
        "fix_cost",
        "net_roi",
        round_half_up(F.col("net_roi") / F.greatest(F.col("fix_cost"), F.lit(1.0)) * 100.0, 1).alias("roi_pct"),
        round_half_up(F.col("_share") * RATING_GAIN_PER_SHARE, 3).alias("rating_improvement"),
    )


def roi_totals(reviews: DataFrame, prioritized: DataFrame, roi: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Per group with prioritised issues: summed revenue gain and net return, and mean rating."""
    groups = prioritized.select(*by).distinct()
    sums = roi.groupBy(*by).agg(
        F.sum(F.col("revenue_gain").cast("decimal(30,2)")).alias("_gain"),
        F.sum(F.col("net_roi").cast("decimal(30,2)")).alias("_net"),
    )
    out = join_by(join_by(groups, sums, by, "left"), review_totals(reviews, by), by, "left")
    return out.select(
        *by,
        F.coalesce(F.col("_gain").cast("double"), F.lit(0.0)).alias("total_revenue_gain"),
        F.coalesce(F.col("_net").cast("double"), F.lit(0.0)).alias("total_net_roi"),
        round_half_up(F.col("_avg_rating"), 2).alias("current_rating"),
    )
