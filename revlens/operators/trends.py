"""Daily sentiment series and what is derived from it: rolling mean, trend, spikes,
alerts and forecasts.

The daily table has one row per group and observed date, so its windows are
small (bounded by the number of calendar days per group) even when the review
table is huge; the review table itself is only ever aggregated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.dates import as_date
from revlens.functions.numbers import clamp, round_half_up
from revlens.functions.sentiment import NEGATIVE, NEUTRAL, POSITIVE, polarity
from revlens.operators.common import join_by, top_per_group

BY = ("app_id",)
ROLLING_ROWS = 7
MIN_SPIKE_ROWS = 7
MIN_FORECAST_ROWS = 7
MIN_RATING_FORECAST_ROWS = 3
TREND_THRESHOLD = 10.0
WEEK_ROWS = 14
FORECAST_BAND = 0.1
BAND_TOLERANCE = 1e-9  # how far beyond the band still counts as inside, for rounding errors
OUTLOOK_THRESHOLD = 0.1

# Trend and alert messages; the placeholders take the formatted value and the compared period.
TREND_IMPROVING = "Sentiment improving by %s%% vs previous %s"
TREND_DECLINING = "Sentiment declining by %s%% vs previous %s"
TREND_STABLE = "Sentiment stable (+-%s%% vs previous %s)"
TREND_TOO_SHORT = "Need more data for trend comparison"
ALERT_CRITICAL = "Sentiment critically low (%s) over last 3 days. Immediate review needed."
ALERT_WARNING = "Sentiment negative (%s) over last 3 days. Monitor closely."
ALERT_SPIKE = "Negative review spike detected on %d day(s). Check Issues tab."

DAILY_COLUMNS = [
    "date", "avg_sentiment", "avg_rating", "review_count",
    "positive_count", "negative_count", "neutral_count", "rolling_sentiment",
]


def rolling_sentiment(daily: DataFrame, by: Sequence[str] = BY, rows: int = ROLLING_ROWS) -> DataFrame:
    """Add the mean ``avg_sentiment`` of each daily row and the ``rows - 1`` rows before it."""
    w = Window.partitionBy(*by).orderBy("date").rowsBetween(-(rows - 1), 0)
    return daily.withColumn("rolling_sentiment", F.avg("avg_sentiment").over(w))


def daily_sentiment(reviews: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Per group and observed date: mean polarity, mean rating, counts, rolling mean."""
    label = F.col("sentiment_label")
    daily = reviews.groupBy(*by, "date").agg(
        F.avg(polarity(label)).alias("avg_sentiment"),
        F.avg(F.col("rating").cast("double")).alias("avg_rating"),
        F.count(F.lit(1)).alias("review_count"),
        F.count_if(label == POSITIVE).alias("positive_count"),
        F.count_if(label == NEGATIVE).alias("negative_count"),
        F.count_if(label == NEUTRAL).alias("neutral_count"),
    )
    return rolling_sentiment(daily, by).select(*by, *DAILY_COLUMNS)


def recent_daily_sentiment(reviews: DataFrame, as_of, days: int = 30, by: Sequence[str] = BY) -> DataFrame:
    """Daily series of rows dated on or after ``as_of - days``; filtered before rolling."""
    kept = reviews.where(F.col("date") >= F.date_sub(as_date(as_of), days))
    return daily_sentiment(kept, by)


def _numbered(daily: DataFrame, by: Sequence[str]) -> DataFrame:
    w = Window.partitionBy(*by).orderBy("date")
    return daily.withColumn("_i", F.row_number().over(w)).withColumn(
        "_n", F.count(F.lit(1)).over(Window.partitionBy(*by))
    )


def period_trend(daily: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Percent change of mean sentiment from the first to the last half of each series."""
    d = _numbered(daily, by)
    h = F.greatest(F.lit(1), F.floor(F.col("_n") / 2))
    agg = d.groupBy(*by).agg(
        F.first("_n").alias("days"),
        F.avg(F.when(F.col("_i") <= h, F.col("avg_sentiment"))).alias("prev_mean"),
        F.avg(F.when(F.col("_i") > F.col("_n") - h, F.col("avg_sentiment"))).alias("last_mean"),
    )
    n = F.col("days")
    half = F.greatest(F.lit(1), F.floor(n / 2))
    raw = (F.col("last_mean") - F.col("prev_mean")) / F.greatest(F.abs("prev_mean"), F.lit(1e-9)) * 100.0
    enough = n >= 2
    direction = F.when(raw > TREND_THRESHOLD, "improving").when(raw < -TREND_THRESHOLD, "declining").otherwise("stable")
    period = F.when(n >= WEEK_ROWS, F.lit("week")).otherwise(F.format_string("%d-day period", half.cast("int")))
    c = F.format_string("%.1f", round_half_up(F.abs(raw), 1))
    message = (
        F.when(direction == "improving", F.format_string(TREND_IMPROVING, c, period))
        .when(direction == "declining", F.format_string(TREND_DECLINING, c, period))
        .otherwise(F.format_string(TREND_STABLE, c, period))
    )
    return agg.select(
        *by,
        n.cast("bigint").alias("days"),
        F.when(enough, F.col("prev_mean")).alias("prev_mean"),
        F.when(enough, F.col("last_mean")).alias("last_mean"),
        F.when(enough, round_half_up(raw, 2)).otherwise(F.lit(0.0)).alias("change"),
        F.when(enough, direction).otherwise(F.lit("stable")).alias("direction"),
        F.when(enough, message).otherwise(F.lit(TREND_TOO_SHORT)).alias("message"),
    )


def negative_spikes(daily: DataFrame, threshold: float = 2.0, by: Sequence[str] = BY) -> DataFrame:
    """Days whose negative count exceeds the group mean by ``threshold`` sample SDs."""
    g = Window.partitionBy(*by)
    d = daily.select(
        *by,
        "date",
        "negative_count",
        F.count(F.lit(1)).over(g).alias("_n"),
        F.avg("negative_count").over(g).alias("_m"),
        F.stddev_samp("negative_count").over(g).alias("_s"),
    )
    spikes = d.where(
        (F.col("_n") >= MIN_SPIKE_ROWS)
        & (F.col("_s") > 0)
        & (F.col("negative_count") > F.col("_m") + threshold * F.col("_s"))
    )
    return spikes.select(
        *by,
        "date",
        "negative_count",
        round_half_up((F.col("negative_count") - F.col("_m")) / F.col("_s"), 2).alias("z_score"),
    )


def sentiment_alerts(daily: DataFrame, threshold: float = -0.3, by: Sequence[str] = BY) -> DataFrame:
    """Low-recent-sentiment alerts and negative-spike alerts per group."""
    recent = top_per_group(daily, by, [F.col("date").desc()], 3, "_r")
    m = recent.groupBy(*by).agg(F.avg("avg_sentiment").alias("m"))
    mtxt = F.format_string("%.2f", round_half_up(F.col("m"), 2))
    low = m.where(F.col("m") < 0).select(
        *by,
        F.lit("sentiment").alias("kind"),
        F.when(F.col("m") < threshold, "CRITICAL").otherwise("WARNING").alias("level"),
        F.when(F.col("m") < threshold, F.format_string(ALERT_CRITICAL, mtxt))
        .otherwise(F.format_string(ALERT_WARNING, mtxt))
        .alias("message"),
        round_half_up(F.col("m"), 3).alias("value"),
    )
    d = daily.withColumn("_mean", F.avg("negative_count").over(Window.partitionBy(*by)))
    spike = (
        d.where(F.col("negative_count") > F.col("_mean") * 2)
        .groupBy(*by)
        .agg(F.count(F.lit(1)).alias("k"), F.max("negative_count").alias("top"))
        .select(
            *by,
            F.lit("spike").alias("kind"),
            F.lit("WARNING").alias("level"),
            F.format_string(ALERT_SPIKE, F.col("k")).alias("message"),
            F.col("top").cast("double").alias("value"),
        )
    )
    return low.unionByName(spike)


def forecast_fit(daily: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Least-squares line of rolling sentiment on the row index, per group."""
    d = _numbered(daily, by).withColumn("_x", (F.col("_i") - 1).cast("double"))
    return d.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope("rolling_sentiment", "_x").alias("slope"),
        F.regr_intercept("rolling_sentiment", "_x").alias("intercept"),
        F.max("date").alias("last_date"),
        F.max_by("rolling_sentiment", "date").alias("last_rolling"),
        F.avg("rolling_sentiment").alias("mean_rolling"),
        F.avg("avg_rating").alias("mean_rating"),
    )


def sentiment_forecast(
    daily: DataFrame, days_ahead: int = 14, by: Sequence[str] = BY, fit: DataFrame | None = None
) -> DataFrame:
    """Per group with 7+ daily rows: a ``days_ahead`` forecast with band, outlook and direction."""
    fit = forecast_fit(daily, by) if fit is None else fit
    f = fit.where(F.col("n") >= MIN_FORECAST_ROWS).select(
        *by, "n", "slope", "intercept", "last_date", "last_rolling",
        F.explode(F.sequence(F.lit(1), F.lit(days_ahead))).alias("step"),
    )
    def line(step):
        return F.col("intercept") + F.col("slope") * (F.col("n") - 1 + step)

    pred = clamp(line(F.col("step")), -1.0, 1.0)
    final = clamp(line(F.lit(days_ahead)), -1.0, 1.0)
    p3 = round_half_up(pred, 3)
    return f.select(
        *by,
        F.col("step").cast("int").alias("step"),
        F.date_add("last_date", F.col("step")).alias("date"),
        pred.alias("predicted_sentiment"),
        clamp(pred - FORECAST_BAND, -1.0, 1.0).alias("lower"),
        clamp(pred + FORECAST_BAND, -1.0, 1.0).alias("upper"),
        F.when(p3 > OUTLOOK_THRESHOLD, "Positive").when(p3 < -OUTLOOK_THRESHOLD, "Negative").otherwise("Neutral").alias(
            "outlook"
        ),
        F.when(final > F.col("last_rolling"), "improving").otherwise("declining").alias("direction"),
    )


def forecast_backtest(daily: DataFrame, days_ahead: int = 14, by: Sequence[str] = BY) -> DataFrame:
    """How far :func:`sentiment_forecast` was off, per group and step, had it run after every daily row.

    Each row from the seventh on is a cutoff whose forecast uses the rows up to it. It is compared with
    the rolling sentiment of the days that have rows, and with carrying the cutoff's own value forward.
    """
    day = F.unix_date("date")
    so_far = Window.partitionBy(*by).orderBy(day)
    ahead = so_far.rangeBetween(1, days_ahead)  # at most one row per day
    numbered = daily.withColumn("_i", F.row_number().over(so_far)).withColumn("_x", (F.col("_i") - 1).cast("double"))
    running = so_far.rowsBetween(Window.unboundedPreceding, 0)
    cutoffs = numbered.select(
        *by,
        F.col("_i").alias("n"),
        day.alias("_day"),
        F.col("rolling_sentiment").alias("_last"),
        F.regr_slope("rolling_sentiment", "_x").over(running).alias("slope"),
        F.regr_intercept("rolling_sentiment", "_x").over(running).alias("intercept"),
        F.collect_list(F.struct(day.alias("day"), F.col("rolling_sentiment").alias("actual"))).over(ahead).alias("_later"),
    ).where(F.col("n") >= MIN_FORECAST_ROWS)
    judged = cutoffs.select("*", F.explode("_later").alias("_then")).withColumns(
        {"step": F.col("_then.day") - F.col("_day"), "_actual": F.col("_then.actual")}
    )
    predicted = clamp(F.col("intercept") + F.col("slope") * (F.col("n") - 1 + F.col("step")), -1.0, 1.0)
    judged = judged.withColumn("_predicted", predicted)
    low, high = (clamp(F.col("_predicted") + b, -1.0, 1.0) for b in (-FORECAST_BAND, FORECAST_BAND))
    inside = F.col("_actual").between(low - BAND_TOLERANCE, high + BAND_TOLERANCE)
    return judged.groupBy(*by, "step").agg(
        F.count(F.lit(1)).alias("forecasts"),
        round_half_up(F.avg(F.abs(F.col("_predicted") - F.col("_actual"))), 6).alias("mean_abs_error"),
        round_half_up(F.avg(F.abs(F.col("_last") - F.col("_actual"))), 6).alias("naive_abs_error"),
        round_half_up(F.count_if(inside) * 100.0 / F.count(F.lit(1)), 6).alias("within_band_pct"),
    )


def rating_forecast(daily: DataFrame, days_ahead: int = 14, by: Sequence[str] = BY) -> DataFrame:
    """Projected mean rating per group with 3+ daily rows, shifted by the sentiment forecast."""
    fit = forecast_fit(daily, by)
    fc = sentiment_forecast(daily, days_ahead, by, fit=fit).groupBy(*by).agg(
        F.avg("predicted_sentiment").alias("mean_pred")
    )
    base = join_by(fit.where(F.col("n") >= MIN_RATING_FORECAST_ROWS), fc, by, "left")
    shift = F.when(F.col("mean_pred").isNull(), F.lit(0.0)).otherwise(F.col("mean_pred") - F.col("mean_rolling"))
    projected = round_half_up(clamp(F.col("mean_rating") + shift, 1.0, 5.0), 2)
    return base.select(
        *by,
        round_half_up(F.col("mean_rating"), 2).alias("current_rating"),
        projected.alias("projected_rating"),
        round_half_up(projected - F.col("mean_rating"), 2).alias("change"),
        F.when(F.col("n") >= WEEK_ROWS, "Medium").otherwise("Low").alias("confidence"),
    )


def trends_snapshot(daily: DataFrame, by: Sequence[str] = BY, max_dates: int = 5) -> DataFrame:
    """Per group: trend direction, change and message, spike count and earliest spike dates."""
    trend = period_trend(daily, by)
    spikes = negative_spikes(daily, by=by)
    counts = spikes.groupBy(*by).agg(F.count(F.lit(1)).alias("spike_count"))
    first = (
        top_per_group(spikes, by, [F.col("date")], max_dates, "_p")
        .groupBy(*by)
        .agg(F.sort_array(F.collect_list("date")).alias("spike_dates"))
    )
    out = join_by(join_by(trend, counts, by, "left"), first, by, "left")
    return out.select(
        *by,
        "direction",
        "change",
        "message",
        F.coalesce("spike_count", F.lit(0)).cast("bigint").alias("spike_count"),
        F.coalesce("spike_dates", F.array().cast("array<date>")).alias("spike_dates"),
    )
