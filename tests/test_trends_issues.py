"""Trend, spike, forecast and issue operators against brute-force Python versions."""

from __future__ import annotations

import datetime as dt
import statistics

import pytest
from pyspark.sql import functions as F

from revlens.functions.text import clean_text, keywords_simple
from revlens.operators import issues, trends

AS_OF = dt.date(2026, 3, 15)
# One made-up review per day back from AS_OF: (rating, label, score, text). The latest five days
# average 0.4 and the five before -0.4; "playlist" and "update" recur in the negative ones.
DAYS = [
    (4, "positive", 0.81, "works well on the new tablet"),
    (5, "positive", 0.93, "downloads finish within seconds"),
    (2, "negative", 0.77, "playlist sync fails and the playlist order is lost"),
    (4, "positive", 0.79, "clear sound on every speaker"),
    (3, "neutral", 0.60, "does what it says"),
    (1, "negative", 0.89, "refund refused, playlist gone after the update"),
    (2, "negative", 0.72, "widget freezes during each update"),
    (4, "positive", 0.85, "support answered the same evening"),
    (3, "neutral", 0.55, "have not tried the radio yet"),
    (1, "negative", 0.94, "update deleted my offline songs"),
]


@pytest.fixture(scope="module")
def ten(spark):
    rows = [(i, f"r{i}", "app", AS_OF - dt.timedelta(days=i), r, l, s, t) for i, (r, l, s, t) in enumerate(DAYS)]
    schema = "id bigint, review_id string, app_id string, date date, rating int, sentiment_label string, " \
             "sentiment_score double, text string"
    return spark.createDataFrame(rows, schema).withColumn("source", F.lit("CSV"))


def test_daily_and_trend(ten):
    daily = trends.daily_sentiment(ten)
    assert daily.count() == 10
    t = trends.period_trend(daily).first()
    assert t.days == 10 and t.prev_mean == pytest.approx(-0.4) and t.last_mean == pytest.approx(0.4)
    assert t.change == 200.0 and t.direction == "improving"
    assert t.message == "Sentiment improving by 200.0% vs previous 5-day period"


def test_forecast(ten):
    daily = trends.daily_sentiment(ten)
    pts = sorted((r.date, r.rolling_sentiment) for r in daily.collect())
    ys = [y for _, y in pts]
    xs = list(range(len(ys)))
    slope, intercept = statistics.linear_regression(xs, ys)
    fc = {r.step: r for r in trends.sentiment_forecast(daily).collect()}
    assert len(fc) == 14
    for step, r in fc.items():
        want = max(-1.0, min(1.0, intercept + slope * (len(ys) - 1 + step)))
        assert r.predicted_sentiment == pytest.approx(want)
        assert r.date == pts[-1][0] + dt.timedelta(days=step)
    assert fc[1].direction == ("improving" if fc[14].predicted_sentiment > ys[-1] else "declining")


def test_spikes_and_alerts_brute_force(spark):
    counts = [1, 1, 1, 1, 1, 1, 1, 1, 9, 1]
    rows = []
    for d, n in enumerate(counts):
        for k in range(n):
            rows.append((len(rows), "a", dt.date(2026, 1, 1) + dt.timedelta(days=d), 1, "negative"))
    rows.append((len(rows), None, dt.date(2026, 1, 1), 5, "positive"))
    df = spark.createDataFrame(rows, "id bigint, app_id string, date date, rating int, sentiment_label string")
    daily = trends.daily_sentiment(df)
    spikes = trends.negative_spikes(daily).collect()
    m, s = statistics.mean(counts), statistics.stdev(counts)
    want = [(dt.date(2026, 1, 1) + dt.timedelta(days=d), n) for d, n in enumerate(counts) if n > m + 2 * s]
    assert [(r.date, r.negative_count) for r in spikes] == want
    assert spikes[0].z_score == round((9 - m) / s, 2)
    alerts = {(r.app_id, r.kind): r for r in trends.sentiment_alerts(daily).collect()}
    assert alerts[("a", "sentiment")].level == "CRITICAL" and alerts[("a", "sentiment")].value == -1.0
    assert alerts[("a", "spike")].message == "Negative review spike detected on 1 day(s). Check Issues tab."
    assert alerts[("a", "spike")].value == 9.0
    assert (None, "sentiment") not in alerts


def brute_force_issues(rows, as_of, top=20):
    """Issue scoring written directly from its definition, for one app."""
    import re

    stop = set("this that with have from they will been were when what your more some than just also very there "
               "their which about would could should after".split())

    def clean(t):
        t = re.sub(r"<[^>]+>", " ", t or "")
        t = re.sub(r"(?:http|www)\S+", "", t)
        t = re.sub(r"[^\w\s.,!?'-]", " ", t)
        return re.sub(r"\s+", " ", t).strip()

    neg = sorted((r for r in rows if r["sentiment_label"] == "negative"), key=lambda r: r["id"])
    seen, freq = {}, {}
    for r in neg:
        words = [w for w in re.findall(r"\w+", clean(r["text"]).lower()) if re.fullmatch("[a-z]{4,}", w)]
        for pos, w in enumerate([w for w in words if w not in stop][:5]):
            freq[w] = freq.get(w, 0) + 1
            seen.setdefault(w, (r["id"], pos))
    ranked = sorted(freq, key=lambda w: (-freq[w], seen[w]))[:top]
    out = {}
    for w in ranked:
        m = [r for r in neg if w in clean(r["text"]).lower()]
        if not m:
            continue
        recent = sum(1 for r in m if r["date"] >= as_of - dt.timedelta(days=7))
        scores = [r["sentiment_score"] for r in m if r["sentiment_score"] is not None]
        out[w] = (freq[w], len(m), recent, round(sum(scores) / len(scores), 3) if scores else None)
    return out


def test_score_issues_matches_brute_force(spark, sf01):
    stored = spark.read.parquet(f"{sf01}/stored_reviews.parquet")
    got = issues.score_issues(stored, "2026-06-30").where(F.col("app_id") == "com.ferngrove.tunebox").collect()
    rows = [r.asDict() for r in stored.where(F.col("app_id") == "com.ferngrove.tunebox").collect()]
    want = brute_force_issues(rows, dt.date(2026, 6, 30))
    assert {r.issue: (r.frequency, r.total_reviews, r.recent_count, r.avg_sentiment_score) for r in got} == want


def test_prioritize_tiers(ten):
    scored = issues.score_issues(ten, AS_OF.isoformat())
    p = issues.prioritize_issues(scored).orderBy("priority_rank").collect()
    scores = [r.priority_score for r in p]
    assert scores == sorted(scores, reverse=True)
    fmax = max(r.frequency for r in p)
    cmax = max(r.recent_count for r in p) or 1
    for r in p:
        want = round(0.4 * r.frequency / fmax + 0.4 * (r.avg_sentiment_score or 0) + 0.2 * r.recent_count / cmax, 6)
        assert r.priority_score == pytest.approx(want, abs=1e-6)
        tier = "Critical" if want >= 0.65 else "Moderate" if want >= 0.35 else "Low"
        assert r.priority == tier


def test_issue_candidates_fallback(spark):
    # No negative review has a keyword of 4+ letters outside the stopwords, so the
    # first three words of 4+ letters (stopwords kept) are used.
    rows = [(1, "b", "negative", "this that with would"), (2, "b", "negative", "could should ok")]
    df = spark.createDataFrame(rows, "id bigint, app_id string, sentiment_label string, text string")
    got = [(r.issue, r.frequency, r.rank) for r in issues.issue_candidates(df).orderBy("rank").collect()]
    assert got == [("this", 1, 1), ("that", 1, 2), ("with", 1, 3), ("could", 1, 4), ("should", 1, 5)]


def test_keywords_on_cleaned_text(spark):
    df = spark.createDataFrame([("<b>crash</b>http://x.example/login now!",)], "t string")
    assert df.select(keywords_simple(clean_text(F.col("t"))).alias("k")).first().k == ["crash"]


def test_whole_table_grouping(ten):
    daily = trends.daily_sentiment(ten, by=())
    assert daily.count() == 10
    snap = trends.trends_snapshot(daily, by=()).first()
    assert snap.direction == "improving" and snap.spike_count == 0
    rf = trends.rating_forecast(daily, by=()).first()
    assert rf.confidence == "Low" and 1.0 <= rf.projected_rating <= 5.0
    scored = issues.score_issues(ten, AS_OF.isoformat(), by=())
    assert scored.count() > 0 and "app_id" not in scored.columns


def test_filtered_summary(ten):
    from revlens.operators import summary

    s = summary.sentiment_summary(ten, date_from=AS_OF - dt.timedelta(days=3), date_to=AS_OF).first()
    assert s.total == 4 and s.positive == 3 and s.negative == 1 and s.first_date == AS_OF - dt.timedelta(days=3)
    assert summary.sentiment_summary(ten, sources=["Email"]).count() == 0


def test_issue_weekly_counts_match_brute_force(spark, sf01):
    from revlens.functions.text import clean_text as clean

    stored = spark.read.parquet(f"{sf01}/stored_reviews.parquet")
    app = "com.ferngrove.tunebox"
    mine = stored.where(F.col("app_id") == app)
    scored = issues.score_issues(mine, "2026-06-30")
    got = {(r.issue, r.week): r.reviews for r in issues.issue_weekly_counts(mine, scored).collect()}
    negs = mine.where(F.col("sentiment_label") == "negative").select("date", clean(F.col("text")).alias("t")).collect()
    want = {}
    for issue in [r.issue for r in scored.collect()]:
        for r in negs:
            if issue in r.t.lower():
                monday = r.date - dt.timedelta(days=r.date.weekday())
                key = (issue, f"{monday.isoformat()}/{(monday + dt.timedelta(days=6)).isoformat()}")
                want[key] = want.get(key, 0) + 1
    assert got == want and len(got) > 0
