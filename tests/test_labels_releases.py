"""Releases, support replies, edits, forecasts and models against values worked out by hand or in plain Python."""

from __future__ import annotations

import datetime as dt
import statistics
import tempfile

from pyspark.ml import PipelineModel

from revlens import schemas
from revlens.operators import labelled, releases, support, trends
from revlens.plans import jobs

UTC = dt.timezone.utc


def day(n):
    return dt.date(2026, 1, 1) + dt.timedelta(days=n)


def moment(hours):
    return dt.datetime(2026, 1, 1, tzinfo=UTC) + dt.timedelta(hours=hours)


def record(review_id, at, score=3, content="", fetch_id=1, version=None, reply=None, replied=None, app="a"):
    return (fetch_id, moment(0), app, "us", "en", 0, review_id, "reader", at, score, content, 0, version, reply, replied)


def test_release_health_compares_versions_in_order(spark):
    rows = [
        ("a", "2.0", day(5), 1, "battery drain battery"), ("a", "2.0", day(6), 2, "drain again"),
        ("a", "2.0", day(7), 9, "great"), ("a", "1.0", day(1), 4, "battery fine"),
        ("a", None, day(0), 1, "login broken"), (None, "1.0", day(0), 3, ""),
    ]
    df = spark.createDataFrame(rows, "app_id string, version string, date date, rating int, text string")
    got = {(r.app_id, r.version): r for r in releases.release_health(df).collect()}
    assert len(got) == 4
    new = got["a", "2.0"]
    assert (new.reviews, new.first_date, new.previous_version) == (3, day(5), "1.0")
    assert abs(new.avg_rating - 8 / 3) < 1e-12 and abs(new.rating_change - (8 / 3 - 4)) < 1e-12
    assert abs(new.negative_pct_change - 200 / 3) < 1e-9
    assert new.top_issues == ["drain", "again", "battery"]
    assert got["a", None].previous_version is None and got["a", "1.0"].rating_change is None


def test_reply_times_have_exact_medians(spark):
    hours = [1, 1, 1, 2.25, 2.5, 2.75, 40, 41]
    rows = [record(f"r{i}", moment(10), 1, reply="Thanks", replied=moment(10 + h)) for i, h in enumerate(hours)]
    rows += rows[:3]  # landed twice
    rows += [
        record("edited", moment(0), 2), record("edited", moment(9), 2, fetch_id=2, reply="ok", replied=moment(12)),
        record("blank", moment(0), 1, reply=" \n", replied=moment(1)), record("early", moment(5), None, reply="x", replied=moment(1)),
        record(None, moment(0), 1),
    ]
    got = {r.rating: r for r in support.support_replies(spark.createDataFrame(rows, schemas.PLAY_RECORDS)).collect()}
    assert (got[1].reviews, got[1].answered) == (9, 8) and got[1].median_hours == statistics.median(hours)
    assert got[2].median_hours == 12 and got[3].answered == 1 and got[3].median_hours is None


def test_backtest_repeats_the_forecast_at_every_cutoff(spark):
    series = [(None, day(i + i // 6), ((i * 7) % 5 - 2) / 2) for i in range(15)]
    daily = trends.rolling_sentiment(spark.createDataFrame(series, "app_id string, date date, avg_sentiment double"))
    daily = daily.selectExpr("*", "3.0D avg_rating").checkpoint()
    actual = {r.date: r.rolling_sentiment for r in daily.collect()}
    errors, naive = {}, {}
    for cutoff in sorted(actual)[6:]:
        for f in trends.sentiment_forecast(daily.where(daily.date <= cutoff)).collect():
            if f.date in actual:
                errors.setdefault(f.step, []).append(abs(f.predicted_sentiment - actual[f.date]))
                naive.setdefault(f.step, []).append(abs(actual[cutoff] - actual[f.date]))
    got = {r.step: r for r in trends.forecast_backtest(daily).collect()}
    assert set(got) == set(errors)
    for step, e in errors.items():
        assert got[step].forecasts == len(e)
        assert abs(got[step].mean_abs_error - statistics.mean(e)) < 2e-6
        assert abs(got[step].naive_abs_error - statistics.mean(naive[step])) < 2e-6
        assert abs(got[step].within_band_pct - 100 * sum(x <= 0.1 + 1e-9 for x in e) / len(e)) < 2e-6


# Made-up labels: the newest usable one counts.
LABELS = [(1, "p0", " Positive", 1), (2, "p0", "unsure", 9), (3, "n0", "negative", 1), (4, "n0", "NEUTRAL", 1), (5, "gone", "neutral", 1)]


def labels(spark, rows):
    return spark.createDataFrame([(i, r, text, "reader", moment(h)) for i, r, text, h in rows], schemas.REVIEW_LABELS)


def test_models_are_compared_by_their_newest_output(spark):
    reviews = spark.createDataFrame([("p0", "CSV", 5), ("n0", "CSV", 1), ("x", "CSV", 1)], "review_id string, source string, rating int")
    outputs = spark.createDataFrame([
        ("p0", "m", "NEGATIVE", 0.9, moment(1)), ("p0", "m", "LABEL_2", 0.7, moment(2)), ("p0", "m", None, None, moment(2)),
        ("n0", "m", None, None, moment(1)), ("x", "m", "NEGATIVE", 0.9, moment(1)),
    ], schemas.MODEL_OUTPUTS)
    got = {r.model: tuple(r)[1:] for r in labelled.compare_models(reviews, labels(spark, LABELS), outputs).collect()}
    assert got == {"m": ("CSV", 2, 1.0, None, None), "rating": ("CSV", 2, 0.5, 0.0, None)}


def test_classifier_learns_from_earlier_labels_only(spark):
    good, bad = "wonderful app, works well number {}", "awful app, crashes always number {}"
    texts = [(good if i % 2 else bad).format(i) for i in range(40)] + [None, ""]
    reviews = spark.createDataFrame([(i, f"r{i}", t) for i, t in enumerate(texts)], "id long, review_id string, text string")
    # The held-out labels are wrong on purpose: they must not change any prediction.
    given = [(i, f"r{i}", ("positive" if i % 2 else "negative") if i < 30 else "neutral", 1 if i < 30 else 50) for i in range(40)]
    out = tempfile.mkdtemp(prefix="revlens-test-")
    got = {r.id: r for r in jobs.train_sentiment_classifier(reviews, labels(spark, given), moment(50), out).collect()}
    assert len(got) == 42 and all(got[i].predicted_label == ("positive" if i % 2 else "negative") for i in range(40))
    assert [i for i in got if got[i].held_out] and all(got[i].held_out == (30 <= i < 40) for i in got)
    assert spark.read.parquet(f"{out}/accuracy").first().asDict() == {"reviews": 10, "accuracy": 0.0, "commonest_label_share": 1.0}
    again = labelled.classify_reviews(reviews, PipelineModel.load(f"{out}/model")).collect()
    assert all(r.predicted_label == got[r.id].predicted_label for r in again)


def test_without_labels_every_review_is_neutral(spark):
    reviews = spark.createDataFrame([(1, "a", "text")], "id long, review_id string, text string")
    out = tempfile.mkdtemp(prefix="revlens-test-")
    assert [tuple(r) for r in jobs.train_sentiment_classifier(reviews, labels(spark, []), moment(0), out).collect()] == [
        (1, "neutral", None, False)]
