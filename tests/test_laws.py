"""Laws the jobs promise: per-app independence, restart safety, order independence."""

from __future__ import annotations

import datetime as dt
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from revlens.operators import issues, trends
from revlens.plans import jobs, landed_queries, store_queries
from revlens.sources.store import ReviewStore
from revlens.sources.tables import read_table
from revlens.streaming import daily_alerts, ingest


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_issues_of_an_app_do_not_depend_on_other_apps(spark, sf01):
    stored = read_table(spark, sf01, "stored_reviews")
    app = "com.ferngrove.tunebox"
    everyone = issues.prioritize_issues(issues.score_issues(stored, "2026-06-30")).where(F.col("app_id") == app)
    alone = issues.prioritize_issues(issues.score_issues(stored.where(F.col("app_id") == app), "2026-06-30"))
    assert rows(everyone) == rows(alone)


def test_competitor_metrics_of_an_app_do_not_depend_on_other_apps(spark, sf01):
    from revlens.operators import compare

    play = landed_queries.play_reviews(spark, sf01)
    apps = read_table(spark, sf01, "apps")
    app = "com.ferngrove.tunebox"
    everyone = compare.competitor_metrics(compare.standardize_play_rows(play), apps).where(F.col("app_id") == app)
    alone = compare.competitor_metrics(compare.standardize_play_rows(play.where(F.col("app_id") == app)), apps)
    assert rows(everyone) == rows(alone)


def test_stream_ingest_restart_neither_loses_nor_repeats(spark, sf001):
    run = tempfile.mkdtemp(prefix="revlens-restart-")
    apps = read_table(spark, sf001, "apps")
    store = ReviewStore(spark, f"{run}/appends", base=read_table(spark, sf001, "stored_reviews"))
    ingest.run_stream_ingest(spark, sf001, store, apps, f"{run}/checkpoints", "2026-06-30")
    first = rows(ingest.arrived_reviews(store))
    # A restart on the same checkpoints finds nothing new to process.
    ingest.run_stream_ingest(spark, sf001, store, apps, f"{run}/checkpoints", "2026-06-30")
    assert rows(ingest.arrived_reviews(store)) == first


def test_stream_daily_alerts_restart_and_alert_table(spark, sf001):
    run = tempfile.mkdtemp(prefix="revlens-daily-")
    stream = ingest.landed_stream(spark, sf001, "stored_reviews")
    daily_alerts.run_daily_alerts(stream, run, f"{run}/checkpoint")
    daily_alerts.run_daily_alerts(ingest.landed_stream(spark, sf001, "stored_reviews"), run, f"{run}/checkpoint")
    final = daily_alerts.daily_table(spark, run)
    batch = store_queries.daily_sentiment(spark, sf001)
    assert final.count() == batch.count()
    alerts = daily_alerts.current_alerts(spark, run)
    assert rows(alerts) == rows(trends.sentiment_alerts(batch))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 20), st.integers(1, 5),
                  st.sampled_from(["positive", "neutral", "negative", None, "other"])),
        min_size=1, max_size=60,
    ),
    st.integers(1, 7),
)
def test_daily_series_do_not_depend_on_partitioning(spark, data, parts):
    base = dt.date(2026, 1, 1)
    df = spark.createDataFrame(
        [(i, app, base + dt.timedelta(days=d), r, label) for i, (app, d, r, label) in enumerate(data)],
        "id bigint, app_id string, date date, rating int, sentiment_label string",
    )
    one = trends.daily_sentiment(df.coalesce(1))
    many = trends.daily_sentiment(df.repartition(parts))

    def norm(d):
        return sorted(((r.app_id or ""), r.date, r.review_count, r.negative_count, round(r.avg_sentiment, 9),
                       round(r.rolling_sentiment, 9), round(r.avg_rating, 9)) for r in d.collect())

    assert norm(one) == norm(many)


def test_daily_alerts_over_many_batches_equal_batch(spark, sf001):
    import pyarrow.parquet as pq

    # Land the store as three files in one folder, split so later files hold late reviews of earlier days.
    landing = tempfile.mkdtemp(prefix="revlens-landing-")
    table = pq.read_table(f"{sf001}/stored_reviews.parquet")
    n = table.num_rows
    order = sorted(range(n), key=lambda i: (i * 7919) % n)
    for k in range(3):
        pq.write_table(table.take(order[k::3]), f"{landing}/stored_reviews-{k}.parquet")
    out = tempfile.mkdtemp(prefix="revlens-daily-many-")
    daily_alerts.run_daily_alerts(ingest.landed_stream(spark, landing, "stored_reviews", files_per_trigger=1), out, f"{out}/checkpoint")
    written = spark.read.parquet(f"{out}/days/log").groupBy("write").count().collect()
    final = daily_alerts.daily_table(spark, out)
    batch = store_queries.daily_sentiment(spark, sf001)

    def norm(d):
        return sorted(((r.app_id or ""), r.date, r.review_count, r.positive_count, r.negative_count,
                       round(r.avg_sentiment, 9), round(r.avg_rating, 9), round(r.rolling_sentiment, 9))
                      for r in d.collect())

    # Every batch writes the days that it changed and no others.
    files = [pq.read_table(f"{landing}/stored_reviews-{k}.parquet").to_pandas() for k in range(3)]
    changed = [f.groupby(["app_id", "date"], dropna=False).ngroups for f in files]
    assert sorted(r["count"] for r in written) == sorted(changed)
    assert norm(final) == norm(batch)


def test_daily_alerts_with_watermark_keep_in_time_reviews(spark, sf001):
    out = tempfile.mkdtemp(prefix="revlens-daily-wm-")
    stream = ingest.landed_stream(spark, sf001, "stored_reviews")
    daily_alerts.start_daily_alerts(stream, out, f"{out}/checkpoint", watermark_days=3650).awaitTermination()
    final = daily_alerts.daily_table(spark, out)
    batch = store_queries.daily_sentiment(spark, sf001)
    assert rows(final.select("app_id", "date", "review_count")) == rows(batch.select("app_id", "date", "review_count"))


def test_continuous_ingest_matches_run_once(spark, sf001):
    apps = read_table(spark, sf001, "apps")
    runs = []
    for continuous in (False, True):
        run = tempfile.mkdtemp(prefix="revlens-ingest-mode-")
        store = ReviewStore(spark, f"{run}/appends", base=read_table(spark, sf001, "stored_reviews"))
        if continuous:
            queries = ingest.start_stream_ingest(spark, sf001, store, apps, f"{run}/cp", "2026-06-30", "1 second")
            try:
                for q in queries:
                    q.processAllAvailable()
            finally:
                for q in queries:
                    q.stop()
        else:
            ingest.run_stream_ingest(spark, sf001, store, apps, f"{run}/cp", "2026-06-30")
        runs.append(rows(ingest.arrived_reviews(store).drop("ingest_seq")))
    assert runs[0] == runs[1] and len(runs[0]) > 0


def test_stream_ingest_over_many_batches_equals_batch(spark, sf001):
    """Versions of a review that land in different files, in any order, leave what one run over all of them leaves."""
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq

    landing = tempfile.mkdtemp(prefix="revlens-landing-")
    for table in ("play_records", "appstore_pages", "csv_uploads", "mailboxes"):
        landed = pq.read_table(f"{sf001}/{table}.parquet")
        order = sorted(range(landed.num_rows), key=lambda i: (i * 7919) % landed.num_rows)
        for k in range(3):
            pq.write_table(landed.take(pa.array(order[k::3], pa.int64())), f"{landing}/{table}-{k}.parquet")
            os.utime(f"{landing}/{table}-{k}.parquet", (k + 1, k + 1))
    store = ReviewStore(spark, f"{landing}/store", base=read_table(spark, sf001, "stored_reviews"))
    apps = read_table(spark, sf001, "apps")
    ingest.run_stream_ingest(spark, landing, store, apps, f"{landing}/checkpoints", "2026-06-30", files_per_trigger=1)
    batch = jobs.ingest_reviews_batch(spark, sf001).drop("ingest_seq")
    assert rows(ingest.arrived_reviews(store).drop("ingest_seq")) == rows(batch)
    assert store.new_rows(batch).isEmpty()


def test_edit_in_a_later_batch_replaces_or_removes_the_review(spark):
    from revlens import schemas

    at = lambda day: dt.datetime(2026, 1, day, tzinfo=dt.timezone.utc)
    record = lambda day, review, text: (day, at(day), "a", "us", "en", 0, review, "n", at(day), 5, text, 0, None, None, None)
    landing = tempfile.mkdtemp(prefix="revlens-landing-")
    store = ReviewStore(spark, f"{landing}/store")
    apps = spark.createDataFrame([], schemas.APPS)
    batches = [  # made-up reviews, landed on three days
        [record(1, "edited", "the very first text"), record(2, "gone", "a text that will be cut")],
        [record(3, "copy", "the very first text")],
        [record(4, "edited", "a wholly new text"), record(5, "gone", "short")],
    ]
    for epoch, batch in enumerate(batches):
        ingest.micro_batch_writer("play", store, apps, "2026-06-30")(spark.createDataFrame(batch, schemas.PLAY_RECORDS), epoch)
    found = {r.review_id: r.text for r in ingest.arrived_reviews(store).collect()}
    assert found == {"edited": "a wholly new text", "copy": "the very first text"}
