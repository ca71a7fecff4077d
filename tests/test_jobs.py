"""Sinks and jobs: append idempotence, snapshot replacement and export round trips."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from pathlib import Path


from revlens.plans import jobs, landed_queries, store_queries, streams
from revlens.sources import export
from revlens.sources.store import ReviewStore, read_issue_snapshot, write_issue_snapshot, write_once
from revlens.sources.tables import read_table
from revlens.streaming import daily_alerts


def scratch():
    return tempfile.mkdtemp(prefix="revlens-test-")


def test_append_is_idempotent(spark, sf001):
    store = ReviewStore(spark, f"{scratch()}/appends", base=read_table(spark, sf001, "stored_reviews"))
    candidates = landed_queries.play_candidates(spark, sf001)
    n1, _ = store.append(candidates)
    stored_ids = {r.review_id for r in read_table(spark, sf001, "stored_reviews").select("review_id").collect()}
    want = {r.review_id for r in candidates.collect()} - stored_ids
    assert n1 == len(want) > 0
    n2, _ = store.append(candidates)
    assert n2 == 0
    n3, _ = store.append(candidates, batch_id="retry")
    n4, _ = store.append(candidates, batch_id="retry")
    assert n3 == n4 == 0


def test_batch_ingest_appends_nothing_twice(spark, sf001):
    run = scratch()
    store = ReviewStore(spark, f"{run}/appends", base=read_table(spark, sf001, "stored_reviews"))
    candidates = jobs.enriched_candidates(landed_queries.unioned(spark, sf001))
    first = jobs.ingest_into_store(candidates, store)
    again = jobs.ingest_into_store(candidates, store)
    assert first.appended > 0 and again.appended == 0
    rows = spark.read.parquet(first.batch_path)
    assert rows.select("review_id").distinct().count() == rows.count()


def test_issue_snapshot_replaces_only_present_apps(spark):
    path = f"{scratch()}/snapshot"
    cols = "app_id string, issue string, priority string, frequency bigint, recent_count bigint, " \
           "avg_sentiment_score double, sample_quote string"
    first = spark.createDataFrame(
        [("a", "crash", "Critical", 3, 1, 0.9, "x" * 600), ("b", "login", "Low", 1, 0, None, "q"),
         (None, "ads", "Moderate", 2, 0, 0.5, "r")], cols)
    write_issue_snapshot(first, path)
    snap = read_issue_snapshot(spark, path)
    assert snap.count() == 3 and max(len(r.sample_quote) for r in snap.collect()) == 500
    write_issue_snapshot(spark.createDataFrame([("a", "sync", "Low", 1, 0, 0.1, "s")], cols), path)
    got = {(r.app_id, r.issue_keyword) for r in read_issue_snapshot(spark, path).collect()}
    assert got == {("a", "sync"), ("b", "login"), (None, "ads")}
    # Reading opens one folder per app.
    opened = {f.rpartition("/")[0] for f in read_issue_snapshot(spark, path).inputFiles()}
    assert len(opened) == 3
    write_issue_snapshot(spark.createDataFrame([], cols), path)
    assert {(r.app_id, r.issue_keyword) for r in read_issue_snapshot(spark, path).collect()} == got


def test_issue_snapshot_leaves_files_of_other_apps_alone(spark):
    path = f"{scratch()}/snapshot"
    cols = "app_id string, issue string, priority string, frequency bigint, recent_count bigint, " \
           "avg_sentiment_score double, sample_quote string"
    write_issue_snapshot(spark.createDataFrame([(a, "x", "Low", 1, 0, 0.1, "s") for a in ("1", "b", None)], cols), path)
    before = {p: p.stat().st_mtime_ns for p in Path(path).glob("version=*/**/*.parquet")}
    assert {p.parent.name for p in before} == {"app=1", "app=b", "app=__HIVE_DEFAULT_PARTITION__"}
    write_issue_snapshot(spark.createDataFrame([(None, "y", "Low", 1, 0, 0.1, "s")], cols), path)
    added = set(Path(path).glob("version=*/**/*.parquet")) - set(before)
    assert {p.parent.name for p in added} == {"app=__HIVE_DEFAULT_PARTITION__"}
    assert all(p.stat().st_mtime_ns == t for p, t in before.items())
    assert {tuple(r)[:2] for r in read_issue_snapshot(spark, path).collect()} == {("1", "x"), ("b", "x"), (None, "y")}


def test_half_finished_write_is_not_read(spark):
    path = f"{scratch()}/epoch=0"
    spark.range(2).write.parquet(f"{path}/attempt=broken")
    Path(f"{path}/attempt=broken/_SUCCESS").unlink()
    written = write_once(spark.range(4), path)
    assert sorted(r.id for r in spark.read.parquet(written).collect()) == [0, 1, 2, 3]
    assert write_once(spark.range(9), path).endswith(written)


def test_alerts_can_clear(spark):
    out = scratch()
    write = daily_alerts.upsert_writer(out)

    def sums(polarity):
        rows = [("a", dt.date(2026, 1, d), polarity, 3, 1, int(polarity > 0), int(polarity < 0), 0) for d in (1, 2, 3)]
        return spark.createDataFrame(rows, "app_id string, date date, _pol bigint, _rating bigint, review_count bigint, positive_count bigint, negative_count bigint, neutral_count bigint")

    write(sums(-1), 0)
    assert daily_alerts.current_alerts(spark, out).count() == 1
    write(sums(1), 1)
    assert daily_alerts.current_alerts(spark, out).count() == 0
    assert daily_alerts.daily_table(spark, out).count() == 3


def test_csv_export_round_trip(spark):
    # Made-up review texts with characters that need quoting.
    texts = ['plain', 'comma, inside', 'quote " inside', 'line\nbreak', 'cr\r\nlf', '', None, '  spaces  ',
             'ünïcode ❤']
    rows = [(dt.date(2026, 1, i + 1), "CSV", 3, "neutral", 0.5 if i % 2 else None, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, export.EXPORT_SCHEMA)
    path = f"{scratch()}/csv"
    export.export_reviews_csv(df, path)
    back = export.read_reviews_csv(spark, path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    header = spark.read.text(path).first().value
    assert header == ",".join(export.EXPORT_COLUMNS)


def test_json_records(spark, sf001):
    recs = store_queries.stored(spark, sf001)
    out = export.review_records(recs).collect()
    first = json.loads(out[0].record)
    assert set(first) == set(export.RECORD_FIELDS)
    nulls = [json.loads(r.record) for r in out if json.loads(r.record)["sentiment_score"] is None]
    assert all("sentiment_score" in n for n in nulls)
    micro = [json.loads(r.record)["created_at"] for r in out]
    assert all(len(c) in (19, 26) for c in micro)


def test_stream_daily_alerts_equals_batch(spark, sf001):
    streamed = streams.stream_daily_alerts(spark, sf001)
    batch = store_queries.daily_sentiment(spark, sf001)

    def key(df):
        return sorted(((r.app_id or ""), r.date, r.review_count, r.negative_count, round(r.avg_sentiment, 9),
                       round(r.rolling_sentiment, 9)) for r in df.collect())

    assert key(streamed) == key(batch)


def test_stream_ingest_laws(spark, sf001):
    streamed = streams.stream_ingest(spark, sf001)
    batch = jobs.enriched_candidates(landed_queries.unioned(spark, sf001))
    stored_ids = read_table(spark, sf001, "stored_reviews").select("review_id")
    batch_new = batch.join(stored_ids, "review_id", "left_anti")
    s = {r.review_id: r for r in streamed.collect()}
    assert len(s) == streamed.count()
    assert not set(s) & {r.review_id for r in stored_ids.collect()}
    cols = [c for c in batch.columns if c != "ingest_seq"]
    for r in batch_new.collect():
        assert r.review_id in s
        assert all(r[c] == s[r.review_id][c] for c in cols)


def test_table_records_round_trip(spark, sf001):
    from revlens.operators import trends

    daily = trends.daily_sentiment(store_queries.stored(spark, sf001))
    path = f"{scratch()}/daily"
    export.export_table_records(daily, "date", path)
    back = [json.loads(r.record) for r in export.read_table_records(spark, path, "date").collect()]
    want = {(r.app_id, r.date.isoformat()): r for r in daily.collect()}
    assert len(back) == len(want)
    for rec in back:
        row = want[(rec["app_id"], rec["date"])]
        assert rec["review_count"] == row.review_count and abs(rec["rolling_sentiment"] - row.rolling_sentiment) < 1e-12
    assert any(rec["app_id"] is None for rec in back)


def test_store_reads_older_schema_versions(spark):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from revlens import schemas
    from revlens.sources.store import read_review_store

    folder = scratch()
    ts = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    old = pa.table({
        "id": [1, 2], "review_id": ["a", "b"], "source": ["CSV", "Email"], "date": [dt.date(2026, 1, 1)] * 2,
        "rating": pa.array([4, 2], pa.int32()), "text": ["fine", "bad"], "thumbs_up": pa.array([None, 3], pa.int32()),
        "sentiment_label": ["positive", None], "sentiment_score": [0.0, None],
        "keywords": ['["fine"]', "[broken"], "is_flagged": [None, True], "created_at": [ts, ts], "app_id": [None, "x"],
    })
    new = old.slice(0, 1).append_column("category", pa.array(["bug"])).append_column(
        "language", pa.array(["German"])).append_column("is_urgent", pa.array([True]))
    new = new.set_column(0, "id", pa.array([3])).set_column(1, "review_id", pa.array(["c"]))
    new = new.set_column(new.schema.get_field_index("keywords"), "keywords", pa.array(['[1, 2]']))
    pq.write_table(old, f"{folder}/old.parquet")
    pq.write_table(new, f"{folder}/new.parquet")
    got = {r.review_id: r for r in read_review_store(spark.read.schema(schemas.STORED_REVIEWS).parquet(folder)).collect()}
    assert got["a"].category == "uncategorized" and got["a"].language == "English" and got["a"].is_urgent is False
    assert got["a"].thumbs_up == 0 and got["a"].is_flagged is False and got["a"].keywords == ["fine"]
    assert got["a"].sentiment_score == 0.0 and got["b"].sentiment_score is None and got["b"].keywords == []
    assert got["c"].category == "bug" and got["c"].language == "German" and got["c"].is_urgent is True
    assert got["c"].keywords == [] and got["c"].ingest_seq == 3


def test_results_do_not_depend_on_session_time_zone(spark, sf001):
    def snapshot():
        play = sorted((r.review_id, r.date) for r in landed_queries.ingest_play_reviews(spark, sf001).collect())
        recs = sorted(r.record for r in export.review_records(store_queries.stored(spark, sf001)).collect())
        return play, recs

    base = snapshot()
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        shifted = snapshot()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert base == shifted
