"""Union order and standardisation against a direct Python computation over the source rows."""

from __future__ import annotations

import datetime as dt

import pytest

from revlens.plans import landed_queries as L
from tests.test_text_properties import py_clean

COLS = ["review_id", "app_id", "source", "date", "rating", "text", "thumbs_up", "subject", "sender"]


def python_union(spark, path):
    parts = [
        (L.play_reviews(spark, path), lambda r: (0, r.fetched_at, r.fetch_id, r.position)),
        (L.app_store_reviews(spark, path), lambda r: (1, r.page_id, r.entry_no, 0)),
        (L.csv_reviews(spark, path), lambda r: (2, r.upload_id, r.row_no, 0)),
        (L.email_reviews(spark, path), lambda r: (3, r.mailbox_id, r.message_no, 0)),
    ]
    rows = []
    for df, key in parts:
        for r in df.collect():
            d = r.asDict()
            rows.append((key(r), {c: d.get(c) for c in COLS}))
    rows.sort(key=lambda t: tuple((x.timestamp() if isinstance(x, dt.datetime) else x) for x in t[0]))
    return [dict(r, ingest_seq=i) for i, (_, r) in enumerate(rows, 1)]


def monday(d):
    return d - dt.timedelta(days=d.weekday())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_union_and_standardize_match_python(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    want_union = python_union(spark, path)
    got_union = sorted((r.asDict() for r in L.union_sources(spark, path).collect()), key=lambda r: r["ingest_seq"])
    assert got_union == want_union

    first = {}
    for r in want_union:
        text = py_clean(r["text"])
        if len(text) <= 10:
            continue
        key = (r["app_id"], text)
        if key not in first:
            first[key] = dict(r, text=text)
    want_std = []
    for r in first.values():
        if r["date"] is None:
            continue
        rating = 3 if r["rating"] is None else min(max(r["rating"], 1), 5)
        m = monday(r["date"])
        want_std.append(dict(r, rating=rating, week=f"{m.isoformat()}/{(m + dt.timedelta(days=6)).isoformat()}"))
    got_std = sorted((r.asDict() for r in L.standardize_reviews(spark, path).collect()), key=lambda r: r["ingest_seq"])
    assert got_std == sorted(want_std, key=lambda r: r["ingest_seq"])


def python_enriched_new(std_rows, stored_ids):
    from tests.test_text_properties import py_keywords

    out = {}
    for r in sorted(std_rows, key=lambda r: r["ingest_seq"]):
        if r["review_id"] in stored_ids or r["review_id"] in out:
            continue
        label = "positive" if r["rating"] >= 4 else "neutral" if r["rating"] == 3 else "negative"
        out[r["review_id"]] = dict(
            r, sentiment_label=label, sentiment_score=0.70 if r["rating"] == 3 else 0.85,
            sentiment_method="rating", keywords=py_keywords(r["text"]),
        )
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_batch_ingest_matches_python(spark, data_root, folder):
    from revlens.plans import jobs

    path = f"{data_root}/{folder}"
    std = [r.asDict() for r in L.standardize_reviews(spark, path).collect()]
    stored_ids = {r.review_id for r in spark.read.parquet(f"{path}/stored_reviews.parquet").select("review_id").collect()}
    want = python_enriched_new(std, stored_ids)
    got = {r.review_id: r.asDict() for r in jobs.ingest_reviews_batch(spark, path).collect()}
    assert got == want


def test_dashboard_table_matches_python(spark, data_root):
    from revlens.plans import jobs
    from tests.test_text_properties import py_keywords

    path = f"{data_root}/odd"
    std = [r.asDict() for r in L.standardize_reviews(spark, path).collect()]
    want = sorted(
        (dict(r, sentiment_label="positive" if r["rating"] >= 4 else "neutral" if r["rating"] == 3 else "negative",
              sentiment_score=0.70 if r["rating"] == 3 else 0.85, sentiment_method="rating",
              keywords=py_keywords(r["text"])) for r in std),
        key=lambda r: r["ingest_seq"],
    )
    got = sorted((r.asDict() for r in jobs.analyse_landed_reviews(spark, path).collect()), key=lambda r: r["ingest_seq"])
    assert got == want
