"""Ingesters on small hand-built landed rows, including dirty ones."""

from __future__ import annotations

import datetime as dt

from revlens import schemas
from revlens.sources import  play

AS_OF = "2026-06-30"
TS = dt.datetime(2026, 1, 1, 12, 0, tzinfo=dt.timezone.utc)


def ts(day, hour=12):
    return dt.datetime(2026, 1, day, hour, 0, tzinfo=dt.timezone.utc)


def play_row(fetch_id, position, review_id, at, score, content, fetched_day=1, thumbs=1):
    return (fetch_id, ts(fetched_day), "app.a", "us", "en", position, review_id, "u", at, score, content, thumbs,
            "1.0", None, None)


def test_play_keeps_latest_version(spark):
    rows = [
        play_row(1, 0, "r1", ts(2), 5, "first version"),
        play_row(2, 0, "r1", ts(3), 1, "edited later", fetched_day=4),
        play_row(2, 0, "r1", ts(3), 1, "edited later", fetched_day=4),  # landed twice
        play_row(3, 1, "r1", None, 3, "no time", fetched_day=9),
        play_row(1, 1, None, ts(2), 4, "no id"),
        play_row(1, 2, "r2", None, None, None, thumbs=None),
    ]
    df = spark.createDataFrame(rows, schemas.PLAY_RECORDS)
    got = {r.review_id: r for r in play.ingest_play_reviews(df, AS_OF).collect()}
    assert set(got) == {"r1", "r2"}
    assert got["r1"].text == "edited later" and got["r1"].rating == 1 and got["r1"].fetch_id == 2
    assert got["r1"].date == dt.date(2026, 1, 3)
    assert got["r2"].date == dt.date(2026, 6, 30) and got["r2"].rating == 3 and got["r2"].text == ""
    assert got["r2"].thumbs_up == 0


def page(page_id, body, store_app_id=11, fetched_day=1):
    return (page_id, ts(fetched_day), store_app_id, "us", 1, body)


def entry(rid, rating='"4"', updated="2026-02-03T10:00:00-08:00", content="Nice app indeed"):
    r = "" if rating is None else f'"im:rating": {{"label": {rating}}},'
    return f'{{"id": {{"label": "{rid}"}}, {r} "updated": {{"label": "{updated}"}}, "content": {{"label": "{content}"}}}}'


# Mailbox content below is made up for the test.
MAILBOX = (
    "From: Ann <ann@mail.example>\r\nSubject: Crash\r\nDate: Mon, 09 Feb 2026 07:24:23 +0100\r\n\r\n"
    "The app crashes on start every time.\r\n> quoted reply line\r\nStill broken.\r\n-- \r\nAnn\r\n"
    "---\r\n"
    "FROM: Bob\nsubject: Hi\nDATE: junk\nDate: 2026-01-28 09:57\n\nShort\n"
    "---\n"
    "   \n"
    "---\n"
    "From: Cy\nDate: 02/03/2026\nDate: garbage\n\nLong enough body text\n__\nsig\n"
    "---\n"
    "From: Dee\nNo blank line so no body at all\n"
)
