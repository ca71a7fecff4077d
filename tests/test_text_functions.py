"""Cleaning, keyword, language and segment expressions on small hand-built rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from revlens.functions.segments import segment
from revlens.functions.text import clean_text, keywords_leading, keywords_simple


def one(spark, expr, value, schema="t string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("t")).alias("v")).first()["v"]


@pytest.mark.parametrize(
    "raw,clean",
    [
        ("<b>Great</b> app", "Great app"),
        ("see https://x.example/a?b=1 now", "see now"),
        ("visit www.example.com", "visit"),
        ("nohttp://inside", "no"),
        ("wow!!! $$$ 100% <3", "wow!!! 100 3"),
        ("tabs\tand\nlines  and   spaces", "tabs and lines and spaces"),
        ("", ""),
        (None, ""),
        ("plain text.", "plain text."),
        ("It's well-made, right?", "It's well-made, right?"),
        ("emoji 😀 here", "emoji here"),
        ("naïve café ünïcode", "naïve café ünïcode"),
    ],
)
def test_clean_text(spark, raw, clean):
    assert one(spark, clean_text, raw) == clean


def test_clean_text_laws(spark):
    texts = ["<a href='x'>link</a>  >> <<", "  lead and trail  ", "a b c", "x<y>z", "<<>>"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    once = df.select(clean_text(F.col("t")).alias("c"))
    twice = once.select(clean_text(F.col("c")).alias("c2"), "c")
    for r in twice.collect():
        assert r.c == r.c2
        assert "<" not in r.c and ">" not in r.c and "  " not in r.c
        assert r.c == r.c.strip()


def test_keywords_simple(spark):
    assert one(spark, keywords_simple, "étion plain word4 well-made") == ["plain", "well", "made"]
    assert one(spark, keywords_simple, "This APP would crash crash crash after login today") == [
        "crash", "crash", "crash", "login", "today"
    ]
    assert one(spark, keywords_simple, "a b c") == []
    assert one(spark, keywords_simple, None) is None or one(spark, keywords_simple, None) == []


def test_keywords_leading(spark):
    assert one(spark, keywords_leading, "Great APP, really!  Love it") == ["great", "app,", "really!", "love"]
    assert one(spark, keywords_leading, "two\twords") == ["two", "words"]
    assert one(spark, keywords_leading, "   ") == []


def test_segments(spark):
    rows = [(5, "negative"), (1, "positive"), (4, "positive"), (4, "neutral"), (2, "negative"), (2, None), (3, None)]
    df = spark.createDataFrame(rows, "rating int, label string")
    got = [r.s for r in df.select(segment(F.col("rating"), F.col("label")).alias("s")).collect()]
    assert got == ["Champions", "Churned Users", "Loyal Advocates", "Neutral Users", "At-Risk Users",
                   "Neutral Users", "Neutral Users"]
