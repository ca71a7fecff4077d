"""Cleaning and keyword rules on random Unicode text against direct `regex`-module versions."""

from __future__ import annotations

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from revlens.functions.text import KEYWORD_STOPWORDS, TERM_STOPWORDS, clean_text, cloud_terms, keywords_leading, \
    keywords_simple

WS = r"\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}"
PIECES = ["a", "Z", "word", "Crash", "crash", "é", "ß", "İ", "5", "_", "-", "'", ".", "!", "?", ",", "<", ">",
          "<b>", "</p>", "http://x.example/y", "www.example.com", "nohttp", " ", "  ", "\t", "\n", "\r\n", "\x0b",
          "\x1c", "\x85", " ", " ", "　", "😀", "❤️", "́", "日本", "한국", "नम", "$", "%", "@",
          "this", "that", "would", "after", "the", "app", "12", "x1y"]

texts = st.lists(st.lists(st.sampled_from(PIECES), max_size=12).map("".join), min_size=1, max_size=40)


def py_clean(t):
    t = t or ""
    t = regex.sub(r"<[^>]+>", " ", t)
    t = regex.sub(rf"(?:http|www)[^{WS}]+", "", t)
    t = regex.sub(rf"[^\p{{L}}\p{{N}}_{WS}.,!?'-]", " ", t)
    t = regex.sub(rf"[{WS}]+", " ", t)
    return t.strip(" ")


def py_keywords(t):
    words = regex.findall(r"[\p{L}\p{N}_]+", t.lower())
    return [w for w in words if regex.fullmatch("[a-z]{4,}", w) and w not in KEYWORD_STOPWORDS][:5]


def py_terms(t):
    return [w for w in regex.findall(r"[\p{L}\p{N}]+", t.lower()) if len(w) >= 2 and w not in TERM_STOPWORDS]


def py_leading(t):
    return regex.findall(rf"[^{WS}]+", t.lower())[:4]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts)
def test_text_rules_match_definitions(spark, batch):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(batch)], "i int, t string")
    got = df.select(
        "i", "t",
        clean_text(F.col("t")).alias("c"),
        keywords_simple(F.col("t")).alias("k"),
        cloud_terms(F.col("t")).alias("w"),
        keywords_leading(F.col("t")).alias("l"),
        clean_text(clean_text(F.col("t"))).alias("cc"),
    ).collect()
    for r in got:
        assert r.c == py_clean(r.t), repr(r.t)
        assert r.cc == r.c
        assert "<" not in r.c and ">" not in r.c and "  " not in r.c
        assert r.k == py_keywords(r.t), repr(r.t)
        assert r.w == py_terms(r.t), repr(r.t)
        assert r.l == py_leading(r.t), repr(r.t)


LANG_PIECES = ["de", "La", "LA", "la", "les", "die", "Die", "DIE", "und", "ist", "no", "No", "se", "que", "Que",
               "et", "en", "es", "el", "der", "das", "ich", "nicht", "mit", "von", "pour", "dans", "est", "le",
               "a", "x", "_", "5", " ", "-", ".", "é", "ñ", "日", "カ", "ひ", "한", "न", "م", "п", "decode", "\n"]
