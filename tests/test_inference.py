"""Batch inference with stub models: labels, failed batches, text cut and completions."""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import functions as F

from revlens.operators import inference

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Stub models below are made up for the test; they stand in for real classifiers and language models.


def stub_classifier():
    def classify(texts):
        if any("explode" in t for t in texts):
            raise RuntimeError("batch failed")
        out = []
        for t in texts:
            if len(t) > 20:
                raise AssertionError("input was not cut")
            label = "LABEL_2" if "good" in t else "negative" if "bad" in t else "LABEL_1"
            out.append({"label": label, "score": 0.98765})
        return out

    return classify


def stub_completer():
    def complete(prompt):
        if "FAIL" in prompt:
            raise ValueError("no reply")
        return "Thanks for the feedback."

    return complete


def test_model_sentiment_with_stub(spark):
    rows = [(1, "good app", 5), (2, "bad app", 1), (3, "fine app", 3), (4, "explode now", 4), (5, "x" * 50, 2)]
    df = spark.createDataFrame(rows, "id bigint, text string, rating int")
    out = inference.model_sentiment(df, stub_classifier, batch_size=1, max_chars=20)
    got = {r.id: (r.sentiment_label, r.sentiment_score, r.sentiment_method) for r in out.collect()}
    assert got[1] == ("positive", 0.988, "model")
    assert got[2] == ("negative", 0.988, "model")
    assert got[3] == ("neutral", 0.988, "model")
    assert got[4] == ("neutral", 0.5, "error")
    assert got[5][2] == "model"


def test_model_sentiment_without_model_uses_ratings(spark):
    df = spark.createDataFrame([(1, "t", 5), (2, "t", 3), (3, "t", 1)], "id bigint, text string, rating int")
    got = {r.id: (r.sentiment_label, r.sentiment_method) for r in inference.model_sentiment(df).collect()}
    assert got == {1: ("positive", "rating"), 2: ("neutral", "rating"), 3: ("negative", "rating")}


def test_reply_drafts_record_failures(spark):
    rows = [(1, "a", 1, "negative", "crashes all the time"), (2, "a", 2, "negative", "FAIL please"),
            (3, "a", 5, "positive", "love it")]
    df = spark.createDataFrame(rows, "id bigint, app_id string, rating int, sentiment_label string, text string")
    got = {r.id: r for r in inference.reply_drafts(df, stub_completer).collect()}
    assert set(got) == {1, 2}
    assert got[1].reply == "Thanks for the feedback." and got[1].error is None
    assert got[2].reply == "" and got[2].error == "ValueError"
    assert "1-star review" in got[1].prompt and "crashes all the time" in got[1].prompt


def test_insight_briefs_one_per_app(spark, sf001):
    stored = spark.read.parquet(f"{sf001}/stored_reviews.parquet")
    briefs = inference.insight_briefs(stored, "2026-06-30", stub_completer)
    apps = stored.select("app_id").distinct().count()
    rows = briefs.collect()
    assert len(rows) == apps
    assert all(r.completion == "Thanks for the feedback." and "Top critical issues" in r.prompt for r in rows)
    empty = inference.insight_briefs(stored.where(F.lit(False)), "2026-06-30")
    assert empty.count() == 0 and empty.columns == ["app_id", "prompt", "completion", "error"]


def test_models_load_once_per_worker(spark):
    # The factory counts its calls in a made-up file per worker process.
    import os
    import tempfile

    folder = tempfile.mkdtemp(prefix="revlens-loads-")

    def counting_factory():
        with open(os.path.join(folder, f"load-{os.getpid()}-{os.urandom(4).hex()}"), "w"):
            pass
        return stub_classifier()

    df = spark.range(400).select(F.col("id"), F.lit("good").alias("text"), F.lit(4).alias("rating")).repartition(16)
    out = inference.model_sentiment(df, counting_factory)
    assert out.where(F.col("sentiment_method") == "model").count() == 400
    loads = os.listdir(folder)
    pids = {name.split("-")[1] for name in loads}
    assert len(loads) == len(pids)


def test_quote_reply_drafts(spark, sf001):
    from revlens.operators import issues

    stored = spark.read.parquet(f"{sf001}/stored_reviews.parquet")
    quotes = issues.issue_quotes(stored, issues.score_issues(stored, "2026-06-30"))
    drafts = inference.quote_reply_drafts(quotes, stub_completer)
    rows = drafts.collect()
    assert len(rows) == quotes.count() > 0
    assert all(r.reply == "Thanks for the feedback." or r.error == "ValueError" for r in rows)
