"""Batch model inference on executors: sentiment classification and text completion.

The caller supplies the model. A *model factory* is a picklable zero-argument
callable returning a model; it runs once per Python worker, not per row or
batch. Text goes through Arrow-batched pandas UDFs in chunks of
``batch_size`` rows. Without a model, sentiment falls back to the star-rating
rule and completions are empty strings.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.functions.sentiment import normalized_model_columns
from revlens.operators import issues as issue_ops
from revlens.operators import summary as summary_ops
from revlens.operators import trends as trend_ops
from revlens.operators.common import join_by, top_per_group
from revlens.operators.sentiment import rating_sentiment

# Ship the UDF bodies by value so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MODEL_BATCH = 16
BY = ("app_id",)

# A classifier maps a list of texts to a list of {"label": str, "score": float}.
Classifier = Callable[[list[str]], list[dict]]
# A completer maps one prompt to its completion text.
Completer = Callable[[str], str]

# Models loaded in this Python worker process, keyed by the pickled factory.
_LOADED: dict[str, object] = {}


def load_once(factory: Callable[[], object]):
    """The factory's model, built once per Python worker process and reused by later tasks."""
    import hashlib

    key = hashlib.sha256(cloudpickle.dumps(factory)).hexdigest()
    if key not in _LOADED:
        _LOADED[key] = factory()
    return _LOADED[key]


_PREDICTION = T.StructType([T.StructField("label", T.StringType()), T.StructField("score", T.DoubleType())])


def _classify_udf(model_factory: Callable[[], Classifier], batch_size: int, max_chars: int | None):
    @F.pandas_udf(_PREDICTION)
    def classify(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = load_once(model_factory)
        for chunk in texts:
            labels, scores = [], []
            values = chunk.fillna("").astype(str).str.slice(0, max_chars).tolist()
            for start in range(0, len(values), batch_size):
                batch = values[start:start + batch_size]
                try:
                    answers = [(o.get("label"), o.get("score")) for _, o in zip(batch, model(batch), strict=True)]
                    labels += [label for label, _ in answers]
                    scores += [score for _, score in answers]
                except Exception:
                    labels += [None] * len(batch)
                    scores += [None] * len(batch)
            yield pd.DataFrame({"label": labels, "score": scores})

    return classify


def model_sentiment(
    reviews: DataFrame,
    model_factory: Callable[[], Classifier] | None = None,
    text_col: str = "text",
    batch_size: int = MODEL_BATCH,
    max_chars: int | None = None,
) -> DataFrame:
    """Add sentiment_label/score/method from a caller-supplied classifier.

    Whole texts, or their first ``max_chars`` characters, are scored in batches of
    ``batch_size``; a batch that fails or gets too few answers becomes neutral 0.5 with method ``error``.
    With no model the star-rating rule is used (method ``rating``).
    """
    if model_factory is None:
        return rating_sentiment(reviews)
    classify = _classify_udf(model_factory, batch_size, max_chars)
    scored = reviews.withColumn("_pred", classify(F.col(text_col)))
    cols = normalized_model_columns(F.col("_pred.label"), F.col("_pred.score"))
    return scored.withColumns(cols).drop("_pred")


def _complete_udf(completer_factory: Callable[[], Completer]):
    @F.pandas_udf(T.StructType([T.StructField("text", T.StringType()), T.StructField("error", T.StringType())]))
    def complete(prompts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        completer = load_once(completer_factory)
        for chunk in prompts:
            texts, errors = [], []
            for p in chunk.tolist():
                if p is None:
                    texts.append("")
                    errors.append(None)
                    continue
                try:
                    texts.append(str(completer(p)))
                    errors.append(None)
                except Exception as exc:
                    texts.append("")
                    errors.append(type(exc).__name__)
            yield pd.DataFrame({"text": texts, "error": errors})

    return complete


def complete_prompts(df: DataFrame, prompt: Column, completer_factory: Callable[[], Completer] | None) -> DataFrame:
    """Add ``prompt``, ``completion`` and ``error`` (the exception name of a failed call).

    Without a completer, completions are empty and no Python runs.
    """
    if completer_factory is None:
        return df.withColumns({"prompt": prompt, "completion": F.lit(""), "error": F.lit(None).cast("string")})
    out = df.withColumn("prompt", prompt).withColumn("_c", _complete_udf(completer_factory)(F.col("prompt")))
    return out.withColumn("completion", F.col("_c.text")).withColumn("error", F.col("_c.error")).drop("_c")


BRIEF_TEMPLATE = (
    "You are a product analyst. Reviews: %d total, %.1f%% positive, %.1f%% negative, mean rating %.2f. "
    "Trend: %s. Top critical issues: %s. "
    "Write a two-sentence summary, three recommendations and one highlight."
)
REPLY_TEMPLATE = (
    "You are a friendly support agent. Write a reply of two or three sentences to this %d-star review, "
    "apologising and offering help: \"%s\""
)


def insight_briefs(
    reviews: DataFrame,
    as_of,
    completer_factory: Callable[[], Completer] | None = None,
    by: Sequence[str] = BY,
    top: int = 5,
) -> DataFrame:
    """One prompt per group from its summary, trend and top Critical issues, completed."""
    summ = summary_ops.sentiment_summary(reviews, by)
    trend = trend_ops.period_trend(trend_ops.daily_sentiment(reviews, by), by).select(*by, "message")
    prio = issue_ops.prioritize_issues(issue_ops.score_issues(reviews, as_of, by=by), by)
    crit = top_per_group(prio.where(F.col("priority") == issue_ops.CRITICAL), by, [F.col("priority_rank")], top, "_p")
    listed = crit.groupBy(*by).agg(F.sort_array(F.collect_list(F.struct("_p", "issue"))).alias("_issues"))
    base = join_by(join_by(summ, trend, by, "left"), listed, by, "left")
    issue_text = F.coalesce(
        F.nullif(F.array_join(F.transform(F.col("_issues"), lambda x: x["issue"]), ", "), F.lit("")), F.lit("none")
    )
    prompt = F.format_string(
        BRIEF_TEMPLATE,
        F.col("total"),
        F.coalesce("positive_pct", F.lit(0.0)),
        F.coalesce("negative_pct", F.lit(0.0)),
        F.coalesce("avg_rating", F.lit(0.0)),
        F.coalesce("message", F.lit("unknown")),
        issue_text,
    )
    return complete_prompts(base, prompt, completer_factory).select(*by, "prompt", "completion", "error")


def reply_drafts(
    reviews: DataFrame,
    completer_factory: Callable[[], Completer] | None = None,
    key: str = "id",
) -> DataFrame:
    """A support-reply draft for every negative review."""
    neg = reviews.where(F.col("sentiment_label") == "negative")
    prompt = F.format_string(REPLY_TEMPLATE, F.col("rating"), F.coalesce(F.col("text"), F.lit("")))
    return complete_prompts(neg.select(key, "app_id", "rating", "text"), prompt, completer_factory).select(
        key, "app_id", "prompt", F.col("completion").alias("reply"), "error"
    )


def quote_reply_drafts(
    quotes: DataFrame,
    completer_factory: Callable[[], Completer] | None = None,
    by: Sequence[str] = BY,
) -> DataFrame:
    """A support-reply draft for every issue quote (rows of ``issue_quotes``)."""
    prompt = F.format_string(REPLY_TEMPLATE, F.col("rating"), F.coalesce(F.col("quote"), F.lit("")))
    return complete_prompts(quotes, prompt, completer_factory).select(
        *by, "issue", "quote_no", "prompt", F.col("completion").alias("reply"), "error"
    )
