"""Human sentiment labels: the true label of a review, a classifier learned from them, and how models compare."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, NGram, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.sentiment import NEGATIVE, NEUTRAL, POSITIVE, normalized_model_columns, rating_label
from revlens.functions.text import clean_text, strip_ws, words
from revlens.sources.store import first_per_key

LABELS = [NEGATIVE, NEUTRAL, POSITIVE]
RATING_MODEL = "rating"


def true_labels(labels: DataFrame) -> DataFrame:
    """The newest usable label of every labelled review (ties: largest label id), and when it was given."""
    usable = labels.withColumn("true_label", F.lower(strip_ws(F.col("label")))).where(F.col("true_label").isin(*LABELS))
    newest = F.max(F.struct("labelled_at", "label_id", "true_label")).alias("_l")
    return usable.groupBy("review_id").agg(newest).select("review_id", "_l.true_label", "_l.labelled_at")


def labelled_reviews(reviews: DataFrame, labels: DataFrame, held_out_from) -> DataFrame:
    """All reviews with ``true_label`` (null if none) and ``held_out``: labelled at ``held_out_from`` or later."""
    joined = reviews.join(true_labels(labels), "review_id", "left")
    held_out = F.coalesce(F.col("labelled_at") >= F.lit(held_out_from), F.lit(False))
    return joined.withColumn("held_out", held_out).drop("labelled_at")


def _terms(reviews: DataFrame) -> DataFrame:
    return reviews.withColumn("_words", words(F.lower(clean_text(F.col("text")))))


def fit_sentiment_classifier(labelled: DataFrame, features: int = 1 << 14) -> PipelineModel | None:
    """A text classifier learned from labelled reviews that are not held out; None when there are none.

    Reviews whose cleaned text equals that of a held-out review are left out, so the held-out
    reviews stay unseen. The model has a fixed number of hashed ``features``, whatever the input.
    """
    known = labelled.where(F.col("true_label").isNotNull()).withColumn("_same", F.lower(clean_text(F.col("text"))))
    unseen = known.where(~F.col("held_out")).join(known.where("held_out").select("_same"), "_same", "left_anti")
    training = _terms(unseen).select("_words", "true_label")
    present = sorted(r.true_label for r in training.select("true_label").distinct().collect())  # three at most
    if not present:
        return None
    label = F.array_position(F.array(*[F.lit(x) for x in present]), F.col("true_label")) - 1
    steps = [
        NGram(n=2, inputCol="_words", outputCol="_pairs"),
        HashingTF(numFeatures=features, binary=True, inputCol="_words", outputCol="_word_terms"),
        HashingTF(numFeatures=features, binary=True, inputCol="_pairs", outputCol="_pair_terms"),
        VectorAssembler(inputCols=["_word_terms", "_pair_terms"], outputCol="_terms"),
        NaiveBayes(
            featuresCol="_terms", labelCol="_label", predictionCol="_class", rawPredictionCol="_raw", probabilityCol="_odds"
        ),
        IndexToString(inputCol="_class", outputCol="predicted_label", labels=present),
    ]
    return Pipeline(stages=steps).fit(training.withColumn("_label", label.cast("double")))


def classify_reviews(reviews: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``predicted_label`` from the whole text alone; without a model every review is neutral."""
    if model is None:
        return reviews.withColumn("predicted_label", F.lit(NEUTRAL))
    return model.transform(_terms(reviews)).select(*reviews.columns, "predicted_label")


def held_out_accuracy(classified: DataFrame) -> DataFrame:
    """One row: held-out reviews, the share classified right, and the share of their commonest true label."""
    counts = classified.where("held_out").groupBy("true_label").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("predicted_label") == F.col("true_label")).alias("right")
    )
    return counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("reviews"),
        F.try_divide(F.sum("right"), F.sum("n")).alias("accuracy"),
        F.try_divide(F.max("n"), F.sum("n")).alias("commonest_label_share"),
    )


def compare_models(reviews: DataFrame, labels: DataFrame, outputs: DataFrame) -> DataFrame:
    """Accuracy of every model and of the star rule against human labels, per review source.

    Of each model's outputs for a review the newest counts (ties: higher score, then label, nulls
    last); a failed output counts as neutral.
    """
    judged = reviews.select("review_id", "source", "rating").join(
        true_labels(labels).select("review_id", "true_label"), "review_id"
    )
    wanted = outputs.join(judged.select("review_id"), "review_id", "left_semi")
    newest = first_per_key(
        wanted.select("review_id", "model", "label", "score", "scored_at"),
        ["review_id", "model"],
        [-F.unix_micros("scored_at"), F.col("score").isNull(), -F.col("score"), F.col("label").isNull(), F.col("label")],
    )
    called = newest.select(
        "review_id", "model", normalized_model_columns(F.col("label"), F.col("score"))["sentiment_label"].alias("called")
    )
    by_model = judged.join(called, "review_id").select("model", "source", "true_label", "called")
    by_stars = judged.select(F.lit(RATING_MODEL).alias("model"), "source", "true_label", rating_label(F.col("rating")).alias("called"))
    truly, said = F.col("true_label") == NEGATIVE, F.col("called") == NEGATIVE
    return by_model.unionByName(by_stars).groupBy("model", "source").agg(
        F.count(F.lit(1)).alias("reviews"),
        (F.count_if(F.col("called") == F.col("true_label")) / F.count(F.lit(1))).alias("accuracy"),
        F.try_divide(F.count_if(truly & said), F.count_if(said)).alias("negative_precision"),
        F.try_divide(F.count_if(truly & said), F.count_if(truly)).alias("negative_recall"),
    )
