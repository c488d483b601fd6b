"""Predicting the rating-based sentiment label from review text alone.

A Spark ML pipeline: words (letters, digits and apostrophes, lower-cased) are
hashed into a fixed-size count vector, and a multinomial Naive Bayes model is
trained with class-balanced weights, so the rarer Negative and Neutral labels
are not drowned out by Positive reviews. Training is one distributed pass that
sums word counts per label, which scales with the data; the fitted model is a
small label-by-feature table shipped to every task for prediction.

Rows are split into training and held-out evaluation rows by a hash of the
review's identity (product, reviewer, time and text), about a quarter held
out. The split does not depend on partitioning, and exact repeats of a review
land on the same side, so no held-out review was seen in training.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.columns import SENTIMENT_LABELS, sentiment

OUTPUT_COLUMNS = ("asin", "user_id", "timestamp", "text", "sentiment", "predicted_sentiment")
HOLDOUT_BUCKETS = 4
WORD_PATTERN = r"[^\p{L}\p{N}']+"


@dataclass
class SentimentModel:
    pipeline: PipelineModel
    labels: list[str]
    class_weights: dict[str, float]


def holdout_flag(df: DataFrame, buckets: int = HOLDOUT_BUCKETS) -> Column:
    """True for about 1/``buckets`` of the rows, chosen by content hash."""
    identity = F.xxhash64(
        F.coalesce(F.col("asin"), F.lit("")),
        F.coalesce(F.col("user_id"), F.lit("")),
        F.coalesce(F.col("timestamp"), F.lit(0)),
        F.col("text"),
    )
    return F.pmod(identity, F.lit(buckets)) == 0


def labelled(clean: DataFrame) -> DataFrame:
    """Clean reviews with their rating-based label and a held-out flag."""
    return clean.select(
        "asin", "user_id", "timestamp", "text", sentiment("rating").alias("sentiment")
    ).withColumn("held_out", holdout_flag(clean))


def fit_sentiment_model(train: DataFrame, num_features: int = 1 << 18, smoothing: float = 1.0) -> SentimentModel:
    """Fit the pipeline on rows with ``text`` and ``sentiment``."""
    counts = {r["sentiment"]: r["n"] for r in train.groupBy("sentiment").agg(F.count(F.lit(1)).alias("n")).collect()}
    total, classes = sum(counts.values()), len(counts)
    weights = {label: total / (classes * n) for label, n in counts.items()}
    weight = F.create_map(*[x for label, w in weights.items() for x in (F.lit(label), F.lit(w))])
    weighted = train.withColumn("class_weight", weight[F.col("sentiment")])
    stages = [
        StringIndexer(inputCol="sentiment", outputCol="label", stringOrderType="alphabetAsc"),
        RegexTokenizer(inputCol="text", outputCol="words", pattern=WORD_PATTERN, toLowercase=True),
        HashingTF(inputCol="words", outputCol="features", numFeatures=num_features),
        NaiveBayes(labelCol="label", weightCol="class_weight", smoothing=smoothing, modelType="multinomial"),
    ]
    model = Pipeline(stages=stages).fit(weighted)
    return SentimentModel(model, list(model.stages[0].labels), weights)


def predict(model: SentimentModel, df: DataFrame) -> DataFrame:
    """``df`` plus ``predicted_sentiment``, one of the three labels."""
    names = F.array(*[F.lit(label) for label in model.labels])
    scored = model.pipeline.stages[1].transform(df)
    for stage in model.pipeline.stages[2:]:
        scored = stage.transform(scored)
    return scored.withColumn(
        "predicted_sentiment", F.element_at(names, F.col("prediction").cast("int") + 1)
    ).drop("words", "features", "rawPrediction", "probability", "prediction")


def evaluate(predicted: DataFrame) -> DataFrame:
    """Held-out agreement, Negative recall and the most-common-label baseline."""
    held = predicted.where("held_out")
    negative = SENTIMENT_LABELS[2]
    per_label = [F.count_if(F.col("sentiment") == label) for label in SENTIMENT_LABELS]
    return held.agg(
        F.count(F.lit(1)).alias("held_out_rows"),
        F.avg((F.col("predicted_sentiment") == F.col("sentiment")).cast("double")).alias("agreement"),
        F.try_divide(
            F.count_if((F.col("sentiment") == negative) & (F.col("predicted_sentiment") == negative)),
            F.count_if(F.col("sentiment") == negative),
        ).alias("negative_recall"),
        F.try_divide(F.greatest(*per_label), F.count(F.lit(1))).alias("majority_baseline"),
    )


def sentiment_text_model(clean: DataFrame) -> tuple[DataFrame, SentimentModel]:
    """Train on the non-held-out clean rows and label every clean row."""
    rows = labelled(clean)
    model = fit_sentiment_model(rows.where(~F.col("held_out")))
    return predict(model, rows), model
