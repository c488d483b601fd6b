"""Patterns across reviews: what sets a product's complaints apart, what is reviewed together, and copied texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.columns import SENTIMENT_LABELS, review_count, sentiment
from reviewlens.operators.reports import text_words

SECONDS_TOGETHER = 7 * 86400


def _cell(n: Column, row: Column, column: Column, total: Column) -> Column:
    return F.when(n > 0, n * F.ln(n * total / (row * column))).otherwise(0.0)


def product_complaint_words(clean: DataFrame, k: int = 10) -> DataFrame:
    """For every product the ``k`` words that set its negative reviews apart from its other ones.

    Words are compared by the log-likelihood ratio of a product's negative and other
    reviews with and without them. Products need reviews of both kinds.
    """
    reviews = clean.where(F.col("parent_asin").isNotNull()).select(
        "parent_asin", (sentiment("rating") == SENTIMENT_LABELS[-1]).alias("negative"), "text"
    )
    counts = F.count_if("negative"), F.count_if(~F.col("negative"))
    totals = reviews.groupBy("parent_asin").agg(counts[0].alias("negatives"), counts[1].alias("others"))
    words = reviews.select("parent_asin", "negative", F.explode(F.array_distinct(text_words())).alias("word"))
    used = words.groupBy("parent_asin", "word").agg(
        counts[0].alias("negative_reviews"), counts[1].alias("other_reviews")
    )
    a, b, negatives, others = (F.col(c) for c in ("negative_reviews", "other_reviews", "negatives", "others"))
    total = (negatives + others).cast("double")
    ratio = 2 * (
        _cell(a, a + b, negatives, total)
        + _cell(b, a + b, others, total)
        + _cell(negatives - a, total - a - b, negatives, total)
        + _cell(others - b, total - a - b, others, total)
    )
    telling = (
        used.where(a > 0)
        .join(totals.where((negatives > 0) & (others > 0)), "parent_asin")
        .where(a * others > b * negatives)
        .withColumn("score", F.round(ratio, 6))
    )
    best_first = Window.partitionBy("parent_asin").orderBy(F.desc("score"), "word")
    return (
        telling.withColumn("position", F.row_number().over(best_first))
        .where(F.col("position") <= k)
        .select("parent_asin", "position", "word", "negative_reviews", "other_reviews", "score")
    )


def reviewed_together(clean: DataFrame, k: int = 10) -> DataFrame:
    """For every product the ``k`` others that most reviewers reviewed within seven days of it.

    Time is cut into stretches of seven days. Products that someone reviewed in one
    stretch are always close enough. Of two neighbouring stretches, only the last review of
    one product and the first of the other matter. So a reviewer's many reviews of a product come down to one
    row a stretch before products are paired.
    """
    seconds = F.unix_seconds("review_date")
    times = (
        clean.where("user_id is not null and parent_asin is not null and review_date is not null")
        .groupBy("user_id", F.col("parent_asin").alias("product"), F.floor(seconds / SECONDS_TOGETHER).alias("stretch"))
        .agg(F.min(seconds).alias("first"), F.max(seconds).alias("last"))
    )
    later = times.select(
        "user_id",
        F.col("product").alias("other"),
        F.col("first").alias("other_first"),
        F.explode(F.array(F.col("stretch"), F.col("stretch") - 1)).alias("stretch"),
        (F.floor(F.col("first") / SECONDS_TOGETHER)).alias("other_stretch"),
    )
    close = (F.col("other_stretch") == F.col("stretch")) & (F.col("product") < F.col("other")) | (
        (F.col("other_stretch") > F.col("stretch"))
        & (F.col("product") != F.col("other"))
        & (F.col("other_first") - F.col("last") <= SECONDS_TOGETHER)
    )
    joined = times.join(later, ["user_id", "stretch"]).where(close)
    pairs = joined.select("user_id", F.least("product", "other").alias("a"), F.greatest("product", "other").alias("b"))
    counts = pairs.distinct().groupBy("a", "b").agg(F.count(F.lit(1)).alias("reviewer_count"))
    both_ways = counts.select(
        F.explode(F.array(F.struct(F.col("a").alias("parent_asin"), F.col("b").alias("companion")),
                          F.struct(F.col("b").alias("parent_asin"), F.col("a").alias("companion")))).alias("pair"),
        "reviewer_count",
    ).select("pair.*", "reviewer_count")
    most_first = Window.partitionBy("parent_asin").orderBy(F.desc("reviewer_count"), "companion")
    return (
        both_ways.withColumn("position", F.row_number().over(most_first))
        .where(F.col("position") <= k)
        .select("parent_asin", "position", "companion", "reviewer_count")
    )


def copied_review_texts(clean: DataFrame) -> DataFrame:
    """Texts that at least two reviewers posted, apart from letter case, punctuation and white space.

    Only a digest of each text is shuffled to find those with two reviewers; the
    texts themselves are only grouped where that is so.
    """
    texts = (
        clean.where("user_id is not null")
        .select("user_id", "parent_asin", "review_date", text_words().alias("list"))
        .where(F.size("list") > 0)
        .withColumn("words", F.array_join("list", " "))
        .withColumn("digest", F.sha2("words", 256))
    )
    reviewers = texts.groupBy("digest").agg(F.min("user_id").alias("one"), F.max("user_id").alias("another"))
    copied = texts.join(reviewers.where("one < another").select("digest"), "digest", "left_semi")
    return copied.groupBy("words").agg(
        F.max(F.size("list")).alias("word_count"),
        review_count(),
        F.count_distinct("user_id").alias("reviewer_count"),
        F.count_distinct("parent_asin").alias("product_count"),
        F.min("review_date").alias("first_review_date"),
        F.max("review_date").alias("last_review_date"),
    )
