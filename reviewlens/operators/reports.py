"""Reports over clean reviews: counts, means, distributions and trends.

Every report is a grouped or global aggregate, which Spark runs as a partial
aggregate before the shuffle and a final one after it; a product holding a
large share of the rows therefore adds one partial row per task, not a hot
reducer. Means are rounded half away from zero to 2 decimals and counts
include repeated rows and null keys (a null key is its own group).

Reports read only the columns they need, so on Parquet input a rating report
never reads review text. Each report checks its columns first and raises
``MissingColumnsError`` naming what is missing; the report suites turn that
into a recorded skip.

Calendar reports use ``year`` and ``month`` when the input has them (the
normalised report input) and ``review_year`` and ``review_month`` otherwise
(the clean set).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.columns import (
    SENTIMENT_LABELS,
    customer_type,
    length_category,
    mean,
    pearson,
    review_count,
    round_half_up,
    sentiment,
)
from reviewlens.schema import MissingColumnsError, product_key, require

PERCENTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def calendar(df: DataFrame) -> tuple[Column, Column]:
    """(year, month) columns of a review table, named ``year`` and ``month``."""
    cols = set(df.columns)
    if {"year", "month"} <= cols:
        return F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month")
    if {"review_year", "review_month"} <= cols:
        return F.col("review_year").alias("year"), F.col("review_month").alias("month")
    raise MissingColumnsError("calendar report", ["year", "month"])


def _sentiment_column(df: DataFrame) -> Column:
    if "sentiment" in df.columns:
        return F.col("sentiment")
    return sentiment("rating").alias("sentiment")


# ----------------------------------------------------------------- ratings


def total_reviews(clean: DataFrame) -> DataFrame:
    """Number of clean reviews, repeats counted."""
    return clean.agg(F.count(F.lit(1)).alias("total_reviews"))


def average_rating(clean: DataFrame) -> DataFrame:
    require(clean, "average_rating", ["rating"])
    return clean.agg(mean("rating").alias("average_rating"))


def rating_statistics(clean: DataFrame) -> DataFrame:
    require(clean, "rating_statistics", ["rating"])
    return clean.agg(
        mean("rating").alias("average_rating"),
        F.min("rating").alias("minimum_rating"),
        F.max("rating").alias("maximum_rating"),
    )


def rating_distribution(clean: DataFrame) -> DataFrame:
    """Reviews per distinct rating (half stars separate), rating ascending."""
    require(clean, "rating_distribution", ["rating"])
    return clean.groupBy("rating").agg(review_count()).orderBy("rating")


def high_ratings(clean: DataFrame, threshold: float = 4) -> DataFrame:
    """Reviews per rating for ratings of at least ``threshold``, highest first."""
    require(clean, "high_ratings", ["rating"])
    return (
        clean.where(F.col("rating") >= threshold)
        .groupBy("rating")
        .agg(review_count())
        .orderBy(F.desc("rating"))
    )


def low_ratings(clean: DataFrame, threshold: float = 2) -> DataFrame:
    """Reviews per rating for ratings of at most ``threshold``, lowest first."""
    require(clean, "low_ratings", ["rating"])
    return (
        clean.where(F.col("rating") <= threshold)
        .groupBy("rating")
        .agg(review_count())
        .orderBy("rating")
    )


def verified_purchase_breakdown(clean: DataFrame) -> DataFrame:
    """Count and mean rating per raw flag value; true, false and null apart."""
    require(clean, "verified_purchase_breakdown", ["verified_purchase", "rating"])
    return (
        clean.groupBy("verified_purchase")
        .agg(review_count(), mean("rating").alias("average_rating"))
        .orderBy(F.desc("review_count"), F.asc("verified_purchase"))
    )


def helpful_vote_statistics(clean: DataFrame) -> DataFrame:
    require(clean, "helpful_vote_statistics", ["helpful_vote"])
    return clean.agg(
        mean("helpful_vote").alias("average_helpful_votes"),
        F.min("helpful_vote").alias("minimum_helpful_votes"),
        F.max("helpful_vote").alias("maximum_helpful_votes"),
    )


def sentiment_summary(clean: DataFrame) -> DataFrame:
    """Reviews per rating-based sentiment label, most common first."""
    if "sentiment" not in clean.columns:
        require(clean, "sentiment_summary", ["rating"])
    return (
        clean.select(_sentiment_column(clean))
        .groupBy("sentiment")
        .agg(review_count())
        .orderBy(F.desc("review_count"), F.asc("sentiment"))
    )


def high_rated_reviews(clean: DataFrame, threshold: float = 4) -> DataFrame:
    """Clean rows rated ``threshold`` or more, all columns unchanged."""
    require(clean, "high_rated_reviews", ["rating"])
    return clean.where(F.col("rating") >= threshold)


# ---------------------------------------------------------------- products


def product_analysis(clean: DataFrame, key: str | None = None) -> DataFrame:
    """Rating statistics for every product, most-reviewed first.

    The key defaults to ``parent_asin`` (falling back to ``asin``).
    """
    key = key or product_key(clean, prefer="parent_asin")
    require(clean, "product_analysis", [key, "rating"])
    return (
        clean.groupBy(key)
        .agg(
            review_count(),
            mean("rating").alias("average_rating"),
            F.min("rating").alias("minimum_rating"),
            F.max("rating").alias("maximum_rating"),
        )
        .orderBy(F.desc("review_count"), F.asc(key))
    )


def product_popularity(clean: DataFrame, key: str | None = None) -> DataFrame:
    """Reviews for every product (``asin`` by default), most-reviewed first."""
    key = key or product_key(clean, prefer="asin")
    return clean.groupBy(key).agg(review_count()).orderBy(F.desc("review_count"), F.asc(key))


def product_performance(clean: DataFrame, key: str | None = None) -> DataFrame:
    """Count, mean rating and (when present) mean votes for every product."""
    key = key or product_key(clean, prefer="asin")
    require(clean, "product_performance", [key, "rating"])
    measures = [review_count(), mean("rating").alias("average_rating")]
    if "helpful_vote" in clean.columns:
        measures.append(mean("helpful_vote").alias("average_helpful_votes"))
    return clean.groupBy(key).agg(*measures).orderBy(F.desc("review_count"), F.asc(key))


def parent_variant_rollup(clean: DataFrame) -> DataFrame:
    """Per parent product: distinct variants reviewed, reviews and mean rating.

    The distinct count is planned as an aggregate on (parent, variant) first,
    so a parent with many rows is reduced map-side before its final group.
    """
    require(clean, "parent_variant_rollup", ["parent_asin", "asin", "rating"])
    return (
        clean.groupBy("parent_asin")
        .agg(
            F.countDistinct("asin").alias("variant_count"),
            review_count(),
            mean("rating").alias("average_rating"),
        )
        .orderBy(F.desc("review_count"), F.asc("parent_asin"))
    )


def product_yearly_trend(clean: DataFrame) -> DataFrame:
    """Reviews per (product variant, year) pair that has any."""
    year, _ = calendar(clean)
    require(clean, "product_yearly_trend", ["asin"])
    return (
        clean.select("asin", year)
        .groupBy("asin", "year")
        .agg(review_count())
        .orderBy(F.asc("asin"), F.asc("year"))
    )


# ------------------------------------------------------------------ length


def review_length_statistics(clean: DataFrame) -> DataFrame:
    require(clean, "review_length_statistics", ["review_length"])
    return clean.agg(
        mean("review_length").alias("average_review_length"),
        F.min("review_length").alias("minimum_review_length"),
        F.max("review_length").alias("maximum_review_length"),
    )


def length_by_rating(clean: DataFrame) -> DataFrame:
    require(clean, "length_by_rating", ["rating", "review_length"])
    return (
        clean.groupBy("rating")
        .agg(review_count(), mean("review_length").alias("average_review_length"))
        .orderBy("rating")
    )


def review_length_analysis(clean: DataFrame) -> DataFrame:
    """Length statistics, mean votes and the length-to-votes correlation."""
    require(clean, "review_length_analysis", ["review_length", "helpful_vote"])
    return clean.agg(
        mean("review_length").alias("average_review_length"),
        F.min("review_length").alias("minimum_review_length"),
        F.max("review_length").alias("maximum_review_length"),
        mean("helpful_vote").alias("average_helpful_votes"),
        round_half_up(pearson("review_length", "helpful_vote"), 4).alias(
            "length_helpfulness_correlation"
        ),
    )


def helpfulness_by_review_length(clean: DataFrame) -> DataFrame:
    """Count, mean votes and mean rating per length bucket that has rows."""
    require(clean, "helpfulness_by_review_length", ["review_length", "helpful_vote", "rating"])
    return (
        clean.select(
            length_category("review_length").alias("review_length_category"),
            "helpful_vote",
            "rating",
        )
        .groupBy("review_length_category")
        .agg(
            review_count(),
            mean("helpful_vote").alias("average_helpful_votes"),
            mean("rating").alias("average_rating"),
        )
    )


def approx_review_length_quantiles(
    clean: DataFrame, percentiles=PERCENTILES, accuracy: int = 10000
) -> DataFrame:
    """Approximate review-length percentiles, one row per percentile.

    ``percentile_approx`` merges per-task sketches, so no task sees all
    lengths; with accuracy 10000 the rank error is at most 1/10000 of the rows.
    """
    require(clean, "approx_review_length_quantiles", ["review_length"])
    ps = [float(p) for p in percentiles]
    values = F.percentile_approx("review_length", ps, accuracy)
    return clean.agg(values.alias("v")).select(
        F.inline(
            F.arrays_zip(
                F.array(*[F.lit(p) for p in ps]).alias("percentile"),
                F.col("v").cast("array<int>").alias("review_length"),
            )
        )
    )


# ---------------------------------------------------------------- purchase


def verified_vs_nonverified(clean: DataFrame) -> DataFrame:
    """Count and each available mean per purchase type, most common first."""
    require(clean, "verified_vs_nonverified", ["verified_purchase"])
    measures = [review_count()]
    if "rating" in clean.columns:
        measures.append(mean("rating").alias("average_rating"))
    if "helpful_vote" in clean.columns:
        measures.append(mean("helpful_vote").alias("average_helpful_votes"))
    return (
        clean.withColumn("customer_type", customer_type("verified_purchase"))
        .groupBy("customer_type")
        .agg(*measures)
        .orderBy(F.desc("review_count"), F.asc("customer_type"))
    )


def verified_share_by_year(clean: DataFrame) -> DataFrame:
    """Per year: reviews, verified reviews and the verified share (4 places)."""
    year, _ = calendar(clean)
    require(clean, "verified_share_by_year", ["verified_purchase"])
    return (
        clean.select(year, F.coalesce(F.col("verified_purchase"), F.lit(False)).alias("v"))
        .groupBy("year")
        .agg(review_count(), F.count_if("v").alias("verified_count"))
        .withColumn(
            "verified_share",
            round_half_up(F.col("verified_count") / F.col("review_count"), 4),
        )
        .orderBy("year")
    )


# ------------------------------------------------------------------- time


def year_analysis(clean: DataFrame) -> DataFrame:
    year, _ = calendar(clean)
    require(clean, "year_analysis", ["rating"])
    return (
        clean.select(year, "rating")
        .groupBy("year")
        .agg(review_count(), mean("rating").alias("average_rating"))
        .orderBy("year")
    )


def month_analysis(clean: DataFrame) -> DataFrame:
    _, month = calendar(clean)
    require(clean, "month_analysis", ["rating"])
    return (
        clean.select(month, "rating")
        .groupBy("month")
        .agg(review_count(), mean("rating").alias("average_rating"))
        .orderBy("month")
    )


def review_trends_year(clean: DataFrame) -> DataFrame:
    year, _ = calendar(clean)
    return clean.select(year).groupBy("year").agg(review_count()).orderBy("year")


def review_trends_month(clean: DataFrame) -> DataFrame:
    _, month = calendar(clean)
    return clean.select(month).groupBy("month").agg(review_count()).orderBy("month")


def review_trends_year_month(clean: DataFrame) -> DataFrame:
    """Reviews per calendar month that has any; empty months are absent."""
    year, month = calendar(clean)
    return (
        clean.select(year, month)
        .groupBy("year", "month")
        .agg(review_count())
        .orderBy("year", "month")
    )


def monthly_sentiment_trend(clean: DataFrame) -> DataFrame:
    """Reviews per (year, month, sentiment) combination that has any."""
    year, month = calendar(clean)
    if "sentiment" not in clean.columns:
        require(clean, "monthly_sentiment_trend", ["rating"])
    return (
        clean.select(year, month, _sentiment_column(clean))
        .groupBy("year", "month", "sentiment")
        .agg(review_count())
        .orderBy("year", "month", "sentiment")
    )


def approx_products_per_year(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct products per year (HyperLogLog++ sketches).

    Sketches are merged across tasks, so memory per group is fixed however
    many rows or products a year has; the default relative standard
    deviation is 1%.
    """
    year, _ = calendar(clean)
    require(clean, "approx_products_per_year", ["asin"])
    return (
        clean.select(year, "asin")
        .groupBy("year")
        .agg(F.approx_count_distinct("asin", rsd).cast("double").alias("estimated_products"))
        .orderBy("year")
    )


# --------------------------------------------------------------- reviewers


def reviewer_activity(clean: DataFrame) -> DataFrame:
    """Per reviewer: reviews, verified reviews and share, and mean rating.

    A handful of very active reviewers can hold many rows; the partial
    aggregate combines them map-side.
    """
    require(clean, "reviewer_activity", ["user_id", "rating", "verified_purchase"])
    return (
        clean.groupBy("user_id")
        .agg(
            review_count(),
            F.count_if(F.coalesce(F.col("verified_purchase"), F.lit(False))).alias("verified_count"),
            mean("rating").alias("average_rating"),
        )
        .withColumn("verified_share", round_half_up(F.col("verified_count") / F.col("review_count"), 4))
        .orderBy(F.desc("review_count"), F.asc_nulls_first("user_id"))
    )


def product_rating_trend(clean: DataFrame) -> DataFrame:
    """Per product variant and calendar month: reviews and mean rating."""
    year, month = calendar(clean)
    require(clean, "product_rating_trend", ["asin", "rating"])
    return (
        clean.select("asin", year, month, "rating")
        .groupBy("asin", "year", "month")
        .agg(review_count(), mean("rating").alias("average_rating"))
        .orderBy(F.asc_nulls_first("asin"), F.asc_nulls_first("year"), F.asc_nulls_first("month"))
    )


def text_words() -> Column:
    """The runs of letters in ``text`` in lower case, in order."""
    return F.transform(F.regexp_extract_all("text", F.lit(r"(\p{L}+)"), F.lit(1)), F.lower)


def review_words_by_sentiment(clean: DataFrame) -> DataFrame:
    """For every word in review texts, how many positive, neutral and negative reviews use it.

    Words are runs of letters in lower case. A review counts once for a word
    however often it uses it.
    """
    words = F.array_distinct(text_words())
    used = clean.select(sentiment("rating").alias("label"), F.explode(words).alias("word"))
    counts = {f"{label.lower()}_reviews": F.count_if(F.col("label") == label) for label in SENTIMENT_LABELS}
    totals = used.groupBy("word").agg(*[n.alias(name) for name, n in counts.items()])
    return totals.withColumn("negative_share", F.col("negative_reviews") / sum(F.col(c) for c in counts))
