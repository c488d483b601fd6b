"""Top-k reports and bounded extracts.

Each keeps its sort next to its limit, which Spark plans as
``TakeOrderedAndProject``: every task keeps only its own best k rows and one
final merge picks the overall k, so no task sorts the whole table. Ties are
broken by further columns so the rows returned are the same on every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.columns import sentiment
from reviewlens.operators import reports
from reviewlens.schema import SUMMARY_COLUMNS, present, require

# Columns the rating report stage shows for a review, in that order.
STAGE_TWO_REVIEW_COLUMNS = (
    "asin", "parent_asin", "rating", "title", "text", "verified_purchase",
    "helpful_vote", "review_length", "year", "month",
)

# Columns the product report stage shows for a review, in that order.
STAGE_THREE_REVIEW_COLUMNS = (
    "asin", "parent_asin", "rating", "helpful_vote", "verified_purchase",
    "review_length", "title", "text",
)

# Tie-breaks after the vote count, ascending with nulls first.
HELPFUL_TIE_BREAK = (
    "asin", "parent_asin", "rating", "title", "text", "verified_purchase", "review_length",
)

PREVIEW_COLUMNS = (
    "asin", "rating", "helpful_vote", "text", "verified_purchase",
    "review_date", "review_year", "review_month", "review_length",
)


def _top(df: DataFrame, k: int, *order) -> DataFrame:
    return df.orderBy(*order).limit(k)


def top_product_statistics(clean: DataFrame, k: int = 100, key: str | None = None) -> DataFrame:
    """The k most-reviewed products of ``product_analysis``, key as product_id."""
    stats = reports.product_analysis(clean, key)
    key_name = stats.columns[0]
    renamed = stats.withColumnRenamed(key_name, "product_id")
    return _top(renamed, k, F.desc("review_count"), F.asc_nulls_first("product_id"))


def top_products(clean: DataFrame, k: int = 100, key: str | None = None) -> DataFrame:
    """The k most-reviewed products of ``product_popularity``, key as product_id."""
    counts = reports.product_popularity(clean, key)
    renamed = counts.withColumnRenamed(counts.columns[0], "product_id")
    return _top(renamed, k, F.desc("review_count"), F.asc_nulls_first("product_id"))


def _with_stage_calendar(clean: DataFrame) -> DataFrame:
    if "year" in clean.columns or "review_year" not in clean.columns:
        return clean
    return clean.withColumnsRenamed({"review_year": "year", "review_month": "month"})


def _most_helpful(df: DataFrame, columns, k: int) -> DataFrame:
    require(df, "most helpful reviews", ["helpful_vote"])
    cols = present(df, columns)
    ties = [F.asc_nulls_first(c) for c in HELPFUL_TIE_BREAK if c in cols]
    rest = [F.asc_nulls_first(c) for c in cols if c not in HELPFUL_TIE_BREAK and c != "helpful_vote"]
    return _top(df.select(*cols), k, F.desc_nulls_last("helpful_vote"), *ties, *rest)


def most_helpful_rows(clean: DataFrame, k: int = 20) -> DataFrame:
    """The k reviews with most helpful votes, with the rating stage's columns."""
    return _most_helpful(_with_stage_calendar(clean), STAGE_TWO_REVIEW_COLUMNS, k)


def most_helpful_reviews(clean: DataFrame, k: int = 20) -> DataFrame:
    """The k reviews with most helpful votes, narrowed to the product stage's columns."""
    return _most_helpful(clean, STAGE_THREE_REVIEW_COLUMNS, k)


def review_preview(clean: DataFrame, k: int = 10, columns=PREVIEW_COLUMNS) -> DataFrame:
    """Up to k clean rows projected onto the preview columns, text in full.

    A preview promises no particular rows, so this is a plain
    limit: Spark stops reading once it has k rows.
    """
    return clean.select(*present(clean, columns)).limit(k)


def processed_summary(clean: DataFrame, k: int = 10000) -> DataFrame:
    """A bounded, ordered extract of narrow rows with a sentiment label.

    Keeps whichever summary columns exist, sorted ascending on all of them
    (nulls first), and the first k rows.
    """
    staged = _with_stage_calendar(clean)
    if "sentiment" not in staged.columns and "rating" in staged.columns:
        staged = staged.withColumn("sentiment", sentiment("rating"))
    cols = present(staged, SUMMARY_COLUMNS)
    if not cols:
        require(staged, "processed_summary", SUMMARY_COLUMNS[:1])
    return _top(staged.select(*cols), k, *[F.asc_nulls_first(c) for c in cols])
