"""Review schemas and column helpers.

Raw review tables can carry fields the engine does not know; those are kept,
because two reviews that differ only there are different reviews. The helpers
here pick columns by presence rather than forcing a fixed schema.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import types as T

IMAGE_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("small_image_url", T.StringType()),
            T.StructField("medium_image_url", T.StringType()),
            T.StructField("large_image_url", T.StringType()),
            T.StructField("attachment_type", T.StringType()),
        ]
    )
)

CLIENT_TYPE = T.StructType(
    [T.StructField("app", T.StringType()), T.StructField("locale", T.StringType())]
)

# Raw review record as the review feed delivers it.
REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("asin", T.StringType()),
        T.StructField("parent_asin", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("title", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("helpful_vote", T.LongType()),
        T.StructField("verified_purchase", T.BooleanType()),
        T.StructField("images", IMAGE_TYPE),
    ]
)
REVIEW_COLUMNS = tuple(f.name for f in REVIEW_SCHEMA.fields)

# Columns that cleaning appends to the raw ones.
DERIVED_SCHEMA = T.StructType(
    [
        T.StructField("review_length", T.IntegerType()),
        T.StructField("review_date", T.TimestampType()),
        T.StructField("review_year", T.IntegerType()),
        T.StructField("review_month", T.IntegerType()),
    ]
)
CLEAN_SCHEMA = T.StructType(REVIEW_SCHEMA.fields + DERIVED_SCHEMA.fields)
CLEAN_COLUMNS = tuple(f.name for f in CLEAN_SCHEMA.fields)

# A parsed line of a delivered review file.
PARSED_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("title", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("asin", T.StringType()),
        T.StructField("parent_asin", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("helpful_vote", T.LongType()),
        T.StructField("verified_purchase", T.BooleanType()),
        T.StructField("images", IMAGE_TYPE),
        T.StructField("client", CLIENT_TYPE),
        T.StructField("corrupt_record", T.StringType()),
    ]
)

# Product metadata, one row per parent product.
PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("parent_asin", T.StringType()),
        T.StructField("main_category", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("average_rating", T.DoubleType()),
        T.StructField("rating_number", T.LongType()),
        T.StructField("features", T.ArrayType(T.StringType())),
        T.StructField("description", T.ArrayType(T.StringType())),
        T.StructField("price", T.DoubleType()),
        T.StructField("store", T.StringType()),
        T.StructField("categories", T.ArrayType(T.StringType())),
        T.StructField("details", T.StringType()),
    ]
)

# Columns of the narrow extract that the report stage can fall back to.
SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("asin", T.StringType()),
        T.StructField("parent_asin", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("verified_purchase", T.BooleanType()),
        T.StructField("helpful_vote", T.LongType()),
        T.StructField("review_length", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("sentiment", T.StringType()),
    ]
)
SUMMARY_COLUMNS = tuple(f.name for f in SUMMARY_SCHEMA.fields)

# What the rating reports look at.
ANALYSED_COLUMNS = (
    "asin", "parent_asin", "rating", "title", "text", "verified_purchase", "helpful_vote", "review_length", "year", "month",
)


class MissingColumnsError(ValueError):
    """A report was asked for on a table that lacks columns it needs."""

    def __init__(self, report: str, missing: Sequence[str]):
        self.report = report
        self.missing = tuple(missing)
        super().__init__(f"{report} needs column(s) {', '.join(self.missing)}")


def present(df: DataFrame, wanted: Iterable[str]) -> list[str]:
    """The wanted columns that exist in ``df``, in the wanted order."""
    have = set(df.columns)
    return [c for c in wanted if c in have]


def require(df: DataFrame, report: str, needed: Iterable[str]) -> None:
    """Raise ``MissingColumnsError`` unless every needed column exists."""
    missing = [c for c in needed if c not in set(df.columns)]
    if missing:
        raise MissingColumnsError(report, missing)


def select_available(df: DataFrame, wanted: Sequence[str]) -> DataFrame:
    """Keep whichever wanted columns exist, in that order; all if none do."""
    cols = present(df, wanted)
    return df.select(*cols) if cols else df


def product_key(df: DataFrame, prefer: str = "asin") -> str:
    """The product column for a whole table: ``prefer`` if it exists, else
    the other of ``asin`` and ``parent_asin``."""
    other = "parent_asin" if prefer == "asin" else "asin"
    for name in (prefer, other):
        if name in df.columns:
            return name
    raise MissingColumnsError("product report", [prefer])
