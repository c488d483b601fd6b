"""Profiling and cleaning of raw review records.

The cleaning chain, in this order:

1. drop rows equal in every column (nulls equal nulls, NaN equals NaN);
2. keep ratings from 1 to 5;
3. turn a missing helpful-vote count into 0, keeping negative counts;
4. drop rows whose text is null or empty once U+0020 spaces are stripped;

then add ``review_length``, ``review_date``, ``review_year`` and
``review_month``. Because step 1 runs before step 3, two rows that differ only
in a null versus a 0 vote count both survive, and end up equal.

Steps 2 and 4 are row-wise and deterministic, so Catalyst may evaluate them
below the duplicate removal (in the Parquet scan, even); the result is the
same and the shuffle carries fewer rows. The duplicate removal is Spark's
hash aggregate on all columns, which combines copies on the map side before
the shuffle, so a hot group of copies costs one row per task, not one per copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.schema import CLEAN_COLUMNS
from reviewlens.sources.review_files import records
from reviewlens.functions.columns import (
    epoch_millis_to_timestamp,
    is_nonblank_text,
    is_valid_rating,
    utc_month,
    utc_year,
)

AUDIT_STEPS = ("duplicates", "rating", "text")


def dataset_profile(raw: DataFrame) -> DataFrame:
    """One row: row count, column count, and column names and SQL types."""
    names = [f.name for f in raw.schema.fields]
    types = [f.dataType.simpleString() for f in raw.schema.fields]
    return raw.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.lit(len(names)).cast("int").alias("column_count"),
        F.array(*[F.lit(n) for n in names]).cast("array<string>").alias("column_names"),
        F.array(*[F.lit(t) for t in types]).cast("array<string>").alias("column_types"),
    )


def null_profile(raw: DataFrame) -> DataFrame:
    """One row with the number of nulls in each column, in one pass.

    Empty strings, NaN and empty lists are values, not nulls.
    """
    return raw.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in raw.columns])


def _comparable_columns(df: DataFrame) -> list:
    """Columns as groupable values: Spark cannot group on maps, so a map is
    compared as its sorted list of entries."""
    return [
        F.array_sort(F.map_entries(f.name)).alias(f.name)
        if isinstance(f.dataType, T.MapType)
        else F.col(f.name)
        for f in df.schema.fields
    ]


def _has_maps(df: DataFrame) -> bool:
    return any(isinstance(f.dataType, T.MapType) for f in df.schema.fields)


def drop_duplicate_reviews(raw: DataFrame) -> DataFrame:
    """One row per distinct row, comparing every column, nested ones included."""
    if _has_maps(raw):
        key = "__row_key"
        keyed = raw.withColumn(key, F.struct(*_comparable_columns(raw)))
        return keyed.dropDuplicates([key]).drop(key)
    return raw.dropDuplicates()


def filter_valid_rating(df: DataFrame) -> DataFrame:
    """Keep rows rated 1 to 5; null and NaN ratings are dropped."""
    return df.where(is_valid_rating("rating"))


def fill_helpful_votes(df: DataFrame) -> DataFrame:
    """A missing helpful-vote count becomes 0; negative counts stay."""
    return df.withColumn("helpful_vote", F.coalesce(F.col("helpful_vote"), F.lit(0).cast("bigint")))


def filter_nonblank_text(df: DataFrame) -> DataFrame:
    """Drop rows whose text is null or only U+0020 spaces; kept text is unchanged."""
    return df.where(is_nonblank_text("text"))


def with_derived_columns(df: DataFrame) -> DataFrame:
    """Add length in code points, the review time in whole seconds and its
    UTC calendar year and month."""
    review_date = epoch_millis_to_timestamp("timestamp")
    return df.withColumns(
        {
            "review_length": F.length("text").cast("int"),
            "review_date": review_date,
        }
    ).withColumns(
        {
            "review_year": utc_year("review_date"),
            "review_month": utc_month("review_date"),
        }
    )


def clean_reviews(raw: DataFrame) -> DataFrame:
    """The whole cleaning chain; keeps every input column plus four derived ones."""
    return (
        raw.transform(drop_duplicate_reviews)
        .transform(filter_valid_rating)
        .transform(fill_helpful_votes)
        .transform(filter_nonblank_text)
        .transform(with_derived_columns)
    )


def audit_rows(rows_in, rows_distinct, rows_rated, rows_clean) -> list:
    before = [rows_in, rows_distinct, rows_rated]
    after = [rows_distinct, rows_rated, rows_clean]
    return [
        F.struct(
            F.lit(step).alias("step"),
            F.lit(order).cast("int").alias("step_order"),
            b.alias("rows_before"),
            a.alias("rows_after"),
            (b - a).alias("rows_removed"),
        )
        for order, (step, b, a) in enumerate(zip(AUDIT_STEPS, before, after), start=1)
    ]


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Rows before, after and removed at each cleaning step.

    A row is charged to the first step that removes it. One shuffle: rows are
    grouped on all columns (copies combined map-side), then a single global
    aggregate counts the distinct rows and how many of them pass each filter.
    """
    copies = raw.select(*_comparable_columns(raw)).groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("__copies"))
    rated = is_valid_rating("rating")
    totals = copies.agg(
        F.coalesce(F.sum("__copies"), F.lit(0)).cast("bigint").alias("rows_in"),
        F.count(F.lit(1)).alias("rows_distinct"),
        F.count_if(rated).alias("rows_rated"),
        F.count_if(rated & is_nonblank_text("text")).alias("rows_clean"),
    )
    rows = audit_rows(
        F.col("rows_in"), F.col("rows_distinct"), F.col("rows_rated"), F.col("rows_clean")
    )
    return totals.select(F.inline(F.array(*rows)))


def clean_and_count(raw: DataFrame) -> tuple[DataFrame, Observation]:
    """The clean reviews, and an observation of what each step keeps, for :func:`observed_audit`.

    Both come from one duplicate removal: the rows are counted as they leave it,
    while the clean ones are written.
    """
    counts = Observation()
    row = "__row"
    copies = (
        raw.select(F.struct(*_comparable_columns(raw)).alias("__key"), F.struct("*").alias(row))
        .groupBy("__key")
        .agg(F.any_value(row).alias(row), F.count(F.lit(1)).alias("__copies"))
        if _has_maps(raw)
        else raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("__copies"))
    )
    distinct = copies.select(f"{row}.*", "__copies") if _has_maps(raw) else copies
    rated, clean = is_valid_rating("rating"), is_valid_rating("rating") & is_nonblank_text("text")
    observed = distinct.observe(
        counts,
        F.sum("__copies").alias("rows_in"),
        F.count(F.lit(1)).alias("rows_distinct"),
        F.count_if(rated).alias("rows_rated"),
        F.count_if(clean).alias("rows_clean"),
    )
    kept = observed.where(clean).drop("__copies").transform(fill_helpful_votes).transform(with_derived_columns)
    return kept, counts


def observed_audit(spark: SparkSession, counts: Observation) -> DataFrame:
    """The rows of :func:`cleaning_audit`, once the clean reviews that were counted are written."""
    seen = counts.get
    names = ("rows_in", "rows_distinct", "rows_rated", "rows_clean")
    one = spark.range(1).select(*[F.lit(seen[n] or 0).cast("bigint").alias(n) for n in names])
    return one.select(F.inline(F.array(*audit_rows(*map(F.col, names)))))


def clean_review_records(parsed: DataFrame) -> DataFrame:
    """Clean parsed review lines like raw reviews.

    Duplicates are judged on every parsed field, unlisted ones (such as the
    client) included, so a re-sent line collapses to one row; a line's file
    and position are not part of it. The output has the clean columns only.
    """
    return clean_reviews(records(parsed)).select(*CLEAN_COLUMNS)


def duplicate_groups(raw: DataFrame) -> DataFrame:
    """Groups of raw rows equal in every column, with how many copies each
    has, most copies first: where the feed repeats itself.

    Copies are combined map-side, so a group holding a large share of the
    rows costs one partial row per task.
    """
    keyed = raw.select(*_comparable_columns(raw))
    groups = keyed.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    return groups.select("asin", "user_id", "timestamp", "rating", "copies").orderBy(
        F.desc("copies"), F.asc_nulls_first("asin"), F.asc_nulls_first("user_id"), F.asc_nulls_first("timestamp")
    )
