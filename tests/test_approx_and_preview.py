"""Queries without exact SQL, checked against brute-force computations."""

import bisect

import pytest
from pyspark.sql import functions as F

from reviewlens.plans import queries
from reviewlens.sources.tables import read_reviews


@pytest.fixture(scope="module")
def clean(spark, sf001):
    return queries.clean_review_set(spark, sf001).cache()


def test_length_percentiles_lie_within_one_percent_of_rank(spark, sf001, clean):
    lengths = sorted(r.review_length for r in clean.select("review_length").collect())
    n = len(lengths)
    rows = queries.approx_review_length_quantiles(spark, sf001).collect()
    assert [r.percentile for r in rows] == [0.25, 0.5, 0.75, 0.9, 0.99]
    previous = 0
    for r in rows:
        assert r.review_length in set(lengths)
        low, high = bisect.bisect_left(lengths, r.review_length) + 1, bisect.bisect_right(lengths, r.review_length)
        target = r.percentile * n
        assert low - 0.01 * n <= target <= high + 0.01 * n
        assert r.review_length >= previous
        previous = r.review_length


def test_products_per_year_within_five_percent(spark, sf001, clean):
    exact = {r.review_year: r.n for r in clean.groupBy("review_year").agg(F.countDistinct("asin").alias("n")).collect()}
    got = {r.year: r.estimated_products for r in queries.approx_products_per_year(spark, sf001).collect()}
    assert set(got) == set(exact)
    for year, n in exact.items():
        assert abs(got[year] - n) <= 0.05 * max(n, 1)


def test_preview_rows_are_distinct_clean_rows(spark, sf001, clean):
    preview = queries.review_preview(spark, sf001)
    cols = preview.columns
    rows = preview.collect()
    assert len(rows) == 10
    projected = clean.select(*cols)
    for r in rows:
        match = projected.where(
            F.col("text").eqNullSafe(r.text) & F.col("asin").eqNullSafe(r.asin) & F.col("review_date").eqNullSafe(r.review_date)
        )
        assert match.count() >= 1


def test_dataset_profile_matches_the_table(spark, sf001):
    raw = read_reviews(spark, sf001)
    row = queries.dataset_profile(spark, sf001).first()
    assert row.row_count == raw.count()
    assert row.column_count == 10 and row.column_names == raw.columns
    assert row.column_types[2] == "double"
    assert row.column_types[-1].startswith("array<struct<small_image_url:string")
