"""Findings, nested encoding and the JSON Lines round trip agree with their
DuckDB reference SQL."""

import pytest
from oracle import assert_same_rows

from reviewlens.plans import queries
from reviewlens.plans import report_sql as sql

CASES = [
    ("leading_products", sql.LEADING_PRODUCTS_SQL),
    ("verified_comparison", sql.VERIFIED_COMPARISON_SQL),
    ("yearly_peak", sql.YEARLY_PEAK_SQL),
    ("ordered_length_buckets", sql.ORDERED_LENGTH_BUCKETS_SQL),
    ("most_helpful_length_bucket", sql.MOST_HELPFUL_LENGTH_BUCKET_SQL),
    ("length_headline", sql.LENGTH_HEADLINE_SQL),
    ("helpful_rating_distribution", sql.HELPFUL_RATING_DISTRIBUTION_SQL),
    ("encode_nested_columns", sql.ENCODE_NESTED_COLUMNS_SQL),
    ("write_clean_jsonl", sql.WRITE_CLEAN_JSONL_SQL),
    ("write_result_csv", sql.WRITE_RESULT_CSV_SQL),
    ("dataset_profile", sql.DATASET_PROFILE_SQL),
]


@pytest.mark.parametrize("name,reference", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("tables", ["sf0001", "sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, tables, name, reference):
    base_dir = request.getfixturevalue(tables)
    df = getattr(queries, name)(spark, base_dir)
    assert_same_rows(df, reference, base_dir)
