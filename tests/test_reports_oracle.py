"""Every report job agrees with its DuckDB reference SQL, on the regular
tables and on the small tables with nulls, repeated rows and repeated keys."""

import pytest
from oracle import assert_same_rows

from reviewlens.plans import queries
from reviewlens.plans import report_sql as sql

CASES = [
    ("clean_reviews", sql.CLEAN_REVIEWS_SQL),
    ("drop_duplicate_reviews", sql.DROP_DUPLICATE_REVIEWS_SQL),
    ("cleaning_audit", sql.CLEANING_AUDIT_SQL),
    ("null_profile", sql.NULL_PROFILE_SQL),
    ("total_reviews", sql.TOTAL_REVIEWS_SQL),
    ("average_rating", sql.AVERAGE_RATING_SQL),
    ("rating_statistics", sql.RATING_STATISTICS_SQL),
    ("rating_distribution", sql.RATING_DISTRIBUTION_SQL),
    ("high_ratings", sql.HIGH_RATINGS_SQL),
    ("low_ratings", sql.LOW_RATINGS_SQL),
    ("verified_purchase_breakdown", sql.VERIFIED_PURCHASE_BREAKDOWN_SQL),
    ("helpful_vote_statistics", sql.HELPFUL_VOTE_STATISTICS_SQL),
    ("sentiment_summary", sql.SENTIMENT_SUMMARY_SQL),
    ("high_rated_reviews", sql.HIGH_RATED_REVIEWS_SQL),
    ("product_analysis", sql.PRODUCT_ANALYSIS_SQL),
    ("product_popularity", sql.PRODUCT_POPULARITY_SQL),
    ("product_performance", sql.PRODUCT_PERFORMANCE_SQL),
    ("parent_variant_rollup", sql.PARENT_VARIANT_ROLLUP_SQL),
    ("product_yearly_trend", sql.PRODUCT_YEARLY_TREND_SQL),
    ("review_length_statistics", sql.REVIEW_LENGTH_STATISTICS_SQL),
    ("length_by_rating", sql.LENGTH_BY_RATING_SQL),
    ("review_length_analysis", sql.REVIEW_LENGTH_ANALYSIS_SQL),
    ("helpfulness_by_review_length", sql.HELPFULNESS_BY_REVIEW_LENGTH_SQL),
    ("verified_vs_nonverified", sql.VERIFIED_VS_NONVERIFIED_SQL),
    ("verified_share_by_year", sql.VERIFIED_SHARE_BY_YEAR_SQL),
    ("year_analysis", sql.YEAR_ANALYSIS_SQL),
    ("month_analysis", sql.MONTH_ANALYSIS_SQL),
    ("review_trends_year", sql.REVIEW_TRENDS_YEAR_SQL),
    ("review_trends_month", sql.REVIEW_TRENDS_MONTH_SQL),
    ("review_trends_year_month", sql.REVIEW_TRENDS_YEAR_MONTH_SQL),
    ("monthly_sentiment_trend", sql.MONTHLY_SENTIMENT_TREND_SQL),
    ("top_product_statistics", sql.TOP_PRODUCT_STATISTICS_SQL),
    ("top_products", sql.TOP_PRODUCTS_SQL),
    ("most_helpful_rows", sql.MOST_HELPFUL_ROWS_SQL),
    ("most_helpful_reviews", sql.MOST_HELPFUL_REVIEWS_SQL),
    ("processed_summary", sql.PROCESSED_SUMMARY_SQL),
    ("reviewer_activity", sql.REVIEWER_ACTIVITY_SQL),
    ("product_rating_trend", sql.PRODUCT_RATING_TREND_SQL),
    ("duplicate_groups", sql.DUPLICATE_GROUPS_SQL),
]


@pytest.mark.parametrize("name,reference", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("tables", ["sf0001", "sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, tables, name, reference):
    base_dir = request.getfixturevalue(tables)
    df = getattr(queries, name)(spark, base_dir)
    assert_same_rows(df, reference, base_dir)


META_CASES = [
    ("enrich_with_metadata", sql.ENRICH_WITH_METADATA_SQL),
    ("category_performance", sql.CATEGORY_PERFORMANCE_SQL),
    ("reviews_without_metadata", sql.REVIEWS_WITHOUT_METADATA_SQL),
]


@pytest.mark.parametrize("name,reference", META_CASES, ids=[c[0] for c in META_CASES])
@pytest.mark.parametrize("tables", ["sf0001", "sf001", "odd_dir"])
def test_metadata_jobs_match_reference_sql(spark, request, tables, name, reference):
    base_dir = request.getfixturevalue(tables)
    df = getattr(queries, name)(spark, base_dir)
    assert_same_rows(df, reference, base_dir)


def test_stored_results_keep_their_presentation_order(spark, sf001):
    perf = [(r.review_count, r.asin) for r in queries.product_performance(spark, sf001).collect()]
    assert perf == sorted(perf, key=lambda t: (-t[0], t[1] is not None, t[1] or ""))
    years = [r.year for r in queries.year_analysis(spark, sf001).collect()]
    assert years == sorted(years, key=lambda y: (y is not None, y or 0))
    months = [(r.year, r.month) for r in queries.review_trends_year_month(spark, sf001).collect()]
    assert months == sorted(months, key=lambda t: (t[0] is not None, t[0] or 0, t[1] is not None, t[1] or 0))
