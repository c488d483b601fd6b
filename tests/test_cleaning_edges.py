"""Cleaning and reports on a 19-row table of odd rows, with expected values
worked out by hand."""

import datetime as dt

import pytest
from fixtures import edge_reviews
from pyspark.sql import functions as F

from reviewlens.operators import cleaning, reports, topk
from reviewlens.schema import MissingColumnsError


@pytest.fixture(scope="module")
def raw(spark):
    return edge_reviews(spark)


@pytest.fixture(scope="module")
def clean(raw):
    return cleaning.clean_reviews(raw).cache()


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_audit_charges_each_row_to_first_failing_step(raw):
    rows = {r.step: (r.rows_before, r.rows_after, r.rows_removed) for r in cleaning.cleaning_audit(raw).collect()}
    assert rows == {"duplicates": (19, 18, 1), "rating": (18, 14, 4), "text": (14, 11, 3)}


def test_null_and_zero_votes_both_survive_then_match(clean):
    a2 = clean.where(F.col("asin") == "A2").select("helpful_vote").collect()
    assert [r.helpful_vote for r in a2] == [0, 0]


def test_lengths_count_code_points_and_keep_text(clean):
    lengths = as_dict(clean.where(F.col("rating") == 5).where(F.col("review_length") < 3), "text", "review_length")
    assert lengths == {"\t": 1, "a\U0001F600": 2}


def test_review_date_truncates_to_whole_seconds_in_utc(clean):
    row = clean.where(F.col("review_length") == 49).first()
    assert row.review_date.replace(tzinfo=None) == dt.datetime(2020, 12, 31, 23, 59, 59)
    assert (row.review_year, row.review_month) == (2020, 12)


def test_calendar_does_not_depend_on_session_time_zone(spark, raw):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        years = as_dict(reports.review_trends_year(cleaning.clean_reviews(raw)), "year", "review_count")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert years == {None: 1, 2020: 1, 2021: 9}


def test_sentiment_and_purchase_type_labels(clean):
    assert as_dict(reports.sentiment_summary(clean), "sentiment", "review_count") == {
        "Positive": 7, "Negative": 3, "Neutral": 1,
    }
    assert as_dict(reports.verified_vs_nonverified(clean), "customer_type", "review_count") == {
        "Verified Purchase": 8, "Non-Verified Purchase": 3,
    }
    assert as_dict(reports.verified_purchase_breakdown(clean), "verified_purchase", "review_count") == {
        True: 8, False: 2, None: 1,
    }


def test_length_buckets(clean):
    got = {
        r.review_length_category: (r.review_count, r.average_helpful_votes, r.average_rating)
        for r in reports.helpfulness_by_review_length(clean).collect()
    }
    assert got == {
        "Very Short (<50)": (3, 1.0, 5.0),
        "Short (50-199)": (3, 2.33, 3.67),
        "Medium (200-499)": (2, 3.0, 2.25),
        "Long (500-999)": (2, 0.5, 3.5),
        "Very Long (1000+)": (1, 20.0, 5.0),
    }


def test_counts_sum_to_total(clean):
    total = reports.total_reviews(clean).first().total_reviews
    for report in (reports.review_trends_year, reports.review_trends_month, reports.sentiment_summary,
                   reports.helpfulness_by_review_length, reports.verified_vs_nonverified,
                   reports.rating_distribution, reports.review_trends_year_month):
        assert report(clean).agg(F.sum("review_count")).first()[0] == total


def test_null_product_is_its_own_group(clean):
    counts = as_dict(reports.product_popularity(clean), "asin", "review_count")
    assert counts[None] == 1


def test_constant_votes_give_null_correlation(spark):
    rows = [("A", "P", 4.0, "t", "x" * n, 1, "U", 3, True, []) for n in (1, 5, 9)]
    from reviewlens.schema import REVIEW_SCHEMA

    clean = cleaning.clean_reviews(spark.createDataFrame(rows, REVIEW_SCHEMA))
    assert reports.review_length_analysis(clean).first().length_helpfulness_correlation is None
    one = clean.limit(1)
    assert reports.review_length_analysis(one).first().length_helpfulness_correlation is None


def test_half_up_rounding_of_means(spark):
    # 23/40 = 0.575 exactly; half away from zero gives 0.58
    df = spark.createDataFrame([(1.0,)] * 23 + [(0.0,)] * 17, "rating double")
    assert reports.average_rating(df).first().average_rating == 0.58


def test_missing_columns_raise_a_named_error(clean):
    with pytest.raises(MissingColumnsError) as err:
        reports.length_by_rating(clean.drop("review_length"))
    assert "review_length" in str(err.value)


def test_reports_work_on_empty_input(clean):
    empty = clean.limit(0)
    assert reports.total_reviews(empty).first().total_reviews == 0
    assert reports.rating_distribution(empty).count() == 0
    assert reports.review_length_analysis(empty).first().length_helpfulness_correlation is None


def test_map_columns_are_compared_by_entries(spark):
    df = spark.createDataFrame(
        [({"a": 1, "b": 2},), ({"b": 2, "a": 1},), ({"a": 1},)], "m map<string,int>"
    )
    assert cleaning.drop_duplicate_reviews(df).count() == 2


def test_top_k_breaks_ties_by_remaining_columns(clean):
    top = topk.most_helpful_reviews(clean, k=3).collect()
    assert [r.helpful_vote for r in top] == [20, 7, 7]
    assert [r.rating for r in top[1:]] == [3.0, 3.5]
