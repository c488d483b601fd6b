"""Findings over result tables with aliased headers, text numbers, unknown
labels and ties. The tables are made up for the tests."""

from pyspark.sql import functions as F

from reviewlens.operators import findings


def test_leading_products_drops_non_numeric_counts_and_breaks_ties(spark):
    df = spark.createDataFrame(
        [("B3", "7"), ("B1", "7"), (None, "7"), ("B4", "x")] + [(f"C{i}", str(i)) for i in range(7)],
        "`Product_ID ` string, `Count` string",
    )
    rows = findings.leading_products(df).collect()
    assert [r.product_id for r in rows[:4]] == [None, "B1", "B3", "C6"]
    assert [r.headline for r in rows] == [True] * 3 + [False] * 7
    assert "B4" not in {r.product_id for r in rows}


def test_verified_comparison_keeps_row_with_bad_mean(spark):
    df = spark.createDataFrame(
        [("Verified Purchase", "10", "4.5"), ("Non-Verified Purchase", "3", "n/a"), ("x", "bad", "1")],
        "purchase_type string, review_count string, avg_rating string",
    )
    got = {r.customer_type: (r.review_count, r.average_rating) for r in findings.verified_comparison(df).collect()}
    assert got == {"Verified Purchase": (10, 4.5), "Non-Verified Purchase": (3, None)}


def test_yearly_peak_takes_earliest_of_tied_years(spark):
    df = spark.createDataFrame(
        [(2019, 5), (2020, 9), (2018, 9), (None, 50), (2021, None)], "year int, review_count bigint"
    )
    assert tuple(findings.yearly_peak(df).first()) == (2018, 2020, 2018, 9)
    assert findings.yearly_peak(df.where("year is null")).count() == 0


def test_length_buckets_order_and_best_bucket(spark):
    df = spark.createDataFrame(
        [("Long (500-999)", 1, 5.0, 4.0), ("Mystery", 1, 9.0, 4.0), ("Very Short (<50)", 1, 5.0, 4.0), ("Short (50-199)", 1, None, 4.0)],
        "review_length_category string, review_count bigint, average_helpful_votes double, average_rating double",
    )
    ordered = [r.category_order for r in findings.ordered_length_buckets(df).collect()]
    assert ordered == [1, 2, 4, None]
    best = findings.most_helpful_length_bucket(df).collect()
    assert [tuple(r) for r in best] == [("Mystery", 9.0)]
    tied = findings.most_helpful_length_bucket(df.where(F.col("review_length_category") != "Mystery")).first()
    assert tied.review_length_category == "Very Short (<50)"
    assert findings.most_helpful_length_bucket(df.where("average_helpful_votes is null")).count() == 0


def test_length_headline_keeps_the_row_when_values_are_missing(spark):
    df = spark.createDataFrame([("n/a", "231.5")], "review_length_helpfulness_correlation string, avg_review_length string")
    assert tuple(findings.length_headline(df).first()) == (None, 231.5)
    assert tuple(findings.length_headline(spark.createDataFrame([], "x int")).first()) == (None, None)


def test_helpful_rating_distribution_mode_is_lowest_on_ties(spark):
    df = spark.createDataFrame([(5.0,), (5.0,), (4.0,), (4.0,), (1.0,), (None,)], "overall double")
    got = {r.rating: (r.review_count, r.subset_size, r.is_mode) for r in findings.helpful_rating_distribution(df).collect()}
    assert got == {5.0: (2, 5, False), 4.0: (2, 5, True), 1.0: (1, 5, False)}


def test_findings_table_records_skips(spark):
    buckets = spark.createDataFrame(
        [("Short (50-199)", 2, 1.5, 4.0)],
        "review_length_category string, review_count bigint, average_helpful_votes double, average_rating double",
    )
    table = findings.findings_table(
        spark, {"helpfulness_by_review_length": buckets}, [("helpfulness_by_review_length", "/x")], [("top_products", "gone")]
    )
    statuses = {(r.analysis, r.status) for r in table.collect()}
    assert ("leading_products", "skipped") in statuses
    assert ("most_helpful_length_bucket", "ok") in statuses
    assert ("input", "skipped") in statuses
