"""Jobs over delivered lines and incomplete results. All lines and reviews are made up."""

import datetime
import json

from reviewlens.operators import findings
from reviewlens.plans import queries

MAY, JUNE = datetime.datetime(2023, 5, 1), datetime.datetime(2023, 6, 1)


def test_headlines_from_what_results_there_are(spark):
    results = {
        "product_performance": spark.createDataFrame([("A", 4.0)], "asin string, average_rating double"),
        "product_popularity": spark.createDataFrame([("A", 7), (None, 9)], "asin string, review_count long"),
        "verified_vs_nonverified": spark.createDataFrame(
            [("Verified", 3, None)], "customer_type string, review_count long, average_rating double"
        ),
        "most_helpful_reviews": spark.createDataFrame([(None,)], "rating double"),
    }
    rows = {tuple(r)[:5]: r.reason for r in findings.headline_findings(spark, results).collect()}
    assert set(rows) == {
        ("products", "review_count", None, 9.0, "ok"),
        ("products", "review_count", "A", 7.0, "ok"),
        ("verified_purchases", "review_count", "Verified", 3.0, "ok"),
        ("yearly_trends", None, None, None, "skipped"),
        ("review_length", None, None, None, "skipped"),
        ("rating_distribution", None, None, None, "skipped"),
    }
    assert all(bool(reason) == (row[4] == "skipped") for row, reason in rows.items())
