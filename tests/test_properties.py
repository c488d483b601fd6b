"""Cleaning and reports against a brute-force Python version on random small
tables, and on a table where one group of copies and one product dominate.
All rows are made up for the tests."""

import math
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reviewlens.operators import cleaning, reports
from reviewlens.schema import REVIEW_SCHEMA

ratings = st.sampled_from([None, float("nan"), 0.0, 1.0, 3.0, 3.5, 5.0, 6.0])
texts = st.sampled_from([None, "", "   ", "\t", "ok", " padded ", "x" * 60, "é😀"])
votes = st.sampled_from([None, 0, 1, -1, 7])
asins = st.sampled_from([None, "A", "B"])
stamps = st.sampled_from([None, 1609459199999, 1612137600000, 5_000])
flags = st.sampled_from([None, True, False])
rows = st.tuples(asins, asins, ratings, st.just("t"), texts, stamps, st.just("U"), votes, flags, st.just([]))


def _key(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row[:9])


def brute_force_clean(raw_rows):
    seen, distinct = set(), []
    for r in raw_rows:
        k = _key(r)
        if k not in seen:
            seen.add(k)
            distinct.append(r)
    rated = [r for r in distinct if r[2] is not None and not math.isnan(r[2]) and 1 <= r[2] <= 5]
    filled = [r[:7] + (0 if r[7] is None else r[7],) + r[8:] for r in rated]
    kept = [r for r in filled if r[4] is not None and r[4].strip(" ") != ""]
    return len(raw_rows), len(distinct), len(rated), kept


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(rows, min_size=0, max_size=25).flatmap(lambda xs: st.just(xs + xs[: len(xs) // 3])))
def test_cleaning_matches_brute_force(spark, raw_rows):
    raw = spark.createDataFrame(raw_rows, REVIEW_SCHEMA)
    n_in, n_distinct, n_rated, kept = brute_force_clean(raw_rows)
    audit = {r.step: (r.rows_before, r.rows_after) for r in cleaning.cleaning_audit(raw).collect()}
    assert audit == {
        "duplicates": (n_in, n_distinct),
        "rating": (n_distinct, n_rated),
        "text": (n_rated, len(kept)),
    }
    clean = cleaning.clean_reviews(raw)
    got = Counter((r.asin, r.rating, r.text, r.helpful_vote) for r in clean.collect())
    assert got == Counter((r[0], r[2], r[4], r[7]) for r in kept)
    by_asin = {r.asin: r.review_count for r in reports.product_popularity(clean).collect()}
    assert by_asin == dict(Counter(r[0] for r in kept))
    again = cleaning.drop_duplicate_reviews(cleaning.drop_duplicate_reviews(raw))
    assert again.count() == n_distinct


def test_hot_copy_group_and_hot_product(spark):
    hot_copy = ("HOT", "P", 5.0, "t", "same words", 1612137600000, "U", 1, True, [])
    spread = [("HOT", "P", 4.0, "t", f"review {i}", 1612137600000 + i, "U", i % 5, True, []) for i in range(2000)]
    others = [(f"A{i % 50}", "Q", 3.0, "t", f"other {i}", 1612137600000, "V", 0, False, []) for i in range(1000)]
    raw = spark.createDataFrame([hot_copy] * 1500 + spread + others, REVIEW_SCHEMA).repartition(16)
    audit = {r.step: (r.rows_before, r.rows_after) for r in cleaning.cleaning_audit(raw).collect()}
    assert audit["duplicates"] == (4500, 3001)
    clean = cleaning.clean_reviews(raw)
    counts = {r.asin: r.review_count for r in reports.product_popularity(clean).collect()}
    assert counts["HOT"] == 2001 and sum(counts.values()) == 3001
    plan = clean.groupBy("asin").count()._jdf.queryExecution().executedPlan().toString()
    assert plan.count("HashAggregate") >= 2
    assert clean.where(F.col("asin") == "HOT").agg(F.sum("helpful_vote")).first()[0] == 1 + sum(i % 5 for i in range(2000))
