"""Inputs that once lost rows or values. All rows are made up for the tests."""

import os

import pytest

from reviewlens.operators import cleaning, enrich, findings, reports, topk
from reviewlens.plans import queries, review_view, suites
from reviewlens.schema import REVIEW_SCHEMA
from reviewlens.sources import sinks
from reviewlens.streaming import ingest

from fixtures import edge_reviews


def test_old_file_delivered_late_is_not_lost(spark, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    paths = ingest.IngestPaths(str(tmp_path / "out"))

    def deliver(name, asin, day):
        file = inbox / name
        file.write_text('{"asin":"%s","rating":5,"text":"t"}\n' % asin)
        os.utime(file, (1_600_000_000 + 86_400 * day,) * 2)

    deliver("a.jsonl", "A", 0)
    deliver("b.jsonl", "B", 60)
    ingest.run_ingest(spark, str(inbox), paths, state_partitions=2)
    deliver("c.jsonl", "C", 20)
    ingest.run_ingest(spark, str(inbox), paths, state_partitions=2)
    assert sorted(r.asin for r in ingest.read_clean(spark, paths).collect()) == ["A", "B", "C"]


def test_csv_keeps_null_and_empty_text_apart(spark, tmp_path):
    df = spark.createDataFrame([("", 1), (None, 2), ("x", None)], "a string, b int")
    sinks.write_csv(df, str(tmp_path / "t"))
    back = sinks.read_csv(spark, str(tmp_path / "t"), df.schema)
    assert set(map(tuple, back.collect())) == {("", 1), (None, 2), ("x", None)}


def test_empty_review_table_gives_zeros(spark, tmp_path):
    spark.createDataFrame([], REVIEW_SCHEMA).write.parquet(str(tmp_path / "reviews.parquet"))
    base = str(tmp_path)
    assert queries.clean_reviews(spark, base).count() == 0
    assert [r.rows_before for r in queries.cleaning_audit(spark, base).collect()] == [0, 0, 0]
    assert queries.dataset_profile(spark, base).first().row_count == 0
    assert set(queries.null_profile(spark, base).first()) == {0}


PRODUCT = "parent_asin string, main_category string, title string, average_rating double, rating_number bigint"


def test_conflicting_metadata_fails_and_copies_do_not(spark):
    clean = cleaning.clean_reviews(edge_reviews(spark))
    copies = spark.createDataFrame([("P1", "c", "t", 4.0, 1)] * 2, PRODUCT)
    got = enrich.enrich_with_metadata(clean, copies)
    assert got.count() == clean.count()
    assert {r.main_category for r in got.where("parent_asin = 'P1'").collect()} == {"c"}
    conflict = spark.createDataFrame([("P1", "c", "t", 4.0, 1), ("P1", "c", "t", 4.5, 1)], PRODUCT)
    with pytest.raises(Exception, match="conflicting metadata"):
        enrich.enrich_with_metadata(clean, conflict).collect()


def test_bestsellers_and_catalog_check(spark):
    clean = cleaning.clean_reviews(edge_reviews(spark))
    products = spark.createDataFrame(
        [("P1", "Guitars ", "one", 4.0, 1), ("P2", "guitars", "two", None, 1), ("P9", "x", "none", 3.0, 1)], PRODUCT
    )
    best = enrich.category_bestsellers(clean, products, k=1).collect()
    assert {(r.category, r.position, r.parent_asin) for r in best} == {("guitars", 1, "P1"), (None, 1, "P3")}
    check = {r.parent_asin: (r.review_count, r.rating_gap) for r in enrich.catalog_rating_check(clean, products).collect()}
    assert check["P9"] == (0, None) and check["P2"] == (3, None) and check["P1"][1] is not None


def test_retention_and_words(spark):
    rows = [("u", 2020), ("u", 2020), ("u", 2022), ("v", 2020), ("w", 2022), (None, 2020)]
    df = spark.createDataFrame(rows, "user_id string, year int").selectExpr("*", "1 as month")
    got = {(r.first_year, r.year): (r.reviewer_count, r.retained_share) for r in review_view.reviewer_retention(df).collect()}
    assert got == {(2020, 2020): (2, 1.0), (2020, 2022): (1, 0.5), (2022, 2022): (1, 1.0)}
    texts = spark.createDataFrame([("Bad, bad<br />", 1.0), ("bad good", 5.0), ("12", 3.0)], "text string, rating double")
    words = {r.word: (r.positive_reviews, r.neutral_reviews, r.negative_reviews) for r in reports.review_words_by_sentiment(texts).collect()}
    assert words == {"bad": (1, 0, 1), "br": (0, 0, 1), "good": (1, 0, 0)}


def test_findings_take_the_next_usable_table(spark):
    clean = cleaning.clean_reviews(edge_reviews(spark))
    tables = {
        "product_performance": reports.product_performance(clean).drop("review_count"),
        "product_popularity": reports.product_popularity(clean),
        "most_helpful_reviews": topk.most_helpful_reviews(clean),
    }
    rows = findings.findings_table(spark, tables, [], []).collect()
    assert any(r.analysis == "leading_products" and r.status == "skipped" and "lacks" in r.detail for r in rows)
    assert any(r.analysis == "leading_products" and r.status == "ok" for r in rows)
    assert any(r.metric == "most_common_rating" and r.value == 5.0 for r in rows)


def test_full_run_on_an_empty_table(spark, tmp_path):
    raw = spark.createDataFrame([], REVIEW_SCHEMA)
    assert suites.run_full_report(spark, raw, None, str(tmp_path / "out")).where("stage = 'findings'").count() == 1
