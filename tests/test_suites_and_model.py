"""Report suites store every result or record a skip; the text model beats
the most-common-label baseline on held-out rows."""

import os
import shutil

import pytest
from fixtures import edge_reviews
from pyspark.sql import functions as F

from reviewlens.operators import text_model
from reviewlens.plans import queries, suites
from reviewlens.sources import sinks


def test_full_run_stores_results_and_findings(spark, tmp_path):
    raw = edge_reviews(spark)
    products = spark.createDataFrame(
        [("P1", "Music", "Guitar"), ("P1", "Music", "Guitar"), ("P2", None, "Drum")],
        "parent_asin string, main_category string, title string",
    )
    manifest = {(r.stage, r.result): r for r in suites.run_full_report(spark, raw, products, str(tmp_path)).collect()}
    assert manifest[("cleaning", "clean_reviews")].rows == 11
    assert manifest[("rating_reports", "total_reviews")].status == "stored"
    top = sinks.read_csv(spark, manifest[("product_reports", "top_products")].path, "product_id string, review_count bigint")
    assert top.count() == 5
    assert manifest[("product_reports", "category_performance")].rows == 2
    assert manifest[("findings", "findings")].rows > 0
    assert os.path.isdir(os.path.join(str(tmp_path), "enriched_reviews", "reviews"))


def test_missing_column_is_a_recorded_skip(spark, tmp_path):
    raw = edge_reviews(spark).drop("helpful_vote", "verified_purchase")
    manifest = suites.Manifest()
    clean_path = suites.run_cleaning(spark, raw.withColumn("helpful_vote", F.lit(1).cast("bigint")), str(tmp_path), manifest)
    suites.run_product_reports(spark, clean_path, None, str(tmp_path), manifest)
    status = {r[1]: r[2] for r in manifest.rows}
    assert status["verified_vs_nonverified"] == "skipped"
    assert status["enrich_with_metadata"] == "skipped"
    assert status["product_popularity"] == "stored"


def test_text_model_beats_baseline_on_held_out_rows(spark, sf001):
    predicted, model = text_model.sentiment_text_model(queries.clean_review_set(spark, sf001))
    quality = text_model.evaluate(predicted).first()
    total = predicted.count()
    assert quality.held_out_rows >= total / 5
    assert quality.agreement >= quality.majority_baseline
    assert quality.negative_recall >= 0.5
    assert set(model.labels) == {"Positive", "Neutral", "Negative"}


def test_metadata_jobs_without_a_products_table(spark, tmp_path, sf001):
    base = tmp_path / "tables"
    base.mkdir()
    shutil.copy(os.path.join(sf001, "reviews.parquet"), base / "reviews.parquet")
    enriched = queries.enrich_with_metadata(spark, str(base))
    assert enriched.where("main_category is not null or product_title is not null").count() == 0
    assert enriched.count() == queries.total_reviews(spark, str(base)).first().total_reviews
    missing = queries.reviews_without_metadata(spark, str(base))
    assert missing.agg({"review_count": "sum"}).first()[0] == enriched.count()
