"""Named jobs over a folder of stored tables.

Each function takes ``(spark, base_dir)``, where ``base_dir`` holds the
``reviews``, ``review_lines`` and ``products`` tables as Parquet, and returns
a DataFrame.

Report jobs run over the clean set, which the first of them stores once per
version of the raw table (see :func:`clean_review_set`); the whole-row
de-duplication therefore runs once, not once per report. Jobs whose results
are kept store them as CSV in a fresh folder under the work folder and
return the stored rows. Everything else stays lazy until the caller runs an
action.
"""

from __future__ import annotations

import logging
import os
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import (
    cleaning,
    deliveries,
    enrich,
    figures,
    findings,
    patterns,
    reports,
    text_model,
    topk,
)
from reviewlens.plans import review_view, suites
from reviewlens.schema import ANALYSED_COLUMNS, CLEAN_SCHEMA, PRODUCT_SCHEMA, select_available
from reviewlens.session import new_folder, work_dir
from reviewlens.sources import sinks
from reviewlens.sources.published import PublishedTables
from reviewlens.sources.tables import (
    read_optional_table,
    read_review_lines,
    read_reviews,
    table_path,
)

log = logging.getLogger(__name__)


_stored_clean: dict[tuple, str] = {}
_stored_clean_lock = threading.Lock()


def input_version(spark: SparkSession, path: str) -> tuple:
    """Path, size and modification time of every file of a stored table, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files, found = fs.listFiles(hpath, True), []
    while files.hasNext():
        status = files.next()
        found.append((status.getPath().toString(), int(status.getLen()), int(status.getModificationTime())))
    return tuple(sorted(found))


def clean_review_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean reviews of ``base_dir``'s raw review table.

    The whole-row duplicate removal shuffles every column, so the clean set
    is computed once per version of the raw table within an application,
    stored as Parquet in the work folder, and read back by every later job:
    reports then read only the columns they need.
    """
    source = table_path(base_dir, "reviews")
    key = (spark.sparkContext.applicationId, source, input_version(spark, source))
    with _stored_clean_lock:
        if key not in _stored_clean:
            path = new_folder(spark, "clean-set")
            sinks.write_parquet(cleaning.clean_reviews(read_reviews(spark, base_dir)), path)
            _stored_clean[key] = path
        return spark.read.parquet(_stored_clean[key])


def stored_csv(spark: SparkSession, name: str, result: DataFrame, order=()) -> DataFrame:
    """Store ``result`` as CSV with a header in a fresh folder and return the
    stored rows, read back with the result's own schema.

    A bounded result is one file and reads back in written order; a larger
    one is read from several files, so its presentation ``order`` is applied
    again.
    """
    path = new_folder(spark, name)
    bounded = name in suites.BOUNDED
    sinks.write_csv(result, path, single_file=bounded)
    stored = sinks.read_csv(spark, path, result.schema)
    return stored.orderBy(*order) if order and not bounded else stored


# ----------------------------------------------------------- raw and clean


def clean_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage one: profile the raw reviews, clean them, audit each step and
    store the clean set in a fresh folder; returns the stored clean set."""
    out = new_folder(spark, "clean-reviews")
    clean_path = suites.run_cleaning(spark, read_reviews(spark, base_dir), out, suites.Manifest())
    return spark.read.parquet(clean_path)


def drop_duplicate_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.drop_duplicate_reviews(read_reviews(spark, base_dir))


def cleaning_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.cleaning_audit(read_reviews(spark, base_dir))


def dataset_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.dataset_profile(read_reviews(spark, base_dir))


def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.null_profile(read_reviews(spark, base_dir))


# ---------------------------------------------------------------- reports


def total_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return stored_csv(
        spark, "total_reviews", reports.total_reviews(clean_review_set(spark, base_dir))
    )


def average_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    return stored_csv(
        spark, "average_rating", reports.average_rating(clean_review_set(spark, base_dir))
    )


def rating_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.rating_statistics(clean_review_set(spark, base_dir))


def rating_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return stored_csv(
        spark, "rating_distribution", reports.rating_distribution(clean_review_set(spark, base_dir))
    )


def high_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return stored_csv(
        spark, "high_ratings", reports.high_ratings(clean_review_set(spark, base_dir))
    )


def low_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return stored_csv(spark, "low_ratings", reports.low_ratings(clean_review_set(spark, base_dir)))


def verified_purchase_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    return stored_csv(
        spark, "verified_purchase_breakdown", reports.verified_purchase_breakdown(clean_review_set(spark, base_dir))
    )


def helpful_vote_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.helpful_vote_statistics(clean_review_set(spark, base_dir))


def sentiment_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return stored_csv(
        spark, "sentiment_summary", reports.sentiment_summary(clean_review_set(spark, base_dir))
    )


def high_rated_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.high_rated_reviews(clean_review_set(spark, base_dir))


def product_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.product_analysis(clean_review_set(spark, base_dir), "parent_asin")


def product_popularity(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.product_popularity(clean_review_set(spark, base_dir), "asin")


def product_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return stored_csv(
        spark,
        "product_performance",
        reports.product_performance(clean_review_set(spark, base_dir), "asin"),
        order=(F.desc("review_count"), F.asc("asin")),
    )


def parent_variant_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.parent_variant_rollup(clean_review_set(spark, base_dir))


def product_yearly_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.product_yearly_trend(clean_review_set(spark, base_dir))


def review_length_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    return stored_csv(
        spark, "review_length_statistics", reports.review_length_statistics(clean_review_set(spark, base_dir))
    )


def length_by_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    return stored_csv(
        spark, "length_by_rating", reports.length_by_rating(clean_review_set(spark, base_dir))
    )


def review_length_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    return stored_csv(
        spark, "review_length_analysis", reports.review_length_analysis(clean_review_set(spark, base_dir))
    )


def helpfulness_by_review_length(spark: SparkSession, base_dir: str) -> DataFrame:
    return stored_csv(
        spark, "helpfulness_by_review_length", reports.helpfulness_by_review_length(clean_review_set(spark, base_dir))
    )


def approx_review_length_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.approx_review_length_quantiles(clean_review_set(spark, base_dir))


def verified_vs_nonverified(spark: SparkSession, base_dir: str) -> DataFrame:
    return stored_csv(
        spark, "verified_vs_nonverified", reports.verified_vs_nonverified(clean_review_set(spark, base_dir))
    )


def verified_share_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.verified_share_by_year(clean_review_set(spark, base_dir))


def year_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    return stored_csv(
        spark, "year_analysis", reports.year_analysis(clean_review_set(spark, base_dir))
    )


def month_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    return stored_csv(
        spark, "month_analysis", reports.month_analysis(clean_review_set(spark, base_dir))
    )


def review_trends_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return stored_csv(
        spark, "review_trends_year", reports.review_trends_year(clean_review_set(spark, base_dir))
    )


def review_trends_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return stored_csv(
        spark, "review_trends_month", reports.review_trends_month(clean_review_set(spark, base_dir))
    )


def review_trends_year_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return stored_csv(
        spark, "review_trends_year_month", reports.review_trends_year_month(clean_review_set(spark, base_dir))
    )


def monthly_sentiment_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.monthly_sentiment_trend(clean_review_set(spark, base_dir))


def approx_products_per_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.approx_products_per_year(clean_review_set(spark, base_dir))


# ------------------------------------------------------------------ top-k


def top_product_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    return stored_csv(
        spark, "top_product_statistics", topk.top_product_statistics(clean_review_set(spark, base_dir), 100, "parent_asin")
    )


def top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return stored_csv(
        spark, "top_products", topk.top_products(clean_review_set(spark, base_dir), 100, "asin")
    )


def most_helpful_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return stored_csv(
        spark, "most_helpful_rows", topk.most_helpful_rows(clean_review_set(spark, base_dir))
    )


def most_helpful_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return stored_csv(
        spark, "most_helpful_reviews", topk.most_helpful_reviews(clean_review_set(spark, base_dir))
    )


def review_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    return topk.review_preview(clean_review_set(spark, base_dir))


def processed_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return stored_csv(
        spark, "processed_summary", topk.processed_summary(clean_review_set(spark, base_dir))
    )


# ------------------------------------------------------ delivered files


def ingest_review_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage one for the delivered files in the inbox: parse, count
    unparseable lines, clean, audit and store; returns the stored clean set."""
    out = new_folder(spark, "ingest")
    clean_path = suites.run_file_ingest(spark, read_review_lines(spark, base_dir), out, suites.Manifest())
    return spark.read.parquet(clean_path)


# --------------------------------------------------------------- metadata


def product_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    """The product metadata table, or an empty one (logged as a skip) when
    none is stored, so reviews keep their rows with null metadata."""
    products = read_optional_table(spark, base_dir, "products")
    if products is None:
        log.warning("no product metadata in %s; metadata columns stay empty", base_dir)
        return spark.createDataFrame([], PRODUCT_SCHEMA)
    return products


def enrich_with_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.enrich_with_metadata(clean_review_set(spark, base_dir), product_metadata(spark, base_dir))


def reviews_without_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.reviews_without_metadata(clean_review_set(spark, base_dir), product_metadata(spark, base_dir))


def category_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.category_performance(clean_review_set(spark, base_dir), product_metadata(spark, base_dir))


# ------------------------------------------------------------ round trips


def published_results(spark: SparkSession) -> PublishedTables:
    """Results that keep their place from run to run, each run replacing them in one step."""
    return PublishedTables(spark, os.path.join(work_dir(spark), "published-results"))


def write_clean_jsonl(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the clean set as JSON Lines in place of the earlier one and read it back."""
    clean = clean_review_set(spark, base_dir)
    folder = published_results(spark).replace("clean_reviews_jsonl", lambda path: sinks.write_jsonl(clean, path))
    return sinks.read_jsonl(spark, folder, CLEAN_SCHEMA)


def write_result_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the most helpful reviews as CSV in place of the earlier ones and read them back."""
    result = topk.most_helpful_reviews(clean_review_set(spark, base_dir))
    folder = published_results(spark).replace(
        "most_helpful_reviews", lambda path: sinks.write_csv(result, path, single_file=True)
    )
    return sinks.read_csv(spark, folder, result.schema)


def encode_nested_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return sinks.encode_nested_columns(read_reviews(spark, base_dir))


# --------------------------------------------------------------- findings


def leading_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return findings.leading_products(product_performance(spark, base_dir))


def verified_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    return findings.verified_comparison(verified_vs_nonverified(spark, base_dir))


def yearly_peak(spark: SparkSession, base_dir: str) -> DataFrame:
    return findings.yearly_peak(review_trends_year(spark, base_dir))


def ordered_length_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    return findings.ordered_length_buckets(helpfulness_by_review_length(spark, base_dir))


def most_helpful_length_bucket(spark: SparkSession, base_dir: str) -> DataFrame:
    return findings.most_helpful_length_bucket(helpfulness_by_review_length(spark, base_dir))


def length_headline(spark: SparkSession, base_dir: str) -> DataFrame:
    return findings.length_headline(review_length_analysis(spark, base_dir))


def helpful_rating_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return findings.helpful_rating_distribution(most_helpful_reviews(spark, base_dir))


# ----------------------------------------------------------------- suites


def rating_report_suite(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage one and two into a fresh output folder; returns the manifest."""
    out = new_folder(spark, "rating-reports")
    manifest = suites.Manifest()
    clean_path = suites.run_cleaning(spark, read_reviews(spark, base_dir), out, manifest)
    suites.run_rating_reports(spark, clean_path, out, manifest)
    return manifest.frame(spark)


def product_review_report_suite(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage one and three into a fresh output folder; returns the manifest."""
    out = new_folder(spark, "product-reports")
    manifest = suites.Manifest()
    clean_path = suites.run_cleaning(spark, read_reviews(spark, base_dir), out, manifest)
    products = read_optional_table(spark, base_dir, "products")
    suites.run_product_reports(spark, clean_path, products, out, manifest)
    return manifest.frame(spark)


def findings_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stages one and three into a fresh folder, then the findings over the
    saved result tables; returns the findings table."""
    out = new_folder(spark, "findings")
    manifest = suites.Manifest()
    clean_path = suites.run_cleaning(spark, read_reviews(spark, base_dir), out, manifest)
    products = read_optional_table(spark, base_dir, "products")
    suites.run_product_reports(spark, clean_path, products, out, manifest)
    return suites.run_findings(spark, out, out, manifest)


def full_report_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stage into a fresh output folder; returns the manifest."""
    out = new_folder(spark, "full-report")
    products = read_optional_table(spark, base_dir, "products")
    return suites.run_full_report(spark, read_reviews(spark, base_dir), products, out)


# ------------------------------------------------------------------- model


def sentiment_text_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every clean review with its label and the label predicted from text.

    The held-out agreement and Negative recall are stored as CSV and logged.
    """
    predicted, _ = text_model.sentiment_text_model(clean_review_set(spark, base_dir))
    quality = stored_csv(spark, "sentiment_model_quality", text_model.evaluate(predicted)).first()
    log.info("sentiment model on held-out rows: %s", quality.asDict() if quality else None)
    return predicted.select(*text_model.OUTPUT_COLUMNS)


def sentiment_model_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out agreement and Negative recall of the text sentiment model."""
    predicted, _ = text_model.sentiment_text_model(clean_review_set(spark, base_dir))
    return text_model.evaluate(predicted)


# ------------------------------------------------------------ more reports


def reviewer_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.reviewer_activity(clean_review_set(spark, base_dir))


def product_rating_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.product_rating_trend(clean_review_set(spark, base_dir))


def duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.duplicate_groups(read_reviews(spark, base_dir))


def reviewer_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return review_view.reviewer_retention(clean_review_set(spark, base_dir))


def review_words_by_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.review_words_by_sentiment(clean_review_set(spark, base_dir))


def category_bestsellers(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.category_bestsellers(clean_review_set(spark, base_dir), product_metadata(spark, base_dir))


def catalog_rating_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.catalog_rating_check(clean_review_set(spark, base_dir), product_metadata(spark, base_dir))


def review_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """The summary table for dashboards, stored in place of the earlier one."""
    cube = enrich.review_cube(clean_review_set(spark, base_dir), product_metadata(spark, base_dir))
    folder = published_results(spark).replace("review_cube", lambda path: sinks.write_parquet(cube, path))
    return spark.read.parquet(folder)


def product_complaint_words(spark: SparkSession, base_dir: str) -> DataFrame:
    return patterns.product_complaint_words(clean_review_set(spark, base_dir))


def reviewed_together(spark: SparkSession, base_dir: str) -> DataFrame:
    return patterns.reviewed_together(clean_review_set(spark, base_dir))


def copied_review_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    return patterns.copied_review_texts(clean_review_set(spark, base_dir))
