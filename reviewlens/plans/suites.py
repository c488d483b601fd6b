"""Report suites: the batch jobs that store results.

* ``run_cleaning``      - stage one: profile the raw reviews, clean them, store
  the clean set once (Parquet, plus JSON Lines on request) and audit each
  step, counted by the same job that writes the clean set.
* ``run_rating_reports``  - stage two: rating, helpfulness, time, product and
  length reports plus the processed summary.
* ``run_product_reports`` - stage three: product metadata attached, product,
  time, purchase-type and length reports.
* ``run_findings``      - stage four: findings over the saved result tables.
* ``run_full_report``   - all of the above in order.

Each report is written as CSV into its own folder under the output root. A
report whose columns are missing is recorded as a skip and the rest go on.
Every suite returns a manifest: one row per result with its status, row
count, path and detail. Reports read the stored clean set, so the whole-row
duplicate removal (the one expensive shuffle) runs once per run, not once
per report.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reviewlens.operators import cleaning, enrich, features, findings, reports, topk
from reviewlens.schema import CLEAN_COLUMNS, PRODUCT_SCHEMA, MissingColumnsError
from reviewlens.sources import metadata_files, review_files, saved_results, sinks

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("stage", T.StringType()),
        T.StructField("result", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("detail", T.StringType()),
    ]
)

# Results whose size is bounded (a few rows, a top-k list, a capped extract,
# or one row per calendar year or month) are written as one file; the others
# keep their partitions.
BOUNDED = {
    "total_reviews", "average_rating", "rating_statistics", "helpful_vote_statistics",
    "review_length_statistics", "review_length_analysis", "sentiment_summary",
    "verified_purchase_breakdown", "verified_vs_nonverified", "helpfulness_by_review_length",
    "top_product_statistics", "top_products", "most_helpful_rows", "most_helpful_reviews",
    "processed_summary", "dataset_profile", "null_profile", "cleaning_audit",
    "rating_distribution", "high_ratings", "low_ratings", "length_by_rating",
    "month_analysis", "review_trends_month", "year_analysis", "review_trends_year",
    "review_trends_year_month", "sentiment_model_quality", "unparseable_lines",
}

RATING_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "total_reviews": reports.total_reviews,
    "average_rating": reports.average_rating,
    "rating_statistics": reports.rating_statistics,
    "rating_distribution": reports.rating_distribution,
    "high_ratings": reports.high_ratings,
    "low_ratings": reports.low_ratings,
    "verified_purchase_breakdown": reports.verified_purchase_breakdown,
    "helpful_vote_statistics": reports.helpful_vote_statistics,
    "product_analysis": lambda df: reports.product_analysis(df),
    "top_product_statistics": lambda df: topk.top_product_statistics(df),
    "most_helpful_rows": topk.most_helpful_rows,
    "review_length_statistics": reports.review_length_statistics,
    "length_by_rating": reports.length_by_rating,
    "year_analysis": reports.year_analysis,
    "month_analysis": reports.month_analysis,
    "sentiment_summary": reports.sentiment_summary,
    "processed_summary": topk.processed_summary,
}

PRODUCT_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "product_popularity": lambda df: reports.product_popularity(df),
    "product_performance": lambda df: reports.product_performance(df),
    "top_products": lambda df: topk.top_products(df),
    "most_helpful_reviews": topk.most_helpful_reviews,
    "verified_vs_nonverified": reports.verified_vs_nonverified,
    "review_trends_year": reports.review_trends_year,
    "review_trends_month": reports.review_trends_month,
    "review_trends_year_month": reports.review_trends_year_month,
    "review_length_analysis": reports.review_length_analysis,
    "helpfulness_by_review_length": reports.helpfulness_by_review_length,
}

# Result tables the findings read, and where the product stage stores them
# when metadata was attached.
FINDINGS_INPUTS = (
    "product_performance", "product_popularity", "top_products", "verified_vs_nonverified",
    "review_trends_year", "helpfulness_by_review_length", "review_length_analysis",
    "most_helpful_reviews",
)
ENRICHED_FOLDER = "enriched_reviews"


class Manifest:
    """Collects one row per stored result or skip."""

    def __init__(self):
        self.rows: list[tuple] = []

    def add(self, stage, result, status, rows=None, path=None, detail=None):
        self.rows.append((stage, result, status, rows, path, detail))

    def frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.rows, MANIFEST_SCHEMA)


def store_result(df: DataFrame, path: str, name: str, stage: str, manifest: Manifest) -> None:
    """Write one result as CSV and count the stored rows."""
    sinks.write_csv(df, path, single_file=name in BOUNDED)
    stored = sinks.read_csv(df.sparkSession, path, sinks.encode_nested_columns(df).schema)
    manifest.add(stage, name, "stored", stored.count(), path)


def _run_reports(
    reviews: DataFrame, table: dict, root: str, stage: str, manifest: Manifest, parallel: int = 4
) -> None:
    """Build and store every report of ``table``.

    Reports are independent jobs over the same stored input, so up to
    ``parallel`` of them are submitted at once from driver threads; Spark
    schedules their tasks side by side, which keeps executors busy while
    small reports finish. Manifest rows keep the table's order.
    """
    built: list[tuple[str, DataFrame | None, str | None]] = []
    for name, build in table.items():
        try:
            built.append((name, build(reviews), None))
        except MissingColumnsError as err:
            built.append((name, None, str(err)))

    def store(item) -> Manifest:
        name, result, _ = item
        local = Manifest()
        store_result(result, os.path.join(root, name), name, stage, local)
        return local

    todo = [item for item in built if item[1] is not None]
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        stored = dict(zip([item[0] for item in todo], pool.map(store, todo)))
    for name, result, reason in built:
        if result is None:
            manifest.add(stage, name, "skipped", detail=reason)
        else:
            manifest.rows.extend(stored[name].rows)


def run_cleaning(
    spark: SparkSession,
    raw: DataFrame,
    out_root: str,
    manifest: Manifest,
    jsonl: bool = False,
    columns: list[str] | None = None,
) -> str:
    """Stage one. Returns the path of the stored clean set (Parquet).

    ``columns`` narrows the stored set (after duplicates are judged on every
    input column).
    """
    stage = "cleaning"
    clean_path = os.path.join(out_root, "clean_reviews")
    clean, counts = cleaning.clean_and_count(raw)
    sinks.write_parquet(clean.select(*columns) if columns else clean, clean_path)
    manifest.add(stage, "clean_reviews", "stored", spark.read.parquet(clean_path).count(), clean_path)
    for name, table in (
        ("dataset_profile", cleaning.dataset_profile(raw)),
        ("null_profile", cleaning.null_profile(raw)),
        ("cleaning_audit", cleaning.observed_audit(spark, counts)),
    ):
        store_result(table, os.path.join(out_root, name), name, stage, manifest)
    if jsonl:
        jsonl_path = os.path.join(out_root, "clean_reviews_jsonl")
        sinks.write_jsonl(spark.read.parquet(clean_path), jsonl_path)
        manifest.add(stage, "clean_reviews_jsonl", "stored", None, jsonl_path)
    return clean_path


def run_file_ingest(
    spark: SparkSession, lines: DataFrame, out_root: str, manifest: Manifest, folder: str = "incoming"
) -> str:
    """Stage one for delivered files: keep the inbox files (failing when there
    are none), parse their lines, count unparseable ones, then clean, audit
    and store like raw reviews. Returns the path of the stored clean set."""
    chosen = review_files.require_files(review_files.select_inbox_files(lines, folder), f"{folder}/")
    parsed = review_files.parse_review_lines(chosen)
    clean_path = run_cleaning(
        spark, review_files.records(parsed), out_root, manifest, columns=list(CLEAN_COLUMNS)
    )
    path = os.path.join(out_root, "unparseable_lines")
    store_result(review_files.count_unparseable(parsed), path, "unparseable_lines", "cleaning", manifest)
    return clean_path


def run_enrichment(
    spark: SparkSession, clean: DataFrame, metadata_folder: str, out_root: str, manifest: Manifest
) -> DataFrame:
    """Attach whatever product metadata file lies in ``metadata_folder`` to the clean reviews and store the result.

    The manifest says which file was used. Without one it records a skip, and all metadata columns stay null.
    """
    stage, name = "enrichment", "product_metadata"
    path = metadata_files.find_metadata_file(spark, metadata_folder)
    if path is None:
        products = spark.createDataFrame([], PRODUCT_SCHEMA)
        manifest.add(stage, name, "skipped", detail=f"none of {', '.join(metadata_files.CANDIDATES)} in {metadata_folder}")
    else:
        products = metadata_files.read_metadata_file(spark, path)
        manifest.add(stage, name, "used", path=path)
    enriched = os.path.join(out_root, "enriched_reviews")
    sinks.write_parquet(enrich.enrich_with_metadata(clean, products), enriched)
    manifest.add(stage, "enriched_reviews", "stored", path=enriched)
    return spark.read.parquet(enriched)


def run_rating_reports(spark: SparkSession, clean_path: str, out_root: str, manifest: Manifest) -> None:
    """Stage two over the stored clean set."""
    clean = spark.read.parquet(clean_path)
    _run_reports(clean, RATING_REPORTS, os.path.join(out_root, "rating_reports"), "rating_reports", manifest)


def run_product_reports(
    spark: SparkSession,
    clean_path: str,
    products: DataFrame | None,
    out_root: str,
    manifest: Manifest,
    summary_path: str | None = None,
) -> None:
    """Stage three over the stored clean set (or, opt-in, the summary extract).

    With metadata, the enriched review set is stored and the results go to
    the enriched-output folder; without, the skip is recorded and results go
    to the output root.
    """
    stage = "product_reports"
    log = saved_results.LoadLog()
    reviews = saved_results.read_report_input(
        spark, clean_path, summary_path or os.path.join(out_root, "missing"), log,
        allow_fallback=summary_path is not None,
    )
    for table, reason in log.skipped:
        manifest.add(stage, table, "fallback", detail=reason)
    root = out_root
    if products is None:
        manifest.add(stage, "enrich_with_metadata", "skipped", detail="no product metadata")
    elif "parent_asin" not in reviews.columns:
        manifest.add(stage, "enrich_with_metadata", "skipped", detail="reviews have no parent_asin")
    else:
        root = os.path.join(out_root, ENRICHED_FOLDER)
        enriched_path = os.path.join(root, "reviews")
        sinks.write_parquet(enrich.enrich_with_metadata(reviews, products), enriched_path)
        manifest.add(stage, "enrich_with_metadata", "stored", None, enriched_path)
        for name, build in (
            ("category_performance", enrich.category_performance),
            ("reviews_without_metadata", enrich.reviews_without_metadata),
        ):
            store_result(build(reviews, products), os.path.join(root, name), name, stage, manifest)
    prepared = features.prepare_report_input(reviews)
    _run_reports(prepared, PRODUCT_REPORTS, root, stage, manifest)


def run_findings(spark: SparkSession, results_root: str, out_root: str, manifest: Manifest) -> DataFrame:
    """Stage four: findings over saved result tables; returns the findings."""
    log = saved_results.LoadLog()
    loaded = {
        name: saved_results.load_saved_result(spark, results_root, name, log, folders=(ENRICHED_FOLDER,))
        for name in FINDINGS_INPUTS
    }
    table = findings.findings_table(spark, loaded, log.used, log.skipped)
    path = os.path.join(out_root, "findings")
    store_result(table, path, "findings", "findings", manifest)
    return sinks.read_csv(spark, path, findings.FINDINGS_SCHEMA)


def run_full_report(
    spark: SparkSession, raw: DataFrame, products: DataFrame | None, out_root: str
) -> DataFrame:
    """Clean, enrich, run every report whose columns exist, then the findings.

    Returns the manifest of everything stored or skipped.
    """
    manifest = Manifest()
    clean_path = run_cleaning(spark, raw, out_root, manifest)
    run_rating_reports(spark, clean_path, out_root, manifest)
    run_product_reports(spark, clean_path, products, out_root, manifest)
    run_findings(spark, out_root, out_root, manifest)
    return manifest.frame(spark)
