"""Findings over saved result tables.

Each finding reads one small result table (a top-k list or a per-bucket
report), matches its columns by alias and converts numeric text, so it works
on tables read back from CSV as well as on results passed in directly. The
windows below run over those bounded tables only (at most a few dozen rows),
never over review data.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.functions.columns import category_order
from reviewlens.sources.saved_results import ALIASES, conform_columns

HEADLINE_PRODUCTS = 3

FINDINGS_SCHEMA = T.StructType(
    [
        T.StructField("analysis", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("detail", T.StringType()),
    ]
)


def leading_products(products: DataFrame, k: int = 10, headline: int = HEADLINE_PRODUCTS) -> DataFrame:
    """The k most-reviewed products; the first ``headline`` are the headline.

    Rows whose count is not a number are dropped. Ties go to the smaller
    product id, null first.
    """
    t = conform_columns(products, ["product_id", "review_count"], numeric_columns=["review_count"])
    t = t.where(F.col("review_count").isNotNull()).select(
        F.col("product_id").cast("string"), F.col("review_count").cast("bigint")
    )
    order = [F.desc("review_count"), F.asc_nulls_first("product_id")]
    top = t.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order))
    return top.select("product_id", "review_count", (rank <= headline).alias("headline")).orderBy(*order)


def verified_comparison(purchase_types: DataFrame) -> DataFrame:
    """Count and mean rating per purchase type.

    A row without a numeric count is dropped; a missing or non-numeric mean
    leaves only that value null.
    """
    spec = {
        "customer_type": ALIASES["customer_type"],
        "review_count": ALIASES["review_count"],
        "average_rating": ALIASES["average_rating"] + ("rating",),
    }
    t = conform_columns(purchase_types, spec, numeric_columns=["review_count", "average_rating"])
    rating = F.col("average_rating") if "average_rating" in t.columns else F.lit(None)
    return t.where(F.col("review_count").isNotNull()).select(
        F.col("customer_type").cast("string"),
        F.col("review_count").cast("bigint"),
        rating.cast("double").alias("average_rating"),
    )


def yearly_peak(trends_year: DataFrame) -> DataFrame:
    """First and last year, and the busiest year (earliest on ties).

    Rows without a numeric year and count are dropped; no row remains when
    nothing is left.
    """
    t = conform_columns(trends_year, ["year", "review_count"], numeric_columns=["year", "review_count"])
    t = t.where(F.col("year").isNotNull() & F.col("review_count").isNotNull())
    stats = t.agg(
        F.min("year").cast("int").alias("first_year"),
        F.max("year").cast("int").alias("last_year"),
        F.min_by("year", F.struct(-F.col("review_count"), F.col("year"))).cast("int").alias("peak_year"),
        F.max("review_count").cast("bigint").alias("peak_count"),
    )
    return stats.where(F.col("first_year").isNotNull())


def ordered_length_buckets(buckets: DataFrame) -> DataFrame:
    """The per-bucket report ordered shortest to longest, unknown labels last."""
    return buckets.withColumn("category_order", category_order("review_length_category")).orderBy(
        F.asc_nulls_last("category_order"), F.asc("review_length_category")
    )


def most_helpful_length_bucket(buckets: DataFrame) -> DataFrame:
    """The bucket with the highest mean helpful votes (shortest on ties)."""
    t = conform_columns(
        buckets,
        ["review_length_category", "average_helpful_votes"],
        numeric_columns=["average_helpful_votes"],
    )
    return (
        t.where(F.col("average_helpful_votes").isNotNull())
        .withColumn("category_order", category_order("review_length_category"))
        .orderBy(F.desc("average_helpful_votes"), F.asc_nulls_last("category_order"))
        .limit(1)
        .select(F.col("review_length_category").cast("string"), "average_helpful_votes")
    )


def length_headline(analysis: DataFrame) -> DataFrame:
    """One row: the length-to-votes correlation and the mean review length,
    each null when absent or not a number."""
    t = conform_columns(
        analysis,
        ["length_helpfulness_correlation", "average_review_length"],
        numeric_columns=["length_helpfulness_correlation", "average_review_length"],
    )
    measures = []
    for name in ("length_helpfulness_correlation", "average_review_length"):
        value = F.first(name, ignorenulls=True) if name in t.columns else F.lit(None)
        measures.append(value.cast("double").alias(name))
    return t.agg(*measures)


def helpful_rating_distribution(most_helpful: DataFrame) -> DataFrame:
    """Rating spread among the most helpful reviews (not the whole data).

    One row per rating with its count, the number of rows with a rating, and
    whether it is the modal rating (the lowest on ties).
    """
    t = conform_columns(most_helpful, ["rating"], numeric_columns=["rating"])
    counts = t.where(F.col("rating").isNotNull()).groupBy("rating").agg(
        F.count(F.lit(1)).alias("review_count")
    )
    whole = Window.partitionBy()
    modal = Window.orderBy(F.desc("review_count"), F.asc("rating"))
    return counts.select(
        F.col("rating").cast("double"),
        "review_count",
        F.sum("review_count").over(whole).cast("bigint").alias("subset_size"),
        (F.row_number().over(modal) == 1).alias("is_mode"),
    )


def _rows(analysis: str, df: DataFrame, metric_cols: dict[str, str], label: str | None) -> DataFrame:
    """Unpivot a finding into the long findings layout."""
    structs = [
        F.struct(
            F.lit(analysis).alias("analysis"),
            F.lit(metric).alias("metric"),
            (F.col(label).cast("string") if label else F.lit(None).cast("string")).alias("label"),
            F.col(col).cast("double").alias("value"),
            F.lit("ok").alias("status"),
            F.lit(None).cast("string").alias("detail"),
        )
        for metric, col in metric_cols.items()
    ]
    return df.select(F.inline(F.array(*structs)))


def headline_findings(spark: SparkSession, results: dict[str, DataFrame | None]) -> DataFrame:
    """The headline numbers of whatever result tables there are, with a reason for each analysis that can't run.

    ``results`` maps names of result tables to loaded tables or None. Each
    analysis takes the first of its tables that has the columns it needs and
    gives at least one number. Otherwise it gives one row with status
    ``skipped`` and the reasons; the others go on.
    """

    def products(t: DataFrame) -> list[tuple]:
        top = leading_products(t).where("headline").collect()
        return [("review_count", r.product_id, r.review_count) for r in top]

    def purchases(t: DataFrame) -> list[tuple]:
        measures = ("review_count", "average_rating")
        return [(m, r.customer_type, r[m]) for r in verified_comparison(t).collect() for m in measures]

    def years(t: DataFrame) -> list[tuple]:
        return [(m, None, v) for r in yearly_peak(t).collect() for m, v in r.asDict().items()]

    def best_length(t: DataFrame) -> list[tuple]:
        best = most_helpful_length_bucket(t).collect()
        return [("average_helpful_votes", r.review_length_category, r.average_helpful_votes) for r in best]

    def lengths(t: DataFrame) -> list[tuple]:
        return [(m, None, v) for r in length_headline(t).collect() for m, v in r.asDict().items()]

    def ratings(t: DataFrame) -> list[tuple]:
        return [("most_common_rating", None, r.rating) for r in helpful_rating_distribution(t).where("is_mode").collect()]

    product_tables = ("product_performance", "product_popularity", "top_products")
    # Every analysis with its parts; a part names the tables it can use, best first.
    analyses = {
        "products": [(product_tables, products)],
        "verified_purchases": [(("verified_vs_nonverified",), purchases)],
        "yearly_trends": [(("review_trends_year",), years)],
        "review_length": [(("helpfulness_by_review_length",), best_length), (("review_length_analysis",), lengths)],
        "rating_distribution": [(("most_helpful_reviews",), ratings)],
    }
    rows: list[tuple] = []
    for analysis, parts in analyses.items():
        found, reasons = [], []
        for names, build in parts:
            for name in names:
                if results.get(name) is None:
                    reasons.append(f"{name} is not available")
                    continue
                try:
                    numbers = [n for n in build(results[name]) if n[2] is not None]
                except AnalysisException:
                    reasons.append(f"{name} lacks a column; it has {', '.join(results[name].columns)}")
                    continue
                if numbers:
                    found += numbers
                    break
                reasons.append(f"{name} holds no number")
        rows += [(analysis, metric, label, float(value), "ok", None) for metric, label, value in found]
        if not found:
            rows.append((analysis, None, None, None, "skipped", "; ".join(reasons)))
    return spark.createDataFrame(rows, FINDINGS_SCHEMA).withColumnRenamed("detail", "reason")


def findings_table(
    spark: SparkSession,
    results: dict[str, DataFrame | None],
    used: list[tuple[str, str]],
    skipped: list[tuple[str, str]],
) -> DataFrame:
    """Gather every finding into one long table with inputs and skips.

    ``results`` maps result-table names to loaded tables (None when the
    table could not be loaded). A missing input skips only the findings that
    need it.
    """
    parts: list[DataFrame] = []
    notes = [("input", "used", t, None, "used", p) for t, p in used]
    notes += [("input", "skipped", t, None, "skipped", r) for t, r in skipped]

    def attempt(analysis: str, name: str, build: Callable[[DataFrame], list[DataFrame]]) -> bool:
        """Add the finding, or the reason why its table can't give it."""
        if results.get(name) is None:
            notes.append((analysis, "skipped", name, None, "skipped", f"{name} is not available"))
            return False
        try:
            found = build(results[name])
        except AnalysisException:
            columns = ", ".join(results[name].columns)
            notes.append((analysis, "skipped", name, None, "skipped", f"{name} lacks a column; it has {columns}"))
            return False
        parts.extend(found)
        return True

    def rows(analysis: str, df: DataFrame, measures: Sequence[str], label: str | None) -> DataFrame:
        return _rows(analysis, df, {m: m for m in measures}, label)

    def products(t: DataFrame) -> list[DataFrame]:
        return [rows("leading_products", leading_products(t), ["review_count"], "product_id")]

    def purchases(t: DataFrame) -> list[DataFrame]:
        measures = ["review_count", "average_rating"]
        return [rows("verified_comparison", verified_comparison(t), measures, "customer_type")]

    def years(t: DataFrame) -> list[DataFrame]:
        return [rows("yearly_peak", yearly_peak(t), ["first_year", "last_year", "peak_year", "peak_count"], None)]

    def lengths(t: DataFrame) -> list[DataFrame]:
        numbers, label = ["review_count", "average_helpful_votes", "average_rating"], "review_length_category"
        ordered = ordered_length_buckets(conform_columns(t, [label, *numbers], numeric_columns=numbers))
        best = most_helpful_length_bucket(t)
        return [
            rows("ordered_length_buckets", ordered, numbers, label),
            rows("most_helpful_length_bucket", best, ["average_helpful_votes"], label),
        ]

    def headline(t: DataFrame) -> list[DataFrame]:
        measures = ["length_helpfulness_correlation", "average_review_length"]
        return [rows("length_headline", length_headline(t), measures, None)]

    def ratings(t: DataFrame) -> list[DataFrame]:
        spread = helpful_rating_distribution(t)
        common = spread.where("is_mode").select(F.col("rating").alias("most_common_rating"))
        return [
            rows("helpful_rating_distribution", spread, ["review_count", "subset_size"], "rating"),
            rows("helpful_rating_distribution", common, ["most_common_rating"], None),
        ]

    # The first product table that can be used; those before it leave their reason.
    any(attempt("leading_products", n, products) for n in ("product_performance", "product_popularity", "top_products"))
    attempt("verified_comparison", "verified_vs_nonverified", purchases)
    attempt("yearly_peak", "review_trends_year", years)
    attempt("length_buckets", "helpfulness_by_review_length", lengths)
    attempt("length_headline", "review_length_analysis", headline)
    attempt("helpful_rating_distribution", "most_helpful_reviews", ratings)

    out = spark.createDataFrame(notes, FINDINGS_SCHEMA)
    for p in parts:
        out = out.unionByName(p)
    return out
