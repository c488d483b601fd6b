"""Attaching product metadata to reviews.

Metadata rows that are exact copies count once. A parent product id must then
be unique; two different rows for one id make the job fail when it runs
(``raise_error``), instead of silently multiplying reviews. Deduplication and
the uniqueness check share one shuffle on the product id: each id's distinct
versions are collected with map-side combining, so a product scraped many
times costs one entry per task.

The review-to-metadata join is left to the planner: adaptive execution
broadcasts the metadata when its measured size allows and otherwise uses a
sort-merge join whose skewed partitions (a very popular product) it splits.
Reviews with no product id never enter the join. Reports that only need group
totals aggregate the reviews per product first and join those totals, so the
join carries one row per product instead of one per review.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.columns import customer_type, review_count, round_half_up

META_KEY = "parent_asin"


def metadata_columns(products: DataFrame, clashing=("title",)) -> dict[str, str]:
    """Output name for each metadata column but the key; clashing names get
    a ``product_`` prefix."""
    return {
        c: (f"product_{c}" if c in clashing else c) for c in products.columns if c != META_KEY
    }


def unique_metadata(products: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per parent product id with ``columns`` (default all), failing on conflicting copies.

    Copies are compared by a digest of all columns, so only the wanted ones
    are shuffled and no product's copies are gathered.
    """
    others = [c for c in products.columns if c != META_KEY]
    digest = F.sha2(F.to_json(F.struct(*others), {"ignoreNullFields": "false"}), 256)
    copies = products.select(META_KEY, digest.alias("__digest"), F.struct(*(columns or others)).alias("__row"))
    checked = copies.groupBy(META_KEY).agg(
        F.min("__digest").alias("__least"), F.max("__digest").alias("__most"), F.any_value("__row").alias("__row")
    )
    conflict = F.concat(F.lit("conflicting metadata rows for parent_asin "), F.col(META_KEY))
    meta = F.when(F.col("__least") != F.col("__most"), F.raise_error(conflict)).otherwise(F.col("__row"))
    return checked.select(META_KEY, meta.alias("__meta")).select(META_KEY, "__meta.*")


def enrich_with_metadata(clean: DataFrame, products: DataFrame) -> DataFrame:
    """Every clean review with its product's metadata columns (null when the
    product id is null or has no metadata row).

    Reviews without a product id cannot match. They get join keys spread by
    their content, so that they don't all land in one shuffle partition.
    """
    names = metadata_columns(products, clashing=clean.columns)
    meta = unique_metadata(products).select(
        F.col(META_KEY).alias("__product"), *[F.col(c).alias(n) for c, n in names.items()]
    )
    content = [c for c in ("user_id", "timestamp", "asin", "text") if c in clean.columns]
    spread = F.coalesce(META_KEY, F.concat(F.lit("\u0000"), F.xxhash64(*content).cast("string")))
    matches = (F.col("__key") == F.col("__product")) & F.col(META_KEY).isNotNull()
    return clean.withColumn("__key", spread).join(meta, matches, "left").select(*clean.columns, *names.values())


def category_bestsellers(clean: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-reviewed products of every store category, with name and mean rating.

    Category names that differ in case or outer spaces are one category;
    products without metadata or category share the null one. Reviews are
    counted per product before they meet the metadata.
    """
    per_product = clean.where(F.col(META_KEY).isNotNull()).groupBy(META_KEY).agg(
        review_count(), round_half_up(F.avg("rating"), 2).alias("average_rating")
    )
    meta = unique_metadata(products, ["main_category", "title"])
    ranked = per_product.join(meta, META_KEY, "left").withColumn(
        "category", F.lower(F.trim("main_category"))
    )
    order = Window.partitionBy("category").orderBy(F.desc("review_count"), META_KEY)
    return (
        ranked.withColumn("position", F.row_number().over(order))
        .where(F.col("position") <= k)
        .select("category", "position", META_KEY, F.col("title").alias("product_title"), "review_count", "average_rating")
    )


def catalog_rating_check(clean: DataFrame, products: DataFrame) -> DataFrame:
    """Every catalog product's own rating beside the mean rating of its reviews, and the gap.

    Products without reviews have a count of 0 and no mean; a gap needs both ratings.
    """
    per_product = clean.groupBy(META_KEY).agg(
        review_count(), round_half_up(F.avg("rating"), 2).alias("average_rating")
    )
    catalog = unique_metadata(products, ["average_rating", "rating_number"]).select(
        META_KEY, F.col("average_rating").alias("catalog_rating"), F.col("rating_number").alias("catalog_rating_number")
    )
    gap = F.when(~F.isnan("catalog_rating"), round_half_up(F.col("average_rating") - F.col("catalog_rating"), 2))
    return catalog.join(per_product, META_KEY, "left").select(
        META_KEY,
        "catalog_rating",
        "catalog_rating_number",
        F.coalesce("review_count", F.lit(0)).cast("bigint").alias("review_count"),
        "average_rating",
        gap.alias("rating_gap"),
    )


def reviews_without_metadata(clean: DataFrame, products: DataFrame) -> DataFrame:
    """Clean reviews per parent product id that has no metadata row.

    Reviews are counted per id before the anti-join, so only one row per
    product meets the metadata keys.
    """
    per_parent = clean.groupBy(META_KEY).agg(review_count())
    known = products.select(META_KEY).where(F.col(META_KEY).isNotNull()).distinct()
    return per_parent.join(known, on=META_KEY, how="left_anti").orderBy(
        F.desc("review_count"), F.asc_nulls_first(META_KEY)
    )


def category_performance(clean: DataFrame, products: DataFrame) -> DataFrame:
    """Count, mean rating and mean helpful votes per metadata main category.

    Reviews without metadata and products without a category form the null
    group. Sums and counts are exact, so totals per product combine into the
    same means as averaging every enriched review.
    """
    per_parent = clean.groupBy(META_KEY).agg(
        review_count(),
        F.sum("rating").alias("rating_sum"),
        F.count("rating").alias("rating_n"),
        F.sum("helpful_vote").alias("votes_sum"),
        F.count("helpful_vote").alias("votes_n"),
    )
    meta = unique_metadata(products, ["main_category"])
    joined = per_parent.join(meta, on=META_KEY, how="left")
    return (
        joined.groupBy("main_category")
        .agg(
            F.sum("review_count").alias("review_count"),
            round_half_up(F.sum("rating_sum") / F.sum("rating_n"), 2).alias("average_rating"),
            round_half_up(F.sum("votes_sum") / F.sum("votes_n"), 2).alias("average_helpful_votes"),
        )
        .orderBy(F.desc("review_count"), F.asc_nulls_first("main_category"))
    )


CUBE_DIMENSIONS = ("category", "year", "customer_type")


def review_cube(clean: DataFrame, products: DataFrame) -> DataFrame:
    """Review figures for every combination of store category, year and purchase type, with all subtotals.

    A dimension that a subtotal leaves out is null and flagged. Numbers of different
    products and reviewers can't be added up from finer groups, so each is
    counted from its own distinct pairs; all else comes from one small table of sums.
    """
    meta = unique_metadata(products, ["main_category"])
    rows = clean.join(meta, META_KEY, "left").select(
        F.lower(F.trim("main_category")).alias("category"),
        F.col("review_year").alias("year"),
        customer_type("verified_purchase").alias("customer_type"),
        META_KEY, "user_id", "rating", "helpful_vote",
    )
    sums = rows.groupBy(*CUBE_DIMENSIONS).agg(
        review_count(), F.sum("rating").alias("ratings"), F.sum("helpful_vote").alias("votes")
    )
    totals = [F.sum(c).alias(c) for c in ("review_count", "ratings", "votes")]

    def cube(table: DataFrame, *measures: Column) -> DataFrame:
        return table.cube(*CUBE_DIMENSIONS).agg(F.grouping_id().alias("left_out"), *measures)

    parts = cube(sums, *totals)
    for column, name in ((META_KEY, "product_count"), ("user_id", "reviewer_count")):
        pairs = rows.where(F.col(column).isNotNull()).select(*CUBE_DIMENSIONS, column).distinct()
        parts = parts.unionByName(cube(pairs, F.count_distinct(column).alias(name)), allowMissingColumns=True)
    measures = ("review_count", "ratings", "votes", "product_count", "reviewer_count")
    whole = parts.groupBy(*CUBE_DIMENSIONS, "left_out").agg(*[F.max(m).alias(m) for m in measures])
    flags = ("all_categories", "all_years", "all_customer_types")
    return whole.select(
        *CUBE_DIMENSIONS,
        *[(F.col("left_out").bitwiseAND(4 >> i) != 0).alias(flag) for i, flag in enumerate(flags)],
        "review_count",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("product_count", "reviewer_count")],
        round_half_up(F.col("ratings") / F.col("review_count"), 2).alias("average_rating"),
        round_half_up(F.col("votes") / F.col("review_count"), 2).alias("average_helpful_votes"),
    )
