"""Figures per product that are brought up to date from new reviews alone.

Counts and sums are stored, not means, so old and new reviews together give
exactly the means that all reviews would give.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.columns import round_half_up
from reviewlens.sources import sinks
from reviewlens.sources.published import PublishedTables

TABLE = "product_figures"
_SUMS = ("review_count", "rating_sum", "votes_sum")


def product_sums(clean: DataFrame) -> DataFrame:
    """Reviews, ratings and helpful votes added up for every ``asin``, null being a product of its own."""
    return clean.groupBy("asin").agg(
        F.count(F.lit(1)).alias("review_count"), F.sum("rating").alias("rating_sum"), F.sum("helpful_vote").alias("votes_sum")
    )


def start_product_figures(tables: PublishedTables, clean: DataFrame) -> None:
    """Publish the figures of a clean review set."""
    tables.replace(TABLE, lambda folder: sinks.write_parquet(product_sums(clean), folder))


def update_product_figures(tables: PublishedTables, new: DataFrame) -> DataFrame:
    """Add new clean reviews to the stored figures; returns the products they changed, before and after."""
    before = tables.current()
    stored, added = tables.read(TABLE, before), product_sums(new)
    both = stored.unionByName(added).groupBy("asin").agg(*[F.sum(c).alias(c) for c in _SUMS])
    folder = tables.new_folder(TABLE)
    sinks.write_parquet(both, folder)
    tables.publish({TABLE: [folder]}, before)

    old = stored.select(*[F.col(c).alias(f"old_{c}") for c in ("asin", *_SUMS)])
    changed = added.join(old, F.col("asin").eqNullSafe(F.col("old_asin")), "left")
    count_before = F.coalesce("old_review_count", F.lit(0))

    def means(total: str) -> tuple[Column, Column]:
        old_total = F.coalesce(f"old_{total}", F.lit(0))
        after = (old_total + F.col(total)) / (count_before + F.col("review_count"))
        return round_half_up(F.col(f"old_{total}") / F.col("old_review_count"), 2), round_half_up(after, 2)

    (rating_before, rating_after), (votes_before, votes_after) = means("rating_sum"), means("votes_sum")
    return changed.select(
        "asin",
        count_before.alias("review_count_before"),
        (count_before + F.col("review_count")).alias("review_count_after"),
        rating_before.alias("average_rating_before"),
        rating_after.alias("average_rating_after"),
        votes_before.alias("average_helpful_votes_before"),
        votes_after.alias("average_helpful_votes_after"),
    )
