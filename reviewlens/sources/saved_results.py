"""Loading saved result tables and the report stage's input.

The findings stage reads result tables saved by earlier stages. A table may
lie in more than one place (the enriched-output folder first, then the plain
one); the first candidate that exists and reads is used, and a table that
cannot be found is a recorded skip, not a failure. Headers are matched to
canonical names by alias, ignoring case and outer spaces, and numeric text
becomes numbers.

The product report stage prefers the stored clean set. When there is none it
can fall back to the processed-summary extract, which covers at most the
extract's row cap; the fallback is recorded so a reader knows.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.schema import SUMMARY_SCHEMA
from reviewlens.sources import sinks

# Canonical result columns and the header names they may be saved under, in
# priority order.
ALIASES = {
    "product_id": ("asin", "product_id", "product", "parent_asin"),
    "review_count": ("review_count", "count"),
    "customer_type": ("customer_type", "purchase_type", "verified_purchase"),
    "average_rating": ("average_rating", "avg_rating"),
    "year": ("year",),
    "review_length_category": ("review_length_category", "length_category"),
    "average_helpful_votes": ("average_helpful_votes", "avg_helpful_votes"),
    "length_helpfulness_correlation": (
        "length_helpfulness_correlation",
        "review_length_helpfulness_correlation",
    ),
    "average_review_length": ("average_review_length", "avg_review_length"),
    "rating": ("rating", "overall"),
}


@dataclass
class LoadLog:
    """Inputs used and analyses skipped, with reasons."""

    used: list[tuple[str, str]] = field(default_factory=list)
    skipped: list[tuple[str, str]] = field(default_factory=list)

    def use(self, table: str, path: str) -> None:
        self.used.append((table, path))

    def skip(self, table: str, reason: str) -> None:
        self.skipped.append((table, reason))


def find_column(df: DataFrame, *aliases: str) -> str | None:
    """The first column whose name matches an alias, ignoring case and
    outer spaces; None if none does."""
    by_name = {}
    for c in df.columns:
        by_name.setdefault(c.strip().lower(), c)
    for a in aliases:
        hit = by_name.get(a.strip().lower())
        if hit is not None:
            return hit
    return None


def numeric(c: Column) -> Column:
    """Numbers from numbers or numeric text; anything else (NaN too) is null."""
    d = c.cast("string").try_cast("double")
    return F.when(~F.isnan(d), d)


def conform_columns(
    df: DataFrame, wanted: dict[str, tuple[str, ...]] | list[str], numeric_columns=()
) -> DataFrame:
    """Select the wanted canonical columns found in ``df`` under any alias.

    ``wanted`` is a list of canonical names (aliases from :data:`ALIASES`) or
    a mapping to explicit aliases. Missing columns are left out. Columns in
    ``numeric_columns`` are converted to doubles.
    """
    spec = wanted if isinstance(wanted, dict) else {w: ALIASES.get(w, (w,)) for w in wanted}
    cols = []
    for canonical, aliases in spec.items():
        found = find_column(df, *aliases)
        if found is None:
            continue
        c = F.col(f"`{found}`")
        cols.append((numeric(c) if canonical in numeric_columns else c).alias(canonical))
    return df.select(*cols)


def _readable(spark: SparkSession, path: str, schema) -> DataFrame | None:
    try:
        df = sinks.read_csv(spark, path, schema)
        df.columns  # resolve the relation: a missing or empty folder fails here
        return df
    except AnalysisException:
        return None


def load_saved_result(
    spark: SparkSession,
    root: str,
    table: str,
    log: LoadLog,
    folders=("enriched_reviews",),
    schema: T.StructType | str | None = None,
) -> DataFrame | None:
    """The first readable copy of saved result ``table`` under ``root``.

    Candidates are ``<root>/<folder>/<table>`` for each of ``folders``, then
    ``<root>/<table>``. The used path, or a skip with its reason, goes to
    ``log``; None is returned when no candidate reads.
    """
    candidates = [os.path.join(root, f, table) for f in folders] + [os.path.join(root, table)]
    for path in candidates:
        df = _readable(spark, path, schema)
        if df is not None:
            log.use(table, path)
            return df
    log.skip(table, f"no readable copy of {table} in " + ", ".join(candidates))
    return None


class NoReportInputError(FileNotFoundError):
    """Neither a clean review set nor a processed summary exists."""


def read_report_input(
    spark: SparkSession, clean_path: str, summary_path: str, log: LoadLog, allow_fallback: bool = True
) -> DataFrame:
    """The stored clean set, or else the processed summary extract.

    The fallback is opt-in and recorded in ``log``; reports over it cover at
    most the extract's rows.
    """
    try:
        df = spark.read.parquet(clean_path)
        df.columns
        log.use("clean_reviews", clean_path)
        return df
    except AnalysisException:
        pass
    if allow_fallback:
        summary = _readable(spark, summary_path, SUMMARY_SCHEMA)
        if summary is not None:
            log.use("processed_summary", summary_path)
            log.skip("clean_reviews", "no clean review set; reports use the processed summary extract")
            return summary
    raise NoReportInputError(f"neither {clean_path} nor {summary_path} exists")
