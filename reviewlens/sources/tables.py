"""Reading the stored tables.

Tables are Parquet, one folder or file per table under a base folder. Parquet
gives column pruning and filter pushdown, so a report that needs only
``rating`` never reads review text.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_optional_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame | None:
    """Table ``name``, or None when it is not stored."""
    try:
        df = read_table(spark, base_dir, name)
        df.columns
        return df
    except AnalysisException:
        return None


def read_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw review records."""
    return read_table(spark, base_dir, "reviews")


def read_review_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered review files as rows of (file_name, line_number, line, arrived_at)."""
    return read_table(spark, base_dir, "review_lines")


def read_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product metadata, one row per parent product (copies possible)."""
    return read_table(spark, base_dir, "products")
