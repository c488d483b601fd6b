"""Clean reviews as a SQL view, and questions asked of it in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reviewlens.operators.reports import calendar

VIEW = "reviews"

# Of the reviewers who started in a year, how many wrote in each later year.
RETENTION = f"""
WITH active AS (
  SELECT DISTINCT user_id, year FROM {VIEW} WHERE user_id IS NOT NULL AND year IS NOT NULL
),
started AS (SELECT user_id, min(year) AS first_year FROM active GROUP BY user_id),
cohorts AS (SELECT first_year, count(*) AS reviewers FROM started GROUP BY first_year)
SELECT first_year, year, count(*) AS reviewer_count, count(*) / first(reviewers) AS retained_share
FROM active JOIN started USING (user_id) JOIN cohorts USING (first_year)
GROUP BY first_year, year
"""


def register_reviews(clean: DataFrame, name: str = VIEW) -> None:
    """Expose the clean reviews, with ``year`` and ``month``, as a session view."""
    if "year" not in clean.columns:
        year, month = calendar(clean)
        clean = clean.withColumns({"year": year, "month": month})
    clean.createOrReplaceTempView(name)


def reviewer_retention(clean: DataFrame) -> DataFrame:
    """Reviewers active per first year and year, and their share of all who started in that year."""
    register_reviews(clean)
    return clean.sparkSession.sql(RETENTION)
