"""Reference SQL for the report jobs, written for DuckDB.

Each constant states, independently of Spark, what the job of the same name
returns over the ``reviews`` and ``products`` tables registered as views. The
test suite runs both and compares them.

DuckDB differs from Spark in a few places, which the SQL spells out:

* ``trim(text, ' ')`` strips only U+0020, as Spark's ``trim`` does;
* ascending tie-breaks say ``NULLS FIRST`` (Spark's default);
* a mean rounded half away from zero to 2 places is written with ``floor``
  on the exact fraction, because DuckDB's ``round`` on doubles differs on
  halves; the values averaged here are whole or half numbers, so
  ``200 * sum`` is whole and the formula is exact;
* a NaN correlation becomes null;
* the rating range also says ``NOT isnan(rating)``: DuckDB's ``BETWEEN``
  lets NaN through, while in Spark NaN fails the range.
"""

from __future__ import annotations


def _mean(x: str, places: int = 2) -> str:
    """Mean of x rounded half away from zero, for whole or half-unit x."""
    scale = 10 ** places
    s, c = f"sum({x})", f"count({x})"
    return (
        f"CAST(sign({s}) * floor(({2 * scale} * abs({s}) + {c}) / (2.0 * {c})) / {scale}.0 AS DOUBLE)"
    )


def _ratio(num: str, den: str, places: int = 4) -> str:
    """num / den (both non-negative whole) rounded half up."""
    scale = 10 ** places
    return f"CAST(floor(({2 * scale} * ({num}) + ({den})) / (2.0 * ({den}))) / {scale}.0 AS DOUBLE)"


# Clean reviews: distinct raw rows, valid rating, votes filled, non-blank text,
# plus length, whole-second time and UTC calendar parts.
CLEAN_REVIEWS_CTE = """
distinct_reviews AS (SELECT DISTINCT * FROM reviews),
clean AS (
  SELECT asin, parent_asin, rating, title, text, "timestamp", user_id,
         coalesce(helpful_vote, 0) AS helpful_vote, verified_purchase, images,
         CAST(length(text) AS INTEGER) AS review_length,
         epoch_ms(("timestamp" // 1000) * 1000) AS review_date,
         CAST(year(epoch_ms(("timestamp" // 1000) * 1000)) AS INTEGER) AS review_year,
         CAST(month(epoch_ms(("timestamp" // 1000) * 1000)) AS INTEGER) AS review_month
  FROM distinct_reviews
  WHERE (rating >= 1 AND rating <= 5 AND NOT isnan(rating)) AND trim(text, ' ') <> ''
)"""


def _over_clean(body: str) -> str:
    return f"WITH {CLEAN_REVIEWS_CTE}\n{body}"


CLEAN_REVIEWS_SQL = _over_clean("SELECT * FROM clean")

DROP_DUPLICATE_REVIEWS_SQL = "SELECT DISTINCT * FROM reviews"

CLEANING_AUDIT_SQL = """
WITH raw AS (SELECT count(*) AS n FROM reviews),
d AS (SELECT * FROM (SELECT DISTINCT * FROM reviews)),
counts AS (
  SELECT (SELECT n FROM raw) AS rows_in,
         count(*) AS rows_distinct,
         count(*) FILTER (WHERE (rating >= 1 AND rating <= 5 AND NOT isnan(rating))) AS rows_rated,
         count(*) FILTER (WHERE (rating >= 1 AND rating <= 5 AND NOT isnan(rating)) AND trim(text, ' ') <> '') AS rows_clean
  FROM d
)
SELECT 'duplicates' AS step, 1 AS step_order, CAST(rows_in AS BIGINT) AS rows_before,
       CAST(rows_distinct AS BIGINT) AS rows_after, CAST(rows_in - rows_distinct AS BIGINT) AS rows_removed FROM counts
UNION ALL
SELECT 'rating', 2, rows_distinct, rows_rated, rows_distinct - rows_rated FROM counts
UNION ALL
SELECT 'text', 3, rows_rated, rows_clean, rows_rated - rows_clean FROM counts
"""

NULL_PROFILE_SQL = """
SELECT count(*) FILTER (WHERE asin IS NULL) AS asin,
       count(*) FILTER (WHERE parent_asin IS NULL) AS parent_asin,
       count(*) FILTER (WHERE rating IS NULL) AS rating,
       count(*) FILTER (WHERE title IS NULL) AS title,
       count(*) FILTER (WHERE text IS NULL) AS text,
       count(*) FILTER (WHERE "timestamp" IS NULL) AS "timestamp",
       count(*) FILTER (WHERE user_id IS NULL) AS user_id,
       count(*) FILTER (WHERE helpful_vote IS NULL) AS helpful_vote,
       count(*) FILTER (WHERE verified_purchase IS NULL) AS verified_purchase,
       count(*) FILTER (WHERE images IS NULL) AS images
FROM reviews
"""

TOTAL_REVIEWS_SQL = _over_clean("SELECT count(*) AS total_reviews FROM clean")

AVERAGE_RATING_SQL = _over_clean(f"SELECT {_mean('rating')} AS average_rating FROM clean")

RATING_STATISTICS_SQL = _over_clean(
    f"SELECT {_mean('rating')} AS average_rating, min(rating) AS minimum_rating,"
    " max(rating) AS maximum_rating FROM clean"
)

RATING_DISTRIBUTION_SQL = _over_clean(
    "SELECT rating, count(*) AS review_count FROM clean GROUP BY rating ORDER BY rating"
)

HIGH_RATINGS_SQL = _over_clean(
    "SELECT rating, count(*) AS review_count FROM clean WHERE rating >= 4"
    " GROUP BY rating ORDER BY rating DESC"
)

LOW_RATINGS_SQL = _over_clean(
    "SELECT rating, count(*) AS review_count FROM clean WHERE rating <= 2"
    " GROUP BY rating ORDER BY rating"
)

VERIFIED_PURCHASE_BREAKDOWN_SQL = _over_clean(
    f"SELECT verified_purchase, count(*) AS review_count, {_mean('rating')} AS average_rating"
    " FROM clean GROUP BY verified_purchase ORDER BY review_count DESC"
)

HELPFUL_VOTE_STATISTICS_SQL = _over_clean(
    f"SELECT {_mean('helpful_vote')} AS average_helpful_votes,"
    " min(helpful_vote) AS minimum_helpful_votes, max(helpful_vote) AS maximum_helpful_votes"
    " FROM clean"
)

_SENTIMENT = (
    "CASE WHEN rating >= 4 THEN 'Positive' WHEN rating = 3 THEN 'Neutral' ELSE 'Negative' END"
)

SENTIMENT_SUMMARY_SQL = _over_clean(
    f"SELECT {_SENTIMENT} AS sentiment, count(*) AS review_count FROM clean"
    " GROUP BY 1 ORDER BY review_count DESC"
)

HIGH_RATED_REVIEWS_SQL = _over_clean("SELECT * FROM clean WHERE rating >= 4")

PRODUCT_ANALYSIS_SQL = _over_clean(
    f"SELECT parent_asin, count(*) AS review_count, {_mean('rating')} AS average_rating,"
    " min(rating) AS minimum_rating, max(rating) AS maximum_rating"
    " FROM clean GROUP BY parent_asin ORDER BY review_count DESC, parent_asin NULLS FIRST"
)

PRODUCT_POPULARITY_SQL = _over_clean(
    "SELECT asin, count(*) AS review_count FROM clean GROUP BY asin"
    " ORDER BY review_count DESC, asin NULLS FIRST"
)

PRODUCT_PERFORMANCE_SQL = _over_clean(
    f"SELECT asin, count(*) AS review_count, {_mean('rating')} AS average_rating,"
    f" {_mean('helpful_vote')} AS average_helpful_votes"
    " FROM clean GROUP BY asin ORDER BY review_count DESC, asin NULLS FIRST"
)

PARENT_VARIANT_ROLLUP_SQL = _over_clean(
    f"SELECT parent_asin, count(DISTINCT asin) AS variant_count, count(*) AS review_count,"
    f" {_mean('rating')} AS average_rating FROM clean GROUP BY parent_asin"
)

PRODUCT_YEARLY_TREND_SQL = _over_clean(
    "SELECT asin, review_year AS year, count(*) AS review_count FROM clean GROUP BY 1, 2"
)

REVIEW_LENGTH_STATISTICS_SQL = _over_clean(
    f"SELECT {_mean('review_length')} AS average_review_length,"
    " min(review_length) AS minimum_review_length, max(review_length) AS maximum_review_length"
    " FROM clean"
)

LENGTH_BY_RATING_SQL = _over_clean(
    f"SELECT rating, count(*) AS review_count, {_mean('review_length')} AS average_review_length"
    " FROM clean GROUP BY rating ORDER BY rating"
)

REVIEW_LENGTH_ANALYSIS_SQL = _over_clean(
    f"SELECT {_mean('review_length')} AS average_review_length,"
    " min(review_length) AS minimum_review_length, max(review_length) AS maximum_review_length,"
    f" {_mean('helpful_vote')} AS average_helpful_votes,"
    " CASE WHEN isnan(corr(review_length, helpful_vote)) THEN NULL"
    " ELSE round(corr(review_length, helpful_vote), 4) END AS length_helpfulness_correlation"
    " FROM clean"
)

_LENGTH_CATEGORY = (
    "CASE WHEN review_length < 50 THEN 'Very Short (<50)'"
    " WHEN review_length < 200 THEN 'Short (50-199)'"
    " WHEN review_length < 500 THEN 'Medium (200-499)'"
    " WHEN review_length < 1000 THEN 'Long (500-999)'"
    " ELSE 'Very Long (1000+)' END"
)

HELPFULNESS_BY_REVIEW_LENGTH_SQL = _over_clean(
    f"SELECT {_LENGTH_CATEGORY} AS review_length_category, count(*) AS review_count,"
    f" {_mean('helpful_vote')} AS average_helpful_votes, {_mean('rating')} AS average_rating"
    " FROM clean GROUP BY 1"
)

_CUSTOMER_TYPE = (
    "CASE WHEN lower(CAST(verified_purchase AS VARCHAR)) = 'true'"
    " THEN 'Verified Purchase' ELSE 'Non-Verified Purchase' END"
)

VERIFIED_VS_NONVERIFIED_SQL = _over_clean(
    f"SELECT {_CUSTOMER_TYPE} AS customer_type, count(*) AS review_count,"
    f" {_mean('rating')} AS average_rating, {_mean('helpful_vote')} AS average_helpful_votes"
    " FROM clean GROUP BY 1 ORDER BY review_count DESC"
)

VERIFIED_SHARE_BY_YEAR_SQL = _over_clean(
    "SELECT review_year AS year, count(*) AS review_count,"
    " count(*) FILTER (WHERE verified_purchase) AS verified_count,"
    f" {_ratio('count(*) FILTER (WHERE verified_purchase)', 'count(*)')} AS verified_share"
    " FROM clean GROUP BY 1 ORDER BY 1 NULLS FIRST"
)

YEAR_ANALYSIS_SQL = _over_clean(
    f"SELECT review_year AS year, count(*) AS review_count, {_mean('rating')} AS average_rating"
    " FROM clean GROUP BY 1 ORDER BY 1 NULLS FIRST"
)

MONTH_ANALYSIS_SQL = _over_clean(
    f"SELECT review_month AS month, count(*) AS review_count, {_mean('rating')} AS average_rating"
    " FROM clean GROUP BY 1 ORDER BY 1 NULLS FIRST"
)

REVIEW_TRENDS_YEAR_SQL = _over_clean(
    "SELECT review_year AS year, count(*) AS review_count FROM clean GROUP BY 1 ORDER BY 1 NULLS FIRST"
)

REVIEW_TRENDS_MONTH_SQL = _over_clean(
    "SELECT review_month AS month, count(*) AS review_count FROM clean GROUP BY 1 ORDER BY 1 NULLS FIRST"
)

REVIEW_TRENDS_YEAR_MONTH_SQL = _over_clean(
    "SELECT review_year AS year, review_month AS month, count(*) AS review_count FROM clean"
    " GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST"
)

MONTHLY_SENTIMENT_TREND_SQL = _over_clean(
    f"SELECT review_year AS year, review_month AS month, {_SENTIMENT} AS sentiment,"
    " count(*) AS review_count FROM clean GROUP BY 1, 2, 3"
)

TOP_PRODUCT_STATISTICS_SQL = _over_clean(
    f"SELECT parent_asin AS product_id, count(*) AS review_count, {_mean('rating')} AS average_rating,"
    " min(rating) AS minimum_rating, max(rating) AS maximum_rating"
    " FROM clean GROUP BY parent_asin ORDER BY review_count DESC, product_id NULLS FIRST LIMIT 100"
)

TOP_PRODUCTS_SQL = _over_clean(
    "SELECT asin AS product_id, count(*) AS review_count FROM clean GROUP BY asin"
    " ORDER BY review_count DESC, product_id NULLS FIRST LIMIT 100"
)

_HELPFUL_ORDER = (
    "ORDER BY helpful_vote DESC, asin NULLS FIRST, parent_asin NULLS FIRST, rating NULLS FIRST,"
    " title NULLS FIRST, text NULLS FIRST, verified_purchase NULLS FIRST, review_length NULLS FIRST"
)

MOST_HELPFUL_ROWS_SQL = _over_clean(
    "SELECT asin, parent_asin, rating, title, text, verified_purchase, helpful_vote, review_length,"
    f" review_year AS year, review_month AS month FROM clean {_HELPFUL_ORDER} LIMIT 20"
)

MOST_HELPFUL_REVIEWS_SQL = _over_clean(
    "SELECT asin, parent_asin, rating, helpful_vote, verified_purchase, review_length, title, text"
    f" FROM clean {_HELPFUL_ORDER} LIMIT 20"
)

PROCESSED_SUMMARY_SQL = _over_clean(
    "SELECT asin, parent_asin, rating, verified_purchase, helpful_vote, review_length,"
    f" review_year AS year, review_month AS month, {_SENTIMENT} AS sentiment FROM clean"
    " ORDER BY 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST, 4 NULLS FIRST, 5 NULLS FIRST,"
    " 6 NULLS FIRST, 7 NULLS FIRST, 8 NULLS FIRST, 9 NULLS FIRST LIMIT 10000"
)

# Clean reviews with their product's metadata; copies of a metadata row count once.
_ENRICHED_CTE = """,
meta AS (SELECT DISTINCT * FROM products),
enriched AS (
  SELECT c.*, m.main_category, m.title AS product_title, m.average_rating, m.rating_number,
         m.features, m.description, m.price, m.store, m.categories, m.details
  FROM clean c LEFT JOIN meta m ON c.parent_asin = m.parent_asin
)"""

ENRICH_WITH_METADATA_SQL = f"WITH {CLEAN_REVIEWS_CTE}{_ENRICHED_CTE}\nSELECT * FROM enriched"

CATEGORY_PERFORMANCE_SQL = (
    f"WITH {CLEAN_REVIEWS_CTE}{_ENRICHED_CTE}\n"
    f"SELECT main_category, count(*) AS review_count, {_mean('rating')} AS average_rating,"
    f" {_mean('helpful_vote')} AS average_helpful_votes FROM enriched GROUP BY main_category"
    " ORDER BY review_count DESC"
)

REVIEWS_WITHOUT_METADATA_SQL = _over_clean(
    "SELECT parent_asin, count(*) AS review_count FROM clean"
    " WHERE parent_asin IS NULL OR parent_asin NOT IN (SELECT parent_asin FROM products)"
    " GROUP BY parent_asin ORDER BY review_count DESC, parent_asin NULLS FIRST"
)

# Findings over the result tables above.

LEADING_PRODUCTS_SQL = _over_clean(
    "SELECT product_id, review_count, row_number() OVER"
    " (ORDER BY review_count DESC, product_id NULLS FIRST) <= 3 AS headline FROM ("
    "SELECT asin AS product_id, count(*) AS review_count FROM clean GROUP BY asin"
    " ORDER BY review_count DESC, product_id NULLS FIRST LIMIT 10)"
)

VERIFIED_COMPARISON_SQL = _over_clean(
    f"SELECT {_CUSTOMER_TYPE} AS customer_type, count(*) AS review_count,"
    f" {_mean('rating')} AS average_rating FROM clean GROUP BY 1"
)

YEARLY_PEAK_SQL = _over_clean(
    "SELECT min(year) AS first_year, max(year) AS last_year,"
    " arg_min(year, [-review_count, year]) AS peak_year, max(review_count) AS peak_count"
    " FROM (SELECT review_year AS year, count(*) AS review_count FROM clean"
    " WHERE review_year IS NOT NULL GROUP BY 1) HAVING count(*) > 0"
)

_BUCKETS = (
    f"SELECT {_LENGTH_CATEGORY} AS review_length_category, count(*) AS review_count,"
    f" {_mean('helpful_vote')} AS average_helpful_votes, {_mean('rating')} AS average_rating"
    " FROM clean GROUP BY 1"
)

_CATEGORY_ORDER = (
    "CAST(CASE review_length_category WHEN 'Very Short (<50)' THEN 1 WHEN 'Short (50-199)' THEN 2"
    " WHEN 'Medium (200-499)' THEN 3 WHEN 'Long (500-999)' THEN 4 WHEN 'Very Long (1000+)' THEN 5"
    " END AS INTEGER)"
)

ORDERED_LENGTH_BUCKETS_SQL = _over_clean(
    f"SELECT *, {_CATEGORY_ORDER} AS category_order FROM ({_BUCKETS})"
    " ORDER BY category_order NULLS LAST"
)

MOST_HELPFUL_LENGTH_BUCKET_SQL = _over_clean(
    "SELECT review_length_category, average_helpful_votes FROM"
    f" (SELECT *, {_CATEGORY_ORDER} AS category_order FROM ({_BUCKETS}))"
    " WHERE average_helpful_votes IS NOT NULL"
    " ORDER BY average_helpful_votes DESC, category_order NULLS LAST LIMIT 1"
)

LENGTH_HEADLINE_SQL = _over_clean(
    "SELECT CASE WHEN isnan(corr(review_length, helpful_vote)) THEN NULL"
    " ELSE round(corr(review_length, helpful_vote), 4) END AS length_helpfulness_correlation,"
    f" {_mean('review_length')} AS average_review_length FROM clean"
)

HELPFUL_RATING_DISTRIBUTION_SQL = _over_clean(
    "SELECT rating, count(*) AS review_count, sum(count(*)) OVER () :: BIGINT AS subset_size,"
    " row_number() OVER (ORDER BY count(*) DESC, rating) = 1 AS is_mode FROM ("
    f"SELECT rating FROM clean {_HELPFUL_ORDER} LIMIT 20) WHERE rating IS NOT NULL GROUP BY rating"
)

ENCODE_NESTED_COLUMNS_SQL = (
    'SELECT asin, parent_asin, rating, title, text, "timestamp", user_id, helpful_vote,'
    " verified_purchase, CAST(to_json(images) AS VARCHAR) AS images_json FROM reviews"
)

WRITE_CLEAN_JSONL_SQL = CLEAN_REVIEWS_SQL

REVIEWER_ACTIVITY_SQL = _over_clean(
    "SELECT user_id, count(*) AS review_count,"
    " count(*) FILTER (WHERE verified_purchase) AS verified_count,"
    f" {_mean('rating')} AS average_rating,"
    f" {_ratio('count(*) FILTER (WHERE verified_purchase)', 'count(*)')} AS verified_share"
    " FROM clean GROUP BY user_id"
)

PRODUCT_RATING_TREND_SQL = _over_clean(
    "SELECT asin, review_year AS year, review_month AS month, count(*) AS review_count,"
    f" {_mean('rating')} AS average_rating FROM clean GROUP BY 1, 2, 3"
)

DUPLICATE_GROUPS_SQL = (
    'SELECT asin, user_id, "timestamp", rating, copies FROM ('
    ' SELECT asin, parent_asin, rating, title, text, "timestamp", user_id, helpful_vote,'
    ' verified_purchase, images, count(*) AS copies FROM reviews GROUP BY ALL HAVING count(*) > 1)'
)

WRITE_RESULT_CSV_SQL = MOST_HELPFUL_REVIEWS_SQL

DATASET_PROFILE_SQL = """
SELECT count(*) AS row_count, CAST(10 AS INTEGER) AS column_count,
       ['asin', 'parent_asin', 'rating', 'title', 'text', 'timestamp', 'user_id', 'helpful_vote',
        'verified_purchase', 'images'] AS column_names,
       ['string', 'string', 'double', 'string', 'string', 'bigint', 'string', 'bigint', 'boolean',
        'array<struct<small_image_url:string,medium_image_url:string,large_image_url:string,attachment_type:string>>']
         AS column_types
FROM reviews
"""
