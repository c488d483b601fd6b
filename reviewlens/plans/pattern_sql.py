"""Reference SQL, written for DuckDB, for the summary cube and the patterns across reviews."""

from __future__ import annotations

from reviewlens.plans.report_sql import CLEAN_REVIEWS_CTE, _mean, _over_clean

REVIEW_CUBE_SQL = f"""
WITH {CLEAN_REVIEWS_CTE},
meta AS (SELECT DISTINCT parent_asin, lower(trim(main_category, ' ')) AS category FROM products),
rows AS (
  SELECT category, review_year AS year, parent_asin, user_id, rating, helpful_vote,
         CASE WHEN verified_purchase THEN 'Verified Purchase' ELSE 'Non-Verified Purchase' END AS customer_type
  FROM clean LEFT JOIN meta USING (parent_asin)
)
SELECT category, year, customer_type, grouping(category) = 1 AS all_categories, grouping(year) = 1 AS all_years,
       grouping(customer_type) = 1 AS all_customer_types, count(*) AS review_count,
       count(DISTINCT parent_asin) AS product_count, count(DISTINCT user_id) AS reviewer_count,
       {_mean('rating')} AS average_rating, {_mean('helpful_vote')} AS average_helpful_votes
FROM rows GROUP BY CUBE (category, year, customer_type)
"""

_WORDS = r"list_transform(regexp_extract_all(text, '\p{L}+'), lambda w: lower(w))"

PRODUCT_COMPLAINT_WORDS_SQL = _over_clean(rf"""
, reviews_of AS (
  SELECT parent_asin, rating < 4 AND rating <> 3 AS negative, list_distinct({_WORDS}) AS words
  FROM clean WHERE parent_asin IS NOT NULL
),
totals AS (
  SELECT parent_asin, count(*) FILTER (negative) AS n, count(*) FILTER (NOT negative) AS o, count(*) AS t
  FROM reviews_of GROUP BY parent_asin
),
used AS (
  SELECT parent_asin, word, count(*) FILTER (negative) AS a, count(*) FILTER (NOT negative) AS b
  FROM (SELECT parent_asin, negative, unnest(words) AS word FROM reviews_of) GROUP BY parent_asin, word
),
cells AS (
  SELECT parent_asin, word, a, b, unnest([
    {{'x': a, 'e': (a + b) * n / t}}, {{'x': b, 'e': (a + b) * o / t}},
    {{'x': n - a, 'e': (t - a - b) * n / t}}, {{'x': o - b, 'e': (t - a - b) * o / t}}]) AS cell
  FROM used JOIN totals USING (parent_asin) WHERE n > 0 AND o > 0 AND a * o > b * n
),
scores AS (
  SELECT parent_asin, word, a AS negative_reviews, b AS other_reviews,
         round(2 * sum(CASE WHEN cell.x > 0 THEN cell.x * ln(cell.x / cell.e) ELSE 0 END), 6) AS score
  FROM cells GROUP BY ALL
)
SELECT parent_asin, CAST(row_number() OVER (PARTITION BY parent_asin ORDER BY score DESC, word) AS INTEGER) AS position,
       word, negative_reviews, other_reviews, score
FROM scores QUALIFY position <= 10""").replace("\n\n,", ",")

REVIEWED_TOGETHER_SQL = _over_clean("""
, pairs AS (
  SELECT DISTINCT x.user_id, x.parent_asin, y.parent_asin AS companion
  FROM clean x JOIN clean y ON x.user_id = y.user_id AND x.parent_asin <> y.parent_asin
   AND abs(epoch(x.review_date) - epoch(y.review_date)) <= 604800
),
counts AS (SELECT parent_asin, companion, count(*) AS reviewer_count FROM pairs GROUP BY ALL)
SELECT parent_asin,
       CAST(row_number() OVER (PARTITION BY parent_asin ORDER BY reviewer_count DESC, companion) AS INTEGER) AS position,
       companion, reviewer_count
FROM counts QUALIFY position <= 10""").replace("\n\n,", ",")

COPIED_REVIEW_TEXTS_SQL = _over_clean(f"""
, texts AS (SELECT *, {_WORDS} AS list FROM clean WHERE user_id IS NOT NULL)
SELECT array_to_string(list, ' ') AS words, CAST(len(list) AS INTEGER) AS word_count, count(*) AS review_count,
       count(DISTINCT user_id) AS reviewer_count, count(DISTINCT parent_asin) AS product_count,
       min(review_date) AS first_review_date, max(review_date) AS last_review_date
FROM texts WHERE len(list) > 0 GROUP BY list HAVING count(DISTINCT user_id) > 1""").replace("\n\n,", ",")
