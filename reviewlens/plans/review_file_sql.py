"""Reference SQL for the jobs over delivered review files, written for DuckDB.

The ``review_lines`` view holds one row per line of a delivered file. The SQL
parses lines with DuckDB's JSON functions, independently of Spark's VARIANT
parser, and states which files count as inbox files.
"""

from __future__ import annotations


_IMAGES = (
    "STRUCT(small_image_url VARCHAR, medium_image_url VARCHAR,"
    " large_image_url VARCHAR, attachment_type VARCHAR)[]"
)


def _t(field: str) -> str:
    return f"json_type(j, '$.{field}')"


def _x(field: str) -> str:
    return f"json_extract(j, '$.{field}')"


def _s(field: str) -> str:
    return f"json_extract_string(j, '$.{field}')"


_TIME_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"

# One row per non-empty line: typed fields of a JSON object, or the line in
# corrupt_record when it is not one.
PARSED_LINES_CTE = f"""
valid AS (
  SELECT file_name, line_number, line, CASE WHEN json_valid(line) THEN line END AS valid_line
  FROM review_lines WHERE line <> ''
),
lines AS (
  SELECT file_name, line_number, line,
         coalesce(json_type(valid_line) = 'OBJECT', false) AS obj,
         CASE WHEN json_type(valid_line) = 'OBJECT' THEN valid_line END AS j
  FROM valid
),
parsed AS (
  SELECT file_name, CAST(line_number AS BIGINT) AS line_number,
    CASE WHEN obj AND {_t('rating')} IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST({_x('rating')} AS DOUBLE) END AS rating,
    CASE WHEN obj THEN {_s('title')} END AS title,
    CASE WHEN obj THEN {_s('text')} END AS text,
    CASE WHEN obj THEN {_s('asin')} END AS asin,
    CASE WHEN obj THEN {_s('parent_asin')} END AS parent_asin,
    CASE WHEN obj THEN {_s('user_id')} END AS user_id,
    CASE WHEN NOT obj THEN NULL
         WHEN {_t('timestamp')} IN ('BIGINT', 'UBIGINT') THEN CAST({_x('timestamp')} AS BIGINT)
         WHEN {_t('timestamp')} = 'DOUBLE' THEN CAST(trunc(CAST({_x('timestamp')} AS DOUBLE)) AS BIGINT)
         WHEN {_t('timestamp')} = 'VARCHAR' AND regexp_matches({_s('timestamp')}, '{_TIME_TEXT}')
         THEN epoch_ms(try_strptime({_s('timestamp')}, '%Y-%m-%d %H:%M:%S'))
    END AS "timestamp",
    CASE WHEN NOT obj THEN NULL
         WHEN {_t('helpful_vote')} IN ('BIGINT', 'UBIGINT') THEN CAST({_x('helpful_vote')} AS BIGINT)
         WHEN {_t('helpful_vote')} = 'DOUBLE'
              AND CAST({_x('helpful_vote')} AS DOUBLE) = floor(CAST({_x('helpful_vote')} AS DOUBLE))
         THEN CAST(CAST({_x('helpful_vote')} AS DOUBLE) AS BIGINT)
    END AS helpful_vote,
    CASE WHEN NOT obj THEN NULL
         WHEN {_t('verified_purchase')} = 'BOOLEAN' THEN CAST({_x('verified_purchase')} AS BOOLEAN)
         WHEN {_t('verified_purchase')} = 'VARCHAR' THEN lower({_s('verified_purchase')}) = 'true'
         WHEN {_t('verified_purchase')} IS NULL OR {_t('verified_purchase')} = 'NULL' THEN NULL
         ELSE false
    END AS verified_purchase,
    CASE WHEN obj THEN CAST({_x('images')} AS {_IMAGES}) END AS images,
    CASE WHEN obj THEN CAST({_x('client')} AS STRUCT(app VARCHAR, locale VARCHAR)) END AS client,
    CASE WHEN NOT obj THEN line END AS corrupt_record
  FROM lines
)"""

_INBOX = r"regexp_matches(lower(file_name), '^incoming/[^/]+\.jsonl$')"

PARSE_REVIEW_LINES_SQL = f"WITH {PARSED_LINES_CTE}\nSELECT * FROM parsed"

SCAN_REVIEW_FOLDER_SQL = f"WITH {PARSED_LINES_CTE}\nSELECT * FROM parsed WHERE {_INBOX}"

INGEST_REVIEW_FILES_SQL = f"""WITH {PARSED_LINES_CTE},
records AS (
  SELECT DISTINCT rating, title, text, asin, parent_asin, user_id, "timestamp",
         helpful_vote, verified_purchase, images, client
  FROM parsed WHERE {_INBOX}
)
SELECT asin, parent_asin, rating, title, text, "timestamp", user_id,
       coalesce(helpful_vote, 0) AS helpful_vote, verified_purchase, images,
       CAST(length(text) AS INTEGER) AS review_length,
       epoch_ms(("timestamp" // 1000) * 1000) AS review_date,
       CAST(year(epoch_ms(("timestamp" // 1000) * 1000)) AS INTEGER) AS review_year,
       CAST(month(epoch_ms(("timestamp" // 1000) * 1000)) AS INTEGER) AS review_month
FROM records
WHERE (rating >= 1 AND rating <= 5 AND NOT isnan(rating)) AND trim(text, ' ') <> ''
"""

PREPARE_REPORT_INPUT_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT file_name, line_number, asin, rating,
       CAST(length(coalesce(text, '')) AS INTEGER) AS review_length,
       CAST(year(epoch_ms(("timestamp" // 1000) * 1000)) AS INTEGER) AS year,
       CAST(month(epoch_ms(("timestamp" // 1000) * 1000)) AS INTEGER) AS month,
       CAST(helpful_vote AS DOUBLE) AS helpful_vote,
       CASE WHEN verified_purchase THEN 'Verified Purchase' ELSE 'Non-Verified Purchase' END
         AS customer_type
FROM parsed WHERE corrupt_record IS NULL
"""
