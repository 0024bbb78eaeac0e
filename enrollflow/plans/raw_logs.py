"""Jobs over uploaded log lines (``raw_activity``): per-line ingest steps, profiles and
cleaning. All of them read the log under ``root`` and return lazy frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrollflow.operators import clean, ingest, profile
from enrollflow.plans.common import raw_log, uploads

_STRIPPED = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
_ACTION_SQL = """CASE
    WHEN lower(regexp_replace(action, '^\\s+|\\s+$', '', 'g')) IN ('view', 'course_view', 'click', 'page_view') THEN 'view'
    WHEN lower(regexp_replace(action, '^\\s+|\\s+$', '', 'g')) IN ('enroll', 'enrollment', 'signup', 'sign_up', 'purchase') THEN 'enroll'
    WHEN lower(regexp_replace(action, '^\\s+|\\s+$', '', 'g')) IN ('search', 'query') THEN 'search'
  END"""
_BLANK_TIME_SQL = (
    "(timestamp IS NULL OR regexp_replace(timestamp, '^\\s+|\\s+$', '', 'g') = '' "
    "OR timestamp IN ('NA', 'N/A', 'null', 'None', 'nan', 'NaN', 'NULL', 'n/a', '<NA>', '#N/A'))"
)
# Timestamp text -> value; slashed dates are month-first unless that is impossible.
_PARSED_SQL = """try_strptime(regexp_replace(timestamp, '^\\s+|\\s+$', '', 'g'),
    ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d %H:%M:%S.%f',
     '%Y-%m-%d', '%m/%d/%Y %H:%M', '%d/%m/%Y %H:%M', '%m/%d/%Y', '%d/%m/%Y'])"""


NORMALIZE_ACTIONS_SQL = f"SELECT event_seq, action AS raw_action, {_ACTION_SQL} AS action FROM raw_activity"


def normalize_actions(spark: SparkSession, root: str) -> DataFrame:
    return ingest.normalize_actions(raw_log(spark, root))


PARSE_TIMESTAMPS_SQL = f"""
SELECT r.event_seq, r.timestamp AS raw_timestamp,
       coalesce({_PARSED_SQL}, u.uploaded_at) AS timestamp,
       {_PARSED_SQL} IS NULL AS fell_back
FROM raw_activity r LEFT JOIN uploads u USING (dataset_id)
WHERE NOT {_BLANK_TIME_SQL}
"""


def parse_timestamps(spark: SparkSession, root: str) -> DataFrame:
    return ingest.parse_timestamps(raw_log(spark, root), uploads(spark, root))


_TOKENS = "('NA', 'N/A', 'null', 'None', 'nan', 'NaN')"
COERCE_FIELDS_SQL = f"""
SELECT event_seq,
  coalesce({_STRIPPED.format(c="CASE WHEN user_id IN " + _TOKENS + " THEN NULL ELSE user_id END")}, 'U_UNKNOWN') AS user_id,
  coalesce(CASE WHEN search_keyword IN {_TOKENS} THEN NULL ELSE search_keyword END, '') AS search_keyword,
  coalesce(CASE WHEN course_id IN {_TOKENS} THEN NULL ELSE course_id END, '') AS course_id,
  coalesce(CASE WHEN course_name IN {_TOKENS} THEN NULL ELSE course_name END, '') AS course_name,
  coalesce(CASE WHEN category IN {_TOKENS} THEN NULL ELSE category END, 'General') AS category
FROM raw_activity
"""


def coerce_fields(spark: SparkSession, root: str) -> DataFrame:
    return ingest.coerce_fields(raw_log(spark, root))


# A cell with any null token holds no time either.
_NO_TIME_SQL = (
    "(" + _BLANK_TIME_SQL + " OR timestamp IN ('#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN'))"
)

ROUTE_EVENTS_SQL = f"""
SELECT dataset_id,
  count_if(NOT {_NO_TIME_SQL} AND {_ACTION_SQL} = 'search') AS searches,
  count_if(NOT {_NO_TIME_SQL} AND {_ACTION_SQL} = 'view') AS views,
  count_if(NOT {_NO_TIME_SQL} AND {_ACTION_SQL} = 'enroll') AS enrollments,
  count_if({_NO_TIME_SQL}) AS dropped_blank_time,
  count_if(NOT {_NO_TIME_SQL} AND {_ACTION_SQL} IS NULL) AS dropped_action
FROM raw_activity GROUP BY dataset_id
"""


def route_events(spark: SparkSession, root: str) -> DataFrame:
    return ingest.route_counts(raw_log(spark, root))


CATEGORY_DIMENSION_SQL = f"""
SELECT DISTINCT dataset_id, {_STRIPPED.format(c="category")} AS name FROM raw_activity
WHERE {_STRIPPED.format(c="category")} <> ''
"""


def category_dimension(spark: SparkSession, root: str) -> DataFrame:
    return ingest.category_dimension(raw_log(spark, root))


_COLS = ("timestamp", "user_id", "action", "search_keyword", "course_id", "course_name", "category", "device")
_MISSING = " + ".join(f"count_if({c} IS NULL OR {c} = '')" for c in _COLS)

PROFILE_SUMMARY_SQL = f"""
SELECT dataset_id, count(*) AS row_count, 8::BIGINT AS col_count, ({_MISSING})::BIGINT AS missing_count
FROM raw_activity GROUP BY dataset_id
"""


def profile_summary(spark: SparkSession, root: str) -> DataFrame:
    return profile.profile_summary(raw_log(spark, root))


DUPLICATE_COUNT_SQL = f"""
SELECT dataset_id, (sum(n) - count(*))::BIGINT AS duplicate_count
FROM (SELECT dataset_id, {", ".join(_COLS)}, count(*) AS n FROM raw_activity GROUP BY ALL)
GROUP BY dataset_id
"""


def duplicate_count(spark: SparkSession, root: str) -> DataFrame:
    return profile.duplicate_count(raw_log(spark, root))


PROFILE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"""SELECT dataset_id, {i + 1}::BIGINT AS position, '{c}' AS name, 'string' AS type,
  count_if({c} IS NULL OR {c} = '') AS missing_count, count(DISTINCT {c}) AS unique_count
FROM raw_activity GROUP BY dataset_id"""
    for i, c in enumerate(_COLS)
)


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    return profile.profile_columns(raw_log(spark, root))


def approx_profile_columns(spark: SparkSession, root: str) -> DataFrame:
    return profile.approx_profile_columns(raw_log(spark, root))


PREVIEW_ROWS_SQL = """
SELECT * EXCLUDE (r) FROM (
  SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY event_seq) AS r FROM raw_activity)
WHERE r <= 10
"""


def preview_rows(spark: SparkSession, root: str) -> DataFrame:
    return profile.preview_rows(raw_log(spark, root))


CLEAN_DEDUP_SQL = f"""
SELECT min(event_seq) AS event_seq, dataset_id, {", ".join(_COLS)}
FROM raw_activity GROUP BY ALL
"""


def clean_dedup(spark: SparkSession, root: str) -> DataFrame:
    return clean.dedup(raw_log(spark, root))


CLEAN_DROP_MISSING_SQL = "SELECT * FROM raw_activity WHERE " + " AND ".join(
    f"({c} IS NOT NULL AND {c} <> '')"
    for c in ("action", "user_id", "timestamp", "course_id", "course_name", "category")
)


def clean_drop_missing(spark: SparkSession, root: str) -> DataFrame:
    return clean.drop_missing(raw_log(spark, root))


CLEAN_FILL_DEFAULTS_SQL = """
SELECT event_seq, dataset_id, timestamp,
  CASE WHEN user_id IS NULL OR user_id = '' THEN 'U_UNKNOWN' ELSE user_id END AS user_id,
  CASE WHEN action IS NULL OR action = '' THEN 'view' ELSE action END AS action,
  CASE WHEN search_keyword IS NULL OR search_keyword = '' THEN 'unknown' ELSE search_keyword END AS search_keyword,
  CASE WHEN course_id IS NULL OR course_id = '' THEN 'C_UNKNOWN' ELSE course_id END AS course_id,
  CASE WHEN course_name IS NULL OR course_name = '' THEN 'Unknown Course' ELSE course_name END AS course_name,
  CASE WHEN category IS NULL OR category = '' THEN 'General' ELSE category END AS category,
  device
FROM raw_activity
"""


def clean_fill_defaults(spark: SparkSession, root: str) -> DataFrame:
    return clean.fill_defaults(raw_log(spark, root))


CLEAN_FILL_EMPTY_SQL = f"""
SELECT event_seq, dataset_id, {", ".join(f"coalesce({c}, '') AS {c}" for c in _COLS)} FROM raw_activity
"""


def clean_fill_empty(spark: SparkSession, root: str) -> DataFrame:
    return clean.fill_empty(raw_log(spark, root))


def clean_standardize(spark: SparkSession, root: str) -> DataFrame:
    return clean.standardize(raw_log(spark, root))


def cleaned_log(spark: SparkSession, root: str) -> DataFrame:
    """The default cleaning pipeline: dedup, drop incomplete lines, standardise text."""
    return clean.clean_log(raw_log(spark, root), strategy="drop").select(
        "event_seq", "dataset_id", *[F.col(c) for c in _COLS]
    )
