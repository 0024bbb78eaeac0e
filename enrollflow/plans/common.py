"""Shared pieces of the plan modules: the event frame of a table folder and the SQL
that states the same stacked event table for checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from enrollflow.sources.tables import RAW_ACTIVITY, UPLOADS, read_table, scan_events


def events(spark: SparkSession, root: str) -> DataFrame:
    return scan_events(spark, root)


def raw_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, RAW_ACTIVITY)


def uploads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, UPLOADS)


# The three fact tables stacked with an action column (same shape as scan_events).
EVENTS_SQL = """
events AS (
  SELECT dataset_id, 'search' AS action, search_id AS event_id, timestamp, user_id,
         search_keyword, course_id, CAST(NULL AS VARCHAR) AS course_name,
         CAST(NULL AS VARCHAR) AS category
  FROM search_facts
  UNION ALL
  SELECT dataset_id, 'view', view_id, timestamp, user_id, search_keyword, course_id,
         course_name, category
  FROM view_facts
  UNION ALL
  SELECT dataset_id, 'enroll', enroll_id, timestamp, user_id, search_keyword, course_id,
         course_name, category
  FROM enroll_facts
)"""

# Course rows: distinct viewed spellings with views, and enrollments / searches by id.
COURSE_ROWS_SQL = """
v AS (SELECT dataset_id, course_id, course_name, category, count(*) AS views
      FROM view_facts GROUP BY ALL),
e AS (SELECT dataset_id, course_id, count(*) AS n FROM enroll_facts GROUP BY ALL),
s AS (SELECT dataset_id, course_id, count(*) AS n FROM search_facts
      WHERE course_id IS NOT NULL GROUP BY ALL),
course_rows AS (
  SELECT v.dataset_id, v.course_id, v.course_name, v.category, v.views,
         coalesce(e.n, 0) AS enrollments,
         round_even(coalesce(e.n, 0)::DOUBLE / v.views * 100 * 100, 0) / 100 AS conversion_rate,
         coalesce(s.n, 0) AS search_count
  FROM v
  LEFT JOIN e ON e.dataset_id = v.dataset_id AND e.course_id = v.course_id
  LEFT JOIN s ON s.dataset_id = v.dataset_id AND s.course_id = v.course_id
)"""

# Categories with views: views, enrollments of the same category and the rounded rate.
CATEGORY_ROWS_SQL = """
cv AS (SELECT dataset_id, category, count(*) AS views FROM view_facts GROUP BY ALL),
ce AS (SELECT dataset_id, category, count(*) AS n FROM enroll_facts GROUP BY ALL),
category_rows AS (
  SELECT cv.dataset_id, cv.category, cv.views, coalesce(ce.n, 0) AS enrollments,
         round_even(coalesce(ce.n, 0)::DOUBLE / cv.views * 100 * 100, 0) / 100 AS conversion_rate
  FROM cv LEFT JOIN ce ON ce.dataset_id = cv.dataset_id AND ce.category = cv.category
)"""

# Course -> category map (enrollment pairs beat view pairs; latest first row wins) and
# searches attributed through it.
ATTRIBUTION_SQL = """
pairs AS (
  SELECT dataset_id, course_id, category, 0 AS from_enroll, min(view_id) AS first_id
  FROM view_facts GROUP BY dataset_id, course_id, category
  UNION ALL
  SELECT dataset_id, course_id, category, 1, min(enroll_id)
  FROM enroll_facts GROUP BY dataset_id, course_id, category
),
course_map AS (
  SELECT dataset_id, course_id, arg_max(category, from_enroll * 1e15 + first_id) AS category
  FROM pairs GROUP BY dataset_id, course_id
),
attributed AS (
  SELECT s.dataset_id, coalesce(m.category, 'Unclassified') AS category, count(*) AS searches
  FROM search_facts s
  LEFT JOIN course_map m ON m.dataset_id = s.dataset_id AND m.course_id = s.course_id
  GROUP BY ALL
)"""


def with_ctes(*parts: str) -> str:
    return "WITH " + ",".join(p.strip() for p in parts) + "\n"
