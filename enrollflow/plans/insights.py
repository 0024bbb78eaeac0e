"""Rule-based insight jobs over the stored facts.

The SQL statements spell out the same message wording, so whole rows can be compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from enrollflow.operators import insights
from enrollflow.plans.common import CATEGORY_ROWS_SQL, COURSE_ROWS_SQL, events, with_ctes
from enrollflow.plans.keywords import KEYWORD_MATCH_SQL

INSIGHT_LOW_CONVERSION_SQL = with_ctes(COURSE_ROWS_SQL) + """,
m AS (SELECT dataset_id, median(views) AS med FROM course_rows GROUP BY dataset_id)
SELECT c.dataset_id,
  row_number() OVER (PARTITION BY c.dataset_id ORDER BY views DESC, course_id, course_name, category) AS position,
  'warning' AS type, course_id, course_name, category, views, conversion_rate,
  '''' || course_name || ''' draws ' || CAST(views AS VARCHAR) || ' views but converts only '
    || CAST(conversion_rate AS VARCHAR) || '% of them into enrollments.' AS description
FROM course_rows c JOIN m USING (dataset_id)
WHERE views >= med AND conversion_rate < 15
"""


def insight_low_conversion(spark: SparkSession, root: str) -> DataFrame:
    return insights.insight_low_conversion(events(spark, root))


INSIGHT_BEST_CATEGORY_SQL = with_ctes(CATEGORY_ROWS_SQL) + """
SELECT *, 'Category ''' || category || ''' converts best, at ' || CAST(conversion_rate AS VARCHAR) || '%.'
         AS description
FROM (SELECT dataset_id, 'success' AS type, arg_min(category, (-conversion_rate, category)) AS category,
             max(conversion_rate) AS conversion_rate
      FROM category_rows GROUP BY dataset_id)
"""


def insight_best_category(spark: SparkSession, root: str) -> DataFrame:
    return insights.insight_best_category(events(spark, root))


INSIGHT_PEAK_HOUR_SQL = """
SELECT *, 'Most enrollments happen around ' || hour_label || '; schedule promotions for that hour.'
         AS description
FROM (SELECT dataset_id, 'info' AS type, printf('%02d:00', arg_min(h, (-n, h))) AS hour_label
      FROM (SELECT dataset_id, hour(timestamp) AS h, count(*) AS n FROM enroll_facts GROUP BY ALL)
      GROUP BY dataset_id)
"""


def insight_peak_hour(spark: SparkSession, root: str) -> DataFrame:
    return insights.insight_peak_hour(events(spark, root))


INSIGHT_KEYWORD_GAP_SQL = f"WITH {KEYWORD_MATCH_SQL.strip()}" + """
SELECT dataset_id, 'danger' AS type, keyword, search_count, conversion_rate,
  'Searches for ''' || keyword || ''' (' || CAST(search_count AS VARCHAR) || ' searches) convert at only '
    || CAST(conversion_rate AS VARCHAR) || '%; the catalogue may be missing what they look for.' AS description
FROM (
  SELECT *, row_number() OVER (PARTITION BY dataset_id
                               ORDER BY conversion_rate, search_count DESC, keyword) AS r
  FROM kr WHERE search_count >= 3 AND conversion_rate < 25) WHERE r = 1
"""


def insight_keyword_gap(spark: SparkSession, root: str) -> DataFrame:
    return insights.insight_keyword_gap(events(spark, root))


def business_insights_report(spark: SparkSession, root: str) -> DataFrame:
    return insights.business_insights(events(spark, root))


BUSINESS_INSIGHTS_REPORT_SQL = (
    "WITH low AS (" + INSIGHT_LOW_CONVERSION_SQL + "),\n"
    "best AS (" + INSIGHT_BEST_CATEGORY_SQL + "),\n"
    "peak AS (" + INSIGHT_PEAK_HOUR_SQL + "),\n"
    "gap AS (" + INSIGHT_KEYWORD_GAP_SQL + "),\n"
    + """
viewed AS (SELECT DISTINCT dataset_id FROM view_facts),
any_fact AS (SELECT dataset_id FROM search_facts UNION SELECT dataset_id FROM view_facts
             UNION SELECT dataset_id FROM enroll_facts),
rules AS (
  SELECT dataset_id, 1 AS r, position AS p, type, course_name AS subject, 'Low conversion course' AS title,
         description FROM low
  UNION ALL SELECT dataset_id, 2, 1, type, category, 'Best converting category', description FROM best
  UNION ALL SELECT dataset_id, 3, 1, type, hour_label, 'Peak enrollment hour', description FROM peak
  UNION ALL SELECT dataset_id, 4, 1, type, keyword, 'Search demand not met', description FROM gap),
all_rows AS (
  SELECT * FROM rules WHERE dataset_id IN (SELECT dataset_id FROM viewed)
  UNION ALL
  SELECT dataset_id, 0, 1, 'warning', '', 'No Data Available', 'There are no course views to analyse yet.'
  FROM any_fact WHERE dataset_id NOT IN (SELECT dataset_id FROM viewed))
SELECT dataset_id, row_number() OVER (PARTITION BY dataset_id ORDER BY r, p) AS rule_order,
       type, subject, title, description
FROM all_rows
"""
)
