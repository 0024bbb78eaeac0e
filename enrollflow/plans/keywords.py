"""Search and keyword jobs over the stored facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from enrollflow.operators import keyword_gaps, outcomes, search
from enrollflow.plans.common import events
from enrollflow.sources.tables import ENROLL_FACTS, SEARCH_FACTS, VIEW_FACTS, read_table

_NOT_BLANK = "regexp_replace(search_keyword, '^\\s+|\\s+$', '', 'g') <> ''"

KEYWORD_FREQUENCY_SQL = f"""
SELECT dataset_id, search_keyword AS keyword, count(*) AS search_count
FROM search_facts WHERE {_NOT_BLANK} GROUP BY ALL
"""


def keyword_frequency(spark: SparkSession, root: str) -> DataFrame:
    return search.keyword_frequency(events(spark, root))


SEARCH_SUMMARY_SQL = f"""
SELECT dataset_id, sum(n)::BIGINT AS total_searches, count(search_keyword) AS unique_keywords,
  coalesce(printf('%.2f', avg(CASE WHEN {_NOT_BLANK} THEN n END))::DOUBLE, 0.0) AS avg_searches
FROM (SELECT dataset_id, search_keyword, count(*) AS n FROM search_facts GROUP BY ALL)
GROUP BY dataset_id
"""


def search_summary(spark: SparkSession, root: str) -> DataFrame:
    return search.search_summary(events(spark, root))


SEARCH_SUCCESS_RATE_SQL = """
SELECT dataset_id,
  printf('%.2f', count_if(course_id IS NOT NULL AND course_id NOT IN ('', 'None'))::DOUBLE / count(*) * 100)::DOUBLE
    AS success_rate
FROM search_facts GROUP BY dataset_id
"""


def search_success_rate(spark: SparkSession, root: str) -> DataFrame:
    return search.search_success_rate(events(spark, root))


# Keywords with their literal, case-insensitive matches among recorded keywords.
KEYWORD_MATCH_SQL = f"""
kw AS (SELECT dataset_id, search_keyword AS keyword, count(*) AS search_count
       FROM search_facts WHERE {_NOT_BLANK} GROUP BY ALL),
rec AS (SELECT dataset_id, lower(search_keyword) AS recorded, sum(v) AS views, sum(e) AS enrollments
        FROM (SELECT dataset_id, search_keyword, 1 AS v, 0 AS e FROM view_facts
              UNION ALL SELECT dataset_id, search_keyword, 0, 1 FROM enroll_facts)
        WHERE search_keyword IS NOT NULL AND search_keyword <> '' GROUP BY ALL),
kc AS (SELECT k.dataset_id, k.keyword, k.search_count,
              coalesce(sum(r.views), 0)::BIGINT AS views, coalesce(sum(r.enrollments), 0)::BIGINT AS enrollments
       FROM kw k LEFT JOIN rec r ON r.dataset_id = k.dataset_id AND contains(r.recorded, lower(k.keyword))
       GROUP BY ALL),
kr AS (SELECT *, CASE WHEN views = 0 THEN 0.0
                      ELSE printf('%.2f', enrollments::DOUBLE / views * 100)::DOUBLE END AS conversion_rate
       FROM kc)"""

KEYWORD_CONVERSION_SQL = f"WITH {KEYWORD_MATCH_SQL.strip()}\nSELECT * FROM kr"


def keyword_conversion(spark: SparkSession, root: str) -> DataFrame:
    return search.keyword_conversion(events(spark, root))


TOP_KEYWORDS_SQL = f"WITH {KEYWORD_MATCH_SQL.strip()}" + """
SELECT * FROM (
  SELECT dataset_id, row_number() OVER (PARTITION BY dataset_id ORDER BY search_count DESC, keyword) AS rank,
         keyword, search_count, views, enrollments, conversion_rate
  FROM kr) WHERE rank <= 15
"""


def top_keywords(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    return search.top_keywords(events(spark, root), k)


LOW_CONVERSION_KEYWORDS_SQL = f"WITH {KEYWORD_MATCH_SQL.strip()}" + """
SELECT * FROM (
  SELECT dataset_id,
         row_number() OVER (PARTITION BY dataset_id ORDER BY conversion_rate, search_count DESC, keyword) AS rank,
         keyword, search_count, views, enrollments, conversion_rate
  FROM kr WHERE search_count >= 3 AND conversion_rate < 25) WHERE rank <= 10
"""


def low_conversion_keywords(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return search.low_conversion_keywords(events(spark, root), k)


def keyword_conversion_regex(spark: SparkSession, root: str) -> DataFrame:
    return search.keyword_conversion_regex(events(spark, root))


SEARCH_OUTCOMES_SQL = """
WITH asked AS (
  SELECT *, lower(regexp_replace(search_keyword, '^\\s+|\\s+$', '', 'g')) AS kw FROM search_facts
  WHERE user_id NOT IN ('', 'nan', 'U_UNKNOWN')),
later AS (
  SELECT dataset_id, user_id, lower(regexp_replace(search_keyword, '^\\s+|\\s+$', '', 'g')) AS kw, timestamp, view_id, course_id, 1 AS v
  FROM view_facts
  UNION ALL SELECT dataset_id, user_id, lower(regexp_replace(search_keyword, '^\\s+|\\s+$', '', 'g')), timestamp, NULL, NULL, 0 FROM enroll_facts),
numbered AS (SELECT *, row_number() OVER () AS n FROM later WHERE kw <> ''),
credited AS (
  SELECT n, any_value(l.timestamp) AS timestamp, any_value(view_id) AS view_id, any_value(l.course_id) AS course_id, any_value(v) AS v,
         max((s.timestamp, s.search_id)) AS latest
  FROM numbered l JOIN asked s ON s.dataset_id = l.dataset_id AND s.user_id = l.user_id AND s.kw = l.kw AND s.timestamp <= l.timestamp
  GROUP BY n),
totals AS (
  SELECT latest[2] AS search_id, sum(v)::BIGINT AS views, sum(1 - v)::BIGINT AS enrollments,
         (min((timestamp, view_id, course_id)) FILTER (v = 1))[3] AS found_course_id
  FROM credited GROUP BY ALL)
SELECT search_id, dataset_id, coalesce(views, 0) AS views, coalesce(enrollments, 0) AS enrollments, found_course_id
FROM search_facts LEFT JOIN totals USING (search_id)
"""


def search_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Every search with the views and enrollments that it led to."""
    return outcomes.search_outcomes(*(read_table(spark, root, name) for name in (SEARCH_FACTS, VIEW_FACTS, ENROLL_FACTS)))


_WORDS = "[x FOR x IN string_split_regex(lower({c}), '[\\s/:,()]+') IF x <> '']"
KEYWORD_GAP_BY_COURSE_SQL = f"""
WITH s AS (SELECT dataset_id, lower(regexp_replace(search_keyword, '^\\s+|\\s+$', '', 'g')) AS keyword, count(*) AS searches
           FROM search_facts GROUP BY ALL HAVING count(*) >= 3),
names AS (SELECT dataset_id, course_id, course_name FROM view_facts UNION SELECT dataset_id, course_id, course_name FROM enroll_facts),
found AS (SELECT s.dataset_id, keyword, course_id, min(course_name) AS course_name, any_value(searches) AS searches FROM s JOIN names n
          ON n.dataset_id = s.dataset_id AND course_id <> '' AND len({_WORDS.format(c="keyword")}) > 0
          AND list_has_all({_WORDS.format(c="course_name")}, {_WORDS.format(c="keyword")}) GROUP BY ALL),
v AS (SELECT dataset_id, course_id, lower(regexp_replace(search_keyword, '^\\s+|\\s+$', '', 'g')) AS keyword, count(*) AS n FROM view_facts GROUP BY ALL)
SELECT dataset_id, keyword, course_id, course_name, searches, coalesce(n, 0) AS views_after, coalesce(n, 0) / searches * 100 AS view_rate
FROM found LEFT JOIN v USING (dataset_id, course_id, keyword) WHERE coalesce(n, 0) / searches * 100 < 25
"""


def keyword_gap_by_course(spark: SparkSession, root: str) -> DataFrame:
    """Courses that match often-searched keywords but are rarely viewed after those searches."""
    return keyword_gaps.keyword_gaps(events(spark, root))
