"""Dashboard jobs over the stored facts: filters, KPIs, funnel, course and category
tables. Each function reads the fact tables under ``root`` and returns a lazy frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrollflow.operators import categories, courses, kpis, profile, users
from enrollflow.operators.filters import (
    Filters,
    apply_filters,
    filter_category as _filter_category,
    filter_course as _filter_course,
    filter_date_range as _filter_date_range,
)
from enrollflow.plans.common import (
    ATTRIBUTION_SQL,
    CATEGORY_ROWS_SQL,
    COURSE_ROWS_SQL,
    EVENTS_SQL,
    events,
    with_ctes,
)
from enrollflow.sources.tables import CATEGORY_LIST, RAW_ACTIVITY, UPLOADS, VIEW_FACTS, read_table

# Example selections used by the ready-made filtered jobs.
EXAMPLE_COURSE = "C_2040"
EXAMPLE_OTHER_COURSE = "C_3001"
EXAMPLE_CATEGORY = "Data Science"

# ---------------------------------------------------------------- scans and filters

SCAN_DATASET_SQL = with_ctes(EVENTS_SQL) + "SELECT * FROM events"


def scan_dataset(spark: SparkSession, root: str) -> DataFrame:
    """All stored facts as one event table with an action column."""
    return events(spark, root)


FILTER_COURSE_SQL = with_ctes(EVENTS_SQL) + "SELECT * FROM events WHERE course_id = 'C_2040'"


def filter_course(spark: SparkSession, root: str, course_id: str = EXAMPLE_COURSE) -> DataFrame:
    return _filter_course(events(spark, root), course_id)


FILTER_CATEGORY_SQL = with_ctes(EVENTS_SQL) + """
SELECT * FROM events WHERE action <> 'search' AND category = 'Data Science'
UNION ALL
SELECT * FROM events s WHERE action = 'search' AND EXISTS (
  SELECT 1 FROM events c WHERE c.action <> 'search' AND c.category = 'Data Science'
    AND c.dataset_id = s.dataset_id AND c.course_id = s.course_id)
"""


def filter_category(spark: SparkSession, root: str, category: str = EXAMPLE_CATEGORY) -> DataFrame:
    return _filter_category(events(spark, root), category)


FILTER_DATE_RANGE_SQL = with_ctes(EVENTS_SQL) + """
SELECT * FROM events
WHERE timestamp >= TIMESTAMP '2026-04-01 00:00:00' AND timestamp <= TIMESTAMP '2026-04-30 23:59:59'
"""


def filter_date_range(
    spark: SparkSession, root: str, start: str = "2026-04-01", end: str = "2026-04-30"
) -> DataFrame:
    return _filter_date_range(events(spark, root), start, end)


FILTER_COMBINED_SQL = with_ctes(EVENTS_SQL) + """
SELECT * FROM (
  SELECT * FROM events WHERE action <> 'search' AND category = 'Data Science'
  UNION ALL
  SELECT * FROM events s WHERE action = 'search' AND EXISTS (
    SELECT 1 FROM events c WHERE c.action <> 'search' AND c.category = 'Data Science'
      AND c.dataset_id = s.dataset_id AND c.course_id = s.course_id)
) WHERE timestamp >= TIMESTAMP '2026-04-01 00:00:00' AND timestamp <= TIMESTAMP '2026-06-30 23:59:59'
"""


def filter_combined(
    spark: SparkSession,
    root: str,
    course_id: str = "",
    category: str = EXAMPLE_CATEGORY,
    start: str = "2026-04-01",
    end: str = "2026-06-30",
) -> DataFrame:
    return apply_filters(events(spark, root), Filters(course_id, category, start, end))


COURSE_OPTIONS_SQL = """
SELECT DISTINCT dataset_id, course_name FROM (
  SELECT dataset_id, course_name FROM view_facts UNION ALL
  SELECT dataset_id, course_name FROM enroll_facts)
WHERE course_name IS NOT NULL AND course_name <> ''
"""


def course_options(spark: SparkSession, root: str) -> DataFrame:
    return courses.course_options(events(spark, root))


DATE_BOUNDS_SQL = """
SELECT dataset_id, CAST(min(timestamp) AS DATE) AS min_date, CAST(max(timestamp) AS DATE) AS max_date
FROM view_facts GROUP BY dataset_id
"""


def date_bounds(spark: SparkSession, root: str) -> DataFrame:
    return courses.date_bounds(events(spark, root))


RESOLVE_COURSE_ID_SQL = """
SELECT dataset_id, course_name, arg_min(course_id, k) AS course_id FROM (
  SELECT dataset_id, course_name, course_id, view_id::DOUBLE AS k FROM view_facts
  UNION ALL
  SELECT dataset_id, course_name, course_id, 1e15 + enroll_id FROM enroll_facts)
WHERE course_name IS NOT NULL AND course_name <> ''
GROUP BY dataset_id, course_name
"""


def resolve_course_id(spark: SparkSession, root: str) -> DataFrame:
    return courses.resolve_course_id(events(spark, root))


# ---------------------------------------------------------------- KPIs and funnel

KPI_TOTALS_SQL = with_ctes(EVENTS_SQL) + """
SELECT dataset_id,
  count_if(action = 'search') AS total_searches,
  count_if(action = 'view') AS total_views,
  count_if(action = 'enroll') AS total_enrollments,
  CASE WHEN count_if(action = 'view') = 0 THEN 0.0 ELSE
    printf('%.2f', count_if(action = 'enroll')::DOUBLE / count_if(action = 'view') * 100)::DOUBLE
  END AS conversion_rate
FROM events GROUP BY dataset_id
"""


def kpi_totals(spark: SparkSession, root: str) -> DataFrame:
    return kpis.kpi_totals(events(spark, root))


FILTERED_KPI_TOTALS_SQL = with_ctes(EVENTS_SQL) + """,
kept AS (
  SELECT * FROM (
    SELECT * FROM events WHERE action <> 'search' AND category = 'Data Science'
    UNION ALL
    SELECT * FROM events s WHERE action = 'search' AND EXISTS (
      SELECT 1 FROM events c WHERE c.action <> 'search' AND c.category = 'Data Science'
        AND c.dataset_id = s.dataset_id AND c.course_id = s.course_id)
  ) WHERE timestamp >= TIMESTAMP '2026-04-01 00:00:00' AND timestamp <= TIMESTAMP '2026-06-30 23:59:59'
)
SELECT dataset_id,
  count_if(action = 'search') AS total_searches,
  count_if(action = 'view') AS total_views,
  count_if(action = 'enroll') AS total_enrollments,
  CASE WHEN count_if(action = 'view') = 0 THEN 0.0 ELSE
    printf('%.2f', count_if(action = 'enroll')::DOUBLE / count_if(action = 'view') * 100)::DOUBLE
  END AS conversion_rate
FROM kept GROUP BY dataset_id
"""


def filtered_kpi_totals(
    spark: SparkSession,
    root: str,
    category: str = EXAMPLE_CATEGORY,
    start: str = "2026-04-01",
    end: str = "2026-06-30",
) -> DataFrame:
    return kpis.kpi_totals(apply_filters(events(spark, root), Filters("", category, start, end)))


KPI_COURSE_AVERAGES_SQL = """
WITH c AS (
  SELECT dataset_id, count_if(a = 'v') AS v, count_if(a = 'e') AS e,
         count(DISTINCT CASE WHEN a = 'v' THEN course_id END) AS n
  FROM (SELECT dataset_id, course_id, 'v' AS a FROM view_facts
        UNION ALL SELECT dataset_id, course_id, 'e' FROM enroll_facts)
  GROUP BY dataset_id)
SELECT dataset_id,
  CASE WHEN n = 0 THEN 0.0 ELSE printf('%.2f', v::DOUBLE / n)::DOUBLE END AS avg_views_per_course,
  CASE WHEN n = 0 THEN 0.0 ELSE printf('%.2f', e::DOUBLE / n)::DOUBLE END AS avg_enrollments_per_course
FROM c
"""


def kpi_course_averages(spark: SparkSession, root: str) -> DataFrame:
    return kpis.kpi_course_averages(events(spark, root))


KPI_HIGHEST_VIEWED_SQL = """
SELECT dataset_id, arg_min(course_name, (-views, course_name)) AS highest_viewed_course,
       max(views) AS highest_views_count
FROM (SELECT dataset_id, course_name, count(*) AS views FROM view_facts GROUP BY ALL)
GROUP BY dataset_id
"""


def kpi_highest_viewed(spark: SparkSession, root: str) -> DataFrame:
    return kpis.kpi_highest_viewed(events(spark, root))


KPI_LOWEST_CONVERSION_SQL = """
WITH n AS (
  SELECT v.dataset_id, v.course_name, v.views, coalesce(e.n, 0)::DOUBLE / v.views * 100 AS rate
  FROM (SELECT dataset_id, course_name, count(*) AS views FROM view_facts GROUP BY ALL) v
  LEFT JOIN (SELECT dataset_id, course_name, count(*) AS n FROM enroll_facts GROUP BY ALL) e
    ON e.dataset_id = v.dataset_id AND e.course_name = v.course_name)
SELECT dataset_id, arg_min(course_name, (views < 5, rate, course_name)) AS lowest_conversion_course,
       printf('%.2f', arg_min(rate, (views < 5, rate, course_name)))::DOUBLE AS lowest_conversion_rate
FROM n GROUP BY dataset_id
"""


def kpi_lowest_conversion(spark: SparkSession, root: str) -> DataFrame:
    return kpis.kpi_lowest_conversion(events(spark, root))


KPI_CATEGORY_EXTREMES_SQL = """
WITH c AS (
  SELECT v.dataset_id, v.category, coalesce(e.n, 0)::DOUBLE / v.views * 100 AS rate
  FROM (SELECT dataset_id, category, count(*) AS views FROM view_facts GROUP BY ALL) v
  LEFT JOIN (SELECT dataset_id, category, count(*) AS n FROM enroll_facts GROUP BY ALL) e
    ON e.dataset_id = v.dataset_id AND e.category = v.category)
SELECT dataset_id,
  arg_min(category, (-rate, category)) AS best_category,
  printf('%.2f', max(rate))::DOUBLE AS best_category_rate,
  arg_min(category, (rate, category)) AS lowest_category,
  printf('%.2f', min(rate))::DOUBLE AS lowest_category_rate
FROM c GROUP BY dataset_id
"""


def kpi_category_extremes(spark: SparkSession, root: str) -> DataFrame:
    return kpis.kpi_category_extremes(events(spark, root))


KPI_PEAK_HOUR_SQL = """
SELECT dataset_id, arg_min(h, (-n, h)) AS peak_hour,
       printf('%02d:00 - %02d:00', arg_min(h, (-n, h)), arg_min(h, (-n, h)) + 1) AS peak_enrollment_hour
FROM (SELECT dataset_id, hour(timestamp)::BIGINT AS h, count(*) AS n FROM enroll_facts GROUP BY ALL)
GROUP BY dataset_id
"""


def kpi_peak_hour(spark: SparkSession, root: str) -> DataFrame:
    return kpis.kpi_peak_hour(events(spark, root))


FUNNEL_SQL = with_ctes(EVENTS_SQL) + """,
c AS (SELECT dataset_id, count_if(action = 'search') AS s, count_if(action = 'view') AS v,
             count_if(action = 'enroll') AS e FROM events GROUP BY dataset_id)
SELECT dataset_id, 1::BIGINT AS stage_order, 'Searches' AS stage, s AS events,
       CASE WHEN s = 0 THEN NULL ELSE s::DOUBLE / s * 100 END AS pct_of_initial FROM c
UNION ALL
SELECT dataset_id, 2, 'Course Views', v, CASE WHEN s = 0 THEN NULL ELSE v::DOUBLE / s * 100 END FROM c
UNION ALL
SELECT dataset_id, 3, 'Enrollments', e, CASE WHEN s = 0 THEN NULL ELSE e::DOUBLE / s * 100 END FROM c
"""


def funnel(spark: SparkSession, root: str) -> DataFrame:
    return kpis.funnel(events(spark, root))


FUNNEL_DASHBOARD_SQL = with_ctes(EVENTS_SQL) + """,
t AS (SELECT dataset_id, count_if(action = 'search') AS s, count_if(action = 'view') AS v,
             count_if(action = 'enroll') AS e,
             count(DISTINCT CASE WHEN action = 'view' THEN course_id END) AS n
      FROM events GROUP BY dataset_id),
hv AS (""" + KPI_HIGHEST_VIEWED_SQL + """),
lc AS (""" + KPI_LOWEST_CONVERSION_SQL + """),
ce AS (""" + KPI_CATEGORY_EXTREMES_SQL + """),
ph AS (""" + KPI_PEAK_HOUR_SQL + """)
SELECT t.dataset_id, t.s AS total_searches, t.v AS total_views, t.e AS total_enrollments,
  CASE WHEN t.v = 0 THEN 0.0 ELSE printf('%.2f', t.e::DOUBLE / t.v * 100)::DOUBLE END AS conversion_rate,
  CASE WHEN t.n = 0 THEN 0.0 ELSE printf('%.2f', t.v::DOUBLE / t.n)::DOUBLE END AS avg_views_per_course,
  CASE WHEN t.n = 0 THEN 0.0 ELSE printf('%.2f', t.e::DOUBLE / t.n)::DOUBLE END AS avg_enrollments_per_course,
  coalesce(hv.highest_viewed_course, 'N/A') AS highest_viewed_course,
  coalesce(hv.highest_views_count, 0) AS highest_views_count,
  coalesce(lc.lowest_conversion_course, 'N/A') AS lowest_conversion_course,
  coalesce(lc.lowest_conversion_rate, 0.0) AS lowest_conversion_rate,
  coalesce(ce.best_category, 'N/A') AS best_category,
  coalesce(ce.best_category_rate, 0.0) AS best_category_rate,
  coalesce(ce.lowest_category, 'N/A') AS lowest_category,
  coalesce(ce.lowest_category_rate, 0.0) AS lowest_category_rate,
  coalesce(ph.peak_enrollment_hour, 'N/A') AS peak_enrollment_hour
FROM t
LEFT JOIN hv ON hv.dataset_id = t.dataset_id
LEFT JOIN lc ON lc.dataset_id = t.dataset_id
LEFT JOIN ce ON ce.dataset_id = t.dataset_id
LEFT JOIN ph ON ph.dataset_id = t.dataset_id
"""


def funnel_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's full KPI row per dataset, from one pre-counted scan."""
    return kpis.kpi_summary(events(spark, root))


# ---------------------------------------------------------------- courses

COURSE_PERFORMANCE_SQL = with_ctes(COURSE_ROWS_SQL) + "SELECT * FROM course_rows"


def course_performance(spark: SparkSession, root: str) -> DataFrame:
    return courses.course_performance(events(spark, root))


FILTERED_COURSE_PERFORMANCE_SQL = COURSE_PERFORMANCE_SQL.replace(
    "FROM view_facts", "FROM view_facts WHERE timestamp BETWEEN '2026-05-01 00:00:00' AND '2026-05-31 23:59:59'"
).replace(
    "FROM enroll_facts", "FROM enroll_facts WHERE timestamp BETWEEN '2026-05-01 00:00:00' AND '2026-05-31 23:59:59'"
).replace(
    "WHERE course_id IS NOT NULL",
    "WHERE course_id IS NOT NULL AND timestamp BETWEEN '2026-05-01 00:00:00' AND '2026-05-31 23:59:59'",
)


def filtered_course_performance(
    spark: SparkSession, root: str, start: str = "2026-05-01", end: str = "2026-05-31"
) -> DataFrame:
    return courses.course_performance(_filter_date_range(events(spark, root), start, end))


COURSE_SCATTER_SQL = with_ctes(COURSE_ROWS_SQL) + """
SELECT dataset_id, course_id, course_name, category, views, enrollments FROM course_rows
"""


def course_scatter(spark: SparkSession, root: str) -> DataFrame:
    return courses.course_scatter(events(spark, root))


COURSE_HIERARCHY_SQL = with_ctes(COURSE_ROWS_SQL) + """
SELECT dataset_id, 'course' AS level, category, course_name, sum(views) AS views,
       sum(conversion_rate * views) / sum(views) AS conversion_rate
FROM course_rows GROUP BY dataset_id, category, course_name
UNION ALL
SELECT dataset_id, 'category', category, NULL, sum(views), sum(conversion_rate * views) / sum(views)
FROM course_rows GROUP BY dataset_id, category
"""


def course_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    return courses.course_hierarchy(events(spark, root))


COURSE_PLACEHOLDERS_SQL = """
WITH ids AS (SELECT DISTINCT dataset_id, course_id FROM view_facts),
h AS (SELECT *, ('0x' || substr(md5(course_id), 1, 8))::UBIGINT AS h FROM ids)
SELECT dataset_id, course_id, ((h % 150) + 80) / 10.0 AS average_time_spent,
       ['Beginner', 'Intermediate', 'Advanced'][((h % 3) + 1)::BIGINT] AS difficulty
FROM h
"""


def course_placeholders(spark: SparkSession, root: str) -> DataFrame:
    return courses.course_placeholders(events(spark, root))


_BEST_ROWS_SQL = with_ctes(COURSE_ROWS_SQL) + """,
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY dataset_id, course_id
                                 ORDER BY views DESC, course_name, category) AS r
    FROM course_rows WHERE course_id IN ('C_2040', 'C_3001')) WHERE r = 1),
both_present AS (SELECT dataset_id FROM best GROUP BY dataset_id HAVING count(*) = 2)
"""

COMPARE_COURSE_VOLUMES_SQL = _BEST_ROWS_SQL + """
SELECT b.dataset_id, course_id, course_name, m.metric, m.value
FROM best b JOIN both_present USING (dataset_id),
LATERAL (VALUES ('Views', b.views), ('Searches', b.search_count), ('Enrollments', b.enrollments)) m(metric, value)
"""


def compare_course_volumes(
    spark: SparkSession, root: str, course_a: str = EXAMPLE_COURSE, course_b: str = EXAMPLE_OTHER_COURSE
) -> DataFrame:
    return courses.compare_course_volumes(events(spark, root), course_a, course_b)


COMPARE_COURSE_PROFILES_SQL = _BEST_ROWS_SQL + """,
mx AS (SELECT dataset_id, max(views) AS mv FROM course_rows GROUP BY dataset_id)
SELECT b.dataset_id, course_id, course_name, conversion_rate,
       ((('0x' || substr(md5(course_id), 1, 8))::UBIGINT % 150) + 80) / 10.0 AS average_time_spent,
       views::DOUBLE / mv * 100 AS popularity_index
FROM best b JOIN both_present USING (dataset_id) JOIN mx USING (dataset_id)
"""


def compare_course_profiles(
    spark: SparkSession, root: str, course_a: str = EXAMPLE_COURSE, course_b: str = EXAMPLE_OTHER_COURSE
) -> DataFrame:
    return courses.compare_course_profiles(events(spark, root), course_a, course_b)


def _top_sql(metric: str, out: str, k: int = 10) -> str:
    return with_ctes(COURSE_ROWS_SQL) + f"""
SELECT dataset_id, rank, course_id, course_name, {out} FROM (
  SELECT *, row_number() OVER (PARTITION BY dataset_id
                               ORDER BY {metric} DESC, course_id, course_name, category) AS rank
  FROM course_rows) WHERE rank <= {k}
"""


TOP_VIEWED_COURSES_SQL = _top_sql("views", "views")
TOP_ENROLLED_COURSES_SQL = _top_sql("enrollments", "enrollments")
TOP_CONVERTING_COURSES_SQL = _top_sql("conversion_rate", "conversion_rate")
TOP_ENROLLED_CONVERSION_SQL = _top_sql("enrollments", "conversion_rate")


def top_viewed_courses(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return courses.top_viewed_courses(events(spark, root), k)


def top_enrolled_courses(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return courses.top_enrolled_courses(events(spark, root), k)


def top_converting_courses(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return courses.top_converting_courses(events(spark, root), k)


def top_enrolled_conversion(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return courses.top_enrolled_conversion(events(spark, root), k)


# ---------------------------------------------------------------- categories

COURSE_CATEGORY_MAP_SQL = with_ctes(ATTRIBUTION_SQL) + "SELECT * FROM course_map"


def course_category_map(spark: SparkSession, root: str) -> DataFrame:
    return categories.course_category_map(events(spark, root))


ATTRIBUTE_SEARCHES_SQL = with_ctes(ATTRIBUTION_SQL) + "SELECT * FROM attributed"


def attribute_searches(spark: SparkSession, root: str) -> DataFrame:
    return categories.attribute_searches(events(spark, root))


CATEGORY_ANALYSIS_SQL = with_ctes(CATEGORY_ROWS_SQL, ATTRIBUTION_SQL) + """
SELECT c.dataset_id, c.category, c.views, c.enrollments, c.conversion_rate,
       coalesce(a.searches, 0) AS average_searches
FROM category_rows c
LEFT JOIN attributed a ON a.dataset_id = c.dataset_id AND a.category = c.category
"""


def category_analysis(spark: SparkSession, root: str) -> DataFrame:
    return categories.category_analysis(events(spark, root))


CATEGORY_VOLUMES_SQL = with_ctes(CATEGORY_ROWS_SQL) + """
SELECT dataset_id, category, 'Views' AS metric, views AS value FROM category_rows
UNION ALL
SELECT dataset_id, category, 'Enrollments', enrollments FROM category_rows
"""


def category_volumes(spark: SparkSession, root: str) -> DataFrame:
    return categories.category_volumes(events(spark, root))


VIEWS_BY_CATEGORY_SQL = with_ctes(CATEGORY_ROWS_SQL) + "SELECT dataset_id, category, views FROM category_rows"


def views_by_category(spark: SparkSession, root: str) -> DataFrame:
    return categories.views_by_category(events(spark, root))


ENROLLMENTS_BY_CATEGORY_SQL = (
    with_ctes(CATEGORY_ROWS_SQL) + "SELECT dataset_id, category, enrollments FROM category_rows"
)


def enrollments_by_category(spark: SparkSession, root: str) -> DataFrame:
    return categories.enrollments_by_category(events(spark, root))


CONVERSION_BY_CATEGORY_SQL = (
    with_ctes(CATEGORY_ROWS_SQL) + "SELECT dataset_id, category, conversion_rate FROM category_rows"
)


def conversion_by_category(spark: SparkSession, root: str) -> DataFrame:
    return categories.conversion_by_category(events(spark, root))


SEARCHES_BY_CATEGORY_SQL = with_ctes(CATEGORY_ROWS_SQL, ATTRIBUTION_SQL) + """
SELECT c.dataset_id, c.category, coalesce(a.searches, 0) AS searches
FROM category_rows c
LEFT JOIN attributed a ON a.dataset_id = c.dataset_id AND a.category = c.category
"""


def searches_by_category(spark: SparkSession, root: str) -> DataFrame:
    return categories.searches_by_category(events(spark, root))


ENROLLMENT_SHARE_SQL = with_ctes(CATEGORY_ROWS_SQL) + """
SELECT dataset_id, category, enrollments,
  CASE WHEN sum(enrollments) OVER (PARTITION BY dataset_id) = 0 THEN NULL
       ELSE enrollments::DOUBLE / sum(enrollments) OVER (PARTITION BY dataset_id) * 100 END AS share_pct
FROM category_rows
"""


def enrollment_share(spark: SparkSession, root: str) -> DataFrame:
    return categories.enrollment_share(events(spark, root))


SEARCH_SHARE_SQL = with_ctes(CATEGORY_ROWS_SQL, ATTRIBUTION_SQL) + """,
x AS (SELECT c.dataset_id, c.category, coalesce(a.searches, 0) AS searches
      FROM category_rows c
      LEFT JOIN attributed a ON a.dataset_id = c.dataset_id AND a.category = c.category)
SELECT dataset_id, category, searches,
  CASE WHEN sum(searches) OVER (PARTITION BY dataset_id) = 0 THEN NULL
       ELSE searches::DOUBLE / sum(searches) OVER (PARTITION BY dataset_id) * 100 END AS share_pct
FROM x
"""


def search_share(spark: SparkSession, root: str) -> DataFrame:
    return categories.search_share(events(spark, root))


def kpi_summary(
    spark: SparkSession,
    root: str,
    course_id: str = "",
    category: str = EXAMPLE_CATEGORY,
    start: str = "2026-04-01",
    end: str = "2026-06-30",
) -> DataFrame:
    """The full KPI row per dataset after the dashboard's course, category and date
    filters."""
    return kpis.kpi_summary(apply_filters(events(spark, root), Filters(course_id, category, start, end)))


COURSE_USER_FUNNEL_SQL = """
WITH u AS (
  SELECT dataset_id, course_id, user_id,
         min(CASE WHEN a = 'v' THEN timestamp END) AS first_view,
         max(CASE WHEN a = 'e' THEN timestamp END) AS last_enroll
  FROM (SELECT dataset_id, course_id, user_id, timestamp, 'v' AS a FROM view_facts
        UNION ALL SELECT dataset_id, course_id, user_id, timestamp, 'e' FROM enroll_facts)
  WHERE user_id NOT IN ('', 'nan', 'U_UNKNOWN')
  GROUP BY ALL)
SELECT dataset_id, course_id, count(first_view) AS viewers, count(last_enroll) AS enrollers,
  count_if(coalesce(last_enroll >= first_view, false)) AS converted_viewers,
  CASE WHEN count(first_view) = 0 THEN 0.0
       ELSE printf('%.2f', count_if(coalesce(last_enroll >= first_view, false))::DOUBLE / count(first_view) * 100)::DOUBLE
  END AS user_conversion_rate
FROM u GROUP BY dataset_id, course_id
"""


def course_user_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users per course: viewers, enrollers and viewers who went on to enroll."""
    return users.course_user_funnel(events(spark, root))


CATEGORY_OPTIONS_SQL = """
SELECT dataset_id, category, bool_or(listed) AS in_menu, CAST(sum(views) AS BIGINT) AS views FROM (
  SELECT dataset_id, name AS category, true AS listed, 0 AS views FROM category_list
  UNION ALL
  SELECT dataset_id, category, false, 1 FROM view_facts)
WHERE category IS NOT NULL GROUP BY dataset_id, category
"""


def category_options(spark: SparkSession, root: str) -> DataFrame:
    """The stored category menu next to the viewed categories, to show which cannot be selected."""
    menu = read_table(spark, root, CATEGORY_LIST).select("dataset_id", F.col("name").alias("category"))
    views = read_table(spark, root, VIEW_FACTS).select("dataset_id", "category")
    return categories.category_options(menu, views)


DATASET_REGISTRY_SQL = """
WITH raw AS (SELECT dataset_id, count(*) AS n FROM raw_activity GROUP BY dataset_id),
facts AS (SELECT dataset_id, count(*) AS n FROM (
  SELECT dataset_id FROM view_facts UNION ALL SELECT dataset_id FROM enroll_facts
  UNION ALL SELECT dataset_id FROM search_facts) GROUP BY dataset_id)
SELECT owner_id, u.dataset_id, filename, uploaded_at, coalesce(raw.n, facts.n, 0) AS row_count,
       CASE WHEN raw.n IS NOT NULL THEN 8 END AS col_count, is_active
FROM uploads u LEFT JOIN raw ON raw.dataset_id = u.dataset_id LEFT JOIN facts ON facts.dataset_id = u.dataset_id
"""


def dataset_registry(spark: SparkSession, root: str) -> DataFrame:
    """Every uploaded dataset with its owner, size and active flag."""
    uploads = read_table(spark, root, UPLOADS)
    return profile.dataset_registry(uploads, read_table(spark, root, RAW_ACTIVITY), events(spark, root))


SESSION_DROPOFF_SQL = """
WITH e AS (
  SELECT dataset_id, user_id, timestamp, 0 AS stage FROM search_facts
  UNION ALL SELECT dataset_id, user_id, timestamp, 1 FROM view_facts
  UNION ALL SELECT dataset_id, user_id, timestamp, 2 FROM enroll_facts),
known AS (SELECT * FROM e WHERE user_id NOT IN ('', 'nan', 'U_UNKNOWN') AND timestamp IS NOT NULL),
gaps AS (SELECT *, CASE WHEN timestamp - lag(timestamp) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
         FROM known WINDOW w AS (PARTITION BY dataset_id, user_id ORDER BY timestamp)),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY dataset_id, user_id ORDER BY timestamp) AS session FROM gaps),
sessions AS (SELECT dataset_id, max(stage) AS reached FROM numbered GROUP BY dataset_id, user_id, session)
SELECT dataset_id, count(*) AS sessions, count(*) FILTER (reached = 0) AS left_after_search,
       count(*) FILTER (reached = 1) AS left_after_view, count(*) FILTER (reached = 2) AS enrolled
FROM sessions GROUP BY dataset_id
"""


def session_dropoff(spark: SparkSession, root: str) -> DataFrame:
    """At which stage users' sessions end: after searching, after viewing, or with an enrollment."""
    return users.session_dropoff(events(spark, root))
