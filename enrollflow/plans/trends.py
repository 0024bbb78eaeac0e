"""Time-trend and statistics jobs over the stored facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from enrollflow.operators import stats, trends
from enrollflow.plans.common import events

_VE_SQL = """
ve AS (SELECT dataset_id, timestamp, 1 AS is_view, 0 AS is_enroll FROM view_facts
       UNION ALL SELECT dataset_id, timestamp, 0, 1 FROM enroll_facts),
viewed AS (SELECT DISTINCT dataset_id FROM view_facts)"""


def _by_sql(key: str, name: str) -> str:
    return f"WITH {_VE_SQL.strip()}\n" + f"""
SELECT dataset_id, {key} AS {name}, sum(is_view)::BIGINT AS views, sum(is_enroll)::BIGINT AS enrollments
FROM ve WHERE dataset_id IN (SELECT dataset_id FROM viewed) GROUP BY ALL
"""


TREND_DAILY_SQL = _by_sql("CAST(timestamp AS DATE)", "date")
TREND_MONTHLY_SQL = _by_sql("strftime(timestamp, '%Y-%m')", "month")


def trend_daily(spark: SparkSession, root: str) -> DataFrame:
    return trends.trend_daily(events(spark, root))


def trend_monthly(spark: SparkSession, root: str) -> DataFrame:
    return trends.trend_monthly(events(spark, root))


TREND_WEEKDAY_SQL = f"WITH {_VE_SQL.strip()}," + """
grid AS (SELECT dataset_id, w FROM viewed, range(7) t(w)),
c AS (SELECT dataset_id, (isodow(timestamp) - 1)::BIGINT AS w, sum(is_view) AS v, sum(is_enroll) AS e
      FROM ve GROUP BY ALL)
SELECT g.dataset_id, g.w AS weekday_order,
  ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][g.w + 1] AS weekday,
  coalesce(c.v, 0)::BIGINT AS views, coalesce(c.e, 0)::BIGINT AS enrollments
FROM grid g LEFT JOIN c ON c.dataset_id = g.dataset_id AND c.w = g.w
"""


def trend_weekday(spark: SparkSession, root: str) -> DataFrame:
    return trends.trend_weekday(events(spark, root))


TREND_HOURLY_SQL = f"WITH {_VE_SQL.strip()}," + """
grid AS (SELECT dataset_id, h FROM viewed, range(24) t(h)),
c AS (SELECT dataset_id, hour(timestamp)::BIGINT AS h, sum(is_view) AS v, sum(is_enroll) AS e
      FROM ve GROUP BY ALL)
SELECT g.dataset_id, g.h AS hour, coalesce(c.v, 0)::BIGINT AS views, coalesce(c.e, 0)::BIGINT AS enrollments
FROM grid g LEFT JOIN c ON c.dataset_id = g.dataset_id AND c.h = g.h
"""


def trend_hourly(spark: SparkSession, root: str) -> DataFrame:
    return trends.trend_hourly(events(spark, root))


ACTIVITY_HEATMAP_SQL = f"WITH {_VE_SQL.strip()}," + """
grid AS (SELECT dataset_id, w, h FROM viewed, range(7) a(w), range(24) b(h)),
c AS (SELECT dataset_id, (isodow(timestamp) - 1)::BIGINT AS w, hour(timestamp)::BIGINT AS h, count(*) AS n
      FROM ve GROUP BY ALL)
SELECT g.dataset_id, g.w AS weekday_order,
  ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][g.w + 1] AS weekday,
  g.h AS hour, coalesce(c.n, 0)::BIGINT AS events
FROM grid g LEFT JOIN c ON c.dataset_id = g.dataset_id AND c.w = g.w AND c.h = g.h
"""


def activity_heatmap(spark: SparkSession, root: str) -> DataFrame:
    return trends.activity_heatmap(events(spark, root))


def _peak_sql(table: str, name: str) -> str:
    return f"""(SELECT dataset_id, printf('%02d:00', arg_min(h, (-n, h))) AS {name}
  FROM (SELECT dataset_id, hour(timestamp) AS h, count(*) AS n FROM {table} GROUP BY ALL)
  GROUP BY dataset_id)"""


PEAK_HOURS_SQL = f"""
SELECT v.dataset_id,
  coalesce(s.peak_search_hour, 'N/A') AS peak_search_hour,
  coalesce(pv.peak_view_hour, 'N/A') AS peak_view_hour,
  coalesce(e.peak_enroll_hour, 'N/A') AS peak_enroll_hour
FROM (SELECT DISTINCT dataset_id FROM view_facts) v
LEFT JOIN {_peak_sql("search_facts", "peak_search_hour")} s ON s.dataset_id = v.dataset_id
LEFT JOIN {_peak_sql("view_facts", "peak_view_hour")} pv ON pv.dataset_id = v.dataset_id
LEFT JOIN {_peak_sql("enroll_facts", "peak_enroll_hour")} e ON e.dataset_id = v.dataset_id
"""


def peak_hours(spark: SparkSession, root: str) -> DataFrame:
    return trends.peak_hours(events(spark, root))


DAILY_SEARCHES_SQL = """
SELECT dataset_id, CAST(timestamp AS DATE) AS date, count(*) AS searches FROM search_facts GROUP BY ALL
"""


def daily_searches(spark: SparkSession, root: str) -> DataFrame:
    return trends.daily_searches(events(spark, root))


MONTHLY_ENROLLMENTS_SQL = """
SELECT dataset_id, strftime(timestamp, '%Y-%m') AS month, count(*) AS enrollments FROM enroll_facts GROUP BY ALL
"""


def monthly_enrollments(spark: SparkSession, root: str) -> DataFrame:
    return trends.monthly_enrollments(events(spark, root))


CUMULATIVE_ENROLLMENTS_SQL = """
SELECT dataset_id, date, enrollments,
  sum(enrollments) OVER (PARTITION BY dataset_id ORDER BY date)::BIGINT AS cumulative_enrollments
FROM (SELECT dataset_id, CAST(timestamp AS DATE) AS date, count(*) AS enrollments FROM enroll_facts GROUP BY ALL)
"""


def cumulative_enrollments(spark: SparkSession, root: str) -> DataFrame:
    return trends.cumulative_enrollments(events(spark, root))


ROLLING_DAILY_VIEWS_SQL = """
SELECT dataset_id, date, views,
  printf('%.2f', avg(views) OVER (PARTITION BY dataset_id ORDER BY date
                                  ROWS BETWEEN 2 PRECEDING AND CURRENT ROW))::DOUBLE AS rolling_avg
FROM (SELECT dataset_id, CAST(timestamp AS DATE) AS date, count(*) AS views FROM view_facts GROUP BY ALL)
"""


def rolling_daily_views(spark: SparkSession, root: str) -> DataFrame:
    return trends.rolling_daily_views(events(spark, root))


# ---------------------------------------------------------------- statistics

_PER_COURSE_SQL = """
pc AS (SELECT dataset_id, course_id, sum(v) AS x, sum(e) AS y FROM (
         SELECT dataset_id, course_id, 1 AS v, 0 AS e FROM view_facts
         UNION ALL SELECT dataset_id, course_id, 0, 1 FROM enroll_facts) GROUP BY ALL),
corr_in AS (SELECT dataset_id, count(*) AS n, sum(x) AS sv, sum(y) AS se,
                   min(x) = max(x) OR min(y) = max(y) AS flat,
                   covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) AS r
            FROM pc GROUP BY dataset_id),
corr AS (SELECT dataset_id,
  CASE WHEN n < 2 OR sv = 0 OR se = 0 OR flat THEN 0.0 ELSE printf('%.3f', r)::DOUBLE END AS coefficient,
  CASE WHEN n < 2 OR sv = 0 OR se = 0 THEN 'No Data'
       WHEN flat THEN 'Negligible Relationship'
       WHEN abs(r) >= 0.7 THEN 'Very Strong' || CASE WHEN r > 0 THEN ' Positive' ELSE ' Negative' END
       WHEN abs(r) >= 0.4 THEN 'Moderate' || CASE WHEN r > 0 THEN ' Positive' ELSE ' Negative' END
       WHEN abs(r) >= 0.1 THEN 'Weak' || CASE WHEN r > 0 THEN ' Positive' ELSE ' Negative' END
       ELSE 'Negligible Relationship' END AS strength
  FROM corr_in)"""

VIEWS_ENROLLMENTS_CORRELATION_SQL = f"WITH {_PER_COURSE_SQL.strip()}\nSELECT * FROM corr"


def views_enrollments_correlation(spark: SparkSession, root: str) -> DataFrame:
    return stats.views_enrollments_correlation(events(spark, root))


_DISTRIBUTION_SQL = """
vx AS (SELECT dataset_id, course_id, count(*)::DOUBLE AS x FROM view_facts GROUP BY ALL),
dist AS (SELECT dataset_id,
  printf('%.2f', avg(x))::DOUBLE AS mean,
  printf('%.2f', median(x))::DOUBLE AS median,
  CASE WHEN count(*) < 2 THEN 0.0 ELSE printf('%.2f', stddev_samp(x))::DOUBLE END AS std_dev,
  CASE WHEN count(*) < 3 OR min(x) = max(x) THEN 0.0 ELSE printf('%.2f', skewness(x))::DOUBLE END AS skewness
  FROM vx GROUP BY dataset_id)"""

VIEWS_DISTRIBUTION_SQL = f"WITH {_DISTRIBUTION_SQL.strip()}\nSELECT * FROM dist"


def views_distribution(spark: SparkSession, root: str) -> DataFrame:
    return stats.views_distribution(events(spark, root))


_OUTLIERS_SQL = """
dv AS (SELECT dataset_id, CAST(timestamp AS DATE) AS date, count(*) AS views FROM view_facts GROUP BY ALL),
q AS (SELECT dataset_id, quantile_cont(views, 0.25) AS q1, quantile_cont(views, 0.75) AS q3
      FROM dv GROUP BY dataset_id HAVING count(*) >= 4),
outliers AS (
  SELECT dv.dataset_id, dv.date, dv.views,
    CASE WHEN dv.views > q3 + 1.5 * (q3 - q1) THEN 'Unusually High' ELSE 'Unusually Low' END AS status,
    round_even((q1 - 1.5 * (q3 - q1)) * 10, 0) / 10 AS lower_bound,
    round_even((q3 + 1.5 * (q3 - q1)) * 10, 0) / 10 AS upper_bound
  FROM dv JOIN q USING (dataset_id)
  WHERE dv.views < q1 - 1.5 * (q3 - q1) OR dv.views > q3 + 1.5 * (q3 - q1))"""

DAILY_VIEW_OUTLIERS_SQL = f"WITH {_OUTLIERS_SQL.strip()}\nSELECT * FROM outliers"


def daily_view_outliers(spark: SparkSession, root: str) -> DataFrame:
    return stats.daily_view_outliers(events(spark, root))


def approx_view_outlier_fences(spark: SparkSession, root: str) -> DataFrame:
    return stats.approx_view_outlier_fences(events(spark, root))


ADVANCED_EDA_REPORT_SQL = f"WITH {_PER_COURSE_SQL.strip()}, {_DISTRIBUTION_SQL.strip()}, {_OUTLIERS_SQL.strip()}" + """
SELECT c.dataset_id, c.coefficient, c.strength,
  coalesce(d.mean, 0.0) AS mean, coalesce(d.median, 0.0) AS median,
  coalesce(d.std_dev, 0.0) AS std_dev, coalesce(d.skewness, 0.0) AS skewness,
  coalesce((SELECT count(*) FROM outliers o WHERE o.dataset_id = c.dataset_id), 0)::BIGINT AS outlier_days
FROM corr c LEFT JOIN dist d USING (dataset_id)
"""


def advanced_eda_report(spark: SparkSession, root: str) -> DataFrame:
    return stats.advanced_eda_report(events(spark, root))
