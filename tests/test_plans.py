"""Physical-plan properties that matter at scale: filters and column pruning reach the
parquet scans, no row-at-a-time Python runs in the analyses, no window or exchange
collapses everything into one partition, and the dashboard shares one scan."""

import os

import pytest

from enrollflow.plans import dashboard, insights, keywords, raw_logs, storage, trends

ANALYSES = {
    "course_performance": dashboard.course_performance,
    "category_analysis": dashboard.category_analysis,
    "funnel_dashboard": dashboard.funnel_dashboard,
    "filter_combined": dashboard.filter_combined,
    "top_viewed_courses": dashboard.top_viewed_courses,
    "course_user_funnel": dashboard.course_user_funnel,
    "keyword_conversion": keywords.keyword_conversion,
    "low_conversion_keywords": keywords.low_conversion_keywords,
    "trend_weekday": trends.trend_weekday,
    "activity_heatmap": trends.activity_heatmap,
    "rolling_daily_views": trends.rolling_daily_views,
    "advanced_eda_report": trends.advanced_eda_report,
    "business_insights_report": insights.business_insights_report,
    "parse_timestamps": raw_logs.parse_timestamps,
    "clean_dedup": raw_logs.clean_dedup,
    "profile_columns": raw_logs.profile_columns,
    "preview_rows": raw_logs.preview_rows,
}


@pytest.fixture
def static_plans(spark):
    """Executed plans without adaptive re-planning, so the plan text is final."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield lambda df: df._jdf.queryExecution().executedPlan().toString()
    spark.conf.set("spark.sql.adaptive.enabled", "true")


@pytest.fixture
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.mark.parametrize("name", sorted(ANALYSES))
def test_no_python_and_no_single_partition(spark, static_plans, root, name):
    plan = static_plans(ANALYSES[name](spark, root))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan


def test_filters_reach_the_scan(spark, static_plans, root):
    plan = static_plans(dashboard.filter_course(spark, root))
    assert plan.count("PushedFilters: [IsNotNull(course_id), EqualTo(course_id,C_2040)]") == 3
    plan = static_plans(dashboard.filter_date_range(spark, root))
    assert "GreaterThanOrEqual(timestamp,2026-04-01T00:00)" in plan


def test_columns_are_pruned(spark, static_plans, root):
    plan = static_plans(dashboard.course_performance(spark, root))
    for line in plan.splitlines():
        if "FileScan parquet" in line:
            assert "user_id" not in line and "timestamp" not in line and "search_keyword" not in line


def test_views_only_analysis_reads_only_views(spark, static_plans, root):
    plan = static_plans(dashboard.top_viewed_courses(spark, root))
    assert "view_facts" in plan and "search_facts" not in plan and "enroll_facts" not in plan


def test_dashboard_row_scans_each_table_once(spark, static_plans, root):
    plan = static_plans(dashboard.funnel_dashboard(spark, root))
    assert plan.count("FileScan parquet") == 3
    assert "ReusedExchange" in plan


@pytest.mark.parametrize(
    "analysis, scans",
    [
        (trends.trend_daily, 2),
        (trends.trend_monthly, 2),
        (trends.trend_weekday, 2),
        (trends.trend_hourly, 2),
        (trends.activity_heatmap, 2),
        (dashboard.course_hierarchy, 2),
        (dashboard.compare_course_profiles, 2),
        (dashboard.compare_course_volumes, 3),
    ],
    ids=lambda x: getattr(x, "__name__", x),
)
def test_each_fact_table_is_scanned_once(spark, static_plans, root, analysis, scans):
    assert static_plans(analysis(spark, root)).count("FileScan parquet") == scans


def test_top_lists_limit_before_the_shuffle(spark, static_plans, root):
    plan = static_plans(raw_logs.preview_rows(spark, root))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_upload_lookup_is_broadcast_when_small(spark, static_plans, root):
    plan = static_plans(raw_logs.parse_timestamps(spark, root))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_regex_mode_uses_arrow_batches(spark, static_plans, root):
    plan = static_plans(keywords.keyword_conversion_regex(spark, root))
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan


def test_store_reads_prune_old_commits(spark, static_plans, root):
    frame = storage.ingest_uploaded_logs(spark, root)
    plan = static_plans(frame)
    assert "dynamicpruning" in plan.lower() or "BroadcastHashJoin" in plan


@pytest.mark.parametrize(
    "job",
    [
        raw_logs.clean_dedup,
        raw_logs.duplicate_count,
        dashboard.session_dropoff,
    ],
)
def test_rows_are_spread_before_they_are_combined(spark, root, job):
    plan = job(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan[plan.rindex("Exchange hashpartitioning") :]


def test_action_texts_are_stripped_once(spark, static_plans, root):
    assert static_plans(raw_logs.normalize_actions(spark, root)).count("lower(") == 1
