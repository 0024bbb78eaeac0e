"""Analyses on small hand-built fact tables with worked-out answers."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from enrollflow.operators import categories, courses, insights, kpis, search, stats, trends
from enrollflow.operators.filters import Filters, apply_filters
from enrollflow.sources.tables import events_from_facts

FACT = (
    "{id} long, dataset_id long, timestamp timestamp_ntz, user_id string, course_id string, "
    "course_name string, category string, search_keyword string"
)
SEARCH = "search_id long, dataset_id long, timestamp timestamp_ntz, user_id string, search_keyword string, course_id string"


def ts(day, hour=12, minute=0, second=0, micro=0):
    return dt.datetime(2026, 7, day, hour, minute, second, micro)


def make_events(spark, views=(), enrolls=(), searches=()):
    """Rows are (id, dataset, ts, course_id, course_name, category, keyword) for facts
    and (id, dataset, ts, keyword, course_id) for searches."""

    def facts(rows, id_col):
        data = [(r[0], r[1], r[2], "U1", r[3], r[4], r[5], r[6]) for r in rows]
        return spark.createDataFrame(data, FACT.format(id=id_col))

    s = spark.createDataFrame([(r[0], r[1], r[2], "U1", r[3], r[4]) for r in searches], SEARCH)
    return events_from_facts(s, facts(views, "view_id"), facts(enrolls, "enroll_id"))


def rows(df, *cols):
    cols = cols or df.columns
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_two_spellings_share_enrollments(spark):
    ev = make_events(
        spark,
        views=[(1, 1, ts(1), "C1", "Intro", "Data", ""), (2, 1, ts(1), "C1", "intro", "Data", "")],
        enrolls=[(1, 1, ts(2), "C1", "Intro", "Data", ""), (2, 1, ts(2), "C1", "x", "y", ""), (3, 1, ts(2), "C1", "Intro", "Data", "")],
        searches=[(1, 1, ts(1), "intro", "C1"), (2, 1, ts(1), "intro", None)],
    )
    got = rows(courses.course_performance(ev), "course_name", "views", "enrollments", "conversion_rate", "search_count")
    assert got == [("Intro", 1, 3, 300.0, 1), ("intro", 1, 3, 300.0, 1)]


def test_category_map_latest_first_seen_and_enroll_priority(spark):
    # made up for the test: course viewed under X, then Y, then X again
    ev = make_events(
        spark,
        views=[(1, 1, ts(1), "C1", "n", "X", ""), (2, 1, ts(1), "C1", "n", "Y", ""), (3, 1, ts(1), "C1", "n", "X", ""),
               (4, 1, ts(1), "C2", "m", "X", "")],
        enrolls=[(9, 1, ts(1), "C2", "m", "Z", "")],
    )
    assert rows(categories.course_category_map(ev), "course_id", "category") == [("C1", "Y"), ("C2", "Z")]


def test_unclassified_searches_only_count_for_a_viewed_unclassified(spark):
    ev = make_events(
        spark,
        views=[(1, 1, ts(1), "C1", "n", "Data", "")],
        searches=[(1, 1, ts(1), "a", "C1"), (2, 1, ts(1), "b", None), (3, 1, ts(1), "c", "C9")],
    )
    assert rows(categories.attribute_searches(ev), "category", "searches") == [("Data", 1), ("Unclassified", 2)]
    assert rows(categories.category_analysis(ev), "category", "average_searches") == [("Data", 1)]


def test_kpis_when_views_are_missing(spark):
    ev = make_events(spark, enrolls=[(1, 1, ts(1, hour=23), "C1", "n", "D", "")])
    row = kpis.kpi_summary(ev).collect()[0]
    assert row["total_views"] == 0 and row["conversion_rate"] == 0.0
    assert row["highest_viewed_course"] == "N/A" and row["best_category"] == "N/A"
    assert row["peak_enrollment_hour"] == "23:00 - 24:00"


def test_lowest_conversion_uses_all_names_when_none_has_five_views(spark):
    views = [(i, 1, ts(1), "C1", "A", "D", "") for i in range(3)] + [(9, 1, ts(1), "C2", "B", "D", "")]
    ev = make_events(spark, views=views, enrolls=[(1, 1, ts(1), "C1", "A", "D", "")])
    assert rows(kpis.kpi_lowest_conversion(ev), "lowest_conversion_course", "lowest_conversion_rate") == [("B", 0.0)]


def test_keyword_containment_against_brute_force(spark):
    # made up for the test: keywords with regex characters, case and padding
    recorded = ["HTML basics", "ml", "c++ intro", "C++", None, "", "  Data ml ", "(beta) tools", "ünï"]
    keys = ["ml", "c++", "(beta", " Data", "ÜNÏ", "zzz"]
    views = [(i, 1, ts(1), "C1", "n", "D", k) for i, k in enumerate(recorded)]
    enrolls = [(i, 1, ts(1), "C1", "n", "D", k) for i, k in enumerate(recorded[:4])]
    searches = [(i, 1, ts(1), k, None) for i, k in enumerate(keys + ["ml", "   "])]
    ev = make_events(spark, views=views, enrolls=enrolls, searches=searches)
    got = {r["keyword"]: (r["search_count"], r["views"], r["enrollments"]) for r in search.keyword_conversion(ev).collect()}

    def brute(k, pool):
        return sum(1 for r in pool if r is not None and k.lower() in r.lower())

    want = {k: (2 if k == "ml" else 1, brute(k, recorded), brute(k, recorded[:4])) for k in keys}
    assert got == want


def test_keywords_that_begin_alike_and_very_long_ones(spark):
    # made up for the test: 2,000 keywords with the same first letters, and one of 5,000 characters
    long = "".join(chr(97 + i * i % 23) for i in range(5000))
    recorded = [f"python {i}" for i in range(2000)] + [long]
    views = [(i, 1, ts(1), "C1", "n", "D", k) for i, k in enumerate(recorded)]
    keys = recorded[:2000:7] + ["python", long[40:90], long[1000:4000], long, long + "x"]
    ev = make_events(spark, views=views, searches=[(i, 1, ts(1), k, None) for i, k in enumerate(keys)])
    want = {k: sum(k in r for r in recorded) for k in keys}
    assert {r["keyword"]: r["views"] for r in search.keyword_conversion(ev).collect()} == want
    assert {r["keyword"]: r["views"] for r in search.keyword_conversion_regex(ev).collect()} == want


def test_recorded_keywords_are_joined_as_sums(spark):
    """Each searched keyword meets one row, however many recorded keywords contain it."""
    views = [(i, 1, ts(1), "C1", "n", "D", f"python {i}") for i in range(500)]
    ev = make_events(spark, views=views)
    needles = spark.createDataFrame([(1, "python"), (1, "pyt")], "dataset_id long, needle string")
    parts = search.keyword_parts(search.recorded_keyword_counts(ev), needles)
    sums = parts.groupBy("part").agg(F.sum("views").alias("n")).where("part IN ('python', 'pyt')")
    assert rows(sums, "part", "n") == [("pyt", 500), ("python", 500)]


def test_low_conversion_keywords_order(spark):
    searches = [(i, 1, ts(1), k, None) for i, k in enumerate(["aa"] * 3 + ["bb"] * 5 + ["cc"] * 3)]
    views = [(1, 1, ts(1), "C", "n", "D", "aa"), (2, 1, ts(1), "C", "n", "D", "cc")]
    ev = make_events(spark, views=views, searches=searches)
    got = rows(search.low_conversion_keywords(ev), "rank", "keyword", "conversion_rate")
    assert got == [(1, "bb", 0.0), (2, "aa", 0.0), (3, "cc", 0.0)]


def test_correlation_edge_cases(spark):
    flat = make_events(
        spark,
        views=[(1, 1, ts(1), "C1", "n", "D", ""), (2, 1, ts(1), "C2", "m", "D", "")],
        enrolls=[(1, 1, ts(1), "C1", "n", "D", ""), (2, 1, ts(1), "C2", "m", "D", "")],
    )
    assert rows(stats.views_enrollments_correlation(flat), "coefficient", "strength") == [(0.0, "Negligible Relationship")]
    single = make_events(spark, views=[(1, 1, ts(1), "C1", "n", "D", "")], enrolls=[(1, 1, ts(1), "C1", "n", "D", "")])
    assert rows(stats.views_enrollments_correlation(single), "coefficient", "strength") == [(0.0, "No Data")]


def test_distribution_matches_pandas(spark):
    counts = {"C1": 3, "C2": 3, "C3": 8, "C4": 1, "C5": 3, "C6": 2, "C7": 2, "C8": 5, "C9": 2, "C10": 2}
    views, i = [], 0
    for cid, n in counts.items():
        for _ in range(n):
            views.append((i, 1, ts(1), cid, "n", "D", ""))
            i += 1
    got = stats.views_distribution(make_events(spark, views=views)).collect()[0]
    s = pd.Series(list(counts.values()), dtype=float)
    assert (got["mean"], got["median"], got["std_dev"], got["skewness"]) == (
        round(s.mean(), 2), round(s.median(), 2), round(s.std(), 2), round(s.skew(), 2)
    )


def test_outliers_need_four_days(spark):
    views = [(i, 1, ts(d), "C1", "n", "D", "") for i, d in enumerate([1, 1, 1, 2, 3] + [4] * 40)]
    few = make_events(spark, views=[v for v in views if v[2].day < 4])
    assert stats.daily_view_outliers(few).count() == 0
    many = make_events(spark, views=views)
    assert rows(stats.daily_view_outliers(many), "views", "status") == [(40, "Unusually High")]


def test_rolling_mean_skips_gaps(spark):
    days = {1: 5, 2: 8, 5: 7, 6: 2}
    views, i = [], 0
    for d, n in days.items():
        for _ in range(n):
            views.append((i, 1, ts(d), "C1", "n", "D", ""))
            i += 1
    got = [r["rolling_avg"] for r in trends.rolling_daily_views(make_events(spark, views=views)).orderBy("date").collect()]
    assert got == [5.0, 6.5, 6.67, 5.67]


def test_trends_need_views(spark):
    ev = make_events(spark, enrolls=[(1, 1, ts(1), "C1", "n", "D", "")])
    assert trends.trend_daily(ev).count() == 0
    assert trends.activity_heatmap(ev).count() == 0
    assert trends.cumulative_enrollments(ev).count() == 1


def test_heatmap_is_full_grid(spark):
    ev = make_events(spark, views=[(1, 7, ts(6, hour=5), "C1", "n", "D", "")])
    grid = trends.activity_heatmap(ev)
    assert grid.count() == 168
    hot = grid.where(F.col("events") > 0).collect()
    assert [(r["weekday"], r["hour"], r["events"]) for r in hot] == [("Monday", 5, 1)]


def test_category_filter_keeps_searches_viewed_out_of_range(spark):
    ev = make_events(
        spark,
        views=[(1, 1, ts(1), "C1", "n", "Data Science", "")],
        searches=[(1, 1, ts(20), "k", "C1"), (2, 1, ts(20), "k", "C2")],
    )
    kept = apply_filters(ev, Filters("", "Data Science", "2026-07-10", "2026-07-31"))
    assert rows(kept, "action", "event_id") == [("search", 1)]


def test_end_date_excludes_half_second(spark):
    ev = make_events(
        spark,
        views=[(1, 1, ts(3, 23, 59, 59, 0), "C1", "n", "D", ""), (2, 1, ts(3, 23, 59, 59, 500000), "C1", "n", "D", "")],
    )
    kept = apply_filters(ev, Filters(end_date="2026-07-03"))
    assert rows(kept, "event_id") == [(1,)]


def test_insights_order_and_no_data(spark):
    views = [(i, 1, ts(1, hour=9), "C1", "Big", "D", "") for i in range(6)] + [(9, 1, ts(1), "C2", "Small", "E", "")]
    enrolls = [(1, 1, ts(1, hour=23), "C2", "Small", "E", "")]
    searches = [(i, 1, ts(1), "zz", None) for i in range(3)] + [(9, 2, ts(1), "q", None)]
    ev = make_events(spark, views=views, enrolls=enrolls, searches=searches)
    got = insights.business_insights(ev).orderBy("dataset_id", "rule_order").collect()
    assert [(r["dataset_id"], r["rule_order"], r["type"], r["subject"]) for r in got] == [
        (1, 1, "warning", "Big"),
        (1, 2, "success", "E"),
        (1, 3, "info", "23:00"),
        (1, 4, "danger", "zz"),
        (2, 1, "warning", ""),
    ]
    assert got[-1]["title"] == "No Data Available"
    assert "Big" in got[0]["description"] and "0.0" in got[0]["description"]


@pytest.mark.parametrize("k", [1, 2, 10])
def test_top_viewed_ties_by_key(spark, k):
    views = [(i, 1, ts(1), cid, "n", "D", "") for i, cid in enumerate(["B", "A", "C", "A", "B"])]
    got = rows(courses.top_viewed_courses(make_events(spark, views=views), k), "rank", "course_id")
    assert got == [(1, "A"), (2, "B"), (3, "C")][:k]
