"""Jobs without an SQL statement, checked against plain pandas versions of the same
rules (or against the exact variant, for the approximate ones) on the given tables."""

import math
import os
import re

import duckdb
import numpy as np
import pandas as pd
import pytest

from enrollflow.operators import clean, kpis
from enrollflow.operators.filters import Filters, apply_filters
from enrollflow.plans import dashboard, keywords, raw_logs, storage, trends
from enrollflow.sources.tables import LOG_COLUMNS, scan_events

ROOTS = ("sf0.01", "odd")


def _roots(data_dir):
    return [os.path.join(data_dir, r) for r in ROOTS if os.path.isdir(os.path.join(data_dir, r))]


def _table(root, name):
    return duckdb.connect().sql(f"SELECT * FROM read_parquet('{root}/{name}.parquet')").df()


def test_approx_profile_columns_within_bounds(spark, data_dir):
    for root in _roots(data_dir):
        exact = {
            (r["dataset_id"], r["name"]): (r["missing_count"], r["unique_count"])
            for r in raw_logs.profile_columns(spark, root).collect()
        }
        approx = raw_logs.approx_profile_columns(spark, root).collect()
        assert len(approx) == len(exact)
        for r in approx:
            missing, unique = exact[(r["dataset_id"], r["name"])]
            assert r["missing_count"] == missing
            if unique < 100:
                assert r["approx_unique_count"] == unique
            else:
                assert abs(r["approx_unique_count"] - unique) <= 0.05 * unique


def test_approx_fences_rank_tolerance(spark, data_dir):
    for root in _roots(data_dir):
        views = _table(root, "view_facts")
        views["date"] = views["timestamp"].dt.date
        daily = views.groupby(["dataset_id", "date"]).size()
        got = {r["dataset_id"]: r for r in trends.approx_view_outlier_fences(spark, root).collect()}
        expected_ids = {d for d, x in daily.groupby(level=0) if len(x) >= 4}
        assert set(got) == expected_ids
        for d, row in got.items():
            x = np.sort(daily.loc[d].to_numpy())
            n = len(x)
            tol = max(1.0, 0.01 * n)
            for q, p in ((row["q1"], 0.25), (row["q3"], 0.75)):
                ranks = np.nonzero(x == q)[0] + 1
                assert ranks.size and np.min(np.abs(ranks - p * n)) <= tol + 1
            iqr = row["q3"] - row["q1"]
            assert math.isclose(row["lower_fence"], row["q1"] - 1.5 * iqr)
            assert math.isclose(row["upper_fence"], row["q3"] + 1.5 * iqr)


def test_regex_keywords_match_python_re(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = keywords.keyword_conversion_regex(spark, root).toPandas()
    searches = _table(root, "search_facts")
    searches = searches[searches["search_keyword"].str.strip() != ""]
    rec = pd.concat(
        [
            _table(root, "view_facts").assign(v=1, e=0),
            _table(root, "enroll_facts").assign(v=0, e=1),
        ]
    )[["dataset_id", "search_keyword", "v", "e"]]
    rows = []
    for (ds, kw), grp in searches.groupby(["dataset_id", "search_keyword"]):
        pool = rec[(rec["dataset_id"] == ds) & rec["search_keyword"].notna()]
        try:
            hit = pool["search_keyword"].str.contains(kw, case=False, regex=True)
        except re.error:
            hit = pool["search_keyword"].str.lower().str.contains(kw.lower(), regex=False)
        rows.append((ds, kw, len(grp), int(pool["v"][hit].sum()), int(pool["e"][hit].sum())))
    want = sorted(rows)
    have = sorted(
        zip(got["dataset_id"], got["keyword"], got["search_count"], got["views"], got["enrollments"])
    )
    assert have == want


def _python_clean(log: pd.DataFrame) -> pd.DataFrame:
    cols = list(LOG_COLUMNS)
    log = log.sort_values("event_seq")
    key = log[["dataset_id", *cols]].astype(object).where(log[["dataset_id", *cols]].notna(), "\0null")
    log = log[~key.duplicated()]
    vital = ["action", "user_id", "timestamp", "course_id", "course_name", "category"]
    keep = np.ones(len(log), dtype=bool)
    for c in vital:
        keep &= log[c].notna().to_numpy() & (log[c] != "").to_numpy()
    log = log[keep].copy()
    for c in ("course_name", "category"):
        log[c] = log[c].fillna("").map(str.title)
    log["action"] = log["action"].fillna("").str.lower()
    return log


def test_cleaning_pipeline_matches_python(spark, data_dir):
    for root in _roots(data_dir):
        got = raw_logs.cleaned_log(spark, root).toPandas().sort_values("event_seq").reset_index(drop=True)
        want = _python_clean(_table(root, "raw_activity"))[["event_seq", "dataset_id", *LOG_COLUMNS]]
        want = want.sort_values("event_seq").reset_index(drop=True)
        assert got["event_seq"].tolist() == want["event_seq"].tolist()
        for c in ("course_name", "category", "action"):
            assert got[c].tolist() == want[c].tolist(), c


def test_clean_and_reload_round_trip(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    saved = storage.clean_and_reload(spark, root)
    direct = raw_logs.cleaned_log(spark, root)
    assert sorted(map(tuple, saved.collect())) == sorted(map(tuple, direct.collect()))


def test_profile_catalog_agrees_with_profiles(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    catalog = {r["dataset_id"]: r for r in storage.dataset_profile_catalog(spark, root).collect()}
    summary = {r["dataset_id"]: r for r in raw_logs.profile_summary(spark, root).collect()}
    dups = {r["dataset_id"]: r["duplicate_count"] for r in raw_logs.duplicate_count(spark, root).collect()}
    cols = {}
    for r in raw_logs.profile_columns(spark, root).collect():
        cols.setdefault(r["dataset_id"], []).append((r["position"], r["name"], r["type"], r["missing_count"], r["unique_count"]))
    assert set(catalog) == set(summary)
    for d, row in catalog.items():
        assert (row["row_count"], row["missing_count"], row["duplicate_count"]) == (
            summary[d]["row_count"], summary[d]["missing_count"], dups[d]
        )
        assert [tuple(c) for c in row["columns"]] == [c[1:] for c in sorted(cols[d])]


@pytest.mark.parametrize("category", ["Data Science", ""])
def test_filtered_kpi_row_matches_parts(spark, data_dir, category):
    root = os.path.join(data_dir, "sf0.01")
    row = {r["dataset_id"]: r for r in dashboard.kpi_summary(spark, root, category=category).collect()}
    kept = apply_filters(scan_events(spark, root), Filters("", category, "2026-04-01", "2026-06-30"))
    totals = {r["dataset_id"]: r for r in kpis.kpi_totals(kept).collect()}
    best = {r["dataset_id"]: r for r in kpis.kpi_category_extremes(kept).collect()}
    peak = {r["dataset_id"]: r for r in kpis.kpi_peak_hour(kept).collect()}
    assert set(row) == set(totals)
    for d, r in row.items():
        assert r["total_views"] == totals[d]["total_views"]
        assert r["conversion_rate"] == totals[d]["conversion_rate"]
        assert r["best_category"] == (best[d]["best_category"] if d in best else "N/A")
        assert r["peak_enrollment_hour"] == (peak[d]["peak_enrollment_hour"] if d in peak else "N/A")


def test_export_of_cleaned_log_round_trips(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    back = storage.export_csv(spark, root)
    direct = clean.clean_log(raw_logs.raw_log(spark, root), strategy="drop")

    def norm(rows):
        return sorted((tuple("" if v is None else v for v in r) for r in rows), key=repr)

    assert norm(back.collect()) == norm(direct.select("dataset_id", *LOG_COLUMNS).collect())
