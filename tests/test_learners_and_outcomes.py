"""Search outcomes, corrections, learners' behaviour, course identity and totals on small made-up tables."""

import datetime as dt
import itertools
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from enrollflow.operators import quantiles
from enrollflow.operators.corrections import correct_keywords
from enrollflow.operators.course_identity import course_spellings, unify_courses
from enrollflow.operators.keyword_gaps import keyword_gaps
from enrollflow.operators.outcomes import search_outcomes
from enrollflow.plans import storage
from enrollflow.sources.store import DatasetStore
from enrollflow.streaming import jobs

SEARCHES = "search_id long, dataset_id long, timestamp timestamp_ntz, user_id string, search_keyword string, course_id string"
FACTS = "{} long, dataset_id long, timestamp timestamp_ntz, user_id string, course_id string, course_name string, category string, search_keyword string"
EVENTS = "dataset_id long, action string, event_id long, timestamp timestamp_ntz, user_id string, search_keyword string, course_id string, course_name string, category string"
UPLOADS = "dataset_id long, owner_id long, filename string, uploaded_at timestamp_ntz, is_active boolean, note string"
START = dt.datetime(2026, 5, 1)


def test_outcomes_of_ties_and_a_busy_user(spark):
    draw = random.Random(1)
    when = lambda: START + dt.timedelta(hours=draw.randint(0, 240))
    users = ["busy"] * 8 + ["u", "", "nan"]
    keywords = ["ML", " ml ", "sql", "", None]
    searches = [(i, 1, when(), draw.choice(users), draw.choice(keywords), None) for i in range(400)]
    views = [(i, 1, when(), draw.choice(users), f"C{i}", "n", "c", draw.choice(keywords)) for i in range(500)]
    enrollments = [(i, 1, when(), draw.choice(users), "C", "n", "c", draw.choice(keywords)) for i in range(200)]
    plain = lambda k: (k or "").strip().lower()
    want = {s[0]: [0, 0, None] for s in searches}
    for kind, rows in enumerate((sorted(views, key=lambda v: (v[2], v[0])), enrollments)):
        for row in rows:
            own = [(s[2], s[0]) for s in searches if s[3] == row[3] and s[3] not in ("", "nan") and plain(s[4]) == plain(row[7]) != "" and s[2] <= row[2]]
            if own:
                credited = want[max(own)[1]]
                credited[kind] += 1
                credited[2] = credited[2] or (row[4] if kind == 0 else None)
    frames = spark.createDataFrame(searches, SEARCHES), spark.createDataFrame(views, FACTS.format("view_id")), spark.createDataFrame(enrollments, FACTS.format("enroll_id"))
    got = {r["search_id"]: [r["views"], r["enrollments"], r["found_course_id"]] for r in search_outcomes(*frames).collect()}
    assert got == want


def test_corrections_match_all_pairs(spark):
    draw = random.Random(2)
    words = ["".join(draw.choices("abé", k=draw.randint(1, 5))) for _ in range(60)]
    counts = {w: draw.choice([1, 1, 2, 5, 12, 60]) for w in words}

    def apart(a, b):
        return a != b and (
            len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1
            or abs(len(a) - len(b)) == 1 and any(max(a, b, key=len)[:i] + max(a, b, key=len)[i + 1 :] == min(a, b, key=len) for i in range(max(len(a), len(b))))
        )

    want = {}
    for word, n in counts.items():
        near = [(-m, other) for other, m in counts.items() if len(word) >= 3 and m >= 5 * n and apart(word, other)]
        want[word] = (n, min(near)[1] if near else word)
    rows = [(0, 1, START, "u", f" {w.upper()}", None) for w, n in counts.items() for _ in range(n)]
    got = correct_keywords(spark.createDataFrame(rows, SEARCHES)).collect()
    assert {r["keyword"]: (r["searches"], r["meant_keyword"]) for r in got} == want
    assert any(word != meant for word, (_, meant) in want.items())


@pytest.mark.parametrize("small", [10_000, 10])
def test_exact_quantiles(spark, monkeypatch, small):
    monkeypatch.setattr(quantiles, "SMALL", small)
    draw = np.random.default_rng(3)
    groups = {1: draw.integers(0, 10**9, 40_000), 2: draw.integers(0, 4, 30_000), 3: np.array([5]), 4: np.array([1, 2])}
    if small == 10:
        groups[3] = groups[4] = draw.integers(0, 50, 7)
    rows = spark.createDataFrame([(g, int(v)) for g, x in groups.items() for v in x] + [(9, None)], "g long, v long")
    got = {r["g"]: (r["cases"], r["low"], r["mid"]) for r in quantiles.exact_quantiles(rows, "g", "v", {"low": 0.1, "mid": 0.5}).collect()}
    assert got == {g: (len(x), pytest.approx(np.quantile(x, 0.1)), pytest.approx(np.quantile(x, 0.5))) for g, x in groups.items()}


def event(action, i, user, course, minutes=0, name="n", keyword="", dataset=1):
    return (dataset, action, i, START + dt.timedelta(minutes=minutes), user, keyword, course, name, "c")


def test_keyword_gaps(spark):
    events = [event("search", i, "u", None, keyword=k) for i, k in enumerate(["Data Viz"] * 4 + ["viz data"] * 2 + ["(sql)"] * 3 + ["/"] * 5)]
    events += [event("view", i, "u", "C1", name=n, keyword=k) for i, (n, k) in enumerate([("Practical data/viz", "x"), ("DATA: viz 2", "data viz")])]
    events += [event("enroll", 1, "u", "C2", name="SQL, fast"), event("view", 9, "u", "C2", name="sqlite", keyword=" (SQL) ")]
    got = keyword_gaps(spark.createDataFrame(events, EVENTS), most_viewed=30).collect()
    assert [(r["keyword"], r["course_id"], r["course_name"], r["searches"], r["views_after"], r["view_rate"]) for r in got] == [
        ("data viz", "C1", "DATA: viz 2", 4, 1, 25.0)
    ]


def test_spellings_of_one_course(spark):
    rows = [("C_1", "Intro"), ("c1", "Data Intro"), ("C2", "data-intro"), ("C2", ""), ("", "Other"), ("C_UNKNOWN", "unknown course"), ("", "other")]
    events = [event("view", i, "u", c, name=n, dataset=1 + i % 2) for i, (c, n) in enumerate(rows)] + [event("enroll", 1, "u", "C2", name="Intro", dataset=3)]
    uploads = spark.createDataFrame([(1, 7, "f", START, True, None), (2, 7, "f", START, True, None), (3, 8, "f", START, True, None)], UPLOADS)
    got = unify_courses(course_spellings(spark.createDataFrame(events, EVENTS), uploads)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(7, "C2", "Data Intro", 3, 2, 4, 0), (7, None, "Other", 2, 1, 2, 0), (8, "C2", "Intro", 1, 1, 0, 1)], key=str
    )


def test_course_totals_equal_a_recount(spark, scratch_dir):
    store = DatasetStore(spark, os.path.join(scratch_dir, "store"))
    events = spark.createDataFrame([event("view" if i % 3 else "enroll", i, "u", f"C{i % 4}", dataset=i % 5) for i in range(60)], EVENTS)
    uploads = spark.createDataFrame([(i, i % 2, "f", START, True, None) for i in range(5)], UPLOADS)
    ids = lambda condition: uploads.where(condition).select("dataset_id")

    def check():
        owned = storage.store_events(store).join(uploads, "dataset_id")
        for table, by in zip(storage.course_tables(store), ("course_id", "category")):
            counts = owned.groupBy("owner_id", by).agg(F.count_if(F.col("action") == "view"), F.count_if(F.col("action") == "enroll"))
            want = sorted(tuple(r) for r in counts.collect() if r[2])
            assert sorted((r["owner_id"], r[by], r["views"], r["enrollments"]) for r in table.collect()) == want
        return want

    store.replace({"uploads": uploads}, uploads)
    storage.replace_facts(store, events, ids("dataset_id < 5"))
    full = check()
    storage.replace_facts(store, events.where("dataset_id < 2 AND event_id < 20"), ids("dataset_id < 3"))
    reloaded = check()
    with pytest.raises(Exception):
        storage.replace_facts(store, events.withColumn("event_id", F.expr("assert_true(false)").cast("long")), ids("dataset_id = 3"))
    assert check() == reloaded
    storage.drop_datasets(store, ids("dataset_id = 3"))
    assert full != reloaded != check()


def test_late_rows_join_live_sessions(spark, scratch_dir):
    at = lambda *minutes: [START + dt.timedelta(minutes=m) for m in minutes]
    schemas = {"search": SEARCHES, "view": FACTS.format("view_id"), "enroll": FACTS.format("enroll_id")}
    for name, schema in schemas.items():
        spark.createDataFrame([], schema).write.parquet(f"{scratch_dir}/{name}")
    sessions = []
    for n, times in enumerate([at(0, 60, 200), at(30, 231), at(90)]):  # minutes 0 and 60 are joined by 30
        rows = [(n, 1, t, "u", "C", "n", "c", "k") for t in times] + [(n, 1, times[0], "nan", "C", "n", "c", "k")]
        spark.createDataFrame(rows, schemas["view"]).write.mode("append").parquet(f"{scratch_dir}/view")
        streams = [jobs.read_stream(spark, f"{scratch_dir}/{name}", spark.createDataFrame([], schema).schema) for name, schema in schemas.items()]
        query = jobs.start_sessions(jobs.sessions_stream(*streams), f"{scratch_dir}/out", f"{scratch_dir}/checkpoint")
        query.awaitTermination()
        sessions.append(sorted((r["session_start"], r["session_end"], r["views"]) for r in jobs.read_sessions(spark, f"{scratch_dir}/out").collect()))
    alone = lambda minute: (*at(minute, minute), 1)
    assert sessions == [
        [alone(0), alone(60), alone(200)],
        [(*at(0, 60), 3), alone(200), alone(231)],
        [(*at(0, 90), 4), alone(200), alone(231)],
    ]


def test_users_share_few_states(spark, scratch_dir):
    rows = [(i, i % 3, START + dt.timedelta(minutes=40 * (i // 60)), f"u{i % 60}", "C", "n", "c", "k") for i in range(240)]
    schemas = [SEARCHES, FACTS.format("view_id"), FACTS.format("enroll_id")]
    for n, schema in enumerate(schemas):
        spark.createDataFrame(rows if n == 1 else [], schema).write.parquet(f"{scratch_dir}/{n}")
    streams = [jobs.read_stream(spark, f"{scratch_dir}/{n}", spark.createDataFrame([], s).schema) for n, s in enumerate(schemas)]
    query = jobs.start_sessions(jobs.sessions_stream(*streams, groups=4), f"{scratch_dir}/out", f"{scratch_dir}/checkpoint")
    query.awaitTermination()
    assert sum(s["numRowsTotal"] for p in query.recentProgress for s in p["stateOperators"]) <= 4
    got = jobs.read_sessions(spark, f"{scratch_dir}/out").collect()
    assert sorted((r["dataset_id"], r["user_id"], r["session_start"], r["views"]) for r in got) == sorted((r[1], r[3], r[2], 1) for r in rows)
