"""CSV files with their own headers, workbook times, the dataset list, the category menu and sessions,
with worked-out answers."""

import datetime as dt
import io
import os
import zipfile

import pandas as pd

from enrollflow.operators import categories, ingest, profile
from enrollflow.sources import csv_logs


def at(hour, minute=0, second=0):
    return dt.datetime(2026, 7, 1, hour, minute, second)


def test_csv_columns_are_found_by_name(spark, scratch_dir):
    files = {
        "log_1.csv": "device,course_id,action,timestamp\nweb,C_1,view,2026-07-01\n,NA,\"a,\nb\",\n",
        "log_2.csv": "batch,timestamp,user_id,action,search_keyword,course_id,course_name,category\nb1,t,u,search,k,,n,c\n",
        "log_3.csv": "action,timestamp\n",
    }
    for name, text in files.items():
        with open(os.path.join(scratch_dir, name), "w") as file:
            file.write(text)
    rows = csv_logs.read_csv_logs(spark, scratch_dir).orderBy("dataset_id", "line_seq").collect()
    got = [(r["dataset_id"], r["timestamp"], r["user_id"], r["action"], r["course_id"], r["category"], r["device"]) for r in rows]
    assert got == [
        (1, "2026-07-01", None, "view", "C_1", None, "web"),
        (1, None, None, "a,\nb", None, None, None),
        (2, "t", "u", "search", None, "c", None),
    ]


def test_unreadable_times_take_the_upload_time_in_one_plain_join(spark):
    log = spark.createDataFrame(
        [(1, 1, "2026-07-01 10:00"), (2, 1, "NULL"), (3, 1, "NA"), (4, 2, "7/1/2026 10:00:00"), (5, 2, "2026-7-1"), (6, 2, "7/1/2026")],
        "event_seq long, dataset_id long, timestamp string",
    )
    uploads = spark.createDataFrame([(1, at(1)), (2, at(2))], "dataset_id long, uploaded_at timestamp_ntz")
    parsed = ingest.parse_timestamps(log, uploads)
    got = {r["event_seq"]: (r["timestamp"], r["fell_back"]) for r in parsed.collect()}
    assert got == {1: (at(1), True), 2: (at(1), True), 4: (at(2), True), 5: (at(2), True), 6: (at(0), False)}
    assert "ResolvedHint" not in parsed._jdf.queryExecution().analyzed().toString()


def test_category_menu_next_to_viewed_texts(spark):
    menu = spark.createDataFrame([(1, "Art"), (1, "Art"), (1, "Law"), (2, "Music")], "dataset_id long, category string")
    views = spark.createDataFrame([(1, "Art"), (1, "Art "), (1, "Art "), (2, "")], "dataset_id long, category string")
    got = {tuple(r) for r in categories.category_options(menu, views).collect()}
    assert got == {(1, "Art", True, 1), (1, "Art ", False, 2), (1, "Law", True, 0), (2, "Music", True, 0), (2, "", False, 1)}


def test_registry_counts_held_lines_before_stored_events(spark):
    uploads = spark.createDataFrame(
        [(7, 1, "a.csv", at(1), True), (7, 2, "a.csv", at(2), True), (8, 3, "b.txt", at(3), False)],
        "owner_id long, dataset_id long, filename string, uploaded_at timestamp_ntz, is_active boolean",
    )
    log = spark.createDataFrame([(1,), (1,)], "dataset_id long")
    events = spark.createDataFrame([(2,), (2,), (2,)], "dataset_id long")
    got = {r["dataset_id"]: (r["row_count"], r["col_count"]) for r in profile.dataset_registry(uploads, log, events).collect()}
    assert got == {1: (2, 8), 2: (3, None), 3: (0, None)}
