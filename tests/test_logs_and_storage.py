"""Uploaded-log handling, the per-dataset store, CSV round trips and streaming jobs."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from enrollflow.operators import clean, ingest, profile
from enrollflow.plans import storage
from enrollflow.sources import csv_logs
from enrollflow.sources.store import DatasetStore
from enrollflow.sources.tables import LOG_COLUMNS
from enrollflow.streaming import jobs

LOG = "event_seq long, dataset_id long, " + ", ".join(f"{c} string" for c in LOG_COLUMNS)
UPLOADS = "dataset_id long, owner_id long, filename string, uploaded_at timestamp_ntz, is_active boolean, note string"
UPLOADED_AT = dt.datetime(2026, 9, 1, 8, 0, 0)


def log_frame(spark, lines):
    """Lines are (seq, dataset, timestamp, user, action, keyword, course, name, category, device)."""
    return spark.createDataFrame(lines, LOG)


def uploads_frame(spark, ids):
    return spark.createDataFrame([(i, 1, f"user_1_{i}.csv", UPLOADED_AT, True, None) for i in ids], UPLOADS)


# made up for the test: a small log with padded, upper-case, unknown and blank actions
LINES = [
    (1, 1, "2026-07-01 10:00:00", " U1 ", "  CLICK ", "ML", "C1", "intro", None, "web"),
    (2, 1, "07/02/2026 09:30", None, "sign_up", None, "C1", "intro", "", "ios"),
    (3, 1, "junk", "U2", "query", "ml", "", None, None, None),
    (4, 1, "", "U2", "view", "x", "C2", "b", "Design ", None),
    (5, 1, "2026-07-03", "U3", "logout", "x", "C2", "b", "Design", None),
    (6, 1, "NA", "U3", "view", "x", "C2", "b", "Design", None),
    (7, 2, "31/07/2026", "U4", "Purchase", "NA", "C9", "z", "General", "web"),
]


def test_ingest_rules(spark):
    facts = ingest.log_to_facts(log_frame(spark, LINES), uploads_frame(spark, [1, 2]))
    got = {r["event_seq"]: r.asDict() for r in facts.collect()}
    assert sorted(got) == [1, 2, 3, 7]
    assert got[1]["action"] == "view" and got[1]["user_id"] == "U1" and got[1]["category"] == "General"
    assert got[2]["action"] == "enroll" and got[2]["user_id"] == "nan"
    assert got[2]["timestamp"] == dt.datetime(2026, 7, 2, 9, 30) and got[2]["search_keyword"] == ""
    assert got[3]["action"] == "search" and got[3]["timestamp"] == UPLOADED_AT
    assert got[3]["course_id"] is None and got[3]["course_name"] is None and got[3]["category"] is None
    assert got[7]["timestamp"] == dt.datetime(2026, 7, 31) and got[7]["search_keyword"] == ""


def test_route_counts_sum_to_lines(spark):
    got = ingest.route_counts(log_frame(spark, LINES)).orderBy("dataset_id").collect()
    assert [tuple(r) for r in got] == [(1, 1, 1, 1, 2, 1), (2, 0, 0, 1, 0, 0)]


def test_coerce_fields_keeps_empty_category(spark):
    got = {r["event_seq"]: r for r in ingest.coerce_fields(log_frame(spark, LINES)).collect()}
    assert got[2]["category"] == "" and got[1]["category"] == "General" and got[7]["search_keyword"] == ""


def test_category_dimension_strips_and_keeps_case(spark):
    got = sorted(tuple(r) for r in ingest.category_dimension(log_frame(spark, LINES)).collect())
    assert got == [(1, "Design"), (2, "General")]


def test_dedup_keeps_first_and_nulls_match(spark):
    lines = [
        (5, 1, "t", None, "view", None, "C", "n", "c", None),
        (3, 1, "t", None, "view", None, "C", "n", "c", None),
        (4, 1, "t", None, "VIEW", None, "C", "n", "c", None),
        (9, 2, "t", None, "view", None, "C", "n", "c", None),
    ]
    log = log_frame(spark, lines)
    assert sorted(r["event_seq"] for r in clean.dedup(log).collect()) == [3, 4, 9]
    assert sorted(tuple(r) for r in profile.duplicate_count(log).collect()) == [(1, 1), (2, 0)]


def test_cleaning_pipeline_order(spark):
    lines = [
        (1, 1, "t", "u", "VIEW", "k", "C", "ui/ux design", "data", None),
        (2, 1, "t", "u", "view", "k", "C", "UI/UX DESIGN", "data", None),
        (3, 1, "t", "u", "query", "k", None, None, None, None),
        (4, 1, "t", "u", "view", "k", "C", "", "data", None),
    ]
    got = clean.clean_log(log_frame(spark, lines), strategy="drop").orderBy("event_seq").collect()
    assert [(r["event_seq"], r["action"], r["course_name"], r["category"]) for r in got] == [
        (1, "view", "Ui/Ux Design", "Data"),
        (2, "view", "Ui/Ux Design", "Data"),
    ]
    with pytest.raises(ValueError):
        clean.clean_log(log_frame(spark, lines), strategy="forward_fill")


def test_fill_defaults_and_empty(spark):
    lines = [(1, 1, None, "", None, None, "", None, "", " ")]
    filled = clean.fill_defaults(log_frame(spark, lines)).collect()[0]
    assert (filled["user_id"], filled["action"], filled["search_keyword"], filled["course_id"]) == (
        "U_UNKNOWN", "view", "unknown", "C_UNKNOWN"
    )
    assert (filled["course_name"], filled["category"], filled["timestamp"], filled["device"]) == (
        "Unknown Course", "General", None, " "
    )
    empty = clean.fill_empty(log_frame(spark, lines)).collect()[0]
    assert empty["timestamp"] == "" and empty["device"] == " "


def test_profile_counts(spark):
    lines = [(1, 1, "", " ", None, "a", "a", "a", "a", "a"), (2, 1, "", " ", None, "a", "b", "a", "a", "a")]
    summary = profile.profile_summary(log_frame(spark, lines)).collect()[0]
    assert (summary["row_count"], summary["col_count"], summary["missing_count"]) == (2, 8, 4)
    cols = {r["name"]: (r["missing_count"], r["unique_count"]) for r in profile.profile_columns(log_frame(spark, lines)).collect()}
    assert cols["timestamp"] == (2, 1) and cols["user_id"] == (0, 1) and cols["action"] == (2, 0) and cols["course_id"] == (0, 2)
    approx = {r["name"]: r["approx_unique_count"] for r in profile.approx_profile_columns(log_frame(spark, lines)).collect()}
    assert approx["course_id"] == 2 and approx["action"] == 0


def _events_of(store):
    return sorted((r["dataset_id"], r["action"], r["event_id"]) for r in storage.store_events(store).collect())


def test_store_replace_drop_and_failed_load(spark, scratch_dir):
    store = DatasetStore(spark, os.path.join(scratch_dir, "store"))
    log = log_frame(spark, LINES)
    uploads = uploads_frame(spark, [1, 2])
    storage.load_logs(store, log, uploads)
    assert _events_of(store) == [(1, "enroll", 2), (1, "search", 3), (1, "view", 1), (2, "enroll", 7)]

    # reload dataset 2 to zero rows: its facts go, dataset 1 stays
    empty = ingest.log_to_facts(log.where(F.lit(False)), uploads)
    storage.replace_dataset_facts(store, 2, empty)
    assert _events_of(store) == [(1, "enroll", 2), (1, "search", 3), (1, "view", 1)]

    # a load that fails while writing leaves the stored facts in force
    broken = ingest.log_to_facts(log, uploads).withColumn("event_seq", F.expr("assert_true(false)").cast("long"))
    with pytest.raises(Exception):
        storage.replace_dataset_facts(store, 1, broken)
    assert _events_of(store) == [(1, "enroll", 2), (1, "search", 3), (1, "view", 1)]

    storage.drop_datasets(store, spark.range(1).select(F.lit(1).cast("long").alias("dataset_id")))
    assert _events_of(store) == []
    assert store.read(storage.REGISTRY, storage.REGISTRY_SCHEMA).count() == 1


def test_csv_round_trip_and_null_tokens(spark, scratch_dir):
    # made up for the test: awkward cells that CSV must carry unchanged
    lines = [
        (1, 3, "2026-07-01 10:00:00", " U1 ", "view", 'say "hi", ok', "C1", "line\nbreak", "Données", None),
        (2, 3, "NA", "None", "", " ", "C2", "#N/A", "n/a", "web"),
    ]
    log = log_frame(spark, lines)
    out = os.path.join(scratch_dir, "export")
    csv_logs.write_csv_logs(log, out)
    back = csv_logs.read_exported_logs(spark, out).collect()
    assert sorted(tuple(r) for r in back) == sorted(
        (3, *[None if v == "" else v for v in line[2:]]) for line in lines
    )
    folder = os.path.join(scratch_dir, "uploads")
    os.makedirs(folder)
    with open(os.path.join(folder, "12.csv"), "w", encoding="utf-8") as fh:
        fh.write(",".join(LOG_COLUMNS) + "\n")
        fh.write('2026-07-01,NA,view,"a, b","",N/A, ,x\n')
    got = csv_logs.read_csv_logs(spark, folder).collect()[0]
    assert got["dataset_id"] == 12 and got["user_id"] is None and got["search_keyword"] == "a, b"
    assert got["action"] == "view" and got["course_id"] is None and got["course_name"] is None
    assert got["category"] == " " and got["device"] == "x"
    with open(os.path.join(folder, "13.json"), "w") as fh:
        fh.write("{}")
    with pytest.raises(ValueError):
        csv_logs.read_csv_logs(spark, folder)


def test_stream_counts_survive_restarts(spark, scratch_dir):
    fact = "dataset_id long, {id} long, timestamp timestamp_ntz, user_id string, search_keyword string, course_id string, course_name string, category string"
    base = os.path.join(scratch_dir, "stream")
    schemas = {"s": fact.format(id="search_id"), "v": fact.format(id="view_id"), "e": fact.format(id="enroll_id")}
    when = dt.datetime(2026, 7, 1)
    for k, schema in schemas.items():
        spark.createDataFrame([], schema).write.parquet(f"{base}/in/{k}")

    def start():
        streams = [jobs.read_stream(spark, f"{base}/in/{k}", spark.createDataFrame([], s).schema, 1) for k, s in schemas.items()]
        searches, views, enrolls = streams
        return jobs.start_funnel_counts(
            jobs.funnel_counts_stream(
                searches.drop("course_name", "category").withColumnRenamed("search_id", "search_id"), views, enrolls
            ),
            f"{base}/out",
            f"{base}/ck",
        )

    for batch in range(3):
        for k, schema in schemas.items():
            n = {"s": 3, "v": 2, "e": 1}[k]
            rows = [(1, batch * 10 + i, when, "u", "k", "C", "n", "c") for i in range(n)]
            spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{base}/in/{k}")
        q = start()
        q.awaitTermination()
        q.stop()
    got = jobs.read_funnel_counts(spark, f"{base}/out").collect()
    assert [tuple(r) for r in got] == [(1, 9, 6, 3, 50.0)]


def test_stream_daily_trend_counts_late_rows(spark, scratch_dir):
    fact = "dataset_id long, {id} long, timestamp timestamp_ntz, user_id string, search_keyword string, course_id string, course_name string, category string"
    base = os.path.join(scratch_dir, "trend")
    schemas = {"v": fact.format(id="view_id"), "e": fact.format(id="enroll_id")}
    for k, schema in schemas.items():
        spark.createDataFrame([], schema).write.parquet(f"{base}/in/{k}")

    def start():
        v, e = [jobs.read_stream(spark, f"{base}/in/{k}", spark.createDataFrame([], s).schema, 1) for k, s in schemas.items()]
        return jobs.start_daily_trend(jobs.daily_trend_stream(v, e), f"{base}/out", f"{base}/ck")

    # made up for the test: August rows of dataset 1 first, then March rows arriving late,
    # and a dataset (2) that only ever has enrollments
    batches = [
        ({"v": [(1, 1, dt.datetime(2026, 8, 20, 9)), (1, 2, dt.datetime(2026, 8, 21, 9))], "e": [(2, 1, dt.datetime(2026, 8, 1))]}),
        ({"v": [(1, 3, dt.datetime(2026, 3, 2, 9))], "e": [(1, 2, dt.datetime(2026, 3, 2, 10)), (1, 3, dt.datetime(2026, 8, 20, 1))]}),
    ]
    for batch in batches:
        for k, rows in batch.items():
            full = [(d, i, t, "u", "k", "C", "n", "c") for d, i, t in rows]
            spark.createDataFrame(full, schemas[k]).write.mode("append").parquet(f"{base}/in/{k}")
        q = start()
        q.awaitTermination()
        q.stop()
    got = sorted(tuple(r) for r in jobs.read_daily_trend(spark, f"{base}/out").collect())
    assert got == [
        (1, dt.date(2026, 3, 2), 1, 1),
        (1, dt.date(2026, 8, 20), 1, 1),
        (1, dt.date(2026, 8, 21), 1, 0),
    ]


def test_incremental_ingest_resumes_without_repeats(spark, scratch_dir):
    base = os.path.join(scratch_dir, "ingest")
    uploads = uploads_frame(spark, [1, 2])
    spark.createDataFrame([], LOG).write.parquet(f"{base}/in")

    def start():
        lines = jobs.read_stream(spark, f"{base}/in", spark.createDataFrame([], LOG).schema, 1)
        return jobs.start_incremental_ingest(lines, lambda: uploads, f"{base}/out", f"{base}/ck")

    for part in (LINES[:3], LINES[3:]):
        log_frame(spark, part).write.mode("append").parquet(f"{base}/in")
        q = start()
        q.awaitTermination()
        q.stop()
    # a restart with nothing new must not write anything again
    q = start()
    q.awaitTermination()
    q.stop()
    got = sorted(r["event_seq"] for r in jobs.read_ingested(spark, f"{base}/out").collect())
    want = sorted(r["event_seq"] for r in ingest.log_to_facts(log_frame(spark, LINES), uploads).collect())
    assert got == want == [1, 2, 3, 7]


def test_ingest_knows_uploads_registered_after_its_start(spark, scratch_dir):
    base = os.path.join(scratch_dir, "late-upload")
    late = [(1, 1, "not a date", "U1", "click"), (2, 2, "not a date", "U2", "click")]
    lines = [spark.createDataFrame([row], "event_seq long, dataset_id long, timestamp string, user_id string, action string") for row in late]
    uploads_frame(spark, [1]).write.parquet(f"{base}/uploads")
    lines[0].write.parquet(f"{base}/in")
    arriving = jobs.read_stream(spark, f"{base}/in", lines[0].schema)
    query = jobs.start_incremental_ingest(
        arriving, lambda: spark.read.parquet(f"{base}/uploads"), f"{base}/out", f"{base}/ck", available_now=False
    )
    query.processAllAvailable()
    uploads_frame(spark, [2]).write.mode("append").parquet(f"{base}/uploads")
    lines[1].write.mode("append").parquet(f"{base}/in")
    query.processAllAvailable()
    query.stop()
    # a batch that runs again, as after a failure, counts once
    jobs._facts_sink(lambda: uploads_frame(spark, [1, 2]), f"{base}/out")(lines[1], 1)
    got = {r["dataset_id"]: r["timestamp"] for r in jobs.read_ingested(spark, f"{base}/out").collect()}
    assert got == {r["dataset_id"]: r["uploaded_at"] for r in uploads_frame(spark, [1, 2]).collect()}
    assert jobs.read_ingested(spark, f"{base}/out").count() == 2


def test_compacted_results_read_the_same(spark, scratch_dir):
    out = os.path.join(scratch_dir, "results")
    schema = jobs.FUNNEL_COUNT_SCHEMA
    batches = [[(1, 1, 2, 1), (2, 0, 1, 0)], [(1, 3, 4, 2)], [(1, 3, 4, 2)], [(3, 1, 0, 0)]]
    for b, rows in enumerate(batches):
        df = spark.createDataFrame(rows, schema)
        jobs._changes_sink(out)(df, b if b < 2 else b - 1)  # batch 1 replayed once
    before = sorted(tuple(r) for r in jobs.read_funnel_counts(spark, out).collect())
    target = jobs.compact_results(spark, out, schema, ["dataset_id"], os.path.join(scratch_dir, "compacted"))
    after = sorted(tuple(r) for r in jobs.read_funnel_counts(spark, target).collect())
    assert before == after == [(1, 3, 4, 2, 50.0), (2, 0, 1, 0, 0.0), (3, 1, 0, 0, 0.0)]
    # a batch arriving after compaction wins when both folders are read together
    jobs._changes_sink(out)(spark.createDataFrame([(2, 5, 5, 5)], schema), 7)
    both = sorted(tuple(r) for r in jobs.read_funnel_counts(spark, [target, out]).collect())
    assert both == [(1, 3, 4, 2, 50.0), (2, 5, 5, 5, 100.0), (3, 1, 0, 0, 0.0)]


def test_ingest_from_a_folder_of_csv_files(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "uploads")
    os.makedirs(folder)
    # made up for the test: two uploaded logs, one with a quoted line break
    with open(os.path.join(folder, "1.csv"), "w", encoding="utf-8") as fh:
        fh.write(",".join(LOG_COLUMNS) + "\n")
        fh.write('2026-07-01 10:00:00,U1,click,ml,C1,"Intro\nto ML",Data,web\n')
        fh.write("2026-07-01 11:00:00,U2,query,ml,,,,web\n")
    with open(os.path.join(folder, "2.CSV"), "w", encoding="utf-8") as fh:
        fh.write(",".join(LOG_COLUMNS) + "\n")
        fh.write("not a date,U3,purchase,,C2,Stats,Maths,ios\n")
    store = DatasetStore(spark, os.path.join(scratch_dir, "store"))
    storage.ingest_log_folder(store, folder, uploads_frame(spark, [1, 2]))
    got = sorted(
        (r["dataset_id"], r["action"], r["course_name"], r["timestamp"])
        for r in storage.store_events(store).collect()
    )
    assert got == [
        (1, "search", None, dt.datetime(2026, 7, 1, 11)),
        (1, "view", "Intro\nto ML", dt.datetime(2026, 7, 1, 10)),
        (2, "enroll", "Stats", UPLOADED_AT),
    ]


def test_legacy_workbooks_are_refused(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "uploads")
    os.makedirs(folder)
    with open(os.path.join(folder, "3.XLS"), "wb") as fh:
        fh.write(b"\xd0\xcf\x11\xe0")
    with pytest.raises(ValueError, match="xls"):
        storage.read_log_folder(spark, folder)


def test_declared_schema_reads_missing_columns_as_null(spark, scratch_dir):
    from enrollflow.sources.tables import read_table

    root = os.path.join(scratch_dir, "tables")
    spark.createDataFrame([(1, 7, "x")], "category_id long, dataset_id long, name string").drop("name").write.parquet(
        f"{root}/category_list.parquet"
    )
    got = read_table(spark, root, "category_list").collect()
    assert [tuple(r) for r in got] == [(1, 7, None)]


def test_later_reload_wins_and_earlier_commit_is_kept_on_disk(spark, scratch_dir):
    store = DatasetStore(spark, os.path.join(scratch_dir, "store"))
    uploads = uploads_frame(spark, [1, 2])
    log = log_frame(spark, LINES)
    first = storage.load_logs(store, log, uploads)
    second = storage.load_logs(store, log.where(F.col("event_seq") != 1), uploads)
    assert second > first
    assert _events_of(store) == [(1, "enroll", 2), (1, "search", 3), (2, "enroll", 7)]
    assert os.path.isdir(os.path.join(scratch_dir, "store", "facts", f"commit={first}"))


def test_folders_do_not_grow_with_the_datasets(spark, scratch_dir):
    store = DatasetStore(spark, os.path.join(scratch_dir, "store"))
    facts = spark.range(1000).select(F.col("id").alias("dataset_id"), F.lit("view").alias("action"))
    commit = store.replace({"facts": facts}, facts)
    store.drop(facts.where("dataset_id = 5"))
    folders = [f for f in os.listdir(os.path.join(scratch_dir, "store", "facts", f"commit={commit}")) if "=" in f]
    assert len(folders) == 32
    assert store.read("facts", facts.select("action").schema).count() == 999


def test_splittable_csv_keeps_line_order(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "big")
    os.makedirs(folder)
    n = 30000
    with open(os.path.join(folder, "5.csv"), "w", encoding="utf-8") as fh:
        fh.write(",".join(LOG_COLUMNS) + "\n")
        for i in range(n):
            fh.write(f"2026-07-01 10:00:00,U{i},view,k,C{i},name {i},cat,web\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        lines = csv_logs.read_csv_logs(spark, folder, multi_line=False)
        assert lines.rdd.getNumPartitions() > 1
        rows = lines.orderBy("split_start", "line_seq").select("user_id").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [r[0] for r in rows] == [f"U{i}" for i in range(n)]


def made_up_files(folder, **texts):
    os.makedirs(folder)
    for name, text in texts.items():
        with open(os.path.join(folder, f"{name}.csv"), "w", encoding="utf-8", newline="") as fh:
            fh.write(text)


def test_any_header_is_ingested(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "logs")
    more = ",".join(f"x{i}" for i in range(100))
    made_up_files(
        folder,
        log_1=f"{more},action,note,timestamp\n{more},view,\"a, \"\"b\"\"\nc\",2026-07-01\n",
        log_2="timestamp,user_id,action\n2026-07-01,,search\n2026-07-02,U1\ntimestamp,user_id,action\n2026-07-03,U2,query,extra\n",
        log_3="action\nview\n",
        log_4="timestamp,action\n",
    )
    lines = csv_logs.read_csv_logs(spark, folder, absent={"user_id": "none"}).orderBy("dataset_id", "line_seq").collect()
    got = [(r["dataset_id"], r["timestamp"], r["user_id"], r["action"]) for r in lines]
    assert got == [
        (1, "2026-07-01", "none", "view"),
        (2, "2026-07-01", None, "search"),
        (2, "2026-07-02", "U1", None),
        (2, "timestamp", "user_id", "action"),
        (2, "2026-07-03", "U2", "query"),
        (3, None, "none", "view"),
    ]
    store = DatasetStore(spark, os.path.join(scratch_dir, "store"))
    storage.ingest_log_folder(store, folder, uploads_frame(spark, [1, 2, 3, 4]))
    events = storage.store_events(store).orderBy("dataset_id", "event_id").collect()
    assert [(r["dataset_id"], r["action"], r["user_id"], r["category"]) for r in events] == [
        (1, "view", "U_UNKNOWN", "General"), (2, "search", "nan", None), (2, "search", "U2", None)
    ]


def test_many_small_files_and_very_wide_ones(spark, scratch_dir):
    small, wide = os.path.join(scratch_dir, "small"), os.path.join(scratch_dir, "wide")
    made_up_files(small, **{f"log_{i}": "action,timestamp\nview,2026-07-01\n" for i in range(3)})
    assert csv_logs.column_limit(spark, csv_logs.csv_files(spark, small)) == csv_logs.USUAL_COLUMNS
    more = ",".join(f"x{i}" for i in range(30_000))
    made_up_files(wide, log_1=f"{more},action\n{more},view\n")
    assert [r["action"] for r in csv_logs.read_csv_logs(spark, wide).collect()] == ["view"]


def test_types_of_unknown_columns(spark, scratch_dir):
    columns = {
        "whole": ["1", "01", "-3"], "gaps": ["1", "", "1.0"], "number": ["1e2", "100", ".5"], "void": ["", "NA", "null"],
        "flag": ["True", "False", "True"], "open_flag": ["True", "", "True"], "text": ["a", "A", "a "], "date": ["2026-01-01"] * 3,
        "mixed": ["1", "x", "01"], "infinite": ["inf", "1", "2"],
    }
    rows = [",".join(columns), *(",".join(row) for row in zip(*columns.values()))]
    made_up_files(os.path.join(scratch_dir, "logs"), log_7="\n".join(rows), log_8="a,b\n")
    got = profile.profile_values(csv_logs.read_csv_values(spark, os.path.join(scratch_dir, "logs"))).collect()
    assert {r["name"]: (r["position"], r["type"], r["missing_count"], r["unique_count"]) for r in got if r["dataset_id"] == 7} == {
        "whole": (1, "bigint", 0, 2), "gaps": (2, "double", 1, 1), "number": (3, "double", 0, 2), "void": (4, "double", 3, 0),
        "flag": (5, "boolean", 0, 2), "open_flag": (6, "string", 1, 1), "text": (7, "string", 0, 3), "date": (8, "string", 0, 1),
        "mixed": (9, "string", 0, 3), "infinite": (10, "string", 0, 3),
    }
    assert sorted((r["name"], r["missing_count"]) for r in got if r["dataset_id"] == 8) == [("a", 0), ("b", 0)]


def test_every_null_token_is_no_time(spark):
    tokens = [(i, 1, t, "u", "view", "", "", "", "", "") for i, t in enumerate(["#NA", "-nan", "1.#IND", "NULL", " NA "])]
    assert ingest.route_counts(log_frame(spark, tokens)).first()["dropped_blank_time"] == 4


def test_lines_of_one_large_file_are_ingested_by_several_tasks(spark, scratch_dir):
    lines = log_frame(spark, [(i, 1, "2026-07-01 10:00:00", "U1", "view", None, "C1", "intro", None, "web") for i in range(40)])
    lines.coalesce(1).write.parquet(f"{scratch_dir}/in")
    stream, uploads = jobs.read_stream(spark, f"{scratch_dir}/in", lines.schema), uploads_frame(spark, [1])
    jobs.start_incremental_ingest(stream, lambda: uploads, f"{scratch_dir}/out", f"{scratch_dir}/ck").awaitTermination()
    assert jobs.read_ingested(spark, f"{scratch_dir}/out").count() == 40
    written = [name for _, _, names in os.walk(f"{scratch_dir}/out/facts") for name in names if name.startswith("part-")]
    assert len(written) > 1


def test_many_files_are_not_looked_up_one_by_one(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "logs")
    made_up_files(folder, **{f"my log 5%_{i}": "action\nview\n" for i in range(40)}, _hidden_1="action\nview\n")
    spark.sparkContext.setJobGroup("many-files", "")
    assert csv_logs.read_csv_logs(spark, folder).count() == 40
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    status = spark.sparkContext.statusTracker()
    stages = [stage for job in status.getJobIdsForGroup("many-files") for stage in status.getJobInfo(job).stageIds]
    assert stages and max(info.numTasks for info in map(status.getStageInfo, stages) if info) < 40


def test_several_tasks_share_a_large_file_with_line_breaks_in_cells(spark, scratch_dir):
    """The notes are made up for this test; one of them is longer than several splits of the file."""
    notes = [f'note {i}' if i % 3 else f'a "b",\r\nc {i}\n' * (1 + i % 7) for i in range(3000)]
    notes[1500] = 'long, "quoted"\n\nnote\n' * 4000
    folder = os.path.join(scratch_dir, "logs")
    os.makedirs(folder)
    with open(os.path.join(folder, "5.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write("course_name,action,user_id\n")
        for i, note in enumerate(notes):
            quoted = note.replace('"', '""')
            fh.write(f'"{quoted}",view,{i} 5" screen\n')
    spark.conf.set("spark.sql.files.maxPartitionBytes", 20_000)
    spark.conf.set("spark.sql.files.openCostInBytes", 0)
    try:
        lines = csv_logs.read_csv_logs(spark, folder).orderBy("line_seq").collect()
        values = csv_logs.read_csv_values(spark, folder).where("name = 'course_name' and n > 0").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert [(r["course_name"], r["user_id"]) for r in lines] == [(note, f'{i} 5" screen') for i, note in enumerate(notes)]
    assert len({r["line_seq"] >> 33 for r in lines}) > 5
    assert sorted(r["value"] for r in values) == sorted(notes)
