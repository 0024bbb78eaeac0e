"""Jobs that write: ingest of uploaded logs into the per-dataset store, profiling into
the catalog, cleaning with reload, dataset replacement and deletion, CSV export.

Each ready-made job of ``(spark, root)`` works in a fresh store folder under the
session's shared checkpoint folder, so the source tables under ``root`` are only read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from enrollflow.functions.actions import ENROLL, SEARCH, VIEW
from enrollflow.operators import clean, course_totals, ingest, profile
from enrollflow.plans.common import raw_log
from enrollflow.session import fresh_dir
from enrollflow.sources import csv_logs, workbooks
from enrollflow.sources.store import CATEGORIES, CLEANED_LOGS, COURSE_COUNTS, FACTS, PROFILES, REGISTRY, DatasetStore
from enrollflow.sources.tables import (
    CATEGORY_LIST,
    LOG_COLUMNS,
    UPLOADS,
    read_table,
    scan_events,
)


FACT_SCHEMA = T.StructType(
    [
        T.StructField("action", T.StringType()),
        T.StructField("event_id", T.LongType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("search_keyword", T.StringType()),
        T.StructField("course_id", T.StringType()),
        T.StructField("course_name", T.StringType()),
        T.StructField("category", T.StringType()),
    ]
)
CATEGORY_SCHEMA = T.StructType(
    [T.StructField("category_id", T.LongType()), T.StructField("name", T.StringType())]
)
COLUMN_STATS = T.ArrayType(
    T.StructType(
        [
            T.StructField("name", T.StringType()),
            T.StructField("type", T.StringType()),
            T.StructField("missing_count", T.LongType()),
            T.StructField("unique_count", T.LongType()),
        ]
    )
)
PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("filename", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("col_count", T.LongType()),
        T.StructField("duplicate_count", T.LongType()),
        T.StructField("missing_count", T.LongType()),
        T.StructField("columns", COLUMN_STATS),
        T.StructField("columns_json", T.StringType()),
    ]
)
REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("owner_id", T.LongType()),
        T.StructField("filename", T.StringType()),
        T.StructField("uploaded_at", T.TimestampNTZType()),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("note", T.StringType()),
    ]
)
# Counts by course and category are stored with every load of facts.
COUNTED = {COURSE_COUNTS: (FACTS, course_totals.count_courses)}
LOG_SCHEMA = T.StructType(
    [T.StructField("event_seq", T.LongType())] + [T.StructField(c, T.StringType()) for c in LOG_COLUMNS]
)


# ---------------------------------------------------------------- building blocks


def profile_catalog_rows(log: DataFrame, uploads: DataFrame) -> DataFrame:
    """One profile row per upload with log lines: sizes, duplicate and missing counts,
    and per-column statistics both as an array of structs and as JSON text.

    Line and missing counts come from the same per-column aggregate as the column
    statistics, so a profile scans the log twice: once for the column values and once
    for duplicate lines.
    """
    per_dataset = profile.profile_columns(log, with_lines=True).groupBy("dataset_id").agg(
        F.max("lines").cast("long").alias("row_count"),
        F.count("*").cast("long").alias("col_count"),
        F.sum("missing_count").cast("long").alias("missing_count"),
        F.array_sort(
            F.collect_list(F.struct("position", "name", "type", "missing_count", "unique_count"))
        ).alias("cols"),
    )
    columns = F.transform(
        "cols",
        lambda c: F.struct(
            c["name"].alias("name"),
            c["type"].alias("type"),
            c["missing_count"].alias("missing_count"),
            c["unique_count"].alias("unique_count"),
        ),
    )
    return (
        per_dataset.join(profile.duplicate_count(log), "dataset_id")
        .join(uploads.select("dataset_id", "filename"), "dataset_id")
        .select(
            "dataset_id",
            "filename",
            "row_count",
            "col_count",
            "duplicate_count",
            "missing_count",
            columns.alias("columns"),
            F.to_json(columns).alias("columns_json"),
        )
    )


def category_rows(log: DataFrame) -> DataFrame:
    """The category list of each dataset with a stable id per (dataset, name)."""
    return ingest.category_dimension(log).select(
        "dataset_id", F.xxhash64("dataset_id", "name").alias("category_id"), "name"
    )


def facts_for_store(facts: DataFrame) -> DataFrame:
    return facts.withColumnRenamed("event_seq", "event_id").select("dataset_id", *FACT_SCHEMA.fieldNames())


def load_logs(store: DatasetStore, log: DataFrame, uploads: DataFrame, datasets: DataFrame | None = None) -> int:
    """Ingest log lines: replace the facts, category list, profile and registry entry of
    every dataset in the log (and of every id in ``datasets``, even without lines)."""
    ids = log.select("dataset_id")
    if datasets is not None:
        ids = ids.unionByName(datasets.select("dataset_id"))
    registry = uploads.join(ids.distinct(), "dataset_id", "left_semi")
    return store.replace(
        {
            FACTS: facts_for_store(ingest.log_to_facts(log, uploads)),
            CATEGORIES: category_rows(log),
            PROFILES: profile_catalog_rows(log, uploads),
            REGISTRY: registry,
        },
        ids,
        COUNTED,
    )


def read_log_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every uploaded log file of ``folder`` (CSV and ``.xlsx``; other types are
    rejected) as log lines with ``event_seq`` in file line order.

    The file name carries the dataset id. Line numbers only need to be unique within
    a dataset, which holds for one file per dataset.
    """
    files = csv_logs.list_files(spark, folder)
    csv_logs.check_extensions(files)
    legacy = [p for p in files if p.lower().endswith(".xls")]
    if legacy:
        raise ValueError(f"legacy .xls workbooks cannot be decoded; save {legacy[0]} as .xlsx or .csv")
    frames = []
    if any(p.lower().endswith(".csv") for p in files):
        frames.append(csv_logs.read_csv_logs(spark, folder, absent={"user_id": ingest.UNKNOWN_USER}))
    if any(p.lower().endswith(".xlsx") for p in files):
        frames.append(workbooks.read_workbooks(spark, folder))
    if not frames:
        empty = T.StructType(
            [LOG_SCHEMA["event_seq"], T.StructField("dataset_id", T.LongType())]
            + [LOG_SCHEMA[c] for c in LOG_COLUMNS]
        )
        return spark.createDataFrame([], empty)
    lines = frames[0]
    for more in frames[1:]:
        lines = lines.unionByName(more)
    return lines.withColumnRenamed("line_seq", "event_seq").select("event_seq", "dataset_id", *LOG_COLUMNS)


def ingest_log_folder(store: DatasetStore, folder: str, uploads: DataFrame) -> int:
    """Read a folder of uploaded log files and replace each file's dataset in the store
    (facts, category list, profile, registry entry). Files are decoded once, into a table of lines."""
    lines, path = read_log_folder(store.spark, folder), fresh_dir(store.spark, "log-lines")
    lines.write.parquet(path)
    return load_logs(store, store.spark.read.schema(lines.schema).parquet(path), uploads)


def import_stored_tables(store: DatasetStore, spark: SparkSession, root: str) -> int:
    """Copy already-ingested facts, category lists and uploads under ``root`` into the
    store as one commit (ids of facts are kept as event ids)."""
    facts = scan_events(spark, root).select("dataset_id", *FACT_SCHEMA.fieldNames())
    categories = read_table(spark, root, CATEGORY_LIST).select("dataset_id", "category_id", "name")
    uploads = read_table(spark, root, UPLOADS)
    ids = facts.select("dataset_id").unionByName(categories.select("dataset_id")).unionByName(
        uploads.select("dataset_id")
    )
    return store.replace({FACTS: facts, CATEGORIES: categories, REGISTRY: uploads}, ids, COUNTED)


def replace_dataset_facts(store: DatasetStore, dataset_id: int, facts: DataFrame) -> int:
    """Replace one dataset's facts with ``facts`` (rows of that dataset; may be empty)."""
    ids = store.spark.range(1).select(F.lit(dataset_id).cast("long").alias("dataset_id"))
    return replace_facts(store, facts_for_store(facts.withColumn("dataset_id", F.lit(dataset_id).cast("long"))), ids)


def replace_facts(store: DatasetStore, facts: DataFrame, datasets: DataFrame) -> int:
    """Replace the facts of all ``datasets``; those without rows in ``facts`` become empty."""
    return store.replace({FACTS: facts.select("dataset_id", *FACT_SCHEMA.fieldNames())}, datasets, COUNTED)


def drop_datasets(store: DatasetStore, datasets: DataFrame) -> int:
    """Delete datasets: facts, category list, profile and registry entry."""
    return store.drop(datasets)


def store_events(store: DatasetStore) -> DataFrame:
    """Live facts of the store as an event frame."""
    return store.read(FACTS, FACT_SCHEMA).select(
        "dataset_id", "action", "event_id", "timestamp", "user_id", "search_keyword", "course_id",
        "course_name", "category",
    )


def course_tables(store: DatasetStore) -> tuple[DataFrame, DataFrame]:
    """Each owner's current totals by course and by category, merged from the counts stored with each load."""
    counts = store.read(COURSE_COUNTS, course_totals.COUNTS_SCHEMA)
    owned = counts.join(store.read(REGISTRY, REGISTRY_SCHEMA).select("dataset_id", "owner_id"), "dataset_id")
    return course_totals.owner_totals(owned, "course_id"), course_totals.owner_totals(owned, "category")


def _store(spark: SparkSession, label: str) -> DatasetStore:
    return DatasetStore(spark, fresh_dir(spark, label))


# ---------------------------------------------------------------- ready-made jobs


def ingest_uploaded_logs(spark: SparkSession, root: str) -> DataFrame:
    """Ingest every uploaded log under ``root`` into a new store; return the stored facts."""
    store = _store(spark, "ingest")
    load_logs(store, raw_log(spark, root), read_table(spark, root, UPLOADS))
    return store_events(store).select(
        F.col("event_id").alias("event_seq"),
        "dataset_id",
        "action",
        "timestamp",
        "user_id",
        "search_keyword",
        "course_id",
        "course_name",
        "category",
    )


def dataset_profile_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Profile every uploaded log into the catalog and list it back."""
    store = _store(spark, "catalog")
    log = raw_log(spark, root)
    store.replace({PROFILES: profile_catalog_rows(log, read_table(spark, root, UPLOADS))}, log.select("dataset_id"))
    return store.read(PROFILES, PROFILE_SCHEMA).select(
        "dataset_id", "filename", "row_count", "col_count", "duplicate_count", "missing_count", "columns"
    )


def clean_and_reload(spark: SparkSession, root: str) -> DataFrame:
    """Clean each log (dedup, drop incomplete lines, standardise), save it as a new
    table, re-profile it and reload the dataset's facts from it."""
    store = _store(spark, "clean")
    log = raw_log(spark, root)
    uploads = read_table(spark, root, UPLOADS)
    cleaned = clean.clean_log(log, strategy="drop").select("dataset_id", *LOG_SCHEMA.fieldNames())
    store.replace({CLEANED_LOGS: cleaned}, log.select("dataset_id"))
    saved = store.read(CLEANED_LOGS, LOG_SCHEMA)
    load_logs(store, saved, uploads, datasets=log.select("dataset_id"))
    return saved.select("event_seq", "dataset_id", *LOG_COLUMNS)


def drop_dataset(spark: SparkSession, root: str, dataset_id: int = 1) -> DataFrame:
    """Delete one dataset from a store holding the tables under ``root``; list what
    remains per registered dataset."""
    store = _store(spark, "drop")
    import_stored_tables(store, spark, root)
    drop_datasets(store, spark.range(1).select(F.lit(dataset_id).cast("long").alias("dataset_id")))
    counts = store_events(store).groupBy("dataset_id").agg(
        F.count_if(F.col("action") == SEARCH).alias("searches"),
        F.count_if(F.col("action") == VIEW).alias("views"),
        F.count_if(F.col("action") == ENROLL).alias("enrollments"),
    )
    cats = store.read(CATEGORIES, CATEGORY_SCHEMA).groupBy("dataset_id").agg(F.count("*").alias("categories"))
    registry = store.read(REGISTRY, REGISTRY_SCHEMA).select("dataset_id")
    zero = F.lit(0).cast("long")
    return (
        registry.join(counts, "dataset_id", "left")
        .join(cats, "dataset_id", "left")
        .select(
            "dataset_id",
            *[F.coalesce(c, zero).alias(c) for c in ("searches", "views", "enrollments", "categories")],
        )
    )


def export_csv(spark: SparkSession, root: str) -> DataFrame:
    """Clean every log (dedup, drop incomplete lines, standardise), export the cleaned
    log as headed CSV and read it back."""
    out = fresh_dir(spark, "export-cleaned")
    cleaned = clean.clean_log(raw_log(spark, root), strategy="drop")
    csv_logs.write_csv_logs(cleaned, out)
    return csv_logs.read_exported_logs(spark, out)


def profile_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Profiles stored in the catalog, read back through their JSON column text: one
    row per dataset and profiled column."""
    store = _store(spark, "profiles")
    log = raw_log(spark, root)
    store.replace({PROFILES: profile_catalog_rows(log, read_table(spark, root, UPLOADS))}, log.select("dataset_id"))
    stored = store.read(PROFILES, PROFILE_SCHEMA)
    return stored.select(
        "dataset_id",
        "filename",
        "row_count",
        "duplicate_count",
        F.posexplode(F.from_json("columns_json", COLUMN_STATS)).alias("position", "col"),
    ).select(
        "dataset_id",
        "filename",
        "row_count",
        "duplicate_count",
        (F.col("position") + 1).cast("long").alias("position"),
        "col.name",
        "col.type",
        "col.missing_count",
        "col.unique_count",
    )


def export_clean_csv(spark: SparkSession, root: str) -> DataFrame:
    """Export every log as headed CSV (one folder per dataset) and read it back."""
    out = fresh_dir(spark, "export")
    csv_logs.write_csv_logs(raw_log(spark, root), out)
    return csv_logs.read_exported_logs(spark, out)


# ---------------------------------------------------------------- SQL statements of results

_TOKENS = "('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')"


def _nulled(c: str) -> str:
    return f"CASE WHEN {c} IN {_TOKENS} THEN NULL ELSE {c} END"


INGEST_UPLOADED_LOGS_SQL = f"""
WITH cells AS (
  SELECT event_seq, dataset_id, {", ".join(f"{_nulled(c)} AS {c}" for c in LOG_COLUMNS[:-1])}
  FROM raw_activity),
routed AS (
  SELECT *, CASE
      WHEN lower(regexp_replace(action, '^\\s+|\\s+$', '', 'g')) IN ('view', 'course_view', 'click', 'page_view') THEN 'view'
      WHEN lower(regexp_replace(action, '^\\s+|\\s+$', '', 'g')) IN ('enroll', 'enrollment', 'signup', 'sign_up', 'purchase') THEN 'enroll'
      WHEN lower(regexp_replace(action, '^\\s+|\\s+$', '', 'g')) IN ('search', 'query') THEN 'search' END AS act,
    try_strptime(regexp_replace(timestamp, '^\\s+|\\s+$', '', 'g'),
      ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d %H:%M:%S.%f',
       '%Y-%m-%d', '%m/%d/%Y %H:%M', '%d/%m/%Y %H:%M', '%m/%d/%Y', '%d/%m/%Y']) AS ts
  FROM cells
  WHERE timestamp IS NOT NULL AND regexp_replace(timestamp, '^\\s+|\\s+$', '', 'g') <> '')
SELECT r.event_seq, r.dataset_id, r.act AS action, coalesce(r.ts, u.uploaded_at) AS timestamp,
  coalesce(regexp_replace(r.user_id, '^\\s+|\\s+$', '', 'g'), 'nan') AS user_id,
  coalesce(r.search_keyword, '') AS search_keyword,
  CASE WHEN r.act = 'search' AND coalesce(r.course_id, '') = '' THEN NULL ELSE coalesce(r.course_id, '') END AS course_id,
  CASE WHEN r.act = 'search' THEN NULL ELSE coalesce(r.course_name, '') END AS course_name,
  CASE WHEN r.act = 'search' THEN NULL ELSE coalesce(r.category, 'General') END AS category
FROM routed r LEFT JOIN uploads u USING (dataset_id)
WHERE r.act IS NOT NULL
"""

DROP_DATASET_SQL = """
SELECT u.dataset_id,
  (SELECT count(*) FROM search_facts f WHERE f.dataset_id = u.dataset_id) AS searches,
  (SELECT count(*) FROM view_facts f WHERE f.dataset_id = u.dataset_id) AS views,
  (SELECT count(*) FROM enroll_facts f WHERE f.dataset_id = u.dataset_id) AS enrollments,
  (SELECT count(*) FROM category_list f WHERE f.dataset_id = u.dataset_id) AS categories
FROM uploads u WHERE u.dataset_id <> 1
"""

# A written '' reads back as null, which the export allows.
PROFILE_CATALOG_SQL = """
WITH cols AS (""" + "\nUNION ALL\n".join(
    f"""SELECT dataset_id, {i + 1}::BIGINT AS position, '{c}' AS name, 'string' AS type,
  count_if({c} IS NULL OR {c} = '') AS missing_count, count(DISTINCT {c}) AS unique_count
FROM raw_activity GROUP BY dataset_id"""
    for i, c in enumerate(LOG_COLUMNS)
) + """),
sizes AS (SELECT dataset_id, count(*) AS row_count FROM raw_activity GROUP BY dataset_id),
dups AS (SELECT dataset_id, (sum(n) - count(*))::BIGINT AS duplicate_count
         FROM (SELECT dataset_id, """ + ", ".join(LOG_COLUMNS) + """, count(*) AS n FROM raw_activity GROUP BY ALL)
         GROUP BY dataset_id)
SELECT c.dataset_id, u.filename, s.row_count, d.duplicate_count, c.position, c.name, c.type,
       c.missing_count, c.unique_count
FROM cols c JOIN sizes s USING (dataset_id) JOIN dups d USING (dataset_id) JOIN uploads u USING (dataset_id)
"""

EXPORT_CLEAN_CSV_SQL = """
SELECT dataset_id, nullif(timestamp, '') AS timestamp, nullif(user_id, '') AS user_id,
  nullif(action, '') AS action, nullif(search_keyword, '') AS search_keyword,
  nullif(course_id, '') AS course_id, nullif(course_name, '') AS course_name,
  nullif(category, '') AS category, nullif(device, '') AS device
FROM raw_activity
"""
