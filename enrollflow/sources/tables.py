"""The stored tables and the unified event frame.

Stored facts come as three tables (searches, views, enrollments). Most analyses want
them side by side, so :func:`events_from_facts` stacks them into one frame with an
``action`` column. The union is lazy: Catalyst pushes column pruning and filters into
each branch, and a filter on ``action`` removes whole branches, so a views-only
analysis reads only ``view_facts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from enrollflow.functions.actions import ENROLL, SEARCH, VIEW

UPLOADS = "uploads"
RAW_ACTIVITY = "raw_activity"
SEARCH_FACTS = "search_facts"
VIEW_FACTS = "view_facts"
ENROLL_FACTS = "enroll_facts"
CATEGORY_LIST = "category_list"

# action -> (fact table, its id column)
FACT_TABLES = {
    SEARCH: (SEARCH_FACTS, "search_id"),
    VIEW: (VIEW_FACTS, "view_id"),
    ENROLL: (ENROLL_FACTS, "enroll_id"),
}

# The eight text columns of an uploaded log, in file order.
LOG_COLUMNS = (
    "timestamp",
    "user_id",
    "action",
    "search_keyword",
    "course_id",
    "course_name",
    "category",
    "device",
)

EVENT_COLUMNS = (
    "dataset_id",
    "action",
    "event_id",
    "timestamp",
    "user_id",
    "search_keyword",
    "course_id",
    "course_name",
    "category",
)


def _schema(ddl: str) -> T.StructType:
    """'name type, ...' with the few types the tables use -> StructType."""
    return T.StructType(
        [T.StructField(n, _TYPES[t]) for n, t in (part.strip().split(" ") for part in ddl.split(","))]
    )


_TYPES = {
    "bigint": T.LongType(),
    "string": T.StringType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "boolean": T.BooleanType(),
}

# Column types of the stored tables. Reading with a declared schema skips schema
# inference (a listing plus footer reads per table), and a missing column reads as null.
SCHEMAS = {
    UPLOADS: _schema(
        "dataset_id bigint, owner_id bigint, filename string, uploaded_at timestamp_ntz, "
        "is_active boolean, note string"
    ),
    RAW_ACTIVITY: _schema(
        "event_seq bigint, dataset_id bigint, timestamp string, user_id string, action string, "
        "search_keyword string, course_id string, course_name string, category string, device string"
    ),
    SEARCH_FACTS: _schema(
        "search_id bigint, dataset_id bigint, timestamp timestamp_ntz, user_id string, "
        "search_keyword string, course_id string"
    ),
    VIEW_FACTS: _schema(
        "view_id bigint, dataset_id bigint, timestamp timestamp_ntz, user_id string, course_id string, "
        "course_name string, category string, search_keyword string"
    ),
    ENROLL_FACTS: _schema(
        "enroll_id bigint, dataset_id bigint, timestamp timestamp_ntz, user_id string, course_id string, "
        "course_name string, category string, search_keyword string"
    ),
    CATEGORY_LIST: _schema("category_id bigint, dataset_id bigint, name string"),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table ``<root>/<name>.parquet`` (with its declared schema when
    the table is one of :data:`SCHEMAS`)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def events_from_facts(searches: DataFrame, views: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Stack the three fact tables into one event frame (``EVENT_COLUMNS``).

    Searches carry no course name or category; repeated rows stay.
    """
    s = searches.select(
        "dataset_id",
        F.lit(SEARCH).alias("action"),
        F.col("search_id").alias("event_id"),
        "timestamp",
        "user_id",
        "search_keyword",
        "course_id",
        F.lit(None).cast("string").alias("course_name"),
        F.lit(None).cast("string").alias("category"),
    )

    def course_facts(df: DataFrame, action: str, id_col: str) -> DataFrame:
        return df.select(
            "dataset_id",
            F.lit(action).alias("action"),
            F.col(id_col).alias("event_id"),
            "timestamp",
            "user_id",
            "search_keyword",
            "course_id",
            "course_name",
            "category",
        )

    return s.unionByName(course_facts(views, VIEW, "view_id")).unionByName(
        course_facts(enrollments, ENROLL, "enroll_id")
    )


def scan_events(spark: SparkSession, root: str) -> DataFrame:
    """All stored facts under ``root`` as one event frame."""
    return events_from_facts(
        read_table(spark, root, SEARCH_FACTS),
        read_table(spark, root, VIEW_FACTS),
        read_table(spark, root, ENROLL_FACTS),
    )


def course_events(spark: SparkSession, root: str) -> DataFrame:
    """Views and enrollments only (the fact sets that carry course and category)."""
    return scan_events(spark, root).where(F.col("action").isin(VIEW, ENROLL))
