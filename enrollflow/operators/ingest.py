"""Ingest of uploaded log lines into search, view and enrollment facts.

Per line, with no shuffle except the lookup of each dataset's upload time:

1. cells equal to a CSV null token become null;
2. the action is stripped, lower-cased and mapped onto search / view / enroll; other
   lines are discarded;
3. a null or blank timestamp discards the line; otherwise it is parsed on its own, and
   an unreadable value falls back to the upload time of its dataset;
4. text defaults: user stripped (an empty cell -> 'nan', a log without users -> 'U_UNKNOWN'), keyword,
   course id and name null -> '' (not stripped), category null -> 'General';
5. searches keep no course name or category, and an empty course id becomes null.

The upload registry joins every line by a plain left join; adaptive execution broadcasts it
where it is small and splits datasets that hold a large share of all lines where it is not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrollflow.functions.actions import ENROLL, SEARCH, VIEW, normalize_action
from enrollflow.functions.text import CSV_NULL_TOKENS, null_tokens_to_null, strip_ws
from enrollflow.functions.timeparse import is_blank_timestamp, parse_log_timestamp
from enrollflow.sources.tables import LOG_COLUMNS

# Tokens that mark an empty cell in the text fields of a line.
TEXT_NULL_TOKENS = ("NA", "N/A", "null", "None", "nan", "NaN")

FACT_COLUMNS = (
    "event_seq",
    "dataset_id",
    "action",
    "timestamp",
    "user_id",
    "search_keyword",
    "course_id",
    "course_name",
    "category",
)

UNKNOWN_USER = "U_UNKNOWN"  # users of logs that have no such column
EMPTY_USER = "nan"  # users of lines that leave the cell empty
DEFAULT_CATEGORY = "General"


def normalize_actions(log: DataFrame) -> DataFrame:
    """``event_seq, raw_action, action`` for every line (action null if discarded)."""
    return log.select("event_seq", F.col("action").alias("raw_action"), normalize_action("action").alias("action"))


def resolve_times(log: DataFrame, uploads: DataFrame, raw_col: str = "timestamp") -> DataFrame:
    """Add ``_parsed`` (the value read from ``raw_col``, or null) and ``_time`` (the
    parsed value, or the upload time of the line's dataset when unreadable)."""
    parsed = log.withColumn("_parsed", parse_log_timestamp(raw_col))
    lookup = uploads.select("dataset_id", F.col("uploaded_at").alias("_fallback"))
    joined = parsed.join(lookup, "dataset_id", "left")
    return joined.withColumn("_time", F.coalesce("_parsed", "_fallback")).drop("_fallback")


def parse_timestamps(log: DataFrame, uploads: DataFrame) -> DataFrame:
    """Lines with a timestamp text: parsed value, or the upload time if unreadable."""
    kept = log.where(~is_blank_timestamp("timestamp"))
    return resolve_times(kept, uploads).select(
        "event_seq",
        F.col("timestamp").alias("raw_timestamp"),
        F.col("_time").alias("timestamp"),
        F.col("_parsed").isNull().alias("fell_back"),
    )


def _as_null(c: str, tokens: Sequence[str]) -> Column:
    col = F.col(c)
    return F.when(col.isin(*tokens), F.lit(None).cast("string")).otherwise(col)


def coerce_fields(log: DataFrame, tokens: Sequence[str] = TEXT_NULL_TOKENS) -> DataFrame:
    """Ingest defaults for user, keyword, course and category text."""
    return log.select(
        "event_seq",
        F.coalesce(strip_ws(_as_null("user_id", tokens)), F.lit(UNKNOWN_USER)).alias("user_id"),
        *[F.coalesce(_as_null(c, tokens), F.lit("")).alias(c) for c in ("search_keyword", "course_id", "course_name")],
        F.coalesce(_as_null("category", tokens), F.lit(DEFAULT_CATEGORY)).alias("category"),
    )


def route_counts(log: DataFrame) -> DataFrame:
    """Per dataset: lines routed to searches, views and enrollments, and lines dropped
    for a blank time or an action outside the funnel. The five counts sum to the
    dataset's line count."""
    action = normalize_action("action")
    blank = is_blank_timestamp(null_tokens_to_null("timestamp"))
    return log.groupBy("dataset_id").agg(
        F.count_if(~blank & (action == SEARCH)).alias("searches"),
        F.count_if(~blank & (action == VIEW)).alias("views"),
        F.count_if(~blank & (action == ENROLL)).alias("enrollments"),
        F.count_if(blank).alias("dropped_blank_time"),
        F.count_if(~blank & action.isNull()).alias("dropped_action"),
    )


def log_to_facts(
    log: DataFrame,
    uploads: DataFrame,
    null_tokens: Sequence[str] = CSV_NULL_TOKENS,
) -> DataFrame:
    """Raw log lines -> event facts (``FACT_COLUMNS``), one row per kept line."""
    absent = {"user_id": UNKNOWN_USER}
    cells = log.select(
        "event_seq",
        "dataset_id",
        *[
            (null_tokens_to_null(c, tuple(null_tokens)) if c in log.columns else F.lit(absent.get(c)).cast("string")).alias(c)
            for c in LOG_COLUMNS
            if c != "device"
        ],
    )
    routed = cells.withColumn("action", normalize_action("action")).where(
        F.col("action").isNotNull() & ~is_blank_timestamp("timestamp")
    )
    timed = resolve_times(routed, uploads).withColumn("timestamp", F.col("_time"))
    is_search = F.col("action") == SEARCH
    course_id = F.coalesce(F.col("course_id"), F.lit(""))
    return timed.select(
        "event_seq",
        "dataset_id",
        "action",
        "timestamp",
        F.coalesce(strip_ws("user_id"), F.lit(EMPTY_USER)).alias("user_id"),
        F.coalesce(F.col("search_keyword"), F.lit("")).alias("search_keyword"),
        F.when(is_search & (course_id == ""), F.lit(None).cast("string")).otherwise(course_id).alias("course_id"),
        F.when(is_search, F.lit(None).cast("string"))
        .otherwise(F.coalesce(F.col("course_name"), F.lit("")))
        .alias("course_name"),
        F.when(is_search, F.lit(None).cast("string"))
        .otherwise(F.coalesce(F.col("category"), F.lit(DEFAULT_CATEGORY)))
        .alias("category"),
    )


def category_dimension(log: DataFrame) -> DataFrame:
    """Distinct stripped, non-empty category names of every line of each dataset
    (discarded lines included; the implied 'General' is not added)."""
    name = strip_ws("category")
    return log.select("dataset_id", name.alias("name")).where(F.col("name") != "").distinct()
