"""Structured Streaming jobs: live funnel counts, a live daily trend, and incremental
ingest of arriving log lines.

Restarts: every query runs with a checkpoint folder, so after a stop it resumes from
the last committed micro-batch.

Exactly-once results:

* the aggregating jobs keep their counts in Spark's state store (update mode) and
  append each micro-batch's changed rows, tagged with the batch id, to a results
  folder; a replayed batch writes the same rows under the same id, and readers keep
  the newest batch per key, so nothing is counted twice;
* incremental ingest writes each micro-batch under a new attempt and marks it as done
  afterwards; readers take one finished attempt of each batch.

No watermark is used for the daily trend: rows of one dataset can arrive after rows of
another dataset that are months newer, and every late row must still count. Its state
is one small row per dataset and day, so it stays bounded by the calendar, not by the
number of events.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from enrollflow.functions.actions import ENROLL, SEARCH, VIEW, count_action
from enrollflow.functions.numeric import rate_or_zero, round_exact
from enrollflow.operators.ingest import FACT_COLUMNS, log_to_facts
from enrollflow.operators.users import PLACEHOLDER_USERS
from enrollflow.session import ship_package
from enrollflow.sources.tables import events_from_facts


def read_stream(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A parquet folder as a stream of its files (oldest first)."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _changes_sink(out: str):
    """foreachBatch writer: append the batch's changed rows, tagged with the batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("append")
            .parquet(f"{out}/batch={batch_id}/attempt={uuid.uuid4().hex}")
        )

    return write


def _folders(out: str | list[str]) -> list[str]:
    return [out] if isinstance(out, str) else list(out)


def _latest_rows(spark: SparkSession, out: str | list[str], schema: T.StructType, keys: list[str]) -> DataFrame:
    """Current value per key: the row of the newest batch that changed it. ``out`` may
    list several folders, e.g. a compacted snapshot and the live results folder."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    rows = spark.read.schema(full).option("recursiveFileLookup", True).parquet(*_folders(out)).distinct()
    newest = rows.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"))
    return rows.join(newest, [*keys, "batch_id"], "left_semi").drop("batch_id")


def compact_results(spark: SparkSession, out: str, schema: T.StructType, keys: list[str], target: str) -> str:
    """Fold a results folder into one snapshot (the newest row per key, tagged with
    the newest batch id) written to ``target``; readers can then start from ``target``.

    Long-running streams append changed rows every micro-batch; compacting keeps reads
    proportional to the number of keys instead of the number of batches. Rows keep their
    batch ids, so the snapshot can be read together with the live folder (batches that
    arrive later win). Nothing is deleted: the old folder stays until an operator
    archives it.
    """
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    rows = spark.read.schema(full).option("recursiveFileLookup", True).parquet(out).distinct()
    newest = rows.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"))
    latest = rows.join(newest, [*keys, "batch_id"], "left_semi")
    last_batch = rows.agg(F.max("batch_id")).first()[0]
    latest.write.mode("errorifexists").parquet(f"{target}/batch={last_batch}/attempt=compacted")
    return target


# ---------------------------------------------------------------- funnel counts

FUNNEL_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("dataset_id", T.LongType()),
        T.StructField("total_searches", T.LongType()),
        T.StructField("total_views", T.LongType()),
        T.StructField("total_enrollments", T.LongType()),
    ]
)


def funnel_counts_stream(searches: DataFrame, views: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Running per-dataset funnel counts over three streaming fact frames."""
    events = events_from_facts(searches, views, enrollments)
    return events.groupBy("dataset_id").agg(
        count_action(SEARCH).alias("total_searches"),
        count_action(VIEW).alias("total_views"),
        count_action(ENROLL).alias("total_enrollments"),
    )


def start_funnel_counts(counts: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        _changes_sink(out)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_funnel_counts(spark: SparkSession, out: str | list[str]) -> DataFrame:
    """Current counts with the conversion rate."""
    return _latest_rows(spark, out, FUNNEL_COUNT_SCHEMA, ["dataset_id"]).withColumn(
        "conversion_rate", round_exact(rate_or_zero("total_enrollments", "total_views"))
    )


# ---------------------------------------------------------------- daily trend

DAILY_TREND_SCHEMA = T.StructType(
    [
        T.StructField("dataset_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("views", T.LongType()),
        T.StructField("enrollments", T.LongType()),
    ]
)


def daily_trend_stream(views: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Running views and enrollments per dataset and day over streaming facts."""
    v = views.select("dataset_id", "timestamp", F.lit(VIEW).alias("action"))
    e = enrollments.select("dataset_id", "timestamp", F.lit(ENROLL).alias("action"))
    return (
        v.unionByName(e)
        .groupBy("dataset_id", F.to_date("timestamp").alias("date"))
        .agg(count_action(VIEW).alias("views"), count_action(ENROLL).alias("enrollments"))
    )


def start_daily_trend(trend: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = trend.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        _changes_sink(out)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_daily_trend(spark: SparkSession, out: str | list[str]) -> DataFrame:
    """Current daily rows of datasets that have at least one view."""
    rows = _latest_rows(spark, out, DAILY_TREND_SCHEMA, ["dataset_id", "date"])
    viewed = rows.groupBy("dataset_id").agg(F.sum("views").alias("_v")).where(F.col("_v") > 0)
    return rows.join(viewed.select("dataset_id"), "dataset_id", "left_semi")


# ---------------------------------------------------------------- live sessions

SESSION_COUNTS = (SEARCH, VIEW, ENROLL)
SESSION_SCHEMA = T.StructType(
    [T.StructField("dataset_id", T.LongType()), T.StructField("user_id", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in ("start", "end", *SESSION_COUNTS)]
)
SESSION_STATE = "sessions binary"
USER_GROUPS = 512
EPOCH = "TIMESTAMP_NTZ'1970-01-01'"


def joined_sessions(sessions: pd.DataFrame, gap: int) -> pd.DataFrame:
    """Sessions in the order of users and time, with those of a user joined that lie no more than ``gap`` apart."""
    user = ["dataset_id", "user_id"]
    sessions = sessions.sort_values([*user, "start"], ignore_index=True)
    other = (sessions[user] != sessions[user].shift()).any(axis=1)
    reached = sessions["end"].groupby(other.cumsum()).cummax().shift(fill_value=0)
    session = (other | (sessions["start"] - reached > gap)).cumsum()
    kinds = {"start": "min", "end": "max"} | dict.fromkeys(SESSION_COUNTS, "sum")
    return sessions.groupby(session).agg(dict.fromkeys(user, "first") | kinds).reset_index(drop=True)


def sessions_stream(
    searches: DataFrame, views: DataFrame, enrollments: DataFrame, gap_minutes: int = 30, groups: int = USER_GROUPS
) -> DataFrame:
    """Sessions of known users over three streaming fact frames, whatever the order in which rows arrive.

    The state holds the sessions so far, not their rows. New rows are sessions of their own at first; a late one can
    extend a session or join two. All sessions of a user are sent again when one changes. Users share ``groups``
    states, as a state for each user would cost far more time than their few rows; it is fixed by the first run of a checkpoint.
    """
    ship_package(searches.sparkSession)
    gap = gap_minutes * 60_000_000

    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        new = []
        for rows in batches:
            own = rows[["dataset_id", "user_id"]].assign(start=rows["time"], end=rows["time"])
            new.append(joined_sessions(own.assign(**{a: (rows["action"] == a).astype("int64") for a in SESSION_COUNTS}), gap))
        sessions = pd.concat([pd.read_feather(io.BytesIO(state.get[0])), *new] if state.exists else new)
        sessions, kept = joined_sessions(sessions, gap), io.BytesIO()
        sessions.to_feather(kept)
        state.update((kept.getvalue(),))
        changed = pd.concat(new)[["dataset_id", "user_id"]].drop_duplicates()
        yield sessions.merge(changed)[SESSION_SCHEMA.fieldNames()]

    events = events_from_facts(searches, views, enrollments).where(~F.col("user_id").isin(*PLACEHOLDER_USERS))
    times = events.select(
        F.pmod(F.xxhash64("dataset_id", "user_id"), F.lit(groups)).alias("users"),
        "dataset_id", "user_id", "action", F.expr(f"timestampdiff(MICROSECOND, {EPOCH}, timestamp)").alias("time"),
    )
    return times.where("time IS NOT NULL").groupBy("users").applyInPandasWithState(
        update, SESSION_SCHEMA, SESSION_STATE, "update", GroupStateTimeout.NoTimeout
    )


def start_sessions(sessions: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    return start_daily_trend(sessions, out, checkpoint, available_now)


def read_sessions(spark: SparkSession, out: str | list[str]) -> DataFrame:
    """Current sessions: those that each user's newest batch left."""
    time = lambda c: F.expr(f"timestampadd(MICROSECOND, {c}, {EPOCH})").alias(f"session_{c}")
    return _latest_rows(spark, out, SESSION_SCHEMA, ["dataset_id", "user_id"]).select(
        "dataset_id", "user_id", time("start"), time("end"),
        F.col(SEARCH).alias("searches"), F.col(VIEW).alias("views"), F.col(ENROLL).alias("enrollments"),
    )


# ---------------------------------------------------------------- incremental ingest


def _facts_sink(uploads: Callable[[], DataFrame], out: str):
    """foreachBatch writer: the batch's facts under a new attempt, which is marked as done once they are written.

    Lines are spread over all cores first, as a batch may come in one or two large files and reading times is most of the work.
    """

    def write(lines: DataFrame, batch_id: int) -> None:
        attempt = f"a{uuid.uuid4().hex}"
        tags = [F.lit(batch_id).cast("long").alias("batch"), F.lit(attempt).alias("attempt")]
        spread = lines.repartition(lines.sparkSession.sparkContext.defaultParallelism, "event_seq")
        facts = log_to_facts(spread, uploads()).select(*FACT_COLUMNS, *tags)
        facts.write.mode("append").partitionBy("batch", "attempt").parquet(f"{out}/facts")
        lines.sparkSession.range(1).select(*tags).write.mode("append").parquet(f"{out}/done")

    return write


def start_incremental_ingest(
    lines: DataFrame, uploads: Callable[[], DataFrame], out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Turn arriving log lines into fact rows under ``out``.

    ``uploads`` reads the upload registry. It is called for every micro-batch, so unreadable
    times of datasets registered after the start also fall back to their upload time.
    """
    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_facts_sink(uploads, out))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_ingested(spark: SparkSession, out: str) -> DataFrame:
    """Fact rows of the incremental ingest, from one finished attempt of each micro-batch."""
    schema = "event_seq long, dataset_id long, action string, timestamp timestamp_ntz, user_id string, search_keyword string, "
    schema += "course_id string, course_name string, category string, batch long, attempt string"
    done = spark.read.schema("batch long, attempt string").parquet(f"{out}/done")
    kept = done.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    facts = spark.read.schema(schema).parquet(f"{out}/facts")
    return facts.join(kept, ["batch", "attempt"], "left_semi").select(*FACT_COLUMNS)
