"""One course behind different ids and spellings across an owner's uploads.

Rows show the same course if their ids or their names agree, apart from case, white space and ``_-/``, directly or through
other rows. Events are first counted by id and name as stored; only these spellings are linked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrollflow.functions.actions import VIEW
from enrollflow.functions.text import WHITE_SPACE
from enrollflow.operators.graphs import components, stored

NO_COURSE = {"course_id": "cunknown", "course_name": "unknowncourse"}


def plain_name(c: str) -> Column:
    """An id or name as it is compared; null if it says nothing."""
    plain = F.lower(F.translate(c, WHITE_SPACE + "_-/", ""))
    return F.when((plain != "") & (plain != NO_COURSE[c]), plain)


def course_spellings(events: DataFrame, uploads: DataFrame) -> DataFrame:
    """Which stored id and name belongs to which course of an owner: ``owner_id``, ``course`` (a number), ``course_id``,
    ``course_name``, ``dataset_id``, ``views`` and ``enrollments``. Rows with neither a usable id nor name are left out."""
    counts = events.groupBy("dataset_id", "course_id", "course_name").agg(
        F.count_if(F.col("action") == VIEW).alias("views"), F.count_if(F.col("action") != VIEW).alias("enrollments")
    )
    counts = counts.join(uploads.select("dataset_id", "owner_id"), "dataset_id")
    node = lambda c: F.when(plain_name(c).isNotNull(), F.xxhash64("owner_id", F.lit(c), plain_name(c)))
    counts = counts.withColumns({"by_id": node("course_id"), "by_name": node("course_name")})
    counts = stored(counts.where("by_id IS NOT NULL OR by_name IS NOT NULL"), "spellings")
    either = F.coalesce("by_id", "by_name")
    groups = components(counts.where("by_id IS NOT NULL AND by_name IS NOT NULL").select(F.col("by_id").alias("a"), F.col("by_name").alias("b")), "courses")
    return counts.join(groups, either == F.col("node"), "left").select(
        "owner_id", F.coalesce("component", either).alias("course"), "course_id", "course_name", "dataset_id", "views", "enrollments"
    )


def unify_courses(spellings: DataFrame) -> DataFrame:
    """One row per course of :func:`course_spellings`, under its most frequent usable id and name."""
    rows = F.col("views") + F.col("enrollments")
    course = ["owner_id", "course"]

    def usual(c: str) -> DataFrame:
        used = spellings.where(plain_name(c).isNotNull()).groupBy(*course, c).agg(F.sum(rows).alias("n"))
        return used.groupBy(*course).agg(F.min(F.struct(-F.col("n"), c))[c].alias(c), F.count("*").alias(f"{c}s"))

    totals = spellings.groupBy(*course, "dataset_id").agg(F.sum("views").alias("views"), F.sum("enrollments").alias("enrollments"))
    totals = totals.groupBy(*course).agg(F.count("*").alias("datasets"), F.sum("views").alias("views"), F.sum("enrollments").alias("enrollments"))
    return totals.join(usual("course_id"), course, "left").join(usual("course_name"), course, "left").select(
        "owner_id", "course_id", "course_name", F.coalesce("course_names", F.lit(0)).alias("spellings"), "datasets", "views", "enrollments"
    )
