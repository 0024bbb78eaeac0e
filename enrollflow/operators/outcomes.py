"""What searches led to: views and enrollments credited to the search before them.

A view or enrollment belongs to the latest search of the same user for the same keyword at or before it. All
three kinds of events are put in order once and read in one pass; there is no join by time. A user's events for a
keyword are cut by day, and each day starts with the last search of the days before, so that one very
busy user doesn't end up in a single task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enrollflow.functions.text import strip_ws
from enrollflow.operators.users import PLACEHOLDER_USERS


def plain_keyword(c: str = "search_keyword") -> Column:
    """A keyword as it is compared: lower-cased, without white space at either end; null if blank."""
    return F.nullif(F.lower(strip_ws(c)), F.lit(""))


def search_outcomes(searches: DataFrame, views: DataFrame, enrollments: DataFrame) -> DataFrame:
    """One row per search: ``search_id``, ``dataset_id``, ``views`` and ``enrollments`` credited to it, and
    ``found_course_id``, the course of the first such view.

    Searches without a keyword or a known user have none. Repeated rows count each time.
    """

    def events(df: DataFrame, place: int, **columns: str | None) -> DataFrame:
        known = plain_keyword().isNotNull() & F.col("timestamp").isNotNull() & ~F.coalesce(F.col("user_id").isin(*PLACEHOLDER_USERS), F.lit(True))
        named = {name: (F.col(c) if c else F.lit(None)).cast(kind).alias(name) for (name, c), kind in zip(columns.items(), ("long", "long", "string"))}
        return df.select(
            "dataset_id", "user_id", plain_keyword().alias("keyword"), "timestamp", F.to_date("timestamp").alias("day"),
            F.lit(place).alias("place"), *named.values(), known.alias("known"),
        )

    asked = events(searches, 1, search_id="search_id", view_id=None, course_id=None)
    later = [events(views, 2, search_id=None, view_id="view_id", course_id="course_id"), events(enrollments, 3, search_id=None, view_id=None, course_id=None)]
    every = reduce(DataFrame.unionByName, [asked, *later]).where("known").drop("known")

    who = ["dataset_id", "user_id", "keyword"]
    last = F.max(F.when(F.col("place") == 1, F.struct("timestamp", "search_id")))
    before = F.last("last", ignorenulls=True).over(Window.partitionBy(*who).orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
    carried = (
        every.groupBy(*who, "day").agg(last.alias("last")).withColumn("last", before).where("last IS NOT NULL")
        .select(*who, "day", "last.timestamp", F.lit(0).alias("place"), "last.search_id")
    )
    in_order = Window.partitionBy(*who, "day").orderBy("timestamp", "place", "search_id")
    credited = (
        every.unionByName(carried, allowMissingColumns=True)
        .withColumn("search_id", F.last("search_id", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .where("place > 0 AND search_id IS NOT NULL")
    )
    lone = asked.where("NOT known").drop("known")
    return credited.unionByName(lone).groupBy("search_id").agg(
        F.first("dataset_id").alias("dataset_id"),
        F.count_if(F.col("place") == 2).alias("views"),
        F.count_if(F.col("place") == 3).alias("enrollments"),
        F.min(F.when(F.col("place") == 2, F.struct("timestamp", "view_id", "course_id")))["course_id"].alias("found_course_id"),
    )
