"""Dashboard filters over the event frame: course, category and date range.

The filters compose in the dashboard's order - course, then category, then dates. The
category filter keeps views and enrollments of the category, and searches whose course
has a view or enrollment of that category in the same dataset on *any* date (the course
lookup is taken before dates are applied). Empty strings mean "no filter".
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrollflow.functions.actions import ENROLL, SEARCH, VIEW
from enrollflow.functions.timeparse import day_end, day_start


@dataclass(frozen=True)
class Filters:
    """Optional dashboard filters; ``''`` or ``None`` disables one."""

    course_id: str | None = None
    category: str | None = None
    start_date: str | None = None
    end_date: str | None = None


def filter_course(events: DataFrame, course_id: str | None) -> DataFrame:
    """Events of one exact course id, searches included."""
    if not course_id:
        return events
    return events.where(F.col("course_id") == F.lit(course_id))


def filter_category(events: DataFrame, category: str | None) -> DataFrame:
    """Views and enrollments of one exact category, plus searches for its courses."""
    if not category:
        return events
    in_category = F.col("action").isin(VIEW, ENROLL) & (F.col("category") == F.lit(category))
    courses = events.where(in_category).select("dataset_id", "course_id").distinct()
    searches = events.where(F.col("action") == SEARCH).join(
        courses, on=["dataset_id", "course_id"], how="left_semi"
    )
    return events.where(in_category).unionByName(searches)


def filter_date_range(events: DataFrame, start: str | None, end: str | None) -> DataFrame:
    """Inclusive bounds; a bare end date stops at 23:59:59.000000 of that day."""
    out = events
    if start:
        out = out.where(F.col("timestamp") >= F.lit(day_start(start)).cast("timestamp_ntz"))
    if end:
        out = out.where(F.col("timestamp") <= F.lit(day_end(end)).cast("timestamp_ntz"))
    return out


def apply_filters(events: DataFrame, filters: Filters | None) -> DataFrame:
    """Course, then category, then dates."""
    if filters is None:
        return events
    out = filter_course(events, filters.course_id)
    out = filter_category(out, filters.category)
    return filter_date_range(out, filters.start_date, filters.end_date)
