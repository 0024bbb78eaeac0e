"""Time trends, peaks, the weekday x hour heatmap and running windows.

Trends hold only periods with a view or an enrollment, and datasets without any view
give no trend rows at all (even when they have enrollments). Zero-filled spines (7
weekdays, 24 hours, the 168-cell heatmap) come from a fixed, tiny grid generated per
dataset row - never joined against event data.

All windows here run over rows that are already one per dataset and day, partitioned
by dataset, so no window ever sees raw events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enrollflow.functions.actions import ENROLL, SEARCH, VIEW, count_action
from enrollflow.functions.numeric import round_exact
from enrollflow.functions.timeparse import (
    WEEKDAY_NAMES,
    hour_label,
    hour_of,
    month_of,
    weekday_order,
)
from enrollflow.operators.kpis import busiest_hour


def _viewed_datasets(events: DataFrame) -> DataFrame:
    return events.where(F.col("action") == VIEW).select("dataset_id").distinct()


def _views_enrollments_by(events: DataFrame, key: Column, name: str) -> DataFrame:
    """Per dataset and ``key``: views and enrollments, only for datasets with views and
    keys that have either."""
    per_key = (
        events.where(F.col("action").isin(VIEW, ENROLL))
        .groupBy("dataset_id", key.alias(name))
        .agg(count_action(VIEW).alias("views"), count_action(ENROLL).alias("enrollments"))
    )
    own_views = F.sum("views").over(Window.partitionBy("dataset_id"))
    return per_key.withColumn("_v", own_views).where(F.col("_v") > 0).drop("_v")


def trend_daily(events: DataFrame) -> DataFrame:
    return _views_enrollments_by(events, F.to_date("timestamp"), "date")


def trend_monthly(events: DataFrame) -> DataFrame:
    return _views_enrollments_by(events, month_of("timestamp"), "month")


def _every_cell(counts: DataFrame, cell: str, size: int) -> DataFrame:
    """Rows of :func:`_views_enrollments_by` with all cells 0 to ``size`` - 1 of each dataset,
    zero where it has none. Each dataset's few cells are gathered, so the events are read once."""
    found = F.struct(F.col(cell).cast("long").alias("cell"), F.struct("views", "enrollments").alias("counts"))
    cells = F.map_from_entries(F.collect_list(F.when(F.col(cell).isNotNull(), found)))
    grid = counts.groupBy("dataset_id").agg(cells.alias("_cells")).select(
        "dataset_id", "_cells", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(size - 1).cast("long"))).alias(cell)
    )
    count = lambda name: F.coalesce(F.try_element_at("_cells", F.col(cell))[name], F.lit(0)).cast("long").alias(name)
    return grid.select("dataset_id", cell, count("views"), count("enrollments"))


def trend_weekday(events: DataFrame) -> DataFrame:
    """Seven rows (Monday first) per dataset with views."""
    counts = _views_enrollments_by(events, weekday_order("timestamp"), "weekday_order")
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return _every_cell(counts, "weekday_order", 7).select(
        "dataset_id",
        "weekday_order",
        F.element_at(names, (F.col("weekday_order") + 1).cast("int")).alias("weekday"),
        "views",
        "enrollments",
    )


def trend_hourly(events: DataFrame) -> DataFrame:
    """24 rows per dataset with views."""
    return _every_cell(_views_enrollments_by(events, hour_of("timestamp"), "hour"), "hour", 24)


def activity_heatmap(events: DataFrame) -> DataFrame:
    """Views plus enrollments on the full 7 x 24 grid of each dataset with views."""
    cell = weekday_order("timestamp") * 24 + hour_of("timestamp")
    cells = _every_cell(_views_enrollments_by(events, cell, "cell"), "cell", 7 * 24)
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return cells.withColumn("weekday_order", F.floor(F.col("cell") / 24).cast("long")).select(
        "dataset_id",
        "weekday_order",
        F.element_at(names, (F.col("weekday_order") + 1).cast("int")).alias("weekday"),
        (F.col("cell") % 24).alias("hour"),
        (F.col("views") + F.col("enrollments")).alias("events"),
    )


def peak_hours(events: DataFrame) -> DataFrame:
    """Busiest hour of searches, views and enrollments ('HH:00', or 'N/A')."""
    out = _viewed_datasets(events)
    for action, name in ((SEARCH, "peak_search_hour"), (VIEW, "peak_view_hour"), (ENROLL, "peak_enroll_hour")):
        peak = busiest_hour(events, action).select("dataset_id", hour_label("peak_hour").alias(name))
        out = out.join(peak, "dataset_id", "left")
    return out.select(
        "dataset_id",
        *[
            F.coalesce(F.col(c), F.lit("N/A")).alias(c)
            for c in ("peak_search_hour", "peak_view_hour", "peak_enroll_hour")
        ],
    )


def daily_counts(events: DataFrame, action: str, name: str) -> DataFrame:
    return (
        events.where(F.col("action") == action)
        .groupBy("dataset_id", F.to_date("timestamp").alias("date"))
        .agg(F.count("*").alias(name))
    )


def daily_searches(events: DataFrame) -> DataFrame:
    return daily_counts(events, SEARCH, "searches")


def monthly_enrollments(events: DataFrame) -> DataFrame:
    return (
        events.where(F.col("action") == ENROLL)
        .groupBy("dataset_id", month_of("timestamp").alias("month"))
        .agg(F.count("*").alias("enrollments"))
    )


def cumulative_enrollments(events: DataFrame) -> DataFrame:
    """Daily enrollments and their running total per dataset."""
    daily = daily_counts(events, ENROLL, "enrollments")
    running = Window.partitionBy("dataset_id").orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.withColumn("cumulative_enrollments", F.sum("enrollments").over(running))


def rolling_daily_views(events: DataFrame, days: int = 3) -> DataFrame:
    """Mean of the views on this and the previous ``days - 1`` days that had views."""
    daily = daily_counts(events, VIEW, "views")
    trailing = Window.partitionBy("dataset_id").orderBy("date").rowsBetween(-(days - 1), Window.currentRow)
    return daily.withColumn("rolling_avg", round_exact(F.avg("views").over(trailing)))
