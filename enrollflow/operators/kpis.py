"""Dashboard KPIs and the funnel.

Rates compare event counts (no per-user logic) and can exceed 100. Course extremes
group by course *name*, while course averages count distinct viewed course *ids*.
Extremes compare unrounded rates; ties go to the smallest name. Each KPI is a
per-dataset aggregate; :func:`kpi_summary` joins them into the dashboard row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrollflow.functions.actions import ENROLL, SEARCH, VIEW, WEIGHT
from enrollflow.functions.numeric import ratio_pct, rate_or_zero, round_exact
from enrollflow.functions.timeparse import hour_of, hour_range_label

NOT_AVAILABLE = "N/A"


def _weighted(events: DataFrame) -> DataFrame:
    """Every KPI counts rows through a weight column, so it runs equally on raw events
    (weight 1) and on the pre-counted frame of :func:`kpi_grain`."""
    if WEIGHT in events.columns:
        return events
    return events.withColumn(WEIGHT, F.lit(1).cast("long"))


def _only(events: DataFrame, *actions: str) -> DataFrame:
    """Rows of the given actions. On the pre-counted grain nothing is filtered: the
    conditional sums ignore other actions, and leaving the grain untouched lets every
    KPI share one scan and one shuffle of it (Spark reuses the identical exchange)."""
    if WEIGHT in events.columns:
        return events
    return _weighted(events).where(F.col("action").isin(*actions))


def _count(action: str):
    return F.coalesce(F.sum(F.when(F.col("action") == action, F.col(WEIGHT))), F.lit(0).cast("long"))


def _hour(events: DataFrame):
    return F.col("hour") if "hour" in events.columns else hour_of("timestamp")


def kpi_grain(events: DataFrame) -> DataFrame:
    """Events pre-counted per dataset, action, course id, name, category and hour.

    Every KPI is an aggregate of this frame, so the dashboard row needs one scan and
    one shuffle of the facts; the grain is bounded by courses x spellings x 24 hours
    per dataset, however many events there are.
    """
    return (
        events.where(F.col("dataset_id").isNotNull())
        .groupBy("dataset_id", "action", "course_id", "course_name", "category", hour_of("timestamp").alias("hour"))
        .agg(F.count("*").alias(WEIGHT))
    )


def funnel_counts(events: DataFrame) -> DataFrame:
    """Per dataset with any fact: searches, views and enrollments."""
    return _weighted(events).groupBy("dataset_id").agg(
        _count(SEARCH).alias("total_searches"),
        _count(VIEW).alias("total_views"),
        _count(ENROLL).alias("total_enrollments"),
    )


def kpi_totals(events: DataFrame) -> DataFrame:
    return funnel_counts(events).withColumn(
        "conversion_rate", round_exact(rate_or_zero("total_enrollments", "total_views"))
    )


def kpi_course_averages(events: DataFrame) -> DataFrame:
    """Views and enrollments per distinct viewed course id (0 when none)."""
    agg = (
        _only(events, VIEW, ENROLL)
        .groupBy("dataset_id")
        .agg(
            _count(VIEW).alias("v"),
            _count(ENROLL).alias("e"),
            F.count_distinct(F.when(F.col("action") == VIEW, F.col("course_id"))).alias("n"),
        )
    )
    return agg.select(
        "dataset_id",
        round_exact(F.coalesce(F.try_divide(F.col("v").cast("double"), F.col("n")), F.lit(0.0))).alias(
            "avg_views_per_course"
        ),
        round_exact(F.coalesce(F.try_divide(F.col("e").cast("double"), F.col("n")), F.lit(0.0))).alias(
            "avg_enrollments_per_course"
        ),
    )


def _per_name(events: DataFrame, *actions: str) -> DataFrame:
    """Views, enrollments and rate per exact course name with at least one view."""
    return (
        _only(events, *actions)
        .groupBy("dataset_id", "course_name")
        .agg(_count(VIEW).alias("views"), _count(ENROLL).alias("enrollments"))
        .where(F.col("views") > 0)
        .withColumn("rate", ratio_pct("enrollments", "views"))
    )


def _most_viewed_name():
    return F.min(F.struct((-F.col("views")).alias("neg"), F.col("course_name").alias("name"))).alias("b")


def _least_converting_name(min_views: int):
    return F.min(
        F.struct(
            (F.col("views") < min_views).alias("too_few"),
            F.col("rate").alias("rate"),
            F.col("course_name").alias("name"),
        )
    ).alias("w")


def _highest():
    return (F.col("b.name").alias("highest_viewed_course"), (-F.col("b.neg")).alias("highest_views_count"))


def _lowest():
    return (
        F.col("w.name").alias("lowest_conversion_course"),
        round_exact(F.col("w.rate")).alias("lowest_conversion_rate"),
    )


def kpi_highest_viewed(events: DataFrame) -> DataFrame:
    """Most viewed exact course name (ties: smallest name)."""
    best = _per_name(events, VIEW).groupBy("dataset_id").agg(_most_viewed_name())
    return best.select("dataset_id", *_highest())


def kpi_lowest_conversion(events: DataFrame, min_views: int = 5) -> DataFrame:
    """Lowest-converting course name among names with ``min_views`` views, or among
    all viewed names when none reaches it."""
    worst = _per_name(events, VIEW, ENROLL).groupBy("dataset_id").agg(_least_converting_name(min_views))
    return worst.select("dataset_id", *_lowest())


def kpi_category_extremes(events: DataFrame) -> DataFrame:
    """Best and worst converting viewed category (unrounded comparison)."""
    per_cat = (
        _only(events, VIEW, ENROLL)
        .groupBy("dataset_id", "category")
        .agg(_count(VIEW).alias("views"), _count(ENROLL).alias("enrollments"))
        .where(F.col("views") > 0)
        .withColumn("rate", ratio_pct("enrollments", "views"))
    )
    ext = per_cat.groupBy("dataset_id").agg(
        F.min(F.struct((-F.col("rate")).alias("k"), F.col("category").alias("c"))).alias("best"),
        F.min(F.struct(F.col("rate").alias("k"), F.col("category").alias("c"))).alias("low"),
    )
    return ext.select(
        "dataset_id",
        F.col("best.c").alias("best_category"),
        round_exact(-F.col("best.k")).alias("best_category_rate"),
        F.col("low.c").alias("lowest_category"),
        round_exact(F.col("low.k")).alias("lowest_category_rate"),
    )


def busiest_hour(events: DataFrame, action: str) -> DataFrame:
    """Per dataset with rows of ``action``: the hour of day with most rows (ties:
    smallest hour) as ``peak_hour``."""
    per_hour = (
        _only(events, action)
        .groupBy("dataset_id", _hour(events).alias("hour"))
        .agg(_count(action).alias("n"))
        .where(F.col("n") > 0)
    )
    return per_hour.groupBy("dataset_id").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("hour").alias("h"))).alias("p")
    ).select("dataset_id", F.col("p.h").alias("peak_hour"))


def kpi_peak_hour(events: DataFrame) -> DataFrame:
    return busiest_hour(events, ENROLL).withColumn(
        "peak_enrollment_hour", hour_range_label("peak_hour")
    )


def funnel(events: DataFrame) -> DataFrame:
    """Three stage rows per dataset, with percent of the searches stage."""
    counts = funnel_counts(events)
    stages = F.array(
        *[
            F.struct(
                F.lit(order).cast("long").alias("stage_order"),
                F.lit(label).alias("stage"),
                F.col(col).alias("events"),
            )
            for order, label, col in (
                (1, "Searches", "total_searches"),
                (2, "Course Views", "total_views"),
                (3, "Enrollments", "total_enrollments"),
            )
        ]
    )
    return counts.select("dataset_id", "total_searches", F.explode(stages).alias("s")).select(
        "dataset_id",
        "s.stage_order",
        "s.stage",
        "s.events",
        ratio_pct(F.col("s.events"), F.col("total_searches")).alias("pct_of_initial"),
    )


def kpi_summary(events: DataFrame) -> DataFrame:
    """The full KPI row per dataset with any fact; 'N/A' and 0 where there are no
    views (or no enrollments, for the peak hour)."""
    grain = kpi_grain(events)
    base = grain.groupBy("dataset_id").agg(
        _count(SEARCH).alias("total_searches"),
        _count(VIEW).alias("total_views"),
        _count(ENROLL).alias("total_enrollments"),
        F.count_distinct(F.when(F.col("action") == VIEW, F.col("course_id"))).alias("_n"),
    )
    per_course = base.select(
        "dataset_id",
        "total_searches",
        "total_views",
        "total_enrollments",
        round_exact(rate_or_zero("total_enrollments", "total_views")).alias("conversion_rate"),
        round_exact(F.coalesce(F.try_divide(F.col("total_views").cast("double"), F.col("_n")), F.lit(0.0))).alias(
            "avg_views_per_course"
        ),
        round_exact(
            F.coalesce(F.try_divide(F.col("total_enrollments").cast("double"), F.col("_n")), F.lit(0.0))
        ).alias("avg_enrollments_per_course"),
    )
    names = (
        _per_name(grain, VIEW, ENROLL)
        .groupBy("dataset_id")
        .agg(_most_viewed_name(), _least_converting_name(5))
        .select("dataset_id", *_highest(), *_lowest())
    )
    out = (
        per_course.join(names, "dataset_id", "left")
        .join(kpi_category_extremes(grain), "dataset_id", "left")
        .join(kpi_peak_hour(grain), "dataset_id", "left")
    )
    na = F.lit(NOT_AVAILABLE)
    zero = F.lit(0.0)
    return out.select(
        "dataset_id",
        "total_searches",
        "total_views",
        "total_enrollments",
        "conversion_rate",
        F.coalesce("avg_views_per_course", zero).alias("avg_views_per_course"),
        F.coalesce("avg_enrollments_per_course", zero).alias("avg_enrollments_per_course"),
        F.coalesce("highest_viewed_course", na).alias("highest_viewed_course"),
        F.coalesce("highest_views_count", F.lit(0).cast("long")).alias("highest_views_count"),
        F.coalesce("lowest_conversion_course", na).alias("lowest_conversion_course"),
        F.coalesce("lowest_conversion_rate", zero).alias("lowest_conversion_rate"),
        F.coalesce("best_category", na).alias("best_category"),
        F.coalesce("best_category_rate", zero).alias("best_category_rate"),
        F.coalesce("lowest_category", na).alias("lowest_category"),
        F.coalesce("lowest_category_rate", zero).alias("lowest_category_rate"),
        F.coalesce("peak_enrollment_hour", na).alias("peak_enrollment_hour"),
    )
