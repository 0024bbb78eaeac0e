"""Statistics page: views-enrollments correlation, distribution of views per course,
daily-view outliers (exact and approximate fences).

Every statistic is a per-dataset aggregate of per-course or per-day counts, which are
themselves aggregates of the facts, so no step holds raw events of a dataset together.
Zero-variance inputs are detected exactly (min == max) before any division, so ANSI
mode never sees a division by zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrollflow.functions.actions import ENROLL, VIEW, count_action
from enrollflow.functions.numeric import round_exact, round_scaled
from enrollflow.operators.trends import daily_counts

IQR_FACTOR = 1.5
NO_DATA = "No Data"
NEGLIGIBLE = "Negligible Relationship"


def per_course_counts(events: DataFrame) -> DataFrame:
    """Views and enrollments per course id appearing in either, zero-filled."""
    return (
        events.where(F.col("action").isin(VIEW, ENROLL))
        .groupBy("dataset_id", "course_id")
        .agg(count_action(VIEW).alias("views"), count_action(ENROLL).alias("enrollments"))
    )


def strength_label(r: Column) -> Column:
    """Label from the unrounded coefficient."""
    a = F.abs(r)
    sign = F.when(r > 0, F.lit(" Positive")).otherwise(F.lit(" Negative"))
    return (
        F.when(a >= 0.7, F.concat(F.lit("Very Strong"), sign))
        .when(a >= 0.4, F.concat(F.lit("Moderate"), sign))
        .when(a >= 0.1, F.concat(F.lit("Weak"), sign))
        .otherwise(F.lit(NEGLIGIBLE))
    )


def views_enrollments_correlation(events: DataFrame) -> DataFrame:
    """Sample Pearson r of per-course views and enrollments, 3 places, with a label."""
    per_course = per_course_counts(events)
    x, y = F.col("views").cast("double"), F.col("enrollments").cast("double")
    agg = per_course.groupBy("dataset_id").agg(
        F.count("*").alias("n"),
        F.sum("views").alias("v"),
        F.sum("enrollments").alias("e"),
        (F.min("views") == F.max("views")).alias("flat_x"),
        (F.min("enrollments") == F.max("enrollments")).alias("flat_y"),
        F.covar_samp(x, y).alias("cov"),
        F.stddev_samp(x).alias("sx"),
        F.stddev_samp(y).alias("sy"),
    )
    no_data = (F.col("n") < 2) | (F.col("v") == 0) | (F.col("e") == 0)
    flat = F.col("flat_x") | F.col("flat_y")
    r = F.try_divide(F.col("cov"), F.col("sx") * F.col("sy"))
    return agg.select(
        "dataset_id",
        F.when(no_data | flat, F.lit(0.0)).otherwise(round_exact(r, 3)).alias("coefficient"),
        F.when(no_data, F.lit(NO_DATA)).when(flat, F.lit(NEGLIGIBLE)).otherwise(strength_label(r)).alias(
            "strength"
        ),
    )


def views_distribution(events: DataFrame) -> DataFrame:
    """Mean, median, sample deviation and adjusted sample skewness of views per viewed
    course id, 2 places."""
    x = (
        events.where(F.col("action") == VIEW)
        .groupBy("dataset_id", "course_id")
        .agg(F.count("*").cast("double").alias("x"))
    )
    agg = x.groupBy("dataset_id").agg(
        F.count("*").alias("n"),
        F.avg("x").alias("mean"),
        F.median("x").alias("median"),
        F.stddev_samp("x").alias("sd"),
        F.skewness("x").alias("g1"),
        (F.min("x") == F.max("x")).alias("flat"),
    )
    n = F.col("n").cast("double")
    adjusted = F.col("g1") * F.sqrt(n * (n - 1)) / (n - 2)
    skew = F.when((F.col("n") < 3) | F.col("flat") | F.isnan("g1"), F.lit(0.0)).otherwise(adjusted)
    sd = F.when((F.col("n") < 2) | F.isnan("sd"), F.lit(0.0)).otherwise(F.col("sd"))
    return agg.select(
        "dataset_id",
        round_exact("mean").alias("mean"),
        round_exact("median").alias("median"),
        round_exact(sd).alias("std_dev"),
        round_exact(F.coalesce(skew, F.lit(0.0))).alias("skewness"),
    )


def _daily_views(events: DataFrame) -> DataFrame:
    return daily_counts(events, VIEW, "views")


def view_fences(daily: DataFrame, min_days: int = 4) -> DataFrame:
    """Exact 1.5 x IQR fences (linearly interpolated quartiles) of daily views."""
    return (
        daily.groupBy("dataset_id")
        .agg(
            F.count("*").alias("days"),
            F.percentile(F.col("views").cast("double"), F.array(F.lit(0.25), F.lit(0.75))).alias("q"),
        )
        .where(F.col("days") >= min_days)
        .select(
            "dataset_id",
            (F.col("q")[0] - IQR_FACTOR * (F.col("q")[1] - F.col("q")[0])).alias("lower"),
            (F.col("q")[1] + IQR_FACTOR * (F.col("q")[1] - F.col("q")[0])).alias("upper"),
        )
    )


def daily_view_outliers(events: DataFrame) -> DataFrame:
    """Days strictly outside the fences, labelled 'Unusually High' / 'Unusually Low'."""
    daily = _daily_views(events)
    return (
        daily.join(view_fences(daily), "dataset_id")
        .where((F.col("views") < F.col("lower")) | (F.col("views") > F.col("upper")))
        .select(
            "dataset_id",
            "date",
            "views",
            F.when(F.col("views") > F.col("upper"), F.lit("Unusually High"))
            .otherwise(F.lit("Unusually Low"))
            .alias("status"),
            round_scaled("lower", 1).alias("lower_bound"),
            round_scaled("upper", 1).alias("upper_bound"),
        )
    )


def approx_view_outlier_fences(events: DataFrame, accuracy: int = 10000, min_days: int = 4) -> DataFrame:
    """Quartiles of daily views from ``percentile_approx`` (rank error about
    ``1 / accuracy`` of the day count) and the fences computed from them."""
    q = (
        _daily_views(events)
        .groupBy("dataset_id")
        .agg(
            F.count("*").alias("days"),
            F.percentile_approx(F.col("views").cast("double"), [0.25, 0.75], accuracy).alias("q"),
        )
        .where(F.col("days") >= min_days)
    )
    q1, q3 = F.col("q")[0], F.col("q")[1]
    return q.select(
        "dataset_id",
        q1.alias("q1"),
        q3.alias("q3"),
        (q1 - IQR_FACTOR * (q3 - q1)).alias("lower_fence"),
        (q3 + IQR_FACTOR * (q3 - q1)).alias("upper_fence"),
    )


def advanced_eda_report(events: DataFrame) -> DataFrame:
    """One row per dataset with a view or enrollment: correlation, view distribution
    and the number of outlier days (0 where a part has no data)."""
    outliers = daily_view_outliers(events).groupBy("dataset_id").agg(F.count("*").alias("outlier_days"))
    out = (
        views_enrollments_correlation(events)
        .join(views_distribution(events), "dataset_id", "left")
        .join(outliers, "dataset_id", "left")
    )
    zero = F.lit(0.0)
    return out.select(
        "dataset_id",
        "coefficient",
        "strength",
        F.coalesce("mean", zero).alias("mean"),
        F.coalesce("median", zero).alias("median"),
        F.coalesce("std_dev", zero).alias("std_dev"),
        F.coalesce("skewness", zero).alias("skewness"),
        F.coalesce("outlier_days", F.lit(0)).cast("long").alias("outlier_days"),
    )
