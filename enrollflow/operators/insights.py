"""Rule-based insight messages.

Rules, in report order:

1. ``warning`` for every course row with at least median views and a rounded rate
   under 15 percent (most viewed first);
2. ``success`` for the viewed category with the highest rounded rate;
3. ``info`` for the busiest enrollment hour;
4. ``danger`` for the worst low-conversion keyword.

A dataset with facts but no views gets a single ``No Data Available`` warning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enrollflow.functions.actions import ENROLL, VIEW, WEIGHT
from enrollflow.functions.timeparse import hour_label
from enrollflow.operators.categories import category_counts
from enrollflow.operators.courses import COURSE_KEY, course_rows
from enrollflow.operators.kpis import busiest_hour, kpi_grain
from enrollflow.operators.search import low_conversion_keywords

LOW_CONVERSION_PCT = 15.0


def _num(c):
    """Numbers inside messages: plain text of the value."""
    return F.col(c).cast("string")


def insight_low_conversion(events: DataFrame, max_rate: float = LOW_CONVERSION_PCT) -> DataFrame:
    rows = course_rows(events, with_searches=False)
    # one median per dataset, joined back to the dataset's course rows
    median = rows.groupBy("dataset_id").agg(F.median("views").alias("_median"))
    order = Window.partitionBy("dataset_id").orderBy(F.desc("views"), *COURSE_KEY)
    return (
        rows.join(median, "dataset_id")
        .where((F.col("views") >= F.col("_median")) & (F.col("conversion_rate") < max_rate))
        .withColumn("position", F.row_number().over(order).cast("long"))
        .select(
            "dataset_id",
            "position",
            F.lit("warning").alias("type"),
            *COURSE_KEY,
            "views",
            "conversion_rate",
            F.concat(
                F.lit("'"),
                F.col("course_name"),
                F.lit("' draws "),
                _num("views"),
                F.lit(" views but converts only "),
                _num("conversion_rate"),
                F.lit("% of them into enrollments."),
            ).alias("description"),
        )
    )


def insight_best_category(events: DataFrame) -> DataFrame:
    best = category_counts(events).groupBy("dataset_id").agg(
        F.min(F.struct((-F.col("conversion_rate")).alias("k"), F.col("category").alias("c"))).alias("b")
    )
    return best.select(
        "dataset_id",
        F.lit("success").alias("type"),
        F.col("b.c").alias("category"),
        (-F.col("b.k")).alias("conversion_rate"),
        F.concat(
            F.lit("Category '"),
            F.col("b.c"),
            F.lit("' converts best, at "),
            (-F.col("b.k")).cast("string"),
            F.lit("%."),
        ).alias("description"),
    )


def insight_peak_hour(events: DataFrame) -> DataFrame:
    peak = busiest_hour(events, ENROLL)
    return peak.select(
        "dataset_id",
        F.lit("info").alias("type"),
        hour_label("peak_hour").alias("hour_label"),
        F.concat(
            F.lit("Most enrollments happen around "),
            hour_label("peak_hour"),
            F.lit("; schedule promotions for that hour."),
        ).alias("description"),
    )


def insight_keyword_gap(events: DataFrame) -> DataFrame:
    worst = low_conversion_keywords(events, k=1)
    return worst.select(
        "dataset_id",
        F.lit("danger").alias("type"),
        "keyword",
        "search_count",
        "conversion_rate",
        F.concat(
            F.lit("Searches for '"),
            F.col("keyword"),
            F.lit("' ("),
            _num("search_count"),
            F.lit(" searches) convert at only "),
            _num("conversion_rate"),
            F.lit("%; the catalogue may be missing what they look for."),
        ).alias("description"),
    )


def business_insights(events: DataFrame) -> DataFrame:
    """All rules per dataset in order, ``rule_order`` 1, 2, ...

    The course, category and hour rules and the no-data check all read one pre-counted
    grain of the facts (one scan and one shared shuffle); the keyword rule reads the
    keyword columns separately.
    """
    grain = kpi_grain(events)
    courses = insight_low_conversion(grain).select(
        "dataset_id",
        F.lit(1).alias("_rule"),
        F.col("position").alias("_pos"),
        "type",
        F.col("course_name").alias("subject"),
        F.lit("Low conversion course").alias("title"),
        "description",
    )
    category = insight_best_category(grain).select(
        "dataset_id",
        F.lit(2).alias("_rule"),
        F.lit(1).cast("long").alias("_pos"),
        "type",
        F.col("category").alias("subject"),
        F.lit("Best converting category").alias("title"),
        "description",
    )
    hour = insight_peak_hour(grain).select(
        "dataset_id",
        F.lit(3).alias("_rule"),
        F.lit(1).cast("long").alias("_pos"),
        "type",
        F.col("hour_label").alias("subject"),
        F.lit("Peak enrollment hour").alias("title"),
        "description",
    )
    keyword = insight_keyword_gap(events).select(
        "dataset_id",
        F.lit(4).alias("_rule"),
        F.lit(1).cast("long").alias("_pos"),
        "type",
        F.col("keyword").alias("subject"),
        F.lit("Search demand not met").alias("title"),
        "description",
    )
    per_dataset = grain.groupBy("dataset_id").agg(
        F.sum(F.when(F.col("action") == VIEW, F.col(WEIGHT))).alias("_views")
    )
    viewed = per_dataset.where(F.col("_views") > 0).select("dataset_id")
    rules = (
        courses.unionByName(category)
        .unionByName(hour)
        .unionByName(keyword)
        .join(viewed, "dataset_id", "left_semi")
    )
    no_views = (
        per_dataset.where(F.coalesce(F.col("_views"), F.lit(0)) == 0)
        .select(
            "dataset_id",
            F.lit(0).alias("_rule"),
            F.lit(1).cast("long").alias("_pos"),
            F.lit("warning").alias("type"),
            F.lit("").alias("subject"),
            F.lit("No Data Available").alias("title"),
            F.lit("There are no course views to analyse yet.").alias("description"),
        )
    )
    order = Window.partitionBy("dataset_id").orderBy("_rule", "_pos")
    return (
        rules.unionByName(no_views)
        .withColumn("rule_order", F.row_number().over(order).cast("long"))
        .select("dataset_id", "rule_order", "type", "subject", "title", "description")
    )
