"""Category tables, the course -> category map and search attribution.

Categories are compared exactly: 'Design' and 'Design ' are two categories. Only
categories with at least one view appear in the category tables; enrollments of
unviewed categories are left out, also from share totals.

The course -> category map gives each course id of a dataset one category. Candidates
are the distinct (course_id, category) pairs of views and enrollments; any enrollment
pair beats every view pair, and within a source the pair whose first row (smallest id)
comes latest wins. Searches take the category of their course, else 'Unclassified'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enrollflow.functions.actions import ENROLL, SEARCH, VIEW, count_action, weight_of
from enrollflow.functions.numeric import rate_or_zero, ratio_pct, round_scaled

UNCLASSIFIED = "Unclassified"


def category_counts(events: DataFrame) -> DataFrame:
    """Per dataset and viewed category: views, enrollments and the rounded rate.

    Accepts raw events or the pre-counted grain (then without a row filter, so the
    grain's shuffle can be shared)."""
    weight = weight_of(events)
    source = events if weight else events.where(F.col("action").isin(VIEW, ENROLL))
    return (
        source.groupBy("dataset_id", "category")
        .agg(
            count_action(VIEW, weight=weight).alias("views"),
            count_action(ENROLL, weight=weight).alias("enrollments"),
        )
        .where(F.col("views") > 0)
        .withColumn("conversion_rate", round_scaled(rate_or_zero("enrollments", "views")))
    )


def course_category_map(events: DataFrame) -> DataFrame:
    """One category per (dataset_id, course_id) of views and enrollments."""
    pairs = (
        events.where(F.col("action").isin(VIEW, ENROLL))
        .groupBy("dataset_id", "course_id", "category", (F.col("action") == ENROLL).alias("from_enroll"))
        .agg(F.min("event_id").alias("first_id"))
    )
    return pairs.groupBy("dataset_id", "course_id").agg(
        F.max_by("category", F.struct("from_enroll", "first_id")).alias("category")
    )


def attribute_searches(events: DataFrame) -> DataFrame:
    """Searches per category of the course each search found ('Unclassified' if none)."""
    per_course = (
        events.where(F.col("action") == SEARCH)
        .groupBy("dataset_id", "course_id")
        .agg(F.count("*").alias("searches"))
    )
    mapping = course_category_map(events)
    return (
        per_course.join(mapping, ["dataset_id", "course_id"], "left")
        .select(
            "dataset_id",
            F.coalesce(F.col("category"), F.lit(UNCLASSIFIED)).alias("category"),
            "searches",
        )
        .groupBy("dataset_id", "category")
        .agg(F.sum("searches").alias("searches"))
    )


def category_analysis(events: DataFrame) -> DataFrame:
    """Viewed categories with views, enrollments, rate and attributed searches.

    ``average_searches`` holds the number of searches attributed to the category.
    """
    attributed = attribute_searches(events).withColumnRenamed("searches", "average_searches")
    return (
        category_counts(events)
        .join(attributed, ["dataset_id", "category"], "left")
        .select(
            "dataset_id",
            "category",
            "views",
            "enrollments",
            "conversion_rate",
            F.coalesce(F.col("average_searches"), F.lit(0)).cast("long").alias("average_searches"),
        )
    )


def category_volumes(events: DataFrame) -> DataFrame:
    """Long format: metric 'Views' and 'Enrollments' per viewed category."""
    return category_counts(events).select(
        "dataset_id",
        "category",
        F.explode(
            F.array(
                F.struct(F.lit("Views").alias("metric"), F.col("views").alias("value")),
                F.struct(F.lit("Enrollments").alias("metric"), F.col("enrollments").alias("value")),
            )
        ).alias("m"),
    ).select("dataset_id", "category", "m.metric", "m.value")


def views_by_category(events: DataFrame) -> DataFrame:
    return category_counts(events).select("dataset_id", "category", "views")


def enrollments_by_category(events: DataFrame) -> DataFrame:
    return category_counts(events).select("dataset_id", "category", "enrollments")


def conversion_by_category(events: DataFrame) -> DataFrame:
    return category_counts(events).select("dataset_id", "category", "conversion_rate")


def searches_by_category(events: DataFrame) -> DataFrame:
    return category_analysis(events).select(
        "dataset_id", "category", F.col("average_searches").alias("searches")
    )


def _share(df: DataFrame, value: str) -> DataFrame:
    """``value`` as a percent of its dataset total (rows are per category, so the
    window holds one small partition per dataset)."""
    total = F.sum(value).over(Window.partitionBy("dataset_id"))
    return df.withColumn("share_pct", ratio_pct(F.col(value), total))


def enrollment_share(events: DataFrame) -> DataFrame:
    return _share(enrollments_by_category(events), "enrollments")


def search_share(events: DataFrame) -> DataFrame:
    return _share(searches_by_category(events), "searches")


def category_options(menu: DataFrame, views: DataFrame) -> DataFrame:
    """Per dataset each category text of the menu or of a view: whether the menu has it, and its views.

    Both inputs have ``dataset_id`` and ``category``; texts are compared exactly.
    """
    listed = menu.select("dataset_id", "category", F.lit(True).alias("listed"), F.lit(0).alias("viewed"))
    viewed = views.select("dataset_id", "category", F.lit(False).alias("listed"), F.lit(1).alias("viewed"))
    return (
        listed.unionByName(viewed)
        .where(F.col("category").isNotNull())
        .groupBy("dataset_id", "category")
        .agg(F.max("listed").alias("in_menu"), F.sum("viewed").alias("views"))
    )
