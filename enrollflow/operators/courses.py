"""Course tables: performance, scatter, treemap subtotals, comparisons and top lists.

A *course row* is one distinct ``(course_id, course_name, category)`` among a dataset's
views. Enrollments and searches attach by ``course_id`` alone, so two spellings of one
id each carry the id's full enrollment and search counts.

Plan shape: views, enrollments and searches are counted in a single aggregate over the
stacked event frame (partial aggregation happens before the shuffle, so a course that
holds a large share of all rows costs no more than any other). The per-id totals are
then spread over the id's spellings with a window on the already aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enrollflow.functions.actions import ENROLL, SEARCH, VIEW, count_action, weight_of
from enrollflow.functions.numeric import rate_or_zero, round_scaled, stable_hash32

COURSE_KEY = ("course_id", "course_name", "category")
DIFFICULTY_LEVELS = ("Beginner", "Intermediate", "Advanced")


def course_rows(events: DataFrame, with_searches: bool = True) -> DataFrame:
    """Per dataset and viewed course spelling: views, enrollments, rate, search_count.

    ``events`` may be raw events or the pre-counted grain of
    :func:`enrollflow.operators.kpis.kpi_grain`; on the grain no row filter is applied
    before aggregating, so several analyses of one grain share its shuffle.
    """
    actions = (SEARCH, VIEW, ENROLL) if with_searches else (VIEW, ENROLL)
    weight = weight_of(events)
    is_view = F.col("action") == VIEW
    source = events if weight else events.where(F.col("action").isin(*actions) & F.col("course_id").isNotNull())
    known = F.col("course_id").isNotNull()
    counted = (
        source.select(
            "dataset_id",
            "course_id",
            F.when(is_view, F.col("course_name")).alias("course_name"),
            F.when(is_view, F.col("category")).alias("category"),
            "action",
            *([weight] if weight else []),
        )
        .groupBy("dataset_id", "course_id", "course_name", "category")
        .agg(
            count_action(VIEW, weight=weight, only=known).alias("views"),
            count_action(ENROLL, weight=weight, only=known).alias("enrollments"),
            count_action(SEARCH, weight=weight, only=known).alias("search_count"),
        )
    )
    per_id = Window.partitionBy("dataset_id", "course_id")
    out = (
        counted.withColumn("enrollments", F.sum("enrollments").over(per_id))
        .withColumn("search_count", F.sum("search_count").over(per_id))
        .where(F.col("views") > 0)
        .withColumn("conversion_rate", round_scaled(rate_or_zero("enrollments", "views")))
    )
    cols = ["dataset_id", *COURSE_KEY, "views", "enrollments", "conversion_rate"]
    if with_searches:
        cols.append("search_count")
    return out.select(*cols)


def course_performance(events: DataFrame) -> DataFrame:
    return course_rows(events, with_searches=True)


def course_scatter(events: DataFrame) -> DataFrame:
    return course_rows(events, with_searches=False).select(
        "dataset_id", *COURSE_KEY, "views", "enrollments"
    )


def course_hierarchy(events: DataFrame) -> DataFrame:
    """Treemap subtotals: per category and per (category, name), views and the
    view-weighted mean of the course rows' rounded rates."""
    rows = course_rows(events, with_searches=False).withColumn(
        "weighted", F.col("conversion_rate") * F.col("views")
    )
    by_category = [F.col("dataset_id"), F.col("category")]
    by_course = [*by_category, F.col("course_name")]
    out = rows.groupingSets([by_course, by_category], *by_course).agg(
        F.when(F.grouping("course_name") == 1, "category").otherwise("course").alias("level"),
        F.sum("views").alias("views"),
        F.sum("weighted").alias("weighted"),
    )
    return out.select(
        "dataset_id",
        "level",
        "category",
        "course_name",
        "views",
        (F.col("weighted") / F.col("views")).alias("conversion_rate"),
    )


def course_placeholders(events: DataFrame) -> DataFrame:
    """Made-up time spent and difficulty per viewed course id (not measurements).

    Derived from a stable hash of the id so equal ids always show equal values.
    """
    ids = events.where(F.col("action") == VIEW).select("dataset_id", "course_id").distinct()
    h = stable_hash32("course_id")
    return ids.select(
        "dataset_id",
        "course_id",
        placeholder_time_spent(h).alias("average_time_spent"),
        F.element_at(F.array(*[F.lit(x) for x in DIFFICULTY_LEVELS]), (h % 3 + 1).cast("int")).alias(
            "difficulty"
        ),
    )


def placeholder_time_spent(h):
    return ((h % 150) + 80).cast("double") / F.lit(10.0)


def _top_row_per_id(rows: DataFrame, course_ids: tuple[str, str]) -> DataFrame:
    """For each chosen id, its most viewed spelling (ties: smallest name, category);
    datasets missing either id are dropped."""
    chosen = rows.where(F.col("course_id").isin(*course_ids))
    rank = Window.partitionBy("dataset_id", "course_id").orderBy(
        F.desc("views"), "course_name", "category"
    )
    best = chosen.withColumn("_r", F.row_number().over(rank)).where(F.col("_r") == 1).drop("_r")
    wanted = len(set(course_ids))
    present = F.count("*").over(Window.partitionBy("dataset_id"))
    return best.withColumn("_n", present).where(F.col("_n") == wanted).drop("_n")


def compare_course_volumes(events: DataFrame, course_a: str, course_b: str) -> DataFrame:
    """Views, searches and enrollments of two courses, six rows per dataset."""
    best = _top_row_per_id(course_rows(events, with_searches=True), (course_a, course_b))
    return best.select(
        "dataset_id",
        "course_id",
        "course_name",
        F.explode(
            F.array(
                F.struct(F.lit("Views").alias("metric"), F.col("views").alias("value")),
                F.struct(F.lit("Searches").alias("metric"), F.col("search_count").alias("value")),
                F.struct(F.lit("Enrollments").alias("metric"), F.col("enrollments").alias("value")),
            )
        ).alias("m"),
    ).select("dataset_id", "course_id", "course_name", "m.metric", "m.value")


def compare_course_profiles(events: DataFrame, course_a: str, course_b: str) -> DataFrame:
    """Rate, placeholder time spent and popularity (views over the dataset's most viewed
    course row, in percent) of two courses."""
    rows = course_rows(events, with_searches=False)
    rows = rows.withColumn("_max_views", F.max("views").over(Window.partitionBy("dataset_id")))
    best = _top_row_per_id(rows, (course_a, course_b))
    return best.select(
        "dataset_id",
        "course_id",
        "course_name",
        "conversion_rate",
        placeholder_time_spent(stable_hash32("course_id")).alias("average_time_spent"),
        (F.col("views").cast("double") / F.col("_max_views") * F.lit(100.0)).alias("popularity_index"),
    )


def top_courses(rows: DataFrame, metric: str, k: int, out_cols: list[str]) -> DataFrame:
    """First ``k`` course rows per dataset by ``metric`` descending, ties by
    course_id, course_name, category; ``rank`` 1..k."""
    order = Window.partitionBy("dataset_id").orderBy(F.desc(metric), *COURSE_KEY)
    return (
        rows.withColumn("rank", F.row_number().over(order).cast("long"))
        .where(F.col("rank") <= k)
        .select("dataset_id", "rank", *out_cols)
    )


def top_viewed_courses(events: DataFrame, k: int = 10) -> DataFrame:
    views = (
        events.where(F.col("action") == VIEW)
        .groupBy("dataset_id", *COURSE_KEY)
        .agg(F.count("*").alias("views"))
    )
    return top_courses(views, "views", k, ["course_id", "course_name", "views"])


def top_enrolled_courses(events: DataFrame, k: int = 10) -> DataFrame:
    rows = course_rows(events, with_searches=False)
    return top_courses(rows, "enrollments", k, ["course_id", "course_name", "enrollments"])


def top_converting_courses(events: DataFrame, k: int = 10) -> DataFrame:
    rows = course_rows(events, with_searches=False)
    return top_courses(rows, "conversion_rate", k, ["course_id", "course_name", "conversion_rate"])


def top_enrolled_conversion(events: DataFrame, k: int = 10) -> DataFrame:
    rows = course_rows(events, with_searches=False)
    return top_courses(rows, "enrollments", k, ["course_id", "course_name", "conversion_rate"])


def course_options(events: DataFrame) -> DataFrame:
    """Distinct non-empty course names of views and enrollments, per dataset."""
    return (
        events.where(F.col("action").isin(VIEW, ENROLL))
        .where(F.col("course_name").isNotNull() & (F.col("course_name") != ""))
        .select("dataset_id", "course_name")
        .distinct()
    )


def resolve_course_id(events: DataFrame) -> DataFrame:
    """Course name -> id: the id on the name's first view, else its first enrollment."""
    named = events.where(
        F.col("action").isin(VIEW, ENROLL)
        & F.col("course_name").isNotNull()
        & (F.col("course_name") != "")
    )
    # First rows of each id, then of each name: the sort that min_by needs on texts sees few rows.
    firsts = named.groupBy("dataset_id", "course_name", "course_id", (F.col("action") == ENROLL).alias("enrolled")).agg(
        F.min("event_id").alias("event_id")
    )
    return firsts.groupBy("dataset_id", "course_name").agg(
        F.min_by("course_id", F.struct("enrolled", "event_id")).alias("course_id")
    )


def date_bounds(events: DataFrame) -> DataFrame:
    """First and last view date of each dataset with views."""
    return (
        events.where(F.col("action") == VIEW)
        .groupBy("dataset_id")
        .agg(
            F.to_date(F.min("timestamp")).alias("min_date"),
            F.to_date(F.max("timestamp")).alias("max_date"),
        )
    )
