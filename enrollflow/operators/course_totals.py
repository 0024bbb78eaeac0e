"""Course and category totals that stay current while datasets are loaded, reloaded and dropped.

Each load stores its own counts by course and category. Totals are sums over the counts of live datasets, so a change
only reads the facts that it brings, and a dataset's earlier counts leave the totals together with its facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from enrollflow.functions.actions import ENROLL, SEARCH, VIEW, count_action
from enrollflow.functions.numeric import rate_or_zero, round_scaled

COUNTS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("course_id", "category")]
    + [T.StructField(c, T.LongType()) for c in ("views", "enrollments", "searches")]
)


def count_courses(events: DataFrame) -> DataFrame:
    """Views, enrollments and searches of each dataset by course id and category."""
    return events.groupBy("dataset_id", "course_id", "category").agg(
        count_action(VIEW).alias("views"), count_action(ENROLL).alias("enrollments"), count_action(SEARCH).alias("searches")
    )


def owner_totals(counts: DataFrame, by: str) -> DataFrame:
    """Totals of each owner by ``course_id`` or ``category`` over all their datasets, for those with a view.

    ``counts`` are rows of :func:`count_courses` with their ``owner_id``. ``datasets`` are those with a view.
    """
    numbers = ("views", "enrollments", "searches")
    one = counts.where(F.col(by) != "").groupBy("owner_id", "dataset_id", by).agg(*[F.sum(c).alias(c) for c in numbers])
    every = one.groupBy("owner_id", by).agg(F.count_if(F.col("views") > 0).alias("datasets"), *[F.sum(c).alias(c) for c in numbers])
    return every.where("views > 0").withColumn("conversion_rate", round_scaled(rate_or_zero("enrollments", "views")))
