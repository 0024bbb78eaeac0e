"""Exact quantiles of groups of any size.

``percentile`` keeps all distinct values of a group in one task. Here a sketch first tells a narrow range for each
quantile; then only values in that range are put in order, and the others are just counted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 10_000  # the sketch's ranks are off by at most one in so many
MARGIN = 3 / ACCURACY
SMALL = ACCURACY  # groups up to this size are put in order whole, as ranks near a quantile are few there


def exact_quantiles(values: DataFrame, group: str, value: str, shares: dict[str, float]) -> DataFrame:
    """``group``, ``cases`` (values that aren't null) and a column for each of ``shares``, interpolated linearly.

    With n values in order, numbered from 0, a quantile is the value at position ``(n - 1) * share``.
    """
    values = values.select(group, F.col(value).alias("value")).where("value IS NOT NULL")
    edges = [e for share in shares.values() for e in (max(0.0, share - MARGIN), min(1.0, share + MARGIN))]
    sketch = values.groupBy(group).agg(
        F.count("*").alias("cases"), F.min("value").alias("least"), F.max("value").alias("most"),
        F.percentile_approx("value", edges, ACCURACY).alias("edges"),
    )
    small = F.col("cases") <= SMALL
    wanted = F.array(
        *[
            F.struct(
                F.lit(i).alias("quantile"), ((F.col("cases") - 1) * F.lit(share)).alias("place"),
                F.when(small, F.col("least")).otherwise(F.col("edges")[2 * i]).alias("low"),
                F.when(small, F.col("most")).otherwise(F.col("edges")[2 * i + 1]).alias("high"),
            )
            for i, share in enumerate(shares.values())
        ]
    )
    ranges = sketch.select(group, "cases", F.explode(wanted).alias("w")).select(group, "cases", "w.*")
    # Values below a range become one row that only counts.
    near = values.join(ranges, group).where("value <= high").withColumn("value", F.when(F.col("value") >= F.col("low"), F.col("value")))
    near = near.groupBy(group, "cases", "quantile", "place", "value").agg(F.count("*").alias("n"))
    upto = F.sum("n").over(Window.partitionBy(group, "quantile").orderBy(F.col("value").asc_nulls_first()))
    near = near.withColumn("end", upto).where("value IS NOT NULL")
    at = lambda place: F.min(F.when(F.col("end") > place, F.col("value")))
    found = near.groupBy(group, "cases", "quantile", "place").agg(at(F.floor("place")).alias("low"), at(F.ceil("place")).alias("high"))
    between = F.col("low") + (F.col("high") - F.col("low")) * (F.col("place") - F.floor("place"))
    return found.groupBy(group, "cases").agg(
        *[F.max(F.when(F.col("quantile") == i, between)).alias(name) for i, name in enumerate(shares)]
    )
