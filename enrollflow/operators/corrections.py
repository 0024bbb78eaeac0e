"""Misspelt search keywords and the common keyword that each most likely meant.

Two keywords are one edit apart only if they become equal by taking one character, or none, out of each. So every
keyword is listed under all such forms, and only keywords that share a form are compared. Few keywords share one: they
differ from it in a single character.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrollflow.operators.outcomes import plain_keyword


def correct_keywords(searches: DataFrame, more_often: int = 5, shortest: int = 3) -> DataFrame:
    """One row per dataset and keyword: ``searches``, and the ``meant_keyword``.

    That is the keyword one edit away (a character inserted, deleted or replaced) with at least ``more_often``
    times as many searches: the one with most, then the first by code point. It is the keyword itself
    if there is none, or if it has fewer than ``shortest`` characters.
    """
    counts = searches.select("dataset_id", plain_keyword().alias("keyword")).where("keyword IS NOT NULL")
    counts = counts.groupBy("dataset_id", "keyword").agg(F.count("*").alias("searches"))
    without = lambda i: F.concat(F.substring("keyword", F.lit(1), i - 1), F.substring("keyword", i + 1, F.length("keyword")))
    taken = F.transform(F.sequence(F.lit(1), F.length("keyword")), lambda i: F.xxhash64(without(i)))
    forms = F.explode(F.array_distinct(F.array_append(taken, F.xxhash64("keyword"))))
    listed = counts.select("*", forms.alias("form"))
    rare = listed.where(F.length("keyword") >= shortest)
    common = listed.where(F.col("searches") >= more_often).select(
        "dataset_id", "form", F.col("keyword").alias("other"), F.col("searches").alias("other_searches")
    )
    meant = (
        rare.join(common, ["dataset_id", "form"])
        .where(F.col("other_searches") >= more_often * F.col("searches"))
        .where(F.levenshtein("keyword", "other", 1) == 1)
        .groupBy("dataset_id", "keyword")
        .agg(F.min(F.struct(-F.col("other_searches"), "other"))["other"].alias("meant"))
    )
    return counts.join(meant, ["dataset_id", "keyword"], "left").select(
        "dataset_id", "keyword", "searches", F.coalesce("meant", "keyword").alias("meant_keyword")
    )
