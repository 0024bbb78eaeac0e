"""Courses that match often-searched keywords but are rarely viewed after those searches.

Course names are indexed by word. A keyword is looked up by the one of its words that the fewest names have, and the
names found there are tried for the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrollflow.functions.actions import SEARCH, VIEW
from enrollflow.functions.text import WHITE_SPACE
from enrollflow.operators.outcomes import plain_keyword


def words(c: str) -> Column:
    """The distinct words of a text, which white space and ``/ : , ( )`` part."""
    parted = F.split(F.translate(F.lower(c), WHITE_SPACE + "/:,()", " " * (len(WHITE_SPACE) + 5)), " ")
    return F.array_distinct(F.array_remove(parted, ""))


def keyword_gaps(events: DataFrame, least_searches: int = 3, most_viewed: float = 25) -> DataFrame:
    """One row per dataset, keyword and course whose name has all its words, if the keyword was searched at least
    ``least_searches`` times and fewer than ``most_viewed`` views of the course per 100 searches came from it."""
    keyed = events.withColumn("keyword", plain_keyword()).where("keyword IS NOT NULL")
    searched = keyed.where(F.col("action") == SEARCH).groupBy("dataset_id", "keyword").agg(F.count("*").alias("searches"))
    searched = searched.where(F.col("searches") >= least_searches).withColumn("words", words("keyword")).where(F.size("words") > 0)
    viewed = keyed.where(F.col("action") == VIEW).groupBy("dataset_id", "keyword", "course_id").agg(F.count("*").alias("views_after"))

    names = events.where((F.col("action") != SEARCH) & (F.col("course_id") != "")).select("dataset_id", "course_id", "course_name").distinct()
    index = names.withColumn("name_words", words("course_name")).withColumn("word", F.explode("name_words"))
    sizes = index.groupBy("dataset_id", "word").agg(F.count("*").alias("names"))
    rarest = (
        searched.withColumn("word", F.explode("words"))
        .join(sizes, ["dataset_id", "word"], "left")
        .groupBy("dataset_id", "keyword", "searches", "words")
        .agg(F.min(F.struct(F.coalesce("names", F.lit(0)), "word"))["word"].alias("word"))
    )
    matching = (
        rarest.join(index, ["dataset_id", "word"])
        .where(F.size(F.array_except("words", "name_words")) == 0)
        .groupBy("dataset_id", "keyword", "course_id")
        .agg(F.min("course_name").alias("course_name"), F.first("searches").alias("searches"))
    )
    views_after = F.coalesce("views_after", F.lit(0))
    found = matching.join(viewed, ["dataset_id", "keyword", "course_id"], "left").select(
        "dataset_id", "keyword", "course_id", "course_name", "searches", views_after.alias("views_after"),
        (views_after / F.col("searches") * 100).alias("view_rate"),
    )
    return found.where(F.col("view_rate") < most_viewed)
