"""Licence phrases, notices and whole licences inside documents, found by diagonal voting.

Every rolling run of words of a document is hashed and joined to the places of the same run in the
templates. Runs are two words long for phrases and notices and four for whole licences, whose
single pairs are common in any text. Runs of one occurrence share the difference of document and
template position (the diagonal), which finds it wherever it stands. Added or missing words shift
the diagonal a little, so the votes of neighbouring diagonals are put together. Where these cover
enough of a template, the span is verified: only runs that follow each other as in the template count.

Words are runs of ASCII letters, digits and characters beyond ASCII, in lower case.

Defined cases: a null text is an empty one, without words; repeated rows each get the same
result; a null id keeps its row; other columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrollflow.llm.license_texts import TEXTS

# Phrases that count wherever their words stand in a row, with their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
# Opening words of well-known licence notices, with their labels.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "licensed under cc by 4 0": "cc-by-4.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "licensed under cc by sa 4 0": "cc-by-sa-4.0",
    "licensed under the gnu general public license version 2": "gpl-2.0",
    "licensed under the gnu general public license version 3": "gpl-3.0",
    "permission to use copy modify and or distribute this software for any purpose with or without fee": "isc",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2.0",
}
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
DIAGONAL_GAP = 3
WIDEST = 2  # times the template's length
LEAST_COVER = 0.85
LONG_PAIRS = 12  # shorter templates must be complete, as one word tells versions apart
TEXT_RUN = 4
TEXT_COVER = 0.6  # one changed word breaks four runs
TEXT_DRIFT = 8  # a whole licence may gain or lose one word in so many
LONGEST_BREAK = 40  # words


def words(text) -> F.Column:
    # lower() also changes letters beyond ASCII, which neither splits words nor makes a template word.
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def runs_in_order(votes, runs, drift) -> F.Column:
    """The most votes of one occurrence: places in the document and the template both rise.

    ``votes`` are sorted structs of ``place`` and ``at``, ``runs`` is how many the template has and
    ``drift`` how far the diagonal may shift from one to the next.
    """
    diagonal = lambda v: v["place"] - v["at"]

    def follow(held, vote):
        fits = lambda v: (
            (v["place"] < vote["place"])
            & (v["at"] < vote["at"])
            & (F.abs(diagonal(vote) - diagonal(v)) <= drift)
            & (vote["place"] - v["first"] < WIDEST * runs)
        )
        # The longest sequence so far goes on; of equally long ones that which began last.
        longest = F.array_max(F.transform(F.filter(held["recent"], fits), lambda v: F.struct(v["n"], v["first"])))
        longest = F.coalesce(longest, F.struct(F.lit(0).alias("n"), vote["place"].alias("first")))
        n = longest["n"] + 1
        own = F.struct(vote["place"].alias("place"), vote["at"].alias("at"), n.alias("n"), longest["first"].alias("first"))
        reach = F.least(runs, F.lit(LONGEST_BREAK)) + drift
        near = F.filter(held["recent"], lambda v: vote["place"] - v["place"] <= reach)
        return F.struct(F.greatest(held["best"], n).alias("best"), F.concat(near, F.array(own)).alias("recent"))

    none = F.array().cast("array<struct<place: int, at: int, n: int, first: int>>")
    return F.aggregate(votes, F.struct(F.lit(0).alias("best"), none.alias("recent")), follow, lambda held: held["best"])


def template_runs(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str], texts: dict[str, str]) -> DataFrame:
    """One row for each run of words of each template; ``more`` are the words after its first two."""
    split = lambda text: [w for w in re.split(SEPARATORS, text.lower()) if w]
    templates = [(split(t), label, True, 2, 1, 1.0) for t, label in phrases.items()]
    for text, label in notices.items():
        own = split(text)
        templates.append((own, label, False, 2, DIAGONAL_GAP, 1.0 if len(own) <= LONG_PAIRS else LEAST_COVER))
    for label, text in texts.items():
        own = split(text)
        templates.append((own, label, False, TEXT_RUN, max(DIAGONAL_GAP, len(own) // TEXT_DRIFT), TEXT_COVER))
    rows = [
        (k, at, len(own) - width + 1, label, base, drift, least, own[at], own[at + 1], own[at + 2 : at + width])
        for k, (own, label, base, width, drift, least) in enumerate(templates)
        for at in range(len(own) - width + 1)
    ]
    columns = "template int, at int, runs int, label string, base boolean, drift int, least double"
    found = spark.createDataFrame(rows, f"{columns}, one string, two string, rest array<string>")
    more = F.when(F.size("rest") > 0, F.xxhash64(F.get("rest", F.lit(0)), F.get("rest", F.lit(1))))
    return found.withColumn("pair", F.xxhash64("one", "two")).withColumn("more", more).drop("rest")


def scan_licenses(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES,
    licences: dict[str, str] = TEXTS,
) -> DataFrame:
    """One row per document: the phrases, notices and licences in it.

    ``phrases`` and ``notices`` map texts to labels, ``licences`` labels to whole texts.

    Columns: ``doc_id``, ``n_words``, ``n_base`` (places of phrases), ``first_word`` and
    ``last_word`` (smallest and largest start of those, from 0), ``base_labels`` (theirs),
    ``labels`` (all), ``score`` (largest part of a template that was found).
    """
    # A row for each word of the templates that the caller names, so broadcasting them is safe.
    places = F.broadcast(template_runs(docs.sparkSession, phrases, notices, licences))

    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words(F.col("text")).alias("words"))

    def run(word, place):
        after = lambda k: F.get("words", place + k)
        pair = F.xxhash64(word, after(1)).alias("pair")
        return F.struct(pair, word.alias("first"), after(1).alias("second"), F.xxhash64(after(2), after(3)).alias("next"))

    template = ["doc_id", "text_hash", "template", "runs", "label", "base", "drift", "least"]
    diagonals = (
        texts.select("doc_id", "text_hash", F.posexplode(F.transform("words", run)).alias("place", "rolled"))
        .select("doc_id", "text_hash", "place", "rolled.*")
        .join(places, "pair")
        .where("first = one AND second = two AND (more IS NULL OR more = next)")
        .groupBy(*template, (F.col("place") - F.col("at")).alias("diagonal"))
        .agg(F.collect_set("at").alias("ats"))
    )
    # Bands of diagonals overlap by half, so that all within one drift share a band. A phrase has a single diagonal.
    band = F.floor(F.col("diagonal") / F.col("drift")).cast("int")
    bands = F.when(F.col("base"), F.array("diagonal")).otherwise(F.array(band, band - 1))
    votes = F.transform("ats", lambda at: F.struct((F.col("diagonal") + at).alias("place"), at.alias("at")))
    spans = (
        diagonals.select(*template, votes.alias("votes"), F.explode(bands).alias("start"))
        .groupBy(*template, "start")
        .agg(F.array_sort(F.flatten(F.collect_list("votes"))).alias("votes"))
        .where(F.size(F.array_distinct("votes.at")) / F.col("runs") >= F.col("least"))
        .withColumn("cover", runs_in_order(F.col("votes"), F.col("runs"), F.col("drift")) / F.col("runs"))
        .where("cover >= least")
    )
    found = spans.groupBy("doc_id", "text_hash").agg(
        F.count_if("base").alias("n_base"),
        F.min(F.when(F.col("base"), F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(F.col("base"), F.col("start"))).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(F.col("base"), F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
        F.max("cover").alias("score"),
    )
    counted = texts.select("doc_id", "text_hash", F.size("words").cast("long").alias("n_words"))
    same = counted["doc_id"].eqNullSafe(found["doc_id"]) & (counted["text_hash"] == found["text_hash"])
    return counted.join(found, same, "left").select(
        counted["doc_id"],
        "n_words",
        F.coalesce("n_base", F.lit(0)).alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
