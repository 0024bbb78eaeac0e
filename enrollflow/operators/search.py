"""Search analytics: keyword frequency, summary, success rate and keyword conversion.

Keyword conversion asks, for each searched keyword of a dataset, how many views and
enrollments carry a recorded keyword that *contains* it (case-insensitive). Recorded
keywords are first reduced to distinct lower-cased ones with counts. Each is then taken
apart into its substrings of the lengths that the dataset's searched keywords have, and
the counts are summed by substring. A searched keyword contained in many recorded ones
so meets one row with their sum: no pairs are made, however many keywords begin alike.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from enrollflow.functions.actions import ENROLL, SEARCH, VIEW, count_action
from enrollflow.functions.numeric import rate_or_zero, ratio_pct, round_exact
from enrollflow.functions.text import is_blank
from enrollflow.session import ship_package

LONGEST_PART = 32  # longer substrings are known by their digest


def _searches(events: DataFrame) -> DataFrame:
    return events.where(F.col("action") == SEARCH)


def keyword_frequency(events: DataFrame) -> DataFrame:
    """Searches per exact keyword that is not blank after stripping."""
    return (
        _searches(events)
        .where(~is_blank("search_keyword"))
        .groupBy("dataset_id", F.col("search_keyword").alias("keyword"))
        .agg(F.count("*").alias("search_count"))
    )


def search_summary(events: DataFrame) -> DataFrame:
    """Total searches, distinct keywords (blanks included) and mean searches per
    non-blank keyword."""
    per_kw = (
        _searches(events)
        .groupBy("dataset_id", "search_keyword")
        .agg(F.count("*").alias("n"))
    )
    return per_kw.groupBy("dataset_id").agg(
        F.sum("n").alias("total_searches"),
        F.count("search_keyword").alias("unique_keywords"),
        round_exact(
            F.coalesce(F.avg(F.when(~is_blank("search_keyword"), F.col("n"))), F.lit(0.0))
        ).alias("avg_searches"),
    )


def search_success_rate(events: DataFrame) -> DataFrame:
    """Percent of searches whose course id is set (not null, '' or 'None')."""
    ok = F.col("course_id").isNotNull() & ~F.col("course_id").isin("", "None")
    return (
        _searches(events)
        .groupBy("dataset_id")
        .agg(F.count_if(ok).alias("ok"), F.count("*").alias("n"))
        .select("dataset_id", round_exact(ratio_pct("ok", "n")).alias("success_rate"))
    )


def _part(text: Column) -> Column:
    """What a substring is joined by: itself, or its digest when it is long."""
    return F.when(F.length(text) > LONGEST_PART, F.sha2(text, 256)).otherwise(text)


def keyword_parts(recorded: DataFrame, needles: DataFrame) -> DataFrame:
    """The rows of ``recorded`` once for each distinct substring (column ``part``) that is
    as long as one of the ``needle`` texts of the same dataset."""
    lengths = needles.select("dataset_id", F.length("needle").alias("width")).where("width > 0").distinct()
    starts = F.sequence(F.lit(1), F.length("recorded") - F.col("width") + 1)
    parts = F.transform(starts, lambda i: _part(F.substring("recorded", i, F.col("width"))))
    return (
        recorded.join(lengths, "dataset_id")
        .where(F.length("recorded") >= F.col("width"))
        .withColumn("part", F.explode(F.array_distinct(parts)))
        .drop("width")
    )


def recorded_keyword_counts(events: DataFrame, with_empty: bool = False) -> DataFrame:
    """Views and enrollments per dataset and lower-cased recorded keyword, on request with the empty one."""
    return (
        events.where(F.col("action").isin(VIEW, ENROLL))
        .where(F.col("search_keyword").isNotNull() & (F.lit(with_empty) | (F.col("search_keyword") != "")))
        .groupBy("dataset_id", F.lower("search_keyword").alias("recorded"))
        .agg(count_action(VIEW).alias("views"), count_action(ENROLL).alias("enrollments"))
    )


def match_keywords(keywords: DataFrame, events: DataFrame) -> DataFrame:
    """Views and enrollments whose recorded keyword contains each keyword.

    ``keywords`` has ``dataset_id, keyword`` (plus any other columns, kept). Matching
    is literal and case-insensitive; one recorded keyword counts for every keyword it
    contains.
    """
    needle = F.lower("keyword")
    parts = keyword_parts(recorded_keyword_counts(events), keywords.select("dataset_id", needle.alias("needle")))
    counts = parts.groupBy("dataset_id", "part").agg(
        F.sum("views").alias("views"), F.sum("enrollments").alias("enrollments")
    )
    zero = F.lit(0).cast("long")
    return (
        keywords.withColumn("part", _part(needle))
        .join(counts, ["dataset_id", "part"], "left")
        .select(*keywords.columns, *[F.coalesce(c, zero).alias(c) for c in ("views", "enrollments")])
        .withColumn("conversion_rate", round_exact(rate_or_zero("enrollments", "views")))
    )


def keyword_conversion(events: DataFrame) -> DataFrame:
    """Every non-blank searched keyword with its searches, matching views and
    enrollments, and conversion."""
    return match_keywords(keyword_frequency(events), events).select(
        "dataset_id", "keyword", "search_count", "views", "enrollments", "conversion_rate"
    )


def top_keywords(events: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` most searched keywords per dataset (ties: keyword), matched after
    the cut so only ``k`` keywords per dataset enter the containment join."""
    order = Window.partitionBy("dataset_id").orderBy(F.desc("search_count"), "keyword")
    top = (
        keyword_frequency(events)
        .withColumn("rank", F.row_number().over(order).cast("long"))
        .where(F.col("rank") <= k)
    )
    return match_keywords(top, events).select(
        "dataset_id", "rank", "keyword", "search_count", "views", "enrollments", "conversion_rate"
    )


def low_conversion_keywords(
    events: DataFrame, k: int = 10, min_searches: int = 3, max_rate: float = 25.0
) -> DataFrame:
    """Worst-converting keywords among those searched at least ``min_searches`` times:
    rate ascending, then searches descending, then keyword; ``rank`` 1..k."""
    frequent = keyword_frequency(events).where(F.col("search_count") >= min_searches)
    order = Window.partitionBy("dataset_id").orderBy("conversion_rate", F.desc("search_count"), "keyword")
    return (
        match_keywords(frequent, events)
        .where(F.col("conversion_rate") < max_rate)
        .withColumn("rank", F.row_number().over(order).cast("long"))
        .where(F.col("rank") <= k)
        .select("dataset_id", "rank", "keyword", "search_count", "views", "enrollments", "conversion_rate")
    )


# ---------------------------------------------------------------- regular-expression mode

# Characters with a special meaning in a regular expression.
_REGEX_SPECIAL = r".^$*+?{}[]\|()"


def _is_counted(pattern: str, i: int) -> bool:
    """Whether the '{' at ``i`` opens a repeat count such as {2}, {0,3}, {,4} or {,}."""
    return re.match(r"\{\d*,?\d*\}", pattern[i:]) is not None


def _escape_end(pattern: str, i: int) -> int:
    """Index just past the escape starting at ``i`` (a backslash followed by a letter
    or digit), including its arguments: hex and Unicode codes, named characters,
    octal codes and group references."""
    kind = pattern[i + 1 : i + 2]
    j = i + 2
    if kind in ("x", "u", "U"):
        width = {"x": 2, "u": 4, "U": 8}[kind]
        while j < len(pattern) and j < i + 2 + width and pattern[j] in "0123456789abcdefABCDEF":
            j += 1
    elif kind == "N" and pattern[j : j + 1] == "{":
        close = pattern.find("}", j)
        j = close + 1 if close >= 0 else len(pattern)
    elif kind.isdigit():
        while j < len(pattern) and j < i + 4 and pattern[j].isdigit():
            j += 1
    return j


def top_level_branches(pattern: str) -> list[str]:
    """Split a pattern at its top-level '|' (not inside groups, classes or escapes)."""
    branches, start, depth, i = [], 0, 0, 0
    while i < len(pattern):
        c = pattern[i]
        if c == "\\":
            i += 2
            continue
        if c == "[":
            j = i + 1
            if j < len(pattern) and pattern[j] == "^":
                j += 1
            if j < len(pattern) and pattern[j] == "]":
                j += 1
            while j < len(pattern) and pattern[j] != "]":
                j += 2 if pattern[j] == "\\" else 1
            i = j + 1
            continue
        if c == "(":
            depth += 1
        elif c == ")":
            depth = max(depth - 1, 0)
        elif c == "|" and depth == 0:
            branches.append(pattern[start:i])
            start = i + 1
        i += 1
    branches.append(pattern[start:])
    return branches


def required_literals(pattern: str) -> list[str]:
    """One literal per top-level alternative such that every match contains one of
    them; [] when some alternative guarantees no text at all."""
    found = [required_literal(b) for b in top_level_branches(pattern)]
    return found if all(found) else []


def required_literal(pattern: str) -> str:
    """The longest run of literal text that every match of ``pattern`` contains, or
    '' when no such run can be read off the pattern (top-level alternation, only
    classes or wildcards).

    Text inside groups and bracket classes is never taken; a character followed by a
    quantifier that allows zero repeats is dropped; escaped punctuation is literal.
    """
    if len(top_level_branches(pattern)) > 1:
        return ""
    runs, cur, i, depth = [], "", 0, 0

    def flush():
        nonlocal cur
        if cur:
            runs.append(cur)
        cur = ""

    while i < len(pattern):
        c = pattern[i]
        if c == "\\":
            nxt = pattern[i + 1] if i + 1 < len(pattern) else ""
            if nxt and not nxt.isalnum():
                i += 2
                if depth == 0:
                    cur += nxt
            else:
                i = _escape_end(pattern, i)
                flush()
            continue
        if c == "[":
            flush()
            j = i + 1
            if j < len(pattern) and pattern[j] == "^":
                j += 1
            if j < len(pattern) and pattern[j] == "]":
                j += 1
            while j < len(pattern) and pattern[j] != "]":
                j += 2 if pattern[j] == "\\" else 1
            i = j + 1
            continue
        if c == "(":
            flush()
            depth += 1
        elif c == ")":
            flush()
            depth = max(depth - 1, 0)
        elif c in "*?{" and not (c == "{" and not _is_counted(pattern, i)):
            optional = c in "*?" or pattern[i + 1 : i + 2] in ("0", ",")
            if optional and cur:
                cur = cur[:-1]
            flush()
            if c == "{":
                i = pattern.index("}", i)
            i += 1
            if i < len(pattern) and pattern[i] in "?+":
                i += 1
            continue
        elif c == "+":
            flush()
            i += 1
            if i < len(pattern) and pattern[i] in "?+":
                i += 1
            continue
        elif c in ".^$":
            flush()
        elif depth == 0:
            cur += c
        i += 1
    flush()
    return max(runs, key=len) if runs else ""


@F.pandas_udf(T.ArrayType(T.StringType()))
def _regex_literals(pattern: pd.Series) -> pd.Series:
    """Lower-cased literal text that a match of each pattern must contain, one per
    top-level alternative; a pattern that does not compile is matched literally, so its
    own text is used; [] when the pattern guarantees no text. A sigma has two small
    forms, so only text beside it is used."""
    out = []
    for p in pattern:
        try:
            re.compile(p, re.IGNORECASE)
            texts = required_literals(p)
        except re.error:
            texts = [p]
        texts = {max(re.split("[σς]", t.lower()), key=len) for t in texts}
        out.append(sorted(texts) if all(texts) else [])
    return pd.Series(out, dtype=object)


@F.pandas_udf(T.BooleanType())
def _regex_found(pattern: pd.Series, text: pd.Series) -> pd.Series:
    """Case-insensitive unanchored search of each pattern in its text. A pattern that
    does not compile is matched literally (case-insensitive) instead."""
    cache: dict[str, re.Pattern | None] = {}
    out = []
    for p, t in zip(pattern, text):
        if p not in cache:
            try:
                cache[p] = re.compile(p, re.IGNORECASE)
            except re.error:
                cache[p] = None
        rx = cache[p]
        out.append(bool(rx.search(t)) if rx is not None else p.lower() in t.lower())
    return pd.Series(out, dtype=bool)


def match_keywords_regex(keywords: DataFrame, events: DataFrame) -> DataFrame:
    """Like :func:`match_keywords`, but each keyword is a case-insensitive regular
    expression searched anywhere in the recorded keyword.

    Candidates are the recorded keywords that contain the literal text which a match of
    the pattern needs (one text per top-level alternative; the whole pattern when it does
    not compile and is matched literally). Only patterns with an alternative that
    guarantees no text at all (pure classes or wildcards) are tried against every
    recorded keyword of their dataset. Python's ``re`` in an Arrow-batched pandas UDF
    confirms them. The index holds hashes of the recorded keywords instead of their text.
    """
    ship_package(events.sparkSession)
    # Some patterns match an empty text.
    recorded = recorded_keyword_counts(events, with_empty=True).withColumn("node", F.xxhash64("recorded"))
    probes = keywords.select("dataset_id", "keyword").distinct().withColumn("literals", _regex_literals("keyword"))
    needles = probes.select("dataset_id", "keyword", F.explode("literals").alias("needle"))
    parts = keyword_parts(recorded.select("dataset_id", "recorded", "node"), needles).drop("recorded")
    indexed = (
        needles.withColumn("part", _part(F.col("needle")))
        .join(parts, ["dataset_id", "part"])
        .select("dataset_id", "keyword", "node")
        .distinct()
        .join(recorded, ["dataset_id", "node"])
    )
    open_ended = probes.where(F.size("literals") == 0).drop("literals").join(recorded, "dataset_id")
    matched = (
        indexed.unionByName(open_ended)
        .where(_regex_found(F.col("keyword"), F.col("recorded")))
        .groupBy("dataset_id", "keyword")
        .agg(F.sum("views").alias("views"), F.sum("enrollments").alias("enrollments"))
    )
    return (
        keywords.join(matched, ["dataset_id", "keyword"], "left")
        .withColumn("views", F.coalesce("views", F.lit(0)).cast("long"))
        .withColumn("enrollments", F.coalesce("enrollments", F.lit(0)).cast("long"))
        .withColumn("conversion_rate", round_exact(rate_or_zero("enrollments", "views")))
    )


def keyword_conversion_regex(events: DataFrame) -> DataFrame:
    """Keyword conversion with every keyword read as a case-insensitive regular
    expression, so 'ml' also matches 'html'."""
    return match_keywords_regex(keyword_frequency(events), events).select(
        "dataset_id", "keyword", "search_count", "views", "enrollments", "conversion_rate"
    )
