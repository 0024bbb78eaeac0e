"""Benchmark items inside documents, found by a MinHash containment search.

Each distinct item text gets the smallest of its word shingles under several hash
functions; for a document that holds a part ``c`` of an item's shingles, each of these is in
the document with probability ``c``, however long the document is. Documents that hold enough
of them are compared with the item on all shingles. Items are split into classes by size: larger ones,
which cost more to compare, get more hash functions and so a stricter choice of documents.

Words are runs of ASCII letters, digits and characters beyond ASCII, in lower case. Items of
fewer than five words are searched by shingles of their own length.

Defined cases: null or wordless texts and items match nothing; repeated documents and items
give one row; items that share an id, or have none, are each found by their own text; other columns are ignored; empty tables give an empty result.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrollflow.llm.common import stored
from enrollflow.llm.licenses import words

SHINGLE_WORDS = 5
SIZE_CLASSES = {1: 12, 64: 24, 1024: 48}  # hash functions of items with at least so many shingles
MISSED = 1e-5  # accepted probability that a document with just the least part of an item isn't compared
MOST_BROADCAST = 500_000  # signatures; more are joined by a shuffle


def least_hits(functions: int, least: float) -> int:
    """Hash functions whose shingle a document has, at least, if it holds the part ``least`` of an item."""
    tail = 0.0
    for hits in range(functions + 1):
        tail += math.comb(functions, hits) * least**hits * (1 - least) ** (functions - hits)
        if tail > MISSED:
            return hits
    return functions


def shingles(width: int) -> F.Column:
    """Hashes of all runs of ``width`` words of the column ``words``."""
    following = lambda i: [F.get("words", i + k) for k in range(1, width)]
    runs = F.transform("words", lambda w, i: F.xxhash64(w, *following(i)))
    return F.slice(runs, 1, F.greatest(F.size("words") - (width - 1), F.lit(0)))


def find_items(docs: DataFrame, items: DataFrame, least: float = 0.8) -> DataFrame:
    """Pairs of a document and an item of which it holds at least the part ``least``.

    Columns: ``doc_id``, ``item_id``, ``n_shingles`` (of the item) and ``containment``.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words(F.col("text")).alias("words"))
    named = stored(
        items.select("item_id", words(F.col("text")).alias("words"))
        .where(F.size("words") > 0)
        .select("item_id", "words", F.xxhash64("words").alias("item"))
        .distinct(),
        "items",
    )
    sized = named.dropDuplicates(["item"]).withColumn("width", F.least(F.size("words"), F.lit(SHINGLE_WORDS)))
    found = []
    for (width,) in sized.select("width").distinct().orderBy("width").collect():  # five widths at most
        own = stored(
            sized.where(F.col("width") == width).select("item", F.array_distinct(shingles(width)).alias("item_shingles")),
            "item-shingles",
        )
        found.append(matches(texts, own, width, least))
    if not found:
        return texts.sparkSession.createDataFrame([], "doc_id long, item_id long, n_shingles int, containment double")
    pairs = reduce(DataFrame.unionByName, found)
    return pairs.join(named, "item").select("doc_id", "item_id", "n_shingles", "containment").distinct()


def matches(texts: DataFrame, items: DataFrame, width: int, least: float) -> DataFrame:
    """Documents and the items in them, for items that are searched by shingles of one width."""
    by_class = lambda value: F.coalesce(
        *[F.when(F.size("item_shingles") >= size, value(n)) for size, n in sorted(SIZE_CLASSES.items(), reverse=True)]
    )
    functions, needed = by_class(F.lit), by_class(lambda n: F.lit(least_hits(n, least)))
    signatures = stored(
        items.select("item", F.explode("item_shingles").alias("shingle"), functions.alias("functions"), needed.alias("needed"))
        .select("item", "shingle", "needed", F.explode(F.sequence(F.lit(1), F.col("functions"))).alias("seed"))
        .groupBy("item", "needed", "seed")
        .agg(F.min_by("shingle", F.xxhash64("shingle", "seed")).alias("shingle"))
        .groupBy("item", "needed", "shingle")
        .agg(F.count("*").alias("hits")),
        "signatures",
    )
    few = signatures.count() <= MOST_BROADCAST
    candidates = stored(
        texts.select("doc_id", "text_hash", F.explode(shingles(width)).alias("shingle"))
        .join(F.broadcast(signatures) if few else signatures, "shingle")
        .distinct()
        .groupBy("doc_id", "text_hash", "item", "needed")
        .agg(F.sum("hits").alias("hits"))
        .where("hits >= needed")
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set("item").alias("found")),
        "candidates",
    )
    same = texts["doc_id"].eqNullSafe(candidates["doc_id"]) & (texts["text_hash"] == candidates["text_hash"])
    held = F.size(F.array_intersect("item_shingles", "doc_shingles")) / F.size("item_shingles")
    return (
        texts.join(candidates, same)
        .select(texts["doc_id"], "found", shingles(width).alias("doc_shingles"))
        .select("doc_id", "doc_shingles", F.explode("found").alias("item"))
        .join(items, "item")
        .select("doc_id", "item", F.size("item_shingles").alias("n_shingles"), held.alias("containment"))
        .where(F.col("containment") >= least)
    )
