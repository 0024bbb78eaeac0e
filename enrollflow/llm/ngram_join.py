"""Near-duplicate texts by the Jaccard similarity of their word shingles, found by a grouped
prefix join.

The shingles of every set are put into one fixed order, common ones last. Two sets that are similar
enough share a shingle of their prefixes, the first fifth or so of each. Documents with the
same prefix and size form a group, and only groups are joined. Pairs of groups that pass the size
and position filters are expanded into their members, whose texts decide.

Groups of many near copies would give all their pairs. So each shared shingle first links its
groups to one of them only, that with the most common prefix. What this connects is settled; the
remaining pairs between different components are then compared in full where size and position
allow a link, so none between components is lost.

Words are runs without ASCII white space, with A-Z in lower case. A text of fewer words than a
shingle has its whole sequence as the only shingle.

Defined cases: null or empty texts, or those without words, have no shingles and link with
nothing; equal sets link; repeated rows each keep their row; rows without an id link, but never
name a component unless all of its rows lack one; other columns are ignored; an empty table gives an
empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrollflow.llm.common import components, id_bitmap, in_bitmap, slot, stored
from enrollflow.llm.words import shingle_sets, text_blocks
from enrollflow.session import ship_package

SHINGLE_WORDS = 5
LEAST_PERCENT = 80
COUNTED_AT_ONCE = 1 << 21
# Shingles are counted by 46 bits of their hashes: a range, which is shuffled as a whole, and a place in it.
RANGE_BITS, PLACE_BITS, COUNT_BITS = 14, 32, 18
COMMON = 4  # documents that make a shingle common
# The order knows common shingles by a table of this many slots, at most a quarter of them filled, by the most common
# first. It only bounds the work: any fixed order gives the same links.
SLOT_BITS = 24


def blobs(values: np.ndarray, ranges: np.ndarray) -> pa.Array:
    """``values`` (32 bits each) as one binary value for each range; ``ranges`` is sorted."""
    ends = np.searchsorted(ranges, np.arange((1 << RANGE_BITS) + 1)).astype(np.int32) * 4
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(values.astype(np.uint32))])


def unblobbed(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of such a column, and how many each row has."""
    column = column.cast(pa.large_binary())
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    return data.view(np.uint32).astype(np.uint64), np.diff(ends) // 4


def common_shingles(docs: DataFrame, width: int) -> np.ndarray:
    """How common the shingles of each slot are over all documents: the binary logarithm of the count, or 0."""

    def own_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted(sets: list[np.ndarray]) -> pa.RecordBatch:
            found, counts = np.unique(np.concatenate(sets) >> np.uint64(COUNT_BITS), return_counts=True)
            ranges, more = found >> np.uint64(PLACE_BITS), counts > 1
            columns = [blobs(found[~more], ranges[~more]), blobs(found[more], ranges[more]), blobs(counts[more], ranges[more])]
            batch = pa.RecordBatch.from_arrays([pa.array(range(1 << RANGE_BITS), pa.int32()), *columns], ["range", "once", "more", "n"])
            return batch.filter(pa.array(np.bincount(ranges.astype(np.int64), minlength=1 << RANGE_BITS) > 0))

        held, size = [], 0
        for batch in batches:
            for _, block in text_blocks(batch.column(0)):
                for own in shingle_sets(block, width):
                    held.append(own)
                    size += len(own)
                if size >= COUNTED_AT_ONCE:
                    yield counted(held)
                    held, size = [], 0
        if held:
            yield counted(held)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Slots of common shingles by weight. Ranges come in order, so all but the last one held are complete."""

        def common(packed: np.ndarray) -> pa.RecordBatch:
            keys, counts = packed >> np.uint64(COUNT_BITS), packed & np.uint64((1 << COUNT_BITS) - 1)
            starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
            totals = np.add.reduceat(counts, starts) if len(starts) else counts
            often = totals >= COMMON
            weights = np.log2(totals[often]).astype(np.int32)
            slots = (keys[starts][often] >> np.uint64(RANGE_BITS + PLACE_BITS - SLOT_BITS)).astype(np.uint32)
            found = np.unique(weights)
            return pa.RecordBatch.from_arrays(
                [pa.array(found, pa.int32()), pa.array([slots[weights == w].tobytes() for w in found], pa.binary())], ["weight", "slots"]
            )

        held, size, enough = [], 0, 2 * COUNTED_AT_ONCE
        for batch in batches:
            ranges = batch.column(0).to_numpy().astype(np.uint64) << np.uint64(PLACE_BITS)
            once, sizes = unblobbed(batch.column(1))
            held.append((np.repeat(ranges, sizes) | once) << np.uint64(COUNT_BITS) | np.uint64(1))
            more, sizes = unblobbed(batch.column(2))
            counts = np.minimum(unblobbed(batch.column(3))[0], np.uint64((1 << COUNT_BITS) - 1))
            held.append((np.repeat(ranges, sizes) | more) << np.uint64(COUNT_BITS) | counts)
            size += len(once) + len(more)
            if size >= enough:
                packed = np.sort(np.concatenate(held))
                cut = np.searchsorted(packed, ranges[-1] << np.uint64(COUNT_BITS))
                yield common(packed[:cut])
                held, size = [packed[cut:]], len(packed) - cut
                enough = 2 * max(size, COUNTED_AT_ONCE)
        if held:
            yield common(np.sort(np.concatenate(held)))

    counts = docs.select("text").mapInArrow(own_counts, "range int, once binary, more binary, n binary")
    counts = counts.repartition("range").sortWithinPartitions("range")
    found = stored(counts.mapInArrow(summed, "weight int, slots binary"), "common-shingles")
    room, least = 1 << SLOT_BITS - 2, None
    for row in found.groupBy("weight").agg(F.sum(F.octet_length("slots") / 4).alias("n")).orderBy(F.desc("weight")).collect():
        room -= row["n"]
        if room < 0:
            break
        least = row["weight"]
    table = np.zeros(1 << SLOT_BITS, np.uint8)
    if least is not None:
        for row in found.where(F.col("weight") >= least).toLocalIterator():
            slots = np.frombuffer(row["slots"], np.uint32)
            table[slots] = np.maximum(table[slots], row["weight"])
    return table


def in_order(own: np.ndarray, common: np.ndarray) -> np.ndarray:
    """A sorted set with the common shingles moved to the end, the most common last."""
    return own[np.argsort(common[own >> np.uint64(64 - SLOT_BITS)], kind="stable")]


def group_id(head: np.ndarray, common: np.ndarray, digest: int) -> int:
    """A number for the documents of one prefix and size, the smaller the more common the prefix is.

    So the least of several near copies is one with few changes, which is close to most others.
    """
    how_common = int(7 * common[head >> np.uint64(64 - SLOT_BITS)].mean()) if len(head) else 0
    return 255 - min(255, how_common) << 55 | digest & (1 << 55) - 1


def prefix_length(n: int, percent: int) -> int:
    return n - -(-n * percent // 100) + 1 if n else 0


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def row_key() -> F.Column:
    """A number for each id and text, as ids can be missing or stand at several texts."""
    return F.xxhash64(F.col("doc_id").cast("long"), "text").alias("owner")


def link_texts(docs: DataFrame, percent: int = LEAST_PERCENT, width: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that
    links lead to. Two texts link when they share ``percent`` of all their shingles."""
    spark = docs.sparkSession
    ship_package(spark)
    common = spark.sparkContext.broadcast(common_shingles(docs, width))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, owners = batch.column(0), batch.column(1)
            for first, block in text_blocks(batch.column(2)):
                sizes, sets, groups, heads = [], [], [], []
                for own in shingle_sets(block, width):
                    head = in_order(own, common.value)[: prefix_length(len(own), percent)]
                    digest = lambda x: int.from_bytes(hashlib.blake2b(x, digest_size=8).digest(), "little", signed=True)
                    sizes.append(len(own))
                    sets.append(digest(own.tobytes()))
                    groups.append(group_id(head, common.value, digest(head.tobytes() + len(own).to_bytes(8, "little"))))
                    heads.append(head.view(np.int64))
                offsets = np.concatenate([[0], np.cumsum([len(h) for h in heads])]).astype(np.int32)
                columns = [
                    ids.slice(first, len(block)), owners.slice(first, len(block)), pa.array(sizes, pa.int64()), pa.array(sets, pa.int64()),
                    pa.array(groups, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(heads))),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "owner", "n", "node", "group", "prefix"])

    # node: the set's digest, shared by exact copies; group: that of prefix and size.
    sets = stored(
        docs.select(F.col("doc_id").cast("long"), row_key(), "text").mapInArrow(
            prefixes, "doc_id long, owner long, n long, node long, group long, prefix array<long>"
        ),
        "shingle-sets",
    )
    filled = sets.where("n > 0")
    members = stored(filled.groupBy("group", "node").agg(F.first("n").alias("n")), "members")
    groups = members.groupBy("group").agg(F.min("node").alias("lead"), F.first("n").alias("n"))

    postings = filled.select("group", "n", F.posexplode("prefix").alias("at", "shingle"))
    pivots = (
        filled.select("group", "node", F.explode("prefix").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("group").alias("pivot"), F.min("node").alias("first"), F.max("node").alias("last"))
        .where("first < last")
        .select("shingle", "pivot")
    )
    shared = stored(postings.join(pivots, "shingle").distinct(), "postings")

    # What two sets share is at most their common shingles so far and what follows the last of these.
    enough = lambda common, room, sizes: (100 + percent) * (common + room) >= percent * sizes
    lead_at = shared.where("group = pivot").select("shingle", F.col("at").alias("lead_at"), F.col("n").alias("lead_n"))
    to_pivot = (
        shared.where("group <> pivot")
        .join(lead_at, "shingle")
        .groupBy("group", "pivot", "n", "lead_n")
        .agg(F.count("*").alias("common"), F.max("at").alias("at"), F.max("lead_at").alias("lead_at"))
        # Shingles that also lead to other groups are missing here, hence the allowance; what it lacks comes below.
        .where(enough(F.col("common"), F.least(F.col("n") - F.col("at"), F.col("lead_n") - F.col("lead_at")), 0.95 * (F.col("n") + F.col("lead_n"))))
        .select("group", "pivot")
    )
    leads = groups.select(F.col("group").alias("pivot"), "lead", F.col("n").alias("lead_n"))
    close = lambda a, b: (100 * F.least(a, b) >= percent * F.greatest(a, b))
    first_pairs = (
        to_pivot.join(leads, "pivot")
        .join(members, "group")
        .where(close(F.col("n"), F.col("lead_n")))
        .select(F.col("node").alias("a"), F.col("lead").alias("b"))
        .unionByName(members.join(groups.drop("n"), "group").where("node <> lead").select(F.col("node").alias("a"), F.col("lead").alias("b")))
    )
    links = verified(docs, sets, first_pairs, percent, width)
    joined = components(links, "text-groups")

    # The rest: pairs of different components. Shingles that the same sets share count as one, with a weight.
    nodes = members.join(joined, "node", "left").select("group", "node", "n", F.coalesce("component", "node").alias("component"))
    places = stored(shared.select("shingle", "group", "at").join(nodes, "group").drop("group"), "places")
    lists = (
        places.groupBy("shingle")
        .agg(
            F.min("component").alias("low"),
            F.max("component").alias("high"),
            F.xxhash64(F.count("*"), F.sum(F.xxhash64("node").cast("decimal(38,0)"))).alias("sharers"),
        )
        .where("low < high")
        .select("shingle", "sharers")
    )
    # Of what two sets share, all but the first shingles before it follow it in both. So for the first shared one there
    # must be enough room behind; where that lacks, a pair is either not similar or found by an earlier shingle.
    places = stored(
        places.join(lists, "shingle").groupBy("sharers", "node", "n", "component").agg((F.col("n") - F.min("at")).alias("room")),
        "places",
    )
    # The smaller set of a pair needs room for two sets of its size, which texts that only share a template lack. So
    # only sets with that much room look for others; texts of one template are not joined with each other.
    roomy = lambda n_a, n_b: enough(F.lit(0), F.least("room_a", "room_b"), F.col(n_a) + F.col(n_b))
    smaller = places.where(enough(F.lit(0), F.col("room"), 2 * F.col("n")))
    parts = lambda df: df.groupBy("sharers", "component").agg(
        F.min("n").alias("least"), F.max("n").alias("most"), F.max("room").alias("room")
    )
    side = lambda df, end: df.select("sharers", *[F.col(c).alias(f"{c}_{end}") for c in df.columns if c != "sharers"])
    between = (
        side(parts(smaller), "a")
        .join(side(parts(places), "b"), "sharers")
        .where(f"component_a <> component_b AND least_a <= most_b AND 100 * most_a >= {percent} * least_b")
        .where(roomy("least_a", "least_b"))
        .select("sharers", "component_a", "component_b")
    )
    rest = (
        between.join(side(smaller, "a"), ["sharers", "component_a"])
        .join(side(places, "b"), ["sharers", "component_b"])
        .where((F.col("n_a") <= F.col("n_b")) & close(F.col("n_a"), F.col("n_b")) & roomy("n_a", "n_b"))
        .select(F.col("node_a").alias("a"), F.col("node_b").alias("b"))
    )
    links = links.unionByName(verified(docs, sets, rest, percent, width))
    joined = components(links, "text-groups")

    named = filled.select("doc_id", "node").join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    by_node = named.select("node", "component").distinct().join(smallest, "component").select("node", "component_id")
    return sets.join(by_node, "node", "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.coalesce("component_id", "doc_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def verified(docs: DataFrame, sets: DataFrame, pairs: DataFrame, percent: int, width: int) -> DataFrame:
    """The pairs of nodes whose texts are similar enough."""
    spark = docs.sparkSession
    pairs = stored(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    # One document stands for all with its set. A bitmap of these keeps most other texts from being shuffled.
    chosen = stored(sets.join(wanted, "node").groupBy("node").agg(F.min("owner").alias("owner")), "owners")
    marked = spark.sparkContext.broadcast(id_bitmap(chosen, "owner"))

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(in_bitmap(marked.value, batch.column(0).to_numpy()))).select(["owner", "text"])

    texts = docs.select(row_key(), "text").select(slot("owner").alias("slot"), "owner", "text")
    texts = texts.mapInArrow(held, "owner long, text string").dropDuplicates(["owner"])  # repeated rows
    texts = texts.join(chosen, "owner").select("node", "text")
    texts = stored(texts, "texts")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(s for _, block in text_blocks(batch.column(c)) for s in shingle_sets(block, width)) for c in (2, 3)]
            yield batch.filter(pa.array([similar(a, b, percent) for a, b in zip(*sets)], pa.bool_())).select(["a", "b"])

    both = (
        pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
        .select("a", "b", "text_a", "text_b")
    )
    return stored(both.mapInArrow(compare, "a long, b long"), "links")
