"""Phrases whose words occur together far more often than apart, for each language.

Words and phrases are *units* with numeric ids: the most frequent ones are ranked by frequency, and
rank is id; the others have an id made of their hash. A phrase is a unit followed by one more word,
so counting phrases means counting pairs of ids. Pairs of ranks fall into square tiles: a tile with many
pairs is counted by direct address, ``numpy.bincount`` over its cells, and the pairs of all others are
sorted and counted as runs. Frequent pairs are ranked in turn and become the units of the next length.

Only pairs of frequent units can be frequent. Ranks cover ``RANKED`` units; a bitmap, sized by their
number, stands for the other frequent ones. It may let rare units through, which the final count drops.

Defined cases: a null text is empty; a null language is ``und``; repeated rows count each time; ids and
other columns are ignored; very long texts are read whole; an empty table gives an empty result. Ties of
the ranking are broken by the phrase's bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enrollflow.llm.common import stored
from enrollflow.llm.words import LOWER, mixed, run_hashes, text_blocks
from enrollflow.session import ship_package

RANKED = 1 << 20
TILE_BITS = 10
DENSE = 1 << (2 * TILE_BITS - 3)  # pairs that make a tile worth counting by direct address
HELD_PAIRS = 1_000_000
HELD_WORDS = 1_000_000
MOST_FILTER_BITS = 1 << 30
BREAKS = np.isin(np.arange(256), [*b".,;:!?\n\x0b\x0c\r"])
GAPS = BREAKS | np.isin(np.arange(256), [*b" \t"])
LEFT, RIGHT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


@dataclass
class Words:
    """All words of some texts in order."""

    hashes: np.ndarray  # of language and word
    pieces: np.ndarray  # number of the piece between breaks that the word is in
    texts: np.ndarray  # number of its text
    letters: np.ndarray
    ends: np.ndarray


def split_words(langs: list[str], block: list[bytes]) -> Words:
    data = LOWER[np.frombuffer(b"\n".join([*block, b""]), np.uint8)]
    inside = ~GAPS[data]
    edge = np.diff(inside.view(np.int8), prepend=0, append=0)
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    texts = np.searchsorted(np.cumsum([len(t) + 1 for t in block]), starts, side="right")
    letters, lengths = data[inside], ends - starts
    hashes = run_hashes(letters, lengths) if len(starts) else np.zeros(0, np.uint64)
    seeds = {x: int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest()) for x in set(langs)}
    own = np.array([seeds[x] for x in langs], np.uint64)[texts]
    return Words(mixed(hashes ^ own), np.cumsum(BREAKS[data])[starts], texts, letters, np.cumsum(lengths))


def blocks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[str], list[bytes]]]:
    for batch in batches:
        langs = batch.column("lang").to_pylist()
        for first, block in text_blocks(batch.column("text")):
            yield langs[first : first + len(block)], block


def word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words with their language, hash and count; a word may come several times."""
    held, size = [], 0

    def merged() -> pa.Table:
        table = pa.concat_tables(held).combine_chunks()
        hashes, first, group = np.unique(table["hash"].to_numpy(), return_index=True, return_inverse=True)
        n = np.zeros(len(hashes), np.int64)
        np.add.at(n, group, table["n"].to_numpy())
        return table.take(pa.array(first)).set_column(3, "n", pa.array(n))

    for langs, block in blocks_of(batches):
        found = split_words(langs, block)
        if len(found.hashes):
            offsets = np.concatenate([[0], found.ends]).astype(np.int64)
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(found.letters)]
            texts = pa.Array.from_buffers(pa.large_string(), len(found.hashes), buffers)
            hashes, first, n = np.unique(found.hashes, return_index=True, return_counts=True)
            words, own = texts.take(pa.array(first)).cast(pa.string()), pa.array(langs).take(pa.array(found.texts[first]))
            held.append(pa.table({"lang": own, "phrase": words, "hash": hashes.view(np.int64), "n": n}))
            size += len(hashes)
        if size >= HELD_WORDS:
            held = [merged()]
            size = len(held[0])
            if size >= HELD_WORDS / 2:
                yield from held[0].to_batches()
                held, size = [], 0
    if held:
        yield from merged().to_batches()


@dataclass
class Units:
    """The frequent units of one length: ranks by hash, and a bitmap of those without a rank."""

    hashes: np.ndarray
    ranks: np.ndarray
    bitmap: np.ndarray

    def ids(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of units, and which of them can be frequent. A rank is an id as it is, a hash is made negative."""
        ids = ~(hashes >> np.uint64(1)).view(np.int64)
        place = (hashes & np.uint64(8 * len(self.bitmap) - 1)).view(np.int64)
        known = (self.bitmap[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)
        if len(self.hashes):
            at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            ranked = self.hashes[at] == hashes
            ids[ranked] = self.ranks[at[ranked]]
            known |= ranked
        return ids, known


def ranked_units(units: DataFrame) -> Units:
    """Ranks for the up to ``RANKED`` most frequent of ``units`` (``hash``, ``n``), and the others' bitmap."""
    level = F.floor(F.log2("n") * 8).cast("int")
    sizes = sorted(units.groupBy(level.alias("level")).agg(F.count("*").alias("size")).collect(), reverse=True)
    least, ranked = None, 0
    for step in sizes:
        if ranked + step["size"] > RANKED:
            break
        least, ranked = step["level"], ranked + step["size"]
    others = sum(step["size"] for step in sizes) - ranked
    top = units.where(level >= least).select("hash", "n").toArrow() if ranked else None
    hashes = top["hash"].to_numpy().view(np.uint64) if top else np.zeros(0, np.uint64)
    ranks = np.zeros(len(hashes), np.int64)
    if top:
        ranks[np.lexsort((hashes, -top["n"].to_numpy()))] = np.arange(len(hashes))
    order = np.argsort(hashes)
    bits = min(MOST_FILTER_BITS, max(1 << 15, 1 << (16 * others).bit_length()))
    bitmap = np.zeros((bits // 32768, 4096), np.uint8)
    if others:
        place = F.col("hash").bitwiseAND(F.lit(bits - 1)) + 1
        rest = units.where(level < least) if ranked else units
        parts = rest.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bitmap")
        )
        for part in parts.toLocalIterator():
            bitmap[part["bucket"] - 1] = np.frombuffer(bytes(part["bitmap"]), np.uint8)
    return Units(hashes[order], ranks[order], bitmap.reshape(-1))


def pair_hash(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mixed(mixed(left.view(np.uint64) * LEFT) + right.view(np.uint64) * RIGHT)


def followed(found: Words, levels: list[Units]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of units and of the word after each, where the longer phrase can be frequent."""
    words, known = levels[0].ids(found.hashes)
    units = words
    for size in range(2, len(levels) + 2):
        n = max(0, len(words) - size + 1)
        both = np.flatnonzero(known[:n] & known[1 : n + 1] & (found.pieces[:n] == found.pieces[size - 1 :][:n]))
        left, right = units[both], words[both + size - 1]
        if size > len(levels):
            return left, right
        units, known = np.zeros(n, np.int64), np.zeros(n, bool)
        units[both], known[both] = levels[size - 1].ids(pair_hash(left, right))


def counted(left: np.ndarray, right: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Distinct pairs with their counts."""
    side = RANKED >> TILE_BITS
    ranked = (left >= 0) & (right >= 0)
    tiles = np.where(ranked, (left >> TILE_BITS) * side + (right >> TILE_BITS), side * side)
    sizes = np.bincount(tiles, minlength=side * side + 1)
    cell, mask = 1 << TILE_BITS, (1 << TILE_BITS) - 1
    for tile in np.flatnonzero(sizes[:-1] >= DENSE):
        own = tiles == tile
        counts = np.bincount((left[own] & mask) << TILE_BITS | right[own] & mask, minlength=cell * cell)
        full = np.flatnonzero(counts)
        yield (tile // side << TILE_BITS) + (full >> TILE_BITS), (tile % side << TILE_BITS) + (full & mask), counts[full]
    sparse = sizes[tiles] < DENSE
    sparse |= ~ranked
    left, right = left[sparse], right[sparse]
    if len(left):
        order = np.lexsort((right, left))
        left, right = left[order], right[order]
        first = np.flatnonzero(np.concatenate([[True], (left[1:] != left[:-1]) | (right[1:] != right[:-1])]))
        yield left[first], right[first], np.diff(first, append=len(left))


def frequent_phrases(texts: DataFrame, least: int, longest: int) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words found at least ``least`` times (``lang``, ``phrase``, ``size``, ``n``),
    and the number of words of each language."""
    spark = texts.sparkSession
    words = texts.mapInArrow(word_counts, "lang string, phrase string, hash long, n long")
    words = stored(words.groupBy("lang", "phrase", "hash").agg(F.sum("n").alias("n")), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("words"))

    def with_ids(phrases: DataFrame, units: Units) -> DataFrame:
        def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, _ = shared.value.ids(batch.column("hash").to_numpy().view(np.uint64))
                yield batch.append_column("id", pa.array(ids))

        shared = spark.sparkContext.broadcast(units)
        return phrases.mapInArrow(identify, "lang string, phrase string, hash long, n long, id long")

    found, units, levels = [words.where(F.col("n") >= least)], [], []
    for size in range(2, longest + 1):
        levels.append(ranked_units(found[-1]))
        units.append(stored(with_ids(found[-1], levels[-1]), f"units-{size - 1}"))
        known = spark.sparkContext.broadcast(list(levels))

        def pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held, size = [], 0

            def out() -> Iterator[pa.RecordBatch]:
                for left, right, n in counted(*(np.concatenate(x) for x in zip(*held))):
                    hashes = pair_hash(left, right).view(np.int64)
                    yield from pa.table({"left": left, "right": right, "hash": hashes, "n": n}).to_batches(1 << 16)

            for langs, block in blocks_of(batches):
                held.append(followed(split_words(langs, block), known.value))
                size += len(held[-1][0])
                if size >= HELD_PAIRS:
                    yield from out()
                    held, size = [], 0
            if held:
                yield from out()

        pairs = texts.mapInArrow(pair_counts, "left long, right long, hash long, n long")
        pairs = pairs.groupBy("left", "right").agg(F.sum("n").alias("n"), F.first("hash").alias("hash")).where(F.col("n") >= least)
        first = units[-1].select(F.col("id").alias("left"), "lang", F.col("phrase").alias("start"))
        last = units[0].select(F.col("id").alias("right"), F.col("phrase").alias("end"))
        named = pairs.join(first, "left").join(last, "right")
        found.append(stored(named.select("lang", F.concat_ws(" ", "start", "end").alias("phrase"), "hash", "n"), f"phrases-{size}"))
    phrases = [x.select("lang", "phrase", F.lit(i + 1).alias("size"), "n") for i, x in enumerate(found)]
    for more in phrases[1:]:
        phrases[0] = phrases[0].unionByName(more)
    return phrases[0], totals


def part(start: F.Column, size: F.Column) -> F.Column:
    """The ``size`` words of a phrase from word ``start`` (from 1)."""
    return F.array_join(F.slice(F.split("phrase", " "), start, size), " ")


def mine_collocations(
    docs: DataFrame, least: int = 10, longest: int = 3, kept: int = 2000, covered: int = 50, score_unit: int = 1_000_000
) -> DataFrame:
    """The ``kept`` strongest phrases of two to ``longest`` words of each language.

    A phrase found ``a`` times is cut in two where the parts explain it best: ``score_unit * a * a / (l * r)``, with
    the counts ``l`` and ``r`` of the parts, is lowest. Phrases that stand inside a longer frequent one in at least
    ``covered`` % of their places are left out.

    Columns: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language), ``score``.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    phrases, totals = frequent_phrases(texts, least, longest)
    candidates = phrases.where("size > 1")

    cuts = candidates.select("lang", "phrase", "size", "n", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.withColumn("start", part(F.lit(1), F.col("cut"))).withColumn("end", part(F.col("cut") + 1, F.col("size") - F.col("cut")))
    starts = phrases.select("lang", F.col("phrase").alias("start"), F.col("n").alias("l"))
    ends = phrases.select("lang", F.col("phrase").alias("end"), F.col("n").alias("r"))
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    scored = cuts.join(starts, ["lang", "start"]).join(ends, ["lang", "end"]).withColumns({"squared": whole("n") * whole("n"), "apart": whole("l") * whole("r")})
    scored = scored.withColumn("score", F.expr(f"{score_unit} * squared div apart"))
    best = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "l", "r", F.col("n").alias("a"))).alias("best"))

    inner = candidates.where("size > 2").select(
        "lang", "phrase", "size", "n", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length")
    )
    inner = inner.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("at"))
    inner = inner.select("lang", part(F.col("at"), F.col("length")).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    left = best.join(inner, ["lang", "phrase"], "left").where(f"longer IS NULL OR 100 * longer < {covered} * best.a")

    strongest = [F.desc("best.score"), F.desc("best.a"), "phrase"]
    for keys in (["lang", F.pmod(F.hash("phrase"), F.lit(512))], ["lang"]):  # a first choice within parts of a language
        left = left.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*strongest))).where(F.col("rank") <= kept)
    return left.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "best.a", "best.l", "best.r", F.col("words").alias("n"), "best.score"
    )
