"""Lines that repeat across documents, kept only in the document with the smallest id.

Two Bloom filters mark the hashes of lines seen once and seen twice. Each task fills its own pair,
and the pairs are merged block by block; a line of two tasks is in both of their first filters.
Only lines that the second filter holds are shuffled, where their exact digests tell which repeat
and where they stand first.

The filters grow with the number of lines, so that about one single line in seventy passes for a
repeated one. They end at 256 MB each, as every executor holds the second; with more than 134
million lines ever more of them are shuffled, and the result stays the same.

A line counts by its key: without ASCII white space at the ends and with A-Z in lower case. Keys
below a length always stay.

Defined cases: a null text is an empty one, of one empty line; rows with the same ``doc_id`` are
one document; rows without an id are one document that comes last; columns named ``n_lines`` or
``n_dropped`` are replaced and all others kept; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrollflow.llm.common import in_bitmap, stored
from enrollflow.session import ship_package

LEAST_CHARS = 10
BITS_PER_LINE = 16
FEWEST_BITS, MOST_BITS = 1 << 20, 1 << 31
BLOCK_BITS = 1 << 16
KEYS_AT_ONCE = 1 << 20
LAST_ID = 2**63 - 1


def line_key(line: bytes, least: int = LEAST_CHARS) -> bytes | None:
    """Digest of a line's key, or None where it is shorter than ``least`` characters."""
    key = line.strip(b" \t\n\v\f\r").lower()  # for bytes, lower() changes A-Z only
    if len(key) < least or not key.isascii() and len(key.decode()) < least:
        return None
    return hashlib.blake2b(key, digest_size=16).digest()


def document_keys(text: bytes) -> set[bytes]:
    return {key for line in set(text.split(b"\n")) if (key := line_key(line))}


def filter_size(n_lines: int) -> int:
    """Bits of each filter for so many lines, a power of two."""
    return min(max(1 << (BITS_PER_LINE * n_lines - 1).bit_length(), FEWEST_BITS), MOST_BITS) if n_lines else FEWEST_BITS


def filter_slots(keys: list[bytes], bits: int) -> np.ndarray:
    """The two bits of each key, by halves of its digest."""
    return (np.frombuffer(b"".join(keys), np.uint64) % np.uint64(bits)).astype(np.int64).reshape(-1, 2)


def pack_places(places: np.ndarray) -> bytes:
    """The set bits of a block: their places where they are few, or else all bits."""
    if 2 * len(places) < BLOCK_BITS // 8:
        return places.astype(np.uint16).tobytes()
    bits = np.zeros(BLOCK_BITS, bool)
    bits[places] = True
    return np.packbits(bits).tobytes()


def unpack_places(packed: bytes) -> np.ndarray:
    if len(packed) == BLOCK_BITS // 8:
        return np.flatnonzero(np.unpackbits(np.frombuffer(packed, np.uint8)))
    return np.frombuffer(packed, np.uint16).astype(np.int64)


def filter_blocks(keys: list[bytes], bits: int) -> pa.RecordBatch:
    """Both filters of ``keys``, which hold a line once for each document with it."""
    slots = filter_slots(keys, bits)
    _, first, counts = np.unique(slots @ np.array([bits, 1]), return_index=True, return_counts=True)
    once, twice = np.unique(slots), np.unique(slots[first[counts > 1]])
    blocks = np.unique(once // BLOCK_BITS)
    edges = np.append(blocks, blocks[-1] + 1) * BLOCK_BITS

    def packed(places: np.ndarray) -> pa.Array:
        bounds = np.searchsorted(places, edges)
        return pa.array([pack_places(places[lo:hi] % BLOCK_BITS) for lo, hi in zip(bounds, bounds[1:])], pa.binary())

    return pa.RecordBatch.from_arrays([pa.array(blocks, pa.int32()), packed(once), packed(twice)], ["block", "once", "twice"])


def merged_filter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The second filter of all lines, from both filters of many parts; holds only the blocks of this partition."""
    once: dict[int, np.ndarray] = {}
    twice: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, first, second in zip(*(column.to_pylist() for column in batch.columns)):
            if block not in once:
                once[block], twice[block] = np.zeros(BLOCK_BITS, bool), np.zeros(BLOCK_BITS, bool)
            places = unpack_places(first)
            twice[block][places[once[block][places]]] = True
            twice[block][unpack_places(second)] = True
            once[block][places] = True
    for block, bits in twice.items():
        if bits.any():
            row = [pa.array([block], pa.int32()), pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())]
            yield pa.RecordBatch.from_arrays(row, ["block", "twice"])


def repeated_filter(docs: DataFrame, bits: int) -> np.ndarray:
    """The packed filter of lines that stand in two documents or more."""

    def own_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys: list[bytes] = []
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                keys += document_keys(text.as_py() or b"")
                if len(keys) >= KEYS_AT_ONCE:
                    yield filter_blocks(keys, bits)
                    keys = []
        if keys:
            yield filter_blocks(keys, bits)

    parts = docs.select("text").mapInArrow(own_filters, "block int, once binary, twice binary")
    out = np.zeros((bits // BLOCK_BITS, BLOCK_BITS // 8), np.uint8)
    for row in parts.repartition("block").mapInArrow(merged_filter, "block int, twice binary").collect():
        out[row["block"]] = np.frombuffer(bytes(row["twice"]), np.uint8)
    return out.reshape(-1)


def dedup_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and ``n_lines`` (before) and ``n_dropped``."""
    spark = docs.sparkSession
    ship_package(spark)
    breaks = F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n")))
    bits = filter_size(docs.agg(F.sum(breaks + 1)).first()[0] or 0)
    shared = spark.sparkContext.broadcast(repeated_filter(docs, bits))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                if keys := list(document_keys(text.as_py() or b"")):
                    hits = np.flatnonzero(in_bitmap(shared.value, filter_slots(keys, bits)).all(axis=1))
                    ids += [doc_id] * len(hits)
                    found += [keys[i] for i in hits]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.binary())], ["owner", "key"])

    owner = F.coalesce(F.col("doc_id"), F.lit(LAST_ID))
    lines = stored(docs.select(owner.alias("owner"), "text").mapInArrow(suspects, "owner long, key binary"), "lines")
    repeated = lines.groupBy("key").agg(F.min("owner").alias("first"), F.max("owner").alias("last")).where("first < last")
    drops = (
        lines.join(repeated, "key")
        .where("owner > first")
        .groupBy(F.col("owner").alias("_line_owner"))
        .agg(F.collect_set("key").alias("_line_keys"))
    )

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def without(texts: pd.Series, drops: pd.Series) -> pd.DataFrame:
        out = []
        for text, keys in zip(texts, drops):
            lines = (text or "").encode().split(b"\n")
            gone = set(keys) if keys is not None else ()
            kept = [line for line in lines if line_key(line) not in gone] if gone else lines
            out.append((b"\n".join(kept).decode(), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])

    joined = docs.join(drops.hint("shuffle_hash"), owner == F.col("_line_owner"), "left")
    joined = joined.withColumn("_lines", without("text", "_line_keys"))
    kept = [F.col("_lines.text").alias("text") if c == "text" else F.col(c) for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return joined.select(*kept, "_lines.n_lines", "_lines.n_dropped")
