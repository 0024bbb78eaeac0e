"""Documents packed into token sequences of a fixed length.

Each partition encodes its documents and puts their pieces into sequences by best fit, the
longest first. Sequences that stay well below the limit then count as items themselves:
over a few rounds, ever fewer tasks put them together by best fit again. Only their ids
and lengths move in those rounds; the tokens are written once.

Defined cases: a null text is an empty one, which still has the end token; a document longer
than a sequence is cut into full pieces, with the rest in front as piece 0; repeated rows are
packed once each; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrollflow.llm.common import stored
from enrollflow.llm.tokens import word_ids
from enrollflow.session import ship_package

BLOCK_CHARS = 8_000_000
ROUNDS = 3
ITEMS_PER_TASK = 50_000
PIECES = "doc_id long, piece int, start long, length long, token_ids binary, bin long, offset long"


class Bins:
    """Open bins by free room; an item goes where the least room is left over."""

    def __init__(self, capacity: int, first: int):
        self.capacity, self.next = capacity, first
        self.by_room: dict[int, list[int]] = defaultdict(list)
        self.rooms = 0  # bit r is set while a bin has r tokens of room

    def put(self, length: int) -> tuple[int, int]:
        """The bin and the offset in it for an item."""
        fitting = self.rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = self.by_room[room].pop()
            if not self.by_room[room]:
                self.rooms ^= 1 << room
        else:
            room, chosen = self.capacity, self.next
            self.next += 1
        left = room - length
        if left:
            self.by_room[left].append(chosen)
            self.rooms |= 1 << left
        return chosen, self.capacity - room


def cut(n: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of each piece of a document of ``n`` tokens."""
    first = n % capacity or capacity
    return [(0, first), *((at, capacity) for at in range(first, n, capacity))]


def pack(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 1024) -> DataFrame:
    """Pieces of all documents with their place in a sequence.

    Columns: ``doc_id``, ``piece``, ``start`` (tokens of the document before it), ``length``,
    ``token_ids`` (little-endian unsigned 32-bit), ``sequence_id`` and ``offset`` in the sequence.
    """
    ship_package(docs.sparkSession)
    end = np.array([end_id], "<u4").tobytes()

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(tokenizer_path)
        bins = Bins(capacity, TaskContext.get().partitionId() << 36)

        def packed(rows: list[tuple]) -> pa.RecordBatch:
            rows.sort(key=lambda r: -r[3])
            rows = [(*r, *bins.put(r[3])) for r in rows]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
            columns = list(zip(*rows)) or [()] * len(kinds)
            names = ["doc_id", "piece", "start", "length", "token_ids", "bin", "offset"]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or ""
                ids = encoder.ids(text) + end
                for piece, (start, length) in enumerate(cut(len(ids) // 4, capacity)):
                    rows.append((doc_id, piece, start, length, ids[4 * start : 4 * (start + length)]))
                held += len(text)
                if held >= BLOCK_CHARS:
                    yield packed(rows)
                    rows, held = [], 0
            yield packed(rows)

    pieces = stored(docs.select("doc_id", "text").mapInArrow(local, PIECES), "pieces")
    places = merge_bins(pieces.groupBy("bin").agg(F.sum("length").alias("fill")), capacity)
    return pieces.join(places, "bin", "left").select(
        "doc_id",
        "piece",
        "start",
        "length",
        "token_ids",
        F.coalesce("sequence_id", "bin").alias("sequence_id"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"),
    )


def merge_bins(bins: DataFrame, capacity: int) -> DataFrame:
    """Underfull bins put together: for each bin that moved its ``sequence_id`` and the ``shift`` in it."""

    def refit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = [row for b in batches for row in zip(b.column(0).to_pylist(), b.column(1).to_pylist())]
        items.sort(key=lambda r: (-r[1], r[0]))
        open_bins, names, out = Bins(capacity, 0), [], []
        for item, fill in items:
            chosen, shift = open_bins.put(fill)
            if chosen == len(names):
                names.append(item)
            out.append((item, names[chosen], shift, fill))
        columns = list(zip(*out)) or [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item", "into", "by", "size"])

    places = stored(
        bins.where(F.col("fill") < capacity).select(
            "bin", F.col("bin").alias("sequence_id"), F.lit(0).cast("long").alias("shift"), "fill"
        ),
        "bins",
    )
    tasks = places.count() // ITEMS_PER_TASK + 1
    for turn in range(ROUNDS):
        items = places.groupBy("sequence_id").agg(F.sum("fill").alias("size")).where(F.col("size") < capacity)
        items = items.repartition(max(1, tasks >> 2 * turn), F.xxhash64("sequence_id", F.lit(turn)))
        moves = items.mapInArrow(refit, "item long, into long, by long, size long").where("item <> into")
        moved = places.join(moves, places["sequence_id"] == moves["item"], "left")
        places = stored(
            moved.select(
                "bin",
                F.coalesce("into", "sequence_id").alias("sequence_id"),
                (F.col("shift") + F.coalesce("by", F.lit(0))).alias("shift"),
                "fill",
            ),
            "bins",
        )
    return places.where("bin <> sequence_id").select("bin", "sequence_id", "shift")
