"""Nearest neighbours by inner product: exact results through 8-bit products.

Queries and candidates are dealt into blocks, and each pair of blocks is one task. It multiplies the
vectors rounded to 8 bits. Rounding changes a product by no more than a bound known for each pair,
so only pairs whose greatest possible product reaches the query's k-th least possible one can be among the
k nearest. Those are computed again from the original components. Each task sends a query's k nearest of its
block in order, and heaps merge these lists.

Defined cases: null or zero vectors, and those with null or non-finite components, take no part; vectors of
different lengths are never compared; each row is a vector of its own, so repeated rows find each other; equal
products go to the smaller ``vec_id`` (null first); other columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrollflow.llm.chat import in_batches, rows
from enrollflow.llm.common import stored
from enrollflow.session import ship_package

BLOCK = 8192
QUERIES_AT_ONCE = 128
PAIRS_AT_ONCE = 1 << 16
EXACT_TERMS = 1024  # products of so many pairs of 8-bit numbers add up exactly in single precision
NEAREST = pa.schema([("query", pa.int64()), ("query_id", pa.int64()), ("scores", pa.list_(pa.float64())), ("ids", pa.list_(pa.int64()))])
FOUND = pa.schema([("query_id", pa.int64()), ("rank", pa.int32()), ("vec_id", pa.int64()), ("score", pa.float64())])


class Rounded:
    """Vectors as 8-bit codes with a scale each, and how far they are from the originals."""

    def __init__(self, x: np.ndarray):
        self.scale = np.abs(x).max(axis=1) / 127
        self.codes = np.rint(x / self.scale[:, None]).astype(np.float32)  # whole numbers from -127 to 127
        near = self.codes * self.scale[:, None]
        self.norm, self.error = np.linalg.norm(x, axis=1), np.linalg.norm(x - near, axis=1)

    def products(self, rows: slice, other: Rounded) -> tuple[np.ndarray, np.ndarray]:
        """Products of some rows with all of the other vectors, and the most that they can be off."""
        total = np.zeros((rows.stop - rows.start, len(other.codes)))
        for at in range(0, self.codes.shape[1], EXACT_TERMS):
            total += self.codes[rows, at : at + EXACT_TERMS] @ other.codes[:, at : at + EXACT_TERMS].T
        total *= self.scale[rows, None]
        total *= other.scale
        # q.c - q'.c' = (q - q').c + q'.(c - c'), and |q'| <= |q| + |q - q'|
        off = self.error[rows, None] * other.norm + (self.norm + self.error)[rows, None] * other.error
        return total, off * (1 + 1e-9) + 1e-12 * self.norm[rows, None] * other.norm


def nearest(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, keys: np.ndarray, ids: np.ndarray, k: int):
    """For each query, positions and products of its ``k`` nearest vectors but for that with its own key."""
    left, right = Rounded(queries), Rounded(vectors)
    for lo in range(0, len(queries), QUERIES_AT_ONCE):
        part = slice(lo, min(lo + QUERIES_AT_ONCE, len(queries)))
        product, off = left.products(part, right)
        product[own[part, None] == keys] = -np.inf
        if len(vectors) > k:
            kth = np.partition(product - off, len(vectors) - k, axis=1)[:, len(vectors) - k]
            possible = ~(product + off < kth[:, None]) & (product != -np.inf)
        else:
            possible = product != -np.inf
        a, b = np.nonzero(possible)
        scores = np.empty(len(a))
        for at in range(0, len(a), PAIRS_AT_ONCE):
            some = slice(at, at + PAIRS_AT_ONCE)
            scores[some] = np.einsum("ij,ij->i", queries[lo + a[some]], vectors[b[some]])
        order = np.lexsort((ids[b], -scores, a))
        bounds = np.searchsorted(a[order], np.arange(part.stop - lo + 1))
        for i, (start, end) in enumerate(zip(bounds, bounds[1:])):
            best = order[start : min(end, start + k)]
            yield lo + i, b[best], scores[best]


def matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def search_vectors(vectors: DataFrame, is_query: F.Column, k: int = 20) -> DataFrame:
    """The ``k`` nearest other vectors of each vector for which ``is_query`` holds.

    Columns: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score`` (inner product in double precision).
    """
    ship_package(vectors.sparkSession)
    finite = ~F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda v: v != 0), F.lit(False))
    usable_rows = vectors.where(usable).select(
        F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.size("embedding").alias("length"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"), F.monotonically_increasing_id().alias("key"),
    )
    kept = stored(usable_rows, "vectors")  # keys stay the same from here on
    counts = kept.agg(F.count("*").alias("all"), F.count_if("is_query").alias("queries")).first()
    blocks, query_blocks = (max(1, -(-n // BLOCK)) for n in counts)

    def dealt(df: DataFrame, own: str, n: int, other: str, others: int) -> DataFrame:
        """Rows in blocks, each once for every block of the other side."""
        return df.withColumns({own: F.pmod(F.xxhash64("key"), F.lit(n)), other: F.explode(F.sequence(F.lit(0), F.lit(others - 1)))}).select(
            "length", F.col("block").cast("int").alias("block"), F.col("query_block").cast("int").alias("query_block"), "key", "vec_id", "embedding"
        )

    def compare(queries: pa.Table, block: pa.Table) -> pa.Table:
        if not len(queries) or not len(block):
            return NEAREST.empty_table()
        keys, own = queries["key"].to_numpy(), queries["vec_id"].to_pylist()
        ids = block["vec_id"]
        order = ids.fill_null(-(2**63)).to_numpy()
        found = nearest(matrix(queries["embedding"]), keys, matrix(block["embedding"]), block["key"].to_numpy(), order, k)
        out = [(int(keys[i]), own[i], scores.tolist(), ids.take(pa.array(at)).to_pylist()) for i, at, scores in found if len(at)]
        return pa.Table.from_pylist([dict(zip(NEAREST.names, row)) for row in out], NEAREST)

    task = ["length", "query_block", "block"]
    queries = dealt(kept.where("is_query"), "query_block", query_blocks, "block", blocks).groupBy(task)
    candidates = dealt(kept, "block", blocks, "query_block", query_blocks).groupBy(task)
    lists = queries.cogroup(candidates).applyInArrow(compare, "query long, query_id long, scores array<double>, ids array<long>")

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[dict]:
            for _, own in groupby(rows(batches), key=lambda r: r["query"]):
                best: list[tuple] = []
                for row in own:  # lists of two blocks at a time, so that any number of blocks is fine
                    query_id = row["query_id"]
                    more = zip((-s for s in row["scores"]), (i if i is not None else -(2**63) for i in row["ids"]), row["ids"])
                    best = list(islice(heapq.merge(best, more, key=lambda r: r[:2]), k))
                for rank, (score, _, vec_id) in enumerate(best, 1):
                    yield {"query_id": query_id, "rank": rank, "vec_id": vec_id, "score": -score}

        yield from in_batches(found(), FOUND)

    return lists.repartition("query").sortWithinPartitions("query").mapInArrow(merge, "query_id long, rank int, vec_id long, score double")
