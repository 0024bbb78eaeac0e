"""Quality scores of documents from random-indexing word vectors.

Every document has a sparse random index vector, drawn from its text's hash. The vector of a word
is the sum of those of all documents that hold it, and so is that of a word's shape (kinds of
its first and last characters). A document is the mean of its words' and shapes' vectors,
with their lengths, the number of words and the share of distinct ones. A two-layer network learns the labels from
these, and a temperature fitted on rows it did not learn from calibrates its probabilities.

Words and shapes share a fixed number of hashed slots, so the vectors have a fixed size and can be
sent to every task. Labelled rows for learning are limited to ``LEARN_ROWS``; the word vectors
are gathered from all documents.

Defined cases: a null text is an empty one and gets a score too; repeated rows each keep their
row; several labels of one document count as their mean; without labels of both kinds every
score is the smoothed share of good ones; empty tables give an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrollflow.llm.common import stored
from enrollflow.llm.words import text_blocks, word_hashes
from enrollflow.session import ship_package

WORD_SLOTS = 1 << 14
SHAPE_SLOTS = 1 << 10
DIMENSIONS = 64
MARKS = 4  # entries of an index vector that are not 0
SLOTS_A_ROW = 256
LEARN_ROWS = 20_000
HIDDEN = 32
STEPS = 5000
FEATURES = 2 * DIMENSIONS + 4

# Kinds of characters in word shapes: small letters and characters beyond ASCII, capitals, digits, else the character.
KINDS = np.arange(256, dtype=np.int64)
KINDS[97:123] = 97
KINDS[128:] = 97
KINDS[65:91] = 65
KINDS[48:58] = 48


def slots(block: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slots of all words and of their shapes, and where each text's words begin (with the end)."""
    hashes, bounds = word_hashes(block)
    data = b" ".join([b"", *block, b""]).translate(bytes.maketrans(b"\t\n\v\f\r", b"     "))
    data = np.frombuffer(data, np.uint8)
    space = data == 32
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:])
    shape = (KINDS[data[starts]] * 31 + KINDS[data[ends - 1]]) * 31 + KINDS[data[ends]]
    return (hashes % np.uint64(WORD_SLOTS)).astype(np.int64), WORD_SLOTS + shape * 40503 % 65537 % SHAPE_SLOTS, bounds


def sum_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors of all words and shapes over the documents of one task."""
    sums = np.zeros((WORD_SLOTS + SHAPE_SLOTS, DIMENSIONS), np.int32)
    for batch in batches:
        for _, block in text_blocks(batch.column(0)):
            words, shapes, bounds = slots(block)
            owner = np.repeat(np.arange(len(block)), np.diff(bounds))
            held = np.unique(np.concatenate([owner * len(sums) + words, owner * len(sums) + shapes]))
            owner, slot = np.divmod(held, len(sums))
            seeds = np.zeros(len(block), np.uint64)
            np.add.at(seeds, np.repeat(np.arange(len(block)), np.diff(bounds)), words.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            for mark in range(MARKS):
                draw = (seeds ^ np.uint64(mark + 1)) * np.uint64(0xD6E8FEB86659FD93)
                draw = (draw ^ (draw >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(33)
                place, sign = (draw >> np.uint64(1)) % np.uint64(DIMENSIONS), np.where(draw & np.uint64(1), 1, -1)
                np.add.at(sums, (slot, place.astype(np.int64)[owner]), sign[owner].astype(np.int32))
    yield from vector_rows({i: part for i, part in enumerate(np.split(sums, len(sums) // SLOTS_A_ROW)) if part.any()})


def vector_rows(parts: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    values = [p.tobytes() for p in parts.values()]
    yield pa.RecordBatch.from_arrays([pa.array(list(parts), pa.int32()), pa.array(values, pa.binary())], ["part", "sums"])


def merge_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, sums in zip(batch.column(0).to_pylist(), batch.column(1)):
            own = parts.setdefault(part, np.zeros((SLOTS_A_ROW, DIMENSIONS), np.int32))
            own += np.frombuffer(sums.as_py(), np.int32).reshape(own.shape)
    yield from vector_rows(parts)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Unit vectors of all slots, without what they have in common; 4 MB, whatever the input."""
    kind = "part int, sums binary"
    merged = docs.select("text").mapInArrow(sum_vectors, kind).repartition("part").mapInArrow(merge_vectors, kind)
    out = np.zeros((WORD_SLOTS + SHAPE_SLOTS, DIMENSIONS), np.float32)
    for row in merged.toLocalIterator():
        own = np.frombuffer(bytes(row["sums"]), np.int32).reshape(-1, DIMENSIONS)
        out[row["part"] * SLOTS_A_ROW : (row["part"] + 1) * SLOTS_A_ROW] = own
    out /= np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1)
    out -= out[out.any(axis=1)].mean(axis=0) if out.any() else 0
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-6)


def pooled(vectors: np.ndarray, slot: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    out = np.zeros((len(bounds) - 1, DIMENSIONS), np.float32)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        out[full] = np.add.reduceat(vectors[slot], bounds[full], axis=0) / np.diff(bounds)[full, None]
    return out


def document_vectors(docs: DataFrame, vectors: np.ndarray) -> DataFrame:
    """``doc_id`` and ``features`` (32-bit floats) of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = []
            for _, block in text_blocks(batch.column(1), 1 << 18):
                words, shapes, bounds = slots(block)
                both = [pooled(shared.value, words, bounds), pooled(shared.value, shapes, bounds)]
                lengths = [np.linalg.norm(x, axis=1, keepdims=True) for x in both]
                n = np.diff(bounds)
                owner = np.repeat(np.arange(len(block)), n)
                distinct = np.bincount(np.unique(owner * WORD_SLOTS + words) // WORD_SLOTS, minlength=len(block))
                sizes = [np.log1p(n)[:, None] / 10, (distinct / np.maximum(n, 1))[:, None]]
                features += [x.tobytes() for x in np.hstack([*both, *lengths, *sizes]).astype(np.float32)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(features, pa.binary())], ["doc_id", "features"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pool, "doc_id long, features binary")


@dataclass
class Network:
    """Two layers over standardised features; ``temperature`` divides the output before the sigmoid."""

    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.maximum((x - self.centre) / self.scale @ w1 + b1, 0) @ w2 + b2

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def learn(x: np.ndarray, y: np.ndarray) -> Network:
    """Fit the network by Adam on four fifths of the rows and the temperature on the rest."""
    rng = np.random.default_rng(5)
    width = x.shape[1]
    layers = [rng.normal(0, width**-0.5, (width, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(())]
    if len(y) < 10 or y.min() >= 0.5 or y.max() < 0.5:
        layers[3] = np.log((y.sum() + 1) / (len(y) - y.sum() + 1))
        return Network(np.zeros(width), np.ones(width), layers)
    layers[2] = rng.normal(0, HIDDEN**-0.5, HIDDEN)
    order = rng.permutation(len(y))
    held, rest = order[: len(y) // 5], order[len(y) // 5 :]
    net = Network(x[rest].mean(axis=0), x[rest].std(axis=0) + 1e-3, layers)
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in layers]
    step = 0
    while step < STEPS:
        for rows in np.array_split(rng.permutation(rest), max(1, len(rest) // 128)):
            step += 1
            z = (x[rows] - net.centre) / net.scale
            hidden = np.maximum(z @ net.layers[0] + net.layers[1], 0)
            error = (1 / (1 + np.exp(-np.clip(hidden @ net.layers[2] + net.layers[3], -30, 30))) - y[rows]) / len(rows)
            back = np.outer(error, net.layers[2]) * (hidden > 0)
            slopes = [z.T @ back + 1e-4 * net.layers[0], back.sum(axis=0), hidden.T @ error, error.sum()]
            for k, slope in enumerate(slopes):
                first, second = moments[k]
                moments[k] = [0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2]
                rate = 0.003 * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                net.layers[k] = net.layers[k] - rate * moments[k][0] / (np.sqrt(moments[k][1]) + 1e-8)
    logits = net.logits(x[held])
    loss = lambda t: np.logaddexp(0, -logits / t).dot(y[held]) + np.logaddexp(0, logits / t).dot(1 - y[held])
    net.temperature = float(min(np.geomspace(0.3, 10, 60), key=loss))
    return net


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every document.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad) of the documents to learn from.
    """
    ship_package(docs.sparkSession)
    features = stored(document_vectors(docs, word_vectors(docs)), "features")
    marked = labels.where("quality IS NOT NULL").groupBy("doc_id").agg(F.avg("quality").alias("quality"))
    chosen = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LEARN_ROWS)
    rows = features.join(chosen, "doc_id").orderBy(F.xxhash64("features"), "doc_id").limit(LEARN_ROWS).collect()
    x = np.array([np.frombuffer(bytes(r["features"]), np.float32) for r in rows], np.float64).reshape(-1, FEATURES)
    net = learn(x, np.array([r["quality"] for r in rows], np.float64))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.float32).reshape(-1, FEATURES)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(net.score(x), pa.float64())], ["doc_id", "score"])

    return features.mapInArrow(scored, "doc_id long, score double")
