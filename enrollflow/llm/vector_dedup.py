"""Near-duplicate vectors by collision counting on random projections.

All vectors are sorted along many random directions. Two vectors collide on a direction when one
lies in a window around the other. Near vectors collide on nearly all directions, so pairs with
enough collisions are candidates, and their cosine decides. The window and the count are
calibrated for the least cosine that links.

Counting collisions of all vectors with all others would grow with their square. So the vectors are
first dealt into cells by the signs of a few directions, several times over, and collisions are
counted within a cell. A pair that shares several cells is counted in the first of them. Cells
above a size are cut into tiles, and each pair of tiles is compared by a task of its own.

Vectors of one model often lean one way, and signs then leave most of them in few cells. So a sample
of fixed size decides whether signs are taken from the origin or from the sample's mean, how many make a
cell, and how often the vectors are dealt so that near pairs still share a cell.

Defined cases: equal vectors are compared once and counted with all their copies; null or zero
vectors, and those with null or non-finite components, link with nothing; vectors of different
lengths never link; repeated rows each keep their row and count as vectors of their own; other
columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrollflow.llm.common import components, stored
from enrollflow.session import ship_package

SAMPLE = 2000  # vectors that the cells are planned by
FEW = 200
DEALING = 150  # what dealing (shuffling) a vector once costs, in compared pairs
MOST_SIGNS, DEALS = 40, np.unique(np.geomspace(1, 1000, 150).astype(int))
TILE_SIZE = 1500
DIRECTIONS = 16
MISSED = 0.002  # aimed-for share of pairs just at the least cosine that the cells miss, and again that the counts miss
WINDOW = 2.5  # half width of a window in standard deviations of such a pair's distance
QUERIES_AT_ONCE = 256


@dataclass
class CellPlan:
    centre: np.ndarray
    signs: int  # signs for each cell
    deals: int  # how often the vectors are dealt
    compared: float  # expected number of compared pairs


def cell_plan(sample: np.ndarray, n: int, least: float) -> CellPlan:
    """The cheapest cells for ``n`` vectors like those of ``sample`` (unit rows), in which near pairs meet.

    All but ``MISSED`` of the pairs just at the least cosine do, on the average over the sample.
    """
    centres = [np.zeros(sample.shape[1])]
    if len(sample) < FEW:  # too few to tell how they lie: plan for all directions alike, which is safe from the origin
        sample = np.random.default_rng(23).normal(size=(FEW, sample.shape[1]))
        sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    else:
        centres.append(sample.mean(axis=0))
    plans = []
    for centre in centres:
        x = sample - centre
        norms = np.maximum(np.linalg.norm(x, axis=1), 1e-9)
        # Seen from the centre, such a pair is the wider apart the closer it is.
        apart = 2 * np.arcsin(np.minimum(1, math.sqrt((1 - least) / 2) / norms)) / math.pi
        x /= norms[:, None]
        cosines, edges = np.histogram((x @ x.T)[sample @ sample.T < least], bins=2000, range=(-1, 1))
        together = 1 - np.arccos(edges[1:]) / math.pi
        for signs in range(1, MOST_SIGNS + 1):
            missed = ((1 - (1 - apart) ** signs)[:, None] ** DEALS).mean(axis=0)
            if missed[-1] > MISSED:
                break
            deals = int(DEALS[np.argmax(missed <= MISSED)])
            pairs = deals * n * n / 2 * float(cosines @ together**signs) / len(sample) ** 2
            plans.append((pairs + deals * n * DEALING, len(plans), CellPlan(centre, signs, deals, pairs)))
    return min(plans)[2]


def least_collisions() -> int:
    """The count that all but ``MISSED`` of the pairs just at the least cosine reach."""
    hit, tail = math.erf(WINDOW / math.sqrt(2)), 0.0
    for count in range(DIRECTIONS + 1):
        tail += math.comb(DIRECTIONS, count) * hit**count * (1 - hit) ** (DIRECTIONS - count)
        if tail > MISSED:
            return count
    return DIRECTIONS


def unit_rows(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    x = np.array(vectors.to_pylist(), np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)  # keeps squares of very small and large components in range
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def linked_pairs(x: np.ndarray, cells: np.ndarray, deal: int, tiles: np.ndarray, least: float):
    """Positions of linked pairs of one task, each pair once over all tasks."""
    directions = np.random.default_rng(21).normal(size=(x.shape[1], DIRECTIONS))
    places = x @ (directions / np.linalg.norm(directions, axis=0))
    width = WINDOW * math.sqrt((2 - 2 * least) / x.shape[1])
    order = np.argsort(places[:, 0], kind="stable")
    x, cells, tiles, places = x[order], cells[order], tiles[order], places[order]
    # The first direction only bounds the search, so its window is wide enough for practically all.
    near = 2 * width
    upto = np.searchsorted(places[:, 0], places[:, 0] + near, side="right")
    for lo in range(0, len(x), QUERIES_AT_ONCE):
        hi = min(lo + QUERIES_AT_ONCE, len(x))
        end = upto[hi - 1]
        counts = np.zeros((hi - lo, end - lo), np.int8)
        for k in range(DIRECTIONS):
            counts += np.abs(places[lo:hi, k, None] - places[None, lo:end, k]) <= width
        a, b = np.nonzero(counts >= least_collisions())
        a, b = a[a < b] + lo, b[a < b] + lo
        if tiles.any():  # two tiles: pairs within one belong to another task
            a, b = a[tiles[a] != tiles[b]], b[tiles[a] != tiles[b]]
        first = (cells[a, :deal] != cells[b, :deal]).all(axis=1)
        a, b = a[first], b[first]
        linked = np.einsum("ij,ij->i", x[a], x[b]) >= least
        yield order[a[linked]], order[b[linked]]


def link_vectors(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links`` (others with a cosine of at least ``least``),
    ``component_id`` (smallest id that links lead to) and ``kept`` (it is its own)."""
    spark = vectors.sparkSession
    ship_package(spark)
    finite = ~F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda v: v != 0), F.lit(False))
    rows = vectors.select("vec_id", F.when(usable, F.col("embedding")).alias("embedding"))
    distinct = stored(
        rows.where("embedding IS NOT NULL")
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("lead"), F.count("*").alias("copies"))
        .withColumn("node", F.xxhash64("embedding")),
        "vectors",
    )
    # Hashes put the vectors into a random order that stays the same when tasks are repeated.
    sample, by_length = distinct.select("embedding").orderBy("node").limit(SAMPLE).toArrow().column(0), {}
    for vector in sample:
        by_length.setdefault(len(vector), []).append(vector.as_py())
    n = distinct.count()
    plans = {length: cell_plan(unit_rows(pa.array(own)), n, least) for length, own in by_length.items()}

    def deal_out(batches):
        for batch in batches:
            by_length = {}
            for i, vector in enumerate(batch.column(0)):
                by_length.setdefault(len(vector), []).append(i)
            for length, own in by_length.items():
                part = batch.take(pa.array(own))
                if length not in plans:  # too rare for the sample
                    plans[length] = cell_plan(np.empty((0, length)), n, least)
                plan, x = plans[length], unit_rows(part.column(0)) - plans[length].centre
                planes = np.random.default_rng(22).normal(size=(plan.deals, length, plan.signs))
                sides = 1 << np.arange(plan.signs, dtype=np.int64)
                cells = np.stack([(x @ p > 0) @ sides for p in planes], axis=1) + (length << MOST_SIGNS)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), part.column(2), pa.array(cells.tolist(), pa.list_(pa.int64()))],
                    ["embedding", "node", "copies", "cells"],
                )

    kind = dict(distinct.dtypes)["embedding"]
    dealt = stored(
        distinct.select("embedding", "node", "copies").mapInArrow(
            deal_out, f"embedding {kind}, node long, copies long, cells array<long>"
        ),
        "cells",
    )
    spread = dealt.select("*", F.posexplode("cells").alias("deal", "cell"))
    sizes = dealt.select(F.posexplode("cells").alias("deal", "cell")).groupBy("deal", "cell").agg(F.count("*").alias("size"))
    tiles = F.ceil(F.col("size") / TILE_SIZE).cast("int")
    tiled = (
        spread.join(sizes.where("size > 1"), ["deal", "cell"])
        .withColumn("tiles", tiles)
        .withColumn("tile", F.pmod(F.hash("node"), "tiles"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select(
            "embedding", "node", "copies", "cells", "deal", "cell", "tile",
            F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"),
        )
    )

    def compare(task: pa.Table) -> pa.Table:
        deal, low, high = (task.column(c)[0].as_py() for c in ("deal", "low", "high"))
        nodes, copies = task.column("node").to_numpy(), task.column("copies").to_numpy()
        tile = task.column("tile").to_numpy() - low if high > low else np.zeros(len(nodes), np.int64)
        cells = np.array(task.column("cells").to_pylist(), np.int64)
        links, root = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
        if high == low or tile.any() and not tile.all():
            pairs = list(linked_pairs(unit_rows(task.column("embedding")), cells, deal, tile, least))
            a, b = (np.concatenate(side) for side in zip(*pairs))
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            while len(a):  # lowest position that the links of this task lead to
                lowest = root.copy()
                np.minimum.at(lowest, a, root[b])
                np.minimum.at(lowest, b, root[a])
                lowest = lowest[lowest]
                if (lowest == root).all():
                    break
                root = lowest
        found = links > 0
        return pa.table({"node": nodes[found], "links": links[found], "root": nodes[root[found]]})

    found = stored(
        tiled.groupBy("deal", "cell", "low", "high").applyInArrow(compare, "node long, links long, root long"), "links"
    )
    groups = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")), "vector-groups")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    leads = distinct.select("node", "lead", "copies", "embedding").join(links, "node", "left").join(groups, "node", "left")
    leads = leads.withColumn("component", F.coalesce("component", "node"))
    smallest = leads.groupBy("component").agg(F.min("lead").alias("component_id"))
    known = leads.join(smallest, "component").select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    out = rows.join(known, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
