"""Pieces shared by the corpus operations: tables of a folder and bounded bitmaps."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrollflow.operators.graphs import components, stored

BITMAP_BITS = 1 << 25


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def slot(column: str, bits: int = BITMAP_BITS) -> F.Column:
    return F.pmod(F.xxhash64(column), F.lit(bits))


def id_bitmap(ids: DataFrame, column: str, bits: int = BITMAP_BITS) -> np.ndarray:
    """A bitmap of ``bits`` bits with the :func:`slot` of every value of a column set.

    Its size is fixed (4 MB by default). It has no false negatives; the more values there
    are, the more others pass it too, so it only ever saves work.
    """
    place = slot(column, bits) + 1
    rows = (
        ids.groupBy(F.bitmap_bucket_number(place).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bitmap"))
        .collect()
    )
    out = np.zeros((bits // 32768, 4096), np.uint8)
    for row in rows:
        out[row["bucket"] - 1] = np.frombuffer(bytes(row["bitmap"]), np.uint8)
    return out.reshape(-1)


def in_bitmap(bitmap: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (bitmap[slots >> 3] >> (slots & 7) & 1).astype(bool)
