"""Written intermediate tables, and groups of linked things in graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrollflow.session import fresh_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a frame into the cluster's shared folder and read it back.

    This cuts the lineage: what follows survives lost executors without repeating the
    work, and sees the same rows each time it reads them.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(edges: DataFrame, label: str) -> DataFrame:
    """Connected components of an undirected graph.

    ``edges`` has long columns ``a`` and ``b``. The result has a row ``node``,
    ``component`` for every node of an edge; the component is its smallest node.

    Alternating star contraction: each round links all neighbours of a node to the smallest
    one. Rounds grow with the logarithm of the longest path, and no step gathers the
    neighbours of one node in one place, so very large groups are fine.
    """
    spark = edges.sparkSession
    smaller, larger = F.least("a", "b"), F.greatest("a", "b")
    edges = stored(edges.where("a <> b").select(larger.alias("a"), smaller.alias("b")).distinct(), label)
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        spread = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = spread.groupBy("a").agg(F.min("b").alias("low"))
        linked = spread.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(linked.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct(), label)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
