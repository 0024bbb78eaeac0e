"""Per-dataset storage of facts, category lists, profiles and the upload registry.

Every table is parquet partitioned by ``commit`` and a fixed number of dataset buckets,
so the number of folders does not grow with the datasets. Within a bucket, rows are
clustered by dataset, so a read of one dataset skips most of the files and row groups::

    <root>/<table>/commit=<C>/bucket=<B>/part-*.parquet
    <root>/_manifest/commit=<C>/part-*.parquet

A write job puts a dataset's new rows under a fresh commit and only then appends one
manifest row per (table, dataset) naming that commit as live. Readers take, per table
and dataset, the manifest row with the highest commit and keep the data of that commit
only (a semi join that includes the partition columns, so dynamic partition pruning
skips the files of older commits).

This gives the guarantees the dashboard needs without deleting anything:

* reloading a dataset replaces exactly that dataset, also when the new load is empty;
* a failed or interrupted load never reaches the manifest, so earlier facts stay;
* dropping a dataset appends a ``dropped`` manifest row for each of its tables.

Superseded commits stay on disk until an operator archives them.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LIVE, DROPPED = "live", "dropped"
BUCKETS = 32

FACTS = "facts"
CATEGORIES = "category_list"
PROFILES = "profiles"
REGISTRY = "uploads"
CLEANED_LOGS = "cleaned_logs"
COURSE_COUNTS = "course_counts"
PER_DATASET_TABLES = (FACTS, CATEGORIES, PROFILES, REGISTRY, CLEANED_LOGS, COURSE_COUNTS)

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("table", T.StringType()),
        T.StructField("dataset_id", T.LongType()),
        T.StructField("state", T.StringType()),
        T.StructField("commit", T.LongType()),
    ]
)


def _bucket() -> Column:
    return F.pmod(F.hash(F.col("dataset_id").cast("long")), F.lit(BUCKETS))


class DatasetStore:
    """Versioned per-dataset tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # ------------------------------------------------------------------ layout
    def _path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _manifest_path(self) -> str:
        return f"{self.root}/_manifest"

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(conf).exists(p)

    # ------------------------------------------------------------------ manifest
    def manifest(self) -> DataFrame:
        if not self._exists(self._manifest_path()):
            return self.spark.createDataFrame([], MANIFEST_SCHEMA)
        return self.spark.read.schema(MANIFEST_SCHEMA).parquet(self._manifest_path())

    def current(self, table: str) -> DataFrame:
        """Live (dataset_id, commit) pairs of ``table``."""
        latest = (
            self.manifest()
            .where(F.col("table") == table)
            .groupBy("dataset_id")
            .agg(F.max_by(F.struct("state", "commit"), F.col("commit")).alias("m"))
        )
        return latest.where(F.col("m.state") == LIVE).select("dataset_id", F.col("m.commit").alias("commit"))

    def new_commit(self) -> int:
        """A commit number above every recorded one (single-writer store)."""
        last = self.manifest().agg(F.max("commit")).first()[0]
        now = int(time.time() * 1000)
        return max(now, (last or 0) + 1)

    def _record(self, datasets: DataFrame, tables: tuple[str, ...], state: str, commit: int) -> None:
        """Append manifest rows for every dataset id in ``datasets`` and table."""
        rows = datasets.select(F.col("dataset_id").cast("long")).distinct().select(
            F.explode(F.array(*[F.lit(t) for t in tables])).alias("table"),
            "dataset_id",
            F.lit(state).alias("state"),
            F.lit(commit).cast("long").alias("commit"),
        )
        rows.hint("rebalance").write.mode("append").partitionBy("commit").parquet(self._manifest_path())

    # ------------------------------------------------------------------ data
    def _write(self, table: str, df: DataFrame, commit: int) -> None:
        """Write ``df`` under ``commit``. Rows are rebalanced by dataset first, so there are
        few well-sized files instead of one for each input task and bucket; adaptive
        execution splits a dataset that is much larger than the others over several tasks."""
        (
            df.withColumn("dataset_id", F.col("dataset_id").cast("long"))
            .withColumn("bucket", _bucket())
            .hint("rebalance", "dataset_id")
            .sortWithinPartitions("bucket", "dataset_id")
            .write.partitionBy("bucket")
            .parquet(f"{self._path(table)}/commit={commit}")
        )

    def read(self, table: str, schema: T.StructType) -> DataFrame:
        """The live rows of ``table`` (``schema`` lists the data columns)."""
        full = T.StructType(
            [f for f in schema.fields if f.name != "dataset_id"]
            + [T.StructField("dataset_id", T.LongType()), T.StructField("commit", T.LongType())]
            + [T.StructField("bucket", T.IntegerType())]
        )
        if not self._exists(self._path(table)):
            return self.spark.createDataFrame([], full).drop("commit", "bucket")
        data = self.spark.read.schema(full).parquet(self._path(table))
        live = self.current(table).withColumn("bucket", _bucket())
        return data.join(live, ["dataset_id", "commit", "bucket"], "left_semi").drop("commit", "bucket")

    def replace(
        self,
        tables: dict[str, DataFrame],
        datasets: DataFrame,
        derived: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] | None = None,
    ) -> int:
        """Replace every dataset id in ``datasets`` in each of ``tables``.

        ``derived`` names further tables, each made from the rows that this call has written for one of ``tables``.

        All data is written first; the manifest is appended last, so a failure at any
        point leaves the previous version of every dataset in force.
        """
        commit, derived = self.new_commit(), derived or {}
        for table, df in tables.items():
            self._write(table, df, commit)
        for table, (source, make) in derived.items():
            schema = T.StructType([f for f in tables[source].schema if f.name != "dataset_id"]).add("dataset_id", "long")
            self._write(table, make(self.spark.read.schema(schema).parquet(f"{self._path(source)}/commit={commit}")), commit)
        self._record(datasets, (*tables, *derived), LIVE, commit)
        return commit

    def drop(self, datasets: DataFrame) -> int:
        """Mark every table of the given datasets as dropped."""
        commit = self.new_commit()
        self._record(datasets, PER_DATASET_TABLES, DROPPED, commit)
        return commit
