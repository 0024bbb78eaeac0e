"""Token counts of documents through a cache of content digests.

Texts are known by the digest of their normalised content and the digest of the tokenizer
file. Counts already stored for both are looked up; only the distinct contents that are
missing are encoded, and their counts are appended for later runs. One row stands for each missing
content and is found by its own key, so the copies of a text never meet in one task.

White space runs count as one blank and the ends are trimmed before the digest is taken,
so the tokenizer must be one that drops white space.

Defined cases: a null text counts as an empty one and has 0 tokens; repeated rows each get
their row back; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrollflow.llm.common import stored
from enrollflow.llm.tokens import word_counts
from enrollflow.session import ship_package

CACHE_SCHEMA = "version string, digest binary, n_tokens long"
WHITE = r"[ \t\n\x0B\f\r]+"


def content_digest(text) -> F.Column:
    normalised = F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE, " "))
    return F.unhex(F.sha2(normalised, 256))


def tokenizer_version(path: str) -> str:
    with open(path, "rb") as file:
        return hashlib.sha256(file.read()).hexdigest()


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str, id_column: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``cache_path`` is a folder that all executors can reach; it is created where missing.
    ``tokenizer_path`` names the same file on every machine.
    """
    spark = docs.sparkSession
    ship_package(spark)
    version = tokenizer_version(tokenizer_path)
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("ignore").parquet(cache_path)
    cached = spark.read.schema(CACHE_SCHEMA).parquet(cache_path)
    counts = cached.where(F.col("version") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

    texts = docs.select(
        F.col(id_column),
        F.coalesce("text", F.lit("")).alias("text"),
        content_digest(F.col("text")).alias("digest"),
    ).withColumn("row", F.xxhash64(id_column, "digest"))
    known = stored(texts.select(id_column, F.octet_length("text").cast("long").alias("n_bytes"), "digest", "row"), "digests")
    missing = known.groupBy("digest").agg(F.min("row").alias("row")).join(counts, "digest", "left_anti")
    missing = stored(missing.select("row").distinct(), "missing")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, seen = word_counts(tokenizer_path), set()
        for batch in batches:
            digests, numbers = [], []
            for digest, text in zip(batch.column(0), batch.column(1)):
                if (key := digest.as_py()) not in seen:
                    seen.add(key)
                    digests.append(key)
                    numbers.append(counter.count(text.as_py()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(digests, pa.binary()), pa.array(numbers, pa.int64())], ["digest", "n_tokens"]
            )

    # The chosen rows are the small side of each partition, so the texts need no sort.
    fresh = texts.select("row", "digest", "text").join(missing.hint("shuffle_hash"), "row").select("digest", "text")
    fresh = fresh.mapInArrow(encode, "digest binary, n_tokens long")
    fresh.select(F.lit(version).alias("version"), "digest", "n_tokens").write.mode("append").parquet(cache_path)
    counts = (
        spark.read.schema(CACHE_SCHEMA)
        .parquet(cache_path)
        .where(F.col("version") == version)
        .groupBy("digest")
        .agg(F.max("n_tokens").alias("n_tokens"))
    )
    return known.join(counts, "digest").select(id_column, "n_bytes", "n_tokens")
