"""A text corpus cleaned and packed for training, stage by stage.

Every stage takes ``(spark, docs, root)``, works on all documents that the one before it kept, and
is written as Parquet before the next begins. ``root`` is the folder of the other tables:
``labels`` to learn quality from and ``benchmark`` with the items that must not be trained on.

Rows with the same ``doc_id`` stay or go together, and rows without one always stay. Other columns
are kept up to the last stage, which returns token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrollflow.llm.common import stored, table
from enrollflow.llm.decontaminate import find_items
from enrollflow.llm.line_dedup import dedup_lines
from enrollflow.llm.ngram_join import link_texts
from enrollflow.llm.packing import pack
from enrollflow.llm.quality import score_documents
from enrollflow.llm.queries import LEAST_QUALITY, held_out, tokenizer_file


def without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """``docs`` but for those whose id is in ``gone``, which is written first so that its size is known."""
    return docs.join(stored(gone.select("doc_id").distinct(), "removed"), "doc_id", "left_anti").select(docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents but for those of low quality."""
    scores = score_documents(docs, table(spark, root, "labels").where(~held_out("doc_id")))
    best = scores.groupBy("doc_id").agg(F.max("score").alias("score"))
    return without(docs, best.where(F.col("score") < LEAST_QUALITY))


def new_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the lines that an earlier one has."""
    return dedup_lines(docs).select(docs.columns)


def distinct_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id."""
    return without(docs, link_texts(docs).where("doc_id <> component_id"))


def unseen_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents but for those that hold a benchmark item."""
    return without(docs, find_items(docs, table(spark, root, "benchmark")))


def token_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pieces of all documents, packed into sequences of 1,024 tokens."""
    return pack(docs, tokenizer_file("byte_bpe_50k.json"), end_id=2)


STAGES = [
    ("quality classifier", good_quality),
    ("line dedup", new_lines),
    ("near duplicates", distinct_texts),
    ("benchmark decontamination", unseen_benchmarks),
    ("best-fit packing", token_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
