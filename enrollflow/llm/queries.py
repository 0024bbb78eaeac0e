"""The corpus operations applied to a folder of parquet tables.

Each function takes ``(spark, root)`` and returns one lazy row per document, page or vector
of the whole table. ``TOKENIZER_DIR`` names the folder of tokenizer files, which every
machine has.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrollflow.llm import chat, packing, token_counts
from enrollflow.llm.collocations import mine_collocations
from enrollflow.llm.common import table
from enrollflow.llm.decontaminate import find_items
from enrollflow.llm.licenses import scan_licenses
from enrollflow.llm.line_dedup import dedup_lines
from enrollflow.llm.ngram_join import link_texts
from enrollflow.llm.quality import score_documents
from enrollflow.llm.url_filter import Rule, judge_urls
from enrollflow.llm.vector_dedup import link_vectors
from enrollflow.llm.vector_search import search_vectors
from enrollflow.session import fresh_dir

TOKEN_LIMIT = 2048
LEAST_QUALITY = 0.3


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Conversations as training windows, read back: per conversation the digest of its turns
    and of the texts under the loss mask."""
    windows = chat.format_conversations(conversations, tokenizer_file("byte_bpe_50k.json"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[dict]:
            for conv_id, own in groupby(chat.rows(batches), key=lambda r: r["conv_id"]):
                turns, loss = hashlib.sha256(), hashlib.sha256()
                out = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars", "n_windows"), 0)
                for window in own:
                    for role, text in chat.read_turns(window["text"])[window["n_repeated"] :]:
                        turns.update(f"{role}\n{text}\n".encode())
                        out["n_turns"] += 1
                    for span in window["loss_spans"]:
                        target = chat.unescape(window["text"][span["start"] : span["end"]])
                        loss.update(target.encode())
                        out["loss_chars"] += len(target)
                    out["formatted_chars"] += len(window["text"])
                    out["n_windows"] += 1
                yield out | {"conv_id": conv_id, "turns_sha256": turns.hexdigest(), "loss_sha256": loss.hexdigest()}

        yield from chat.in_batches(found(), schema)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "n_windows"]
    schema = pa.schema([(n, pa.string() if "sha" in n else pa.int64()) for n in names])
    ordered = windows.repartition("conv_id").sortWithinPartitions("conv_id", "window")
    return ordered.mapInArrow(digest, ", ".join(f"{n} {'string' if 'sha' in n else 'long'}" for n in names))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, and whether they exceed the limit. The cache is new for each call."""
    counts = token_counts.count_tokens(
        table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"), fresh_dir(spark, "token-cache")
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens, with a checksum of each piece's tokens."""
    pieces = packing.pack(table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return pieces.select(
        "doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "sequence_id", "offset"
    )


URL_RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's URL judged by the rules above or by its path template."""
    return judge_urls(table(spark, root, "pages"), URL_RULES)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return scan_licenses(table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return find_items(table(spark, root, "documents"), table(spark, root, "benchmark"))


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that an earlier one has."""
    lines = dedup_lines(table(spark, root, "documents"))
    return lines.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def held_out(doc_id) -> F.Column:
    """A fifth of the documents, whose labels are never learnt from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learnt from the labels that are not held out."""
    labels = table(spark, root, "labels").where(~held_out("doc_id"))
    scores = score_documents(table(spark, root, "documents"), labels)
    predicted = (F.col("score") >= LEAST_QUALITY).cast("int")
    return scores.select("doc_id", held_out("doc_id").alias("held_out"), "score", predicted.alias("predicted"))


def near_duplicate_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the group of near duplicates that it is in."""
    return link_texts(table(spark, root, "documents"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding with its links and the group of near duplicates that it is in."""
    return link_vectors(table(spark, root, "embeddings"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest others of every twentieth embedding, among all."""
    return search_vectors(table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def collocations(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of each language."""
    return mine_collocations(table(spark, root, "documents"))
