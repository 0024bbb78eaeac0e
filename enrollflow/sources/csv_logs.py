"""CSV activity logs: read a folder of uploaded files, write logs back as CSV.

Reading keeps every cell as text (types are decided at ingest), turns spreadsheet null
tokens into nulls. Quoted commas and line breaks stay inside their cell and lines keep
file order. Files are listed first and a folder holding a file of unknown type is rejected
before any data is read.

Every file has a header of its own, of any width. Spark reads lines of text, so that several tasks share a large
file. They first find out which of its parts begin inside a quoted cell; other files are read once.
"""

from __future__ import annotations

import csv
import io
import sys
from collections import deque
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import chain, dropwhile, groupby, islice, zip_longest
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from enrollflow.functions.text import null_tokens_to_null
from enrollflow.session import ship_package
from enrollflow.sources.tables import LOG_COLUMNS

DATASET_PATTERN = r"(\d+)\.[^.]*$"
ACCEPTED_EXTENSIONS = (".csv", ".xls", ".xlsx")
USUAL_COLUMNS, MOST_COLUMNS = 20_480, 1 << 20
# Records that are handed on together, and a text that marks the end of lines.
RUN, END = 10_000, "\0end\0"
ENDS = pa.schema(
    [("file", pa.string()), ("start", pa.int64()), ("header", pa.list_(pa.string())), ("closed", pa.bool_()), ("open", pa.bool_())]
)
FIRSTS = pa.schema([("file", pa.string()), ("start", pa.int64()), ("texts", pa.list_(pa.string())), ("ended", pa.bool_())])
# A folder is read as one path: a long list of files would be looked up by a task for each.
CSV_FILES = {"recursiveFileLookup": True, "pathGlobFilter": "*.[cC][sS][vV]"}


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """File paths under ``folder`` (recursively), skipping hidden and marker files.

    Spark's own index lists a folder at once. Asking the file system for one file after the other takes
    about a hundredth of a second for each of them on some.
    """
    index = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    return sorted(map(unquote, index.inputFiles()))


def check_extensions(paths: Sequence[str]) -> None:
    """Reject any file whose lower-cased extension is not an accepted log type."""
    bad = [p for p in paths if not p.lower().endswith(ACCEPTED_EXTENSIONS)]
    if bad:
        raise ValueError(f"unsupported file type for an activity log: {bad[0]} (accepted: {ACCEPTED_EXTENSIONS})")


def csv_files(spark: SparkSession, folder: str) -> list[str]:
    """The ``.csv`` files of a folder of logs; a file of unknown type is an error."""
    files = list_files(spark, folder)
    check_extensions(files)
    return [p for p in files if p.lower().endswith(".csv")]


def column_limit(spark: SparkSession, files: str | Sequence[str]) -> int:
    """The ``maxColumns`` with which Spark's own CSV reader can read files or a folder of them.

    That reader sets up all columns anew for each file, so only lines of very many cells get the high limit.
    """
    commas = F.length("value") - F.length(F.replace("value", F.lit(","), F.lit("")))
    most = spark.read.options(**CSV_FILES).text(files).agg(F.max(commas)).first()[0] or 0
    return MOST_COLUMNS if most >= USUAL_COLUMNS // 2 else USUAL_COLUMNS


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of text of the CSV files of a folder, in file order. Large files come in several splits."""
    meta = {"file": "file_path", "name": "file_name", "split_start": "file_block_start"}
    return (
        spark.read.options(**CSV_FILES)
        .option("lineSep", "\n")
        .text(folder)
        .select(
            *[F.col(f"_metadata.{field}").alias(name) for name, field in meta.items()],
            (F.col("_metadata.file_block_length") < F.col("_metadata.file_size")).alias("part"),
            F.make_valid_utf8("value").alias("line"),
        )
    )


def texts_of(lines: pa.RecordBatch) -> Iterator[str]:
    """The lines with their ends. A line may hold several that end with a carriage return only."""
    for text in lines.column("line").to_pylist():
        if "\r" in text:
            yield from io.StringIO(text + "\n", newline="")
        else:
            yield text + "\n"


def by_split(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], Iterator[pa.RecordBatch]]]:
    """The lines of each split of a file, under the file and the byte at which the split starts."""

    def runs() -> Iterator[tuple[tuple[str, int], pa.RecordBatch]]:
        for batch in batches:
            if not len(batch):
                continue
            file, start = batch.column("file"), batch.column("split_start")
            other = pc.or_(pc.not_equal(file[1:], file[:-1]), pc.not_equal(start[1:], start[:-1]))
            firsts = [0, *(row + 1 for row in pc.indices_nonzero(other).to_pylist())]
            for first, end in zip(firsts, [*firsts[1:], len(batch)]):
                yield (file[first].as_py(), start[first].as_py()), batch.slice(first, end - first)

    for split, same in groupby(runs(), key=itemgetter(0)):
        yield split, map(itemgetter(1), same)


def records_of(texts: Iterable[str], multi_line: bool = True) -> Iterator[list[str]]:
    if multi_line:
        return filter(None, csv.reader(texts))
    return (record for text in texts if text.strip() for record in csv.reader([text]))


def closing(texts: Iterator[str]) -> tuple[list[str], bool]:
    """The first of some lines that begin inside a quoted cell, up to the end of its record, and whether that was found."""
    taken = []

    def marked() -> Iterator[str]:
        yield '"'
        for text in texts:
            taken.append(text)
            yield text
        yield END

    ended = END not in next(csv.reader(marked()))[-1]
    return taken, ended


def ends_open(texts: list[str], inside: bool) -> bool:
    """Whether lines end inside a quoted cell, if they begin ``inside`` one or with a new record."""
    if inside:
        texts = list(dropwhile(lambda text: '"' not in text, texts))
        if not texts:
            return True
    last = deque(csv.reader(chain(['"'] if inside else [], texts, [END])), maxlen=1)
    return last[0] != [END]


class Split(NamedTuple):
    """What the lines of a part of a large file need from its other parts."""

    header: list[str]
    inside: bool = False  # begins inside a quoted cell, whose record belongs to an earlier part
    rest: Sequence[str] = ()  # the lines that end its last record


def find_splits(lines: DataFrame, multi_line: bool) -> dict[tuple[str, int], Split]:
    """The parts of those files that are read by several tasks.

    Each part tells how it ends for both ways in which it may begin, so all parts are looked at together. Then the
    lines of records that go on in another part are fetched.
    """
    lines = lines.where("part")

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(sys.maxsize)
        for (file, start), parts in by_split(batches):
            header, after, held = None, [False, True], []
            for part in parts:
                texts = list(texts_of(part))
                if start == 0 and header is None:
                    held += texts
                    firsts = list(islice(records_of([*held, END], multi_line), 2))
                    header = firsts[0] if len(firsts) == 2 else None
                if multi_line:
                    known = {inside: ends_open(texts, inside) for inside in set(after)}
                    after = [known[inside] for inside in after]
            yield pa.RecordBatch.from_pylist(
                [{"file": file, "start": start, "header": header or [], "closed": after[0], "open": after[1]}], ENDS
            )

    found = lines.mapInArrow(ends, "file string, start long, header array<string>, closed boolean, open boolean").collect()
    splits, inside = {}, False
    for row in sorted(found, key=lambda row: (row.file, row.start)):
        if row.start == 0:
            header, inside = plain_header(row.header), False
        splits[row.file, row.start] = Split(header, multi_line and inside)
        inside = row.open if inside else row.closed
    cut = {split for split, known in splits.items() if known.inside}
    if not cut:
        return splits

    def firsts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(sys.maxsize)
        for (file, start), parts in by_split(batches):
            if (file, start) in cut:
                texts, ended = closing(text for part in parts for text in texts_of(part))
                yield pa.RecordBatch.from_pylist([{"file": file, "start": start, "texts": texts, "ended": ended}], FIRSTS)

    rests = {(row.file, row.start): row for row in lines.mapInArrow(firsts, "file string, start long, texts array<string>, ended boolean").collect()}
    rest: list[str] = []
    for split in sorted(splits, reverse=True):
        known, first = splits[split], rests.get(split)
        whole = first is not None and not first.ended
        splits[split] = known._replace(rest=[] if whole else rest)
        rest = [] if first is None else first.texts + (rest if whole else [])
    return splits


def plain_header(cells: Sequence[str]) -> list[str]:
    return [cells[0].removeprefix("\ufeff"), *cells[1:]] if cells else []


def headed(
    batches: Iterator[pa.RecordBatch], splits: Mapping[tuple[str, int], Split], multi_line: bool = True
) -> Iterator[tuple[str, int, list[str], range, list[tuple]]]:
    """Runs of records of one file: its name, the start of their split, the header, their numbers and their cells by column.

    The header is the first record of a file, which gives a run without records. Columns end with the longest record;
    shorter ones have None there. Numbers increase along a file.
    """
    csv.field_size_limit(sys.maxsize)
    number = TaskContext.get().partitionId() << 33
    for (file, start), parts in by_split(batches):
        first = next(parts)
        name, known = first.column("name")[0].as_py(), splits.get((file, start), Split([]))
        texts = (text for part in chain([first], parts) for text in texts_of(part))
        if known.inside:
            closing(texts)
        records, header = records_of(chain(texts, known.rest), multi_line), known.header
        if start == 0:
            header = plain_header(next(records, []))
            if header:
                yield name, start, header, range(0), []
        while run := list(islice(records, RUN)):
            yield name, start, header, range(number, number + len(run)), list(zip_longest(*run))
            number += len(run)


def read_csv_logs(
    spark: SparkSession,
    folder: str,
    columns: Sequence[str] = LOG_COLUMNS,
    dataset_pattern: str = DATASET_PATTERN,
    multi_line: bool = True,
    absent: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read every ``.csv`` file of ``folder`` as log lines.

    Returns ``dataset_id`` (from the file name through ``dataset_pattern``), the log
    columns as text, and ``line_seq``, which increases along each file's lines.
    Workbook files in the folder are accepted but left to :mod:`workbooks`.

    Columns are found by their exact names in each file's header, wherever they stand; others are
    left out. A column that a file lacks is null, or what ``absent`` says for it.

    With ``multi_line`` (the default) quoted line breaks stay inside their cell. With
    ``multi_line=False`` every line is a record of its own, whatever its quotes, and
    an extra ``split_start`` column (the byte offset of the line's split) orders lines
    together with ``line_seq``.
    """
    files = csv_files(spark, folder)
    if not files:
        fields = ", ".join(f"`{c}` string" for c in columns)
        return spark.createDataFrame([], f"dataset_id long, {fields}").withColumn("line_seq", F.lit(0).cast("long"))
    ship_package(spark)
    texts = read_lines(spark, folder)
    splits, instead, wanted = find_splits(texts, multi_line), dict(absent or {}), list(columns)

    def named_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, start, header, numbers, columns in headed(batches, splits, multi_line):
            if not numbers:
                continue
            out = {"name": pa.array([file] * len(numbers)), "split_start": pa.array([start] * len(numbers)), "line_seq": pa.array(numbers)}
            for name in wanted:
                place = header.index(name) if name in header else None
                missing = [instead.get(name) if place is None else None] * len(numbers)
                out[name] = pa.array(columns[place] if place is not None and place < len(columns) else missing, pa.string())
            yield pa.RecordBatch.from_arrays(list(out.values()), names=list(out))

    fields = ", ".join(f"`{c}` string" for c in wanted)
    lines = texts.mapInArrow(named_cells, f"name string, split_start long, line_seq long, {fields}")
    return lines.select(
        F.regexp_extract("name", dataset_pattern, 1).cast("long").alias("dataset_id"),
        *[null_tokens_to_null(c).alias(c) for c in wanted],
        *([] if multi_line else ["split_start"]),
        "line_seq",
    )


def read_csv_values(spark: SparkSession, folder: str, dataset_pattern: str = DATASET_PATTERN) -> DataFrame:
    """The values of every column of the ``.csv`` files of ``folder``, whatever their headers.

    Columns: ``dataset_id``, ``position`` (from 1), ``name``, ``value`` (null for an empty cell or a null token) and
    ``n``, how many lines have it; a value may come several times. Each file's header gives one more row for each column,
    without a value and with ``n`` 0, so that a file without lines still shows its columns. Cells beyond the header are left out.
    """
    files, kinds = csv_files(spark, folder), "name string, position long, column string, value string, n long"

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("name", pa.string()), ("position", pa.int64()), ("column", pa.string()), ("value", pa.string()), ("n", pa.int64())])
        for file, _, header, numbers, columns in headed(batches, splits):
            found = []
            for i, (name, cells) in enumerate(zip_longest(header, columns[: len(header)]), 1):
                values = pa.array(cells if cells else [None] * max(1, len(numbers)), pa.string()).value_counts()
                n = values.field("counts") if numbers else pa.array([0])
                same = [pa.array([x] * len(values), kind) for x, kind in ((file, pa.string()), (i, pa.int64()), (name, pa.string()))]
                found.append(pa.RecordBatch.from_arrays([*same, values.field("values"), n], schema=schema))
            yield from pa.Table.from_batches(found, schema).combine_chunks().to_batches()

    if files:
        ship_package(spark)
        lines = read_lines(spark, folder)
        splits = find_splits(lines, multi_line=True)
        values = lines.mapInArrow(counted, kinds)
    else:
        values = spark.createDataFrame([], kinds)
    return values.select(
        F.regexp_extract("name", dataset_pattern, 1).cast("long").alias("dataset_id"),
        "position",
        F.col("column").alias("name"),
        null_tokens_to_null("value").alias("value"),
        "n",
    )


def write_csv_logs(log: DataFrame, folder: str, columns: Sequence[str] = LOG_COLUMNS) -> None:
    """Write the log columns as headed UTF-8 CSV, one folder per ``dataset_id``.

    Every cell is quoted and white space is kept, so commas, quotes, line breaks and
    edge spaces survive; null is written as an empty, unquoted cell and ``''`` as
    ``""``. No order or sequence column is written. Rows are rebalanced by dataset so
    each folder gets a few well-sized files (large datasets split over several tasks).
    """
    (
        log.select("dataset_id", *columns)
        .hint("rebalance", "dataset_id")
        .write.mode("errorifexists")
        .partitionBy("dataset_id")
        .option("header", True)
        .option("quoteAll", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(folder)
    )


def read_exported_logs(spark: SparkSession, folder: str, columns: Sequence[str] = LOG_COLUMNS) -> DataFrame:
    """Read a folder written by :func:`write_csv_logs` back as text rows."""
    schema = T.StructType(
        [T.StructField(c, T.StringType()) for c in columns] + [T.StructField("dataset_id", T.LongType())]
    )
    return (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema(schema)
        .csv(folder)
        .select("dataset_id", *columns)
    )
