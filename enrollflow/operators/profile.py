"""Profiles of uploaded logs: sizes, missing cells, duplicates, per-column statistics.

A missing cell is null or exactly '' (white space is a value). Duplicates compare all
profiled columns with nulls equal, which ``groupBy`` does natively. Lines are spread by
their values before they are counted, so a task holds the distinct lines of its own
share only, however many lines a well compressed file has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enrollflow.functions.text import is_missing
from enrollflow.sources.tables import LOG_COLUMNS


def profile_summary(log: DataFrame, columns: Sequence[str] = LOG_COLUMNS) -> DataFrame:
    """Rows, columns and missing cells per dataset."""
    missing = sum((F.count_if(is_missing(c)) for c in columns), F.lit(0).cast("long"))
    return log.groupBy("dataset_id").agg(
        F.count("*").alias("row_count"),
        F.lit(len(columns)).cast("long").alias("col_count"),
        missing.alias("missing_count"),
    )


def duplicate_count(log: DataFrame, columns: Sequence[str] = LOG_COLUMNS) -> DataFrame:
    """Lines equal (nulls equal) to an earlier line of the same dataset."""
    copies = log.repartition("dataset_id", *columns).groupBy("dataset_id", *columns).agg(F.count("*").alias("n"))
    return copies.groupBy("dataset_id").agg((F.sum("n") - F.count("*")).alias("duplicate_count"))


def column_value_stats(log: DataFrame, columns: Sequence[str] = LOG_COLUMNS) -> DataFrame:
    """Per dataset and column: lines, missing cells and exact distinct non-null values.

    Distinct values are found with a shuffle on (dataset, column, value) after a
    partial aggregate, so no task ever holds a whole column of a dataset.
    """
    cells = log.select(
        "dataset_id",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i + 1).cast("long").alias("position"),
                        F.lit(c).alias("name"),
                        F.col(c).cast("string").alias("value"),
                    )
                    for i, c in enumerate(columns)
                ]
            )
        ).alias("cell"),
    ).select("dataset_id", "cell.position", "cell.name", "cell.value")
    per_value = cells.groupBy("dataset_id", "position", "name", "value").agg(
        F.count("*").alias("n"), F.count_if(is_missing("value")).alias("m")
    )
    return per_value.groupBy("dataset_id", "position", "name").agg(
        F.sum("n").alias("lines"), F.sum("m").alias("missing_count"), F.count("value").alias("unique_count")
    )


def profile_columns(log: DataFrame, columns: Sequence[str] = LOG_COLUMNS, with_lines: bool = False) -> DataFrame:
    """Type name, missing count and exact distinct count per dataset and column (and
    the dataset's line count, with ``with_lines``)."""
    types = {f.name: f.dataType.simpleString() for f in log.schema.fields}
    type_map = F.create_map(*[x for c in columns for x in (F.lit(c), F.lit(types.get(c, "string")))])
    extra = [F.col("lines").cast("long").alias("lines")] if with_lines else []
    return column_value_stats(log, columns).select(
        "dataset_id",
        "position",
        "name",
        type_map[F.col("name")].alias("type"),
        F.col("missing_count").cast("long").alias("missing_count"),
        F.col("unique_count").cast("long").alias("unique_count"),
        *extra,
    )


WHOLE_NUMBER = r"^[+-]?[0-9]+$"
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def profile_values(values: DataFrame) -> DataFrame:
    """Inferred type, missing cells and distinct values of every column of any log.

    ``values`` has ``dataset_id``, ``position``, ``name``, ``value`` (null: missing) and ``n``, the lines that hold it.
    A column is ``bigint`` if all its cells are whole numbers, ``double`` if those that aren't missing are numbers
    or all are missing, ``boolean`` if all are True or False, else ``string``. Numbers are told apart by value, text exactly.

    What decides the type is found for each distinct value and added up, so that no task holds a whole column.
    """
    text = F.col("value")
    digits = F.regexp_replace(text, "^[+-]?0*", "")
    whole = F.when(digits == "", "0").otherwise(F.concat(F.when(text.startswith("-"), "-").otherwise(""), digits))
    distinct = (
        values.groupBy("dataset_id", "position", "name", "value")
        .agg(F.sum("n").alias("n"))
        .withColumn("whole", F.when(text.rlike(WHOLE_NUMBER), whole))
        .withColumn("number", F.when(text.rlike(NUMBER), text.try_cast("double")))
    )
    found = distinct.groupBy("dataset_id", "position", "name").agg(
        F.sum("n").alias("lines"),
        F.coalesce(F.sum(F.when(text.isNull(), F.col("n"))), F.lit(0)).alias("missing_count"),
        F.count("value").alias("texts"),
        F.count_if(text.isNotNull() & F.col("whole").isNull()).alias("not_whole"),
        F.count_if(text.isNotNull() & F.col("number").isNull()).alias("not_number"),
        F.count_if(text.isNotNull() & ~text.isin("True", "False")).alias("not_boolean"),
        F.count_distinct("whole").alias("wholes"),
        F.count_distinct("number").alias("numbers"),
    )
    full = (F.col("missing_count") == 0) & (F.col("lines") > 0)
    kind = (
        F.when(full & (F.col("not_whole") == 0), "bigint")
        .when((F.col("lines") > 0) & (F.col("not_number") == 0), "double")
        .when(full & (F.col("not_boolean") == 0), "boolean")
        .otherwise("string")
    )
    unique = F.when(kind == "bigint", F.col("wholes")).when(kind == "double", F.col("numbers")).otherwise(F.col("texts"))
    return found.select("dataset_id", "position", "name", kind.alias("type"), "missing_count", unique.alias("unique_count"))


def approx_profile_columns(log: DataFrame, columns: Sequence[str] = LOG_COLUMNS, lg_k: int = 14) -> DataFrame:
    """Exact missing counts and sketch-based distinct counts per dataset and column.

    Each task builds one HLL sketch per column of a dataset from its log lines, and only
    sketches are shuffled; small cardinalities are counted exactly by the sketch's coupon
    list. The relative error at ``lg_k = 14`` is below one percent.
    """

    def stats(column: str) -> Column:
        # The sketch ignores empty strings, so every value gets a one-letter prefix
        # (null stays null and is not counted, '' becomes countable).
        sketch = F.hll_sketch_agg(F.concat(F.lit("v"), F.col(column).cast("string")), lg_k)
        return F.struct(
            F.lit(column).alias("name"),
            F.count_if(is_missing(column)).alias("missing_count"),
            F.hll_sketch_estimate(sketch).alias("approx_unique_count"),
        )

    wide = log.groupBy("dataset_id").agg(*[stats(c).alias(c) for c in columns])
    return wide.select("dataset_id", F.inline(F.array(*columns)))


def preview_rows(log: DataFrame, n: int = 10, order_col: str = "event_seq") -> DataFrame:
    """The first ``n`` lines of each dataset by source order.

    A window with a row-number limit lets Spark keep only the top ``n`` per partition
    before the shuffle (group limit pushdown), so a huge dataset is not gathered.
    """
    first = Window.partitionBy("dataset_id").orderBy(order_col)
    return log.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= n).drop("_r")


def dataset_registry(uploads: DataFrame, log: DataFrame, events: DataFrame) -> DataFrame:
    """Uploads with their sizes: lines of the log that waits for ingest, else stored events.

    The number of columns is known only while the log is held.
    """
    lines = log.groupBy("dataset_id").agg(F.count("*").alias("_lines"))
    stored = events.groupBy("dataset_id").agg(F.count("*").alias("_stored"))
    return (
        uploads.join(lines, "dataset_id", "left")
        .join(stored, "dataset_id", "left")
        .select(
            "owner_id", "dataset_id", "filename", "uploaded_at",
            F.coalesce("_lines", "_stored", F.lit(0)).alias("row_count"),
            F.when(F.col("_lines").isNotNull(), len(LOG_COLUMNS)).cast("long").alias("col_count"),
            "is_active",
        )
    )
