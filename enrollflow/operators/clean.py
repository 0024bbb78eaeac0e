"""Cleaning of uploaded logs: dedup, missing-value strategies and standardisation.

Steps run in a fixed order - dedup, then the missing-value strategy, then
standardisation - so filling and title-casing can leave new duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrollflow.functions.text import is_missing, title_case
from enrollflow.sources.tables import LOG_COLUMNS

# Columns a usable line must have (where the log has them).
VITAL_COLUMNS = ("action", "user_id", "timestamp", "course_id", "course_name", "category")

# Placeholder written for a missing value, per column.
FILL_DEFAULTS = {
    "search_keyword": "unknown",
    "course_id": "C_UNKNOWN",
    "course_name": "Unknown Course",
    "category": "General",
    "user_id": "U_UNKNOWN",
    "action": "view",
}

STRATEGIES = ("drop", "fill_defaults", "fill_na")


def dedup(log: DataFrame, columns: Sequence[str] = LOG_COLUMNS, order_col: str = "event_seq") -> DataFrame:
    """Keep the first line (smallest ``order_col``) of each group of equal lines.

    All compared columns are grouping keys, so the kept line is rebuilt from the key
    and ``min(order_col)``: one aggregate, no window and no join. Lines are spread by
    their values first, as most have no copy: combining them where they are read would
    hold all lines of a well compressed file at once. Columns outside ``columns`` (other
    than ``dataset_id`` and ``order_col``) are not carried.
    """
    return log.repartition("dataset_id", *columns).groupBy("dataset_id", *columns).agg(F.min(order_col).alias(order_col)).select(
        order_col, "dataset_id", *columns
    )


def drop_missing(log: DataFrame, vital: Sequence[str] = VITAL_COLUMNS) -> DataFrame:
    """Drop lines with null or '' in any vital column present in the log."""
    present = [c for c in vital if c in log.columns]
    if not present:
        return log
    keep = F.lit(True)
    for c in present:
        keep = keep & ~is_missing(c)
    return log.where(keep)


def fill_defaults(log: DataFrame, defaults: dict[str, str] | None = None) -> DataFrame:
    """Null or '' becomes the column's placeholder; other values stay as they are."""
    defaults = FILL_DEFAULTS if defaults is None else defaults
    out = log
    for c, value in defaults.items():
        if c in out.columns:
            out = out.withColumn(c, F.when(is_missing(c), F.lit(value)).otherwise(F.col(c)))
    return out


def fill_empty(log: DataFrame, columns: Sequence[str] = LOG_COLUMNS) -> DataFrame:
    """Null becomes '' in every given column (no forward fill)."""
    out = log
    for c in columns:
        if c in out.columns:
            out = out.withColumn(c, F.coalesce(F.col(c).cast("string"), F.lit("")))
    return out


def standardize(log: DataFrame) -> DataFrame:
    """Title-case course name and category (null -> ''), lower-case the action."""
    out = log
    for c in ("course_name", "category"):
        if c in out.columns:
            out = out.withColumn(c, title_case(F.coalesce(F.col(c), F.lit(""))))
    if "action" in out.columns:
        out = out.withColumn("action", F.lower(F.coalesce(F.col("action"), F.lit(""))))
    return out


def clean_log(
    log: DataFrame,
    strategy: str | None = "drop",
    remove_duplicates: bool = True,
    standardize_text: bool = True,
    columns: Sequence[str] = LOG_COLUMNS,
) -> DataFrame:
    """Dedup, then the missing-value ``strategy``, then standardisation.

    ``strategy`` is one of ``'drop'``, ``'fill_defaults'``, ``'fill_na'`` or ``None``
    (skip); anything else is rejected.
    """
    if strategy is not None and strategy not in STRATEGIES:
        raise ValueError(f"unknown cleaning strategy {strategy!r}; use one of {STRATEGIES} or None")
    out = dedup(log, columns) if remove_duplicates else log
    if strategy == "drop":
        out = drop_missing(out)
    elif strategy == "fill_defaults":
        out = fill_defaults(out)
    elif strategy == "fill_na":
        out = fill_empty(out, columns)
    if standardize_text:
        out = standardize(out)
    return out
