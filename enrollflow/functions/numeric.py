"""Rates, rounding and the stable hash used for placeholder course attributes.

Figures use one of two rounding rules:

* table rates (course and category tables) round ``x * 100`` half-to-even and divide
  by 100 - :func:`round_scaled`;
* single figures (KPIs, keyword rates, statistics) are the nearest 2-place decimal of
  the double's exact binary value, ties to even - :func:`round_exact`.

Spark's ``round`` and ``bround`` work on the shortest decimal form of a double and
agree with neither on a few values in a thousand, so neither is used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from enrollflow.functions.text import col_


def ratio_pct(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator * 100`` as a double, null when the denominator is 0."""
    return F.try_divide(col_(numerator).cast("double"), col_(denominator).cast("double")) * F.lit(100.0)


def rate_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Conversion percentage, 0 when there is nothing to convert."""
    return F.coalesce(ratio_pct(numerator, denominator), F.lit(0.0))


def round_scaled(c: Column | str, places: int = 2) -> Column:
    """Half-to-even rounding of ``c * 10**places``, divided back."""
    scale = float(10**places)
    return F.rint(col_(c) * F.lit(scale)) / F.lit(scale)


def round_exact(c: Column | str, places: int = 2) -> Column:
    """Nearest ``places``-decimal value of the double, ties to even.

    Java's decimal formatter rounds the exact binary value, which is the rule wanted.
    """
    pattern = "0." + "0" * places if places > 0 else "0"
    return F.when(col_(c).isNull(), F.lit(None).cast("double")).otherwise(
        F.call_function("format_number", col_(c), F.lit(pattern)).cast("double")
    )


def stable_hash32(c: Column | str) -> Column:
    """First 8 hex digits of the MD5 of the UTF-8 text, as an unsigned number."""
    return F.conv(F.substring(F.md5(col_(c).cast("binary")), 1, 8), 16, 10).cast("long")
