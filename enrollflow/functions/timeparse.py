"""Lenient, zone-free timestamp parsing and calendar helpers.

Uploaded logs mix formats file by file and even line by line, so every value is parsed
on its own. Components are pulled out with regular expressions and assembled with
``try_make_timestamp_ntz``: no session time zone is involved, and an impossible date
(month 13, 30 February) comes back as null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from enrollflow.functions.text import col_, strip_ws

# Texts of a time cell that mean it is empty.
BLANK_TIMES = ("NA", "N/A", "null", "None", "nan", "NaN")

# yyyy-MM-dd, optionally followed by ' ' or 'T' and HH:mm:ss[.fraction]
_ISO = r"^\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)?$"
# a/b/yyyy, optionally followed by HH:mm; month-first unless a > 12
_SLASHED = r"^\d{1,2}/\d{1,2}/\d{4}(?: \d{2}:\d{2})?$"

WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def _part(parts: Column, i: int) -> Column:
    """The i-th (0-based) piece of a split, null when absent."""
    return F.try_element_at(parts, F.lit(i + 1))


def _int_or(c: Column, default: int) -> Column:
    return F.coalesce(c.cast("int"), F.lit(default))


def _seconds(sec: Column, frac: Column) -> Column:
    whole = F.coalesce(sec, F.lit("0"))
    micros = F.coalesce(F.substring(frac, 1, 6), F.lit("0"))
    return F.concat(whole, F.lit("."), micros).cast("decimal(16,6)")


def is_blank_timestamp(raw: Column | str) -> Column:
    """Null, white space only, or one of :data:`BLANK_TIMES`: such lines carry no time at all."""
    raw = col_(raw)
    return raw.isNull() | (strip_ws(raw) == "") | raw.isin(*BLANK_TIMES)


def parse_log_timestamp(raw: Column | str) -> Column:
    """Parse one log timestamp text to ``timestamp_ntz``; null when unreadable.

    Accepted: ``yyyy-MM-dd[ HH:mm:ss[.ffffff]]`` with ' ' or 'T' between date and
    time, and ``a/b/yyyy[ HH:mm]`` read month-first when ``a <= 12``, else
    day-first.
    """
    s = strip_ws(raw)
    # The full-match patterns guarantee the layout, so one split yields the fields.
    p = F.split(s, r"[-T:. ]")
    iso = F.try_make_timestamp_ntz(
        _part(p, 0).cast("int"),
        _part(p, 1).cast("int"),
        _part(p, 2).cast("int"),
        _int_or(_part(p, 3), 0),
        _int_or(_part(p, 4), 0),
        _seconds(_part(p, 5), _part(p, 6)),
    )
    q = F.split(s, r"[/:]|\s+")
    a = _part(q, 0).cast("int")
    b = _part(q, 1).cast("int")
    slashed = F.try_make_timestamp_ntz(
        _part(q, 2).cast("int"),
        F.when(a <= 12, a).otherwise(b),
        F.when(a <= 12, b).otherwise(a),
        _int_or(_part(q, 3), 0),
        _int_or(_part(q, 4), 0),
        F.lit(0).cast("decimal(16,6)"),
    )
    return (
        # The cast reads nearly all of them, many times faster; the rest is for a second 60.
        F.when(s.rlike(_ISO), F.coalesce(s.try_cast("timestamp_ntz"), iso))
        .when(s.rlike(_SLASHED), slashed)
        .otherwise(F.lit(None).cast("timestamp_ntz"))
    )


def weekday_order(ts: Column | str) -> Column:
    """0 for Monday through 6 for Sunday."""
    return F.weekday(col_(ts)).cast("long")


def weekday_name(ts: Column | str) -> Column:
    return F.date_format(col_(ts), "EEEE")


def hour_of(ts: Column | str) -> Column:
    return F.hour(col_(ts)).cast("long")


def month_of(ts: Column | str) -> Column:
    return F.date_format(col_(ts), "yyyy-MM")


def hour_label(hour: Column | str) -> Column:
    """'HH:00' with two digits."""
    return F.format_string("%02d:00", col_(hour).cast("int"))


def hour_range_label(hour: Column | str) -> Column:
    """'HH:00 - KK:00' with KK = HH + 1, so hour 23 reads '23:00 - 24:00'."""
    h = col_(hour).cast("int")
    return F.format_string("%02d:00 - %02d:00", h, h + F.lit(1))


def day_start(text: str) -> str:
    """Lower bound of a date filter: a bare date means its midnight."""
    return f"{text} 00:00:00" if len(text) == 10 else text


def day_end(text: str) -> str:
    """Upper bound of a date filter: a bare date means 23:59:59.000000 of that day."""
    return f"{text} 23:59:59" if len(text) == 10 else text
