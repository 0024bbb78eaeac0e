"""Text expressions with the exact semantics the log analyses need.

Spark's look-alike built-ins differ in small ways: ``trim`` removes only spaces while
log cleaning must strip all Unicode white space, and ``initcap`` starts words only after
spaces, while titles start a word after any character that is not a cased letter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cells a spreadsheet-style CSV reader turns into nulls: the empty cell and these
# tokens, matched exactly (no trimming, case-sensitive).
CSV_NULL_TOKENS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Characters Python's str.strip() removes: ASCII controls \t \n \v \f \r, the file,
# group, record and unit separators, space, NEL, no-break space, and the Unicode space
# separators, line and paragraph separators.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_CASED = r"\p{Lu}\p{Ll}\p{Lt}"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space exactly as Python's ``str.strip()``."""
    return F.trim(col_(c), F.lit(WHITE_SPACE))


def is_blank(c: Column | str) -> Column:
    """True when the value is null or only white space."""
    c = col_(c)
    return c.isNull() | (strip_ws(c) == "")


def is_missing(c: Column | str) -> Column:
    """Profile notion of a missing cell: null or exactly ''. White space is a value."""
    c = col_(c)
    return c.isNull() | (c == "")


def null_tokens_to_null(c: Column | str, tokens: tuple[str, ...] = CSV_NULL_TOKENS) -> Column:
    """Null for an empty cell or a CSV null token, the value itself otherwise."""
    c = col_(c)
    return F.when(c.isNull() | (c == "") | c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)


def title_case(c: Column | str) -> Column:
    """Capitalise every maximal run of cased letters; leave everything else alone.

    'ui/ux design' -> 'Ui/Ux Design', "it's 3d" -> "It'S 3D". Nothing is trimmed.
    """
    c = col_(c)
    pieces = F.regexp_extract_all(c, F.lit(f"([{_CASED}]+|[^{_CASED}]+)"), 1)
    titled = F.array_join(
        F.transform(
            pieces,
            lambda p: F.when(p.rlike(f"^[{_CASED}]"), F.initcap(p)).otherwise(p),
        ),
        "",
    )
    # Plain words with spaces between them, as most titles are, need not be taken apart.
    return F.when(c.rlike(r"\A[A-Za-z ]*\z"), F.initcap(c)).otherwise(titled)


def contains_ci(haystack: Column | str, needle: Column | str) -> Column:
    """Literal, case-insensitive substring test; a null on either side never matches."""
    return F.coalesce(F.contains(F.lower(col_(haystack)), F.lower(col_(needle))), F.lit(False))
