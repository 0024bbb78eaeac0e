"""Column expressions against plain-Python statements of the same rules."""

import datetime as dt
import re
import warnings

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from enrollflow.functions.actions import normalize_action
from enrollflow.functions.numeric import round_exact, round_scaled, stable_hash32
from enrollflow.functions.text import strip_ws, title_case
from enrollflow.functions.timeparse import hour_range_label, parse_log_timestamp
from enrollflow.operators.search import required_literal, required_literals

TITLE_ALPHABET = st.sampled_from(list("abcXYZ éÉñÑüÜ'/-.&:3_\t") + ["données", "ui", "IT'S"])


def _one_col(spark, values, typ="string"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {typ}")


def _apply(spark, values, expr, typ="string"):
    rows = _one_col(spark, values, typ).select("i", expr(F.col("v")).alias("out")).orderBy("i").collect()
    return [r["out"] for r in rows]


def test_title_case_examples(spark):
    got = _apply(spark, ["ui/ux design", "it's 3d", "données", "", None, "  MIXED case  "], title_case)
    assert got == ["Ui/Ux Design", "It'S 3D", "Données", "", None, "  Mixed Case  "]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.lists(TITLE_ALPHABET, max_size=6).map("".join), min_size=1, max_size=20))
def test_title_case_matches_python(spark, values):
    assert _apply(spark, values, title_case) == [v.title() for v in values]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=40))
def test_round_exact_matches_python_round(spark, values):
    got = _apply(spark, values, round_exact, "double")
    assert got == [round(v, 2) for v in values]


def test_round_exact_known_ties(spark):
    values = [2.675, 1.005, 0.125, 0.375, 103.2258064516129, 3.125]
    assert _apply(spark, values, round_exact, "double") == [round(v, 2) for v in values]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=5000), min_size=2, max_size=40))
def test_round_scaled_matches_numpy(spark, counts):
    rates = [c / (counts[0] + 1) * 100 for c in counts]
    got = _apply(spark, rates, round_scaled, "double")
    assert got == [float(x) for x in np.round(np.array(rates), 2)]


def test_one_in_thirty_two(spark):
    assert _apply(spark, [1 / 32 * 100], round_exact, "double") == [3.12]


def test_strip_removes_all_white_space(spark):
    assert _apply(spark, ["\t a b \n", " ", None], strip_ws) == ["a b", "", None]


def test_parse_log_timestamp_forms(spark):
    values = [
        "2026-08-04 10:11:12",
        "2026-08-04T10:11:12.123456",
        "2026-08-04",
        "08/04/2026 10:11",
        "08/04/2026",
        "13/04/2026",
        " 2026-08-04 10:11:12 ",
        "not a date",
        "2026-02-30 00:00:00",
        "13/13/2026",
        None,
    ]
    got = _apply(spark, values, parse_log_timestamp)
    assert got == [
        dt.datetime(2026, 8, 4, 10, 11, 12),
        dt.datetime(2026, 8, 4, 10, 11, 12, 123456),
        dt.datetime(2026, 8, 4),
        dt.datetime(2026, 8, 4, 10, 11),
        dt.datetime(2026, 8, 4),
        dt.datetime(2026, 4, 13),
        dt.datetime(2026, 8, 4, 10, 11, 12),
        None,
        None,
        None,
        None,
    ]


def test_normalize_action(spark):
    values = ["  CLICK ", "sign_up", "Purchase", "query", "logout", "page view", "", None, "Course_View"]
    assert _apply(spark, values, normalize_action) == [
        "view", "enroll", "enroll", "search", None, None, None, None, "view"
    ]


def test_hour_label(spark):
    assert _apply(spark, [0, 9, 23], hour_range_label, "int") == [
        "00:00 - 01:00", "09:00 - 10:00", "23:00 - 24:00"
    ]


def test_stable_hash_is_md5_prefix(spark):
    import hashlib

    ids = ["C_2040", "C101", "", "Ünïcode"]
    got = _apply(spark, ids, stable_hash32)
    assert got == [int(hashlib.md5(i.encode("utf-8")).hexdigest()[:8], 16) for i in ids]


REQUIRED_LITERAL_CASES = {
    "ml": "ml",
    "c++": "c",
    "node.js": "node",
    "(beta": "",
    "ab*c": "a",
    "abc+d": "abc",
    "a\\.net": "a.net",
    "[abc]x": "x",
    "x(ab)?yz": "yz",
    "a|b": "",
    "\\x41b": "b",
    ".\\222?": "",
    "\\d{3}-abcd": "-abcd",
    "ab{0,2}cd": "cd",
    "^py$": "py",
}


@pytest.mark.parametrize("pattern,expected", sorted(REQUIRED_LITERAL_CASES.items()))
def test_required_literal_examples(pattern, expected):
    assert required_literal(pattern) == expected


@settings(max_examples=600, deadline=None)
@given(
    st.text(alphabet="abAB.*+?()[]|{}12,\\^$-x0N", max_size=9),
    st.lists(st.text(alphabet="abAB.12-{},|x0\x12", max_size=10), min_size=1, max_size=8),
)
def test_required_literals_are_in_every_match(pattern, texts):
    try:
        with warnings.catch_warnings():
            # random patterns may contain '[[' or '--', which Python flags as future syntax
            warnings.simplefilter("ignore", FutureWarning)
            rx = re.compile(pattern, re.IGNORECASE)
    except re.error:
        return
    needs = [n.lower() for n in required_literals(pattern)]
    for t in texts:
        m = rx.search(t)
        if m is not None and needs:
            assert any(n in m.group(0).lower() for n in needs)
