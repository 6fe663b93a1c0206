"""Column functions agree with the standard library on generated input.

Each example is a list of strings evaluated in one Spark job, so a few examples cover
thousands of strings.
"""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from feedyard.functions.dates import parse_feed_timestamp
from feedyard.functions.text import (
    WHITESPACE_CHARS,
    clean_text,
    collapse_whitespace,
    strip_whitespace,
    title_case,
)

# Each example is one Spark job, so examples are few and large and failures are not shrunk.
SETTINGS = settings(
    max_examples=4,
    deadline=None,
    suppress_health_check=list(HealthCheck),
    phases=(Phase.explicit, Phase.reuse, Phase.generate),
)

TEXT = st.text(
    alphabet=st.sampled_from(list(WHITESPACE_CHARS) + list("ab Zé​﻿.-'1ñ")),
    max_size=12,
)
# letters of all cases, some with a title case of several characters, plus separators and digits
NAME = st.lists(st.sampled_from(list("abcXYZéÉžŽōŌǆǅǄσΣßﬁŉ'-. 3") + ["straße"]), max_size=8).map("".join)


def _values(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(fn("v")).collect()]


@SETTINGS
@given(st.lists(TEXT, min_size=50, max_size=200))
def test_strip_is_str_strip(spark, values):
    assert _values(spark, values, strip_whitespace) == [v.strip() for v in values]


@SETTINGS
@given(st.lists(TEXT, min_size=50, max_size=200))
def test_collapse_is_whitespace_run_to_space(spark, values):
    assert _values(spark, values, collapse_whitespace) == [re.sub(r"\s+", " ", v) for v in values]


@SETTINGS
@given(st.lists(TEXT, min_size=50, max_size=200))
def test_clean_is_split_join(spark, values):
    assert _values(spark, values, clean_text) == [" ".join(v.split()) for v in values]


@SETTINGS
@given(st.lists(NAME, min_size=50, max_size=200))
def test_title_case_is_str_title(spark, values):
    assert _values(spark, values, title_case) == [v.title() for v in values]


def test_title_case_examples(spark):
    cases = {
        "o'neil": "O'Neil",
        "anne-marie LEE": "Anne-Marie Lee",
        "j.r. mcDonald": "J.R. Mcdonald",
        "3rd desk": "3Rd Desk",
        "VESNA DUNSTRASSE": "Vesna Dunstrasse",
        "žofia": "Žofia",
        "thistlestraße": "Thistlestraße",
    }
    assert _values(spark, list(cases), title_case) == list(cases.values())


def _strptime(v: str):
    try:
        return dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


DIGITS = st.text(alphabet="0123456789", min_size=1, max_size=4)
SEP = st.sampled_from(["-", ":", " ", "  ", "\t", "T", "", " ", "/"])
DATE = st.builds(
    lambda parts, seps: "".join(p + s for p, s in zip(parts, seps)),
    st.lists(DIGITS, min_size=6, max_size=6),
    st.lists(SEP, min_size=6, max_size=6),
)
PLAUSIBLE = st.builds(
    lambda y, mo, d, h, mi, s, sep: f"{y}-{mo}-{d}{sep}{h}:{mi}:{s}",
    st.sampled_from(["0000", "0001", "1999", "2024", "2999"]),
    st.sampled_from(["0", "00", "1", "01", "2", "02", "12", "13", "9"]),
    st.sampled_from(["0", "00", "1", "01", " 5", "28", "29", "30", "31", "32"]),
    st.sampled_from(["0", "00", "9", "09", "23", "24"]),
    st.sampled_from(["0", "5", "05", "59", "60"]),
    st.sampled_from(["0", "7", "07", "59", "60", "61"]),
    st.sampled_from([" ", "  ", "\t", "T", "　"]),
)


@SETTINGS
@given(st.lists(st.one_of(DATE, PLAUSIBLE), min_size=100, max_size=300))
def test_feed_timestamp_is_strptime(spark, values):
    got = _values(spark, values, parse_feed_timestamp)
    assert got == [_strptime(v) for v in values]


def test_feed_timestamp_examples(spark):
    cases = {
        "2025-3-7 9:5:0": dt.datetime(2025, 3, 7, 9, 5, 0),
        "2024-7-5 9:3:0": dt.datetime(2024, 7, 5, 9, 3, 0),
        "2025-02-30 10:00:00": None,
        "2025-01-01T10:00:00": None,
        "2025-01-01": None,
        "0000-01-01 00:00:00": None,
        "2025-01-01 10:00:00.5": None,
        "2025-01-01 10:00:00Z": None,
        "2025-01-01 24:00:00": None,
        "2025-01-01 10:00:60": None,
        "2025-01- 5 10:00:00": dt.datetime(2025, 1, 5, 10, 0, 0),
    }
    assert _values(spark, list(cases), parse_feed_timestamp) == list(cases.values())
