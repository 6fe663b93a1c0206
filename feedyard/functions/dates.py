"""Strict publication-date parsing as column expressions.

Feeds carry dates as text in ``%Y-%m-%d %H:%M:%S`` layout, where every part but the
year may have one or two digits (``2025-3-7 9:5:0`` is fine), the day may also be a space
and one digit, and the date and time are separated by one or more whitespace characters.
Spark's datetime patterns are either too strict (``yyyy-MM-dd``) or too loose
(``yyyy-M-d`` also takes ``0000`` and ``+12026``), so the layout is checked with a
regular expression and the six parts go to ``try_make_timestamp_ntz``, which returns
null for impossible dates such as 30 February.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedyard.functions.text import WHITESPACE_CLASS

DATE_TIME_PATTERN = (
    "\\A([0-9]{4})-(1[0-2]|0?[1-9])-(3[01]|[12][0-9]|0?[1-9]| [1-9])"
    f"{WHITESPACE_CLASS}+"
    "(2[0-3]|[01]?[0-9]):([0-5]?[0-9]):([0-5]?[0-9])\\z"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_feed_timestamp(c: Column | str) -> Column:
    """The text as a naive timestamp, or null when it is not a valid feed date-time."""
    text = _col(c)
    parts = [F.regexp_extract(text, DATE_TIME_PATTERN, i) for i in range(1, 7)]
    day = F.trim(parts[2])
    made = F.try_make_timestamp_ntz(
        parts[0].cast("int"),
        parts[1].cast("int"),
        day.cast("int"),
        parts[3].cast("int"),
        parts[4].cast("int"),
        parts[5].cast("int"),
    )
    # year 0000 is not a date; try_make_timestamp_ntz would accept it as 1 BC
    ok = text.rlike(DATE_TIME_PATTERN) & (parts[0] != F.lit("0000"))
    return F.when(ok, made)
