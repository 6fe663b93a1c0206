"""Text column functions: whitespace cleanup and title casing.

Everything here is a ``Column -> Column`` built from Spark's own string functions, so it
runs inside whole-stage code generation with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 whitespace code points of Python's ``str.isspace``/``str.strip``, which the feed
# format treats as whitespace: U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680,
# U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000. U+200B and U+FEFF are not in it.
WHITESPACE_CLASS = (
    "[\\x{09}-\\x{0D}\\x{1C}-\\x{20}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)

# The same set as a Python string, for checks written in Python.
WHITESPACE_CHARS = "".join(
    chr(c)
    for c in [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680,
              *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)

# DuckDB (RE2) statements of strip and collapse over ``documents``, used to test them.
_RE2_WHITESPACE = "[\\t-\\r\\x{1c}-\\x{20}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"
STRIP_WHITESPACE_SQL = (
    "SELECT doc_id, regexp_replace(regexp_replace(text, '^" + _RE2_WHITESPACE + "+', ''), '"
    + _RE2_WHITESPACE + "+$', '') AS stripped FROM documents"
)
COLLAPSE_WHITESPACE_SQL = (
    "SELECT doc_id, regexp_replace(text, '" + _RE2_WHITESPACE + "+', ' ', 'g') AS collapsed FROM documents"
)

_EDGES = f"\\A{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\\z"
_RUNS = f"{WHITESPACE_CLASS}+"

# Letters with the Unicode "cased" property (lower, upper or title case).
_CASED = "\\p{IsLowercase}\\p{IsUppercase}\\p{IsTitlecase}"
_CASED_RUNS = f"[{_CASED}]+|[^{_CASED}]+"
# Unicode Case_Ignorable: marks, format characters, modifier letters and symbols, and the
# word-break MidLetter, MidNumLet and Single_Quote characters.
_CASE_IGNORABLE = (
    "[\\p{Mn}\\p{Me}\\p{Cf}\\p{Lm}\\p{Sk}'.:\\x{B7}\\x{387}\\x{5F4}\\x{2018}\\x{2019}"
    "\\x{2024}\\x{2027}\\x{FE13}\\x{FE52}\\x{FE55}\\x{FF07}\\x{FF0E}\\x{FF1A}]"
)

# Letters whose title case is several characters (sharp s, ligatures), which initcap leaves as they are.
_LONG_TITLES = {letter: letter.title() for letter in map(chr, range(0x10000)) if len(letter.title()) > 1}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Remove whitespace (the 29-character set) from both ends; inner text is unchanged."""
    return F.regexp_replace(_col(c), _EDGES, "")


def collapse_whitespace(c: Column | str) -> Column:
    """Replace every maximal whitespace run by one space; ends are not stripped."""
    return F.regexp_replace(_col(c), _RUNS, " ")


def clean_text(c: Column | str) -> Column:
    """Collapse inner whitespace runs to one space and strip both ends."""
    return F.btrim(collapse_whitespace(c), F.lit(" "))


def title_case(c: Column | str) -> Column:
    """Title-case like Python's ``str.title``.

    A cased letter is title-cased when the character before it is not a cased letter
    (or it starts the string) and lower-cased otherwise; other characters stay. The text
    is split into runs of cased and uncased characters and ``initcap`` (full case
    mapping) is applied to each cased run: ``o'neil`` -> ``O'Neil``, ``3rd`` -> ``3Rd``.

    Lower-casing ``Σ`` depends on what follows: it is final (``ς``) unless a cased letter
    comes next, possibly after case-ignorable characters such as ``.`` or ``'``. Each run
    is therefore seen together with the two runs after it.
    """
    runs = F.regexp_extract_all(_col(c), F.lit(_CASED_RUNS), 0)
    n = F.greatest(F.size(runs), F.lit(1))
    zipped = F.arrays_zip(
        runs.alias("run"), F.slice(runs, 2, n).alias("next"), F.slice(runs, 3, n).alias("after")
    )

    long_titles = F.create_map(*[F.lit(x) for pair in _LONG_TITLES.items() for x in pair])

    def fix(z: Column) -> Column:
        long_title = F.try_element_at(long_titles, F.substring(z["run"], 1, 1))
        titled = F.coalesce(F.concat(long_title, F.substr(F.lower(z["run"]), F.lit(2))), F.initcap(z["run"]))
        not_final = z["after"].isNotNull() & z["next"].rlike(f"^{_CASE_IGNORABLE}+$")
        sigma = F.when(
            titled.endswith("ς") & z["run"].endswith("Σ") & not_final, F.regexp_replace(titled, "ς$", "σ")
        ).otherwise(titled)
        return F.when(z["run"].rlike(f"^[{_CASED}]"), sigma).otherwise(z["run"])

    fixed = F.transform(zipped, fix)
    return F.when(_col(c).isNull(), F.lit(None).cast("string")).otherwise(F.array_join(fixed, ""))


def is_blank(c: Column | str) -> Column:
    """True for null or the empty string (never null itself)."""
    return F.coalesce(_col(c) == F.lit(""), F.lit(True))


def code_point_length(c: Column | str) -> Column:
    """Number of Unicode code points (``length`` counts characters, not UTF-16 units)."""
    return F.length(_col(c)).cast("bigint")


def letter_terms(c: Column | str) -> Column:
    """Maximal runs of Unicode letters, each lower-cased."""
    return F.transform(F.regexp_extract_all(_col(c), F.lit("\\p{L}+"), 0), lambda t: F.lower(t))


def word_tokens(c: Column | str) -> Column:
    """Maximal runs of non-whitespace of the lower-cased text."""
    return F.filter(F.split(F.lower(_col(c)), _RUNS), lambda w: w != F.lit(""))
