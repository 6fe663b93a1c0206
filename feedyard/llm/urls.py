"""URL filters: rules on hosts and paths, and a weighted vocabulary for all other URLs."""

from __future__ import annotations

import csv
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from importlib.resources import files
from importlib.resources.abc import Traversable

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedyard.runtime import ship_library

#: A URL is blocked if the weights of its different terms add up to this. A term with this weight is strict.
BLOCKING_WEIGHT = 10


def read_vocabulary(file: Traversable | None = None) -> dict[str, int]:
    """Terms and their weights from a CSV file with the columns ``term`` and ``weight``.

    Without a file, the library's own ``url_terms.csv``. Terms that are common in harmless URLs
    weigh little there, so that it takes three or more of them.
    """
    file = file or files("feedyard.llm").joinpath("url_terms.csv")
    with file.open(encoding="utf-8", newline="") as lines:
        return {row["term"]: int(row["weight"]) for row in csv.DictReader(lines)}


@dataclass(frozen=True)
class UrlRule:
    """Allow or block ``host``, its subdomains included, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty where there is no host part."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """The longest fitting rule as ``struct<rule, verdict>``, or null."""
    choice = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        choice = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(choice)
    return choice


def vocabulary_automaton(vocabulary: Mapping[str, int]) -> ahocorasick.Automaton:
    """An Aho-Corasick automaton of all terms, lower-cased."""
    automaton = ahocorasick.Automaton()
    for term, weight in vocabulary.items():
        automaton.add_word(term.lower(), (term.lower(), weight))
    automaton.make_automaton()
    return automaton


def count_terms(url: str | None, automaton: ahocorasick.Automaton) -> tuple[int, int, int]:
    """How many different strict and soft terms stand in a URL as whole words, and what all of them weigh.

    A word ends where a character that is no letter or digit, or the URL's end, follows.
    """
    text = (url or "").lower()
    found = {}
    for last, (term, weight) in automaton.iter(text):
        before = last - len(term)
        if (before < 0 or not text[before].isalnum()) and not text[last + 1 : last + 2].isalnum():
            found[term] = weight
    strict = sum(weight >= BLOCKING_WEIGHT for weight in found.values())
    return strict, len(found) - strict, sum(found.values())


def judge_urls(pages: DataFrame, url: str = "url", rules: Sequence[UrlRule] = (), vocabulary: Mapping[str, int] | None = None) -> DataFrame:
    """Allow or block every row of ``pages`` by its URL.

    The longest fitting rule decides. Where none fits, a URL is blocked that has a strict term
    of the ``vocabulary``, or several soft ones that together weigh as much. Null and empty URLs are
    allowed, and an empty table gives an empty result. Adds ``host``, ``path``, ``rule``,
    ``strict_terms``, ``soft_terms`` and ``verdict``, replacing columns of these names.
    """
    ship_library(pages.sparkSession)
    weights = dict(read_vocabulary() if vocabulary is None else vocabulary)

    @F.pandas_udf("strict int, soft int, weight int")
    def terms(urls: pd.Series) -> pd.DataFrame:
        automaton = vocabulary_automaton(weights)
        return pd.DataFrame([count_terms(u, automaton) for u in urls], columns=["strict", "soft", "weight"])

    added = ("host", "path", "rule", "strict_terms", "soft_terms", "verdict")
    link = F.col(f"page.`{url}`")
    judged = pages.select(F.struct("*").alias("page")).select("page", url_host(link).alias("host"), url_path(link).alias("path"), terms(link).alias("terms"))
    judged = judged.withColumn("choice", longest_rule(F.col("host"), F.col("path"), rules))
    blocked = F.col("terms.weight") >= BLOCKING_WEIGHT
    return judged.select(
        *(f"page.`{c}`" for c in pages.columns if c not in added),
        "host",
        "path",
        F.col("choice.rule").alias("rule"),
        F.col("terms.strict").alias("strict_terms"),
        F.col("terms.soft").alias("soft_terms"),
        F.coalesce(F.col("choice.verdict"), F.when(blocked, "block").otherwise("allow")).alias("verdict"),
    )
