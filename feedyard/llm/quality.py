"""Quality rules as a short-circuit cascade.

Each rule's cost and the share of documents that it rejects are measured on a sample. Rules
that reject much for little work run first, and a document that one rule rejects isn't
looked at by the rest. The order changes the work, never which documents are kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Documents that costs and rejections are measured on. They only decide the order of the rules.
SAMPLE_ROWS = 2_000
#: Longer documents stay out of the sample, which the driver holds.
SAMPLE_TEXT_BYTES = 50_000

TextRule = Callable[[Column], Column]


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def characters_in(text: Column, characters: str) -> Column:
    """How many of the text's characters are among ``characters``."""
    return F.length(text) - F.length(F.translate(text, characters, ""))


def words_of(text: Column) -> Column:
    """The words of a text: runs of anything but ASCII white space."""
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, SPACES, "") != "")
    return bound(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))


def repeated_window_words(words: Column) -> Column:
    """Words in a window of three words that the text holds more than once.

    Windows are compared by 64-bit hashes. Only a text with a repeated window pays for the
    second step, which finds where the repeats are.
    """

    def windows(hashes: Column) -> Column:
        firsts = F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0)))
        return F.transform(firsts, lambda x, i: F.xxhash64(x, F.get(hashes, i + 1), F.get(hashes, i + 2)))

    def repeats(ordered: Column) -> Column:
        same = lambda window, i: F.coalesce(F.get(ordered, i)["hash"] == window["hash"], F.lit(False))
        return F.filter(ordered, lambda window, i: same(window, i + 1) | ((i > 0) & same(window, F.greatest(i - 1, F.lit(0)))))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda start, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - start, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def count(found: Column) -> Column:
        placed = F.sort_array(F.transform(found, lambda x, i: F.struct(x.alias("hash"), i.alias("place"))))
        starts = F.sort_array(F.transform(bound(placed, repeats), lambda window: window["place"]))
        return F.when(F.size(F.array_distinct(found)) < F.size(found), bound(starts, covered)).otherwise(0)

    return bound(bound(F.transform(words, lambda word: F.xxhash64(word)), windows), count)


def text_measures(text: Column) -> Column:
    """``struct<n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words>`` of a text; null counts as empty."""

    def measures(whole: Column) -> Column:
        return bound(
            words_of(whole),
            lambda words: F.struct(
                F.size(words).cast("long").alias("n_words"),
                F.length(F.translate(whole, SPACES, "")).cast("long").alias("word_chars"),
                characters_in(whole, SYMBOLS).cast("long").alias("n_symbols"),
                duplicate_lines(whole).cast("long").alias("n_dup_lines"),
                repeated_window_words(words).cast("long").alias("n_repeat_words"),
            ),
        )

    return bound(F.coalesce(text, F.lit("")), measures)


def few_words(text: Column) -> Column:
    return F.size(words_of(text)) < 50


def repetitive(text: Column) -> Column:
    return bound(words_of(text), lambda words: repeated_window_words(words) * 100 > F.size(words) * 50)


def many_symbols(text: Column) -> Column:
    """More than one symbol for ten words, as in tables, menus and mark-up left-overs."""
    return characters_in(text, SYMBOLS) * 10 > F.size(F.split(text, r"[\x20\x09-\x0D]+"))


def many_duplicate_lines(text: Column) -> Column:
    return duplicate_lines(text) * 2 > F.size(F.split(text, "\n"))


def mostly_capitals(text: Column) -> Column:
    return characters_in(text, CAPITALS) * 2 > F.length(F.translate(text, SPACES, ""))


#: A document goes if one of these holds.
QUALITY_RULES: Mapping[str, TextRule] = {
    "few_words": few_words,
    "repetitive": repetitive,
    "many_symbols": many_symbols,
    "many_duplicate_lines": many_duplicate_lines,
    "mostly_capitals": mostly_capitals,
}


def _sample(documents: DataFrame, text: str) -> DataFrame:
    """Some texts, from as few partitions as hold enough of them. They stay in the JVM."""
    spark = documents.sparkSession
    texts = documents.select(F.coalesce(text, F.lit("")).alias("text")).filter(F.octet_length("text") <= SAMPLE_TEXT_BYTES)
    return DataFrame(spark._jsparkSession.createDataFrame(texts._jdf.takeAsList(SAMPLE_ROWS), texts._jdf.schema()), spark)


def order_rules(documents: DataFrame, rules: Mapping[str, TextRule], text: str = "text") -> list[str]:
    """Rule names, most rejections per second first, as measured on at most ``SAMPLE_ROWS`` documents.

    Each rule runs twice over the same texts, and the second time counts, when its code is compiled.
    """
    sample = _sample(documents, text).cache()
    rows = sample.count()
    ranks = {}
    for name, rule in rules.items():
        rejected = sample.filter(rule(F.col("text"))).count()
        began = time.perf_counter()
        sample.filter(rule(F.col("text"))).count()
        ranks[name] = (rejected + 1) / (rows + 1) / (time.perf_counter() - began)
    sample.unpersist()
    return sorted(ranks, key=ranks.__getitem__, reverse=True)


def rejecting_rule(text: Column, rules: Mapping[str, TextRule], order: list[str]) -> Column:
    """The first rule, in the given order, that rejects the text; null if none does.

    Later rules aren't computed for a text that an earlier one rejects.
    """
    whole = F.coalesce(text, F.lit(""))
    verdict = F.lit(None).cast("string")
    for name in reversed(order):
        verdict = F.when(rules[name](whole), name).otherwise(verdict)
    return verdict


def judge_quality(documents: DataFrame, rules: Mapping[str, TextRule] = QUALITY_RULES, text: str = "text") -> DataFrame:
    """Add ``rejected_by``, the rule that rejected a document, or null if it is kept.

    Null and empty texts have no words, which the default rules reject. Repeated rows get the
    same verdict. Which rule is named can differ between runs where several hold, since the
    order depends on measured times; whether one is named can't. Replaces a column of that name.
    """
    order = order_rules(documents, rules, text)
    kept = [F.col(f"`{c}`") for c in documents.columns if c != "rejected_by"]
    return documents.select(*kept, rejecting_rule(F.col(text), rules, order).alias("rejected_by"))
