"""Personal data in texts: strict rules, and boosted trees over candidates that the rules miss.

Strict rules find e-mail addresses, IP addresses, card numbers and phone numbers that are
valid in form. Loose generators then propose everything that looks alike, with overlaps.
Boosted trees learn from labelled examples how such data is written and what stands around it,
and a threshold is calibrated on examples held back from training. Candidates above it are added.
The labels don't depend on the strict rules, so that the trees can find what those miss.

All of it is column expressions and Spark's own machine learning, without Python workers.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm.quality import bound

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:int,end:int>>"
CANDIDATES = "array<struct<kind:string,start:int,end:int,features:array<double>>>"

# A match starts where a run of such characters starts, or where the last match ended.
_EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"[0-9]++(?:\.[0-9]++){3}"
_CARD = r"[0-9]++(?:[\x20-][0-9]++)*+"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_LOOSE_NUMBER = r"[+(]?[0-9][0-9().\x20-]*[0-9]"
_LOOSE_TOKEN = r"[0-9][0-9.-]*[0-9]"
_LOOSE_ADDRESS = r"(?:(?<![^\s@<>()])|\G)[^\s@<>()]++@[^\s@<>()]++"
_CONTEXT = r"(?i)(mail|tel|phone|call|fax|mobile|card|visa|account|host|server|addr|\bip\b)"

#: Ways to write personal data that the strict rules don't always confirm; # is any digit and * the
#: check digit of a card. National phone numbers, cards, also of 15 digits or beside another number,
#: and addresses with other letters in the domain.
PERSONAL_FORMS = (
    "(###) ###-####", "(###)###-####", "(###) ### ####", "###-###-####", "###.###.####", "### ### ####", "1-###-###-####", "1 (###) ###-####",
    "0## #### ####", "0### ### ####", "0#### ######", "(0##) #### ####", "0## #######", "0##-#######", "0# ## ## ## ##", "00## ### ### ####",
    "34## ###### ####*", "37## ###### ####*", "34##-######-####*", "37##-######-####*", "34############*", "37############*",
    "4##############*", "51#############*", "4### #### #### ###*", "55## #### #### ###*", "4###-####-####-###*", "52##-####-####-###*",
    "anna.k@m\N{LATIN SMALL LETTER U WITH DIAERESIS}ller.example", "info##@caf\N{LATIN SMALL LETTER E WITH ACUTE}.example",
)
#: What looks alike but is none: dates, amounts, versions, book and serial numbers, times, hosts.
OTHER_FORMS = (
    "20##-0#-1#", "19##-1#-2#", "1#.0#.20##", "20##-0#-1# 1#", "20## - 20##", "20##0#1#", "1# ### ###", "### ### ###", "#.#######", "##.########", "1#.#.####.##",
    "978-#-##-######-#", "978##########", "#######", "########", "##########", "17########", "17###########", "1##############", "9##############", "################",
    "# # # # # # # # # #", "## ## ## ## ##", "#### #### ####", "###-####", "##-#######", "####-####", "#### ####", "root@server", "git@main", "##@##",
    "##:##:##.#####", "7## #### ####", "6### ### ####", "###.########", "####.#######", "978-##-####-###-#", "979-#-###-#####-#", "##### #### ###", "## ##### #####", "978 # ## ###### #", "978-###-####-##-#", "#############", "##############", "#.#########", "#####.######", "978-###-##-####-#", "8##############",
)
#: What stands before an example, with and without words that hint at personal data.
EXAMPLE_CONTEXTS = ("", "you can call ", "phone: ", "the card is ", "write to ", "and then ", "it was (see above) ", "number ", "account ", "value=")
EXAMPLES_OF_EACH = 6
LEAST_PRECISION = 0.99
#: Arrays are folded, and texts cut, in pieces of this many values and characters, so that the time
#: for a text with many thousand spans grows with its length and not with its square.
BLOCK = 256
CHUNK = 1024


def digits_of(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """The check sum of card numbers: every second digit from the right counts double, as the sum of its digits."""

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - place + 1, F.lit(1)).cast("int")
        value = digit * F.when(place % 2 == 0, 2).otherwise(1)
        return total + F.when(value > 9, value - 9).otherwise(value)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _digits_between(text: Column, least: int, most: int) -> Column:
    return F.length(digits_of(text)).between(least, most)


def _is_ip(text: Column) -> Column:
    return F.forall(F.split(text, r"\."), lambda part: F.length(F.regexp_replace(part, "^0+", "")) <= 3) & F.forall(
        F.split(text, r"\."), lambda part: F.coalesce(F.right(part, F.lit(9)).cast("int"), F.lit(0)) <= 255
    )


def _is_card(text: Column) -> Column:
    return F.when(_digits_between(text, 16, 19), passes_luhn(digits_of(text))).otherwise(False)


STRICT: dict[str, tuple[str, str, Callable[[Column], Column]]] = {
    "email": ("@", _EMAIL, lambda match: F.lit(True)),
    "ip": (".", _IP, _is_ip),
    "card": ("", _CARD, _is_card),
    "phone": ("+", _PHONE, lambda match: _digits_between(match, 8, 15)),
}


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each place of an array of ints, what ``combine`` makes of 0 and all values before it.

    Long arrays are folded in blocks, since appending to an array copies it each time.
    """

    def fold(array: Column) -> Column:
        nothing = F.struct(F.array().cast("array<int>").alias("before"), F.lit(0).alias("all"))
        step = lambda state, value: F.struct(F.concat(state["before"], F.array(state["all"])).alias("before"), combine(state["all"], value).alias("all"))
        return F.aggregate(array, nothing, step)

    def join(blocks: Column) -> Column:
        earlier = fold(F.transform(blocks, lambda block: block["all"]))["before"]
        shifted = lambda done: F.transform(blocks, lambda block, number: F.transform(block["before"], lambda value: combine(F.get(done, number), value)))
        return F.flatten(bound(earlier, shifted))

    numbers = F.sequence(F.lit(0), F.floor(F.size(values) / BLOCK).cast("int"))
    return bound(F.transform(numbers, lambda number: fold(F.slice(values, number * BLOCK + 1, F.lit(BLOCK)))), join)


def count_below(ordered: Column, limit: Column) -> Column:
    """How many values of a sorted array are below a limit, by halving."""

    def halve(state: Column, _: Column) -> Column:
        middle = F.floor((state["low"] + state["high"]) / 2).cast("int")
        below = F.get(ordered, middle) < limit
        open_ = state["low"] < state["high"]
        return F.struct(F.when(open_ & below, middle + 1).otherwise(state["low"]).alias("low"), F.when(open_ & ~below, middle).otherwise(state["high"]).alias("high"))

    steps = F.sequence(F.lit(0), F.length(F.bin(F.size(ordered))))
    return F.aggregate(steps, F.struct(F.lit(0).alias("low"), F.size(ordered).alias("high")), halve, lambda state: state["low"])


def located(text: Column, pattern: str, element: Callable[..., Column], passes: Callable[[Column], Column], kind: str) -> Column:
    """The matches of a pattern that pass, as ``element(match, start, end, text before, text after)``.

    Matches are taken from left to right without overlaps. What lies between them gives their places.
    """

    def collect(parts: Column) -> Column:
        gaps, found = parts["gaps"], parts["found"]

        def build(places: Column) -> Column:
            def one(match: Column, number: Column) -> Column:
                start = F.get(places, number) + F.length(F.get(gaps, number))
                return F.when(passes(match), element(match, start, start + F.length(match), F.get(gaps, number), F.get(gaps, number + 1)))

            return F.filter(F.transform(found, one), lambda e: e.isNotNull())

        lengths = F.transform(found, lambda match, number: F.length(F.get(gaps, number)) + F.length(match))
        places = bound(lengths, lambda values: running(values, lambda a, b: a + b))
        return F.when(F.size(found) > 0, bound(places, build)).otherwise(F.array().cast(kind))

    return bound(F.struct(F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found")), collect)


def strict_spans(text: Column) -> Column:
    """Valid personal data by kind, then place. Texts without a kind's mark (such as ``@``) aren't searched for it."""
    none = F.array().cast(SPANS)
    spans = []
    for kind, (mark, pattern, passes) in STRICT.items():
        span = lambda match, start, end, before, after, kind=kind: F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"))
        present = text.contains(mark) & (F.lit(True) if kind == "email" else text.rlike("[0-9]"))
        spans.append(F.when(present, located(text, pattern, span, passes, SPANS)).otherwise(none))
    return F.concat(*spans)


def _candidate(match: Column, start: Column, end: Column, before: Column, after: Column) -> Column:
    """A proposed span with features of its format and of the text around it."""
    count = lambda characters: F.length(match) - F.length(F.translate(match, characters, ""))
    digits, dots = count("0123456789"), count(".")
    kind = F.when(match.contains("@"), "email").when(dots == 3, "ip").when(digits >= 13, "card").otherwise("phone")
    near = F.right(before, F.lit(24))
    first, last = F.regexp_extract(F.left(match, F.lit(16)), "[0-9]+", 0), F.regexp_extract(F.right(match, F.lit(16)), "[0-9]+$", 0)
    leading = F.coalesce(F.rpad(F.left(first, F.lit(2)), 2, "0").try_cast("int"), F.lit(0))
    features = (
        digits, F.length(match), dots, count(" "), count("-"), count("()"), match.contains("@"), F.length(F.regexp_replace(match, "[ -~]", "")),
        F.length(first), F.length(last), leading,
        near.rlike(r"\w$"), after.rlike(r"^\w"), near.rlike(_CONTEXT), near.rlike(r"[=:]\s?\W?$"),
        F.when(digits.between(13, 19), passes_luhn(digits_of(match))).otherwise(False),
    )
    return F.struct(kind.alias("kind"), start.alias("start"), end.alias("end"), F.array(*(f.cast("double") for f in features)).alias("features"))


def candidate_spans(text: Column) -> Column:
    """Everything that might be personal data. Spans of different generators overlap."""
    none = F.array().cast(CANDIDATES)
    long_enough = lambda match: F.length(digits_of(match)) >= 7
    proposed = [F.when(text.rlike("[0-9]{2}"), located(text, pattern, _candidate, long_enough, CANDIDATES)).otherwise(none) for pattern in (_LOOSE_NUMBER, _LOOSE_TOKEN)]
    proposed.append(F.when(text.contains("@"), located(text, _LOOSE_ADDRESS, _candidate, lambda match: F.lit(True), CANDIDATES)).otherwise(none))
    return F.concat(*proposed)


def tree_prediction(debug_string: str, features: Column) -> Column:
    """A fitted regression tree, as Spark prints it, as a column expression."""
    lines = iter([line.strip() for line in debug_string.splitlines() if re.match(r"\s*(If|Else|Predict)", line)])

    def node() -> Column:
        line = next(lines)
        if line.startswith("Predict"):
            return F.lit(float(line.split(":")[1]))
        feature, bound_at = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
        low = node()
        next(lines)  # the matching Else
        return F.when(features[int(feature)] <= float(bound_at), low).otherwise(node())

    return node()


def labelled_candidates(spark: SparkSession) -> DataFrame:
    """Candidates in the example texts: ``features``, ``label`` (1 for personal data) and whether their form is ``held_back``."""
    forms = [
        F.struct(F.lit(form).alias("form"), F.lit(personal).alias("personal"), F.lit(number % 2 == 1).alias("held_back"))
        for personal, forms in ((1.0, PERSONAL_FORMS), (0.0, OTHER_FORMS))
        for number, form in enumerate(forms)
    ]
    examples = spark.range(0, EXAMPLES_OF_EACH, 1, 1).select("id", F.explode(F.array(*forms)).alias("f")).select("*", F.explode(F.array(*map(F.lit, EXAMPLE_CONTEXTS))).alias("before"))
    digit = lambda place: F.pmod(F.xxhash64("id", "f.form", "before", place), F.lit(10)).cast("string")
    filled = F.array_join(F.transform(F.split("f.form", ""), lambda c, place: F.when(c == "#", digit(place)).otherwise(c)), "")
    checked = lambda value: F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.replace(value, F.lit("*"), d.cast("string"))), lambda v: passes_luhn(digits_of(v)))[0]
    value = F.when(F.col("f.form").contains("*"), checked(filled)).otherwise(filled)
    texts = examples.withColumn("value", value).withColumn("text", F.concat("before", "value", F.lit(", as agreed")))
    found = texts.select("*", F.explode(candidate_spans(F.col("text"))).alias("c"))
    whole = (F.col("c.start") == F.length("before")) & (F.col("c.end") == F.length("before") + F.length("value"))
    # An address is taken up to the next blank, with the comma.
    whole |= F.col("value").contains("@") & F.col("c.kind").eqNullSafe("email")
    return found.select("c.features", F.when(whole, F.col("f.personal")).otherwise(0.0).alias("label"), "f.form", "f.held_back")


def learn_rating(spark: SparkSession) -> Callable[[Column], Column] | None:
    """What tells personal data from other candidates by their features, learnt from labelled examples.

    Boosted trees are fitted on every second form. The other forms, which the trees have never
    seen, give the lowest threshold at which ``LEAST_PRECISION`` of what is selected is personal
    data. None if there is no such threshold.
    """
    sample = labelled_candidates(spark).withColumn("vector", array_to_vector("features")).coalesce(1).cache()
    fitted, held_back = sample.filter("not held_back"), sample.filter("held_back")
    model = GBTClassifier(featuresCol="vector", labelCol="label", maxIter=12, maxDepth=4, subsamplingRate=0.7, featureSubsetStrategy="0.5", seed=11).fit(fitted)

    def rating(features: Column) -> Column:
        trees = [tree_prediction(tree.toDebugString, features) * weight for tree, weight in zip(model.trees, model.treeWeights)]
        return 1 / (1 + F.exp(-2 * sum(trees[1:], trees[0])))

    percent = F.floor(rating(F.col("features")) * 100)
    counts = held_back.groupBy(percent.alias("percent")).agg(F.sum("label").alias("right"), F.count("*").alias("all")).collect()
    sample.unpersist()
    threshold, right, total = None, 0.0, 0
    for row in sorted(counts, key=lambda r: -r["percent"]):
        right, total = right + row["right"], total + row["all"]
        if right >= LEAST_PRECISION * total:
            threshold = row["percent"] / 100
    return None if threshold is None else lambda features: rating(features) >= threshold


def find_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add the personal data in every whole text: ``strict`` and ``spans``, replacing columns of these names.

    Both list ``kind``, ``start`` and ``end`` (code points, end exclusive), by kind and place.
    ``strict`` has what the rules confirm. ``spans`` has that and the selected candidates
    that don't overlap it. Null and empty texts have none; repeated rows are searched each.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    selected = learn_rating(documents.sparkSession)
    place = lambda s: F.struct(F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("kind_no"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))
    plain = lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))

    def both(strict: Column) -> Column:
        if selected is None:
            return F.struct(strict.alias("strict"), strict.alias("spans"))

        def add(edges: Column) -> Column:
            # A candidate is clear of all strict spans if as many end before it as start before its end.
            clear = lambda c: (F.size(strict) == 0) | (count_below(edges["ends"], c["start"] + 1) == count_below(edges["starts"], c["end"]))
            return F.transform(F.filter(candidate_spans(whole), lambda c: selected(c["features"]) & clear(c)), plain)

        starts, ends = F.transform(strict, lambda s: s["start"]), F.transform(strict, lambda s: s["end"])
        edges = F.struct(F.sort_array(starts).alias("starts"), F.sort_array(ends).alias("ends"))
        ordered = F.sort_array(F.transform(F.concat(strict, bound(edges, add)), place))
        distinct = bound(ordered, lambda spans: F.filter(spans, lambda s, number: (number == 0) | (s != F.get(spans, number - 1))))
        return F.struct(strict.alias("strict"), F.transform(distinct, plain).alias("spans"))

    kept = [F.col(f"`{c}`") for c in documents.columns if c not in ("strict", "spans")]
    return documents.select(*kept, bound(strict_spans(whole), both).alias("_found")).select(*kept, "_found.strict", "_found.spans")


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets. Of overlapping spans, the first one names the kind."""

    def cut(parts: Column) -> Column:
        chunks, ordered = parts["chunks"], parts["ordered"]

        def between(start: Column, end: Column) -> Column:
            first = F.floor(start / CHUNK).cast("int")
            near = F.slice(chunks, first + 1, F.floor(end / CHUNK).cast("int") - first + 1)
            return F.substring(F.array_join(near, ""), start - first * CHUNK + 1, end - start)

        def join(reached: Column) -> Column:
            marked = lambda s, number: F.when(
                s["start"] >= F.get(reached, number), F.concat(between(F.get(reached, number), s["start"]), F.lit("["), F.upper(s["kind"]), F.lit("]"))
            )
            rest = F.substring(text, F.array_max(F.transform(ordered, lambda s: s["end"])) + 1, F.length(text))
            return F.concat(F.array_join(F.transform(ordered, marked), ""), rest)

        return bound(bound(F.transform(ordered, lambda s: s["end"]), lambda ends: running(ends, F.greatest)), join)

    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0))
    return F.when(F.size(spans) > 0, bound(F.struct(chunks.alias("chunks"), ordered.alias("ordered")), cut)).otherwise(text)
