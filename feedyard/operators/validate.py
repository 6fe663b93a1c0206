"""Record validation: required fields, strict dates, future dates and duplicate claims.

Every rule runs on every record (no short circuit) and contributes messages in a fixed
order: required fields in rule-set order, then date fields in rule-set order, then the
duplicate message. A record is valid when its message list is empty.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedyard.functions.dates import parse_feed_timestamp
from feedyard.functions.text import is_blank
from feedyard.operators.ranking import rank_within_groups

DUPLICATE_KEY = ("publication_name", "article_id")
RECORD_ORDER = ("path", "record_pos")
# The records of one key are joined with its first copy in this many parts, so that a key
# that holds much of all records isn't left to one task.
KEY_PARTS = 16


@dataclass(frozen=True)
class RuleSet:
    """Required fields and date fields of one named rule set, in message order."""

    name: str
    required: tuple[str, ...]
    dates: tuple[str, ...]

    @classmethod
    def from_table(cls, validation_rules: DataFrame, name: str) -> "RuleSet":
        fields = validation_rules.filter(F.col("rule_set") == name).groupBy("kind", "field_name").agg(F.min("position").alias("position"))
        rows = sorted(fields.collect(), key=lambda r: (r.position, r.field_name))  # a row for each field of an article
        if not rows:
            raise ValueError(f"unknown rule set: {name}")

        def ordered(kind: str) -> tuple[str, ...]:
            return tuple(r.field_name for r in rows if r.kind == kind)

        return cls(name, ordered("required"), ordered("date"))


def as_of_literal(as_of: dt.datetime | str) -> Column:
    value = as_of if isinstance(as_of, dt.datetime) else dt.datetime.fromisoformat(str(as_of))
    return F.lit(value).cast("timestamp_ntz")


def required_messages(rules: RuleSet) -> list[Column]:
    """``<field> is missing`` for each required field that is null or empty."""
    return [F.when(is_blank(f), F.lit(f"{f} is missing")) for f in rules.required]


def _ts_col(field: str) -> str:
    return f"_ts_{field}"


def date_messages(rules: RuleSet, as_of: dt.datetime | str) -> list[Column]:
    """Per date field: invalid layout, or after ``as_of``; never both, nothing for empty.

    Expects the parsed timestamp of each date field in ``_ts_<field>`` (see
    :func:`field_errors`), so each date is parsed once.
    """
    cutoff = as_of_literal(as_of)
    out = []
    for f in rules.dates:
        ts = F.col(_ts_col(f))
        out.append(
            F.when(is_blank(f), F.lit(None).cast("string"))
            .when(ts.isNull(), F.lit(f"{f} has invalid format"))
            .when(ts > cutoff, F.lit(f"{f} cannot be in the future"))
        )
    return out


def duplicate_message(key: Sequence[str] = DUPLICATE_KEY) -> Column:
    pub, aid = key
    return F.concat(
        F.lit(f"Duplicate {aid} '"), F.col(aid), F.lit(f"' for publication '"), F.col(pub), F.lit("'")
    )


def with_first_copy(
    records: DataFrame,
    key: Sequence[str] = DUPLICATE_KEY,
    order: Sequence[str] = RECORD_ORDER,
    scope: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Add ``first_copy``: the ``order`` and ``carry`` columns of the first record with the same key.

    Null where the key is used once, or a part of it is null or empty.
    Skew-safe: the first copy is a ``min`` aggregate (combined map-side, so a hot key costs
    one row per task), joined back on the key and a part of it that the record's place
    decides. Only repeated keys are copied to all parts.
    """
    has_key = F.lit(True)
    for c in key:
        has_key = has_key & ~is_blank(c)
    firsts = (
        records.filter(has_key)
        .groupBy(*scope, *key)
        .agg(F.min(F.struct(*order, *carry)).alias("first_copy"), F.count(F.lit(1)).alias("_copies"))
        .filter(F.col("_copies") > 1)
        .drop("_copies")
        .withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(KEY_PARTS - 1))))
    )
    part = F.pmod(F.xxhash64(*order), F.lit(KEY_PARTS)).cast("int")
    return records.withColumn("_part", part).join(firsts, [*scope, *key, "_part"], "left").drop("_part")


def is_later_copy(order: Sequence[str] = RECORD_ORDER) -> Column:
    """Whether a record of :func:`with_first_copy` repeats a key whose first copy came earlier."""
    first = F.struct(*[F.col("first_copy")[c].alias(c) for c in order])
    return F.col("first_copy").isNotNull() & (F.struct(*order) != first)


def first_copy_claims(
    records: DataFrame,
    key: Sequence[str] = DUPLICATE_KEY,
    order: Sequence[str] = RECORD_ORDER,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Add ``is_repeat``: the record repeats a key whose first copy came earlier.

    The first copy in ``order`` claims the key whether or not it is valid otherwise.
    Records with a null or empty key part never count.
    """
    return with_first_copy(records, key, order, scope).withColumn("is_repeat", is_later_copy(order)).drop("first_copy")


def field_errors(records: DataFrame, rules: RuleSet, as_of: dt.datetime | str) -> DataFrame:
    """Add ``errors``: the messages of the rules on single fields, in rule order."""
    checked = records.withColumns({_ts_col(f): parse_feed_timestamp(f) for f in rules.dates})
    messages = F.array(*required_messages(rules), *date_messages(rules, as_of)).cast("array<string>")
    return checked.withColumn("errors", F.array_compact(messages)).drop(*[_ts_col(f) for f in rules.dates])


def collect_errors(
    records: DataFrame,
    rules: RuleSet,
    as_of: dt.datetime | str,
    key: Sequence[str] = DUPLICATE_KEY,
    order: Sequence[str] = RECORD_ORDER,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Add ``errors``: every rule's messages in rule order; an empty array means valid.

    The rules on single fields run before records are joined with the first copies of their
    keys, so the join moves only the columns that the caller reads.
    """
    claimed = first_copy_claims(field_errors(records, rules, as_of), key, order, scope)
    errors = F.when(F.col("is_repeat"), F.array_append("errors", duplicate_message(key))).otherwise(F.col("errors"))
    return claimed.withColumn("errors", errors).drop("is_repeat")


def required_fields(records: DataFrame, rules: RuleSet) -> DataFrame:
    """Add ``errors``: the missing-field messages alone (empty array when none)."""
    return records.withColumn("errors", F.array_compact(F.array(*required_messages(rules))))


def date_format(records: DataFrame, field: str = "published_date") -> DataFrame:
    """Records with a non-empty date, with ``valid`` for the strict date-time layout."""
    return records.filter(~is_blank(field)).withColumn("valid", parse_feed_timestamp(field).isNotNull())


def future_date(records: DataFrame, as_of: dt.datetime | str, field: str = "published_date") -> DataFrame:
    """Records with a valid date, with ``published_at`` and ``is_future`` (after ``as_of``)."""
    ts = parse_feed_timestamp(field)
    return (
        records.withColumn("published_at", ts)
        .filter(F.col("published_at").isNotNull())
        .withColumn("is_future", F.col("published_at") > as_of_literal(as_of))
    )


def duplicate_articles(
    records: DataFrame,
    key: Sequence[str] = DUPLICATE_KEY,
    order: Sequence[str] = RECORD_ORDER,
) -> DataFrame:
    """Keyed records with ``occurrence`` (rank in their key group) and the repeat message.

    The rank is computed with :func:`rank_within_groups`, so a key repeated across a large
    share of all records is still ranked by many tasks.
    """
    keyed = records
    for c in key:
        keyed = keyed.filter(~is_blank(c))
    ranked = rank_within_groups(keyed, list(key), list(order), "occurrence")
    return ranked.withColumn(
        "message", F.when(F.col("occurrence") > 1, duplicate_message(key))
    )
