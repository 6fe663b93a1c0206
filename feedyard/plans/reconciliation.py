"""Checking past runs against what their parameters let them read.

A run read the files that had landed before a cutoff, and judged their records by a rule set at a
given time. Ingesting again for each run would read all files once per run. Here every file is parsed
once, and each record says from when until when a run would have accepted it:

* from its landing, until an earlier copy of its key landed, in the order of path and position;
* for runs that judged at or after its latest date;
* under the rule sets whose other rules it meets.

So a record is a point that is added at one time and taken away at another, and a run's counts are
sums over the points before its cutoffs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedyard.functions.dates import parse_feed_timestamp
from feedyard.functions.text import is_blank
from feedyard.operators.cutoffs import counts_before
from feedyard.operators.ledger import run_ledger
from feedyard.operators.validate import DUPLICATE_KEY, KEY_PARTS, RECORD_ORDER, RuleSet
from feedyard.plans.ingest import FeedRun
from feedyard.runtime import kept_table

FILES, EXTRACTED, VALID = "files", "extracted", "valid"


def accepting_rule_sets(records: DataFrame, rule_sets: list[RuleSet]) -> DataFrame:
    """Place and key of every record, and the rule sets ``accepted_by`` which it is valid from a ``date`` on.

    A set is named ``valid:<name>``; ``valid`` alone stands for no rules.
    """
    dates = {f"_ts_{f}": parse_feed_timestamp(f) for f in {f for rules in rule_sets for f in rules.dates}}
    choices = [F.struct(F.lit(VALID).alias("series"), F.lit(None).cast("timestamp_ntz").alias("date"))]
    for rules in rule_sets:
        sound = F.lit(True)
        for field in rules.required:
            sound = sound & ~is_blank(field)
        for field in rules.dates:
            sound = sound & (is_blank(field) | F.col(f"_ts_{field}").isNotNull())
        latest = F.array_max(F.array(*[F.when(~is_blank(f), F.col(f"_ts_{f}")) for f in rules.dates]).cast("array<timestamp_ntz>"))
        choices.append(F.when(sound, F.struct(F.lit(f"{VALID}:{rules.name}").alias("series"), latest.alias("date"))))
    return records.withColumns(dates).select(*RECORD_ORDER, "modified_at", *DUPLICATE_KEY, F.array_compact(F.array(*choices)).alias("accepted_by"))


def with_displacement(records: DataFrame) -> DataFrame:
    """The records that ever own their key, with ``displaced_at``: when an earlier copy landed, if one did.

    Copies are first compared within parts of a key. Those that an older copy precedes never own
    the key and go, so that a key with very many copies isn't left to one task.
    """
    keyed = ~is_blank("publication_name") & ~is_blank("article_id")
    owners = records.filter(keyed).withColumn("_part", F.pmod(F.xxhash64("path"), F.lit(KEY_PARTS)))
    for group in ([*DUPLICATE_KEY, "_part"], [*DUPLICATE_KEY]):
        earlier = Window.partitionBy(*group).orderBy(*RECORD_ORDER).rowsBetween(Window.unboundedPreceding, -1)
        owners = owners.withColumn("displaced_at", F.min("modified_at").over(earlier)).filter("displaced_at is null or modified_at < displaced_at")
    return owners.drop("_part").unionByName(records.filter(~keyed).withColumn("displaced_at", F.lit(None).cast("timestamp_ntz")))


def ledger_reconciliation(run: FeedRun, run_parameters: DataFrame, run_events: DataFrame) -> DataFrame:
    """Per run with parameters: its ledger status and records, and the files and records that it must have seen.

    ``run`` reads all landed files; its own rule set and time don't matter. A rule set that isn't
    defined has no rules.
    """
    names = [r[0] for r in run.tables.validation_rules.select("rule_set").distinct().collect()]  # configuration: a few rows
    rule_sets = [RuleSet.from_table(run.tables.validation_rules, name) for name in sorted(names)]
    records = kept_table(accepting_rule_sets(run.normalized, rule_sets), "accepted-records")

    def points(rows: DataFrame, series: str, time: str = "modified_at", date: str | None = None, change: int = 1) -> DataFrame:
        date_column = F.col(date) if date else F.lit(None).cast("timestamp_ntz")
        name = F.col("accepted.series") if series == VALID else F.lit(series)
        return rows.select(name.alias("series"), F.col(time).alias("time"), date_column.alias("date"), F.lit(change).cast("long").alias("change"))

    owners = with_displacement(records).withColumn("accepted", F.explode("accepted_by"))
    all_points = (
        points(run.feeds, FILES)
        .unionByName(points(records, EXTRACTED))
        .unionByName(points(owners, VALID, date="accepted.date"))
        .unionByName(points(owners.filter("displaced_at is not null"), VALID, "displaced_at", "accepted.date", -1))
    )
    rules = F.when(F.col("rule_set").isin(names), F.concat(F.lit(f"{VALID}:"), "rule_set")).otherwise(VALID)
    just_after = F.col("as_of") + F.expr("interval 1 microsecond")  # a date equal to the run's time isn't in the future
    questions = run_parameters.select(
        "run_id", F.explode(F.array(F.lit(FILES), F.lit(EXTRACTED), rules)).alias("series"), F.col("landed_before").alias("time_cutoff"), just_after.alias("date_cutoff")
    )
    total = lambda condition, name: F.coalesce(F.sum(F.when(condition, F.col("total"))), F.lit(0)).cast("long").alias(name)
    series = F.col("series")
    counts = counts_before(all_points, questions).groupBy("run_id").agg(
        total(series == FILES, "files_seen"), total(series == EXTRACTED, "records_extracted"), total(series.startswith(VALID), "records_valid")
    )
    ledger = run_ledger(run_events).select("run_id", "status", "records_processed")
    return run_parameters.select("run_id").join(ledger, "run_id", "left").join(counts, "run_id", "left").select(
        "run_id", "status", "records_processed", "files_seen", "records_extracted", "records_valid", (F.col("records_processed") == F.col("records_extracted")).alias("matches")
    )
