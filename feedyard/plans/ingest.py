"""The ingest job: landed feed files to the bronze table and the reject report.

``FeedRun`` builds the plan once and hands out its outputs. Files are parsed exactly once
per run: the parse is written to the shared work folder (which also cuts lineage, so a lost
executor re-reads it instead of re-parsing), and every output -- records, rejects,
metrics -- is derived from it.

Configured stages (``stage_configs``) choose which cleaning steps run, in order:

* ``pre_generic``         -- whitespace cleanup of element text;
* ``vendor_preprocessor`` -- repairs to the documents of vendors that have a hook;
* ``parser``              -- record extraction (without it there are no records);
* ``post_generic``        -- normalisation (title case, canonical publication, strip);
* ``validator``           -- the rules (without it every record is valid).

Users add stages of their own by name (``user_stages``): functions from records to records,
which keep the lineage columns. The first two stages work on documents and do nothing once
records are extracted; all others work on records and do nothing before that. An unknown
stage name fails the configuration before any file is read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from feedyard.operators.extract import (
    ARTICLE_FIELDS,
    extract_records,
    failed_file_quarantine,
    file_rows,
    parse_registered_feeds,
    record_explode,
    unknown_vendor_rejects,
)
from feedyard.operators.normalize import normalize_records
from feedyard.operators.validate import RuleSet, collect_errors
from feedyard.runtime import kept_table
from feedyard.sources.formats import XML_FEEDS, FeedFormat
from feedyard.sources.landing import DEFAULT_LANDING_ROOT, feed_scan, file_of, vendor_of
from feedyard.sources.tables import FeedTables
from feedyard.sources.xml_records import VendorHook

KNOWN_STAGES = ("pre_generic", "vendor_preprocessor", "parser", "post_generic", "validator")
DEFAULT_STAGES = KNOWN_STAGES
DEFAULT_AS_OF = "2026-07-01 00:00:00"

RecordStage = Callable[[DataFrame], DataFrame]


class UnknownStageError(ValueError):
    pass


def check_stages(stages: Sequence[str], user_stages: Sequence[str] = ()) -> tuple[str, ...]:
    """Return the stage list, or raise ``Unknown pipeline stage: <first unknown name>``."""
    for name in stages:
        if name not in KNOWN_STAGES and name not in user_stages:
            raise UnknownStageError(f"Unknown pipeline stage: {name}")
    return tuple(stages)


class FeedRun:
    """One ingest run over a landing snapshot.

    ``scope`` names extra columns of the landed files (for example a landing day) that
    split the run into independent duplicate scopes, as if each scope were its own run;
    an array-typed scope column puts a file into several scopes, parsing it once.
    ``order`` decides which copy of a key comes first.
    """

    def __init__(
        self,
        tables: FeedTables,
        root: str = DEFAULT_LANDING_ROOT,
        rule_set: str = "active",
        as_of: dt.datetime | str = DEFAULT_AS_OF,
        stages: Sequence[str] = DEFAULT_STAGES,
        user_stages: Mapping[str, RecordStage] | None = None,
        vendor_hooks: Mapping[str, VendorHook] | None = None,
        materialize: bool = True,
        scope: Sequence[str] = (),
        order: Sequence[str] = ("path", "record_pos"),
        keep_validated: bool = False,
        feed_format: FeedFormat = XML_FEEDS,
    ):
        self.tables = tables
        self.root = root
        self.rule_set = rule_set
        self.as_of = as_of
        self.user_stages = dict(user_stages or {})
        self.stages = check_stages(stages, tuple(self.user_stages))
        self.vendor_hooks = vendor_hooks
        self.materialize = materialize
        self.scope = tuple(scope)
        self.order = tuple(order)
        self.keep_validated = keep_validated
        self.feed_format = feed_format

    # -- stages ----------------------------------------------------------------------
    @cached_property
    def document_stages(self) -> tuple[str, ...]:
        """The stages before the parser."""
        return self.stages[: self.stages.index("parser")] if "parser" in self.stages else self.stages

    @cached_property
    def record_stages(self) -> tuple[str, ...]:
        """The stages after the parser."""
        return self.stages[len(self.document_stages) + 1 :]

    def _apply(self, records: DataFrame, stages: Sequence[str]) -> DataFrame:
        for name in stages:
            if name in self.user_stages:
                records = self.user_stages[name](records)
            elif name == "post_generic":
                records = normalize_records(records, self.tables.publication_aliases)
            elif name == "validator":
                records = collect_errors(records, self.rules, self.as_of, order=self.order, scope=self.scope)
        return records

    # -- files -----------------------------------------------------------------------
    @cached_property
    def feeds(self) -> DataFrame:
        """Feed files (feed_scan) with the scope columns."""
        return feed_scan(self.tables.feed_files, self.root, extra=self.scope, suffix=self.feed_format.suffix)

    @cached_property
    def parsed(self) -> DataFrame:
        """Parsed feed files of registered vendors, written once when ``materialize``."""
        stages = self.document_stages
        cleaned = stages.index("pre_generic") if "pre_generic" in stages else len(stages)
        parsed = parse_registered_feeds(
            self.tables.feed_files,
            self.tables.vendor_registry,
            self.tables.vendor_mappings,
            self.root,
            vendor_hooks=self.vendor_hooks if "vendor_preprocessor" in stages else None,
            extra=self.scope,
            clean="pre_generic" in stages,
            clean_before_hook="vendor_preprocessor" in stages[cleaned:],
            feed_format=self.feed_format,
        )
        return kept_table(parsed, "parsed") if self.materialize else parsed

    @cached_property
    def file_status(self) -> DataFrame:
        """Per parsed file: lineage, readable and the number of records."""
        n = F.col("records_found") if "parser" in self.stages else F.lit(0)
        return file_rows(self.parsed).select(
            "path", "vendor", "file", "modified_at", "length", *self.scope, "readable",
            F.when(F.col("readable"), n).otherwise(0).cast("int").alias("records_found"),
        )

    # -- records ---------------------------------------------------------------------
    @cached_property
    def exploded(self) -> DataFrame:
        """Record rows of the parse (none when the ``parser`` stage is off)."""
        records = record_explode(self.parsed)
        if "parser" not in self.stages:
            records = records.filter(F.lit(False))
        for c in self.scope:
            if isinstance(records.schema[c].dataType, ArrayType):
                records = records.withColumn(c, F.explode(c))
        return records

    @cached_property
    def extracted(self) -> DataFrame:
        """extract_records: lineage plus the eight raw (cleaned-text) fields."""
        return extract_records(self.exploded, keep=("modified_at", *self.scope))

    @cached_property
    def normalized(self) -> DataFrame:
        """Records as the validator sees them."""
        return self._apply(self.extracted, self.record_stages[: self._validator_at])

    @cached_property
    def _validator_at(self) -> int:
        return self.record_stages.index("validator") if "validator" in self.record_stages else len(self.record_stages)

    @cached_property
    def rules(self) -> RuleSet:
        return RuleSet.from_table(self.tables.validation_rules, self.rule_set)

    @cached_property
    def validated(self) -> DataFrame:
        """Normalised records with ``errors`` (empty array = valid). With ``keep_validated``
        they are checkpointed, for plans that read them in many branches (similarity
        joins, component rounds), so the duplicate join runs once."""
        validated = self._apply(self.normalized, self.record_stages[self._validator_at :])
        if "validator" not in self.record_stages:
            validated = validated.withColumn("errors", F.array().cast("array<string>"))
        return validated.checkpoint(eager=True) if self.keep_validated else validated

    # -- outputs ---------------------------------------------------------------------
    @cached_property
    def valid(self) -> DataFrame:
        return self.validated.filter(F.size("errors") == 0)

    @cached_property
    def bronze(self) -> DataFrame:
        return self.valid.select(*ARTICLE_FIELDS)

    @cached_property
    def record_rejects(self) -> DataFrame:
        return self.validated.filter(F.size("errors") > 0).select(
            "file", F.array_join("errors", ", ").alias("errors")
        )

    @cached_property
    def unknown_vendor_rejects(self) -> DataFrame:
        return unknown_vendor_rejects(self.feeds, self.tables.vendor_registry)

    @cached_property
    def quarantine(self) -> DataFrame:
        return failed_file_quarantine(self.parsed, self.feed_format.malformed)

    @cached_property
    def file_rejects(self) -> DataFrame:
        """Files of unknown vendors and malformed files as ``(file, errors)``."""
        return self.unknown_vendor_rejects.select("file", "errors").unionByName(self.quarantine.select("file", "errors"))

    @cached_property
    def reject_report(self) -> DataFrame:
        """Record rejects, unknown-vendor files and malformed files as ``(file, errors)``."""
        return self.record_rejects.unionByName(self.file_rejects)

    @cached_property
    def file_metrics(self) -> DataFrame:
        """Per registered feed file: processed flag and record counts."""
        per_file = self.validated.groupBy("path").agg(
            F.count_if(F.size("errors") == 0).alias("_valid"),
            F.count_if(F.size("errors") > 0).alias("_invalid"),
        )
        return (
            self.file_status.join(per_file, "path", "left")
            .select(
                "path",
                "vendor",
                F.col("readable").cast("int").alias("files_processed"),
                F.col("records_found").alias("records_processed"),
                F.coalesce("_valid", F.lit(0)).cast("int").alias("valid_records"),
                F.coalesce("_invalid", F.lit(0)).cast("int").alias("invalid_records"),
            )
        )

    @cached_property
    def file_outcomes(self) -> DataFrame:
        """Every feed file with its ``error``, if the file as a whole was rejected, and its record counts."""
        counts = ("records_processed", "valid_records", "invalid_records")
        read = self.file_metrics.select(
            "vendor", file_of("path").alias("file"), F.when(F.col("files_processed") == 0, self.feed_format.malformed).alias("error"), *counts
        )
        zeros = [F.lit(0).alias(c) for c in counts]
        unknown = self.unknown_vendor_rejects.select(vendor_of("path").alias("vendor"), "file", F.col("errors").alias("error"), *zeros)
        return read.unionByName(unknown)

    @cached_property
    def run_summary(self) -> DataFrame:
        """One row: valid and invalid totals, where invalid adds rejected files."""
        records = self.validated.agg(
            F.count_if(F.size("errors") == 0).alias("valid_total"),
            F.count_if(F.size("errors") > 0).alias("record_rejects"),
        )
        files = self.unknown_vendor_rejects.select(F.lit(1).alias("_one")).unionByName(
            self.quarantine.select(F.lit(1).alias("_one"))
        ).agg(F.count(F.lit(1)).alias("file_rejects"))
        return records.crossJoin(files).select(
            F.col("valid_total").cast("bigint"),
            (F.col("record_rejects") + F.col("file_rejects")).cast("bigint").alias("invalid_total"),
            F.col("record_rejects").cast("bigint"),
            F.col("file_rejects").cast("bigint"),
        )


def write_ingest(run: FeedRun, bronze_path: str, rejects_path: str) -> dict:
    """Overwrite bronze (Parquet) and the reject report (JSON Lines), also when empty.

    Both writes and the totals read the validated records, so they are persisted for the
    three jobs and released after (a lost block is recomputed from the parse checkpoint).
    Returns the run totals.
    """
    validated = run.validated.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        run.bronze.write.mode("overwrite").parquet(bronze_path)
        run.reject_report.write.mode("overwrite").json(rejects_path)
        totals = run.run_summary.first().asDict()
        totals["records_extracted"] = run.file_status.agg(F.coalesce(F.sum("records_found"), F.lit(0))).first()[0]
    finally:
        validated.unpersist()
    return totals
