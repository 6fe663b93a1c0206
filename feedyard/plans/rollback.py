"""Taking files out of a finished ingest again.

A run keeps the outcome of every record and file. When files prove faulty, their rows go, and each
key that one of their records had claimed passes to its first remaining copy. Only stored outcomes
are read for this; no feed file is parsed again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.functions.text import is_blank
from feedyard.operators.extract import ARTICLE_FIELDS
from feedyard.operators.validate import DUPLICATE_KEY, RECORD_ORDER, duplicate_message, field_errors, first_copy_claims
from feedyard.plans.ingest import FeedRun
from feedyard.plans.layers import Layout, build_gold, build_silver, publish_summary
from feedyard.runtime import kept_table
from feedyard.sources.jdbc import ServingTable


class IngestOutcome:
    """``records`` with the messages of the rules on their fields, ``is_repeat`` and ``restored``; ``files`` with their ``error``."""

    def __init__(self, records: DataFrame, files: DataFrame):
        self.records, self.files = records, files

    @classmethod
    def of(cls, run: FeedRun) -> "IngestOutcome":
        """The outcome of a run, written to the shared work folder."""
        checked = first_copy_claims(field_errors(run.normalized, run.rules, run.as_of))
        records = checked.select(*RECORD_ORDER, "modified_at", "file", *ARTICLE_FIELDS, "errors", "is_repeat", F.lit(False).alias("restored"))
        broken = run.file_status.filter(~F.col("readable")).select("path", "modified_at", "file", F.lit(run.feed_format.malformed).alias("error"))
        unknown = run.unknown_vendor_rejects.select("path", F.col("errors").alias("error"))
        unknown = run.feeds.select("path", "modified_at", "file").join(unknown, "path")
        return cls(kept_table(records, "record-outcomes"), kept_table(broken.unionByName(unknown), "file-outcomes"))

    def without(self, faulty: Column) -> "IngestOutcome":
        """The outcome without the files that meet a condition on ``path`` and ``modified_at``.

        ``restored`` marks records that were rejected for a key they now own, and are valid.
        Keys are aggregated before they are joined, so a key with many copies costs one row.
        """
        key = list(DUPLICATE_KEY)
        has_key = ~is_blank("publication_name") & ~is_blank("article_id")
        remaining = self.records.filter(~faulty)
        given_up = self.records.filter(faulty & has_key & ~F.col("is_repeat")).select(*key)
        copies = remaining.filter("is_repeat").groupBy(*key).agg(F.min(F.struct(*RECORD_ORDER)).alias("heir"))
        heirs = copies.join(given_up, key, "left_semi").select("heir.*", F.lit(True).alias("inherits"))
        inherits = F.coalesce("inherits", F.lit(False))
        settled = remaining.join(heirs, list(RECORD_ORDER), "left").withColumns(
            {"is_repeat": F.col("is_repeat") & ~inherits, "restored": F.col("restored") | (inherits & (F.size("errors") == 0))}
        )
        return IngestOutcome(kept_table(settled.drop("inherits"), "record-outcomes"), kept_table(self.files.filter(~faulty), "file-outcomes"))

    @property
    def articles(self) -> DataFrame:
        """The valid records."""
        return self.records.filter((F.size("errors") == 0) & ~F.col("is_repeat"))

    @property
    def reject_report(self) -> DataFrame:
        """Rejected records and files as ``(file, errors)``."""
        errors = F.when(F.col("is_repeat"), F.array_append("errors", duplicate_message())).otherwise(F.col("errors"))
        rejected = self.records.select("file", errors.alias("errors")).filter(F.size("errors") > 0)
        return rejected.select("file", F.array_join("errors", ", ").alias("errors")).unionByName(self.files.select("file", F.col("error").alias("errors")))

    def write_layers(self, spark: SparkSession, layout: Layout, serving: ServingTable) -> None:
        """Overwrite bronze, the reject report, silver, gold and the serving table."""
        self.articles.select(*ARTICLE_FIELDS).write.mode("overwrite").parquet(layout.bronze)
        self.reject_report.write.mode("overwrite").json(layout.rejects)
        build_silver(spark, layout)
        build_gold(spark, layout)
        publish_summary(spark, layout, serving)
