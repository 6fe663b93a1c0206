"""Daily incremental ingest into a long-lived article table, and run-to-run comparison.

The article table has one row per ``(publication_name, article_id)`` key, in key buckets: a day's
articles replace the rows of their keys, and only the buckets that hold such keys are rewritten.
A backlog of many days is ingested in one job, by giving the run a duplicate scope for each day,
exactly as if each day had been a separate run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.operators.extract import ARTICLE_FIELDS
from feedyard.plans.ingest import FeedRun
from feedyard.sources.keyed import KeyedTable
from feedyard.sources.tables import FeedTables

KEY = ("publication_name", "article_id")
DAY = "landing_day"
ARTICLE_TABLE_SCHEMA = ", ".join(f"{field} string" for field in ARTICLE_FIELDS) + ", first_day date, last_day date"


def with_landing_day(feed_files: DataFrame) -> DataFrame:
    return feed_files.withColumn(DAY, F.to_date("modified_at"))


def article_table(spark: SparkSession, path: str) -> KeyedTable:
    """The current articles, with the first and the latest day that delivered each."""
    return KeyedTable(spark, path, ARTICLE_TABLE_SCHEMA, KEY)


def merge_days(table: KeyedTable, valid: DataFrame, load: int) -> None:
    """Put the valid articles of one or more landing days into the table; the latest day's row stays.

    ``load`` numbers the calls. Running the last one again replaces what it wrote.
    """

    def latest(rows: DataFrame) -> DataFrame:
        newest = F.max(F.struct("last_day", *ARTICLE_FIELDS)).alias("newest")
        merged = rows.groupBy(*KEY).agg(newest, F.min("first_day").alias("first_day"))
        return merged.select("newest.*", "first_day")

    table.update(load, valid.select(*ARTICLE_FIELDS, F.col(DAY).alias("first_day"), F.col(DAY).alias("last_day")), latest)


def daily_ingest(tables: FeedTables, **run_options) -> FeedRun:
    """One run per landing day, all in one job (duplicates are judged within a day)."""
    return FeedRun(tables.with_files(with_landing_day(tables.feed_files)), scope=(DAY,), **run_options)


def snapshot_country_summaries(tables: FeedTables, cutoff: dt.datetime, **run_options) -> DataFrame:
    """Country counts of two runs: files landed before ``cutoff``, and all files.

    Each file is parsed once and placed in every snapshot it belongs to; duplicates are
    judged per snapshot. Returns ``country, before_count, after_count, delta``.
    """
    snapshots = F.when(
        F.col("modified_at") < F.lit(cutoff).cast("timestamp_ntz"), F.array(F.lit("before"), F.lit("after"))
    ).otherwise(F.array(F.lit("after")))
    files = tables.feed_files.withColumn("snapshot", snapshots)
    run = FeedRun(tables.with_files(files), scope=("snapshot",), **run_options)
    silver = _silver_with_scope(run.valid)
    gold = silver.groupBy("snapshot", "country").agg(F.count(F.lit(1)).cast("bigint").alias("count"))
    zero = F.lit(0).cast("bigint")
    return gold.groupBy("country").agg(
        F.coalesce(F.sum(F.when(F.col("snapshot") == "before", F.col("count"))), zero).alias("before_count"),
        F.coalesce(F.sum(F.when(F.col("snapshot") == "after", F.col("count"))), zero).alias("after_count"),
    ).withColumn("delta", F.col("after_count") - F.col("before_count"))


def _silver_with_scope(valid: DataFrame) -> DataFrame:
    """Silver standardisation that keeps the snapshot column."""
    return valid.select(*ARTICLE_FIELDS, "snapshot").withColumns(
        {
            "publication_name": F.upper(F.trim("publication_name")),
            "author": F.upper(F.trim("author")),
            "headline": F.trim("headline"),
        }
    )
