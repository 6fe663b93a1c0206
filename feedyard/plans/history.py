"""Every version of an article, with the time in which it was current.

Vendors send articles again, changed or not. The history keeps one copy for each key and landing
time, in a table in key buckets, and works out the versions when it is read. So a delivery can be
added at any time, also one that landed between stored versions, and the order in which deliveries
are added doesn't matter.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.functions.text import is_blank
from feedyard.operators.extract import ARTICLE_FIELDS
from feedyard.operators.ranking import rank_within_groups
from feedyard.operators.validate import DUPLICATE_KEY, field_errors
from feedyard.plans.ingest import FeedRun
from feedyard.sources.keyed import KeyedTable

_COPY_KEY = (*DUPLICATE_KEY, "modified_at")
COPIES_SCHEMA = f"{', '.join(f'{f} string' for f in ARTICLE_FIELDS)}, modified_at timestamp_ntz, path string, record_pos int"


class ArticleHistory:
    """The copies of all articles below ``root``, and the versions that they make up."""

    def __init__(self, spark: SparkSession, root: str):
        # The landing time is part of the key, so that an article with very many copies fills no bucket alone.
        self.copies = KeyedTable(spark, f"{root}/copies", COPIES_SCHEMA, _COPY_KEY)

    def add(self, run: FeedRun, delivery: int) -> None:
        """Enter the records of a run that have a key and break no rule on their fields. Repeated keys are no fault."""
        keyed = run.normalized.filter(~is_blank("publication_name") & ~is_blank("article_id"))
        sound = field_errors(keyed, run.rules, run.as_of).filter(F.size("errors") == 0)
        copies = sound.select(*self.copies.columns).persist(StorageLevel.MEMORY_AND_DISK)

        def last_of_each_time(rows: DataFrame) -> DataFrame:
            last = rows.groupBy(*_COPY_KEY).agg(F.max_by(F.struct(*rows.columns), F.struct("path", "record_pos")).alias("last"))
            return last.select("last.*")

        try:
            self.copies.update(delivery, copies, last_of_each_time)
        finally:
            copies.unpersist()

    def versions(self) -> DataFrame:
        """One row per version: the article's fields, ``version``, ``valid_from`` and ``valid_to`` (null if current).

        A copy starts a version if it differs from the copy before it. Neighbours are found by
        joins on key and rank, not in one window per key, so a key with many copies is spread over tasks.
        """
        key = list(DUPLICATE_KEY)
        content = F.sha2(F.to_json(F.struct(*ARTICLE_FIELDS)), 256)  # leaves out nulls, but not empty texts
        places = self.copies.rows().select(*_COPY_KEY, content.alias("content_hash"))
        ranked = rank_within_groups(places, key, ["modified_at"], "copy")
        before = ranked.select(*key, (F.col("copy") + 1).alias("copy"), F.col("content_hash").alias("hash_before"))
        changed = ranked.join(before, [*key, "copy"], "left").filter("hash_before is null or hash_before != content_hash")
        started = rank_within_groups(changed.select(*_COPY_KEY), key, ["modified_at"], "version")
        following = started.select(*key, (F.col("version") - 1).alias("version"), F.col("modified_at").alias("valid_to"))
        spans = started.join(following, [*key, "version"], "left")
        return self.copies.rows().join(spans, list(_COPY_KEY)).select(*ARTICLE_FIELDS, "version", F.col("modified_at").alias("valid_from"), "valid_to")
