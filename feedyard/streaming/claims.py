"""Who owned an article while feeds arrived, and who owns it now.

Files don't always arrive in the order in which they were written. An article belongs to the copy
that was written first, so a late file can take it back from a copy that held it until then. The
history keeps both for each key: the copy that arrived first, and the one written first. It is a
table in key buckets, so a micro-batch reads only the keys near its own, and a batch that runs
again after a restart leaves the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.functions.text import is_blank
from feedyard.operators.validate import DUPLICATE_KEY
from feedyard.plans.ingest import DEFAULT_AS_OF, FeedRun
from feedyard.sources.keyed import KeyedTable
from feedyard.sources.tables import FeedTables

HISTORY_SCHEMA = (
    "publication_name string, article_id string, arrived struct<arrival_seq: bigint, path: string, record_pos: int>, "
    "owner struct<modified_at: timestamp_ntz, path: string, record_pos: int, valid: boolean>"
)


class ClaimHistory:
    """The claims on all articles of a stream of files with their ``arrival_seq``, kept below ``root``."""

    def __init__(self, tables: FeedTables, root: str, as_of: dt.datetime | str = DEFAULT_AS_OF, **run_options):
        self.tables, self.as_of, self.run_options = tables, as_of, run_options
        self.checkpoint = f"{root}/checkpoint"
        self.claims = KeyedTable(tables.vendor_registry.sparkSession, f"{root}/claims", HISTORY_SCHEMA, DUPLICATE_KEY)

    def enter(self, files: DataFrame, batch_id: int) -> None:
        """Enter the copies that a micro-batch brings.

        Copies are judged within their own file, so that the owner's validity is that of its fields.
        """
        order = ("modified_at", "path", "record_pos")
        run = FeedRun(self.tables.with_files(files), as_of=self.as_of, scope=("arrival_seq",), order=order, **self.run_options)
        arrived = F.struct("arrival_seq", "path", "record_pos").alias("arrived")
        owner = F.struct(*order, (F.size("errors") == 0).alias("valid")).alias("owner")
        keyed = run.validated.filter(~is_blank("publication_name") & ~is_blank("article_id")).select(*DUPLICATE_KEY, arrived, owner)
        changes = _first(keyed).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self.claims.update(batch_id, changes, _first)
        finally:
            changes.unpersist()

    def follow(self, arrivals: DataFrame) -> None:
        """Enter all files that the stream has now, from where the last run stopped."""
        query = arrivals.writeStream.foreachBatch(self.enter).option("checkpointLocation", self.checkpoint)
        query.trigger(availableNow=True).start().awaitTermination()

    def corrections(self) -> DataFrame:
        """Articles whose owner isn't the copy that arrived first."""
        moved = (F.col("arrived.path") != F.col("owner.path")) | (F.col("arrived.record_pos") != F.col("owner.record_pos"))
        columns = [F.col("arrived.path").alias("first_path"), F.col("owner.path").alias("final_path"), F.col("owner.valid").alias("final_valid")]
        return self.claims.rows().filter(moved).select(*DUPLICATE_KEY, *columns)


def _first(claims: DataFrame) -> DataFrame:
    return claims.groupBy(*DUPLICATE_KEY).agg(F.min("arrived").alias("arrived"), F.min("owner").alias("owner"))
