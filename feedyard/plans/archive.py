"""Articles of finished runs, of which single vendors can be read again or added later.

The archive keeps every record by vendor, with the messages of the rules on its fields, and the
outcome of every file. A step, a first run, a replay or a backfill, replaces the folders of the
vendors it reads and nothing else.

Who owns a repeated key is kept apart, in a table in key buckets: for each key and vendor the first
copy and the number of copies. So a step only touches the buckets of its own keys, and when a
corrected mapping changes a vendor's keys, the copies of the other vendors are still known. The
first copy by ``(load, path, record_pos)`` owns a key, valid or not. A backfill takes a later load
than the runs before it, so that it never takes an article from them.

A step that failed is run again under its number, and leaves the same tables.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.functions.text import is_blank
from feedyard.operators.extract import ARTICLE_FIELDS
from feedyard.operators.validate import DUPLICATE_KEY, duplicate_message, field_errors
from feedyard.plans.ingest import FeedRun
from feedyard.runtime import bounded_broadcast, exists
from feedyard.sources.keyed import KeyedTable
from feedyard.sources.landing import feed_scan, vendor_of
from feedyard.sources.tables import FeedTables

_PLACE = "load int, path string, record_pos int"
RECORDS_SCHEMA = f"{_PLACE}, file string, {', '.join(f'{f} string' for f in ARTICLE_FIELDS)}, errors array<string>, step int, vendor string"
FILES_SCHEMA = "path string, file string, error string, step int, vendor string"
CLAIMS_SCHEMA = (
    "publication_name string, article_id string, claimant string, first struct<load: int, path: string, record_pos: int>, copies bigint, step int"
)
#: Files that a vendor's records go to at most, so that a large vendor isn't left to one task.
FILES_PER_VENDOR = 16


class ArticleArchive:
    """The records, files and claims below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.claims = KeyedTable(spark, f"{root}/claims", CLAIMS_SCHEMA, DUPLICATE_KEY)

    def _write(self, rows: DataFrame, name: str) -> None:
        dealt = rows.repartition("vendor", F.pmod(F.xxhash64("path"), F.lit(FILES_PER_VENDOR)))
        writer = dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("vendor").parquet(f"{self.root}/{name}")

    def _read(self, name: str, schema: str) -> DataFrame:
        path = f"{self.root}/{name}"
        return self.spark.read.schema(schema).parquet(path) if exists(self.spark, path) else self.spark.createDataFrame([], schema)

    def add(self, run: FeedRun, step: int, load: int = 0) -> None:
        """Enter a run over the files of some vendors, in place of what was known of these vendors."""
        normalized = run.normalized.select("path", "record_pos", "vendor", "file", *ARTICLE_FIELDS)
        records = field_errors(normalized, run.rules, run.as_of).withColumn("load", F.lit(load)).withColumn("step", F.lit(step))
        records = records.persist(StorageLevel.MEMORY_AND_DISK)
        error = F.when(~F.col("readable"), run.feed_format.malformed)
        files = run.file_status.select("path", "vendor", "file", error.alias("error"))
        files = files.unionByName(run.unknown_vendor_rejects.select("path", vendor_of("path").alias("vendor"), "file", F.col("errors").alias("error")))
        try:
            self._claim(records, files.select(F.col("vendor").alias("claimant")).distinct(), step)
            self._write(records, "records")
            self._write(files.withColumn("step", F.lit(step)), "files")
        finally:
            records.unpersist()

    def _claim(self, records: DataFrame, vendors: DataFrame, step: int) -> None:
        """Enter the keys of these vendors; keys that they no longer have get no copies."""
        key = [*DUPLICATE_KEY, "claimant"]
        keyed = records.filter(~is_blank("publication_name") & ~is_blank("article_id")).withColumn("claimant", F.col("vendor"))
        claims = keyed.groupBy(*key).agg(F.min(F.struct("load", "path", "record_pos")).alias("first"), F.count("*").alias("copies"))
        given_up = self.claims.rows(without_batch=step).join(vendors, "claimant", "left_semi").join(claims, key, "left_anti")
        changes = claims.unionByName(given_up.select(*key, "first", F.lit(0).cast("long").alias("copies"))).withColumn("step", F.lit(step))
        changes = changes.persist(StorageLevel.MEMORY_AND_DISK)

        def latest(rows: DataFrame) -> DataFrame:
            return rows.groupBy(*key).agg(F.max_by(F.struct("first", "copies", "step"), "step").alias("last")).select(*key, "last.*")

        try:
            self.claims.update(step, changes, latest)
        finally:
            changes.unpersist()

    def records(self) -> DataFrame:
        """Every record with its final ``errors``. Only keys with several copies are joined, each as one row."""
        owners = self.claims.rows().filter("copies > 0").groupBy(*DUPLICATE_KEY).agg(F.min("first").alias("owner"), F.sum("copies").alias("copies"))
        owners = owners.filter("copies > 1").drop("copies")
        # Of a vendor that lost all its records, the last step replaced the files alone.
        steps = self._read("files", FILES_SCHEMA).groupBy("vendor").agg(F.max("step").alias("step"))
        records = self._read("records", RECORDS_SCHEMA).join(steps, ["vendor", "step"], "left_semi").join(owners, list(DUPLICATE_KEY), "left")
        lost = F.struct("load", "path", "record_pos") != F.col("owner")
        errors = F.when(lost, F.array_append("errors", duplicate_message())).otherwise(F.col("errors"))
        return records.withColumn("errors", errors).drop("owner")

    def articles(self) -> DataFrame:
        """The valid articles, with the ``vendor`` and ``load`` that they came from."""
        return self.records().filter(F.size("errors") == 0).select(*ARTICLE_FIELDS, "vendor", "load")

    def reject_report(self) -> DataFrame:
        """Rejected records and files as ``(file, errors)``."""
        rejected = self.records().filter(F.size("errors") > 0).select("file", F.array_join("errors", ", ").alias("errors"))
        files = self._read("files", FILES_SCHEMA).filter("error is not null")
        return rejected.unionByName(files.select("file", F.col("error").alias("errors")))


def with_fallback_source(tables: FeedTables, vendor: str, target: str, source_path: str) -> FeedTables:
    """Give one vendor a mapping of its own, which reads a field from another element if its usual one is absent."""
    own = F.concat("mapping_name", F.lit(f" of {vendor}")).alias("mapping_name")
    registry, mappings = tables.vendor_registry, tables.vendor_mappings
    used = mappings.join(bounded_broadcast(registry.filter(F.col("vendor") == vendor).select("mapping_name")), "mapping_name", "left_semi")
    used = used.select(own, *(c for c in mappings.columns if c != "mapping_name"))
    last = used.groupBy("mapping_name", "record_tag").agg((F.max("field_order") + 1).alias("field_order"))
    extra = last.withColumns({"target": F.lit(target), "source_path": F.lit(source_path)})
    renamed = F.when(F.col("vendor") == vendor, own).otherwise(F.col("mapping_name"))
    return replace(tables, vendor_registry=registry.withColumn("mapping_name", renamed), vendor_mappings=mappings.unionByName(used).unionByName(extra))


def with_unknown_vendors(tables: FeedTables, root: str, mapping_name: str) -> FeedTables:
    """Register the folders that the registry doesn't know, and keep only their files."""
    feeds = feed_scan(tables.feed_files, root)
    known = bounded_broadcast(tables.vendor_registry.select("vendor"))
    registry = feeds.select("vendor").distinct().join(known, "vendor", "left_anti").withColumn("mapping_name", F.lit(mapping_name))
    files = tables.feed_files.withColumn("_vendor", vendor_of("path")).join(registry.select(F.col("vendor").alias("_vendor")), "_vendor", "left_semi")
    return replace(tables, vendor_registry=registry, feed_files=files.drop("_vendor"))
