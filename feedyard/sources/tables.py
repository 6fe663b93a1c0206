"""Reading a snapshot of the input tables from a folder of Parquet files.

A snapshot folder holds one ``<name>.parquet`` per table: ``feed_files`` (one row per
landed file, with its bytes), the configuration tables ``vendor_registry``,
``vendor_mappings``, ``validation_rules``, ``publication_aliases`` and ``stage_configs``,
the run log ``run_events``, and ``run_parameters``, which says what each run read and by which rules.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEED_FILES_SCHEMA = "path string, modified_at timestamp_ntz, length bigint, content binary"
VENDOR_REGISTRY_SCHEMA = "vendor string, mapping_name string"
VENDOR_MAPPINGS_SCHEMA = (
    "mapping_name string, record_tag string, field_order int, target string, source_path string"
)
VALIDATION_RULES_SCHEMA = "rule_set string, kind string, position int, field_name string"
PUBLICATION_ALIASES_SCHEMA = "alias string, canonical string"
STAGE_CONFIGS_SCHEMA = "config_name string, position int, stage_name string"
RUN_EVENTS_SCHEMA = (
    "event_id bigint, run_id bigint, pipeline_name string, event_type string, step string, "
    "event_time timestamp_ntz, records_processed int, error_message string"
)

SCHEMAS = {
    "feed_files": FEED_FILES_SCHEMA,
    "feed_arrivals": f"{FEED_FILES_SCHEMA}, arrival_seq bigint",
    "vendor_registry": VENDOR_REGISTRY_SCHEMA,
    "vendor_mappings": VENDOR_MAPPINGS_SCHEMA,
    "validation_rules": VALIDATION_RULES_SCHEMA,
    "publication_aliases": PUBLICATION_ALIASES_SCHEMA,
    "stage_configs": STAGE_CONFIGS_SCHEMA,
    "run_events": RUN_EVENTS_SCHEMA,
    "run_parameters": "run_id bigint, rule_set string, landed_before timestamp_ntz, as_of timestamp_ntz",
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_path(table: str) -> str:
    """A path by which a stream can read a table that is a folder of part files or one file.

    A stream takes a plain path for a folder. A pattern that matches just this path stands for both.
    """
    return f"{table[:-1]}[{table[-1]}]"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema (no inference)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


@dataclass(frozen=True)
class FeedTables:
    """The tables one feed run reads. Configuration tables are de-duplicated on read,
    since equal rows in them are copies."""

    feed_files: DataFrame
    vendor_registry: DataFrame
    vendor_mappings: DataFrame
    validation_rules: DataFrame
    publication_aliases: DataFrame
    stage_configs: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, tables_dir: str, feed_files: DataFrame | None = None) -> "FeedTables":
        """Read a snapshot, or only its configuration if ``feed_files`` are given. Equal rows of a
        configuration table are copies and are kept once; joins broadcast these tables after a size check."""

        def config(name: str) -> DataFrame:
            return read_table(spark, tables_dir, name).dropDuplicates()

        return cls(
            feed_files=read_table(spark, tables_dir, "feed_files") if feed_files is None else feed_files,
            vendor_registry=config("vendor_registry"),
            vendor_mappings=config("vendor_mappings"),
            validation_rules=config("validation_rules"),
            publication_aliases=config("publication_aliases"),
            stage_configs=config("stage_configs"),
        )

    def with_files(self, feed_files: DataFrame) -> "FeedTables":
        """The same configuration over another set of landed files."""
        return FeedTables(
            feed_files,
            self.vendor_registry,
            self.vendor_mappings,
            self.validation_rules,
            self.publication_aliases,
            self.stage_configs,
        )

    def of_vendor(self, vendor: str, root: str) -> "FeedTables":
        """The same configuration over the files of one vendor folder; the scan skips all others."""
        return self.with_files(self.feed_files.filter(F.col("path").startswith(f"{root.rstrip('/')}/{vendor}/raw/")))
