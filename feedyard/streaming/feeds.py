"""Feed ingest as a Structured Streaming query.

Landed files arrive as a stream (rows in the ``feed_files`` layout). Each micro-batch
runs the batch operators over its files alone -- parse, normalise, validate -- and notes,
for each key, the position of the batch's first copy in landing order ``(modified_at,
path, record_pos)``.

The copy with the smallest position of all batches owns a key. The owners are kept in a table
in key buckets, of which a micro-batch reads and writes only those that its keys fall into. So
its work doesn't grow with history, the result doesn't depend on how files fall into
micro-batches, and a file that arrives late takes back the keys that it was first to use.

The other tables are partitioned by ``batch_id`` and each micro-batch
overwrites only its own partition. A batch replayed after a failure (Structured
Streaming re-runs the last uncommitted batch with the same files) therefore replaces its
earlier output instead of doubling it.

Tables under the state folder:

* ``articles``     -- records that are valid within their batch, with lineage;
* ``outcomes``     -- every record with its key and the messages of its batch;
* ``file_rejects`` -- rejected files;
* ``claims``       -- the owner of each key, and whether several batches had copies of it;
* ``country_counts`` -- articles per country, kept if counts are served.

A serving table, if given, is replaced at the end of each micro-batch. The counts change by the
articles whose keys found an owner in this batch, less those that lost theirs to it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.functions.dates import parse_feed_timestamp
from feedyard.functions.text import is_blank
from feedyard.operators.extract import ARTICLE_FIELDS
from feedyard.operators.validate import DUPLICATE_KEY, duplicate_message
from feedyard.plans.ingest import DEFAULT_AS_OF, FeedRun
from feedyard.plans.layers import ServingTable, count_by_country
from feedyard.runtime import exists
from feedyard.sources.keyed import KeyedTable
from feedyard.sources.tables import FEED_FILES_SCHEMA, FeedTables, stream_path

LANDING_ORDER = ("modified_at", "path", "record_pos")

_LANDING = "modified_at timestamp_ntz, path string, record_pos int"
ARTICLES_SCHEMA = f"{_LANDING}, vendor string, file string, published_at timestamp_ntz, " + ", ".join(
    f"{field} string" for field in ARTICLE_FIELDS
)
OUTCOMES_SCHEMA = f"{_LANDING}, vendor string, file string, publication_name string, article_id string, errors array<string>"
FILE_REJECTS_SCHEMA = "file string, errors string"
COUNTS_SCHEMA = "country string, count bigint"
CLAIMS_SCHEMA = f"publication_name string, article_id string, owner struct<{_LANDING.replace(' ', ':').replace(',:', ', ')}>, valid boolean, country string, contested boolean"


@dataclass(frozen=True)
class StreamState:
    """Folders of one streaming ingest deployment."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def articles(self) -> str:
        return f"{self.root}/articles"

    @property
    def outcomes(self) -> str:
        return f"{self.root}/outcomes"

    @property
    def file_rejects(self) -> str:
        return f"{self.root}/file_rejects"

    @property
    def claims(self) -> str:
        return f"{self.root}/claims"

    @property
    def country_counts(self) -> str:
        return f"{self.root}/country_counts"


def claims_table(spark: SparkSession, state: StreamState) -> KeyedTable:
    return KeyedTable(spark, state.claims, CLAIMS_SCHEMA, DUPLICATE_KEY)


def counts_table(spark: SparkSession, state: StreamState) -> KeyedTable:
    return KeyedTable(spark, state.country_counts, COUNTS_SCHEMA, ["country"], buckets=1)


def landed_file_stream(spark: SparkSession, table: str, max_files_per_trigger: int = 100, schema: str = FEED_FILES_SCHEMA) -> DataFrame:
    """Landed files (``feed_files`` layout) as a stream of the Parquet files of ``table``,
    a folder of part files or a single file, oldest files first."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(table))


def _write_partition(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


class StreamingIngest:
    """The ``foreachBatch`` body of the streaming ingest (one instance per query)."""

    def __init__(self, tables: FeedTables, state: StreamState, as_of: dt.datetime | str = DEFAULT_AS_OF, serving: ServingTable | None = None, **run_options):
        self.tables = tables
        self.state = state
        self.as_of = as_of
        self.serving = serving
        self.run_options = run_options

    def __call__(self, files: DataFrame, batch_id: int) -> None:
        run = FeedRun(self.tables.with_files(files), as_of=self.as_of, order=LANDING_ORDER, **self.run_options)
        validated = run.validated.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            published = parse_feed_timestamp("published_date").alias("published_at")
            articles = validated.filter(F.size("errors") == 0).select(*LANDING_ORDER, "vendor", "file", published, *ARTICLE_FIELDS)
            _write_partition(articles, self.state.articles, batch_id)
            _write_partition(validated.select(*LANDING_ORDER, "vendor", "file", *DUPLICATE_KEY, "errors"), self.state.outcomes, batch_id)
            _write_partition(run.file_rejects, self.state.file_rejects, batch_id)
            self._claim(validated, batch_id)
        finally:
            validated.unpersist()

    def _claim(self, validated: DataFrame, batch_id: int) -> None:
        """Enter the first copies of this batch, and count the articles that change hands by it."""
        spark, key = validated.sparkSession, list(DUPLICATE_KEY)
        has_key = ~is_blank("publication_name") & ~is_blank("article_id")
        valid = F.size("errors") == 0
        first = F.min(F.struct(F.struct(*LANDING_ORDER).alias("owner"), valid.alias("valid"), "country")).alias("first")
        firsts = validated.filter(has_key).groupBy(*key).agg(first).select(*key, "first.*", F.lit(False).alias("contested"))
        firsts = firsts.persist(StorageLevel.MEMORY_AND_DISK)
        claims = claims_table(spark, self.state)
        try:
            if self.serving is not None:
                before = claims.before(batch_id, firsts).select(*key, F.struct("owner", "valid", "country").alias("old"))
                won = firsts.join(before, key, "left").filter(F.col("old").isNull() | (F.col("owner") < F.col("old.owner")))
                changes = won.filter("valid").select("country", F.lit(1).alias("change"))
                changes = changes.unionByName(won.filter("old.valid").select("old.country", F.lit(-1).alias("change")))
                changes = changes.unionByName(validated.filter(~has_key & valid).select("country", F.lit(1).alias("change")))
                totals = changes.groupBy("country").agg(F.sum("change").alias("count")).persist()
                counts_table(spark, self.state).update(batch_id, totals, lambda rows: rows.groupBy("country").agg(F.sum("count").alias("count")))
                totals.unpersist()
                serve_country_counts(spark, self.state, self.serving)
            claims.update(batch_id, firsts, _first_owners)
        finally:
            firsts.unpersist()


def _first_owners(claims: DataFrame) -> DataFrame:
    first = F.min(F.struct("owner", "valid", "country")).alias("first")
    contested = (F.count("*") > 1) | F.bool_or("contested")
    return claims.groupBy(*DUPLICATE_KEY).agg(first, contested.alias("contested")).select(*DUPLICATE_KEY, "first.*", "contested")


def run_streaming_ingest(
    spark: SparkSession,
    tables: FeedTables,
    source: DataFrame,
    state: StreamState,
    as_of: dt.datetime | str = DEFAULT_AS_OF,
    serving: ServingTable | None = None,
) -> None:
    """Process everything the source has now (``availableNow``), then stop.

    ``serving`` has the counts per country after each micro-batch, and before the first one.
    """
    if serving is not None:
        serve_country_counts(spark, state, serving)
    query = (
        source.writeStream.foreachBatch(StreamingIngest(tables, state, as_of, serving))
        .option("checkpointLocation", state.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _read_state(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table of the stream, which is empty before the first batch."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).drop("batch_id")


def _with_loss(spark: SparkSession, state: StreamState, records: DataFrame) -> DataFrame:
    """Add ``_lost``: another batch has an earlier copy of the record's key.

    Only keys that several batches claim are joined, each as one row.
    """
    contested = claims_table(spark, state).rows().filter("contested").select(*DUPLICATE_KEY, F.col("owner").alias("_owner"))
    lost = F.coalesce(F.struct(*LANDING_ORDER) != F.col("_owner"), F.lit(False))
    return records.join(contested, list(DUPLICATE_KEY), "left").withColumn("_lost", lost).drop("_owner")


def read_articles(spark: SparkSession, state: StreamState) -> DataFrame:
    """Valid records so far, with lineage."""
    articles = _read_state(spark, state.articles, ARTICLES_SCHEMA)
    return _with_loss(spark, state, articles).filter(~F.col("_lost")).drop("_lost")


def serve_country_counts(spark: SparkSession, state: StreamState, serving: ServingTable) -> None:
    """Replace the serving table by the counts so far."""
    counts = counts_table(spark, state).rows().filter("count > 0")
    serving.replace(counts.withColumnRenamed("count", "article_count"))


def read_bronze(spark: SparkSession, state: StreamState) -> DataFrame:
    return read_articles(spark, state).select(*ARTICLE_FIELDS)


def read_outcomes(spark: SparkSession, state: StreamState) -> DataFrame:
    """Every record so far with its final ``errors`` and whether it is ``valid``."""
    outcomes = _with_loss(spark, state, _read_state(spark, state.outcomes, OUTCOMES_SCHEMA))
    errors = F.when(F.col("_lost"), F.array_union("errors", F.array(duplicate_message()))).otherwise(F.col("errors"))
    return outcomes.withColumn("errors", errors).withColumn("valid", F.size("errors") == 0).drop("_lost")


def read_rejects(spark: SparkSession, state: StreamState) -> DataFrame:
    """The reject report so far: rejected records and files as ``(file, errors)``."""
    records = read_outcomes(spark, state).filter(~F.col("valid")).select("file", F.array_join("errors", ", ").alias("errors"))
    return records.unionByName(_read_state(spark, state.file_rejects, FILE_REJECTS_SCHEMA))


def hourly_windows(articles: DataFrame, lateness: dt.timedelta = dt.timedelta(hours=48)) -> DataFrame:
    """Articles per publication and publication hour, on-time and late apart.

    A record is late when its file landed more than ``lateness`` after its window ended.
    """
    window_start = F.date_trunc("hour", F.col("published_at")).cast("timestamp_ntz")
    window_end = window_start + F.expr("INTERVAL 1 HOUR")
    late = F.timestamp_diff("MICROSECOND", window_end, F.col("modified_at")) > F.lit(
        int(lateness.total_seconds() * 1_000_000)
    )
    return (
        articles.withColumn("window_start", window_start)
        .withColumn("_late", late)
        .groupBy("publication_name", "window_start")
        .agg(
            F.count_if(~F.col("_late")).cast("bigint").alias("articles"),
            F.count_if(F.col("_late")).cast("bigint").alias("late_articles"),
        )
    )


def invalid_rate_alerts(outcomes: DataFrame, vendor_registry: DataFrame, min_records: int = 20, max_rate: float = 0.25) -> DataFrame:
    """Registered vendor and landing day pairs whose rejected share is above ``max_rate``."""
    per_day = outcomes.groupBy("vendor", F.to_date("modified_at").alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.count_if(~F.col("valid")).cast("bigint").alias("invalid_records"),
    )
    registered = vendor_registry.select("vendor").distinct()
    return (
        per_day.join(registered, "vendor", "left_semi")
        .withColumn("invalid_rate", F.col("invalid_records") / F.col("records"))
        .filter((F.col("records") >= min_records) & (F.col("invalid_rate") > max_rate))
    )
