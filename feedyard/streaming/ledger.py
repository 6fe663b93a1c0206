"""The run ledger maintained from the run event stream.

The per-run state (earliest start, latest event) is a streaming aggregation whose
``min``/``max`` aggregates ignore repeated events and apply late ones by event time, not
arrival. In ``update`` mode every micro-batch emits the complete current state of the runs
it touched; ``foreachBatch`` puts those rows into the ledger, a table in key buckets with one
row per run, where a replayed batch replaces what it wrote. Structured Streaming keeps the aggregation state in its checkpoint, so a restart
resumes without losing or double-applying events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.operators.ledger import LEDGER_COLUMNS, ledger_from_state, run_state
from feedyard.sources.keyed import KeyedTable
from feedyard.sources.tables import RUN_EVENTS_SCHEMA, stream_path

LEDGER_SCHEMA = (
    "run_id bigint, pipeline_name string, status string, start_time timestamp_ntz, end_time timestamp_ntz, "
    "duration_seconds int, records_processed int, error_message string, updated_in bigint"
)


def run_event_stream(spark: SparkSession, table: str, max_files_per_trigger: int = 100) -> DataFrame:
    """Run events as a stream of the Parquet files of ``table``, a folder of part files or a single file."""
    reader = spark.readStream.schema(RUN_EVENTS_SCHEMA).option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(table))


def ledger_table(spark: SparkSession, state_root: str) -> KeyedTable:
    return KeyedTable(spark, f"{state_root}/ledger", LEDGER_SCHEMA, ["run_id"])


def maintain_run_ledger(spark: SparkSession, events: DataFrame, state_root: str) -> DataFrame:
    """Run the ledger stream over everything available now; return the current ledger."""
    ledger = ledger_table(spark, state_root)

    def latest(rows: DataFrame) -> DataFrame:
        newest = F.max_by(F.struct(*rows.columns), "updated_in").alias("newest")
        return rows.groupBy("run_id").agg(newest).select("newest.*")

    def upsert(rows: DataFrame, batch_id: int) -> None:
        updates = ledger_from_state(rows).withColumn("updated_in", F.lit(batch_id).cast("long")).persist()
        try:
            ledger.update(batch_id, updates, latest)
        finally:
            updates.unpersist()

    query = (
        run_state(events)
        .writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", f"{state_root}/ledger_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return ledger.rows().select(*LEDGER_COLUMNS)
