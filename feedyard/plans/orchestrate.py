"""Running the four jobs as one recorded run.

The ledger is an append-only event table (``<layout>/run_events``): a run appends
``run_started``, one event per step and a closing ``run_succeeded`` / ``run_failed``. Its
current row is the ledger query over those events, so concurrent writers never update a
shared row, and a killed run simply stays ``RUNNING``. Steps run in order and the first
failure stops the run, and its ``step_failed`` event has the message of the error; there is no retry and no rollback -- every layer is replaced whole
by the next run instead.
"""

from __future__ import annotations

import datetime as dt
import itertools
import logging
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.operators.ledger import run_ledger
from feedyard.plans import layers
from feedyard.plans.ingest import FeedRun, write_ingest
from feedyard.plans.layers import Layout
from feedyard.sources.jdbc import ServingTable
from feedyard.sources.tables import RUN_EVENTS_SCHEMA

STEPS = ("ingest", "bronze_to_silver", "silver_to_gold", "gold_to_serving")

log = logging.getLogger(__name__)
_event_counter = itertools.count()


class StepFailed(RuntimeError):
    pass


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


class EventLedger:
    """Appends run events to a Parquet table and answers ledger queries over it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def record(self, run_id: int, pipeline_name: str, event_type: str, step: str | None = None,
               records: int | None = None, error: str | None = None) -> None:
        event_id = time.time_ns() // 1000 * 1000 + next(_event_counter) % 1000
        row = (event_id, run_id, pipeline_name, event_type, step, _now(), records, error)
        self.spark.createDataFrame([row], RUN_EVENTS_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)

    def events(self) -> DataFrame:
        return self.spark.read.schema(RUN_EVENTS_SCHEMA).parquet(self.path)

    def ledger(self) -> DataFrame:
        return run_ledger(self.events())


def orchestrated_run(
    spark: SparkSession,
    run: FeedRun | Callable[[], FeedRun],
    layout: Layout,
    serving: ServingTable,
    run_id: int,
    pipeline_name: str = "news_feeds",
    fail_after: str | None = None,
    step_hook: Callable[[str], None] | None = None,
) -> DataFrame:
    """Run ingest, silver, gold and publish in order as run ``run_id``; return its ledger row.

    ``run`` may be a function that sets the ingest up, whose errors then count as the ingest's.
    ``fail_after`` makes the named step report failure after it has run (to exercise
    restarts); ``step_hook(step)`` is called before each step.
    """
    ledger = EventLedger(spark, layout.ledger_events)
    ledger.record(run_id, pipeline_name, "run_started")
    extracted = None
    for step in STEPS:
        try:
            if step_hook is not None:
                step_hook(step)
            if step == "ingest":
                totals = write_ingest(run() if callable(run) else run, layout.bronze, layout.rejects)
                extracted = totals["records_extracted"]
            elif step == "bronze_to_silver":
                layers.build_silver(spark, layout)
            elif step == "silver_to_gold":
                layers.build_gold(spark, layout)
            else:
                layers.publish_summary(spark, layout, serving)
            if fail_after == step:
                raise StepFailed(f"{step} stopped on request")
        except Exception as error:
            log.exception("run %s: %s failed", run_id, step)
            ledger.record(run_id, pipeline_name, "step_failed", step=step, error=str(error))
            ledger.record(run_id, pipeline_name, "run_failed", error=f"{step} failed")
            break
        ledger.record(run_id, pipeline_name, "step_succeeded", step=step,
                      records=extracted if step == "ingest" else None)
    else:
        ledger.record(run_id, pipeline_name, "run_succeeded", records=extracted)
    return ledger.ledger().filter(F.col("run_id") == F.lit(run_id)).withColumnRenamed("run_id", "id")


def failure_causes(events: DataFrame) -> DataFrame:
    """The last failed step of each run, with the message of the error that stopped it."""
    last = F.max_by(F.struct(F.col("step").alias("failed_step"), F.col("error_message").alias("cause")), F.struct("event_time", "event_id"))
    return events.filter("event_type = 'step_failed'").groupBy("run_id").agg(last.alias("last")).select("run_id", "last.*")
