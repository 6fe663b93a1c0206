"""The run ledger as a query over the append-only run event log.

A run is opened by ``run_started`` and closed by ``run_succeeded`` or ``run_failed``;
steps report ``step_succeeded`` / ``step_failed``. Events may repeat (same ``event_id``)
and arrive out of order. The ledger is one aggregate per run: the earliest start and the
latest event (by event time, then event id). Both are ``min``/``max`` aggregates, which
ignore repeats and arrival order, so the same expressions serve batch and streaming, and
they are combined map-side, so a run with very many events does not load one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# DuckDB statements of the ledger queries, used to test them.
_LEDGER_CTE = """
WITH ev AS (SELECT DISTINCT * FROM run_events),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY event_time DESC, event_id DESC) AS rn FROM ev
),
stepped AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY event_time DESC, event_id DESC) AS rn
  FROM ev WHERE step IS NOT NULL
),
runs AS (
  SELECT run_id, max(pipeline_name) AS pipeline_name,
         min(event_time) FILTER (WHERE event_type = 'run_started') AS start_time
  FROM ev GROUP BY run_id
),
ledger AS (
  SELECT r.run_id, r.pipeline_name,
         CASE l.event_type WHEN 'run_succeeded' THEN 'SUCCESS' WHEN 'run_failed' THEN 'FAILED' ELSE 'RUNNING' END
           AS status,
         r.start_time,
         CASE WHEN l.event_type IN ('run_succeeded', 'run_failed') THEN l.event_time END AS end_time,
         l.event_type AS last_type, l.event_time AS last_event_time,
         l.records_processed AS last_records, l.error_message AS last_error
  FROM runs r JOIN ranked l ON l.run_id = r.run_id AND l.rn = 1
)
"""

RUN_LEDGER_SQL = _LEDGER_CTE + """
SELECT run_id, pipeline_name, status, start_time, end_time,
       CAST(trunc((epoch_us(end_time) - epoch_us(start_time)) / 1000000.0) AS INTEGER) AS duration_seconds,
       CASE WHEN status = 'SUCCESS' THEN last_records END AS records_processed,
       CASE WHEN status = 'FAILED' THEN last_error END AS error_message
FROM ledger
"""

STEP_FAILURE_COUNTS_SQL = """
SELECT step, count(DISTINCT event_id) AS failures, count(DISTINCT run_id) AS runs
FROM run_events WHERE event_type = 'step_failed' GROUP BY step
"""

STALE_RUNNING_RUNS_SQL = _LEDGER_CTE + """
SELECT l.run_id, l.pipeline_name, l.start_time, l.last_event_time, s.step AS last_step,
       (epoch_us((SELECT max(event_time) FROM run_events)) - epoch_us(l.last_event_time)) / 3600000000.0
         AS hours_idle
FROM ledger l LEFT JOIN stepped s ON s.run_id = l.run_id AND s.rn = 1
WHERE l.status = 'RUNNING'
  AND epoch_us((SELECT max(event_time) FROM run_events)) - epoch_us(l.last_event_time) > 6 * 3600000000
"""

RUN_OUTCOMES_MONTHLY_SQL = _LEDGER_CTE + """
SELECT pipeline_name, CAST(date_trunc('month', start_time) AS DATE) AS month,
       count(*) AS runs,
       count(*) FILTER (WHERE status = 'SUCCESS') AS succeeded,
       count(*) FILTER (WHERE status = 'FAILED') AS failed,
       count(*) FILTER (WHERE status = 'RUNNING') AS running,
       avg(CAST(trunc((epoch_us(end_time) - epoch_us(start_time)) / 1000000.0) AS INTEGER)) AS avg_duration_seconds
FROM ledger WHERE start_time IS NOT NULL
GROUP BY pipeline_name, month
"""

LEDGER_COLUMNS = (
    "run_id",
    "pipeline_name",
    "status",
    "start_time",
    "end_time",
    "duration_seconds",
    "records_processed",
    "error_message",
)


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated (naive timestamps, no zone)."""
    diff = F.timestamp_diff("MICROSECOND", start, end)
    return F.when(start.isNotNull() & end.isNotNull(), (diff / F.lit(1_000_000)).cast("long").cast("int"))


def hours_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(3_600_000_000.0)


def run_state(events: DataFrame, key: str = "run_id") -> DataFrame:
    """Per run: pipeline name, earliest start, latest event and latest event with a step."""
    latest = F.struct("event_time", "event_id", "event_type", "step", "records_processed", "error_message")
    with_step = F.when(F.col("step").isNotNull(), F.struct("event_time", "event_id", "step"))
    return events.groupBy(key).agg(
        F.max("pipeline_name").alias("pipeline_name"),
        F.min(F.when(F.col("event_type") == "run_started", F.col("event_time"))).alias("start_time"),
        F.max(latest).alias("last"),
        F.max(with_step).alias("last_with_step"),
    )


def ledger_from_state(state: DataFrame, key: str = "run_id") -> DataFrame:
    last = F.col("last")
    status = (
        F.when(last["event_type"] == "run_succeeded", F.lit("SUCCESS"))
        .when(last["event_type"] == "run_failed", F.lit("FAILED"))
        .otherwise(F.lit("RUNNING"))
    )
    ended = status != F.lit("RUNNING")
    return (
        state.withColumn("status", status)
        .withColumn("end_time", F.when(ended, last["event_time"]))
        .select(
            key,
            "pipeline_name",
            "status",
            "start_time",
            "end_time",
            seconds_between(F.col("start_time"), F.col("end_time")).alias("duration_seconds"),
            F.when(F.col("status") == "SUCCESS", last["records_processed"]).cast("int").alias("records_processed"),
            F.when(F.col("status") == "FAILED", last["error_message"]).alias("error_message"),
        )
    )


def run_ledger(events: DataFrame) -> DataFrame:
    """Current state of every run: status, start and end, duration, records, error."""
    return ledger_from_state(run_state(events))


def step_failure_counts(events: DataFrame) -> DataFrame:
    """Per step with failures: distinct failed-step events and distinct runs among them."""
    failed = events.filter(F.col("event_type") == "step_failed").select("step", "event_id", "run_id").distinct()
    return failed.groupBy("step").agg(
        F.count_distinct("event_id").cast("bigint").alias("failures"),
        F.count_distinct("run_id").cast("bigint").alias("runs"),
    )


def stale_running_runs(events: DataFrame, idle_hours: float = 6.0) -> DataFrame:
    """RUNNING runs whose latest event is more than ``idle_hours`` before the log's end."""
    state = run_state(events)
    ledger = ledger_from_state(state).select("run_id", "status")
    log_end = events.agg(F.max("event_time").alias("log_end"))
    running = state.join(ledger.filter(F.col("status") == "RUNNING"), "run_id").crossJoin(log_end)
    idle = hours_between(F.col("last")["event_time"], F.col("log_end"))
    return running.filter(idle > F.lit(idle_hours)).select(
        "run_id",
        "pipeline_name",
        "start_time",
        F.col("last")["event_time"].alias("last_event_time"),
        F.col("last_with_step")["step"].alias("last_step"),
        idle.alias("hours_idle"),
    )


def run_outcomes_monthly(events: DataFrame) -> DataFrame:
    """Runs per pipeline and start month: counts by status and mean duration."""
    ledger = run_ledger(events).filter(F.col("start_time").isNotNull())
    return ledger.groupBy("pipeline_name", F.trunc(F.to_date("start_time"), "month").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("runs"),
        F.count_if(F.col("status") == "SUCCESS").cast("bigint").alias("succeeded"),
        F.count_if(F.col("status") == "FAILED").cast("bigint").alias("failed"),
        F.count_if(F.col("status") == "RUNNING").cast("bigint").alias("running"),
        F.avg("duration_seconds").alias("avg_duration_seconds"),
    )
