"""Gap-based sessions per key that stay parallel for a hot key.

A session starts at a key's first event and whenever an event comes more than ``gap``
after the previous one (equal times share a session). ``Window.partitionBy(key)`` would
put all of a hot key's events in one task, so the work is split by time bucket:

1. Sessions are found inside each ``(key, bucket)`` with a window over that bucket only.
2. Each bucket is summarised (first and last time, and the start of its last session
   if it started inside the bucket). A window over the per-key list of buckets -- one row
   per active bucket, not per event -- decides whether a bucket's first session continues
   the previous bucket's last one, and carries the true start forward.
3. Local sessions are grouped by their true start.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# DuckDB statement of the 30-minute delivery sessions of the feed files, used to test them.
VENDOR_DELIVERY_SESSIONS_SQL = r"""
WITH feeds AS (
  SELECT regexp_extract(path, '^file:/landing/newsfeeds/([^/]+)/raw/([^/]+\.xml)$', 1) AS vendor,
         modified_at, length
  FROM feed_files
  WHERE regexp_matches(path, '^file:/landing/newsfeeds/([^/]+)/raw/([^/]+\.xml)$')
),
flagged AS (
  SELECT *, CASE WHEN lag(modified_at) OVER w IS NULL
                   OR modified_at - lag(modified_at) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS starts
  FROM feeds WINDOW w AS (PARTITION BY vendor ORDER BY modified_at)
),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY vendor ORDER BY modified_at ROWS UNBOUNDED PRECEDING) AS session
  FROM flagged
)
SELECT vendor, min(modified_at) AS session_start, max(modified_at) AS session_end,
       count(*) AS files, sum(length) AS bytes
FROM numbered GROUP BY vendor, session
"""


def gap_sessions(
    events: DataFrame,
    key: str,
    time: str,
    gap: dt.timedelta = dt.timedelta(minutes=30),
    bucket: dt.timedelta = dt.timedelta(hours=1),
    measures: dict | None = None,
) -> DataFrame:
    """One row per session: key, ``session_start``, ``session_end``, ``events`` and the
    sums of the ``measures`` columns (``{output_name: column_name}``)."""
    measures = measures or {}
    gap_us = int(gap.total_seconds() * 1_000_000)
    bucket_us = int(bucket.total_seconds() * 1_000_000)
    micros = F.unix_micros(F.col(time).cast("timestamp"))
    df = events.select(key, time, *measures.values()).withColumn("_b", F.floor(micros / F.lit(bucket_us)))

    # 1. sessions inside each (key, bucket)
    in_bucket = Window.partitionBy(key, "_b").orderBy(time)
    prev = F.lag(time).over(in_bucket)
    starts_here = prev.isNull() | (F.timestamp_diff("MICROSECOND", prev, F.col(time)) > F.lit(gap_us))
    df = df.withColumn("_start", starts_here.cast("int"))
    df = df.withColumn("_local", F.sum("_start").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)))
    local = df.groupBy(key, "_b", "_local").agg(
        F.min(time).alias("_first"),
        F.max(time).alias("_last"),
        F.count(F.lit(1)).alias("_events"),
        *[F.sum(c).alias(f"_m_{name}") for name, c in measures.items()],
    )

    # 2. stitch buckets: does a bucket's first session continue the previous bucket?
    per_bucket = local.groupBy(key, "_b").agg(
        F.min("_first").alias("_bfirst"),
        F.max("_last").alias("_blast"),
        F.max("_local").alias("_nlocal"),
        F.max(F.struct("_local", "_first")).alias("_lastsession"),
    )
    by_bucket = Window.partitionBy(key).orderBy("_b")
    prev_last = F.lag("_blast").over(by_bucket)
    continues = prev_last.isNotNull() & (F.timestamp_diff("MICROSECOND", prev_last, F.col("_bfirst")) <= F.lit(gap_us))
    per_bucket = per_bucket.withColumn("_continues", continues)
    # start of the bucket's last session when it started inside the bucket, else unknown
    anchor = F.when(
        (F.col("_nlocal") > 1) | ~F.col("_continues"), F.col("_lastsession")["_first"]
    )
    per_bucket = per_bucket.withColumn("_anchor", anchor).withColumn(
        "_carried",
        F.last("_anchor", ignorenulls=True).over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)),
    )

    # 3. every local session's true start
    joined = local.join(per_bucket.select(key, "_b", "_continues", "_carried"), [key, "_b"])
    true_start = F.when((F.col("_local") == 1) & F.col("_continues"), F.col("_carried")).otherwise(F.col("_first"))
    return (
        joined.withColumn("session_start", true_start)
        .groupBy(key, "session_start")
        .agg(
            F.max("_last").alias("session_end"),
            F.sum("_events").cast("bigint").alias("events"),
            *[F.sum(f"_m_{name}").cast("bigint").alias(name) for name in measures],
        )
    )
