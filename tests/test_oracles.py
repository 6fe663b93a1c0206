"""Queries whose result SQL can state, checked against DuckDB on the same tables."""

from __future__ import annotations

import pytest

from feedyard import jobs
from feedyard.functions import text
from feedyard.operators import extract, ledger, sessions
from feedyard.sources import landing
from helpers import canon, duck, spark_rows
from conftest import data_dir

CASES = [
    ("feed_scan", jobs.feed_scan_job, landing.FEED_SCAN_SQL),
    ("path_lineage", jobs.path_lineage_job, landing.PATH_LINEAGE_SQL),
    ("vendor_mapping_join", jobs.vendor_mapping_join_job, extract.VENDOR_MAPPING_JOIN_SQL),
    ("unknown_vendor_rejects", jobs.unknown_vendor_rejects_job, extract.UNKNOWN_VENDOR_REJECTS_SQL),
    ("unknown_vendor_files", jobs.unknown_vendor_files_job, extract.UNKNOWN_VENDOR_FILES_SQL),
    ("strip_whitespace", jobs.strip_whitespace_job, text.STRIP_WHITESPACE_SQL),
    ("collapse_whitespace", jobs.collapse_whitespace_job, text.COLLAPSE_WHITESPACE_SQL),
    ("run_ledger", jobs.run_ledger_job, ledger.RUN_LEDGER_SQL),
    ("step_failure_counts", jobs.step_failure_counts_job, ledger.STEP_FAILURE_COUNTS_SQL),
    ("stale_running_runs", jobs.stale_running_runs_job, ledger.STALE_RUNNING_RUNS_SQL),
    ("run_outcomes_monthly", jobs.run_outcomes_monthly_job, ledger.RUN_OUTCOMES_MONTHLY_SQL),
    ("vendor_delivery_sessions", jobs.vendor_delivery_sessions_job, sessions.VENDOR_DELIVERY_SESSIONS_SQL),
]


@pytest.mark.parametrize("snapshot", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, snapshot, name, job, sql):
    folder = data_dir(snapshot)
    expected = canon(duck(folder).execute(sql).fetchall())
    got = spark_rows(job(spark, folder))
    assert got == expected


def test_streaming_ledger_matches_sql(spark, odd_dir):
    expected = canon(duck(odd_dir).execute(ledger.RUN_LEDGER_SQL).fetchall())
    assert spark_rows(jobs.streaming_run_ledger_job(spark, odd_dir)) == expected
