"""Counts of past runs against one ingest per run."""

from __future__ import annotations

import bisect
import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from feedyard import jobs
from feedyard.operators.cutoffs import counts_before
from feedyard.operators.validate import RuleSet
from feedyard.plans.ingest import FeedRun
from feedyard.plans.reconciliation import ledger_reconciliation
from feedyard.sources.tables import SCHEMAS, FeedTables, read_table


def test_counts_before_equal_a_count_for_each_question(spark):
    rng, start = random.Random(4), dt.datetime(2025, 1, 1)
    time = lambda: start + dt.timedelta(hours=rng.randrange(-400, 2_000))
    points = [(rng.choice("ab"), time(), rng.choice([None, time()]), rng.choice([1, 1, -1])) for _ in range(600)]
    questions = [(i, rng.choice("abc"), time(), time()) for i in range(70)]
    found = counts_before(
        spark.createDataFrame(points, "series string, time timestamp_ntz, date timestamp_ntz, change long"),
        spark.createDataFrame(questions, "id int, series string, time_cutoff timestamp_ntz, date_cutoff timestamp_ntz"),
    )
    expected = {i: sum(c for s, t, d, c in points if s == series and t < before and (d is None or d < by)) for i, series, before, by in questions}
    assert {r.id: r.total for r in found.collect()} == expected


@pytest.mark.parametrize("snapshot", ["sf0.001", "odd"])
def test_runs_equal_an_ingest_of_their_files(spark, snapshot):
    tables = FeedTables.read(spark, data_dir(snapshot))
    parameters = read_table(spark, data_dir(snapshot), "run_parameters")
    times = sorted(r[0] for r in parameters.select("landed_before").collect())
    extra = [(-1, "active", dt.datetime(2000, 1, 1), dt.datetime(2026, 7, 1)), (-2, "no such rules", times[-1], times[-1]), (-3, "strict", times[-1], times[len(times) // 2])]
    parameters = parameters.unionByName(spark.createDataFrame(extra, SCHEMAS["run_parameters"]))
    events = read_table(spark, data_dir(snapshot), "run_events")
    found = {r.run_id: r for r in ledger_reconciliation(FeedRun(tables), parameters, events).collect()}
    runs = {r.run_id: r for r in parameters.collect()}
    assert set(found) == set(runs) and found[-1].matches is None
    assert (found[-1].files_seen, found[-1].records_extracted, found[-1].records_valid) == (0, 0, 0)
    ledger = {r.run_id: r for r in jobs.run_ledger_job(spark, data_dir(snapshot)).collect()}
    landed = sorted(r[0] for r in FeedRun(tables).feeds.select("modified_at").collect())
    for run_id, row in found.items():
        processed = ledger[run_id].records_processed if run_id in ledger else None
        assert row.files_seen == bisect.bisect_left(landed, runs[run_id].landed_before)
        assert row.records_processed == processed and row.matches == (None if processed is None else processed == row.records_extracted)
    known = sorted(i for i in runs if runs[i].rule_set in ("active", "strict"))
    for run_id in [-3, -2, *known[3 :: len(known) // 3]]:
        given = runs[run_id]
        files = tables.feed_files.filter(F.col("modified_at") < F.lit(given.landed_before).cast("timestamp_ntz"))
        run = FeedRun(tables.with_files(files), rule_set=given.rule_set, as_of=given.as_of)
        if run_id == -2:
            run.rules = RuleSet("none", (), ())
        assert (found[run_id].records_extracted, found[run_id].records_valid) == (run.extracted.count(), run.bronze.count())
