"""Trends over all arrived files, against counts over the record-by-record model."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

import model
from conftest import data_dir
from feedyard import jobs
from helpers import canon, spark_rows


@pytest.fixture(scope="module")
def arrived():
    folder = data_dir("sf0.001")
    return folder, model.run_model(folder, files=model.read(folder, "feed_arrivals"))


def test_reject_trend_by_rule(spark, arrived):
    folder, expected = arrived
    records, rejected = Counter(), Counter()
    for r in expected.records:
        day = r["modified_at"].date()
        week = day - dt.timedelta(days=day.weekday())
        records[week] += 1
        rejected.update(("Duplicate article_id" if e.startswith("Duplicate") else e, week) for e in r["errors"])
    rules = {rule for rule, _ in rejected}
    want = [(rule, week, rejected[rule, week], n, rejected[rule, week] / n) for rule in rules for week, n in records.items()]
    assert want and spark_rows(jobs.reject_trend_by_rule_job(spark, folder)) == canon(want)


def test_vendor_mapping_drift(spark, arrived):
    folder, expected = arrived
    names = {r["vendor"]: r["mapping_name"] for r in model.read(folder, "vendor_registry")}
    targets = {(r["mapping_name"], r["target"]) for r in model.read(folder, "vendor_mappings")}
    want = []
    for vendor, name in names.items():
        own = [(r["modified_at"].date().replace(day=1), r) for r in expected.records if r["vendor"] == vendor]
        for field in (f for f in model.FIELDS if (name, f) in targets):
            for month in {m for m, _ in own}:
                now = [bool(r[field]) for m, r in own if m == month]
                before = [bool(r[field]) for m, r in own if m < month]
                if before and 2 * sum(now) * len(before) < sum(before) * len(now):
                    want.append((vendor, month, field, len(now), sum(now) / len(now), sum(before) / len(before)))
    assert spark_rows(jobs.vendor_mapping_drift_job(spark, folder)) == canon(want)
