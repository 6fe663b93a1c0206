"""Reports on validated records and silver, against plain aggregates over the record-by-record model."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

import model
from conftest import data_dir
from feedyard import jobs
from helpers import canon, spark_rows

HOUR = dt.timedelta(hours=1)


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def run(folder):
    return model.run_model(folder)


@pytest.fixture(scope="module")
def valid(run):
    return [r | {"published": model.valid_date(r["published_date"])} for r in run.records if not r["errors"]]


@pytest.fixture(scope="module")
def silver(valid):
    upper = lambda text: None if text is None else text.strip(" ").upper()
    return [
        r | {"publication_name": upper(r["publication_name"]), "author": upper(r["author"]), "headline": r["headline"].strip(" ")}
        for r in valid
    ]


def groups(rows, key):
    out = defaultdict(list)
    for r in rows:
        out[key(r)].append(r)
    return out


def test_build_silver(spark, folder, silver):
    assert spark_rows(jobs.build_silver_job(spark, folder)) == canon(tuple(r[f] for f in model.FIELDS) for r in silver)


def test_late_deliveries(spark, folder, valid):
    late = [r for r in valid if r["modified_at"] - r["published"] > dt.timedelta(days=7)]
    want = [(r["publication_name"], r["article_id"], r["path"], r["published"], r["modified_at"], (r["modified_at"] - r["published"]) / HOUR) for r in late]
    assert want and spark_rows(jobs.late_deliveries_job(spark, folder)) == canon(want)


def test_delivery_lag_by_vendor(spark, folder, valid):
    want = []
    for vendor, rows in groups(valid, lambda r: r["vendor"]).items():
        lags = [(r["modified_at"] - r["published"]) / HOUR for r in rows]
        want.append((vendor, len(lags), sum(lags) / len(lags), max(lags), sum(lag < 0 for lag in lags)))
    assert spark_rows(jobs.delivery_lag_by_vendor_job(spark, folder)) == canon(want)


def test_content_length_by_publication(spark, folder, silver):
    want = []
    for name, rows in groups(silver, lambda r: r["publication_name"]).items():
        sizes = [len(r["content"]) for r in rows]
        want.append((name, len(sizes), min(sizes), sum(sizes) / len(sizes), max(sizes)))
    assert spark_rows(jobs.content_length_by_publication_job(spark, folder)) == canon(want)


def test_counts_by_day_section_and_country(spark, folder, silver):
    days = Counter((r["publication_name"], r["published"].date()) for r in silver)
    assert spark_rows(jobs.daily_publication_counts_job(spark, folder)) == canon((*k, n) for k, n in days.items())
    months = Counter((r["section"], r["published"].date().replace(day=1)) for r in silver)
    assert spark_rows(jobs.section_counts_job(spark, folder)) == canon((*k, n) for k, n in months.items())
    cube = Counter()
    for r in silver:
        both = (r["country"], r["publication_name"])
        cube.update([(0, *both), (1, both[0], None), (2, None, both[1]), (3, None, None)])
    assert spark_rows(jobs.country_publication_matrix_job(spark, folder)) == canon((*k, n) for k, n in cube.items())


def test_exact_content_duplicates(spark, folder, valid):
    want = []
    for text, rows in groups(valid, lambda r: r["content"]).items():
        if len(rows) > 1:
            first = min((r["publication_name"], r["article_id"]) for r in rows)
            want.append((*first, len(rows), len({r["publication_name"] for r in rows}), len(text)))
    assert spark_rows(jobs.exact_content_duplicates_job(spark, folder)) == canon(want)


def test_shared_ids_across_publications(spark, folder, run):
    keyed = [r for r in run.records if r["publication_name"] and r["article_id"]]
    want = []
    for article_id, rows in groups(keyed, lambda r: r["article_id"]).items():
        names = sorted({r["publication_name"] for r in rows})
        if len(names) > 1:
            want.append((article_id, names, len(rows)))
    assert spark_rows(jobs.shared_ids_across_publications_job(spark, folder)) == canon(want)


def test_alias_spellings(spark, folder, run):
    aliases = {r["alias"]: r["canonical"] for r in model.read(folder, "publication_aliases")}
    spellings = Counter(r["raw"]["publication_name"] for r in run.records if r["raw"]["publication_name"] is not None)
    named = {raw: aliases.get(raw.lower(), raw) for raw in spellings}
    want = [(raw, named[raw], n, raw != named[raw]) for raw, n in spellings.items()]
    assert spark_rows(jobs.alias_spellings_job(spark, folder)) == canon(want)


def test_vendor_quality_scorecard(spark, folder, run):
    registered = {r["vendor"] for r in model.read(folder, "vendor_registry")}
    records = groups(run.records, lambda r: r["vendor"])
    broken = Counter(f["vendor"] for f in run.malformed)
    want = []
    for vendor, files in Counter(f["vendor"] for f in run.feeds).items():
        n, bad = len(records[vendor]), sum(1 for r in records[vendor] if r["errors"])
        want.append((vendor, vendor in registered, files, broken[vendor], n, n - bad, bad, bad / n if n else None))
    assert spark_rows(jobs.vendor_quality_scorecard_job(spark, folder)) == canon(want)


def test_strict_rules_validation(spark, folder):
    strict = model.run_model(folder, rule_set="strict").records
    assert spark_rows(jobs.strict_rules_validation_job(spark, folder)) == canon((r["path"], r["record_pos"], r["errors"]) for r in strict)


def test_hourly_windows_and_alerts(spark, folder):
    records = model.run_model(folder, landing_order=True).records
    windows = defaultdict(lambda: [0, 0])
    for r in records:
        if not r["errors"]:
            start = model.valid_date(r["published_date"]).replace(minute=0, second=0)
            windows[r["publication_name"], start][r["modified_at"] - start - HOUR > dt.timedelta(hours=48)] += 1
    assert spark_rows(jobs.hourly_article_windows_job(spark, folder)) == canon((*k, *n) for k, n in windows.items())
    want = []
    for key, rows in groups(records, lambda r: (r["vendor"], r["modified_at"].date())).items():
        bad = sum(1 for r in rows if r["errors"])
        if len(rows) >= 20 and bad > 0.25 * len(rows):
            want.append((*key, len(rows), bad, bad / len(rows)))
    assert spark_rows(jobs.invalid_rate_alerts_job(spark, folder)) == canon(want)
