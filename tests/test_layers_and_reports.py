"""Layers, serving, orchestration and reports on the smallest snapshot, against the model."""

from __future__ import annotations

import collections
import json
import math
import re

import pytest

import model
from feedyard import jobs
from feedyard.plans import layers
from feedyard.plans.ingest import FeedRun, write_ingest
from feedyard.plans.layers import Layout
from feedyard.plans.orchestrate import orchestrated_run
from feedyard.runtime import work_dir
from feedyard.sources.jdbc import ParquetServingTable
from feedyard.sources.tables import FeedTables
from conftest import data_dir


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def expected(folder):
    return model.run_model(folder)


@pytest.fixture(scope="module")
def silver_rows(expected):
    out = []
    for r in expected.records:
        if r["errors"]:
            continue
        row = dict(r)
        row["publication_name"] = row["publication_name"].strip(" ").upper()
        row["author"] = row["author"].strip(" ").upper() if row["author"] is not None else None
        row["headline"] = row["headline"].strip(" ")
        out.append(row)
    return out


def test_gold_counts_silver_by_country(spark, folder, silver_rows):
    gold = {r.country: r["count"] for r in jobs.build_gold_job(spark, folder).collect()}
    assert gold == dict(collections.Counter(r["country"] for r in silver_rows))


def test_serving_round_trip_and_order(spark, folder, silver_rows):
    served = jobs.serve_article_summary_job(spark, folder).orderBy("position").collect()
    countries = [r.country for r in served]
    non_null = sorted(c for c in countries if c is not None)
    assert countries == non_null + ([None] if None in countries else [])
    assert [r.position for r in served] == list(range(1, len(served) + 1))
    for r in served:
        assert json.loads(r.json) == {"country": r.country, "article_count": r.article_count}
        assert list(json.loads(r.json)) == ["country", "article_count"]


def test_publishing_twice_equals_once(spark, folder):
    layout = Layout(work_dir(spark, "twice"))
    write_ingest(FeedRun(FeedTables.read(spark, folder)), layout.bronze, layout.rejects)
    layers.build_silver(spark, layout)
    layers.build_gold(spark, layout)
    serving = ParquetServingTable(spark, f"{layout.root}/serving")
    once = sorted(map(tuple, layers.publish_summary(spark, layout, serving).collect()), key=repr)
    twice = sorted(map(tuple, layers.publish_summary(spark, layout, serving).collect()), key=repr)
    assert once == twice


def test_rerun_after_a_stopped_run_equals_a_clean_run(spark, folder):
    clean = sorted(map(tuple, jobs.publish_summary_job(spark, folder).collect()), key=repr)
    for stop_after in ("ingest", "bronze_to_silver", "silver_to_gold"):
        layout = Layout(work_dir(spark, "rerun"))
        serving = ParquetServingTable(spark, f"{layout.root}/serving")
        tables = FeedTables.read(spark, folder)
        first = orchestrated_run(spark, FeedRun(tables), layout, serving, 1, fail_after=stop_after).first()
        assert (first.status, first.error_message) == ("FAILED", f"{stop_after} failed")
        second = orchestrated_run(spark, FeedRun(tables), layout, serving, 2).first()
        assert second.status == "SUCCESS" and second.records_processed > 0
        assert sorted(map(tuple, serving.read().collect()), key=repr) == clean
        assert layers.read_rejects(spark, layout).count() == jobs.reject_report_job(spark, folder).count()


def test_configured_ingest(spark, folder, expected):
    rows = {r.config_name: r for r in jobs.configured_ingest_job(spark, folder).collect()}
    valid = sum(1 for r in expected.records if not r["errors"])
    assert rows["default"].bronze_rows == valid and rows["no_hooks"].bronze_rows == valid
    assert rows["bad_stage"].outcome.startswith("Unknown pipeline stage: ") and rows["bad_stage"].bronze_rows is None


def test_layer_reconciliation_balances(spark, folder):
    assert jobs.layer_reconciliation_job(spark, folder).first().balanced is True


def test_duplicate_groups_and_articles(spark, folder, expected):
    keyed = collections.defaultdict(list)
    for r in expected.records:
        if r["publication_name"] and r["article_id"]:
            keyed[(r["publication_name"], r["article_id"])].append(r)
    groups = {(r.publication_name, r.article_id): r for r in jobs.duplicate_groups_job(spark, folder).collect()}
    assert set(groups) == {k for k, v in keyed.items() if len(v) > 1}
    for k, g in groups.items():
        first = keyed[k][0]
        assert (g.copies, g.first_path, g.first_valid) == (len(keyed[k]), first["path"], not first["errors"])
    occurrences = {(r.path, r.record_pos): r.occurrence for r in jobs.duplicate_articles_job(spark, folder).collect()}
    for recs in keyed.values():
        for n, r in enumerate(recs, start=1):
            assert occurrences[(r["path"], r["record_pos"])] == n


def test_rejects_by_reason(spark, folder, expected):
    counts = collections.Counter()
    for r in expected.records:
        for m in r["errors"]:
            counts[(r["vendor"], "Duplicate article_id" if m.startswith("Duplicate article_id ") else m)] += 1
    for f in expected.unknown:
        counts[(f["vendor"], "Unknown vendor")] += 1
    for f in expected.malformed:
        counts[(f["vendor"], "Malformed XML")] += 1
    got = {(r.vendor, r.reason): r.rejects for r in jobs.rejects_by_reason_job(spark, folder).collect()}
    assert got == dict(counts)


def test_field_fill_rates(spark, folder, expected):
    got = {(r.vendor, r.field): (r.records, r.filled) for r in jobs.field_fill_rates_job(spark, folder).collect()}
    by_vendor = collections.defaultdict(list)
    for r in expected.records:
        by_vendor[r["vendor"]].append(r)
    for vendor, recs in by_vendor.items():
        for f in model.FIELDS:
            assert got[(vendor, f)] == (len(recs), sum(1 for r in recs if r[f]))


def test_top_authors_and_terms(spark, folder, silver_rows):
    authors = collections.Counter(r["author"] for r in silver_rows if r["author"])
    ranked = sorted(authors.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    got = [(r.rank, r.author, r.articles) for r in jobs.top_authors_job(spark, folder).orderBy("rank").collect()]
    assert got == [(i + 1, a, n) for i, (a, n) in enumerate(ranked)]
    terms = collections.Counter()
    for r in silver_rows:
        if r["headline"]:
            terms.update({t.lower() for t in re.findall(r"[^\W\d_]+", r["headline"])})
    top = sorted(terms.items(), key=lambda kv: (-kv[1], kv[0]))[:50]
    got_terms = [(r.term, r.headlines) for r in jobs.approx_top_headline_terms_job(spark, folder).collect()]
    assert sorted(got_terms) == sorted(top)


def test_approximate_reports_within_bounds(spark, folder, silver_rows):
    by_pub = collections.defaultdict(list)
    for r in silver_rows:
        by_pub[r["publication_name"]].append(len(r["content"]))
    for row in jobs.approx_content_length_quantiles_job(spark, folder).collect():
        lengths = sorted(by_pub[row.publication_name])
        n = len(lengths)
        assert row.articles == n
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(lengths) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9
    authors = collections.defaultdict(set)
    for r in silver_rows:
        authors[r["country"]]
        if r["author"]:
            authors[r["country"]].add(r["author"])
    for row in jobs.approx_distinct_authors_job(spark, folder).collect():
        exact = len(authors[row.country])
        assert abs(row.authors_estimate - exact) <= 0.05 * exact


def test_stratified_sample_sizes(spark, folder, expected):
    bronze = collections.Counter(r["publication_name"] for r in expected.records if not r["errors"])
    sample = jobs.stratified_article_sample_job(spark, folder).collect()
    got = collections.Counter(r.publication_name for r in sample)
    assert got == {p: math.ceil(0.01 * n) for p, n in bronze.items()}
    again = jobs.stratified_article_sample_job(spark, folder).collect()
    assert sorted(map(tuple, sample)) == sorted(map(tuple, again))


def test_daily_merge_keeps_latest_day(spark, folder):
    files = model.read(folder, "feed_files")
    days = collections.defaultdict(list)
    for f in files:
        days[f["modified_at"].date()].append(f)
    table = {}
    for day in sorted(days):
        run = model.run_model(folder, files=days[day])
        for r in run.records:
            if not r["errors"]:
                key = (r["publication_name"], r["article_id"])
                first = table.get(key, {}).get("first_day", day)
                table[key] = {**{f: r[f] for f in model.FIELDS}, "first_day": first, "last_day": day}
    got = {(r.publication_name, r.article_id): r.asDict() for r in jobs.incremental_daily_merge_job(spark, folder).collect()}
    assert got == {k: v for k, v in table.items()}


def test_summary_change_between_runs(spark, folder):
    import datetime as dt

    files = model.read(folder, "feed_files")
    before = model.run_model(folder, files=[f for f in files if f["modified_at"] < dt.datetime(2026, 1, 1)])
    after = model.run_model(folder, files=files)
    cb = collections.Counter(r["country"] for r in before.records if not r["errors"])
    ca = collections.Counter(r["country"] for r in after.records if not r["errors"])
    got = {r.country: (r.before_count, r.after_count, r.delta) for r in jobs.summary_change_between_runs_job(spark, folder).collect()}
    assert got == {c: (cb[c], ca[c], ca[c] - cb[c]) for c in set(cb) | set(ca)}


def _lag_hours(r):
    published = model.valid_date(r["published_date"])
    return (r["modified_at"] - published).total_seconds() / 3600.0


def test_publication_freshness(spark, folder, expected):
    groups = collections.defaultdict(list)
    for r in expected.records:
        if not r["errors"]:
            month = model.valid_date(r["published_date"]).date().replace(day=1)
            groups[(r["publication_name"], month)].append(_lag_hours(r))
    got = {(r.publication_name, r.month): r for r in jobs.publication_freshness_job(spark, folder).collect()}
    assert set(got) == set(groups)
    for key, lags in groups.items():
        row = got[key]
        assert row.articles == len(lags)
        assert abs(row.fresh_share - sum(1 for x in lags if x <= 1.0) / len(lags)) < 1e-9
        ordered = sorted(lags)
        target = math.ceil(0.5 * len(ordered))
        assert any(abs(v - row.median_lag_hours) < 1e-6 for v in ordered[max(0, target - 1 - 1): target + 1])


def test_cross_vendor_republication(spark, folder, expected):
    bodies = collections.defaultdict(list)
    for r in expected.records:
        if not r["errors"] and r["content"] is not None:
            bodies[r["content"]].append(r)
    want = {}
    for recs in bodies.values():
        if len({r["vendor"] for r in recs}) >= 2:
            first = min(recs, key=lambda r: (r["modified_at"], r["vendor"], r["publication_name"], r["article_id"]))
            want[(first["publication_name"], first["article_id"])] = (len({r["vendor"] for r in recs}), len(recs))
    got = {(r.first_publication, r.first_article_id): (r.vendors, r.articles)
           for r in jobs.cross_vendor_republication_job(spark, folder).collect()}
    assert got == want
