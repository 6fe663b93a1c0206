"""Stage order, stages of the user's own, vendor hooks and document encodings. All feeds are made up for the tests."""

from __future__ import annotations

import pytest

import model
from conftest import data_dir
from feedyard import jobs
from feedyard.plans import reports
from feedyard.plans.ingest import DEFAULT_STAGES, FeedRun, UnknownStageError
from feedyard.plans.layers import standardize_silver
from feedyard.sources.tables import FeedTables
from feedyard.sources.xml_records import parse_feed
from helpers import canon, spark_rows


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def tables(spark, folder):
    return FeedTables.read(spark, folder)


def test_validator_before_normalisation_judges_raw_publications(spark):
    tables = FeedTables.read(spark, data_dir("sf0.01"))
    early = FeedRun(tables, stages=("pre_generic", "parser", "validator", "post_generic"))
    raw = FeedRun(tables, stages=("pre_generic", "parser", "validator"))
    usual = FeedRun(tables)
    verdicts = lambda run: spark_rows(run.validated.select("path", "record_pos", "errors"))
    assert verdicts(early) == verdicts(raw) != verdicts(usual)
    assert spark_rows(early.validated.select("path", "record_pos", "author")) == spark_rows(usual.validated.select("path", "record_pos", "author"))


def test_stages_on_the_wrong_side_of_the_parser_do_nothing(tables):
    run = FeedRun(tables, stages=("validator", "post_generic", "parser", "pre_generic"))
    plain = FeedRun(tables, stages=("parser",))
    assert spark_rows(run.validated) == spark_rows(plain.validated)


def test_unknown_stage_fails_before_any_read():
    with pytest.raises(UnknownStageError, match="Unknown pipeline stage: polish"):
        FeedRun(None, stages=(*DEFAULT_STAGES, "polish"))


def test_user_stage_fills_publications_before_aliases(spark, folder):
    aliases = {r["alias"]: r["canonical"] for r in model.read(folder, "publication_aliases")}
    seen, want = set(), []
    for r in model.run_model(folder).records:
        name = r["publication_name"] or aliases.get(r["vendor"].lower(), r["vendor"]).strip()
        errors = [e for e in r["errors"] if not e.startswith("Duplicate") and e != "publication_name is missing"]
        repeated = (name, r["article_id"]) in seen
        if r["article_id"]:
            seen.add((name, r["article_id"]))
        if not errors and not repeated:
            want.append(tuple(name if f == "publication_name" else r[f] for f in model.FIELDS))
    assert spark_rows(jobs.custom_stage_ingest_job(spark, folder)) == canon(want)


def test_hook_changes_one_vendor_only(spark, folder, tables):
    usual = {tuple(r) for r in FeedRun(tables).bronze.collect()}
    hooked = {tuple(r) for r in jobs.vendor_hook_ingest_job(spark, folder).collect()}
    assert usual <= hooked
    meridian = [r for r in model.run_model(folder).records if r["vendor"] == "Meridian"]
    repaired = {r["article_id"] for r in meridian if "T" in (r["raw"]["published_date"] or "")}
    assert {row[0] for row in hooked - usual} <= repaired


def test_hook_sees_cleaned_text_and_comes_before_extraction():
    from feedyard.plans.repairs import space_between_date_and_time as hook

    content = b"<a><r><pubDate>\n 2025-01-02T03:04:05Z </pubDate><other>2025-01-02T03:04:05Z</other></r></a>"
    sources = [("published_date", "pubDate"), ("headline", "other")]
    read = lambda **kw: {k: v[0] for k, v in parse_feed(content, "r", sources, ["published_date", "headline"], **kw)[1][0].items()}
    assert read(hook=hook) == {"published_date": "2025-01-02 03:04:05", "headline": "2025-01-02T03:04:05Z"}
    assert read(hook=hook, clean_before_hook=False)["published_date"] == "2025-01-02T03:04:05Z"
    assert read()["published_date"] == "2025-01-02T03:04:05Z"


@pytest.mark.parametrize("encoding", ["Shift_JIS", "GB2312", "EUC-JP", "ISO-8859-1", "UTF-16"])
def test_declared_encodings(encoding):
    title = "José" if encoding == "ISO-8859-1" else "中日"
    content = f'<?xml version="1.0" encoding="{encoding}"?><a><r><t>{title}</t></r></a>'.encode(encoding)
    ok, records = parse_feed(content, "r", [("headline", "t")], ["headline"])
    assert ok and records == [{"headline": (title, False)}]


def test_broken_multi_byte_document_is_unreadable():
    assert parse_feed(b'<?xml version="1.0" encoding="Shift_JIS"?><a>\x81</a>', "r", [], []) == (False, [])


def test_section_counts_move_no_article_bodies(tables):
    plan = reports.section_counts(standardize_silver(FeedRun(tables).bronze))._jdf.queryExecution().executedPlan().toString()
    exchanged = [line for line in plan.split("\n") if "Exchange" in line]
    assert exchanged
    after_join = plan[: plan.index("Join")]
    assert "content#" not in after_join


def test_lost_corrections(spark):
    folder = data_dir("sf0.01")
    firsts, want = {}, []
    fields = [f for f in model.FIELDS if f not in ("publication_name", "article_id")]
    for r in model.run_model(folder).records:
        key = (r["publication_name"], r["article_id"])
        if all(key):
            first = firsts.setdefault(key, r)
            changed = [f for f in fields if r[f] != first[f]]
            if changed:
                want.append((r["path"], r["record_pos"], *key, changed, len(r["errors"]) == 1))
    assert want and spark_rows(jobs.lost_corrections_job(spark, folder)) == canon(want)


def test_a_failed_run_reports_its_cause(spark, small_dir):
    rows = {r.config_name: r for r in jobs.run_failure_causes_job(spark, small_dir).collect()}
    failed = rows["bad_stage"]
    assert (failed.status, failed.failed_step, failed.error_message) == ("FAILED", "ingest", "ingest failed")
    assert failed.cause.startswith("Unknown pipeline stage: ")
    assert tuple(rows["default"])[1:] == ("SUCCESS", None, None, None)
