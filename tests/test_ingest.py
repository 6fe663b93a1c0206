"""Ingest agrees with the record-by-record model, and hand-written feeds hit every rule.

The feeds below are made up for the tests: invented vendors, names and text.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

import model
from feedyard.operators.extract import mapped_projection
from feedyard.plans.ingest import FeedRun
from feedyard.sources.tables import FEED_FILES_SCHEMA, FeedTables
from conftest import data_dir

ROOT = "file:/landing/newsfeeds"


# -- agreement with the model on the given snapshots ------------------------------------
@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def snapshot(request, spark):
    folder = data_dir(request.param)
    return FeedRun(FeedTables.read(spark, folder)), model.run_model(folder)


def test_records_and_errors_match_model(snapshot):
    run, expected = snapshot
    got = {(r.path, r.record_pos): r.asDict() for r in run.validated.collect()}
    assert set(got) == {(r["path"], r["record_pos"]) for r in expected.records}
    for rec in expected.records:
        row = got[(rec["path"], rec["record_pos"])]
        for field in (*model.FIELDS, "errors"):
            assert row[field] == rec[field], (rec["path"], rec["record_pos"], field)


def test_file_level_results_match_model(snapshot):
    run, expected = snapshot
    assert {r.path for r in run.quarantine.collect()} == {f["path"] for f in expected.malformed}
    assert {r.path for r in run.unknown_vendor_rejects.collect()} == {f["path"] for f in expected.unknown}
    summary = run.run_summary.first()
    valid = sum(1 for r in expected.records if not r["errors"])
    assert summary.valid_total == valid
    assert summary.record_rejects == len(expected.records) - valid
    assert summary.file_rejects == len(expected.unknown) + len(expected.malformed)
    assert run.reject_report.count() == summary.invalid_total


def test_file_metrics_reconcile(snapshot):
    run, expected = snapshot
    metrics = {r.path: r for r in run.file_metrics.collect()}
    for path, readable in expected.readable.items():
        m = metrics[path]
        recs = [r for r in expected.records if r["path"] == path]
        assert m.files_processed == int(readable)
        assert m.records_processed == len(recs)
        assert m.valid_records == sum(1 for r in recs if not r["errors"])
        assert m.valid_records + m.invalid_records == m.records_processed


def test_bronze_key_is_unique_and_filled(snapshot):
    run, _ = snapshot
    bronze = run.bronze
    assert bronze.count() == bronze.select("publication_name", "article_id").distinct().count()
    assert bronze.filter(F.coalesce(F.col("publication_name"), F.lit("")) == "").count() == 0


# -- hand-written feeds ------------------------------------------------------------------
def _doc(**fields) -> str:
    body = "".join(f"<{k}>{v}</{k}>" for k, v in fields.items() if v is not None)
    return f"<document>{body}</document>"


def _ok(id_, pub="Alpha Wire", date="2025-01-02 03:04:05", headline="A headline", **extra) -> str:
    return _doc(id=id_, publication_name=pub, pubDate=date, headline=headline,
                longtext="<p>Body one.</p><p>Body two.</p>", **extra)


def _package(*records: str, decl: str = '<?xml version="1.0" encoding="UTF-8"?>') -> bytes:
    return (decl + "<package>" + "".join(records) + "</package>").encode("utf-8")


FILES = {
    "Alpha/raw/a1.xml": _package(
        _ok("1", authors="o'neil", country="Utopia"),
        _ok("2", headline="", date="2025-13-01 00:00:00"),
        _ok("3", date="2026-07-01 00:00:00"),
        _ok("4", date="2026-07-01 00:00:01"),
        _ok("5", date="2024-7-5 9:3:0"),
        _doc(publication_name="Alpha Wire", pubDate="2025-01-01 00:00:00", headline="no id", longtext="x"),
        _doc(publication_name="Alpha Wire", pubDate="2025-01-01 00:00:00", headline="no id", longtext="x"),
        _ok("0"),
        "<document><id>007</id><id>8</id><publication_name>Alpha Wire</publication_name>"
        "<pubDate>2025-01-01 00:00:00</pubDate><headline>h</headline>"
        "<longtext>x<b>y</b>z &lt;k&gt; <![CDATA[a<k>b]]></longtext></document>",
        "<bundle>" + _ok("99") + "</bundle>",
        _ok("6", headline="\t Tabs\u00a0and\u2028\n lines  "),
    ),
    "Alpha/raw/a2.xml": _package(
        _ok("1", pub="ALPHA WIRE"),
        _ok("7", pub="Other"),
        _ok("7", pub="OTHER"),
        _ok("8", date="bad"),
    ),
    "Alpha/raw/a3.xml": _package(_ok("8")),
    "Alpha/raw/empty_root.xml": _package(),
    "Alpha/raw/zero.xml": b"",
    "Alpha/raw/broken.xml": _package(_ok("50"))[:-5],
    "Alpha/raw/junk.xml": _package(_ok("51")) + b"<!-- trailer -->END",
    "Alpha/raw/comment_after.xml": _package(_ok("52")) + b"\n<!-- fine -->\n",
    "Alpha/raw/ns.xml": b'<package xmlns="urn:x">' + _ok("53").encode() + b"</package>",
    "Alpha/raw/latin1.xml": '<?xml version="1.0" encoding="ISO-8859-1"?><package>'.encode()
    + _ok("54", authors="josé").encode("latin-1") + b"</package>",
    "Alpha/raw/retry/r.xml": _package(_ok("60")),
    "Alpha/archive/old.xml": _package(_ok("61")),
    "Alpha/raw/notes.txt": _package(_ok("62")),
    "Beta Desk/raw/b1.xml": b"<wire><story><story_id>1</story_id><outlet>Beta</outlet>"
    b"<released>2025-01-01 00:00:00</released><title>T</title><body><para>P</para></body>"
    b"<meta><desk>x</desk></meta></story></wire>",
    "Nowhere/raw/n1.xml": _package(_ok("70"), _ok("71"), _ok("72")),
}


@pytest.fixture(scope="module")
def handmade(spark):
    modified = dt.datetime(2025, 6, 1)
    rows = [(f"{ROOT}/{p}", modified, len(c), bytearray(c)) for p, c in FILES.items()]
    feed_files = spark.createDataFrame(rows, FEED_FILES_SCHEMA)
    registry = spark.createDataFrame([("Alpha", "std"), ("Beta Desk", "wire")], "vendor string, mapping_name string")
    std = [("id", "article_id"), ("publication_name", "publication_name"), ("pubDate", "published_date"),
           ("headline", "headline"), ("authors", "author"), ("longtext", "content"), ("country", "country")]
    wire = [("story_id", "article_id"), ("outlet", "publication_name"), ("released", "published_date"),
            ("title", "headline"), ("body", "content"), ("meta/desk", "section")]
    mappings = spark.createDataFrame(
        [("std", "document", i, t, s) for i, (s, t) in enumerate(std)]
        + [("wire", "story", i, t, s) for i, (s, t) in enumerate(wire)],
        "mapping_name string, record_tag string, field_order int, target string, source_path string",
    )
    rules = spark.createDataFrame(
        [("active", "required", i, f) for i, f in enumerate(
            ["article_id", "headline", "content", "publication_name", "published_date"])]
        + [("active", "date", 1, "published_date")],
        "rule_set string, kind string, position int, field_name string",
    )
    aliases = spark.createDataFrame([("alpha wire", "Alpha Wire"), ("beta", "Beta")], "alias string, canonical string")
    stages = spark.createDataFrame([("default", 1, "parser")], "config_name string, position int, stage_name string")
    tables = FeedTables(feed_files, registry, mappings, rules, aliases, stages)
    run = FeedRun(tables, root=ROOT)
    rows = {(r.file, r.record_pos): r for r in run.validated.collect()}
    return run, rows


def test_only_raw_xml_feeds_are_read(handmade):
    run, _ = handmade
    files = {r.file for r in run.feeds.collect()}
    assert "r.xml" not in files and "old.xml" not in files and "notes.txt" not in files
    assert {r.vendor for r in run.feeds.collect()} == {"Alpha", "Beta Desk", "Nowhere"}


def test_file_level_rejects(handmade):
    run, _ = handmade
    quarantined = {r.file for r in run.quarantine.collect()}
    assert quarantined == {"zero.xml", "broken.xml", "junk.xml"}
    unknown = run.unknown_vendor_rejects.collect()
    assert [(r.file, r.errors) for r in unknown] == [("n1.xml", "Unknown vendor: Nowhere")]
    metrics = {r.path.rsplit("/", 1)[1]: r for r in run.file_metrics.collect()}
    assert tuple(metrics["empty_root.xml"])[2:] == (1, 0, 0, 0)
    assert tuple(metrics["zero.xml"])[2:] == (0, 0, 0, 0)
    assert tuple(metrics["ns.xml"])[2:] == (1, 0, 0, 0)
    assert metrics["comment_after.xml"].records_processed == 1


def test_record_positions_and_nesting(handmade):
    _, rows = handmade
    assert sorted(pos for f, pos in rows if f == "a1.xml") == list(range(1, 11))
    assert not any(r.article_id == "99" for r in rows.values())


def test_field_values(handmade):
    _, rows = handmade
    first = rows[("a1.xml", 1)]
    assert first.author == "O'Neil" and first.content == "Body one. Body two." and first.country == "Utopia"
    repeated = rows[("a1.xml", 9)]
    assert repeated.article_id == "007"
    assert repeated.content == "x y z <k> a<k>b"
    assert rows[("a1.xml", 10)].headline == "Tabs and lines"
    assert rows[("latin1.xml", 1)].author == "José"
    wire = rows[("b1.xml", 1)]
    assert (wire.section, wire.author, wire.country, wire.publication_name) == ("x", None, None, "Beta")


def test_rule_messages(handmade):
    _, rows = handmade
    assert rows[("a1.xml", 1)].errors == []
    assert rows[("a1.xml", 2)].errors == ["headline is missing", "published_date has invalid format"]
    assert rows[("a1.xml", 3)].errors == []
    assert rows[("a1.xml", 4)].errors == ["published_date cannot be in the future"]
    assert rows[("a1.xml", 5)].errors == []
    assert rows[("a1.xml", 6)].errors == ["article_id is missing"]
    assert rows[("a1.xml", 7)].errors == ["article_id is missing"]
    assert rows[("a1.xml", 8)].errors == []


def test_duplicate_claims(handmade):
    _, rows = handmade
    assert rows[("a2.xml", 1)].errors == ["Duplicate article_id '1' for publication 'Alpha Wire'"]
    assert rows[("a2.xml", 2)].errors == [] and rows[("a2.xml", 3)].errors == []
    assert rows[("a2.xml", 4)].errors == ["published_date has invalid format"]
    assert rows[("a3.xml", 1)].errors == ["Duplicate article_id '8' for publication 'Alpha Wire'"]


def test_mapped_projection_kinds(handmade):
    run, _ = handmade
    cells = {(r.path.rsplit("/", 1)[1], r.record_pos, r.target): r for r in mapped_projection(run.exploded).collect()}
    assert cells[("a1.xml", 1, "content")].nested is True
    assert cells[("a1.xml", 1, "headline")].nested is False
    assert cells[("a1.xml", 2, "headline")].value == ""
    assert cells[("a1.xml", 6, "article_id")].found is False
    assert ("b1.xml", 1, "author") not in cells
