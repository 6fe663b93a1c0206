"""Replays, backfills and late claims against the plain model, and the table in key buckets."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import model
from conftest import data_dir
from feedyard.operators.extract import ARTICLE_FIELDS
from feedyard.plans.archive import ArticleArchive, with_fallback_source, with_unknown_vendors
from feedyard.plans.ingest import FeedRun
from feedyard.sources.keyed import KeyedTable
from feedyard.sources.landing import DEFAULT_LANDING_ROOT
from feedyard.sources.tables import SCHEMAS, FeedTables, read_table
from feedyard.streaming.claims import ClaimHistory
from feedyard.streaming.feeds import landed_file_stream


def _articles(records) -> Counter:
    return Counter(tuple(r[f] for f in ARTICLE_FIELDS) for r in records if not r["errors"])


def _stored(archive: ArticleArchive) -> Counter:
    return Counter(tuple(r) for r in archive.articles().select(*ARTICLE_FIELDS).collect())


def _rejects(run: model.ModelRun) -> Counter:
    rejected = Counter((r["file"], ", ".join(r["errors"])) for r in run.records if r["errors"])
    rejected.update((f["file"], f"Unknown vendor: {f['vendor']}") for f in run.unknown)
    rejected.update((f["file"], "Malformed XML") for f in run.malformed)
    return rejected


@pytest.fixture(scope="module")
def arrivals():
    """The second intake, in which vendors rename elements and files overtake each other."""
    return data_dir("sf0.1"), model.read(data_dir("sf0.1"), "feed_arrivals")


def test_replay_with_a_corrected_mapping(spark, arrivals, tmp_path):
    folder, files = arrivals
    tables = FeedTables.read(spark, folder, feed_files=read_table(spark, folder, "feed_arrivals").drop("arrival_seq"))
    archive = ArticleArchive(spark, str(tmp_path))
    archive.add(FeedRun(tables), step=0)
    first = model.run_model(folder, files=files)
    assert _stored(archive) == _articles(first.records)
    assert Counter(map(tuple, archive.reject_report().collect())) == _rejects(first)

    corrected = with_fallback_source(tables.of_vendor("Northgate", DEFAULT_LANDING_ROOT), "Northgate", "headline", "title")
    expected = model.run_model(folder, files=files, fallbacks={("Northgate", "headline"): "title"})
    assert _articles(expected.records) > _articles(first.records)
    for step in (1, 1, 2):  # once more under the same number, as after a failure, and as a step of its own
        archive.add(FeedRun(corrected), step=step)
        assert _stored(archive) == _articles(expected.records)
    assert Counter(map(tuple, archive.reject_report().collect())) == _rejects(expected)


def test_replay_that_changes_keys_settles_other_vendors_claims_again(spark, tmp_path):
    """Made-up feeds of two vendors: the first one's ids move to another element."""
    story = "<story><id>{}</id><new>{}</new><pub>Wire</pub></story>"
    feeds = [("A", "<wire>" + story.format(1, 7) + "</wire>"), ("B", "<wire>" + story.format(1, 0) + story.format(7, 0) + "</wire>")]
    rows = [(f"file:/in/{vendor}/raw/{vendor}.xml", None, len(text), text.encode()) for vendor, text in feeds]
    mappings = [("m", "story", 1, "article_id", "id"), ("m", "story", 2, "publication_name", "pub"), ("n", "story", 1, "article_id", "new"), ("n", "story", 2, "publication_name", "pub")]

    def tables(mapping: str, vendors: str) -> FeedTables:
        frame = lambda data, name: spark.createDataFrame(data, SCHEMAS[name])
        return FeedTables(
            frame([r for r in rows if r[0][9] in vendors], "feed_files"), frame([("A", mapping), ("B", "m")], "vendor_registry"), frame(mappings, "vendor_mappings"),
            frame([("active", "required", 1, "article_id")], "validation_rules"), frame([], "publication_aliases"), frame([], "stage_configs"),
        )

    archive = ArticleArchive(spark, str(tmp_path))
    owners = lambda: {(r.article_id, r.vendor) for r in archive.articles().collect()}
    archive.add(FeedRun(tables("m", "AB"), root="file:/in"), step=0)
    assert owners() == {("1", "A"), ("7", "B")}
    archive.add(FeedRun(tables("n", "A"), root="file:/in"), step=1)
    assert owners() == {("7", "A"), ("1", "B")}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_backfill_of_unknown_vendors(spark, tmp_path, name):
    folder = data_dir(name)
    tables = FeedTables.read(spark, folder)
    archive = ArticleArchive(spark, str(tmp_path))
    archive.add(FeedRun(tables), step=0)
    first = model.run_model(folder)
    vendors = {f["vendor"] for f in first.unknown}
    paths = {f["path"] for f in first.unknown}
    later = model.run_model(folder, files=[f for f in model.read(folder, "feed_files") if f["path"] in paths], registered=dict.fromkeys(vendors, "article_std"))
    taken = {(r["publication_name"], r["article_id"]) for r in first.records}
    added = [r for r in later.records if (r["publication_name"], r["article_id"]) not in taken]
    for step in (1, 1):
        archive.add(FeedRun(with_unknown_vendors(tables, DEFAULT_LANDING_ROOT, "article_std")), step=step, load=1)
        stored = archive.articles().collect()
        assert Counter(tuple(r[f] for f in ARTICLE_FIELDS) for r in stored if not r.load) == _articles(first.records)
        assert Counter(tuple(r[f] for f in ARTICLE_FIELDS) for r in stored if r.load) == _articles(added)
    assert not archive.reject_report().filter("errors like 'Unknown vendor%'").count()


def test_late_claims_in_any_batches(spark, arrivals, tmp_path):
    folder, files = arrivals
    table = pq.read_table(f"{folder}/feed_arrivals.parquet").sort_by("arrival_seq")
    source, third = tmp_path / "in", -(-table.num_rows // 3)
    source.mkdir()
    history = ClaimHistory(FeedTables.read(spark, folder), str(tmp_path / "state"))
    for part in (2, 0, 1):  # stopped and started again twice
        pq.write_table(table.slice(part * third, third), source / f"part-{part}.parquet")
        history.follow(landed_file_stream(spark, str(source), 1, SCHEMAS["feed_arrivals"]))

    seq, copies = {f["path"]: f["arrival_seq"] for f in files}, defaultdict(list)
    for r in model.run_model(folder, files=files).records:
        if r["publication_name"] and r["article_id"]:
            copies[r["publication_name"], r["article_id"]].append(r)
    expected = set()
    for key, records in copies.items():
        first = min(records, key=lambda r: (seq[r["path"]], r["path"], r["record_pos"]))
        owner = min(records, key=lambda r: (r["modified_at"], r["path"], r["record_pos"]))
        if owner is not first:
            expected.add((*key, first["path"], owner["path"], not [e for e in owner["errors"] if not e.startswith("Duplicate")]))
    assert len(expected) > 5 and {tuple(r) for r in history.corrections().collect()} == expected


def test_keyed_table_touches_only_its_buckets(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), "name string, n long", ["name"], buckets=8)
    total = lambda rows: rows.groupBy("name").agg(F.sum("n").alias("n"))
    frame = lambda pairs: spark.createDataFrame(pairs, "name string, n long")
    assert table.rows().count() == 0
    table.update(0, frame([(f"k{i}", 1) for i in range(40)] + [(None, 1)]), total)
    files = lambda: {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(tmp_path) for f in names if f.endswith(".parquet")}
    before = files()
    for _ in range(2):  # the second time as after a failure
        table.update(1, frame([("k3", 5), ("k3", 1), (None, 2)]), total)
        assert {r.name: r.n for r in table.rows().collect()} == {f"k{i}": 1 for i in range(40)} | {"k3": 7, None: 3}
    assert {r.name: r.n for r in table.before(1, frame([("k3", 0), ("new", 0)])).collect()} == {"k3": 1}
    assert before.items() <= files().items() and len(files()) <= len(before) + 2
    table.update(2, frame([]), total)
    table.update(3, frame([("k3", 1)]), total)
    assert {r.n for r in table.rows().filter("name = 'k3'").collect()} == {8}
