"""Article versions, rollbacks and renamed elements against plain Python over the same records."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from feedyard import jobs
from feedyard.operators.extract import ARTICLE_FIELDS
from feedyard.operators.renames import renamed_elements
from feedyard.plans.history import ArticleHistory
from feedyard.plans.ingest import FeedRun
from feedyard.plans.rollback import IngestOutcome
from feedyard.runtime import work_dir
from feedyard.sources.tables import FEED_FILES_SCHEMA, FeedTables

START, END = jobs.FAULTY_PERIOD


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark):
    return FeedTables.read(spark, data_dir(request.param))


def _fields(row) -> tuple:
    return tuple(row[f] for f in ARTICLE_FIELDS)


def test_versions_equal_a_walk_over_sorted_copies(spark, tables):
    groups = defaultdict(dict)
    for r in sorted(FeedRun(tables).validated.collect(), key=lambda r: (r.modified_at, r.path, r.record_pos)):
        if r.publication_name and r.article_id and all(e.startswith("Duplicate ") for e in r.errors):
            groups[r.publication_name, r.article_id][r.modified_at] = _fields(r)
    expected = []
    for copies in groups.values():
        starts = []
        for time, fields in copies.items():
            if not starts or starts[-1][1] != fields:
                starts.append((time, fields))
        ends = [time for time, _ in starts[1:]] + [None]
        expected += [(*fields, number, time, end) for number, ((time, fields), end) in enumerate(zip(starts, ends), 1)]

    history = ArticleHistory(spark, work_dir(spark, "history-test"))
    late = F.pmod(F.xxhash64("path"), F.lit(2)) == 0  # half of the files come in a second delivery
    history.add(FeedRun(tables.with_files(tables.feed_files.filter(~late))), delivery=0)
    history.add(FeedRun(tables.with_files(tables.feed_files.filter(late))), delivery=1)
    assert Counter(tuple(r) for r in history.versions().collect()) == Counter(expected)


def test_rollback_equals_an_ingest_of_the_remaining_files(tables):
    faulty = (F.col("modified_at") >= F.lit(START).cast("timestamp_ntz")) & (F.col("modified_at") < F.lit(END).cast("timestamp_ntz"))
    first = IngestOutcome.of(FeedRun(tables))
    after = first.without(faulty)
    clean = FeedRun(tables.with_files(tables.feed_files.filter(~faulty)))
    left = after.articles.collect()
    assert Counter(map(_fields, left)) == Counter(map(_fields, clean.bronze.collect()))
    assert Counter(map(tuple, after.reject_report.collect())) == Counter(map(tuple, clean.reject_report.collect()))
    kept = {(r.path, r.record_pos) for r in first.articles.collect()}
    assert all(r.restored == ((r.path, r.record_pos) not in kept) for r in left)
    assert Counter(map(str, after.without(faulty).articles.collect())) == Counter(map(str, left))


def test_renamed_elements(spark):
    # Made-up feeds: "title" takes the place of "head"; "note" stands beside "head", and "rare" is too rare.
    def feed(*records: str) -> bytearray:
        return bytearray(f"<feed>{''.join(f'<item>{r}</item>' for r in records)}</feed>".encode())

    old, new = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    path = "file:/landing/newsfeeds/acme/raw/{}.xml".format
    contents = [(path("a"), old, feed("<head>x</head><note/>", "<head/>")), (path("b"), new, feed("<title/>", "<title>y</title><note/>", "<rare/><title/>"))]
    contents += [(path("c"), new, bytearray(b"<feed><item>")), (path("d"), new, bytearray())]
    files = spark.createDataFrame([(p, time, len(c), c) for p, time, c in contents], FEED_FILES_SCHEMA)
    registry = spark.createDataFrame([("acme", "m")], "vendor string, mapping_name string")
    mappings = spark.createDataFrame([("m", "item", 1, "headline", "head")], "mapping_name string, record_tag string, field_order int, target string, source_path string")
    assert [tuple(r) for r in renamed_elements(files, registry, mappings).collect()] == [("acme", "headline", "head", "title", 2, 3, new)]
