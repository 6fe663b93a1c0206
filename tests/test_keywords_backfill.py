"""Keywords that are added to stored articles."""

from __future__ import annotations

import xml.etree.ElementTree as ET
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from feedyard import jobs
from feedyard.operators.extract import ARTICLE_FIELDS
from feedyard.operators.validate import RECORD_ORDER
from feedyard.plans.backfill import ARTICLES_SCHEMA, StoredArticles, repeated_elements
from feedyard.plans.ingest import FeedRun
from feedyard.runtime import work_dir
from feedyard.sources.keyed import KeyedTable
from feedyard.sources.tables import FeedTables


@pytest.mark.parametrize("snapshot", ["sf0.001", "odd"])
def test_keywords_come_from_the_articles_own_record(spark, snapshot):
    tables = FeedTables.read(spark, data_dir(snapshot))
    run = FeedRun(tables)
    mapping = dict(map(tuple, tables.vendor_registry.select("vendor", "mapping_name").collect()))
    tags = dict(map(tuple, tables.vendor_mappings.select("mapping_name", "record_tag").collect()))
    contents = {r.path: bytes(r.content) for r in tables.feed_files.collect()}
    expected = Counter()
    for r in run.valid.collect():
        keywords = None
        if mapping[r.vendor] in jobs.KEYWORD_MAPPINGS:
            record = ET.fromstring(contents[r.path]).findall(tags[mapping[r.vendor]])[r.record_pos - 1]
            texts = [" ".join(" ".join(e.itertext()).split()) for e in record.findall(jobs.KEYWORD_ELEMENT)]
            keywords = tuple(t for t in texts if t)
        expected[(*(r[f] for f in ARTICLE_FIELDS), keywords)] += 1
    assert any(row[-1] for row in expected) and any(row[-1] is None for row in expected)

    path = work_dir(spark, "articles-test")
    old = KeyedTable(spark, path, ARTICLES_SCHEMA, RECORD_ORDER)  # a table from before keywords were known
    old.update(0, run.valid.select(*old.columns), lambda rows: rows)
    stored = StoredArticles(spark, path)
    assert stored.with_keywords().filter("keywords is not null").count() == 0
    for step in (1, 1, 2):  # run again after a failure, and a second time
        stored.backfill_keywords(repeated_elements(tables, jobs.KEYWORD_MAPPINGS, jobs.KEYWORD_ELEMENT), step)
        found = Counter((*row[:-1], None if row[-1] is None else tuple(row[-1])) for row in stored.with_keywords().collect())
        assert found == expected
    assert Counter(map(tuple, stored.articles().collect())) == Counter(map(tuple, run.bronze.collect()))

    again = tables.feed_files.withColumn("path", F.regexp_replace("path", r"\.xml$", "-again.xml"))
    stored.store(FeedRun(tables.with_files(again)), step=3)
    found = Counter((*row[:-1], None if row[-1] is None else tuple(row[-1])) for row in stored.with_keywords().collect())
    assert not expected - found and {row[-1] for row in found - expected} == {None}
