"""The streaming ingest gives the batch result in landing order, however files are batched."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

import model
from feedyard.plans.layers import count_by_country
from feedyard.sources.tables import FeedTables
from feedyard.streaming import feeds as feed_stream
from conftest import data_dir

BRONZE = ("article_id", "publication_name", "section", "published_date", "headline", "author", "content", "country")


def _landing_folder(source: str, chunks: int, late_first: bool) -> str:
    """Copy feed_files into ``chunks`` Parquet files of consecutive landings, which arrive in
    landing order or the other way round."""
    table = pq.read_table(os.path.join(source, "feed_files.parquet")).sort_by([("modified_at", "ascending"), ("path", "ascending")])
    folder = tempfile.mkdtemp(prefix="feedyard-landing-")
    size = -(-table.num_rows // chunks)
    for i in range(chunks):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        arrival = 1_700_000_000 + (chunks - i if late_first else i)
        os.utime(path, (arrival, arrival))
    return folder


def _stream(spark, tables: FeedTables, source: str) -> feed_stream.StreamState:
    state = feed_stream.StreamState(tempfile.mkdtemp(prefix="feedyard-stream-"))
    feed_stream.run_streaming_ingest(spark, tables, feed_stream.landed_file_stream(spark, source, max_files_per_trigger=1), state)
    return state


def _bronze(spark, state):
    return sorted(tuple(r) for r in feed_stream.read_bronze(spark, state).collect())


@pytest.fixture(scope="module", params=[False, True], ids=["in landing order", "late files first"])
def streamed(spark, request):
    folder = data_dir("sf0.001")
    tables = FeedTables.read(spark, folder)
    return tables, _stream(spark, tables, _landing_folder(folder, 4, request.param)), model.run_model(folder, landing_order=True)


def test_stream_is_the_batch_result_in_landing_order(spark, streamed):
    _, state, expected = streamed
    assert spark.read.parquet(state.outcomes).select("batch_id").distinct().count() == 4
    assert _bronze(spark, state) == sorted(tuple(r[f] for f in BRONZE) for r in expected.records if not r["errors"])


def test_stream_rejects_match(spark, streamed):
    _, state, expected = streamed
    rejects = feed_stream.read_rejects(spark, state)
    messages = sorted(", ".join(r["errors"]) for r in expected.records if r["errors"])
    files = len(expected.unknown) + len(expected.malformed)
    got = sorted(r.errors for r in rejects.collect() if not r.errors.startswith(("Unknown vendor", "Malformed XML")))
    assert got == messages
    assert rejects.count() == len(messages) + files


def test_replayed_batch_changes_nothing(spark, streamed):
    tables, state, _ = streamed
    before = sorted(map(tuple, count_by_country(feed_stream.read_articles(spark, state)).collect()), key=repr)
    landing_batch = spark.read.parquet(state.outcomes).filter("batch_id = 1").select("path").distinct()
    files = tables.feed_files.join(landing_batch, "path", "left_semi").checkpoint()
    feed_stream.StreamingIngest(tables, state)(files, 1)
    assert sorted(map(tuple, count_by_country(feed_stream.read_articles(spark, state)).collect()), key=repr) == before


def test_single_file_streams_like_a_folder(spark, streamed):
    tables, state, _ = streamed
    assert _bronze(spark, _stream(spark, tables, os.path.join(data_dir("sf0.001"), "feed_files.parquet"))) == _bronze(spark, state)


def test_counts_are_served_after_each_batch(spark):
    class Served(list):
        def replace(self, counts):
            self.append({r.country: r.article_count for r in counts.collect()})

    folder, served = data_dir("sf0.001"), Served()
    tables, state = FeedTables.read(spark, folder), feed_stream.StreamState(tempfile.mkdtemp(prefix="feedyard-stream-"))
    source = feed_stream.landed_file_stream(spark, _landing_folder(folder, 2, True), max_files_per_trigger=1)
    feed_stream.run_streaming_ingest(spark, tables, source, state, serving=served)
    assert len(served) == 3 and served[0] == {} and 0 < sum(served[1].values()) < sum(served[2].values())
    assert served[2] == {r["country"]: r["count"] for r in count_by_country(feed_stream.read_articles(spark, state)).collect()}


def test_stream_without_batches_is_empty(spark):
    state = feed_stream.StreamState(tempfile.mkdtemp(prefix="feedyard-stream-"))
    assert feed_stream.read_bronze(spark, state).count() == 0
    assert feed_stream.read_rejects(spark, state).count() == 0
