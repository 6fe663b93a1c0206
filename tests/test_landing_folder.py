"""Ingest of a real landing folder equals ingest of the table of its files."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from feedyard import jobs
from feedyard.plans import layers
from feedyard.plans.ingest import DEFAULT_AS_OF, FeedRun
from feedyard.plans.layers import Layout
from feedyard.sources.landing import in_large_tasks, read_landing_folder
from feedyard.sources.tables import FeedTables
from helpers import spark_rows

ROOT = "file:/landing/newsfeeds/"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def landed(request, tmp_path_factory):
    """Every landed file as a real file, and the folder of the tables."""
    source = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    folder = tmp_path_factory.mktemp("landing area")
    for row in pq.read_table(f"{source}/feed_files.parquet").to_pylist():
        if row["path"].startswith(ROOT):
            path = folder / row["path"].removeprefix(ROOT)
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(row["content"])
    return str(folder), source


def test_folder_and_table_give_the_same_layers(spark, landed, tmp_path):
    folder, source = landed
    layout = Layout(str(tmp_path / "layers"))
    outcomes = jobs.ingest_folder(spark, source, folder, layout, DEFAULT_AS_OF)
    run = FeedRun(FeedTables.read(spark, source))
    assert spark_rows(layers.read_bronze(spark, layout)) == spark_rows(run.bronze)
    assert spark_rows(layers.read_rejects(spark, layout)) == spark_rows(run.reject_report)
    assert outcomes.columns == ["vendor", "file", "error", "records_processed", "valid_records", "invalid_records"]
    assert spark_rows(outcomes) == spark_rows(run.file_outcomes)
    assert outcomes.count() == run.feeds.count()


def test_odd_names_and_empty_files_are_found(spark, tmp_path):
    """Made-up names with characters that paths encode."""
    vendors = ["A b", "50%off", "c%20d", "x+y", "é", "k=v", "br[a]ce{s}"]
    for vendor in vendors:
        raw = tmp_path / "in" / vendor / "raw"
        (raw / "retry").mkdir(parents=True)
        for name, content in ((f"full {vendor}.xml", b"<a/>"), (f"empty {vendor}.xml", b""), ("note.txt", b"no feed"), ("retry/late.xml", b"<a/>")):
            (raw / name).write_bytes(content)
    files = read_landing_folder(spark, str(tmp_path / "in")).collect()
    expected = {f"file:{tmp_path}/in/{v}/raw/{kind} {v}.xml" for v in vendors for kind in ("full", "empty")}
    assert {f.path for f in files} == expected and len(files) == len(expected)
    assert all((f.length, bytes(f.content)) == ((4, b"<a/>") if "/full " in f.path else (0, b"")) for f in files)


def test_many_small_files_are_read_in_few_tasks(spark, tmp_path):
    """Made-up files, of which Spark alone would put a few dozen at most in a task."""
    for number in range(600):
        (tmp_path / f"{number}.xml").write_bytes(b"<a/>")
    files = spark.read.format("binaryFile").load(str(tmp_path))
    tasks = spark.sparkContext.defaultParallelism
    assert files.rdd.getNumPartitions() > tasks
    read = in_large_tasks(files)
    assert read.rdd.getNumPartitions() == tasks and read.count() == 600


def test_landing_folder_without_feeds(spark, tmp_path, small_dir):
    layout = Layout(str(tmp_path / "layers"))
    assert jobs.ingest_folder(spark, small_dir, str(tmp_path), layout, DEFAULT_AS_OF).count() == 0
    assert layers.read_bronze(spark, layout).count() == 0
