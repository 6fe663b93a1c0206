"""Session helpers: a tuned local session, shared storage locations and size guards."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Configuration tables (registry, mappings, aliases) are tiny and do not grow with the feeds.
# They are broadcast if their files have at most this many bytes; beyond it they are joined by a shuffle.
MAX_BROADCAST_BYTES = 32 * 1024 * 1024


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, driver_memory: str = "12g", **conf: str
) -> SparkSession:
    """A session with the settings this library is tuned for.

    Adaptive execution re-plans joins and shuffle sizes at runtime and splits skewed join
    partitions; Arrow batches are kept small because one feed file can be megabytes.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName("feedyard")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "256")
        .config("spark.sql.files.maxPartitionBytes", str(64 * 1024 * 1024))
        .config("spark.sql.icu.caseMappings.enabled", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def use_jdk_case_mapping(spark: SparkSession) -> None:
    """Case mapping through the JDK instead of ICU.

    Both give full Unicode case mapping for ``upper``/``lower`` (``ß`` -> ``SS``, final
    sigma), as the feed rules require, but loading ICU's data costs the first query of
    every JVM up to a minute. The one difference: ``initcap`` leaves a leading ``ß`` or
    ligature as it is, so ``functions.text.title_case`` maps these letters itself.
    """
    spark.conf.set("spark.sql.icu.caseMappings.enabled", "false")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a local master with no setting, a fresh folder under the system temp directory is
    created and registered, which is what tests need. On a cluster the setting is
    required, since a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        configured = tempfile.mkdtemp(prefix="feedyard-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared checkpoint root for one job's tables."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/feedyard/{name}-{uuid.uuid4().hex[:12]}"


def kept_table(df: DataFrame, name: str) -> DataFrame:
    """A written copy of ``df`` in the shared work folder, read back.

    It cuts the lineage as a checkpoint does, and its readers fetch only the columns they use.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each query in this block as soon as it has run.

    Otherwise they stay until the driver happens to collect its garbage, and a job of many
    steps holds the files of all of them. For queries that are run once.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def source_bytes(df: DataFrame) -> int:
    """Bytes of the files and local rows that ``df`` reads, from its plan; no job runs."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size()))


def bounded_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Broadcast ``df`` if all that it reads has at most ``max_bytes`` bytes, else leave it to a shuffle join.

    For tables that are filtered, aggregated or joined on unique keys, and so don't outgrow their sources.
    """
    return F.broadcast(df) if source_bytes(df) <= max_bytes else df


def _file_system(spark: SparkSession, path: str) -> tuple:
    """Hadoop's path object for a path, and the file system that it is in."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked through Hadoop's file system of the path."""
    hpath, fs = _file_system(spark, path)
    return bool(fs.exists(hpath))


def matches_any(spark: SparkSession, pattern: str) -> bool:
    """Whether a path pattern matches a file or folder."""
    hpath, fs = _file_system(spark, pattern)
    return len(fs.globStatus(hpath) or ()) > 0


def qualified_path(spark: SparkSession, path: str) -> str:
    """A path with its scheme, as Spark's readers report the paths of files."""
    hpath, fs = _file_system(spark, path)
    return fs.makeQualified(hpath).toString()


_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Operators that run Python on executors (the XML parse, pandas functions) call this; it
    zips the package and registers it with ``addPyFile``, the way any PySpark job ships
    its own code. Where the package is installed on the workers it is harmless.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="feedyard-lib-"), "feedyard.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, names in os.walk(package_dir):
            for name in names:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
