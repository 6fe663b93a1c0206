"""The landing area: which landed files are feeds, and their lineage.

A landed file is a feed when its path is ``<root>/<vendor>/raw/<name>.xml`` with a
non-empty vendor folder and name, neither containing ``/``, and a lower-case ``.xml``
suffix. Archive folders, ``raw/retry`` subfolders, other suffixes and files directly under
the root are not feeds. The vendor is the folder two levels above the file, kept exactly
as written (spaces, case, percent signs).
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.runtime import matches_any, qualified_path, source_bytes
from feedyard.sources.tables import FEED_FILES_SCHEMA

DEFAULT_LANDING_ROOT = "file:/landing/newsfeeds"

#: Bytes of landed files that a task reads. Spark alone would give a task a few dozen small files.
BYTES_IN_A_TASK = 64 * 1024 * 1024


# DuckDB statements of the same selections, used to test them.
FEED_SCAN_SQL = r"""
SELECT path,
       regexp_extract(path, '^file:/landing/newsfeeds/([^/]+)/raw/([^/]+\.xml)$', 1) AS vendor,
       regexp_extract(path, '^file:/landing/newsfeeds/([^/]+)/raw/([^/]+\.xml)$', 2) AS file,
       modified_at, length
FROM feed_files
WHERE regexp_matches(path, '^file:/landing/newsfeeds/([^/]+)/raw/([^/]+\.xml)$')
"""

PATH_LINEAGE_SQL = r"""
SELECT path,
       CASE WHEN len(string_split(path, '/')) >= 3 THEN string_split(path, '/')[-3] END AS vendor,
       string_split(path, '/')[-1] AS file
FROM feed_files
"""


def feed_path_pattern(root: str, suffix: str = "xml") -> str:
    """Java regex for a feed path below ``root``; group 1 is the vendor, 2 the file name."""
    return "\\A" + re.escape(root.rstrip("/")) + f"/([^/]+)/raw/([^/]+\\.{suffix})\\z"


def vendor_of(path: Column | str) -> Column:
    """Folder two levels above the file (third segment from the end)."""
    p = F.col(path) if isinstance(path, str) else path
    return F.try_element_at(F.split(p, "/"), F.lit(-3))


def file_of(path: Column | str) -> Column:
    """Last path segment."""
    p = F.col(path) if isinstance(path, str) else path
    return F.try_element_at(F.split(p, "/"), F.lit(-1))


def path_lineage(landed: DataFrame) -> DataFrame:
    """Vendor and file name of every landed path, feed or not."""
    return landed.select("path", vendor_of("path").alias("vendor"), file_of("path").alias("file"))


def feed_scan(
    landed: DataFrame, root: str = DEFAULT_LANDING_ROOT, keep_content: bool = False, extra: tuple | list = (), suffix: str = "xml"
) -> DataFrame:
    """The feed files of a landing snapshot with their lineage.

    The prefix test is pushed down to the Parquet scan; the full pattern is checked after.
    Empty files and files of unregistered vendors are included.
    """
    pattern = feed_path_pattern(root, suffix)
    cols = [
        "path",
        F.regexp_extract("path", pattern, 1).alias("vendor"),
        F.regexp_extract("path", pattern, 2).alias("file"),
        "modified_at",
        "length",
        *extra,
    ]
    if keep_content:
        cols.append("content")
    return (
        landed.filter(F.col("path").startswith(root.rstrip("/") + "/"))
        .filter(F.col("path").rlike(pattern))
        .select(*cols)
    )


def read_landing_folder(spark: SparkSession, root: str, suffix: str = "xml") -> DataFrame:
    """Landed files straight from storage, in the ``feed_files`` layout.

    Only ``<root>/<vendor>/raw/*.<suffix>`` is listed, so other folders are never opened. Spark's readers
    leave out empty files, although their listing has them: those are added from the listing, with
    empty content and no time. Names are kept as written. As everywhere in Hadoop, files whose name
    starts with ``_`` or ``.`` are hidden.
    """
    folders = f"{qualified_path(spark, root)}/*/raw"
    if not matches_any(spark, folders):
        return spark.createDataFrame([], FEED_FILES_SCHEMA)
    reader = spark.read.format("binaryFile").option("pathGlobFilter", f"*.{suffix}").load(folders)
    filled = in_large_tasks(reader).select("path", F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"), "length", "content")
    empty = listed_paths(reader).join(filled.select("path"), "path", "left_anti")
    nothing = [F.lit(None).cast("timestamp_ntz").alias("modified_at"), F.lit(0).cast("long").alias("length"), F.lit(b"").alias("content")]
    return filled.unionByName(empty.select("path", *nothing))


def in_large_tasks(files: DataFrame) -> DataFrame:
    """The files dealt to tasks by their bytes, so that the reports of tasks to the driver don't grow with the number of files."""
    return files.coalesce(max(files.sparkSession.sparkContext.defaultParallelism, -(-source_bytes(files) // BYTES_IN_A_TASK)))


def listed_paths(files: DataFrame) -> DataFrame:
    """The ``path`` of every file that a reader lists, empty ones too, as the ``binaryFile`` source writes it.

    Spark keeps the listing on the driver, from where the names go back to the executors.
    """
    names = files.sparkSession.createDataFrame(pa.table({"name": pa.array(files.inputFiles(), pa.string())}))
    encoded = F.replace("name", F.lit("+"), F.lit("%2B"))  # a plus sign stands for itself here
    return names.select(F.regexp_replace(F.url_decode(encoded), "^file:///", "file:/").alias("path"))
