"""From landed files to records: vendor resolution, parsing and field projection.

Plan shape: the feed scan is joined to the (broadcast, size-checked) vendor mapping
specs, so unregistered vendors are dropped before any byte is parsed; the content then
goes through one ``mapInArrow`` parse; everything after is column expressions over the
parsed ``records`` array.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.runtime import bounded_broadcast
from feedyard.sources.formats import XML_FEEDS, FeedFormat
from feedyard.sources.landing import DEFAULT_LANDING_ROOT, feed_scan
from feedyard.sources.xml_records import FILE_ROW, VendorHook, nested_flag, parse_feed_files

# The common article schema every vendor mapping is projected onto, in column order.
ARTICLE_FIELDS = (
    "article_id",
    "publication_name",
    "section",
    "published_date",
    "headline",
    "author",
    "content",
    "country",
)

LINEAGE = ("path", "vendor", "file", "record_pos")

# DuckDB statements of the vendor joins over the feed scan, used to test them.
_FEEDS_CTE = r"""
WITH feeds AS (
  SELECT path,
         regexp_extract(path, '^file:/landing/newsfeeds/([^/]+)/raw/([^/]+\.xml)$', 1) AS vendor,
         regexp_extract(path, '^file:/landing/newsfeeds/([^/]+)/raw/([^/]+\.xml)$', 2) AS file
  FROM feed_files
  WHERE regexp_matches(path, '^file:/landing/newsfeeds/([^/]+)/raw/([^/]+\.xml)$')
)
"""

VENDOR_MAPPING_JOIN_SQL = _FEEDS_CTE + r"""
SELECT f.path, f.vendor, r.mapping_name, m.record_tag
FROM feeds f
JOIN (SELECT DISTINCT vendor, mapping_name FROM vendor_registry) r ON f.vendor = r.vendor
LEFT JOIN (SELECT mapping_name, min(record_tag) AS record_tag FROM vendor_mappings GROUP BY mapping_name) m
  ON r.mapping_name = m.mapping_name
"""

UNKNOWN_VENDOR_REJECTS_SQL = _FEEDS_CTE + r"""
SELECT path, file, 'Unknown vendor: ' || vendor AS errors
FROM feeds
WHERE vendor NOT IN (SELECT vendor FROM vendor_registry)
"""

UNKNOWN_VENDOR_FILES_SQL = r"""
WITH feeds AS (
  SELECT regexp_extract(path, '^file:/landing/newsfeeds/([^/]+)/raw/([^/]+\.xml)$', 1) AS vendor,
         modified_at, length
  FROM feed_files
  WHERE regexp_matches(path, '^file:/landing/newsfeeds/([^/]+)/raw/([^/]+\.xml)$')
)
SELECT vendor, count(*) AS files, sum(length) AS bytes,
       min(modified_at) AS first_landed, max(modified_at) AS last_landed
FROM feeds
WHERE vendor NOT IN (SELECT vendor FROM vendor_registry)
GROUP BY vendor
"""


def mapping_specs(vendor_registry: DataFrame, vendor_mappings: DataFrame) -> DataFrame:
    """One row per registered vendor: mapping name, record tag and ordered source paths."""
    per_mapping = vendor_mappings.groupBy("mapping_name").agg(
        F.min("record_tag").alias("record_tag"),
        F.sort_array(F.collect_list(F.struct("field_order", "target", "source_path"))).alias("_fields"),
    )
    per_mapping = per_mapping.select(
        "mapping_name",
        "record_tag",
        F.transform(
            "_fields", lambda f: F.struct(f["target"].alias("target"), f["source_path"].alias("source_path"))
        ).alias("sources"),
    )
    return vendor_registry.select("vendor", "mapping_name").join(per_mapping, "mapping_name", "left")


def vendor_mapping_join(feeds: DataFrame, vendor_registry: DataFrame, vendor_mappings: DataFrame) -> DataFrame:
    """Feed files of registered vendors (exact, case-sensitive match) with their mapping."""
    specs = bounded_broadcast(mapping_specs(vendor_registry, vendor_mappings))
    return feeds.join(specs, "vendor", "inner").select("path", "vendor", "mapping_name", "record_tag")


def unknown_vendor_rejects(feeds: DataFrame, vendor_registry: DataFrame) -> DataFrame:
    """One reject per feed file whose vendor folder is not registered; never parsed."""
    registered = bounded_broadcast(vendor_registry.select("vendor").distinct())
    return feeds.join(registered, "vendor", "left_anti").select(
        "path", "file", F.concat(F.lit("Unknown vendor: "), F.col("vendor")).alias("errors")
    )


def parse_registered_feeds(
    feed_files: DataFrame,
    vendor_registry: DataFrame,
    vendor_mappings: DataFrame,
    root: str = DEFAULT_LANDING_ROOT,
    targets: Sequence[str] = ARTICLE_FIELDS,
    vendor_hooks: Mapping[str, VendorHook] | None = None,
    extra: Sequence[str] = (),
    clean: bool = True,
    clean_before_hook: bool = True,
    feed_format: FeedFormat = XML_FEEDS,
) -> DataFrame:
    """Parse every feed file of a registered vendor.

    Rows: one status row per file (``record_pos`` 0) and one row per record, each with
    path, vendor, file, modified_at, length, mapping_name, record_tag, mapped_targets,
    readable, records_found, record_pos, the target values and their nested flags.
    ``vendor_hooks`` repair the documents of the vendors they name before extraction.
    """
    feeds = feed_scan(feed_files, root, keep_content=True, extra=extra, suffix=feed_format.suffix)
    specs = bounded_broadcast(mapping_specs(vendor_registry, vendor_mappings))
    joined = feeds.join(specs, "vendor", "inner").withColumn(
        "mapped_targets", F.transform("sources", lambda s: s["target"])
    )
    return parse_feed_files(joined, targets, clean, vendor_hooks, clean_before_hook, feed_format.parse)


def file_rows(parsed: DataFrame) -> DataFrame:
    """The per-file status rows of a parse."""
    return parsed.filter(F.col("record_pos") == FILE_ROW)


def record_explode(parsed: DataFrame) -> DataFrame:
    """The record rows of a parse, with their 1-based position in document order."""
    return parsed.filter(F.col("record_pos") > FILE_ROW)


def extract_records(records: DataFrame, targets: Sequence[str] = ARTICLE_FIELDS, keep: Sequence[str] = ()) -> DataFrame:
    """The wide all-string record table: lineage, then one value per target.

    A target is null when its element is absent or the vendor's mapping lacks it.
    """
    return records.select(*LINEAGE, *keep, *targets)


def mapped_projection(records: DataFrame, targets: Sequence[str] = ARTICLE_FIELDS) -> DataFrame:
    """One row per record and target of its mapping, with the element's cleaned text.

    Also carries ``found`` and ``nested`` so leaf and nested text can be told apart.
    """
    cells = F.array(
        *[
            F.struct(F.lit(t).alias("target"), F.col(t).alias("value"), F.col(nested_flag(t)).alias("nested"))
            for t in targets
        ]
    )
    mapped = F.filter(cells, lambda c: F.array_contains(F.col("mapped_targets"), c["target"]))
    return records.select("path", "record_pos", F.inline(mapped)).select(
        "path",
        "record_pos",
        "target",
        "value",
        F.col("value").isNotNull().alias("found"),
        F.coalesce(F.col("nested"), F.lit(False)).alias("nested"),
    )


def failed_file_quarantine(parsed: DataFrame, reason: str = XML_FEEDS.malformed) -> DataFrame:
    """Feed files of registered vendors that are empty or not well-formed."""
    return file_rows(parsed).filter(~F.col("readable")).select(
        "path", "vendor", "file", "length", F.lit(reason).alias("errors")
    )
