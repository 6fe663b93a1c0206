"""Finding the elements that carry a field after a vendor has renamed them."""

from __future__ import annotations

from collections.abc import Iterator
from xml.etree.ElementTree import Element, ParseError

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.operators.extract import mapping_specs
from feedyard.runtime import bounded_broadcast, ship_library
from feedyard.sources.landing import DEFAULT_LANDING_ROOT, feed_scan
from feedyard.sources.xml_records import read_document

_PLACE = pa.struct([("parent", pa.string()), ("element", pa.string())])


def elements_below(record: Element) -> list[tuple[str, str]]:
    """The distinct paths of all elements below a record, each with its parent's path ('' for the record)."""
    found: dict[str, str] = {}
    waiting = [("", record)]
    while waiting:
        parent, element = waiting.pop()
        for child in element:
            path = f"{parent}/{child.tag}" if parent else child.tag
            found[path] = parent
            waiting.append((path, child))
    return [(parent, path) for path, parent in found.items()]


def record_elements(feed_files: DataFrame, specs: DataFrame, root: str = DEFAULT_LANDING_ROOT) -> DataFrame:
    """``vendor``, ``modified_at`` and the ``held`` elements of every record of the readable feed files."""
    ship_library(feed_files.sparkSession)
    files = feed_scan(feed_files, root, keep_content=True).join(specs.select("vendor", "record_tag"), "vendor")

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            take, held = [], []
            for number, (content, tag) in enumerate(zip(batch.column("content").to_pylist(), batch.column("record_tag").to_pylist())):
                try:
                    document = read_document(content or b"")
                except (ParseError, ValueError, LookupError):
                    continue
                records = [elements_below(record) for record in document if record.tag == tag]
                take += [number] * len(records)
                held += [[{"parent": parent, "element": path} for parent, path in record] for record in records]
            kept = [batch.column(name).take(pa.array(take, pa.int64())) for name in ("vendor", "modified_at")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(held, pa.list_(_PLACE))], names=["vendor", "modified_at", "held"])

    schema = "vendor string, modified_at timestamp_ntz, held array<struct<parent:string,element:string>>"
    return files.select("vendor", "modified_at", "content", "record_tag").mapInArrow(parse, schema)


def renamed_elements(feed_files: DataFrame, vendor_registry: DataFrame, vendor_mappings: DataFrame, root: str = DEFAULT_LANDING_ROOT) -> DataFrame:
    """Unmapped elements that stand in for a mapped one: beside it, never together with it, and in at least half of the records without it."""
    specs = bounded_broadcast(mapping_specs(vendor_registry, vendor_mappings))
    records = record_elements(feed_files, specs, root).join(specs.select("vendor", "sources"), "vendor")
    tags = F.transform("held", lambda h: h["element"])
    records = records.select("vendor", "modified_at", "held", "sources", tags.alias("elements"))

    sources = records.select("vendor", "elements", F.explode("sources").alias("s")).groupBy("vendor", F.col("s.target").alias("field"), F.col("s.source_path").alias("old_element"))
    olds = sources.agg(F.count("*").alias("records"), F.count_if(F.array_contains("elements", F.col("s.source_path"))).alias("old_records"))

    mapped = lambda h: F.exists("sources", lambda s: F.startswith(F.concat(s["source_path"], F.lit("/")), F.concat(h["element"], F.lit("/"))))
    candidates = records.withColumn("held", F.filter("held", lambda h: ~mapped(h))).filter(F.size("held") > 0)
    pairs = candidates.select("vendor", "modified_at", "elements", "held", F.explode("sources").alias("s"))
    parent = F.regexp_replace("s.source_path", "/?[^/]*$", "")
    pairs = pairs.withColumn("parent", parent).select("vendor", "modified_at", "elements", "s", F.explode(F.filter("held", lambda h: h["parent"] == F.col("parent"))).alias("h"))
    together = F.count_if(F.array_contains("elements", F.col("s.source_path"))).alias("together")
    news = pairs.groupBy("vendor", F.col("s.target").alias("field"), F.col("s.source_path").alias("old_element"), F.col("h.element").alias("new_element")).agg(
        F.count("*").alias("new_records"), together, F.min("modified_at").alias("first_seen")
    )
    found = news.filter("together = 0").join(olds, ["vendor", "field", "old_element"])
    found = found.filter("old_records > 0 and 2 * new_records >= records - old_records")
    return found.select("vendor", "field", "old_element", "new_element", "old_records", "new_records", "first_seen")
