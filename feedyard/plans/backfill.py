"""Adding a field to articles that were stored before any mapping read it.

Articles are stored with the place of their record, so a new field comes from the very record that
an article was made of, and not from another copy of its key. Only the files of the vendors that have
the field are read again, and no rule is applied.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from xml.etree.ElementTree import ParseError

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.operators.extract import ARTICLE_FIELDS, mapping_specs
from feedyard.operators.validate import RECORD_ORDER
from feedyard.plans.ingest import FeedRun
from feedyard.runtime import bounded_broadcast, ship_library
from feedyard.sources.keyed import KeyedTable
from feedyard.sources.landing import DEFAULT_LANDING_ROOT, feed_scan
from feedyard.sources.tables import FeedTables
from feedyard.sources.xml_records import element_text, elements_at, read_document

ARTICLES_SCHEMA = f"path string, record_pos int, vendor string, {', '.join(f'{f} string' for f in ARTICLE_FIELDS)}"
KEYWORDS_SCHEMA = f"{ARTICLES_SCHEMA}, keywords array<string>, keywords_step int"


def repeated_elements(tables: FeedTables, mappings: Sequence[str], source_path: str, root: str = DEFAULT_LANDING_ROOT) -> DataFrame:
    """``path``, ``record_pos`` and ``texts``: the cleaned texts of all elements at a path, for every record.

    Reads the files of the vendors with one of the ``mappings``. Empty texts are left out.
    """
    ship_library(tables.feed_files.sparkSession)
    specs = mapping_specs(tables.vendor_registry, tables.vendor_mappings).filter(F.col("mapping_name").isin(*mappings))
    files = feed_scan(tables.feed_files, root, keep_content=True).join(bounded_broadcast(specs.select("vendor", "record_tag")), "vendor")
    steps = source_path.split("/")

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, texts = [], []
            for path, content, tag in zip(*(column.to_pylist() for column in batch.columns)):
                try:
                    document = read_document(content or b"")
                except (ParseError, ValueError, LookupError):
                    continue
                for position, record in enumerate((r for r in document if r.tag == tag), 1):
                    places.append((path, position))
                    texts.append([text for e in elements_at(record, steps) if (text := element_text(e)[0])])
            paths, positions = zip(*places) if places else ((), ())
            columns = [pa.array(paths, pa.string()), pa.array(positions, pa.int32()), pa.array(texts, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, names=["path", "record_pos", "texts"])

    return files.select("path", "content", "record_tag").mapInArrow(parse, "path string, record_pos int, texts array<string>")


class StoredArticles:
    """The valid articles of finished runs at ``path``, by the place of their record.

    A table that was stored before keywords were known is read and extended as it is; jobs that
    read the article's own fields don't notice the new column.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 32):
        self._known = KeyedTable(spark, path, ARTICLES_SCHEMA, RECORD_ORDER, buckets)
        self._extended = KeyedTable(spark, path, KEYWORDS_SCHEMA, RECORD_ORDER, buckets)

    def store(self, run: FeedRun, step: int) -> None:
        """Enter the valid articles of a run over newly landed files."""
        unread = [F.lit(None).cast("array<string>").alias("keywords"), F.lit(None).cast("int").alias("keywords_step")]
        self._extended.update(step, run.valid.select(*self._known.columns, *unread), lambda rows: rows)

    def backfill_keywords(self, found: DataFrame, step: int) -> None:
        """Give every article its ``texts`` of ``found`` as keywords. Articles whose record isn't in it keep theirs."""
        absent = [F.lit(None).cast("string").alias(c) for c in ("vendor", *ARTICLE_FIELDS)]
        changes = found.select(*RECORD_ORDER, *absent, F.col("texts").alias("keywords"), F.lit(step).alias("keywords_step"))

        def extend(rows: DataFrame) -> DataFrame:
            article = F.max(F.when(F.col("vendor").isNotNull(), F.struct("vendor", *ARTICLE_FIELDS))).alias("article")
            keywords = F.max_by("keywords", "keywords_step").alias("keywords")
            merged = rows.groupBy(*RECORD_ORDER).agg(article, keywords, F.max("keywords_step").alias("keywords_step"))
            return merged.filter("article is not null").select(*RECORD_ORDER, "article.*", "keywords", "keywords_step")

        self._extended.update(step, changes, extend)

    def articles(self) -> DataFrame:
        """The articles with the fields that they have always had."""
        return self._known.rows().select(*ARTICLE_FIELDS)

    def with_keywords(self) -> DataFrame:
        """The articles with their keywords: null where no mapping reads any, empty where a record has none."""
        return self._extended.rows().select(*ARTICLE_FIELDS, "keywords")
