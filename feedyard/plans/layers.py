"""Bronze -> silver -> gold -> serving, each job reading the previous layer from storage.

Every layer is replaced whole (``mode("overwrite")``), so a rerun after a stopped run
leaves exactly what one clean run leaves, and an empty input writes an empty layer.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.operators.extract import ARTICLE_FIELDS
from feedyard.operators.ranking import rank_within_groups
from feedyard.sources.jdbc import ServingTable

BRONZE_SCHEMA = ", ".join(f"{c} string" for c in ARTICLE_FIELDS)
GOLD_SCHEMA = "country string, count bigint"
REJECT_SCHEMA = "file string, errors string"


@dataclass(frozen=True)
class Layout:
    """Where one deployment keeps its layers: ``<root>/bronze`` and so on."""

    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    @property
    def ledger_events(self) -> str:
        return f"{self.root}/run_events"


def standardize_silver(bronze: DataFrame) -> DataFrame:
    """Upper-case publication and author, trim the headline; every row is kept.

    Only U+0020 spaces are trimmed here, and upper-casing uses full case mapping
    (``ß`` -> ``SS``).
    """
    return bronze.withColumns(
        {
            "publication_name": F.upper(F.trim("publication_name")),
            "author": F.upper(F.trim("author")),
            "headline": F.trim("headline"),
        }
    ).select(*ARTICLE_FIELDS)


def count_by_country(silver: DataFrame) -> DataFrame:
    """Gold: one row per exact country value (null is a group) with its row count."""
    return silver.groupBy("country").agg(F.count(F.lit(1)).cast("bigint").alias("count"))


def read_bronze(spark: SparkSession, layout: Layout) -> DataFrame:
    return spark.read.schema(BRONZE_SCHEMA).parquet(layout.bronze)


def read_silver(spark: SparkSession, layout: Layout) -> DataFrame:
    return spark.read.schema(BRONZE_SCHEMA).parquet(layout.silver)


def read_gold(spark: SparkSession, layout: Layout) -> DataFrame:
    return spark.read.schema(GOLD_SCHEMA).parquet(layout.gold)


def read_rejects(spark: SparkSession, layout: Layout) -> DataFrame:
    return spark.read.schema(REJECT_SCHEMA).json(layout.rejects)


def build_silver(spark: SparkSession, layout: Layout) -> DataFrame:
    """Read bronze, overwrite silver; returns silver as written."""
    standardize_silver(read_bronze(spark, layout)).write.mode("overwrite").parquet(layout.silver)
    return read_silver(spark, layout)


def build_gold(spark: SparkSession, layout: Layout) -> DataFrame:
    """Read silver, overwrite gold; returns gold as written."""
    count_by_country(read_silver(spark, layout)).write.mode("overwrite").parquet(layout.gold)
    return read_gold(spark, layout)


def publish_summary(spark: SparkSession, layout: Layout, serving: ServingTable) -> DataFrame:
    """Read gold, replace the serving table, return the two published columns read back."""
    summary = read_gold(spark, layout).withColumnRenamed("count", "article_count")
    serving.replace(summary)
    return serving.read()


def serve_article_summary(serving_rows: DataFrame) -> DataFrame:
    """Serving rows in country order (code point order, null last), each also as JSON."""
    ordered_key = [F.col("country").isNull(), F.col("country")]
    ranked = rank_within_groups(serving_rows, [], ordered_key, "position")
    return ranked.select(
        "position",
        "country",
        "article_count",
        F.to_json(F.struct("country", "article_count"), {"ignoreNullFields": "false"}).alias("json"),
    )
