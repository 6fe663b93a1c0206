"""The serving table that the summary is published to.

Publishing replaces the table whole, and readers get the two published columns back.
``JdbcServingTable`` writes to any database over JDBC; the caller supplies the URL and
connection properties. Where no serving database is configured, ``ParquetServingTable``
keeps the same contract in a Parquet table (replaced whole, read back by name).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

SERVING_COLUMNS = ("country", "article_count")


def _published(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """The named columns, matched case-insensitively (databases may fold case)."""
    by_lower = {c.lower(): c for c in df.columns}
    out = df.select(*[df[by_lower[c.lower()]].alias(c) for c in columns])
    if "article_count" in columns:
        out = out.withColumn("article_count", out["article_count"].cast("bigint"))
    return out


@dataclass(frozen=True)
class JdbcServingTable:
    spark: SparkSession
    url: str
    table: str = "article_summary"
    properties: dict = field(default_factory=dict)

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with ``df`` (drop and recreate)."""
        df.write.mode("overwrite").jdbc(self.url, self.table, properties=dict(self.properties))

    def read(self, columns: tuple[str, ...] = SERVING_COLUMNS) -> DataFrame:
        return _published(self.spark.read.jdbc(self.url, self.table, properties=dict(self.properties)), columns)


@dataclass(frozen=True)
class ParquetServingTable:
    spark: SparkSession
    path: str

    def replace(self, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self.path)

    def read(self, columns: tuple[str, ...] = SERVING_COLUMNS) -> DataFrame:
        return _published(self.spark.read.parquet(self.path), columns)


ServingTable = JdbcServingTable | ParquetServingTable
