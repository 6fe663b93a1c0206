"""A stored table with one row per key, which batches update a few buckets at a time.

Keys are dealt into buckets by their hash, and a bucket has two slots. A batch reads the newest
slot of the buckets that its keys fall into, merges its rows and writes each result to the
bucket's other slot. So

* a batch reads and writes only the buckets it touches, whatever else the table holds;
* the table never has more than two copies of a row, and needs no clean-up;
* a batch that runs again starts from the slot that it didn't write, and leaves the same table;
* what a reader has opened stays in place while one more batch is written.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedyard.runtime import exists


class KeyedTable:
    """The table at ``path`` with the columns of ``schema``.

    ``buckets`` is fixed for the table's life. Choose it so that a bucket fits into one task.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str], buckets: int = 32):
        self.spark, self.path, self.key, self.buckets = spark, path, tuple(key), buckets
        self.columns = StructType.fromDDL(schema).names
        self.schema = schema
        self.stored_schema = f"{schema}, _generation long, _batch long, _bucket int, _slot int"

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int")

    def _stored(self) -> DataFrame:
        if not exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.stored_schema)
        return self.spark.read.schema(self.stored_schema).parquet(self.path)

    def _newest(self, stored: DataFrame, batch_id: int | None = None) -> dict[int, tuple[int, int]]:
        """For each bucket its newest slot and generation, apart from what ``batch_id`` wrote."""
        slots = stored.groupBy("_bucket", "_slot").agg(F.max(F.struct("_generation", "_batch")).alias("last"))
        newest: dict[int, tuple[int, int]] = {}
        for bucket, slot, (generation, batch) in slots.collect():  # two rows for each bucket at most
            if batch != batch_id and generation > newest.get(bucket, (0, -1))[1]:
                newest[bucket] = slot, generation
        return newest

    def _in_slots(self, stored: DataFrame, newest: dict[int, tuple[int, int]]) -> DataFrame:
        """The rows of these slots. The scan reads no other folders."""
        chosen = F.lit(False)
        for slot in (0, 1):
            chosen = chosen | ((F.col("_slot") == slot) & F.col("_bucket").isin([b for b, (s, _) in newest.items() if s == slot]))
        return stored.filter(chosen).select(*self.columns)

    def rows(self, without_batch: int | None = None) -> DataFrame:
        """The current row of every key, apart from what a batch wrote that runs again."""
        stored = self._stored()
        return self._in_slots(stored, self._newest(stored, without_batch))

    def _touched(self, batch_id: int, changes: DataFrame) -> tuple[list[int], DataFrame, dict]:
        buckets = [row[0] for row in changes.select(self._bucket()).distinct().collect()]  # a row for each bucket
        stored = self._stored().filter(F.col("_bucket").isin(buckets))
        newest = self._newest(stored, batch_id)
        return buckets, self._in_slots(stored, newest), newest

    def before(self, batch_id: int, changes: DataFrame) -> DataFrame:
        """The rows that the keys of ``changes`` had before this batch."""
        return self._touched(batch_id, changes)[1].join(changes.select(*self.key).distinct(), list(self.key), "left_semi")

    def update(self, batch_id: int, changes: DataFrame, merge: Callable[[DataFrame], DataFrame]) -> None:
        """Merge the rows of a batch into the table.

        ``merge`` gets the old and new rows of the touched buckets and returns one row per key.
        Batches run one after the other; only the last one may run again with another result.
        """
        buckets, old, newest = self._touched(batch_id, changes)
        if not buckets:
            return
        merged = merge(old.unionByName(changes.select(*self.columns))).withColumn("_bucket", self._bucket())
        generation = 1 + max([generation for _, generation in newest.values()], default=0)
        slot = F.when(F.col("_bucket").isin([b for b, (s, _) in newest.items() if s == 0]), 1).otherwise(0)
        (
            merged.select(*self.columns, F.lit(generation).cast("long").alias("_generation"), F.lit(batch_id).cast("long").alias("_batch"), "_bucket", slot.alias("_slot"))
            .repartition("_bucket")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("_bucket", "_slot")
            .parquet(self.path)
        )
