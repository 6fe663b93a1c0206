"""A reproducible global shuffle into equal shards, computable from row numbers alone.

Every row gets a global row number, a Feistel network permutes the numbers, and the permuted
position says which shard and which slot the row goes to. The permutation can be computed in
both directions, so a reader can ask where row ``i`` went, or which row is in slot ``k`` of
shard ``s``, without a lookup table.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedyard.llm.shingles import mix
from feedyard.runtime import ship_library

NUMBERING_BUCKETS = 4096
ROUNDS = 6


class FeistelPermutation:
    """A keyed permutation of ``0 .. size - 1``.

    A balanced Feistel network permutes the smallest domain of ``4 ** k >= size`` numbers.
    A result outside the range goes through the network again (cycle walking) until it falls
    inside, which keeps the map one-to-one. Under four passes are needed on average.
    """

    def __init__(self, size: int, seed: int = 0) -> None:
        self.size = size
        self.half_bits = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
        self.keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(seed) * np.uint64(1_000_003))

    def forward(self, numbers: np.ndarray) -> np.ndarray:
        """The permuted positions of row numbers."""
        return self._walk(numbers, self._encrypt)

    def inverse(self, positions: np.ndarray) -> np.ndarray:
        """The row numbers at permuted positions."""
        return self._walk(positions, self._decrypt)

    def _walk(self, numbers: np.ndarray, step) -> np.ndarray:
        values = step(np.asarray(numbers).astype(np.uint64))
        outside = np.flatnonzero(values >= self.size)
        while outside.size:
            values[outside] = step(values[outside])
            outside = outside[values[outside] >= self.size]
        return values.astype(np.int64)

    def _halves(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.uint64]:
        mask = np.uint64((1 << self.half_bits) - 1)
        return values >> np.uint64(self.half_bits), values & mask, mask

    def _encrypt(self, values: np.ndarray) -> np.ndarray:
        left, right, mask = self._halves(values)
        for key in self.keys:
            left, right = right, left ^ (mix(right + key) & mask)
        return (left << np.uint64(self.half_bits)) | right

    def _decrypt(self, values: np.ndarray) -> np.ndarray:
        left, right, mask = self._halves(values)
        for key in self.keys[::-1]:
            left, right = right ^ (mix(left + key) & mask), left
        return (left << np.uint64(self.half_bits)) | right


def number_rows(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, int]:
    """Add ``row_number``, gapless from 0, and return the number of rows.

    Rows are ordered by the hash of ``keys``. Hash buckets are numbered one by one, so that
    no task sees more than a bucket, and only the row counts of the buckets reach the driver.
    Rows equal in all keys are numbered in any order. ``row_number`` replaces a column of
    that name.
    """
    row_hash = F.xxhash64(*keys)
    rows = df.select(
        F.struct("*").alias("row"), row_hash.alias("hash"), F.pmod(row_hash, F.lit(NUMBERING_BUCKETS)).cast("int").alias("bucket")
    )
    counts = np.zeros(NUMBERING_BUCKETS, np.int64)
    for bucket, n in rows.groupBy("bucket").count().collect():
        counts[bucket] = n
    firsts = df.sparkSession.createDataFrame(list(enumerate((np.cumsum(counts) - counts).tolist())), "bucket int, first long")
    in_bucket = Window.partitionBy("bucket").orderBy("hash", *(f"row.{k}" for k in keys))
    kept = [F.col(f"row.`{c}`") for c in df.columns if c != "row_number"]
    numbered = rows.withColumn("place", F.row_number().over(in_bucket) - 1).join(F.broadcast(firsts), "bucket")
    return numbered.select(*kept, (F.col("first") + F.col("place")).alias("row_number")), int(counts.sum())


def shuffle_into_shards(df: DataFrame, keys: Sequence[str], shards: int, seed: int = 0) -> DataFrame:
    """Deal all rows of ``df`` into ``shards`` shards in a reproducible random order.

    ``keys`` identify a row; the result depends on them, the number of rows and ``seed``.
    Adds ``row_number``, ``shard`` (from 0) and ``slot`` (the place in the shard, gapless from
    0), replacing columns of these names. Shard sizes differ by one row at most. Null keys are
    ordinary values, and repeated rows get a slot each. An empty table gives an empty table.
    """
    ship_library(df.sparkSession)
    numbered, size = number_rows(df, keys)
    permutation = FeistelPermutation(size, seed)

    @F.pandas_udf("long")
    def position(numbers: pd.Series) -> pd.Series:
        return pd.Series(permutation.forward(numbers.to_numpy()))

    kept = [f"placed.`{c}`" for c in numbered.columns if c not in ("shard", "slot")]
    return numbered.select(F.struct("*").alias("placed"), position("row_number").alias("position")).select(
        *kept,
        F.pmod("position", F.lit(shards)).cast("int").alias("shard"),
        F.floor(F.col("position") / shards).cast("long").alias("slot"),
    )
