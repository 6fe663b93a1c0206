"""Mix sources to target weights by a low-discrepancy schedule.

The mix is a sequence of slots. Slot ``i`` takes the point ``frac(i * golden ratio)`` and the
source on whose stretch of the cumulative weights it falls, so that every stretch of the mix
has nearly the right shares. The slots of a source are ranked, and slot ``r`` takes block
``r`` of that source's shuffled words. All blocks of a source have the same number of words.

How many earlier slots a source has can be computed for any slot, so that the schedule is
made in independent pieces without counting. Small sources whose stretch no point falls on get
a slot each at the end.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedyard.runtime import checkpoint_root, ship_library

GOLDEN = 0x9E3779B97F4A7C15  # 2 ** 64 over the golden ratio, odd
CIRCLE = 1 << 64
SLOTS_PER_TASK = 1 << 16
ORDER_BUCKET_BITS = 12


@dataclass(frozen=True)
class SourceShare:
    """What the mix takes from one source: ``target`` words in blocks of ``block`` words.

    ``missed`` tells that no slot falls on its stretch, so that it has one at the end.
    """

    source: str | None
    size: int
    target: float
    starts: int
    ends: int
    block: int
    missed: bool = False


def target_sizes(sizes: Sequence[int], weights: Sequence[float], most_repeats: float) -> list[float]:
    """Share the sum of ``sizes`` by ``weights``, with no target above ``most_repeats`` times its size.

    What a source can't take is shared among the others by weight, until none is above.
    """
    targets, free = [0.0] * len(sizes), set(range(len(sizes)))
    left = float(sum(sizes))
    while free:
        weight = sum(weights[i] for i in free)
        full = {i for i in free if left * weights[i] / weight > most_repeats * sizes[i]}
        if not full:
            for i in free:
                targets[i] = left * weights[i] / weight
            break
        for i in full:
            targets[i] = float(most_repeats * sizes[i])
        left -= sum(targets[i] for i in full)
        free -= full
    return targets


def _floor_sum(n: int, m: int, a: int, b: int) -> int:
    """The sum of ``(a * i + b) // m`` for ``i`` from 0 to ``n - 1``."""
    total = 0
    while n:
        total += (n - 1) * n // 2 * (a // m) + n * (b // m)
        a, b = a % m, b % m
        top = a * n + b
        if top < m:
            break
        n, b, m, a = top // m, top % m, a, m
    return total


def slots_below(slots: int, point: int) -> int:
    """How many of the first ``slots`` slots fall on points below ``point`` (of ``2 ** 64``)."""
    return _floor_sum(slots, CIRCLE, GOLDEN, CIRCLE) - _floor_sum(slots, CIRCLE, GOLDEN, CIRCLE - point)


def plan_shares(
    sizes: Sequence[tuple[str | None, int]], targets: Sequence[float], block_words: int
) -> tuple[list[SourceShare], int]:
    """Each source's stretch of the circle and block length, and the number of slots.

    There are at least 64 slots for each source. A source whose stretch no slot falls on has a
    small target, which is a single block.
    """
    total = sum(targets)
    slots = max(-(-int(total) // block_words), 64 * len(sizes))
    shares, reached = [], 0.0
    for (source, size), target in zip(sizes, targets):
        starts = int(reached / total * CIRCLE) if total else 0
        reached += target
        ends = min(CIRCLE, int(reached / total * CIRCLE)) if total else 0
        own = slots_below(slots, ends) - slots_below(slots, starts)
        shares.append(SourceShare(source, size, target, starts, ends, max(1, -(-round(target) // max(1, own))), not own and target > 0))
    return shares, slots


def slot_schedule(spark: SparkSession, shares: Sequence[SourceShare], slots: int) -> DataFrame:
    """The source of every slot: ``slot``, ``source_no`` (place in ``shares``) and ``source_rank`` (from 0)."""
    ship_library(spark)
    ends = np.array([min(s.ends, CIRCLE - 1) for s in shares], dtype=np.uint64)
    missed = np.array([number for number, s in enumerate(shares) if s.missed], np.int32)
    pieces = -(-slots // SLOTS_PER_TASK)
    names = ["slot", "source_no", "source_rank"]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in batch.column(0).to_pylist():
                first = piece * SLOTS_PER_TASK
                slot = np.arange(first, min(slots, first + SLOTS_PER_TASK))
                owner = np.searchsorted(ends, slot.astype(np.uint64) * np.uint64(GOLDEN), side="right")
                owner = np.minimum(owner, len(shares) - 1)
                rank = np.zeros(slot.size, np.int64)
                for number in np.unique(owner).tolist():
                    own = owner == number
                    share = shares[number]
                    rank[own] = np.arange(own.sum()) + slots_below(first, share.ends) - slots_below(first, share.starts)
                yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(owner.astype(np.int32)), pa.array(rank)], names)
                if piece == pieces - 1:
                    yield pa.RecordBatch.from_arrays([pa.array(slots + np.arange(missed.size)), pa.array(missed), pa.array(np.zeros(missed.size, np.int64))], names)

    return spark.range(0, pieces, 1, min(pieces, 10_000) or 1).mapInArrow(deal, "slot long, source_no int, source_rank long")


def shuffled_places(documents: DataFrame, keys: Sequence[str], seed: int) -> DataFrame:
    """Add ``starts``: the words that come before each document in its source's shuffled order.

    ``documents`` has ``source``, ``size`` and ``keys``. The order is that of a hash of the
    keys. Sums over hash buckets come first, so that a task sees one bucket of one source.
    """
    order = F.xxhash64(F.lit(seed), *keys)
    rows = documents.withColumn("order_hash", order).withColumn("bucket", F.shiftrightunsigned("order_hash", 64 - ORDER_BUCKET_BITS).cast("int"))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = rows.groupBy("source", "bucket").agg(F.sum("size").alias("words")).select(
        F.col("source").alias("bucket_source"), F.col("bucket").alias("bucket_no"), F.coalesce(F.sum("words").over(before), F.lit(0)).alias("bucket_starts")
    )
    in_bucket = Window.partitionBy("source", "bucket").orderBy("order_hash", *keys, "size").rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("in_bucket", F.coalesce(F.sum("size").over(in_bucket), F.lit(0)))
        .join(buckets, F.col("source").eqNullSafe(F.col("bucket_source")) & (F.col("bucket") == F.col("bucket_no")))
        .withColumn("starts", F.col("bucket_starts") + F.col("in_bucket"))
        .drop("order_hash", "bucket", "in_bucket", "bucket_source", "bucket_no", "bucket_starts")
    )


@dataclass(frozen=True)
class SourceMix:
    """``documents``: every document with its source's share and its place.
    ``pieces``: the mix, one row for each stretch of a document in a slot."""

    documents: DataFrame
    pieces: DataFrame

    def taken(self) -> DataFrame:
        """``documents`` with ``taken``, the words that the mix takes of each, repeats counted."""
        words = self.pieces.groupBy("source_no", "starts").agg(F.sum("length").alias("words"))
        empty = self.documents.filter("size = 0").withColumn("taken", F.lit(0).cast("long"))
        some = self.documents.filter("size > 0").join(words, ["source_no", "starts"], "left")
        return some.withColumn("taken", F.coalesce("words", F.lit(0)).cast("long")).drop("words").unionByName(empty)


def mix_sources(
    documents: DataFrame, keys: Sequence[str], weights: Sequence[float] = (1, 2, 3), most_repeats: int = 3, block_words: int = 64, seed: int = 0
) -> SourceMix:
    """Mix all sources of ``documents`` (``source``, ``size`` in words, and ``keys``) to target weights.

    Sources in code point order, null last, have the given weights, which repeat. Together
    they share the number of all words; none gives more than ``most_repeats`` times what it
    has. The sources and their sums are read to the driver, documents never are.

    The mix's pieces have ``slot``, ``source_no``, ``starts`` (which names the document
    within its source), ``first_word`` and ``length``. Documents without words take no part,
    repeated rows count each. The result depends on the keys and ``seed`` alone.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    ship_library(spark)
    rows = documents.select("source", F.coalesce("size", F.lit(0)).cast("long").alias("size"), *keys).checkpoint()
    sums = sorted(((s, n) for s, n in rows.groupBy("source").agg(F.sum("size")).collect()), key=lambda x: (x[0] is None, x[0] or ""))
    targets = target_sizes([n for _, n in sums], [weights[i % len(weights)] for i in range(len(sums))], most_repeats)
    shares, slots = plan_shares(sums, targets, block_words)
    table = spark.createDataFrame(
        [(i, s.source, s.size, float(s.target), round(s.target), s.block) for i, s in enumerate(shares)],
        "source_no int, share_source string, source_size long, target double, quota long, block long",
    )
    placed = shuffled_places(rows, keys, seed).join(F.broadcast(table), F.col("source").eqNullSafe(F.col("share_source"))).drop("share_source")
    placed = placed.checkpoint()
    # A source is read from its start again when the quota exceeds its size. Each reading is an epoch.
    spans = (
        placed.filter("size > 0 and quota > starts")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0).cast("long"), F.expr("(quota - starts - 1) div source_size"))))
        .withColumn("from_word", F.expr("epoch * source_size + starts"))
        .withColumn("to_word", F.expr("least(from_word + size, quota)"))
        .withColumn("source_rank", F.explode(F.expr("sequence(from_word div block, (to_word - 1) div block)")))
        .withColumn("piece_from", F.expr("greatest(from_word, source_rank * block)"))
        .withColumn("length", F.expr("least(to_word, (source_rank + 1) * block) - piece_from"))
        .selectExpr("source_no", "source_rank", "starts", "piece_from - from_word as first_word", "length")
    )
    pieces = slot_schedule(spark, shares, slots).hint("merge").join(spans, ["source_no", "source_rank"])
    return SourceMix(placed, pieces.select("slot", "source_no", "starts", "first_word", "length"))
