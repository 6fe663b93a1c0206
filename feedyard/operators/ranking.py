"""Row numbers within groups that stay parallel when one group holds most of the rows.

``Window.partitionBy(group).orderBy(...)`` sends a whole group to one task, so a group
holding a third of the data becomes a third of the job on one core. Here the rows are
range-partitioned on ``(group, order)`` instead: the range partitioner cuts by the full
sort key, so a hot group spans many partitions. Each row gets its global position
(partition offset + index within the sorted partition); the rank is that position minus
the position of its group's first row, which is a ``min`` aggregate (combined map-side).

Only the per-partition row counts -- one number per partition, never data -- come back
to the driver, to turn partition indexes into global positions (as ``zipWithIndex``
does). The sorted rows are checkpointed so both passes see the same layout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INDEX_BITS = 33  # monotonically_increasing_id: partition id in the upper 31 bits


def rank_within_groups(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    rank_col: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``rank_col``: 1-based row number of each row within its group in ``order``.

    ``order`` should make rows unique within a group; ties are broken arbitrarily.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    keys = [*(F.col(g) for g in group), *order_cols]
    ranged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_row_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_row_id"), _INDEX_BITS)
    index = F.col("_row_id").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))
    counts = sorted((r["_part"], r["n"]) for r in ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, total = [], 0
    for p, c in counts:
        offsets.append((int(p), total))
        total += int(c)
    offset_df = F.broadcast(spark.createDataFrame(offsets or [(0, 0)], "_part long, _offset long"))
    positioned = ranged.withColumn("_part", part).join(offset_df, "_part", "left").withColumn(
        "_pos", F.coalesce(F.col("_offset"), F.lit(0)) + index
    )
    if not group:
        return positioned.withColumn(rank_col, (F.col("_pos") + 1).cast("int")).drop(
            "_row_id", "_part", "_offset", "_pos"
        )
    renamed = {g: f"_group_{i}" for i, g in enumerate(group)}
    firsts = positioned.groupBy(*group).agg(F.min("_pos").alias("_first"))
    firsts = firsts.select(*[F.col(g).alias(a) for g, a in renamed.items()], "_first")
    cond = [positioned[g].eqNullSafe(firsts[a]) for g, a in renamed.items()]
    joined = positioned.join(firsts, cond, "inner").drop(*renamed.values())
    return joined.withColumn(rank_col, (F.col("_pos") - F.col("_first") + 1).cast("int")).drop(
        "_row_id", "_part", "_offset", "_pos", "_first"
    )
