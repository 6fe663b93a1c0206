"""Approximate nearest neighbours with a permutation index.

A set of pivots is drawn from the vectors. Each vector is represented by its nearest pivots in
order of nearness, and posted in an inverted file for each of them. A search ranks vectors by
the footrule distance between pivot orders, which it sums up over the inverted files of the
query's pivots, and computes exact inner products for the best ranked only.

The index is cut into blocks, each with inverted files of its own, and queries into chunks.
Every chunk meets every block in a task of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedyard.runtime import checkpoint_root, ship_library


@dataclass(frozen=True)
class PermutationIndex:
    """Settings of the index. ``reranked`` is the share of each block that gets exact scores."""

    pivots: int = 256
    order_length: int = 64
    reranked: float = 0.1
    least_reranked: int = 500
    block: int = 8_192
    chunk: int = 1_024
    seed: int = 7


def usable(vector: Column) -> Column:
    """Vectors with a direction: not null or zero, and every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.ChunkedArray | pa.Array, kind: type = np.float64) -> np.ndarray:
    """Equally long lists as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, length: int) -> np.ndarray:
    """The numbers of the pivots with the largest inner products, largest first."""
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :length].astype(np.int32)


def footrule_closeness(queries: np.ndarray, orders: np.ndarray, pivots: int) -> np.ndarray:
    """How close pivot orders are to those of queries: larger for a smaller footrule distance.

    The footrule distance adds up, over pivots, how far apart their places are, where a missing
    pivot has the place after the last. With orders of length L it is a constant less
    2 * (L - max(i, j)) for each pivot in place i of one order and j of the other. The sum of
    L - max(i, j) is collected from one inverted file after the other.
    """
    length = orders.shape[1]
    closeness = np.zeros((len(queries), len(orders)), np.int32)
    by_pivot = lambda table: (np.argsort(table, axis=None, kind="stable"), np.searchsorted(np.sort(table, axis=None), np.arange(pivots + 1)))
    posted, posted_at = by_pivot(orders)
    asking, asking_at = by_pivot(queries)
    for pivot in range(pivots):
        vector, vector_place = np.divmod(posted[posted_at[pivot] : posted_at[pivot + 1]], length)
        query, query_place = np.divmod(asking[asking_at[pivot] : asking_at[pivot + 1]], length)
        if vector.size and query.size:
            closeness[np.ix_(query, vector)] += length - np.maximum(query_place[:, None], vector_place)
    return closeness


def search_block(
    query_ids: np.ndarray, queries: np.ndarray, query_orders: np.ndarray, ids: np.ndarray, vectors: np.ndarray, orders: np.ndarray, neighbours: int, settings: PermutationIndex
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The nearest vectors of a block for each query: ``(query id, vector ids, inner products)``."""
    by_id = np.argsort(ids, kind="stable")
    ids, vectors, orders = ids[by_id], vectors[by_id], orders[by_id]
    closeness = footrule_closeness(query_orders, orders, settings.pivots).astype(np.int64)
    closeness = closeness * len(ids) - np.arange(len(ids))  # ties to the smaller id
    kept = min(len(ids), max(settings.least_reranked, int(len(ids) * settings.reranked)))
    for number, (query_id, query) in enumerate(zip(query_ids.tolist(), queries)):
        near = np.argpartition(-closeness[number], kept - 1)[:kept]
        near = near[ids[near] != query_id]
        scores = (vectors[near] * query).sum(axis=1)
        best = np.lexsort((ids[near], -scores))[:neighbours]
        yield query_id, ids[near][best], scores[best]


def index_vectors(vectors: DataFrame, settings: PermutationIndex = PermutationIndex(), vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Index all usable vectors: ``vec_id``, ``vector`` and ``pivots``, the numbers of its nearest pivots.

    Pivots are the vectors with the smallest hashes of their ids, ``settings.pivots`` of them.
    An id that comes more than once counts once, with its smallest vector. All vectors have
    the same number of components.
    """
    ship_library(vectors.sparkSession)
    checkpoint_root(vectors.sparkSession)
    rows = vectors.filter(F.col(vec_id).isNotNull() & usable(F.col(vector))).groupBy(F.col(vec_id).cast("long").alias("vec_id"))
    rows = rows.agg(F.min(vector).alias("vector"))
    drawn = rows.orderBy(F.xxhash64(F.lit(settings.seed), "vec_id"), "vec_id").limit(settings.pivots).collect()
    pivots = np.array([r["vector"] for r in drawn], np.float64)

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                orders = nearest_pivots(matrix(batch.column(1)), pivots, settings.order_length)
                lists = pa.FixedSizeListArray.from_arrays(pa.array(orders.ravel()), orders.shape[1]).cast(pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["vec_id", "vector", "pivots"])

    return rows.mapInArrow(order, f"vec_id long, vector {rows.schema['vector'].dataType.simpleString()}, pivots array<int>").checkpoint()


def nearest_neighbours(index: DataFrame, queries: Column, neighbours: int, settings: PermutationIndex = PermutationIndex()) -> DataFrame:
    """The nearest found neighbours, by inner product, of the indexed vectors that ``queries`` selects.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``. A vector isn't its own
    neighbour. Equal scores are ranked by the smaller id. An empty index gives an empty table.
    """
    asked = index.filter(queries)
    blocks = -(-index.count() // settings.block) or 1
    chunks = -(-asked.count() // settings.chunk) or 1
    cell = lambda own, other, rows, own_name, other_name: rows.select(
        "*", F.pmod(F.xxhash64("vec_id"), F.lit(own)).cast("int").alias(own_name), F.explode(F.sequence(F.lit(0), F.lit(other - 1))).alias(other_name)
    ).groupBy("block", "chunk")

    def search(asking: pa.Table, posted: pa.Table) -> pa.Table:
        found = []
        if asking.num_rows and posted.num_rows:
            sides = [(t["vec_id"].to_numpy(), matrix(t["vector"]), matrix(t["pivots"], np.int32)) for t in (asking, posted)]
            found = list(search_block(*sides[0], *sides[1], neighbours, settings))
        join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
        return pa.table(
            {
                "query_id": join([np.full(len(v), q) for q, v, _ in found], np.int64),
                "vec_id": join([v for _, v, _ in found], np.int64),
                "score": join([s for _, _, s in found], np.float64),
            }
        )

    near = cell(chunks, blocks, asked, "chunk", "block").cogroup(cell(blocks, chunks, index, "block", "chunk")).applyInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")
