"""Documents linked by the Jaccard similarity of their word shingles, and the groups they form.

Candidates come from prefixes: with the shingles of every document in one global order, rare
ones first, two similar documents share at least one of their first few. Prefixes adapt to
each document. One whose prefix would meet many others takes a longer one, and then has to
share correspondingly more of it, which leaves fewer candidates to compare in full. Shingles
that turn out to be common only when prefixes are put together are ranked as such, and
prefixes are taken again.

No links are lost. Equal sets are one node. A shingle in the prefixes of many documents isn't
paired up: its documents are compared in blocks, which report only the links that join groups.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.llm.shingles import mix, shingle_sets
from feedyard.llm.storage import WorkTable
from feedyard.operators.components import connected_components
from feedyard.runtime import ship_library, short_lived_shuffles

#: Shingles whose corpus-wide counts are taken first; others rank as rare until prefixes show that they aren't.
COMMON_SHINGLES = 200_000
#: How many shared shingles a prefix may be made to require.
MOST_MATCHES = 8
#: The cost of comparing two sets in full, in scanned postings.
COMPARISON_COST = 10
#: Documents with a shared prefix shingle beyond which they are compared in blocks, not paired.
PAIRED_AT_MOST = 40
#: Sets with a shared prefix shingle beyond which it counts as common when prefixes are taken again.
RARE_AT_MOST = 10
#: Prefixes are taken again if the sets to compare in blocks, for shingles that ranked as rare, have more than this share of all shingles.
CROWDED_SHARE = 0.1
#: Shingles in a block of documents.
BLOCK_SHINGLES = 1_000_000
#: Slots of the filters that keep most rows without a partner from being shuffled. Their size is
#: fixed: with many more entries than slots they let more rows pass, which the joins then drop.
FILTER_SLOTS = 1 << 24


@dataclass(frozen=True)
class JaccardRule:
    """Documents link when they share ``percent`` of the shingles of ``words`` words that they have together."""

    words: int = 5
    percent: int = 80

    def links(self, shared, size_a, size_b):
        return 100 * shared >= self.percent * (size_a + size_b - shared)

    def least_shared(self, size: int) -> int:
        """What a set of this size shares with any set that it links to."""
        return -(-self.percent * size // 100)


def set_key(shingles: np.ndarray) -> bytes:
    """128 bits that name a set."""
    salt = np.uint64(0x5851F42D4C957F2D)
    return np.array([mix(shingles).sum(), mix(shingles ^ salt).sum()], np.uint64).tobytes()


def _slot(key: bytes) -> int:
    return int.from_bytes(key[:4], "little") % FILTER_SLOTS


def slot_filter(slots: DataFrame) -> Broadcast:
    """The distinct numbers in the column ``slot``, as packed bits for all tasks."""
    wanted = np.zeros(FILTER_SLOTS, bool)
    wanted[slots.distinct().toArrow()["slot"].to_numpy()] = True
    return slots.sparkSession.sparkContext.broadcast(np.packbits(wanted))


def count_common_shingles(texts: DataFrame, rule: JaccardRule) -> tuple[np.ndarray, np.ndarray]:
    """The most common shingles, sorted, and their counts.

    Each task counts all its shingles and reports the most frequent that recur. This decides
    the order of shingles and thereby the work, never the result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def report() -> pa.RecordBatch:
            values, counts = np.unique(np.concatenate(held), return_counts=True)
            top = np.flatnonzero(counts > 2)
            top = top[np.argsort(-counts[top], kind="stable")[:COMMON_SHINGLES]]
            return pa.RecordBatch.from_arrays([pa.array(values[top].view(np.int64)), pa.array(counts[top])], ["shingle", "count"])

        for batch in batches:
            for shingles in shingle_sets(batch.column(0), rule.words):
                held.append(shingles)
                size += shingles.size
                if size > 8_000_000:
                    yield report()
                    held, size = [], 0
        if held:
            yield report()

    counts = texts.mapInArrow(count, "shingle long, count long").groupBy("shingle").agg(F.sum("count").alias("count"))
    top = counts.orderBy(F.desc("count"), "shingle").limit(COMMON_SHINGLES).toArrow()
    shingles, counts = top["shingle"].to_numpy().view(np.uint64), top["count"].to_numpy()
    order = np.argsort(shingles)
    return shingles[order], counts[order]


def adaptive_prefix(shingles: np.ndarray, common: np.ndarray, counts: np.ndarray, rule: JaccardRule) -> tuple[np.ndarray, int, int]:
    """A set's prefix, the matches that it requires, and the length of the prefix for one match.

    With one more match required, the prefix is one longer. The estimated cost is that of
    scanning the postings of the prefix and comparing the documents with enough matches.
    """
    base = shingles.size - rule.least_shared(shingles.size) + 1
    known = np.searchsorted(common, shingles)
    known[known == common.size] = 0
    frequency = np.where(common[known] == shingles, counts[known], 1) if common.size else np.ones(shingles.size, np.int64)
    order = np.lexsort((shingles, frequency))[: base + MOST_MATCHES - 1]
    matches = np.arange(1, order.size - base + 2)
    met = np.cumsum(frequency[order])[base - 1 :]
    required = int(np.argmin(met * (1 + COMPARISON_COST / matches))) + 1
    return shingles[order[: base + required - 1]], required, base


def prefix_postings(texts: DataFrame, rule: JaccardRule, common: np.ndarray, counts: np.ndarray) -> DataFrame:
    """A row for each prefix shingle of each set: ``shingle``, ``node``, ``size``, ``required`` and
    ``level``, the least number of required matches with which the shingle is in the prefix."""
    table = texts.sparkSession.sparkContext.broadcast((common, counts))

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1_000):
                sets = [s for s in shingle_sets(batch.column(0).slice(first, 1_000), rule.words) if s.size]
                if not sets:
                    continue
                prefixes = [adaptive_prefix(s, *table.value, rule) for s in sets]
                lengths = [p.size for p, _, _ in prefixes]
                repeat = lambda values: pa.array(np.repeat(np.array(values, np.int32), lengths))
                levels = np.concatenate([np.maximum(np.arange(1, p.size + 1) - base + 1, 1) for p, _, base in prefixes])
                nodes = pa.array([set_key(s) for s in sets], pa.binary()).take(pa.array(np.repeat(np.arange(len(sets)), lengths)))
                shingles = pa.array(np.concatenate([p for p, _, _ in prefixes]).view(np.int64))
                columns = [shingles, nodes, repeat([s.size for s in sets]), repeat([r for _, r, _ in prefixes]), pa.array(levels.astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, ["shingle", "node", "size", "required", "level"])

    return texts.mapInArrow(post, "shingle long, node binary, size int, required int, level int")


def joining_links(sets: Sequence[np.ndarray], rule: JaccardRule) -> list[tuple[int, int]]:
    """Links that join the sets into the same groups as all their links would.

    Sets that share most with the others come first, as they tend to link to many. A set is
    compared with those only that aren't in its group yet.
    """
    sizes = np.array([s.size for s in sets])
    numbers = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.cumsum(sizes) - sizes
    order = np.argsort(-np.add.reduceat(np.bincount(numbers)[numbers], starts) / sizes, kind="stable")
    group, links = np.arange(len(sets)), []
    marked = np.zeros(numbers.max() + 1, bool)
    rest, rest_numbers, rest_starts = order, None, None
    for place, one in enumerate(order.tolist()):
        if rest_numbers is None or 2 * (len(order) - place) < len(rest):
            rest = order[place:]  # the others have been compared with all
            rest_starts = np.cumsum(sizes[rest]) - sizes[rest]
            rest_numbers = np.concatenate([numbers[starts[i] : starts[i] + sizes[i]] for i in rest.tolist()])
        apart = group[rest] != group[one]
        if not apart.any():
            continue
        own = numbers[starts[one] : starts[one] + sizes[one]]
        marked[own] = True
        shared = np.add.reduceat(marked[rest_numbers], rest_starts, dtype=np.int64)
        marked[own] = False
        for other in rest[apart & rule.links(shared, sizes[one], sizes[rest])].tolist():
            if group[other] != group[one]:
                links.append((one, other))
                group[group == group[other]] = group[one]
    return links


def compared_sets(texts: DataFrame, nodes: DataFrame, rule: JaccardRule) -> DataFrame:
    """``node`` and ``shingles`` of the sets in ``nodes``; a filter of fixed size keeps most others from being shuffled."""
    slot = lambda batch: pa.array([_slot(k) for k in batch.column(0).to_pylist()], pa.int32())
    packed = slot_filter(nodes.mapInArrow(lambda batches: (pa.RecordBatch.from_arrays([slot(b)], ["slot"]) for b in batches), "slot int"))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep = np.unpackbits(packed.value)
        for batch in batches:
            for first in range(0, batch.num_rows, 1_000):
                sets = [(set_key(s), s) for s in shingle_sets(batch.column(0).slice(first, 1_000), rule.words) if s.size]
                sets = [(k, s.tobytes()) for k, s in sets if keep[_slot(k)]]
                yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in sets], pa.binary()) for i in (0, 1)], ["node", "shingles"])

    sets = texts.mapInArrow(collect, "node binary, shingles binary")
    return sets.join(nodes, "node", "left_semi").dropDuplicates(["node"])


def shared_postings(postings: DataFrame) -> DataFrame:
    """The postings of shingles that stand in the prefixes of two or more different sets, each once."""
    node = F.xxhash64("node")
    met = postings.groupBy("shingle").agg(F.min(node).alias("low"), F.max(node).alias("high")).filter("low < high").select("shingle").checkpoint()
    packed = slot_filter(met.select(F.col("shingle").bitwiseAND(F.lit(FILTER_SLOTS - 1)).cast("int").alias("slot")))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(packed.value).astype(bool)
        for batch in batches:
            yield batch.filter(pa.array(bits[batch.column(0).to_numpy() & (FILTER_SLOTS - 1)]))

    return postings.mapInArrow(keep, postings.schema).join(met, "shingle").dropDuplicates(["shingle", "node"])


def settled_postings(texts: DataFrame, rule: JaccardRule, all_shingles: int) -> WorkTable:
    """The shared postings of prefixes in which few shingles are common that ranked as rare.

    What a sample of each task's counts misses grows with the corpus. Each further round ranks
    the common shingles that the last one found behind the rare ones. This saves comparisons
    and leaves the links as they are. ``all_shingles`` is the size of all sets together.
    """
    common, counts = count_common_shingles(texts, rule)
    while True:
        postings = WorkTable(prefix_postings(texts, rule, common, counts), "postings")
        shared = WorkTable(shared_postings(postings.rows), "shared")
        postings.remove()
        met = shared.rows.groupBy("shingle").agg(F.count("*").alias("count"), F.sum("size").alias("size"))
        met = met.filter(F.col("count") > RARE_AT_MOST).toArrow()
        shingles, found, sizes = (met[c].to_numpy() for c in ("shingle", "count", "size"))
        shingles = shingles.view(np.uint64)
        new = ~np.isin(shingles, common)
        if sizes[new & (found > PAIRED_AT_MOST)].sum() <= CROWDED_SHARE * all_shingles:
            return shared
        shared.remove()
        common, counts = np.concatenate([common, shingles[new]]), np.concatenate([counts, found[new]])
        order = np.argsort(common)
        common, counts = common[order], counts[order]


def candidate_pairs(postings: DataFrame, rule: JaccardRule) -> DataFrame:
    """Pairs of sets, ``node_a`` and ``node_b``, that share as many prefix shingles as they have to."""
    one, other = (postings.select("shingle", *(F.col(c).alias(f"{c}_{side}") for c in ("node", "size", "required", "level"))) for side in "ab")
    fits = (F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * rule.percent) & (F.col("node_a") < F.col("node_b"))
    required = F.least("required_a", "required_b")
    pairs = one.join(other, "shingle").filter(fits).groupBy("node_a", "node_b").agg(
        F.count_if(F.greatest("level_a", "level_b") <= required).alias("matches"), F.max(required).alias("required")
    )
    return pairs.filter("matches >= required").select("node_a", "node_b")


def paired_links(pairs: DataFrame, sets: DataFrame, rule: JaccardRule) -> DataFrame:
    """The pairs that are similar enough."""
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("node").alias(f"node_{side}"), F.col("shingles").alias(f"shingles_{side}")), f"node_{side}")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = ([np.frombuffer(x.as_buffer(), np.uint64) for x in batch.column(i)] for i in (2, 3))
            keep = [bool(rule.links(np.intersect1d(x, y, assume_unique=True).size, x.size, y.size)) for x, y in zip(a, b)]
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_())).rename_columns(["src", "dst"])

    return pairs.select("node_a", "node_b", "shingles_a", "shingles_b").mapInArrow(compare, "src binary, dst binary")


def block_links(postings: DataFrame, sets: DataFrame, rule: JaccardRule) -> DataFrame:
    """Links that join the sets of each shingle in many prefixes.

    Sets are split by size, with classes so wide that linked sets are in the same or in
    neighbouring ones, and each set is also put into the next class. Large classes are cut
    into blocks, and every two blocks meet in a task.
    """
    size_class = F.floor(F.log(F.col("size").cast("double")) / F.log(F.lit(100 / rule.percent)) + 1e-9).cast("int")
    classed = postings.select("shingle", "node", "size", F.explode(F.array(size_class, size_class + 1)).alias("size_class"))
    blocks = classed.groupBy("shingle", "size_class").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("blocks"), F.count("*").alias("members"))
    placed = classed.join(blocks.filter("members > 1"), ["shingle", "size_class"]).withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.select("node", "shingle", "size_class", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def link(block: pa.Table) -> pa.Table:
        nodes = block["node"].to_pylist()
        links = joining_links([np.frombuffer(x.as_buffer(), np.uint64) for x in block["shingles"]], rule)
        return pa.table({name: pa.array([nodes[x[i]] for x in links], pa.binary()) for i, name in enumerate(("src", "dst"))})

    return placed.join(sets, "node").groupBy("shingle", "size_class", "low", "high").applyInArrow(link, "src binary, dst binary")


def similarity_groups(documents: DataFrame, keys: Sequence[str], rule: JaccardRule = JaccardRule(), text: str = "text") -> DataFrame:
    """Group all documents that are connected by links: ``keys``, ``n_shingles`` and ``group``.

    ``group`` (binary) is equal for documents of one group. It's null for null texts and texts
    without words, which link with nothing. A text with fewer words than a shingle has its
    whole word sequence as its only one. Repeated rows are in one group.
    """
    spark = documents.sparkSession
    ship_library(spark)

    def name_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(s.size, set_key(s) if s.size else None) for s in shingle_sets(batch.column(len(keys)), rule.words)]
            columns = [pa.array([n for n, _ in found], pa.int64()), pa.array([k for _, k in found], pa.binary())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], [*keys, "n_shingles", "node"])

    with short_lived_shuffles(spark):
        rows = documents.select(*keys, F.col(text).alias("_text"))
        types = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema.fields[:-1])
        named = WorkTable(rows.mapInArrow(name_sets, f"{types}n_shingles long, node binary"), "sets").rows

        texts = documents.select(text)
        postings = settled_postings(texts, rule, named.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0])
        shared = postings.rows
        crowds = shared.groupBy("shingle").count().filter(F.col("count") > PAIRED_AT_MOST).select("shingle")
        pairs = candidate_pairs(shared.join(crowds, "shingle", "left_anti"), rule).checkpoint()
        many = shared.join(crowds, "shingle").checkpoint()
        postings.remove()
        compared = pairs.select(F.explode(F.array("node_a", "node_b")).alias("node")).unionByName(many.select("node")).distinct()
        sets = WorkTable(compared_sets(texts, compared, rule), "compared")
        paired = paired_links(pairs, sets.rows, rule).checkpoint()  # apart from the blocks, so that one shuffle is gone before the next
        links = paired.unionByName(block_links(many, sets.rows, rule).checkpoint())
        sets.remove()
        groups = connected_components(links)
    return named.join(groups, "node", "left").select(*keys, "n_shingles", F.coalesce("component", "node").alias("group"))
