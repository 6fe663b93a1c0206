"""Near-duplicate bodies: an exact set-similarity self-join on word shingles.

Words are the maximal non-whitespace runs of the lower-cased body; shingles are the runs
of ``k`` consecutive words (all words as one shingle when there are fewer than ``k``).
Two bodies are similar when the Jaccard index of their shingle sets reaches ``threshold``.

Plan:

1. The words of all bodies are kept once, as hashes, and every pass below reads them. A shingle
   set is worked out where it is needed, since it takes several times the space of its text.
2. Bodies with identical shingle sets are one node (similarity 1), so exact copies never
   multiply the candidate pairs.
3. Prefix filtering (Chaudhuri et al. 2006; Vernica et al., SIGMOD 2010): order every
   shingle by global frequency, rarest first. Two sets with Jaccard >= t must share a shingle
   among the first ``|s| - ceil(t*|s|) + 1`` of each, and all but a few of these prefixes if
   they are of one size. Only prefixes are shuffled and joined, so common shingles
   (boilerplate) rarely pair documents, and no pair that reaches the threshold is missed.
4. Candidates are verified with the Jaccard index of their whole shingle sets.

Shingles are kept as 64-bit hashes, which take a tenth of the space of their text. Two
different shingles of a pair of bodies share a hash about once in 10^13 pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedyard.functions.text import word_tokens
from feedyard.runtime import kept_table, ship_library

#: Shingles that rank by their counts after the first round, and at most as many more after each further one.
COMMON_SHINGLES = 2_000_000
#: Sets with a shingle in their prefix beyond which it counts as common.
RARE_AT_MOST = 10
#: Bodies whose shingles a task works out together.
BODIES_AT_ONCE = 1_000
#: Pairs per body, from shingles that ranked as rare, beyond which prefixes are taken again.
PAIRS_PER_BODY = 10
#: Slots of the filter that keeps most sets without a partner from being shuffled.
FILTER_SLOTS = 1 << 24

_FACTORS = np.random.default_rng(20_260_701).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(words: pa.ListArray, k: int = 5) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each body, given the hashes of its words (at least one)."""
    for first in range(0, len(words), BODIES_AT_ONCE):
        part = words.slice(first, BODIES_AT_ONCE)
        hashes = part.flatten().to_numpy().view(np.uint64)
        borders = (part.offsets.to_numpy() - part.offsets[0].as_py()).tolist()
        runs = _runs(hashes, k)
        for start, end in zip(borders[:-1], borders[1:]):
            yield np.unique(runs[start : end - k + 1]) if end - start >= k else _runs(hashes[start:end], end - start)


def _runs(hashes: np.ndarray, k: int) -> np.ndarray:
    """A hash that depends on the order for every run of ``k`` consecutive words."""
    n = max(hashes.size - k + 1, 0)
    out = np.full(n, k, np.uint64)
    for i in range(k):
        out += hashes[i : i + n] * _FACTORS[i]
    return out


def prefix_length(size: int, threshold: Fraction) -> int:
    """``|s| - ceil(t*|s|) + 1`` in exact integer arithmetic."""
    return size + 1 - -(-size * threshold.numerator // threshold.denominator)


def _node(shingles: np.ndarray) -> bytes:
    """128 bits that name a shingle set."""
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _key_struct(key: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in key])


def kept_words(docs: DataFrame, key: Sequence[str], text: str) -> DataFrame:
    """``_key`` (struct of the key columns) and ``_words`` (hashes) of all bodies with words, written once."""
    words = F.transform(word_tokens(F.col(text)), lambda w: F.xxhash64(w))
    # explode of a one-element array: a Generate node, below which the filter isn't pushed, so the words are split once
    worded = docs.select(_key_struct(key).alias("_key"), F.explode(F.array(words)).alias("_words"))
    return kept_table(worded.filter(F.size("_words") > 0), "words")


def named_sets(words: DataFrame, k: int = 5) -> DataFrame:
    """``_key`` and ``_node`` of every body; bodies with equal shingle sets have the same node."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = pa.array([_node(s) for s in shingle_sets(batch.column(1), k)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), nodes], ["_key", "_node"])

    return words.mapInArrow(name, f"_key {words.schema['_key'].dataType.simpleString()}, _node binary")


def _recurring_shingles(words: DataFrame, k: int) -> DataFrame:
    """``shingle`` and ``count`` of shingles that recur within a batch of bodies."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values, counts = np.unique(np.concatenate(list(shingle_sets(batch.column(0), k))), return_counts=True)
                top = np.flatnonzero(counts > 2)
                top = top[np.argsort(-counts[top], kind="stable")[:COMMON_SHINGLES]]
                yield pa.RecordBatch.from_arrays([pa.array(values[top].view(np.int64)), pa.array(counts[top])], ["shingle", "count"])

    return words.select("_words").mapInArrow(count, "shingle long, count long").groupBy("shingle").agg(F.sum("count").alias("count"))


def prefix_postings(words: DataFrame, common: Broadcast, threshold: Fraction, k: int) -> DataFrame:
    """A row for each prefix shingle of each set: ``shingle``, ``node`` and ``size``."""

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranked, counts = common.value
        for batch in batches:
            prefixes, nodes, sizes = [np.zeros(0, np.uint64)], [], []
            for shingles in shingle_sets(batch.column(0), k):
                at = np.searchsorted(ranked, shingles)
                at[at == ranked.size] = 0
                frequency = np.where(ranked[at] == shingles, counts[at], 1)
                prefixes.append(shingles[np.lexsort((shingles, frequency))[: prefix_length(shingles.size, threshold)]])
                nodes.append(_node(shingles))
                sizes.append(shingles.size)
            owner = np.repeat(np.arange(len(nodes)), [p.size for p in prefixes[1:]])
            columns = [pa.array(np.concatenate(prefixes).view(np.int64)), pa.array(nodes, pa.binary()).take(pa.array(owner)), pa.array(sizes, pa.int32()).take(pa.array(owner))]
            yield pa.RecordBatch.from_arrays(columns, ["shingle", "node", "size"])

    return words.select("_words").mapInArrow(post, "shingle long, node binary, size int")


def settled_postings(words: DataFrame, threshold: Fraction, k: int) -> DataFrame:
    """The postings of prefixes in which few shingles are common that ranked as rare.

    Counts within batches miss shingles that are spread thinly over a large corpus. Each round
    ranks the common ones that the last prefixes show behind the rare ones, until those left
    would pair each body with few others. This saves comparisons and never loses a pair.
    """
    context, most_pairs = words.sparkSession.sparkContext, PAIRS_PER_BODY * words.count()
    common, counts, postings = np.zeros(1, np.uint64), np.ones(1, np.int64), None
    found = _recurring_shingles(words, k)
    while True:
        top = found.orderBy(F.desc("count"), "shingle").limit(COMMON_SHINGLES).toArrow()
        shingles, times = top["shingle"].to_numpy().view(np.uint64), top["count"].to_numpy()
        new = ~np.isin(shingles, common)
        if postings and np.square(times[new]).sum() <= most_pairs:
            return postings
        common, counts = np.concatenate([common, shingles[new]]), np.concatenate([counts, times[new]])
        order = np.argsort(common)
        common, counts = common[order], counts[order]
        postings = prefix_postings(words, context.broadcast((common, counts)), threshold, k)
        found = postings.groupBy("shingle").agg(F.count("*").alias("count")).filter(F.col("count") > RARE_AT_MOST)


def compared_sets(words: DataFrame, nodes: DataFrame, k: int) -> DataFrame:
    """``node`` and ``shingles`` of the sets in ``nodes``, each once; a filter of fixed size keeps most others from being shuffled."""
    slots = nodes.select(F.conv(F.hex(F.substring("node", 1, 3)), 16, 10).cast("int").alias("slot")).distinct()
    wanted = np.zeros(FILTER_SLOTS, bool)
    wanted[slots.toArrow()["slot"].to_numpy()] = True
    packed = words.sparkSession.sparkContext.broadcast(np.packbits(wanted))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep = np.unpackbits(packed.value)
        for batch in batches:
            sets = [(_node(s), s) for s in shingle_sets(batch.column(0), k)]
            sets = [(node, s.view(np.int64)) for node, s in sets if keep[int.from_bytes(node[:3], "big")]]
            columns = [pa.array([node for node, _ in sets], pa.binary()), pa.array([s for _, s in sets], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["node", "shingles"])

    sets = words.select("_words").mapInArrow(collect, "node binary, shingles array<long>")
    return kept_table(sets.join(nodes, "node", "left_semi").dropDuplicates(["node"]), "compared")


def similar_set_pairs(words: DataFrame, threshold: Fraction, k: int = 5) -> DataFrame:
    """Pairs ``node_a``, ``node_b`` of different shingle sets with Jaccard >= threshold, and ``jaccard``."""
    num, den = threshold.numerator, threshold.denominator
    postings = settled_postings(words, threshold, k).dropDuplicates(["shingle", "node"])
    a, b = (postings.select("shingle", F.col("node").alias(f"node_{side}"), F.col("size").alias(f"size_{side}")) for side in "ab")
    # length filter: the smaller set must hold at least t of the larger one
    fits = (F.col("node_a") < F.col("node_b")) & (F.least("size_a", "size_b") * F.lit(den) >= F.greatest("size_a", "size_b") * F.lit(num))
    met = a.join(b, "shingle").filter(fits).groupBy("node_a", "node_b", "size_a", "size_b").agg(F.count("*").alias("_met"))
    # what similar sets share at least, and what a set has beyond its prefix at most
    shared = F.expr(f"({num}L * (size_a + size_b) + {num + den - 1}) div {num + den}")
    beyond = F.expr(f"({num}L * greatest(size_a, size_b) + {den - 1}) div {den} - 1")
    candidates = met.filter(F.col("_met") >= shared - beyond).select("node_a", "node_b").checkpoint()
    sets = compared_sets(words, candidates.select(F.explode(F.array("node_a", "node_b")).alias("node")).distinct(), k)
    for side in "ab":
        candidates = candidates.join(sets.select(F.col("node").alias(f"node_{side}"), F.col("shingles").alias(f"shingles_{side}")), f"node_{side}")
    inter = F.size(F.array_intersect("shingles_a", "shingles_b"))
    counted = candidates.select("node_a", "node_b", inter.alias("_inter"), (F.size("shingles_a") + F.size("shingles_b")).alias("_sizes"))
    union = F.col("_sizes") - F.col("_inter")
    return counted.filter(F.col("_inter") * F.lit(den) >= union * F.lit(num)).select("node_a", "node_b", (F.col("_inter") / union).alias("jaccard"))


def _exact(threshold: float | Fraction) -> Fraction:
    return threshold if isinstance(threshold, Fraction) else Fraction(threshold).limit_denominator(10_000)


def near_duplicate_pairs(docs: DataFrame, key: Sequence[str], text: str, threshold: float | Fraction = Fraction(9, 10), k: int = 5) -> DataFrame:
    """All pairs of rows with different keys and shingle Jaccard >= threshold.

    Returns ``_a``, ``_b`` (key structs, ``_a < _b``) and the exact ``jaccard``.
    """
    words = kept_words(docs, key, text)
    members = kept_table(named_sets(words, k), "members")
    ma, mb = (members.select(F.col("_node").alias(f"node_{side}"), F.col("_key").alias(f"_k{side}")) for side in "ab")
    across = similar_set_pairs(words, _exact(threshold), k).join(ma, "node_a").join(mb, "node_b").select(
        F.least("_ka", "_kb").alias("_a"), F.greatest("_ka", "_kb").alias("_b"), "jaccard"
    )
    within = (
        members.select("_node", F.col("_key").alias("_a"))
        .join(members.select("_node", F.col("_key").alias("_b")), "_node")
        .filter(F.col("_a") < F.col("_b"))
        .select("_a", "_b", F.lit(1.0).alias("jaccard"))
    )
    return across.unionByName(within)


def near_duplicate_links(docs: DataFrame, key: Sequence[str], text: str, threshold: float | Fraction = Fraction(9, 10), k: int = 5) -> DataFrame:
    """Edges ``src, dst`` (key structs) whose connected components are the near-duplicate
    clusters: the smallest keys of similar sets, and each identical copy linked to the
    smallest key of its set (a star, not all pairs)."""
    words = kept_words(docs, key, text)
    members = kept_table(named_sets(words, k), "members")
    firsts = members.groupBy("_node").agg(F.min("_key").alias("_first"))
    src, dst = (firsts.select(F.col("_node").alias(f"node_{side}"), F.col("_first").alias(name)) for side, name in (("a", "src"), ("b", "dst")))
    similar = similar_set_pairs(words, _exact(threshold), k).join(src, "node_a").join(dst, "node_b").select("src", "dst")
    copies = members.join(firsts, "_node").filter(F.col("_key") != F.col("_first")).select(F.col("_key").alias("src"), F.col("_first").alias("dst"))
    return similar.unionByName(copies).checkpoint()
