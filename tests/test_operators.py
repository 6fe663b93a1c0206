"""Generic operators against brute force on small inputs built here, hot groups included."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from fractions import Fraction

from pyspark.sql import Window
from pyspark.sql import functions as F

from feedyard.operators.components import connected_components
from feedyard.operators.ranking import rank_within_groups
from feedyard.operators.sessions import gap_sessions
from feedyard.operators.similarity import near_duplicate_pairs


def test_rank_within_groups_splits_a_hot_group(spark):
    rng = random.Random(7)
    rows = [("hot", rng.randrange(10**6), i) for i in range(3000)]
    rows += [(f"k{i % 40}", rng.randrange(10**6), i) for i in range(1000)]
    rows += [(None, rng.randrange(10**6), i) for i in range(50)]
    df = spark.createDataFrame(rows, "g string, v long, i long")
    got = rank_within_groups(df, ["g"], ["v", "i"], "rank", partitions=16)
    expected = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy("v", "i")))
    cols = ["g", "v", "i", "rank"]
    assert sorted(map(tuple, got.select(cols).collect()), key=repr) == sorted(
        map(tuple, expected.select(cols).collect()), key=repr
    )


def _brute_sessions(events, gap):
    out = {}
    for key, rows in itertools.groupby(sorted(events), key=lambda r: r[0]):
        current = None
        for _, t, n in rows:
            if current is None or t - current["end"] > gap:
                current = {"start": t, "end": t, "events": 0, "bytes": 0}
                out[(key, t)] = current
            current["end"] = t
            current["events"] += 1
            current["bytes"] += n
    return {k: (v["end"], v["events"], v["bytes"]) for k, v in out.items()}


def test_gap_sessions_match_brute_force(spark):
    rng = random.Random(3)
    base = dt.datetime(2025, 1, 1)
    events = []
    t = base
    for _ in range(2000):  # a hot key whose sessions run across many hour buckets
        t += dt.timedelta(minutes=rng.choice([0, 1, 5, 29, 30, 31, 45, 90, 400]))
        events.append(("hot", t, rng.randrange(100)))
    for k in range(20):
        for _ in range(30):
            events.append((f"v{k}", base + dt.timedelta(minutes=rng.randrange(60 * 24 * 3)), rng.randrange(100)))
    df = spark.createDataFrame(events, "vendor string, ts timestamp_ntz, length long")
    got = gap_sessions(df, "vendor", "ts", dt.timedelta(minutes=30), measures={"bytes": "length"})
    got = {(r.vendor, r.session_start): (r.session_end, r.events, r.bytes) for r in got.collect()}
    assert got == _brute_sessions(events, dt.timedelta(minutes=30))


def test_connected_components_label_with_smallest_node(spark):
    rng = random.Random(5)
    edges = [(i, i + 1) for i in range(0, 300)]  # one long chain
    edges += [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(150)]
    edges += [(5000, 5000)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    parent: dict[int, int] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    assert got == {n: find(n) for n in parent}


def test_connected_components_join_a_path_whose_middle_meets_two_roots(spark):
    edges = spark.createDataFrame([(1, 10), (10, 3), (3, 11), (11, 2)], "src long, dst long")
    assert {r.node: r.component for r in connected_components(edges).collect()} == dict.fromkeys([1, 2, 3, 10, 11], 1)


def _shingles(text, k=5):
    words = text.lower().split()
    if len(words) < k:
        return {" ".join(words)} if words else set()
    return {" ".join(words[i : i + k]) for i in range(len(words) - k + 1)}


def test_near_duplicate_pairs_are_exact(spark):
    rng = random.Random(11)
    vocab = [f"w{i}" for i in range(60)]
    docs = []
    for group in range(12):
        base = [rng.choice(vocab) for _ in range(rng.randint(3, 80))]
        for copy in range(rng.randint(1, 5)):
            words = list(base)
            for _ in range(copy):
                words[rng.randrange(len(words))] = rng.choice(vocab)
            docs.append((f"pub{group % 3}", f"{group}-{copy}", " ".join(words)))
    docs.append(("pub0", "dup-a", docs[0][2]))
    docs.append(("pub1", "dup-b", "  " + docs[0][2].upper() + "\t"))
    df = spark.createDataFrame(docs, "publication_name string, article_id string, content string")
    got = {
        ((r["_a"][0], r["_a"][1]), (r["_b"][0], r["_b"][1])): r["jaccard"]
        for r in near_duplicate_pairs(df, ("publication_name", "article_id"), "content", Fraction(9, 10)).collect()
    }
    expected = {}
    for (pa, ia, ta), (pb, ib, tb) in itertools.combinations(docs, 2):
        a, b = _shingles(ta), _shingles(tb)
        j = len(a & b) / len(a | b)
        if j >= 0.9:
            expected[tuple(sorted([(pa, ia), (pb, ib)]))] = j
    assert set(got) == set(expected)
    for k, j in expected.items():
        assert abs(got[k] - j) < 1e-12
