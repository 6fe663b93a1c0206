"""Near-duplicate bodies that share long passages: few shingles are compared, and no pair is missed."""

from __future__ import annotations

import itertools
import random
from fractions import Fraction

import pytest

from feedyard.operators.similarity import kept_words, near_duplicate_pairs, settled_postings

THRESHOLD = Fraction(9, 10)


@pytest.fixture(scope="module")
def bodies():
    """Made-up texts: half of each is one of two passages, the rest its own; every tenth has a copy with a few words changed."""
    rng = random.Random(7)
    word = lambda: f"w{rng.randrange(50_000)}"
    passages = [[word() for _ in range(100)] for _ in range(2)]
    texts = []
    for i in range(300):
        words = passages[i % 2] + [word() for _ in range(100)]
        texts.append(words)
        if i % 10 == 0:
            changed = list(words)
            for place in rng.sample(range(200), 1 + i // 100):
                changed[place] = word()
            texts.append(changed)
    return [(i, " ".join(t)) for i, t in enumerate([*texts, ["too", "short"], ["too", "short"], []])]


def _shingles(text, k=5):
    words = text.split()
    return {tuple(words[i : i + k]) for i in range(max(len(words) - k + 1, 1))} if words else set()


def test_all_pairs_and_no_others(spark, bodies):
    sets = {i: _shingles(text) for i, text in bodies}
    alike = {(a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a, b in itertools.combinations(sets, 2) if sets[a] | sets[b]}
    expected = {pair: j for pair, j in alike.items() if j >= 0.9}
    pairs = near_duplicate_pairs(spark.createDataFrame(bodies, "id int, body string"), ["id"], "body", THRESHOLD)
    found = {(r._a.id, r._b.id): r.jaccard for r in pairs.collect()}
    assert len(expected) > 20
    assert found == expected


def test_shared_passages_pair_no_bodies(spark, bodies):
    postings = settled_postings(kept_words(spark.createDataFrame(bodies, "id int, body string"), ["id"], "body"), THRESHOLD, 5)
    assert postings.count() < 0.12 * sum(len(_shingles(text)) for _, text in bodies)
    assert postings.groupBy("shingle").count().agg({"count": "max"}).first()[0] == 2
