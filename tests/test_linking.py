"""Near-duplicate pairs and clusters and story threads against brute force on sf0.001."""

from __future__ import annotations

import itertools
import re

import pytest

import model
from feedyard import jobs
from conftest import data_dir


@pytest.fixture(scope="module")
def bronze():
    run = model.run_model(data_dir("sf0.001"))
    return [r for r in run.records if not r["errors"]]


def _shingles(text, k=5):
    words = text.lower().split()
    if len(words) < k:
        return {" ".join(words)} if words else set()
    return {" ".join(words[i : i + k]) for i in range(len(words) - k + 1)}


def _components(keys, links):
    parent = {k: k for k in keys}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for k in keys:
        groups.setdefault(find(k), []).append(k)
    return {k: (min(m), len(m)) for m in groups.values() if len(m) >= 2 for k in m}


def _key(r):
    return (r["publication_name"], r["article_id"])


def test_pairs_and_clusters(spark, bronze):
    sets = [(_key(r), _shingles(r["content"])) for r in bronze]
    pairs = {}
    for (ka, a), (kb, b) in itertools.combinations(sets, 2):
        j = len(a & b) / len(a | b)
        if j >= 0.9:
            pairs[tuple(sorted([ka, kb]))] = j
    folder = data_dir("sf0.001")
    got = {
        ((r.publication_a, r.article_a), (r.publication_b, r.article_b)): r.jaccard
        for r in jobs.near_duplicate_pairs_job(spark, folder).collect()
    }
    assert got.keys() == pairs.keys()
    clusters = {
        (r.publication_name, r.article_id): ((r.cluster_publication, r.cluster_article), r.cluster_size)
        for r in jobs.near_duplicate_clusters_job(spark, folder).collect()
    }
    assert clusters == _components([k for k, _ in sets], pairs)


def test_story_threads(spark, bronze):
    groups = {}
    for r in bronze:
        groups.setdefault(("body", r["content"]), []).append(_key(r))
        headline = re.sub(r"\s+", " ", r["headline"].lower())
        if headline:
            groups.setdefault(("headline", headline), []).append(_key(r))
    links = [(m[0], x) for m in groups.values() for x in m[1:]]
    expected = _components([_key(r) for r in bronze], links)
    got = {
        (r.publication_name, r.article_id): ((r.thread_publication, r.thread_article), r.thread_size)
        for r in jobs.story_threads_job(spark, data_dir("sf0.001")).collect()
    }
    assert got == expected
