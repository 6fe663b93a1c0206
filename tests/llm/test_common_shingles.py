"""Near copies among documents that all share a passage."""

from __future__ import annotations

import random
import time

import numpy as np

from feedyard.llm import jaccard
from feedyard.llm.jaccard import JaccardRule, settled_postings, similarity_groups
from feedyard.runtime import ship_library


def test_groups_are_exact_where_thousands_share_a_passage(spark):
    """Made-up texts: each begins with the same words; some are copies with their last words changed."""
    rng = random.Random(2)
    texts = []
    for number in range(3_000):
        if number % 3 and texts:
            words = rng.choice(texts[-30:]).split()
            words[-1] = rng.choice(["end", f"e{number}", words[-1]])
        else:
            words = ["read", "more", "on", "our", "site", *(f"w{rng.randrange(5_000)}" for _ in range(rng.randrange(1, 30)))]
        texts.append(" ".join(words))

    sets = [{tuple(w[i : i + 3]) for i in range(len(w) - 2)} for w in map(str.split, texts)]
    column = {shingle: i for i, shingle in enumerate(sorted(set().union(*sets)))}
    has = np.zeros((len(sets), len(column)), np.float32)
    for row, shingles in enumerate(sets):
        has[row, [column[s] for s in shingles]] = 1
    both, sizes = has @ has.T, has.sum(axis=1)
    linked = 100 * both >= 90 * (sizes[:, None] + sizes - both)
    smallest = np.arange(len(sets))
    while (lower := np.where(linked, smallest, len(sets)).min(axis=1)).tolist() != smallest.tolist():
        smallest = lower

    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = similarity_groups(frame, ["doc_id"], JaccardRule(words=3, percent=90)).toPandas()
    found["smallest"] = found.groupby("group").doc_id.transform("min")
    assert len(set(smallest.tolist())) > 500
    assert dict(zip(found.doc_id, found.smallest)) == dict(enumerate(smallest.tolist()))


def test_shingles_that_only_prefixes_show_to_be_common_leave_them(spark, monkeypatch):
    """Made-up texts. No counts are taken beforehand, as if the passage were too rare in each task to be noticed;
    over 1,000 postings of it are shared when prefixes are taken once."""
    monkeypatch.setattr(jaccard, "COMMON_SHINGLES", 0)
    ship_library(spark)
    passage = " ".join(f"shared{i}" for i in range(40))
    texts = spark.createDataFrame([(" ".join(f"own{n}x{i}" for i in range(60)) + " " + passage,) for n in range(200)], "text string")
    assert settled_postings(texts, JaccardRule(), 200 * 96).rows.count() < 100


def test_shuffle_files_go_as_soon_as_they_are_read(spark):
    """Made-up texts, each with a near copy. What garbage collection would delete later isn't waited for."""
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffles() -> set[str]:
        files = disk.getAllFiles()
        return {name for name in (files.apply(i).getName() for i in range(files.size())) if name.startswith("shuffle_")}

    before = shuffles()
    texts = [(n, " ".join(f"own{n // 2}x{i}" for i in range(60 + n % 2))) for n in range(100)]
    groups = similarity_groups(spark.createDataFrame(texts, "doc_id long, text string"), ["doc_id"])
    deadline = time.monotonic() + 10
    while (left := shuffles() - before) and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not left
    assert groups.select("group").distinct().count() == 50
