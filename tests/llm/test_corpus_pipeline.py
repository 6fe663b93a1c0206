"""Every stage of the corpus pipeline on a small made-up table whose columns are named like those that the stages add."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline

EXTRA = ("spans", "strict", "rejected_by", "text_hash", "times", "document")


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    prose = lambda size: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(size))
    texts = [(i, prose(80), f"s{i % 2}") for i in range(20)]
    words = texts[3][1].split()
    texts += [
        (30, texts[3][1], "s1"), (31, " ".join([*words[:79], "other"]), "s0"),  # an exact and a near copy of document 3
        (40, "too short", "s0"), (41, None, "s0"), (42, "", None), (43, "again " * 90, "s1"),
        (50, f"{prose(60)} write to anna.k@example.org now", "s0"),
    ]
    rows = [(i, t, "en", s, len(t or ""), *(f"{name} {i}" for name in EXTRA)) for i, t, s in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in EXTRA))


def _kept(stage, spark, docs) -> dict:
    """The documents that a stage returns, after a look at the columns that aren't its own."""
    result = stage(spark, docs, "")
    assert result.schema.names == docs.schema.names
    rows = result.collect()
    assert all(row[c] == f"{c} {row.doc_id}" for row in rows for c in EXTRA)
    return {row.doc_id: row for row in rows}


def test_quality_rules_drop_what_is_short_or_repetitive(spark, docs):
    assert set(_kept(pipeline.keep_good_documents, spark, docs)) == {*range(20), 30, 31, 50}


def test_one_of_near_copies_stays(spark, docs):
    assert set(_kept(pipeline.keep_one_of_near_copies, spark, docs)) == {*range(20), 40, 41, 42, 43, 50}


def test_personal_data_is_replaced(spark, docs):
    before = {r.doc_id: r.text for r in docs.collect()}
    after = _kept(pipeline.redact_personal_data, spark, docs)
    assert after[50].text == before[50].replace("anna.k@example.org", "[EMAIL]") and after[50].n_chars == len(after[50].text)
    assert {i for i, text in before.items() if after[i].text != text} == {50}


def test_mix_repeats_whole_documents(spark, docs):
    good = docs.filter("doc_id < 20")
    times = Counter(r.doc_id for r in pipeline.mix_to_weights(spark, good, "").collect())
    weight = [sum(n for i, n in times.items() if i % 2 == source) for source in (0, 1)]
    assert max(times.values()) <= 3 and weight[1] > 1.5 * weight[0]


def test_run_packs_what_the_stages_keep(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    pieces = pipeline.run(spark, str(tmp_path)).collect()
    assert {p.doc_id for p in pieces} <= {*range(20), 50} and all(p.length <= 4096 for p in pieces)
