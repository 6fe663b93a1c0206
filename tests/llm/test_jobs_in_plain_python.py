"""Results over whole tables with odd rows, compared row by row with plain Python."""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from feedyard.llm import jobs
from feedyard.llm.preferences import CLOSE, OPEN, format_preferences
from feedyard.llm.urls import judge_urls

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def documents(spark, odd_dir):
    return jobs.table(spark, odd_dir, "documents").collect()


def test_shards(spark, odd_dir, documents):
    rows = jobs.sharded_documents(spark, odd_dir).collect()
    texts = [(r.doc_id, (r.text or "").encode()) for r in documents]
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == Counter((i, len(t) + 1, zlib.crc32(t)) for i, t in texts)
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert set(slots) == set(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_quality_measures(spark, odd_dir, documents):
    expected = Counter()
    for r in documents:
        text = r.text or ""
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        symbols = sum(text.count(c) for c in "#*$%&|<>")
        expected[r.doc_id, len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed] += 1
    rows = jobs.judged_documents(spark, odd_dir).collect()
    assert Counter(tuple(r)[:7] for r in rows) == expected
    assert not any(r.kept and r.base_failed for r in rows) and any(r.kept for r in rows)


def test_mix_targets(spark, odd_dir, documents):
    sizes = Counter()
    for r in documents:
        sizes[r.source] += len(WORD.findall(r.text or ""))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    capped: set = set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in capped)
        share = Fraction(left, sum(w for s, w in weights.items() if s not in capped) or 1)
        above = {s for s in sizes if s not in capped and share * weights[s] > 3 * sizes[s]}
        if not above:
            break
        capped |= above
    targets = {s: 3 * sizes[s] if s in capped else float(share * weights[s]) for s in sizes}

    source_of = {r.doc_id: r.source for r in documents}
    taken = Counter()
    rows = jobs.mixed_documents(spark, odd_dir).collect()
    assert Counter((r.doc_id, r.size) for r in rows) == Counter((r.doc_id, len(WORD.findall(r.text or ""))) for r in documents)
    for r in rows:
        source = source_of[r.doc_id]
        taken[source] += r.taken
        assert r.source_size == sizes[source] and r.target == pytest.approx(targets[source]) and 0 <= r.taken <= 3 * r.size
    assert all(abs(taken[s] - targets[s]) <= 1 for s in sizes)


def test_url_rules(spark, odd_dir):
    def parts(url: str | None) -> tuple[str, str]:
        rest = (url or "").partition("://")[2]
        host = re.split(r"[/?#]", rest)[0]
        return re.sub("[A-Z]", lambda m: m[0].lower(), host), re.split(r"[?#]", rest[len(host) :])[0]

    urls = {r.page_id: r.url for r in jobs.table(spark, odd_dir, "pages").collect()}
    rows = jobs.judged_pages(spark, odd_dir).collect()
    assert len(rows) == len(urls)
    for r in rows:
        host, path = parts(urls[r.page_id])
        fitting = [x for x in jobs.PRODUCTION_URL_RULES if f".{host}".endswith(f".{x.host}") and path.startswith(x.path)]
        rule = max(fitting, key=lambda x: len(x.host + x.path), default=None)
        assert (r.host, r.path, r.rule) == (host, path, rule and rule.host + rule.path)
        assert r.verdict == (rule.verdict if rule else "block" if r.strict_terms else r.verdict)


def test_common_words_alone_block_no_url(spark):
    urls = ["http://a.example/track/x", "http://a.example/win?x=1&track=2", "http://a.example/poker-bonus", "http://a.example/win-free-bonus", "http://a.example/free/free/free"]
    frame = spark.createDataFrame([(u,) for u in urls], "url string")
    assert [r.verdict for r in judge_urls(frame).collect()] == ["allow", "allow", "block", "block", "allow"]
    own = judge_urls(frame, vocabulary={"Track": 10}).collect()
    assert [r.verdict for r in own] == ["block", "block", "allow", "allow", "allow"]
    assert judge_urls(frame.limit(0)).count() == 0


def test_preferences(spark, odd_dir):
    """Rejected sides are made up for the test: some turns of the conversation are changed or left out."""
    turns = jobs.table(spark, odd_dir, "conversations").select(F.col("conv_id").alias("pair_id"), "turn", "role", "text")
    chance = F.pmod(F.xxhash64("pair_id", "turn"), F.lit(10))
    rejected = turns.filter(chance != 1).withColumn("text", F.when(chance == 2, F.lit(f"no {CLOSE} é")).otherwise(F.col("text")))
    both = turns.withColumn("side", F.lit("chosen")).unionByName(rejected.withColumn("side", F.lit("rejected")))

    def render(turn) -> str:
        text = (turn[2] or "").replace(OPEN, "<im_start>").replace(CLOSE, "<im_end>")
        return f"{OPEN}{'user' if turn[1] is None else turn[1]}\n{text}{CLOSE}\n"

    def completion(own: list) -> tuple[str, tuple]:
        spans, text = [], ""
        for turn in own:
            if turn[1] == "assistant":
                spans.append((len(text) + len(f"{OPEN}assistant\n"), len(text) + len(render(turn)) - 1))
            text += render(turn)
        return text, tuple(spans)

    pairs = defaultdict(lambda: {"chosen": [], "rejected": []})
    for r in both.collect():
        if r.pair_id is not None:
            pairs[r.pair_id][r.side].append((r.turn, r.role, r.text))
    expected = {}
    for pair, sides in pairs.items():
        chosen, other = (sorted(sides[s], key=lambda t: [(v is not None, v) if v is not None else (False,) for v in t]) for s in ("chosen", "rejected"))
        shared = next((i for i, (a, b) in enumerate(zip(chosen, other)) if a[1:] != b[1:]), min(len(chosen), len(other)))
        expected[pair] = (shared, "".join(map(render, chosen[:shared])), completion(chosen[shared:]), completion(other[shared:]))
    rows = format_preferences(both).collect()
    assert len(rows) == len(expected)
    for r in rows:
        sides = ((text, tuple(map(tuple, spans))) for text, spans in ((r.chosen, r.chosen_spans), (r.rejected, r.rejected_spans)))
        assert (r.shared_turns, r.prompt, *sides) == expected[r.pair_id]
