"""Corpus operators on small tables with odd rows, against brute force, exact round trips or plain rules."""

from __future__ import annotations

import base64
import bz2
import gzip
import json
import os
import re
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedyard.llm import jobs, secret_scan
from feedyard.llm.jaccard import JaccardRule, joining_links, similarity_groups
from feedyard.llm.mixing import GOLDEN, mix_sources, slots_below, target_sizes
from feedyard.llm.nearest import index_vectors, nearest_neighbours
from feedyard.llm.packing import WordTokenizer, best_fit_decreasing, worker_tokenizer
from feedyard.llm.personal_data import find_personal_data, redact
from feedyard.llm.preferences import format_preferences
from feedyard.llm.quality import QUALITY_RULES, judge_quality, text_measures
from feedyard.llm.secret_scan import scan_text
from feedyard.llm.sharding import FeistelPermutation, shuffle_into_shards
from feedyard.llm.shingles import shingle_sets
from feedyard.llm.urls import UrlRule, judge_urls

WORDS = [f"w{i}" for i in range(400)]


@pytest.fixture(scope="module")
def texts(spark):
    """Made-up documents: near copies, exact copies, short, empty and null texts, and a null id."""
    body = " ".join(WORDS[:200])
    rows = [(i, " ".join([*WORDS[:i], f"x{i}", *WORDS[i + 1 : 200]])) for i in range(1, 60)]
    rows += [(100, body), (101, body.upper()), (102, "one two"), (103, "one  TWO"), (104, ""), (105, None), (None, "alone here"), (106, " ".join(WORDS[200:]))]
    return spark.createDataFrame([(i, t, "extra") for i, t in rows], "doc_id long, text string, node string")


def test_feistel_round_trip():
    for size in (1, 2, 5, 1000, 70_001):
        permutation = FeistelPermutation(size, seed=3)
        moved = permutation.forward(np.arange(size))
        assert sorted(moved.tolist()) == list(range(size))
        assert (permutation.inverse(moved) == np.arange(size)).all()


def test_shards_are_even_and_repeat(spark, texts):
    rows = texts.unionByName(texts.limit(5))
    dealt = shuffle_into_shards(rows, ["doc_id", "text"], 4).toPandas()
    assert len(dealt) == rows.count() and dealt.columns.tolist()[:3] == rows.columns
    for _, shard in dealt.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    assert np.ptp(dealt.groupby("shard").size().to_numpy()) <= 1
    assert shuffle_into_shards(rows.limit(0), ["doc_id"], 4).count() == 0


def test_similarity_groups_match_brute_force(texts):
    rule = JaccardRule(words=3, percent=90)
    groups = similarity_groups(texts, ["doc_id"], rule).toPandas()
    group = {int(i): g for i, g in zip(groups.doc_id, groups.group) if i == i}
    sets = dict(zip([r.doc_id for r in texts.collect()], shingle_sets(pa.array([r.text for r in texts.collect()]), 3)))
    for a, x in sets.items():
        for b, y in sets.items():
            if a is not None and b is not None and x.size and y.size and rule.links(np.intersect1d(x, y).size, x.size, y.size):
                assert group[a] == group[b]
    assert group[100] == group[101] == group[1] and group[102] == group[103] != group[106]
    assert group[104] is None and group[105] is None
    assert similarity_groups(texts.limit(0), ["doc_id"], rule).count() == 0


def test_joining_links_span_all_groups():
    rng = np.random.default_rng(1)
    sets = [np.unique(np.where(rng.random(60) < 0.04, rng.integers(1000, 9000, 60), np.arange(60) + 60 * (i % 3))).astype(np.uint64) for i in range(40)]
    rule, names = JaccardRule(3, 90), {}

    def components(links):
        label = list(range(len(sets)))
        for a, b in links:
            label = [label[a] if x == label[b] else x for x in label]
        return {frozenset(i for i, x in enumerate(label) if x == y) for y in label}

    every = [(a, b) for a in range(40) for b in range(a) if rule.links(np.intersect1d(sets[a], sets[b]).size, sets[a].size, sets[b].size)]
    assert components(joining_links(sets, rule)) == components(every)


def test_slots_and_targets():
    points = [i * GOLDEN % 2**64 for i in range(500)]
    assert all(slots_below(500, x) == sum(p < x for p in points) for x in (0, 1, 2**60, 2**63 + 5, 2**64))
    assert target_sizes([10, 100, 100], [1, 1, 1], 3) == [30, 90, 90]


def test_mix_reaches_targets(spark):
    rows = [(i, f"s{i % 3}" if i % 4 else None, i % 50) for i in range(2_000)] + [(1, "s1", 1), (5, "s2", None)]
    taken = mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long"), ["doc_id"]).taken().toPandas()
    assert len(taken) == len(rows) and (taken.taken <= 3 * taken["size"]).all()
    for _, source in taken.groupby("source", dropna=False):
        assert abs(source.taken.sum() - source.target.iloc[0]) <= 1


def test_mix_takes_small_sources_beside_a_large_one(spark):
    rows = [(0, "large", 3_000_000), *((i, f"small{i}", 10) for i in range(1, 9))]
    taken = mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long"), ["doc_id"]).taken().toPandas()
    assert sorted(taken.taken[taken.doc_id > 0]) == [30] * 8


def test_best_fit_packs_without_overlap():
    lengths = np.random.default_rng(0).integers(1, 100, 500)
    windows, offsets = best_fit_decreasing(lengths, 100)
    for window in np.unique(windows):
        own = np.argsort(offsets[windows == window])
        size, offset = lengths[windows == window][own], offsets[windows == window][own]
        assert (np.cumsum(size) - size == offset).all() and size.sum() <= 100
    rooms: list[int] = []
    for length in sorted(lengths.tolist(), reverse=True):
        fitting = [i for i, room in enumerate(rooms) if room >= length]
        if not fitting:
            rooms.append(100)
            fitting = [len(rooms) - 1]
        rooms[min(fitting, key=lambda i: rooms[i])] -= length
    left = 100 - np.bincount(windows, weights=lengths)
    assert sorted(left.astype(int).tolist()) == sorted(rooms)


def test_word_tokenizer_equals_tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = WordTokenizer(file.read())
    odd = ["", " ", "It's 3.14 O'Neill's!!", "ΑΣ Σ ΌΣ.", "İstanbul ẞtraße ÅÉ é", "a\tb\u00a0c\u2003d\r\n\x0be", "<|endoftext|> x", "字漢 नमस्ते 😀👍🏽", "a\x00b \x00", "---###", None]
    expected = [e.ids for e in tokenizer.tokenizer.encode_batch([t or "" for t in odd], add_special_tokens=False)]
    assert [np.frombuffer(x, "<u4").tolist() for x in tokenizer.encode(odd)] == expected


def test_tasks_share_what_a_tokenizer_remembers():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        data = file.read()
    first = worker_tokenizer(data)
    first.encode(["unusually", None])
    again = worker_tokenizer("".join(data))
    assert again is first and "unusually" in again.ids


def test_tokenizer_forgets_words_that_do_not_recur():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = WordTokenizer(file.read())
    rare = lambda i: " ".join(f"often w{i}x{k}" for k in range(60_000))  # made up for the test
    for i in range(8):
        tokenizer.encode([rare(i)])
    assert "often" in tokenizer.ids and len(tokenizer.ids) < 300_000
    text = "often w0x1 w7x1 anew"
    assert np.frombuffer(tokenizer.encode([text])[0], "<u4").tolist() == tokenizer.tokenizer.encode(text, add_special_tokens=False).ids


def test_secrets_in_layers():
    secret = 'api_key = "abcdefghijkl1234"'  # made up for the test
    plain = f"see {secret} ok"
    assert scan_text(plain)[0] == [("assign", 4, 4 + len(secret) - 1, 0)]
    for wrapped in (quote(secret, safe=""), base64.b64encode(secret.encode()).decode(), base64.b64encode(gzip.compress(secret.encode())).decode()):
        for again in (wrapped, base64.b64encode(wrapped.encode()).decode()):
            found, unopened = scan_text(f"before {again} after")
            assert found and not unopened and all(d > 0 and 7 <= a < b <= 7 + len(again) for _, a, b, d in found)
    assert scan_text(None) == scan_text("") == ([], 0)


def test_repeated_encoded_secret_is_found_at_every_place():
    wrapped = base64.b64encode(b'api_key = "abcdefghijkl1234"').decode()  # made up for the test
    found, _ = scan_text(f"first {wrapped} then {wrapped} end")
    assert len(found) == 2 and found[1][1] - found[0][1] == len(wrapped) + 6


def test_name_before_a_blank_belongs_to_an_escaped_value():
    for text in ('{"token": "abc%2Fdef%2Bghijklmn"}', r"password = abc\u002fdefghijklm"):  # made up for the test
        ((kind, start, end, depth),) = scan_text(text)[0]
        assert (kind, depth) == ("assign", 1) and text[start:end].startswith(("token", "password")) and text[start:end].endswith(("klmn", "klm"))


def test_wrapped_and_compressed_base64():
    filler = " ".join(str(i * i) for i in range(200))
    secret = f'{filler} api_key = "abcdefghijkl1234" {filler}'.encode()  # made up for the test
    members = gzip.compress(filler.encode()) + gzip.compress(secret)
    for data in (secret, gzip.compress(secret), bz2.compress(secret), members):
        wrapped = base64.encodebytes(data).decode()
        for text in (f"see\n{wrapped}\nend", f"data: {wrapped}", f"attachment\n{wrapped}word\n", json.dumps({"data": wrapped}), wrapped.replace("\n", "\r\n  ")):
            found, unopened = scan_text(text)
            assert [s[0] for s in found] == ["assign"] and unopened == 0
    short = base64.b64encode(members[:-40]).decode()
    assert scan_text(f"a {short} b")[1] == 1


def test_layers_with_unusual_characters_are_scanned():
    secret = 'api_key = "abcdefghijkl1234"'  # made up for the test
    around = ["prix\N{NO-BREAK SPACE}: ", "\N{ZERO WIDTH NO-BREAK SPACE}", "\N{ZERO WIDTH JOINER}", "\0"]
    texts = [*((before + secret).encode() for before in around), f"caf\N{LATIN SMALL LETTER E WITH ACUTE} {secret}".encode("latin-1")]
    for data in (*texts, secret.encode("utf-16"), secret.encode("utf-16-be"), gzip.compress(secret.encode("utf-16-le"))):
        found, unopened = scan_text(f"a {base64.b64encode(data).decode()} b")
        assert [s[0] for s in found] == ["assign"] and unopened == 0


def test_escapes_within_escapes_take_linear_time():
    secret = "token%3Dabcdefghijkl1234"  # made up for the test
    for levels in (1, 2, 3, 10_000, 200_000):
        wrapped = secret.replace("%", "%" + "25" * levels)
        found, unopened = scan_text(f"a {wrapped} b")
        assert ("assign", 2, 2 + len(wrapped)) in [s[:3] for s in found] and not unopened
    for levels in range(1, 8):  # quotes in strings in strings
        text = 'say "token": "abcdefghijkl1234"'
        for _ in range(levels):
            text = json.dumps(text)
        assert [text[a:b].endswith("1234") for _, a, b, _ in scan_text(text)[0]]
    # An unescaped backslash before the name must not turn it into another word.
    assert scan_text("%5Ctoken%3Dabcdefghijkl1234")[0]


def test_compressed_layers_are_read_to_their_end(monkeypatch):
    """A made-up secret behind several windows of compressed text, in a later member, and across a border."""
    monkeypatch.setattr(secret_scan, "WINDOW_BYTES", 1 << 20)
    monkeypatch.setattr(secret_scan, "SHARED_BYTES", 1 << 12)
    secret = b' api_key = "abcdefghijkl1234" '
    for before in (0, 1 << 19, (1 << 20) - 15, 5 << 20):
        filler = b"word " * (before // 5) + b" " * (before % 5)
        for data in (gzip.compress(filler + secret), bz2.compress(filler + secret), gzip.compress(filler) + gzip.compress(secret), gzip.compress(filler + base64.b64encode(secret))):
            text = f"see {base64.b64encode(data).decode()} end"
            found, unopened = scan_text(text)
            assert [(kind, start) for kind, start, _, _ in found] == [("assign", 4)] and found[0][2] <= len(text) - 4 and unopened == 0


def test_urls(spark):
    rules = [UrlRule("allow", "org", "/"), UrlRule("block", "example.org", "/es/")]
    urls = ["http://A.example.org/es/1", "http://b.org/casino", "http://casino.net", "http://casinos.net", "x://free.bets.net?q", "http://free.net", None, "nothing"]
    judged = judge_urls(spark.createDataFrame([(u, "old") for u in urls], "url string, verdict string"), rules=rules).collect()
    assert [r.verdict for r in judged] == ["block", "allow", "block", "allow", "block", "allow", "allow", "allow"]
    assert judged[0].host == "a.example.org" and judged[0].rule == "example.org/es/"


def test_quality_measures_and_order(spark):
    rows = ["a b c a b c d", "a a a a", "", None, "x\n\n x\nx\ny|#", " ".join(WORDS[:80])]
    frame = spark.createDataFrame([(t,) for t in rows], "text string")
    got = [tuple(r.m) for r in frame.select(text_measures(F.col("text")).alias("m")).collect()]
    assert got[:5] == [(7, 7, 0, 0, 6), (4, 4, 0, 0, 4), (0, 0, 0, 0, 0), (0, 0, 0, 0, 0), (4, 6, 2, 1, 0)]
    kept = [r.rejected_by is None for r in judge_quality(frame, QUALITY_RULES).collect()]
    assert kept == [False] * 5 + [True]


def test_personal_data(spark):
    text = "x 4111 1111 1111 1111, a.b@c.example.com_d@e.example 10.0.0.999 10.0.0.9 +1 (555) 010-9999"  # made up for the test
    rows = find_personal_data(spark.createDataFrame([(text,), (None,), ("",), ("1 " * 20_000,)], "text string"))
    first, *others = rows.select("strict", redact(F.col("text"), F.col("strict")).alias("clean")).collect()
    assert [text[s.start : s.end] for s in first.strict] == ["a.b@c.example.com", "_d@e.example", "10.0.0.9", "4111 1111 1111 1111", "+1 (555) 010-9999"]
    assert first.clean == "x [CARD], [EMAIL][EMAIL] 10.0.0.999 [IP] [PHONE]"
    assert all(r.strict == [] for r in others)


def test_personal_data_beyond_the_strict_rules(spark):
    text = "reach me on (555) 010-9999 or 020 7946 0958, card 3782 822463 10005; since 2024-01-05, part 12345678, isbn 978-3-16-148410-0"  # made up for the test
    (row,) = find_personal_data(spark.createDataFrame([(text,)], "text string")).collect()
    assert row.strict == []
    assert [text[s.start : s.end] for s in row.spans] == ["3782 822463 10005", "(555) 010-9999", "020 7946 0958"]


def test_personal_data_in_long_texts_and_beside_other_numbers(spark):
    many = " ".join(f"user{i}@mail.example (555) 010-{i % 10_000:04d}" for i in range(12_000))  # made up for the test
    twice = "cards 4556737586899855 4556737586899855 end"  # made up for the test
    found = find_personal_data(spark.createDataFrame([(1, many), (2, twice)], "id int, text string"))
    long, cards = found.select(F.size("strict").alias("n"), redact(F.col("text"), F.col("spans")).alias("clean")).orderBy("id").collect()
    assert (long.n, long.clean) == (12_000, " ".join(["[EMAIL] [PHONE]"] * 12_000))
    assert (cards.n, cards.clean) == (0, "cards [CARD] [CARD] end")


def plain_personal_data(text: str) -> list[tuple[str, int, int]]:
    """The strict rules in plain Python."""

    def luhn(digits: str) -> bool:
        doubled = [int(d) * (1 + place % 2) for place, d in enumerate(reversed(digits))]
        return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0

    digits = lambda match: re.sub("[^0-9]", "", match)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    return [(kind, m.start(), m.end()) for kind, (pattern, passes) in rules.items() for m in re.finditer(pattern, text) if passes(m[0])]


def test_strict_personal_data_equals_plain_python(spark, odd_dir):
    documents = spark.read.parquet(f"{odd_dir}/documents.parquet")
    for row in find_personal_data(documents).select("text", "strict").collect():
        assert [tuple(s) for s in row.strict] == plain_personal_data(row.text or "")


def test_preferences(spark):
    turns = [("chosen", 0, "user", "hi"), ("rejected", 0, "user", "hi"), ("chosen", 1, "assistant", "good"), ("rejected", 1, "assistant", None)]  # made up
    pair = format_preferences(spark.createDataFrame([(7, *t) for t in turns], "pair_id long, side string, turn int, role string, text string")).collect()[0]
    assert (pair.shared_turns, pair.prompt) == (1, "<|im_start|>user\nhi<|im_end|>\n")
    span = pair.chosen_spans[0]
    assert pair.chosen[span.start : span.end] == "good<|im_end|>" and pair.rejected.endswith("assistant\n<|im_end|>\n")


def test_neighbours_recall(spark):
    vectors = np.random.default_rng(5).normal(size=(3_000, 16)).astype("float32")
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(9_000, None), (9_020, [0.0] * 16), (9_040, [float("nan")] * 16)]
    index = index_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = nearest_neighbours(index, F.col("vec_id") % 20 == 0, 20).toPandas()
    scores = vectors[::20].astype(float) @ vectors.T.astype(float)
    scores[np.arange(150), np.arange(0, 3_000, 20)] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :20]
    hits = [len(set(found[found.query_id == 20 * i].vec_id) & set(b)) for i, b in enumerate(best.tolist())]
    assert sum(hits) / 3_000 >= 0.9 and len(found) == 3_000


@pytest.mark.parametrize("job", [jobs.sharded_documents, jobs.mixed_documents, jobs.judged_documents, jobs.secret_spans, jobs.packed_documents, jobs.personal_data_spans, jobs.linked_documents])
def test_jobs_return_every_document(spark, odd_dir, job):
    documents = spark.read.parquet(f"{odd_dir}/documents.parquet")
    assert job(spark, odd_dir).select("doc_id").distinct().count() == documents.select("doc_id").distinct().count()
