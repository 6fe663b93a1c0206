"""Spelling groups, token files and conversation repair against plain Python on small made-up tables."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from feedyard.llm import conversations, spelling, token_files
from feedyard.llm.conversations import ROLES, Turn, cheapest_edits, conversation_checksums, repair_conversations
from feedyard.llm.spelling import group_spellings
from feedyard.llm.token_files import TokenFile, pack_ids, read_token_files, token_file, unpack_ids, write_token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
END = 2


# -- token files -----------------------------------------------------------------------
@pytest.mark.parametrize("bits", [1, 5, 16, 17, 31, 32])
def test_ids_survive_packing(bits):
    for size in (0, 1, 31, 32, 33, 5_000):
        ids = np.random.default_rng(bits).integers(0, 2**bits, size).astype(np.uint32)
        packed = pack_ids(ids, bits)
        assert len(packed) == -(-size // 32) * 4 * bits
        assert (unpack_ids(packed, bits)[:size] == ids).all()


def test_any_stretch_of_a_file_is_read_alone():
    rng = np.random.default_rng(1)
    documents = [(i, rng.integers(0, 50_257, size).astype(np.uint32)) for i, size in enumerate((1, 9_000, 0, 4_096, 77))]
    file, ids = TokenFile(token_file(documents, 16, part=3, before=12) + b"\n"), np.concatenate([d for _, d in documents])
    assert (file.part, file.before, file.n_ids) == (3, 12, len(ids))
    for start, end in ((0, len(ids)), (4_095, 4_097), (5_000, 5_000), (9_000, 9_001)):
        assert (file.ids(start, end) == ids[start:end]).all()
    for number, (_, expected) in enumerate(documents):
        assert (file.document(number) == expected).all()


def test_token_files_hold_every_document(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "IDS_PER_FILE", 500)
    texts = ["", None, " a", "a  b   c", "it's\n\n fine, isn't it?", "a\tb \r\n c", "été 日本 x  y", "<|endoftext|> is text", "word " * 3_000]
    rows = [(i * 7 % 9, t, 0) for i, t in enumerate(texts)] + [(None, "no id", 0), (3, "again", 0), (3, "again", 0)]
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string, start long").repartition(5), str(tmp_path / "tokens"), TOKENIZER, END)
    found = sorted(read_token_files(spark, str(tmp_path / "tokens")).collect(), key=lambda r: r.start)

    tokenizer = Tokenizer.from_file(TOKENIZER)
    encoded = Counter((i, tuple([*tokenizer.encode(t or "", add_special_tokens=False).ids, END])) for i, t, _ in rows)
    assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in found) == encoded
    ids = [r.doc_id for r in found]
    assert ids[0] is None and ids[1:] == sorted(ids[1:])
    assert [r.start for r in found] == np.cumsum([0] + [r.n_tokens for r in found])[:-1].tolist()


def test_token_files_of_an_empty_table(spark, tmp_path):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "none"), TOKENIZER, END)
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0


# -- spelling --------------------------------------------------------------------------
def _one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _groups(texts: list[str | None]) -> set[tuple]:
    upper = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = (run.translate(upper) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    n = {w: c for w, c in Counter(runs).items() if len(w) >= 6 and c >= 5}
    near, form = {w: [v for v in n if _one_edit(w, v)] for w in n}, {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-n[v], v), default=None)
        if best and n[best] >= 5 * n[word]:
            form[word] = best
    found = set()
    for word in n:
        root = word
        while root in form:
            root = form[root]
        found.add((word, form.get(word), root, n[word], len(near[word]), n[form[word]] if word in form else None))
    return found


@pytest.mark.parametrize("cell, sample", [(20_000, 100_000), (20, 60)])
def test_spelling_groups_match_brute_force(spark, monkeypatch, cell, sample):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell)
    monkeypatch.setattr(spelling, "SAMPLE_WORDS", sample)
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeéÉ", k=rng.randint(6, 8))) for _ in range(300)]
    words += [w[:i] + w[i + 1 :] for w in words if (i := rng.randrange(len(w))) and len(w) > 6]
    # A chain of forms, and a word with two forms of equal count.
    texts = [" ".join([w] * rng.choice((2, 5, 7, 40))) for w in words] + [None, "", "--"]
    texts += ["chains " * 700, "Chainz " * 130, "chainzz " * 25, "chaiinzz, " * 5, "tieone " * 50, "tietne " * 50, "tiexne." * 6]
    found = group_spellings(spark.createDataFrame([(t, "x") for t in texts], "text string, word string"))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {tuple(r) for r in found.collect()} == _groups(texts)


def test_texts_without_frequent_words_have_no_groups(spark):
    assert group_spellings(spark.createDataFrame([("one rareword",)], "text string")).count() == 0


# -- conversations ---------------------------------------------------------------------
def _next(last: str, role: str) -> bool:
    return {"": role in "su", "s": role == "u", "u": role == "a", "a": role == "u"}[last] if role else False


def _repair(rows: list[tuple[str, str, str | None]]) -> tuple[int, str, tuple]:
    """The best repair by trying all edits of one turn after the other: cost, edits, repaired turns."""

    def with_inserts(best: dict) -> dict:
        for _ in range(4):
            for last, (cost, edits, out) in list(best.items()):
                for role in "ua":
                    if _next(last, role):
                        way = cost + 2, edits + "I", out + ((ROLES[role], ""),)
                        best[role] = min(best.get(role, way), way)
        return best

    best = with_inserts({"": (0, "", ())})
    for role, text, fault in rows:
        new: dict = {}
        for last, (cost, edits, out) in best.items():
            ways = [(last, (cost + 3, edits + "D", out))]
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                if _next(last, role[:1]):
                    ways.append((role[0], (cost + extra, edits + "K", out + ((role, text),))))
                ways += [(r, (cost + 2 + extra, edits + "R", out + ((ROLES[r], text),))) for r in "ua" if _next(last, r)]
            for then, way in ways:
                new[then] = min(new.get(then, way), way)
        best = with_inserts(new)
    return min(best[last] for last in ("", "a") if last in best)


def test_cheapest_edits_match_an_exhaustive_search():
    rng = random.Random(2)
    for _ in range(1_500):
        turns = [Turn(deleted=1) if rng.random() < 0.2 else Turn(rng.choice(["s", "u", "a", "x", ""]), rng.randint(0, 1)) for _ in range(rng.randint(0, 8))]
        expected = _repair([(t.initial, "", "blank" if t.deleted else "truncated" if t.extra else None) for t in turns])
        assert cheapest_edits(turns) == expected[:2]


@pytest.fixture(scope="module")
def chats():
    """Made-up conversations with null, blank, repeated and cut turns, one of them much longer than the rest."""
    rng = random.Random(3)
    rows = []
    for name in range(60):
        for number in range(300 if name == 7 else rng.randint(1, 7)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", None, "tool"])
            text = rng.choice(["Yes.", "No!", "", None, " \n", "cut off", f"{name} {number}?", "x" * 5_000 + "."])
            rows += [(name, rng.choice([number, number, number + 2, None]), role, text)] * rng.choice((1, 1, 1, 3))
    return rows


@pytest.mark.parametrize("piece", [1_000, 3])
def test_repairs_match_an_exhaustive_search(spark, monkeypatch, chats, piece):
    monkeypatch.setattr(conversations, "PIECE_TURNS", piece)
    frame = spark.createDataFrame([(*row, "extra") for row in chats], "chat long, turn long, role string, text string, audit string")
    repaired = repair_conversations(frame.repartition(3), "chat")
    sums = conversation_checksums(repaired.pieces, "chat")
    columns = ["chat", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    found = {tuple(r) for r in repaired.audits.join(sums, "chat").select(columns).collect()}

    grouped = defaultdict(list)
    for name, turn, role, text in chats:
        grouped[name].append((turn is not None, turn or 0, role or "", text or ""))
    expected = set()
    for name, turns in grouped.items():
        faults, seen = [], set()
        for _, _, role, text in sorted(turns):
            written = text.strip(" \t\n\v\f\r")
            faults.append("blank" if not written else "duplicate" if (role, text) in seen else None if written[-1] in ".!?" else "truncated")
            seen.add((role, text))
        rows = [(role, text, fault) for (_, _, role, text), fault in zip(sorted(turns), faults)]
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
        numbers = {turn for numbered, turn, _, _ in turns if numbered}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        cost, edits, out = _repair(rows)
        digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in out).encode()).hexdigest()
        expected.add((name, gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, edits, digest))
    assert found == expected


def test_no_conversations(spark):
    repaired = repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert repaired.audits.count() == 0
    assert conversation_checksums(repaired.pieces).count() == 0
