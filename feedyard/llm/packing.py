"""Tokenize documents and pack them into fixed-length training sequences with little padding."""

from __future__ import annotations

import json
import os
import string
import unicodedata
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.llm.storage import WorkTable
from feedyard.runtime import ship_library

#: Documents packed together. A group leaves a few windows partly empty, so larger groups pad less.
DOCUMENTS_PER_GROUP = 5_000
#: Words whose ids a Python worker remembers before it forgets those that don't recur; each takes some 200 bytes while the worker lives.
REMEMBERED_WORDS = 200_000
#: Texts that are split into words and encoded together.
TEXTS_AT_ONCE = 1_000
#: What ends the vocabulary entries that end a word.
WORD_END = "</w>"
# Byte-level vocabularies write a printable byte as itself and number the others from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_OF = {chr(b): b for b in _PRINTABLE} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))}
#: Sequence ids from here on are windows that one long document fills.
FULL_WINDOWS = 1 << 62


def _token_bytes(token: str) -> bytes:
    """The bytes of a vocabulary entry, in which every byte is written as one printable character."""
    return bytes(_BYTE_OF[c] for c in token)


class WordTokenizer:
    """Token ids of texts, for byte-pair tokenizers with word ends that ignore case.

    Such a tokenizer splits at white space and punctuation, so the ids of a text are those of
    its words in a row. Words recur, so each is encoded once and remembered. Plain words go
    through a faster encoder with the same merges, in which a zero byte marks the word's end.
    """

    def __init__(self, data: str) -> None:
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(data)
        vocabulary = {t: i for t, i in json.loads(data)["model"]["vocab"].items() if not t.startswith("<|")}
        ranks = {_token_bytes(t.removesuffix(WORD_END)) + b"\0" * t.endswith(WORD_END): i for t, i in vocabulary.items()}
        self.plain = Encoding("plain words", pat_str=r"[^\x00]*\x00", mergeable_ranks=ranks, special_tokens={})
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for t, i in vocabulary.items() if t.endswith(WORD_END)]] = True
        self.ids: dict[str, bytes] = {"": b""}

    def encode(self, texts: Sequence[str | None] | pa.Array) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; a null text has none."""
        texts = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
        words = pc.split_pattern(pc.replace_substring(texts.fill_null(""), "\n", " "), " ")
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.ids) > REMEMBERED_WORDS:
            self.ids = {"": b""} | {w: self.ids[w] for w in distinct if w in self.ids}
        new = {w: self._parts(w) for w in distinct if w not in self.ids}
        self._learn({part for parts in new.values() for part in parts})
        for word, parts in new.items():
            self.ids[word] = b"".join([self.ids[part] for part in parts])
        get = [self.ids[w] for w in distinct].__getitem__
        numbers, borders = coded.indices.to_numpy(), words.offsets.to_pylist()
        return [b"".join(map(get, numbers[start - borders[0] : end - borders[0]].tolist())) for start, end in zip(borders[:-1], borders[1:])]

    @staticmethod
    def _parts(word: str) -> tuple[str, ...]:
        """A plain word apart from the punctuation that follows it, else the whole."""
        letters = word.rstrip(string.punctuation)
        if not letters.isalpha():
            return (word,)
        return (letters.lower() if letters.isascii() else letters), word[len(letters) :]

    def _learn(self, parts: set[str]) -> None:
        new = [p for p in parts if p not in self.ids]
        lower = lambda p: p.lower() if p.isascii() else "".join([c.lower() for c in unicodedata.normalize("NFC", p)])
        plain = {p: lower(p) for p in new if p.isalpha()}
        plain = {p: lowered for p, lowered in plain.items() if lowered.isalpha()}
        if plain:
            ids = np.array(self.plain.encode_ordinary("\0".join(plain.values()) + "\0"), "<u4")
            data, at = ids.tobytes(), 0
            for part, end in zip(plain, (4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist()):
                self.ids[part], at = data[at:end], end
        other = [p for p in new if p not in plain]
        for part, encoded in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False)):
            self.ids[part] = np.array(encoded.ids, "<u4").tobytes()


@lru_cache(maxsize=1)
def worker_tokenizer(data: str) -> WordTokenizer:
    """The tokenizer of a Python worker, which remembers words from one task to the next."""
    return WordTokenizer(data)


class OpenWindows:
    """Windows that still have room, found by best fit.

    A segment tree over capacities counts the open windows below each node, which leads to the
    smallest capacity that suffices in as many steps as the tree has levels.
    """

    def __init__(self, window: int) -> None:
        self.leaves = 1 << window.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.at: list[list[int]] = [[] for _ in range(window + 1)]

    def add(self, number: int, room: int) -> None:
        self.at[room].append(number)
        self._count(room, 1)

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.open[node] += change
            node >>= 1

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return the fullest window with room for ``length``, as ``(number, room)``."""
        node = length + self.leaves
        while not self.open[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.open[2 * node])
        room = node - self.leaves
        self._count(room, -1)
        return self.at[room].pop(), room


def best_fit_decreasing(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The window and the offset in it for each length, longest first, each into the tightest open window."""
    windows, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    rooms, used = OpenWindows(window), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = rooms.take_tightest(length)
        if not found:
            found, used = (used, window), used + 1
        windows[i], offsets[i] = found[0], window - found[1]
        if found[1] > length:
            rooms.add(found[0], found[1] - length)
    return windows, offsets


def tokenize_pieces(
    documents: DataFrame, keys: Sequence[str], tokenizer_path: str, end_id: int, window: int = 4096, text: str = "text"
) -> DataFrame:
    """The token ids of every document, cut into full windows and a rest.

    Returns ``keys``, ``start`` (ids before the piece), ``length``, ``ids`` (little-endian
    unsigned 32-bit) and ``doc_tokens``. Every document ends in ``end_id``, so a null or empty
    text is a piece of one id. See ``WordTokenizer`` for the tokenizers that this works with.
    """
    ship_library(documents.sparkSession)
    with open(tokenizer_path, encoding="utf-8") as file:
        data = documents.sparkSession.sparkContext.broadcast(file.read())
    last = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = worker_tokenizer(data.value)
        for whole in batches:
            for first in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(first, TEXTS_AT_ONCE)
                source, starts, pieces, totals = [], [], [], []
                for row, ids in enumerate(tokenizer.encode(batch.column(len(keys)))):
                    ids += last
                    for start in range(0, len(ids) // 4, window):
                        source.append(row)
                        starts.append(start)
                        pieces.append(ids[4 * start : 4 * (start + window)])
                        totals.append(len(ids) // 4)
                columns = [c.take(pa.array(source, pa.int64())) for c in batch.columns[:-1]]
                lengths = pa.array([len(p) // 4 for p in pieces], pa.int64())
                columns += [pa.array(starts, pa.int64()), lengths, pa.array(pieces, pa.binary()), pa.array(totals, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, [*keys, "start", "length", "ids", "doc_tokens"])

    rows = documents.select(*keys, F.col(text).alias("_tokenized"))
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(cut, f"{types}, start long, length long, ids binary, doc_tokens long")


def pack_pieces(pieces: DataFrame, keys: Sequence[str], groups: int, window: int = 4096) -> DataFrame:
    """Place pieces of at most ``window`` tokens into sequences: adds ``sequence_id`` and ``offset``.

    Full windows are sequences of their own. The others are dealt into ``groups`` by the hash
    of ``keys``, and each group is packed by best fit decreasing. The pieces of a sequence lie
    without gaps from offset 0. Sequence ids are unique, not consecutive.
    """
    ship_library(pieces.sparkSession)
    pieces = WorkTable(pieces, "pieces").rows  # both halves below read it, and tokenizing is the costly part
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    full = pieces.filter(F.col("length") >= window).select(
        *columns, (F.lit(FULL_WINDOWS) + F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    open_pieces = pieces.filter(F.col("length") < window).select(*columns, F.pmod(F.xxhash64(*keys), F.lit(groups)).alias("_group"))

    def pack(key: tuple, table: pa.Table) -> pa.Table:
        table = table.drop_columns("_group")
        windows, offsets = best_fit_decreasing(table["length"].to_numpy(), window)
        return table.append_column("sequence_id", pa.array((key[0].as_py() << 32) + windows)).append_column("offset", pa.array(offsets))

    packed = open_pieces.groupBy("_group").applyInArrow(pack, full.schema)
    return packed.unionByName(full)


def pack_documents(documents: DataFrame, keys: Sequence[str], tokenizer_path: str, end_id: int, window: int = 4096, text: str = "text") -> DataFrame:
    """Tokenize and pack all documents: a row for each piece, with its ids and its place in a sequence."""
    groups = -(-documents.count() // DOCUMENTS_PER_GROUP) or 1
    pieces = tokenize_pieces(documents, keys, tokenizer_path, end_id, window, text)
    return pack_pieces(pieces, [*keys, "start"], groups, window)
