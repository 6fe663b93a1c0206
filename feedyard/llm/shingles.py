"""Word and shingle hashes of whole texts, a batch of documents at a time.

A word is a maximal run of bytes other than space, tab, newline, vertical tab, form feed and
carriage return, with A-Z lower-cased. Those separators are ASCII, so working on the UTF-8
bytes finds the same words as working on characters. Hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0xD6E8FEB86659FD93)
_BYTE_CODES = np.random.default_rng(20_250_101).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_CODES[ord("A") : ord("Z") + 1] = _BYTE_CODES[ord("a") : ord("z") + 1]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


#: Texts are hashed this many at a time, since a byte of text takes about 40 of work space.
TEXTS_AT_ONCE = 128


def _find_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes, which of them are in words, where words start, and each text's first word (one entry more)."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(0, bool), np.zeros(0, np.int64), np.zeros(1, np.int64)
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[ends[0] : ends[-1]]
    inside = ~_IS_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    borders = ends[:-1] - ends[0]
    borders = borders[borders < data.size]
    first[borders] = inside[borders]
    starts = np.flatnonzero(first)
    return data, inside, starts, np.searchsorted(starts, ends - ends[0])


def count_words(texts: pa.Array) -> np.ndarray:
    """How many words each text has; null has none."""
    counts = [np.diff(_find_words(texts.slice(i, TEXTS_AT_ONCE))[3]) for i in range(0, len(texts), TEXTS_AT_ONCE)]
    return np.concatenate(counts) if counts else np.zeros(0, np.int64)


@F.arrow_udf(LongType())
def word_count(texts: pa.Array) -> pa.Array:
    """Words of each text; null has none."""
    return pa.array(count_words(texts))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and each text's first word (one entry more than texts)."""
    data, inside, starts, first_words = _find_words(texts)
    if not starts.size:
        return np.zeros(0, np.uint64), first_words
    lengths = np.diff(np.append(starts, data.size))
    place = np.arange(starts[0], data.size) - np.repeat(starts, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _BASE, dtype=np.uint64))
    codes = np.where(inside[starts[0] :], _BYTE_CODES[data[starts[0] :]] * powers[place], np.uint64(0))
    return mix(np.add.reduceat(codes, starts - starts[0])), first_words


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text with fewer than ``words`` words has its whole word sequence as its one shingle;
    a text without words, or null, has none.
    """
    for i in range(0, len(texts), TEXTS_AT_ONCE):
        hashes, first_words = word_hashes(texts.slice(i, TEXTS_AT_ONCE))
        chained = _chain(hashes, words)
        for start, end in zip(first_words[:-1].tolist(), first_words[1:].tolist()):
            if end - start >= words:
                yield np.unique(chained[start : end - words + 1])
            elif end > start:
                yield _chain(hashes[start:end], end - start) + np.uint64(end - start)
            else:
                yield np.zeros(0, np.uint64)


def _chain(hashes: np.ndarray, words: int) -> np.ndarray:
    """One order-dependent hash for every run of ``words`` consecutive hashes."""
    n = hashes.size - words + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(words):
        out = mix(out * _MULTIPLIER + hashes[i : i + n])
    return out
