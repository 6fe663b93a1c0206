"""Group the spelling variants of a corpus: rare words under the frequent word they are one edit away from.

Words that differ by one edit have nearly the same letters. So each word becomes a vector that
counts its letters, and words of one length stand in a k-d tree over these vectors. A replaced
letter moves a word by one up and one down, an added letter by one up: a search visits only the
boxes of the tree that such a step can reach, and compares letters in order only there.

The vocabulary needn't fit into one task. A k-d tree over a sample of it cuts each length into
cells of bounded size, every word is sent to the cells that its neighbours may be in, and each
cell is searched by a tree of its own. The sample decides how even the cells are, not what is found.

Rows: without texts or frequent words the result is empty. Null and empty texts have no words,
texts of any length are read whole, repeated rows count again, and further columns are ignored.
Ties between forms go to the first in code-point order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.llm.storage import WorkTable
from feedyard.runtime import ship_library

#: Runs of these letters are words: Latin letters without and with accents.
LETTERS = "A-Za-zÀ-ÿ"
#: Columns of a vector: one for each letter from a to z, and six that all other letters share.
COLUMNS = 32
#: Words in a cell, on average. A task holds one cell and the words that search it.
CELL_WORDS = 20_000
#: Words that the cells' borders are fitted on.
SAMPLE_WORDS = 100_000
#: Words in a leaf of a cell's own tree.
LEAF_WORDS = 24

#: How many letters a search may gain and lose: for a replaced letter, and for an added one.
REPLACED, ADDED, SAME = (1, 1), (1, 0), (0, 0)


def letter_matrix(words: Sequence[str]) -> np.ndarray:
    """The code points of words of one length, a row for each word."""
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), -1)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """How often each letter occurs in each row of a letter matrix."""
    plain = letters - ord("a")
    column = np.where(plain < 26, plain, 26 + letters % (COLUMNS - 26)).astype(np.int64)
    cells = column + COLUMNS * np.arange(len(letters))[:, None]
    return np.bincount(cells.reshape(-1), minlength=COLUMNS * len(letters)).reshape(-1, COLUMNS).astype(np.int32)


class LetterTree:
    """A k-d tree over letter counts. Its boxes cover all counts, also those it was not built from."""

    def __init__(self, counts: np.ndarray, leaf_size: int) -> None:
        self.leaves: list[np.ndarray] = []
        none, all_ = np.zeros(COLUMNS, np.int32), np.full(COLUMNS, np.iinfo(np.int32).max)
        self.root = self._grow(counts, np.arange(len(counts)), leaf_size, none, all_)

    def _grow(self, counts: np.ndarray, points: np.ndarray, leaf_size: int, low: np.ndarray, high: np.ndarray) -> tuple:
        """A leaf as ``(number,)`` or a split as ``(column, at most, low, high, left, right)``."""
        own = counts[points]
        most = int(own.max(initial=0))
        if len(points) > leaf_size and most:
            shares = np.array([(own <= at_most).mean(axis=0) for at_most in range(most)])
            at_most, column = np.unravel_index(np.abs(shares - 0.5).argmin(), shares.shape)
            if 0 < shares[at_most, column] < 1:
                left = own[:, column] <= at_most
                below, above = high.copy(), low.copy()
                below[column], above[column] = at_most, at_most + 1
                return (
                    column, at_most, low[column], high[column],
                    self._grow(counts, points[left], leaf_size, low, below),
                    self._grow(counts, points[~left], leaf_size, above, high),
                )
        self.leaves.append(points)
        return (len(self.leaves) - 1,)

    def reachable(self, counts: np.ndarray, steps: tuple[int, int]) -> Iterator[tuple[int, np.ndarray]]:
        """The leaves that each row of ``counts`` reaches, as ``(leaf, rows)``.

        A row reaches a box if it has to gain at most ``steps[0]`` letters and lose at most
        ``steps[1]`` to lie in it.
        """
        nothing = np.zeros(len(counts), np.int32)
        waiting = [(self.root, np.arange(len(counts)), nothing, nothing)]
        while waiting:
            node, rows, gain, lose = waiting.pop()
            if not len(rows):
                continue
            if len(node) == 1:
                yield node[0], rows
                continue
            column, at_most, low, high, left, right = node
            own = counts[rows, column]
            fewer = lose + np.maximum(own - at_most, 0) - np.maximum(own - high, 0)
            more = gain + np.maximum(at_most + 1 - own, 0) - np.maximum(low - own, 0)
            goes = fewer <= steps[1]
            waiting.append((left, rows[goes], gain[goes], fewer[goes]))
            goes = more <= steps[0]
            waiting.append((right, rows[goes], more[goes], lose[goes]))


def one_replaced(letters: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Whether each word differs from each of the others in exactly one place."""
    return (letters[:, None] != others[None]).sum(axis=2) == 1


def one_added(letters: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Whether each of the longer words is each word with one letter more."""
    size = letters.shape[1]
    from_start = np.logical_and.accumulate(letters[:, None] == longer[None, :, :-1], axis=2).sum(axis=2)
    from_end = np.logical_and.accumulate((letters[:, None] == longer[None, :, 1:])[:, :, ::-1], axis=2).sum(axis=2)
    return from_start + from_end >= size


def near_words(tree: LetterTree, members: np.ndarray, searching: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of ``searching`` and ``members`` (letter matrices) that are one edit apart.

    The members are those that the tree was built from. The searching words are as long or one
    letter shorter.
    """
    same = searching.shape[1] == members.shape[1]
    for leaf, rows in tree.reachable(letter_counts(searching), REPLACED if same else ADDED):
        points = tree.leaves[leaf]
        for first in range(0, len(rows), 4096):
            some = rows[first : first + 4096]
            found = (one_replaced if same else one_added)(searching[some], members[points])
            left, right = np.nonzero(found)
            yield some[left], points[right]


def _search_cell(rows: pa.Table) -> pa.Table:
    """Near words of one cell: for each word that has some, their number and the most frequent one."""
    words, member = np.array(rows["word"].to_pylist(), object), rows["member"].to_numpy()
    counts = rows["n"].to_numpy()
    sizes = np.array([len(w) for w in words])
    length = sizes[member][0] if member.any() else 0
    best_first = np.array(sorted(range(len(words)), key=lambda i: (-counts[i], words[i])))
    rank = np.empty(len(words), np.int64)
    rank[best_first] = np.arange(len(words))
    number, best = np.zeros(len(words), np.int64), np.full(len(words), len(words))
    if member.any():
        inside = np.flatnonzero(member)
        letters = letter_matrix(words[inside])
        tree = LetterTree(letter_counts(letters), LEAF_WORDS)
        for size in (length, length - 1):
            outside = np.flatnonzero(sizes == size)
            if not len(outside):
                continue
            for left, right in near_words(tree, letters, letter_matrix(words[outside])):
                left, right = outside[left], inside[right]
                np.add.at(number, left, 1)
                np.minimum.at(best, left, rank[right])
                if size < length:  # the longer word doesn't search the shorter ones itself
                    np.add.at(number, right, 1)
                    np.minimum.at(best, right, rank[left])
    found = np.flatnonzero(number)
    nearest = best_first[best[found]]
    return pa.table(
        {"word": pa.array(words[found], pa.string()), "n_near": number[found], "near_n": counts[nearest], "near": pa.array(words[nearest], pa.string())}
    )


def count_words(documents: DataFrame, text: str = "text", min_letters: int = 6, min_count: int = 5) -> DataFrame:
    """Words of at least ``min_letters`` letters that occur ``min_count`` times or more: ``word`` and ``n``.

    Only A to Z are lower-cased.
    """
    runs = F.regexp_extract_all(F.col(text), F.lit(f"[{LETTERS}]{{{min_letters},}}"), F.lit(0))
    spelled = documents.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lowered = spelled.groupBy(F.translate("word", upper, upper.lower()).alias("word")).agg(F.sum("n").alias("n"))
    return lowered.filter(F.col("n") >= min_count)


def _cells(words: DataFrame) -> dict[int, LetterTree]:
    """For each word length the tree whose leaves are the cells, fitted on a sample of the vocabulary."""
    every = max(1, words.count() // SAMPLE_WORDS)
    sample: dict[int, list[str]] = {}
    for (word,) in words.filter(F.pmod(F.xxhash64("word"), F.lit(every)) == 0).select("word").toLocalIterator():
        sample.setdefault(len(word), []).append(word)
    return {size: LetterTree(letter_counts(letter_matrix(some)), max(1, CELL_WORDS // every)) for size, some in sample.items()}


def near_word_summary(words: DataFrame) -> DataFrame:
    """For each word with near words: ``n_near``, and the most frequent as ``near`` with its ``near_n``.

    ``words`` has distinct words with their counts ``n``. Two words are near if one edit, an added,
    left out or replaced letter, turns one into the other.
    """
    ship_library(words.sparkSession)
    cells = words.sparkSession.sparkContext.broadcast(_cells(words))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = LetterTree(np.zeros((0, COLUMNS), np.int32), 1)  # for lengths that the sample lacks
        for batch in batches:
            words = np.array(batch.column(0).to_pylist(), object)
            sizes = np.array([len(w) for w in words])
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                counts = letter_counts(letter_matrix(words[own]))
                tree, longer = cells.value.get(size, whole), cells.value.get(size + 1, whole)
                home = np.zeros(len(own), np.int64)
                for cell, rows in tree.reachable(counts, SAME):
                    home[rows] = cell
                visits = [(size, cell, rows) for cell, rows in tree.reachable(counts, REPLACED)]
                visits += [(size + 1, cell, rows) for cell, rows in longer.reachable(counts, ADDED)]
                for length, cell, rows in visits:
                    member = (home[rows] == cell) & (length == size)
                    sent = batch.take(pa.array(own[rows]))
                    place = pa.array(np.full(len(rows), (int(length) << 32) + cell))
                    yield pa.record_batch([*sent.columns, place, pa.array(member)], ["word", "n", "cell", "member"])

    sent = words.select("word", "n").mapInArrow(send, "word string, n long, cell long, member boolean")
    found = sent.groupBy("cell").applyInArrow(_search_cell, "word string, n_near long, near_n long, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    summed = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    return summed.select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.less")).alias("near_n"))


def _follow(forms: DataFrame) -> DataFrame:
    """Where each word's chain of forms ends: ``word`` and ``root``, for the words that have a form.

    Every round doubles how far a word sees. A form is several times as frequent as its word, so
    chains are short.
    """
    steps = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = steps.join(onward, "root", "left").checkpoint()
        if moved.filter("further is not null").isEmpty():
            return steps
        steps = moved.select("word", F.coalesce("further", "root").alias("root"))


def group_spellings(
    documents: DataFrame, text: str = "text", min_letters: int = 6, min_count: int = 5, times: int = 5
) -> DataFrame:
    """The frequent words of all texts, each with the form that it is probably a variant of.

    A word's ``form`` is its most frequent near word, if that is at least ``times`` as frequent,
    else null. ``root`` follows the forms to the last; it is the word itself if there is none.
    Also returns ``n``, ``n_near`` and ``form_n``, the form's count.
    """
    words = WorkTable(count_words(documents, text, min_letters, min_count), "words").rows
    near = words.join(near_word_summary(words), "word", "left")
    found = F.col("near_n") >= times * F.col("n")
    formed = near.select("word", F.when(found, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(found, F.col("near_n")).alias("form_n"))
    formed = WorkTable(formed, "word-forms").rows
    rooted = formed.join(_follow(formed.filter("form is not null")), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
