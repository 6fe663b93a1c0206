"""Token files: the ids of a corpus in as few bits as its vocabulary needs, readable from any place.

A corpus is a folder of files. The documents stand in order of their ids across the files, and no
document spans two. A file holds, little-endian and in this order:

* a header: ``TOKENS01``, bits per id, ids per block, number of ids, number of documents, the
  partition that wrote the file, and the ids of that partition's files before it;
* for each document its id (64 bits, signed) and where its ids end in the file;
* for each block where it starts in the data, and the data's length;
* the data: blocks of ids, packed bit by bit from the lowest bit on, each a whole number of words;
* a line break, which ends every file that Spark's text writer makes.

All ids have the same width, so a block unpacks in a few array operations, and a reader that wants
some ids reads only their blocks.

Rows: an empty table gives a folder without documents. A null or empty text is a document with the
end id alone. Rows that repeat a document id are documents of their own, side by side. A null id
comes first and is read back as null. Texts of any length are one document; further columns are
ignored.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm.byte_tokenizer import ByteTokenizer
from feedyard.runtime import ship_library

MAGIC = b"TOKENS01"
HEADER = "<8sIIQQQQ"
#: Ids per block, a multiple of 32 so that blocks end at whole words.
BLOCK = 4096
#: A file is closed after the document with which it reaches this many ids.
IDS_PER_FILE = 4_000_000
NULL_ID = -(2**63)


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Ids in ``bits`` bits each. The last group of 32 is filled up with zeros."""
    groups = np.zeros((-(-len(ids) // 32), 32), np.uint64)
    groups.reshape(-1)[: len(ids)] = ids
    words = np.zeros((len(groups), bits + 1), np.uint64)
    for place in range(32):  # 32 ids fill just as many 32-bit words as an id has bits
        word, shift = divmod(place * bits, 32)
        spread = groups[:, place] << np.uint64(shift)
        words[:, word] |= spread & np.uint64(0xFFFFFFFF)
        words[:, word + 1] |= spread >> np.uint64(32)
    return words[:, :bits].astype("<u4").tobytes()


def unpack_ids(data: bytes | memoryview, bits: int) -> np.ndarray:
    """The ids that :func:`pack_ids` packed, with the zeros that filled up the last group."""
    packed = np.frombuffer(data, "<u4").reshape(-1, bits)
    words = np.zeros((len(packed), bits + 1), np.uint64)
    words[:, :bits] = packed
    ids = np.empty((len(packed), 32), np.uint32)
    for place in range(32):
        word, shift = divmod(place * bits, 32)
        pair = words[:, word] | (words[:, word + 1] << np.uint64(32))
        ids[:, place] = (pair >> np.uint64(shift)) & np.uint64((1 << bits) - 1)
    return ids.reshape(-1)


def token_file(documents: list[tuple[int, np.ndarray]], bits: int, part: int, before: int) -> bytes:
    """The bytes of a file with these documents, without the final line break."""
    ids = np.concatenate([ids for _, ids in documents])
    blocks = [pack_ids(ids[at : at + BLOCK], bits) for at in range(0, len(ids), BLOCK)]
    starts = np.cumsum([0, *map(len, blocks)]).astype("<u8")
    names = np.array([name for name, _ in documents], "<i8")
    ends = np.cumsum([len(ids) for _, ids in documents]).astype("<u8")
    header = struct.pack(HEADER, MAGIC, bits, BLOCK, len(ids), len(documents), part, before)
    return b"".join([header, names.tobytes(), ends.tobytes(), starts.tobytes(), *blocks])


class TokenFile:
    """Reads documents, or any stretch of ids, from the bytes of a token file (also a memory map)."""

    def __init__(self, data: bytes | memoryview) -> None:
        magic, self.bits, self.block, self.n_ids, self.n_documents, self.part, self.before = struct.unpack_from(HEADER, data)
        if magic != MAGIC:
            raise ValueError("not a token file")
        at = struct.calcsize(HEADER)
        self.names = np.frombuffer(data, "<i8", self.n_documents, at)
        self.ends = np.frombuffer(data, "<u8", self.n_documents, at + 8 * self.n_documents).astype(np.int64)
        at += 16 * self.n_documents
        blocks = -(-self.n_ids // self.block)
        self.starts = np.frombuffer(data, "<u8", blocks + 1, at).astype(np.int64)
        self.data = memoryview(data)[at + 8 * (blocks + 1) :]

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids from ``start`` to ``end`` of the file. Only the blocks that hold them are read."""
        if end <= start:
            return np.zeros(0, np.uint32)
        first, last = start // self.block, -(-end // self.block)
        blocks = unpack_ids(self.data[self.starts[first] : self.starts[last]], self.bits)
        return blocks[start - first * self.block : end - first * self.block]

    def document(self, number: int) -> np.ndarray:
        """The ids of the document at a place in the file."""
        return self.ids(int(self.ends[number - 1]) if number else 0, int(self.ends[number]))


@lru_cache(maxsize=1)
def _tokenizer(data: str) -> ByteTokenizer:
    return ByteTokenizer(data)


def write_token_files(
    documents: DataFrame, folder: str, tokenizer_path: str, end_id: int, doc_id: str = "doc_id", text: str = "text"
) -> None:
    """Encode all texts, each with ``end_id`` after it, into token files in a new folder.

    Documents are dealt to tasks by ranges of their ids, and a task holds one open file. Spark's
    writer commits the files, so a lost executor leaves none half written.
    """
    ship_library(documents.sparkSession)
    with open(tokenizer_path, encoding="utf-8") as file:
        content = file.read()
    bits = max(int(max(_tokenizer(content).tokenizer.get_vocab().values())), end_id, 1).bit_length()
    shared = documents.sparkSession.sparkContext.broadcast(content)
    last = np.array([end_id], np.uint32)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part = _tokenizer(shared.value), TaskContext.get().partitionId()
        waiting, size, before = [], 0, 0
        for batch in batches:
            for name, value in zip(batch.column(0), batch.column(1)):
                ids = np.append(tokenizer.encode(value.as_py()), last)
                waiting.append((NULL_ID if name.as_py() is None else name.as_py(), ids))
                size += len(ids)
                if size >= IDS_PER_FILE:
                    yield pa.record_batch([pa.array([token_file(waiting, bits, part, before)])], ["value"])
                    waiting, size, before = [], 0, before + size
        if waiting:
            yield pa.record_batch([pa.array([token_file(waiting, bits, part, before)])], ["value"])

    rows = documents.select(F.col(doc_id).cast("long").alias("name"), F.col(text).alias("text"))
    order = ["name", F.crc32(F.col("text").cast("binary")), "text"]
    files = rows.repartitionByRange(*order[:2]).sortWithinPartitions(*order).mapInArrow(encode, "value binary")
    files.select(F.col("value").cast("string")).write.option("maxRecordsPerFile", 1).text(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder of token files: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before it in the corpus. ``ids`` are little-endian
    unsigned 32-bit integers.
    """
    ship_library(spark)
    files = spark.read.format("binaryFile").load(folder).filter("length > 0")

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            headers = [struct.unpack(HEADER, h.as_py()) for h in batch.column(0)]
            yield pa.record_batch([pa.array([h[5] for h in headers], pa.int64()), pa.array([h[3] for h in headers], pa.int64())], ["part", "n"])

    headers = files.select(F.expr(f"substring(content, 1, {struct.calcsize(HEADER)})").alias("header"))
    parts = dict(headers.mapInArrow(sizes, "part long, n long").groupBy("part").sum("n").collect())  # a row for each task that wrote
    starts = dict(zip(sorted(parts), accumulate([0, *(parts[p] for p in sorted(parts))])))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                file = TokenFile(content.as_buffer())
                start = starts[file.part] + file.before
                for first in range(0, file.n_documents, 256):
                    ends = file.ends[first : first + 256]
                    begins = np.append(file.ends[first - 1] if first else 0, ends[:-1])
                    ids = file.ids(int(begins[0]), int(ends[-1])).astype("<u4")
                    names = file.names[first : first + 256]
                    columns = [
                        pa.array(names, mask=names == NULL_ID),
                        pa.array(start + begins),
                        pa.array(ends - begins),
                        pa.array([ids[b:e].tobytes() for b, e in zip(begins - begins[0], ends - begins[0])], pa.binary()),
                    ]
                    yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    return files.select("content").mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
