"""Token ids in packed binary files.

A file holds the ids of many documents one after the other, cut into blocks of
``BLOCK`` ids.  From every id its block's smallest one is taken away.  Most of
what is left needs few bits: a block is packed at the width that covers nine
tenths of its values, and the others stand whole in a list of exceptions.  The
end of the file says where each block starts and where each document ends, so
any range of ids is read without what lies before it.

    blocks      smallest id, width, number of exceptions; packed values;
                positions and values of the exceptions
    starts      byte position of every block, and of the end of the last
    documents   ids of the documents, whether each is known, ends of the documents
    tail        the numbers of blocks, documents and ids; ``MAGIC``

Files are written by Spark tasks.  A list of the files that count comes last, so
what a lost or repeated task leaves behind is never read.
"""

from __future__ import annotations

import json
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from ticketlake.llm.frames import shuffle_partitions
from ticketlake.llm.wordids import encoded_blocks, read_tokenizer
from ticketlake.sources.storage import new_run_dir

MAGIC = b"packids1"
LIST = "_files.json"
#: Ids in a block; positions inside a block fit 16 bits.
BLOCK = 4096
#: The share of a block's values that its width must cover.
COVERED = 0.9
#: Ids that a reader hands on at a time, unless a single document has more.
READ_IDS = 1 << 20

_HEAD = struct.Struct("<IBH")
_TAIL = struct.Struct("<QQQ8s")


def pack_block(ids: np.ndarray) -> bytes:
    """One block of unsigned 32-bit ids as bytes."""
    least = ids.min()
    rest = ids - least
    at = int(COVERED * (len(rest) - 1))
    width = int(np.partition(rest, at)[at]).bit_length()
    odd = np.flatnonzero(rest >> np.uint32(width)) if width < 32 else np.zeros(0, np.int64)
    bits = np.unpackbits(rest.astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)[:, 32 - width :]
    return b"".join(
        (
            _HEAD.pack(least, width, len(odd)),
            np.packbits(bits).tobytes(),
            odd.astype("<u2").tobytes(),
            rest[odd].astype("<u4").tobytes(),
        )
    )


def unpack_block(data: memoryview, n: int) -> np.ndarray:
    """The ``n`` ids of a block."""
    least, width, odd = _HEAD.unpack_from(data)
    end = _HEAD.size + (n * width + 7) // 8
    bits = np.zeros((n, 32), np.uint8)
    packed = np.frombuffer(data[_HEAD.size : end], np.uint8)
    bits[:, 32 - width :] = np.unpackbits(packed, count=n * width).reshape(n, width)
    rest = np.packbits(bits, axis=1).view(">u4").ravel().astype(np.uint32)
    at = np.frombuffer(data[end : end + 2 * odd], "<u2")
    rest[at] = np.frombuffer(data[end + 2 * odd : end + 6 * odd], "<u4")
    return rest + np.uint32(least)


def _store(path: str) -> tuple[fs.FileSystem, str]:
    # Hadoop writes local paths as file:/x, which is file:///x elsewhere.
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path.removeprefix("file:")
    return fs.FileSystem.from_uri(path)


class TokenFileWriter:
    """Writes the ids of documents, given in order, to one file."""

    def __init__(self, file):
        self.file, self.starts, self.at = file, [], 0
        self.held, self.n_held = [], 0
        self.doc_ids, self.known, self.ends, self.total = [], [], [], 0

    def add(self, doc_ids: pa.Array, ids: np.ndarray, ends: np.ndarray) -> None:
        """Documents whose ids follow each other in ``ids``; ``ends`` says where each stops."""
        self.doc_ids.append(np.asarray(doc_ids.fill_null(0).cast(pa.int64())))
        self.known.append(~np.asarray(doc_ids.is_null()))
        self.ends.append(self.total + ends)
        self.total += len(ids)
        self.held.append(ids.astype(np.uint32))
        self.n_held += len(ids)
        if self.n_held >= 64 * BLOCK:
            self._flush(self.n_held // BLOCK * BLOCK)

    def _flush(self, n: int) -> None:
        ids = np.concatenate(self.held)
        for first in range(0, n, BLOCK):
            self._write(pack_block(ids[first : min(first + BLOCK, n)]), start=True)
        self.held, self.n_held = [ids[n:]], len(ids) - n

    def _write(self, data: bytes, start: bool = False) -> None:
        if start:
            self.starts.append(self.at)
        self.file.write(data)
        self.at += len(data)

    def finish(self) -> tuple[int, int]:
        """Write the end of the file; returns the numbers of its documents and ids."""
        if self.n_held:
            self._flush(self.n_held)
        blocks, documents = len(self.starts), sum(map(len, self.ends))
        self._write(np.array([*self.starts, self.at], "<i8").tobytes())
        for parts, kind in ((self.doc_ids, "<i8"), (self.known, "u1"), (self.ends, "<i8")):
            self._write(np.concatenate([np.zeros(0, kind), *parts]).astype(kind).tobytes())
        self._write(_TAIL.pack(blocks, documents, self.total, MAGIC))
        return documents, self.total


class TokenFile:
    """Random access to the ids of one file."""

    def __init__(self, file):
        self.file = file
        size = file.size()
        blocks, documents, self.total, magic = _TAIL.unpack(self._bytes(size - _TAIL.size, size))
        if magic != MAGIC:
            raise ValueError("not a file of packed token ids")
        at = size - _TAIL.size - 17 * documents
        self.starts = np.frombuffer(self._bytes(at - 8 * (blocks + 1), at), "<i8")
        known = np.frombuffer(self._bytes(at + 8 * documents, at + 9 * documents), "u1")
        self.doc_ids = pa.array(np.frombuffer(self._bytes(at, at + 8 * documents), "<i8"), mask=known == 0)
        self.ends = np.frombuffer(self._bytes(at + 9 * documents, at + 17 * documents), "<i8")

    def _bytes(self, first: int, last: int) -> bytes:
        self.file.seek(first)
        return self.file.read(last - first)

    def ids(self, first: int, last: int) -> np.ndarray:
        """The ids from position ``first`` up to ``last``, reading only their blocks."""
        if first >= last:
            return np.zeros(0, np.uint32)
        a, b = first // BLOCK, (last - 1) // BLOCK + 1
        base = self.starts[a]
        data = memoryview(self._bytes(int(base), int(self.starts[b])))
        parts = [
            unpack_block(data[self.starts[k] - base :], min(BLOCK, self.total - k * BLOCK)) for k in range(a, b)
        ]
        return np.concatenate(parts)[first - a * BLOCK : last - a * BLOCK]


@dataclass
class _File(InputPartition):
    name: str
    start: int


class _Reader(DataSourceReader):
    def __init__(self, path: str):
        self.path = path

    def partitions(self) -> list[_File]:
        store, folder = _store(self.path)
        with store.open_input_stream(f"{folder}/{LIST}") as file:
            files = json.loads(file.read())
        found, start = [], 0
        for name, documents, ids in files:
            if documents:
                found.append(_File(name, start))
            start += ids
        # Spark wants at least one part to read.
        return found or [_File("", 0)]

    def read(self, partition: _File) -> Iterator[pa.RecordBatch]:
        if not partition.name:
            return
        store, folder = _store(self.path)
        with store.open_input_file(f"{folder}/{partition.name}") as opened:
            file = TokenFile(opened)
            begins = np.concatenate([[0], file.ends])
            first = 0
            while first < len(file.ends):
                last = max(first + 1, int(np.searchsorted(begins, begins[first] + READ_IDS, "right")) - 1)
                ids = file.ids(int(begins[first]), int(begins[last])).astype("<u4")
                at = (4 * (begins[first : last + 1] - begins[first])).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        file.doc_ids.slice(first, last - first),
                        pa.array(partition.start + begins[first:last]),
                        pa.Array.from_buffers(pa.binary(), last - first, [None, pa.py_buffer(at), pa.py_buffer(ids)]),
                    ],
                    ["doc_id", "start", "ids"],
                )
                first = last


class TokenFiles(DataSource):
    """The files as a Spark source."""

    @classmethod
    def name(cls) -> str:
        return "packed_token_ids"

    def schema(self) -> str:
        return "doc_id long, start long, ids binary"

    def reader(self, schema) -> _Reader:
        return _Reader(self.options["path"])


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode ``docs`` and write them to the new folder ``path``, in ascending order of ``doc_id``.

    Every document ends with ``end_id``; a null or empty text has only that.
    Null ids of documents come first.  Rows that repeat an id stay side by
    side, in an order that depends on their texts alone.  Other columns are
    not written.  An empty table gives files without documents.
    """
    # The hash splits the rows of an id that very many rows share.
    order = ["doc_id", "_tie"]
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("_tie"), "text")
    rows = rows.repartitionByRange(shuffle_partitions(docs), *order).sortWithinPartitions(*order)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = _store(path)
        store.create_dir(folder)
        order = TaskContext.get().partitionId()
        name = f"part-{order:06d}-{uuid.uuid4().hex}.ids"
        with store.open_output_stream(f"{folder}/{name}") as file:
            out = TokenFileWriter(file)
            for doc_ids, ids, ends in encoded_blocks(batches, shared.value, end_id):
                out.add(doc_ids, ids, ends)
            documents, total = out.finish()
        yield pa.RecordBatch.from_pylist([dict(part=order, name=name, documents=documents, ids=total)])

    # One row per file comes back; a task that ran twice is named once.
    written = rows.select("doc_id", "text").mapInArrow(save, "part long, name string, documents long, ids long").collect()
    store, folder = _store(path)
    store.create_dir(folder)
    with store.open_output_stream(f"{folder}/{LIST}") as file:
        file.write(json.dumps([[r.name, r.documents, r.ids] for r in sorted(written)]).encode())


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, ids)`` of every document written to ``path``.

    ``start`` counts the ids of all documents before it; ``ids`` are unsigned
    32-bit integers, lowest byte first, as training jobs map them.
    """
    spark.dataSource.register(TokenFiles)
    return spark.read.format(TokenFiles.name()).load(path)


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of every document to packed files; say from the files where each lies and what it holds."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    path = new_run_dir(spark, "token-files")
    write_token_files(docs, path, read_tokenizer(), end_id=2)
    return read_token_files(spark, path).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
