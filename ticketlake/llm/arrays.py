"""Text columns as flat byte arrays.

The operators that look at every byte of a corpus work on whole blocks of
documents at once: the UTF-8 bytes of an Arrow string column are already
contiguous, so a block is one array of bytes and one of offsets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.types import DataType, StructField, StructType

#: Bytes of text that one block holds, unless a single document is longer.
BLOCK_BYTES = 1 << 21

#: Lower-cases the ASCII letters of a byte array; other bytes stay.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of words: digits, ASCII letters and every byte of a longer character.
WORD = np.zeros(256, dtype=bool)
WORD[48:58] = WORD[65:91] = WORD[97:123] = WORD[128:] = True


def with_field(schema: StructType, name: str, kind: DataType) -> StructType:
    """``schema`` with one more column at its end."""
    return StructType([*schema.fields, StructField(name, kind)])


def flat_text(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(bytes, offsets)`` of a string column; nulls are empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[at[0] : at[-1]], at - at[0]


def text_blocks(
    column: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Cut a column into ``(bytes, offsets)`` blocks of whole documents, in order."""
    data, at = flat_text(column)
    first = 0
    while first < len(at) - 1:
        last = max(first + 1, int(np.searchsorted(at, at[first] + block_bytes, "right")) - 1)
        yield data[at[first] : at[last]], at[first : last + 1] - at[first]
        first = last


def word_spans(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and how many words precede each document.

    A word never reaches from one document into the next.
    """
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = WORD[data]
    change = np.diff(inside)
    starts, ends = change[:-1] == 1, change[1:] == -1
    # A document boundary inside a run of word bytes ends one word and starts another.
    cut = at[1:-1]
    cut = cut[(cut > 0) & (cut < len(data))]
    both = cut[(inside[cut] == 1) & (inside[cut + 1] == 1)]
    starts[both] = True
    ends[both - 1] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, at)


def whole_runs(batches: Iterator[pa.RecordBatch], key: str, rows: int) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` into tables of about ``rows`` rows that end where a key ends."""
    held = None
    for batch in batches:
        held = pa.concat_tables([t for t in (held, pa.Table.from_batches([batch])) if t is not None])
        if held.num_rows >= rows:
            keys = held[key].combine_chunks()
            last = pc.index(keys, keys[-1]).as_py()
            if last:
                yield held.slice(0, last)
                held = held.slice(last)
    if held is not None and held.num_rows:
        yield held
