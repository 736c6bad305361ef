"""Token ids of whole texts with a byte-level vocabulary.

Such a tokenizer cuts a text into words before it looks at its vocabulary, and
some of these cuts are certain from the characters around them.  So texts are
cut there, equal pieces are found by hashing whole columns, and the tokenizer
sees each different piece of a block once.  The ids are those of the whole text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ticketlake.llm.arrays import text_blocks

TOKENIZER_FILE = "byte_bpe_50k.json"
#: Bytes of text in which equal pieces are looked for together.
BLOCK_BYTES = 8 << 20
#: Different pieces that the tokenizer gets at a time.
TOGETHER = 1 << 16
#: Bytes that remembered pieces and their ids may take.
REMEMBERED_BYTES = 96 << 20

# Bytes that may end a white-space character, and bytes that may start one.
_ENDS = np.zeros(256, bool)
_ENDS[:33] = _ENDS[0x80:0x8B] = True
_ENDS[[0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] = True
_STARTS = np.zeros(256, bool)
_STARTS[:33] = True
_STARTS[[0xC2, 0xE1, 0xE2, 0xE3]] = True
_GAPS = np.isin(np.arange(256), list(b" \n"))
_MARKS = np.isin(np.arange(256), list(b",.;:!?"))
_PLAIN = np.array([chr(b).isascii() and chr(b).isalnum() for b in range(256)])

_WORD = re.compile(r" ?\S+")


def certain_cuts(data: np.ndarray) -> np.ndarray:
    """Marks each byte that surely starts a new word: a space or line break
    between visible characters, what follows such a line break, and a
    punctuation mark after a plain letter or digit."""
    cut = np.zeros(len(data) + 1, bool)
    gap = np.flatnonzero(_GAPS[data[1:-1]]) + 1
    gap = gap[~(_ENDS[data[gap - 1]] | _STARTS[data[gap + 1]])]
    cut[gap] = True
    cut[gap[data[gap] == 10] + 1] = True
    cut[1:-1] |= _MARKS[data[1:]] & _PLAIN[data[:-1]]
    return cut


class WordEncoder:
    """Encodes blocks of documents and remembers the ids of their pieces."""

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        (self.line_break,) = self._ids("\n")
        self._forget()

    def _forget(self) -> None:
        self.known = pa.array([], pa.large_string())
        self.ids = np.zeros(0, np.uint32)
        self.start, self.length = np.zeros((2, 0), np.int64)

    def _look_up(self, pieces: pa.Array) -> np.ndarray:
        """The place of each of the different ``pieces`` among those known, learning new ones."""
        if self.known.nbytes + self.ids.nbytes + 16 * len(self.start) > REMEMBERED_BYTES:
            self._forget()
        place = pc.index_in(pieces, value_set=self.known)
        new = np.asarray(place.is_null())
        if new.any():
            fresh = pieces.filter(pa.array(new))
            ids, start, length = self._pieces(fresh.to_pylist())
            self.start = np.concatenate([self.start, start + len(self.ids)])
            self.length = np.concatenate([self.length, length])
            self.ids = np.concatenate([self.ids, ids])
            known = len(self.known)
            self.known = pa.concat_arrays([self.known, fresh])
            place = np.array(place.fill_null(0))
            place[new] = np.arange(known, len(self.known))
        return np.asarray(place)

    def _ids(self, text: str) -> np.ndarray:
        (read,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(read.ids, np.uint32)

    def _pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(ids, start, length)``: where the ids of each piece lie in ``ids``."""
        start, length = np.zeros((2, len(pieces)), np.int64)
        found, total = [], 0
        whole = np.array([_WORD.fullmatch(p) is not None for p in pieces], bool)
        words = np.flatnonzero(whole)
        for first in range(0, len(words), TOGETHER):
            # A line break between words is always an id of its own.
            some = words[first : first + TOGETHER]
            ids = self._ids("\n".join([pieces[i] for i in some] + [""]))
            ends = np.flatnonzero(ids == self.line_break)
            start[some] = total + np.concatenate([[0], ends[:-1] + 1])
            length[some] = total + ends - start[some]
            found.append(ids)
            total += len(ids)
        for i in np.flatnonzero(~whole):
            ids = self._ids(pieces[i])
            start[i], length[i] = total, len(ids)
            found.append(ids)
            total += len(ids)
        return np.concatenate([np.zeros(0, np.uint32), *found]), start, length

    def encode(self, data: np.ndarray, at: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, ends)`` of the documents in ``data``, cut at ``at``; each document ends with ``end_id``."""
        if not len(data):
            return np.full(len(at) - 1, end_id, np.uint32), np.arange(1, len(at))
        cut = certain_cuts(data)
        cut[at] = True
        cuts = np.flatnonzero(cut)
        words = pa.Array.from_buffers(
            pa.large_string(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)]
        ).dictionary_encode()
        word = self._look_up(words.dictionary)[np.asarray(words.indices)]
        many = self.length[word]
        ends = np.cumsum(many)
        # Each word's run of ids starts where its piece does.
        where = np.repeat(self.start[word] - (ends - many), many)
        where += np.arange(len(where))
        stops = np.concatenate([[0], ends])[np.searchsorted(cuts, at[1:])]
        return np.insert(self.ids[where], stops, end_id), stops + np.arange(1, len(at))


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> WordEncoder:
    """The encoder of this worker, which goes on from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(tokenizer)


def encoded_blocks(
    batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """``(doc_ids, ids, ends)`` of blocks of documents, in the order of ``batches(doc_id, text)``.

    Every document ends with ``end_id``; a null or empty text has only that.
    """
    encoder = _encoder(tokenizer)
    for batch in batches:
        first = 0
        for data, at in text_blocks(batch.column("text"), BLOCK_BYTES):
            ids, ends = encoder.encode(data, at, end_id)
            yield batch.column("doc_id").slice(first, len(ends)), ids, ends
            first += len(ends)


def read_tokenizer(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()
