"""Encoding text to SentencePiece ids and back, as a stream.

The encoder walks through a text once.  At every position it keeps one best
last piece, so only the positions within the length of the longest piece can
still take part in the final answer.  Whenever the paths back from all of
them meet at one boundary, everything before it is settled and its ids leave
the window.  Memory therefore doesn't depend on the length of the text.

Which path is best depends on the vocabulary.  For one with probabilities it
is the path with the highest sum of scores.  For a merge vocabulary it is the
one that merging in order of rank arrives at: a piece may only follow another
if merging the characters of both leaves exactly those two pieces.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, BooleanType, IntegerType

from ticketlake.llm.arrays import with_field

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: Words whose ids an encoder remembers, about 25 MB.
REMEMBERED = 1 << 17
#: Pairs of pieces whose answer an encoder remembers, 9 bytes each; a new pair takes the place of an older one.
PAIRS = 1 << 20
#: Characters of text whose new words are worked out together, and words side by side.
TOGETHER, SIDE_BY_SIDE = 1 << 21, 1 << 14


class PieceCodec:
    """Encoder and decoder for one SentencePiece model, given as the bytes of its file."""

    def __init__(self, model: bytes, by_rank: bool = True):
        read = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.pieces = [read.id_to_piece(i) for i in range(read.get_piece_size())]
        self.scores = [read.get_score(i) for i in range(len(self.pieces))]
        self.silent = {i for i in range(len(self.pieces)) if read.is_control(i) or read.is_unknown(i)}
        self.byte_ids = {int(p[3:5], 16): i for i, p in enumerate(self.pieces) if read.is_byte(i)}
        self.byte_of = {i: b for b, i in self.byte_ids.items()}
        self.unknown = read.unk_id()
        self.id_of = {
            p: i for i, p in enumerate(self.pieces) if i not in self.silent and i not in self.byte_of
        }
        # Every ending of a piece, with the piece's id if it is one itself.
        self.endings = {p[i:]: -1 for p in self.id_of for i in range(len(p))} | self.id_of
        self.longest = max(map(len, self.id_of), default=1)
        self.by_rank = by_rank
        self.pair_keys, self.pair_apart = np.full(PAIRS, -1, np.int64), np.zeros(PAIRS, bool)
        self.known: dict[str, bytes] = {}
        # The same endings as numbered steps: from an ending, by the character before it, to a longer one.
        number = {e: i for i, e in enumerate(["", *self.endings])}
        letters = sorted({ord(e[0]) for e in self.endings})
        self.letter = np.zeros(0x110000, np.int32)
        self.letter[letters] = np.arange(1, len(letters) + 1)
        steps = np.array([number[e[1:]] * (len(letters) + 1) + self.letter[ord(e[0])] for e in self.endings], np.int64)
        order = np.argsort(steps)
        self.steps, self.step_to = np.append(steps[order], np.iinfo(np.int64).max), np.append(order + 1, 0)
        self.ending_piece = np.array([-1, *self.endings.values()], np.int64)
        self.score_of = np.array(self.scores)
        self.special = np.zeros(len(self.pieces), bool)
        self.special[[*self.silent, *self.byte_of]] = True
        # If no piece has a space after another character, every such space starts a new piece.
        crossing = any(SPACE in p.lstrip(SPACE) for p in self.id_of)
        self.words = re.compile(".+" if crossing else f"{SPACE}*[^{SPACE}]+|{SPACE}+", re.DOTALL)

    @property
    def window(self) -> int:
        """Characters after which settled ids leave the window."""
        return 4 * self.longest

    def _merge_apart(self, left: int, right: int) -> bool:
        """Whether merging the characters of two pieces leaves these two pieces."""
        parts = list(self.pieces[left] + self.pieces[right])
        while True:
            ranks = [
                (-self.scores[i], at)
                for at, (a, b) in enumerate(zip(parts, parts[1:]))
                if (i := self.id_of.get(a + b)) is not None
            ]
            if not ranks:
                return parts == [self.pieces[left], self.pieces[right]]
            at = min(ranks)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """:meth:`_merge_apart` for many pairs; anything may follow a start or a lone character."""
        pair = left << 32 | right
        slot = (pair * 0x9E3779B1 ^ left * 0x85EBCA77) >> 7 & (PAIRS - 1)
        apart = self.pair_apart[slot] | (left < 0)
        new = np.flatnonzero((self.pair_keys[slot] != pair) & (left >= 0))
        if len(new):
            pairs, first, where = np.unique(pair[new], return_index=True, return_inverse=True)
            found = np.array([self._merge_apart(p >> 32, p & 0xFFFFFFFF) for p in pairs.tolist()])
            apart[new] = found[where]
            # Of two new pairs for one slot, the last one gets both arrays.
            slots, last = np.unique(slot[new][first][::-1], return_index=True)
            self.pair_keys[slots], self.pair_apart[slots] = pairs[::-1][last], found[::-1][last]
        return apart

    def _apart(self, left: int, right: int) -> bool:
        return bool(self._stay_apart(np.array([left]), np.array([right]))[0])

    def _side_by_side(self, words: list[str]) -> None:
        """Work out and remember the ids of words that are no longer than the window, in order of length."""
        length = np.array([len(w) for w in words])
        rows, width = len(words), int(length[-1])
        code = np.array(words, f"U{width}").view(np.uint32).reshape(rows, width)
        letter = self.letter[code]
        back, last = np.zeros((rows, width + 1), np.int64), np.full((rows, width + 1), -1, np.int64)
        score = np.zeros((rows, width + 1))
        base = int(self.letter.max()) + 1
        lone = 0.0 if self.by_rank else min(self.scores) - 10
        for end in range(1, width + 1):
            begin = int(np.searchsorted(length, end))
            row, ending, found = np.arange(begin, rows), np.zeros(rows - begin, np.int64), []
            for start in range(end - 1, -1, -1):
                step = ending * base + letter[row, start]
                at = np.searchsorted(self.steps, step)
                on = self.steps[at] == step
                row, ending = row[on], self.step_to[at[on]]
                if not len(row):
                    break
                piece = self.ending_piece[ending]
                found.append((start, row[piece >= 0], piece[piece >= 0]))
            # A character that the vocabulary lacks stands alone, as bytes.
            back[begin:, end], last[begin:, end] = end - 1, -1 - code[begin:, end - 1].astype(np.int64)
            score[begin:, end] = score[begin:, end - 1] + lone
            open_rows = np.ones(rows, bool)
            for start, row, piece in reversed(found):
                if self.by_rank:
                    row, piece = row[open_rows[row]], piece[open_rows[row]]
                    better = self._stay_apart(last[row, start], piece)
                    total = 0.0
                else:
                    total = score[row, start] + self.score_of[piece]
                    better = open_rows[row] | (total > score[row, end])
                    total = total[better]
                row, piece = row[better], piece[better]
                open_rows[row] = False
                back[row, end], last[row, end], score[row, end] = start, piece, total
        # All paths meet at the end of a word: mark the boundaries that lead back from it.
        path, row, end = np.zeros((rows, width + 1), bool), np.arange(rows), length
        while len(row):
            path[row, end] = True
            end = back[row, end]
            row, end = row[end > 0], end[end > 0]
        ids, edges = last[path], np.concatenate([[0], np.cumsum(path.sum(axis=1))])
        raw, lacking = ids.astype(np.int32).tobytes(), np.logical_or.reduceat(ids < 0, edges[:-1]).tolist()
        edges = edges.tolist()
        for i, word in enumerate(words):
            if lacking[i]:
                self.known[word] = array("i", self._spelled(ids[edges[i] : edges[i + 1]].tolist())).tobytes()
            else:
                self.known[word] = raw[4 * edges[i] : 4 * edges[i + 1]]

    def _spelled(self, pieces: Iterable[int]) -> Iterator[int]:
        """Ids of a path, with the bytes of characters that the vocabulary lacks."""
        for piece in pieces:
            if piece >= 0:
                yield piece
            else:
                yield from (self.byte_ids.get(b, self.unknown) for b in chr(-1 - piece).encode())

    def stream(self, characters: Iterable[str]) -> Iterator[int]:
        """Ids of a text with spaces already marked, given in parts of any length."""
        # For every position of the window: where its last piece starts, the piece, the path's score.
        window, back, last, score = "", [0], [-1], [0.0]
        endings = self.endings
        for part in characters:
            window += part
            for end in range(len(back), len(window) + 1):
                best = None
                # Pieces that end here, as long as some piece still ends like the characters so far.
                ending, start = [], end - 1
                while start >= 0 and (piece := endings.get(window[start:end])) is not None:
                    if piece >= 0:
                        ending.append((start, piece))
                    start -= 1
                for start, piece in reversed(ending):
                    left = last[start]
                    if not self.by_rank:
                        total = score[start] + self.scores[piece]
                        if best is None or total > best[2]:
                            best = start, piece, total
                    elif left < 0 or self._apart(left, piece):
                        best = start, piece, 0.0
                        break
                if best is None:
                    # A character that the vocabulary lacks stands alone, as bytes.
                    penalty = 0.0 if self.by_rank else min(self.scores) - 10
                    best = end - 1, -1 - ord(window[end - 1]), score[end - 1] + penalty
                back.append(best[0])
                last.append(best[1])
                score.append(best[2])
            if len(window) >= self.window and (cut := self._meeting(back, len(window))):
                yield from self._path(back, last, cut)
                window = window[cut:]
                back = [max(0, b - cut) for b in back[cut:]]
                last, score = last[cut:], score[cut:]
        yield from self._path(back, last, len(window))

    def _meeting(self, back: list[int], end: int) -> int:
        """The boundary where the paths of all positions that later pieces can start from meet."""
        alive = set(range(end - self.longest + 1, end + 1))
        while len(alive) > 1:
            furthest = max(alive)
            alive.remove(furthest)
            alive.add(back[furthest])
        return alive.pop()

    def _path(self, back: list[int], last: list[int], end: int) -> Iterator[int]:
        pieces: list[int] = []
        while end > 0:
            pieces.append(last[end])
            end = back[end]
        return self._spelled(reversed(pieces))

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of whole texts; the same words are worked out once."""
        split = [self.words.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        words = set().union(*split)
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = list(words)
        window = self.window
        new = sorted((w for w in new if len(w) <= window), key=len)
        for i in range(0, len(new), SIDE_BY_SIDE):
            self._side_by_side(new[i : i + SIDE_BY_SIDE])
        return [np.frombuffer(b"".join([self.known.get(w) or self._long(w) for w in t]), np.int32) for t in split]

    def _long(self, word: str) -> bytes:
        """Ids of a run without a space that the window doesn't hold: it goes through a little at a time."""
        return array("i", self.stream(word[i : i + 64] for i in range(0, len(word), 64))).tobytes()

    def decode(self, ids: Iterable[int]) -> str:
        """Text of a sequence of ids; control ids are silent, broken characters are replaced."""
        ids = np.asarray(ids, np.int64)
        pieces, out, done = self.pieces, [], 0
        # Runs of bytes and silent ids between the plain pieces.
        special = np.flatnonzero(self.special[ids])
        runs = np.split(special, np.flatnonzero(np.diff(special) > 1) + 1) if len(special) else []
        ids = ids.tolist()
        for run in runs:
            out += [pieces[i] for i in ids[done : run[0]]]
            done = int(run[-1]) + 1
            out.append(bytes(self.byte_of[i] for i in ids[run[0] : done] if i in self.byte_of).decode(errors="replace"))
        out += [pieces[i] for i in ids[done:]]
        return "".join(out).replace(SPACE, " ").removeprefix(" ")


@lru_cache(maxsize=1)
def _codec(model: bytes) -> PieceCodec:
    """The codec of a worker process, so that its tasks share the words they have seen."""
    return PieceCodec(model)


def _groups(column: pa.Array) -> Iterator[list[str | None]]:
    """The texts of a column, a limited number of characters at a time."""
    held, size = [], 0
    for text in column:
        held.append(text.as_py())
        size += len(held[-1] or "")
        if size >= TOGETHER:
            yield held
            held, size = [], 0
    yield held


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """All columns of ``docs`` plus ``token_ids`` and ``restored``.

    ``restored`` tells whether decoding the ids gives back the text exactly;
    the only texts it is false for are those that hold the sign that the
    vocabulary uses for a space.  A null text gives null ids and is restored,
    an empty text gives no ids.  Repeated rows are encoded alike, and columns
    of ``docs`` with these names are replaced.
    """
    docs = docs.drop("token_ids", "restored")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            ids, same = [], []
            for texts in _groups(batch.column("text")):
                for text, found in zip(texts, codec.encode_all([t or "" for t in texts])):
                    ids.append(None if text is None else found)
                    same.append(text is None or codec.decode(found) == text)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(ids, pa.list_(pa.int32())), pa.array(same, pa.bool_())],
                [*batch.schema.names, "token_ids", "restored"],
            )

    schema = with_field(with_field(docs.schema, "token_ids", ArrayType(IntegerType())), "restored", BooleanType())
    return docs.mapInArrow(encode, schema)


def read_model(folder: str | None = None) -> bytes:
    """The model file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every whole document, and whether they decode to the same text."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return encode_pieces(docs, read_model()).select("doc_id", "token_ids", "restored")
