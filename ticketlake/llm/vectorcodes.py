"""Short codes for vectors, by product quantisation in whole numbers.

Every component becomes an integer and every vector is cut into equal parts.
Each part position has a codebook; a vector is stored as the numbers of the
entries nearest to its parts.  All arithmetic is exact, so that codes and
codebooks are the same on every machine and for every split of the data.

The nearest entry is found in the Walsh-Hadamard transform of parts and
entries.  It keeps distances, times the length, and gathers most of a difference
in the slow patterns.  So squared differences are added up from the slowest
pattern to the fastest, and an entry is out as soon as its sum passes the
distance of an entry already known.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from ticketlake.llm.arrays import with_field
from ticketlake.llm.frames import materialized, packed, unpacked

#: A component x is kept as floor(SCALE * x).
SCALE = 256
#: Rows that are compared with a codebook at a time.
ROWS = 1 << 13


def walsh(x: np.ndarray) -> np.ndarray:
    """Integer Walsh-Hadamard transform of rows, zero-padded to a power of two, slowest pattern first."""
    n = 1 << max(0, x.shape[1] - 1).bit_length()
    out = np.zeros((len(x), n), np.int64)
    out[:, : x.shape[1]] = x
    signs = np.eye(n, dtype=np.int64)
    half = 1
    while half < n:
        for a in (out, signs):
            pair = a.reshape(len(a), -1, 2, half)
            pair[:] = np.stack([pair[:, :, 0] + pair[:, :, 1], pair[:, :, 0] - pair[:, :, 1]], axis=2)
        half *= 2
    changes = (signs[1:] != signs[:-1]).sum(axis=0)
    return out[:, np.argsort(changes)]


def nearest(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(entry, squared distance)`` of the nearest entry of ``book`` for each part; the first one if several are."""
    a, b = walsh(parts), walsh(book)
    sums = (a[:, :1] - b[:, 0]) ** 2
    guess = sums.argmin(axis=1)
    limit = ((a - b[guess]) ** 2).sum(axis=1)
    row, entry = np.nonzero(sums <= limit[:, None])
    sums = sums[row, entry]
    for k in range(1, a.shape[1]):
        sums = sums + (a[row, k] - b[entry, k]) ** 2
        stays = sums <= limit[row]
        row, entry, sums = row[stays], entry[stays], sums[stays]
    # The guess itself always stays, so every part has an entry left.
    first = np.searchsorted(row, np.arange(len(a)))
    least = np.minimum.reduceat(sums, first) if len(a) else sums
    best = np.flatnonzero(sums == least[row])
    best = best[np.searchsorted(row[best], np.arange(len(a)))]
    return entry[best], least // a.shape[1]


@dataclass(frozen=True)
class Codebooks:
    """``entries[part, entry, position]``, whole numbers."""

    entries: np.ndarray

    @property
    def length(self) -> int:
        """Components of a vector, zeros at its end included."""
        return self.entries.shape[0] * self.entries.shape[2]

    def sha256(self) -> str:
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()

    def decode(self, code: str) -> np.ndarray:
        """The vector that a code stands for."""
        numbers = np.frombuffer(bytes.fromhex(code), np.uint8)
        return self.entries[np.arange(len(numbers)), numbers].ravel() / SCALE


def usable(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite, F.lit(False))


def whole_numbers(vectors: pa.Array, length: int) -> np.ndarray:
    """Scaled components, one row per vector, with zeros after the end of shorter ones.

    Values so large that a distance could pass 64 bits count as the largest that can't.
    """
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    many = np.asarray(vectors.value_lengths())
    out = np.zeros((len(vectors), length), np.int64)
    most = float(1 << int(30 - np.ceil(np.log2(max(1, length)))))
    flat = np.asarray(vectors.flatten(), np.float64)
    out[np.arange(length) < many[:, None]] = np.clip(np.floor(SCALE * flat), -most, most)
    return out


def _assigned(vectors: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entry numbers and squared distances, ``[row, part]``."""
    parts = vectors.reshape(len(vectors), len(entries), -1)
    found = [nearest(parts[:, p], book) for p, book in enumerate(entries)]
    return np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def _blocks(batches: Iterator[pa.RecordBatch], column, length: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for first in range(0, batch.num_rows, ROWS):
            some = batch.slice(first, ROWS)
            yield some, whole_numbers(column(some), length)


def learn_codebooks(
    vectors: DataFrame, vector: str = "embedding", row_id: str = "vec_id", parts: int = 16, entries: int = 64, rounds: int = 2
) -> Codebooks:
    """Codebooks of all usable vectors.

    They start as the vectors of the smallest ids (null ids come last; of equal
    ids the smaller vector comes first) and move ``rounds`` times to the mean of
    what is nearest to them, rounded down; an entry that nothing is nearest to
    stays.  Vectors of different lengths count as if they ended in zeros.  Only
    sums per entry leave a task, and only the codebooks reach the driver.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has two hexadecimal digits per part: 1 to 256 entries")
    rows = vectors.select(F.col(row_id).alias("id"), F.col(vector).alias("vector")).filter(usable("vector"))
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    width = -(-longest // parts)
    length = parts * width
    first = rows.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).select("vector").toArrow()
    books = whole_numbers(first["vector"], length).reshape(len(first), parts, width).transpose(1, 0, 2)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(books.shape, np.int64)
        count = np.zeros(books.shape[:2], np.int64)
        for _, some in _blocks(batches, lambda b: b.column("vector"), length):
            entry, _ = _assigned(some, books)
            for p in range(parts):
                np.add.at(total[p], entry[:, p], some[:, p * width : (p + 1) * width])
                count[p] += np.bincount(entry[:, p], minlength=count.shape[1])
        part, entry = np.nonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(count[part, entry]), pa.array(total[part, entry].tolist(), pa.list_(pa.int64()))],
            ["part", "entry", "n", "total"],
        )

    for _ in range(rounds if books.size else 0):
        found = (
            rows.select("vector")
            .mapInArrow(sums, "part long, entry long, n long, total array<long>")
            .groupBy("part", "entry")
            .agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("total")[i]) for i in range(width)]).alias("total"))
            .collect()
        )
        moved = books.copy()
        for r in found:
            moved[r.part, r.entry] = [t // r.n for t in r.total]
        books = moved
    return Codebooks(books)


def encode_vectors(vectors: DataFrame, books: Codebooks, vector: str = "embedding") -> DataFrame:
    """All columns of ``vectors`` plus ``code`` and ``error``.

    ``code`` holds the entry of each part as two hexadecimal digits, ``error``
    the squared distances to them, in scaled whole numbers.  Rows whose vector
    is null or has a null or non-finite component are left out; so are none
    else, repeated rows included.  Columns of these names are replaced.
    """
    rows = packed(vectors.filter(usable(vector)))
    length, entries = books.length, books.entries

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, some in _blocks(batches, lambda b: b.column("row").field(vector), length):
            entry, distance = _assigned(some, entries)
            codes = [bytes(e).hex() for e in entry.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(codes, pa.string()), pa.array(distance.sum(axis=1))], ["row", "code", "error"]
            )

    schema = with_field(with_field(rows.schema, "code", StringType()), "error", LongType())
    return unpacked(rows.mapInArrow(encode, schema), {"code": F.col("code"), "error": F.col("error")})


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code of every embedding, with its error and that of all embeddings of its label."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding", "label")
    books = learn_codebooks(vectors)
    coded = materialized(encode_vectors(vectors, books).drop("embedding"), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256")
    )
