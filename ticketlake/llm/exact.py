"""Exact duplicates by most-significant-digit radix partitioning.

Texts are split by their leading bytes, each group again by the bytes that
follow, until a group is a single text or its texts have ended; texts that
end together are equal.  No digest decides anything.

The same splitting works at three levels.  Inside each batch of a task it
folds copies together, so that a text with a million copies goes on as a few
rows.  Over the cluster, leading bytes decide which task compares which
texts; a prefix that too much text shares is split by more bytes until every
bucket fits a task.  Inside that task the splitting finishes.
"""

from __future__ import annotations

import hashlib
import string
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from ticketlake.llm.frames import materialized, packed, shuffle_partitions, unpacked

#: Bytes of the first digit; every further digit is as long as all before it.
DIGIT = 64
#: Text that a task holds at a time, unless one bucket is larger.
HELD_BYTES = 32 << 20


def radix_groups(texts: list[bytes]) -> np.ndarray:
    """For each text the position of the first text equal to it."""
    same = np.arange(len(texts))
    todo = [(range(len(texts)), 0)]
    while todo:
        rows, start = todo.pop()
        width = max(DIGIT, start)
        parts = defaultdict(list)
        for i in rows:
            parts[texts[i][start : start + width]].append(i)
        for digit, part in parts.items():
            if len(part) > 1 and len(digit) < width:
                same[part] = part[0]
            elif len(part) > 1:
                todo.append((part, start + width))
    return same


def _normal(text: bytes | None) -> bytes:
    """Null is empty; only the letters A-Z become lower case."""
    return (text or b"").lower()


def _largest(ids: np.ndarray, known: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Marks, in each group, the first row of the largest id; null ids come last."""
    order = np.lexsort((np.arange(len(ids)), -ids, ~known, group))
    first = np.ones(len(ids), dtype=bool)
    first[1:] = group[order][1:] != group[order][:-1]
    top = np.zeros(len(ids), dtype=bool)
    top[order[first]] = True
    return top


def _ids(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    known = ~np.asarray(column.is_null())
    return np.asarray(column.fill_null(0).cast(pa.int64())), known


def _fold_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group each batch; the rows of a group share ``part``, one of them is its ``top``."""
    made = TaskContext.get().partitionId() << 36
    for batch in batches:
        row = batch.column(0)
        texts = [_normal(t) for t in row.field("text").cast(pa.binary()).to_pylist()]
        group = radix_groups(texts)
        top = _largest(*_ids(row.field("doc_id")), group)
        size = np.bincount(group, minlength=len(texts))[group]
        digest = [None] * len(texts)
        for i, g in enumerate(group):
            digest[i] = digest[g] or hashlib.sha256(texts[i]).hexdigest()
        yield pa.RecordBatch.from_arrays(
            [row, pa.array(made + group), pa.array(top), pa.array(size), pa.array(digest, pa.string())],
            ["row", "part", "top", "part_size", "sha"],
        )
        made += len(texts)


_RESOLVED = StructType(
    [
        StructField("part", LongType()),
        StructField("winner", LongType()),
        StructField("keep_id", LongType()),
        StructField("group_size", LongType()),
    ]
)


def _resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group the texts of whole buckets, which arrive one after the other."""

    def settled(rows: pa.Table) -> pa.RecordBatch:
        group = radix_groups([_normal(t) for t in rows["text"].combine_chunks().to_pylist()])
        ids, known = _ids(rows["doc_id"].combine_chunks())
        part, size = np.asarray(rows["part"]), np.asarray(rows["part_size"])
        top = np.flatnonzero(_largest(ids, known, group))
        winner = np.zeros(len(ids), dtype=np.int64)
        winner[group[top]] = top
        winner = winner[group]
        total = np.bincount(group, weights=size, minlength=len(ids)).astype(np.int64)[group]
        return pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(part[winner]), pa.array(ids[winner], mask=~known[winner]), pa.array(total)],
            _RESOLVED.names,
        )

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= HELD_BYTES:
            rows = pa.Table.from_batches(held)
            bucket = rows["bucket"].combine_chunks()
            # The last bucket may go on in the next batch; those before it are whole.
            last = pc.index(pc.equal(bucket, bucket[-1]), True).as_py()
            if last:
                yield settled(rows.slice(0, last))
            held = rows.slice(last).combine_chunks().to_batches()
            size = sum(b.nbytes for b in held) if last else 0
    if held:
        yield settled(pa.Table.from_batches(held))


def _lower_prefix(text: str, width: int) -> Column:
    """The first bytes of a binary column with A-Z in lower case."""
    # As Latin-1 every byte is one character, so no character is cut apart.
    head = F.decode(F.substring(text, 1, width), "ISO-8859-1")
    return F.encode(F.translate(head, string.ascii_uppercase, string.ascii_lowercase), "ISO-8859-1")


def _in_buckets(texts: DataFrame) -> DataFrame:
    """Add ``bucket``, leading bytes that no more text shares than a task should hold."""
    tasks = shuffle_partitions(texts)
    width, bucket = DIGIT, F.col("head")
    total = texts.agg(F.sum("bytes")).first()[0] or 0
    while True:
        # At most 2 * tasks prefixes can be as heavy as this, so they fit the driver.
        crowded = [
            r[0]
            for r in texts.groupBy(bucket.alias("bucket"))
            .agg(F.sum("bytes").alias("bytes"), F.max("bytes").alias("longest"), F.count(F.lit(1)).alias("n"))
            .filter((F.col("n") > 1) & (F.col("bytes") > total / (2 * tasks)) & (F.col("longest") > width))
            .filter(F.length("bucket") == width)
            .select("bucket")
            .collect()
        ]
        if not crowded:
            return texts.withColumn("bucket", bucket)
        width *= 4
        longer = _lower_prefix("text", width)
        bucket = F.when(bucket.isin([bytes(c) for c in crowded]), longer).otherwise(bucket)


def mark_exact_duplicates(docs: DataFrame) -> DataFrame:
    """All rows of ``docs`` plus ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when identical after lower-casing A-Z; a null text counts
    as empty.  Of equal texts the row with the largest ``doc_id`` is kept; a
    null id is smaller than any other, and of rows that repeat an id only one
    is kept.
    """
    row = packed(docs)
    found = StructType(
        [
            *row.schema.fields,
            StructField("part", LongType()),
            StructField("top", BooleanType()),
            StructField("part_size", LongType()),
            StructField("sha", StringType()),
        ]
    )
    folded = materialized(row.mapInArrow(_fold_batches, found), "exact-duplicates")
    text = F.coalesce(F.col("row.text"), F.lit(""))
    tops = folded.filter("top").select(
        F.col("row.doc_id").alias("doc_id"), "part", "part_size", text.cast("binary").alias("text")
    )
    tops = tops.withColumn("bytes", F.octet_length("text")).withColumn("head", _lower_prefix("text", DIGIT))
    bucketed = _in_buckets(tops).select("bucket", "doc_id", "part", "part_size", "text")
    resolved = (
        bucketed.repartition(shuffle_partitions(docs), "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_resolve, _RESOLVED)
    )
    return unpacked(
        folded.join(resolved, "part"),
        {
            "keep_id": F.col("keep_id"),
            "group_size": F.col("group_size"),
            "kept": F.col("top") & (F.col("part") == F.col("winner")),
            "text_sha256": F.col("sha"),
        },
    )


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays for every document, by equality of the whole text."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return mark_exact_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
