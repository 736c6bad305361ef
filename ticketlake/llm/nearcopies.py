"""Near duplicates by weighted minhashing.

A text is the set of its five-word shingles, each weighing its count times a
damped inverse document frequency.  Improved consistent weighted sampling
draws samples of every text so that two texts draw the same one with a
probability equal to their weighted Jaccard similarity.  Texts that agree on
all samples of a band become candidates, and the similarity of candidates is
then computed from their whole texts.

Texts with the same shingles are folded into one first.  The others are sent to
where their candidates are and compared there, leaving out pairs that earlier
links join, so that what comes out grows with the texts and not with their
pairs.  Candidates that are too many for a task meet in pieces; the links found
in them join most near duplicates, and what they do not join meets again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.llm.arrays import LOWER, text_blocks, whole_runs, word_spans
from ticketlake.llm.components import connected_components
from ticketlake.llm.frames import materialized, packed, shuffle_partitions, unpacked

#: Words of a shingle, and the similarity from which texts are near duplicates.
SHINGLE, SIMILAR = 5, 0.8
#: Samples are grouped into bands; a pair at the threshold shares one with a chance of 99 %.
BANDS, BAND_SAMPLES = 10, 4
SAMPLES = BANDS * BAND_SAMPLES
#: Share of equal samples from which a pair is worth comparing exactly.
MAYBE = 0.55
#: Document frequencies are counted in this many hashed places, at any corpus size.
PLACE_BITS = 16
#: Bytes of candidates that are compared at a time, and what a text counts beside its own.
PIECE_BYTES, ROW_BYTES = 4 << 20, 1 << 10
#: Words that are hashed at a time.
WORDS = 1 << 17

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_ID_BITS = np.uint64(40)


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of every word, ignoring the case of ASCII letters; many words at a time."""
    words = np.empty(len(starts), np.uint64)
    for i in range(0, len(starts), WORDS):
        begin = starts[i]
        start, end = starts[i : i + WORDS] - begin, ends[i : i + WORDS] - begin
        # Every byte counts by its place within its word.
        place = np.arange(end[-1]) - np.repeat(start, np.diff(start, append=end[-1]))
        longest = int((end - start).max())
        powers = np.cumprod(np.full(longest + 1, _ODD))
        total = np.zeros(end[-1] + 1, np.uint64)
        np.cumsum((LOWER[data[begin : begin + end[-1]]] + np.uint64(1)) * powers[np.minimum(place, longest)], out=total[1:])
        words[i : i + WORDS] = total[end] - total[start]
    return (words ^ (words >> np.uint64(31))) * _ODD


def _shingles(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(document, shingle, count)`` of a block, sorted; shingles are 40-bit hashes.

    A text with fewer than five words is one shingle; one without words has none.
    """
    starts, ends, first = word_spans(data, at)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    word = _word_hashes(data, starts, ends)
    words = np.diff(first)
    count = np.where(words > 0, np.maximum(words - SHINGLE + 1, 1), 0)
    doc = np.repeat(np.arange(len(words)), count)
    begin = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count) + first[doc]
    mixed = np.zeros(len(doc), np.uint64)
    for i in range(SHINGLE):
        place = begin + i
        here = place < first[doc + 1]
        mixed = mixed * np.uint64(0x100000001B3) + np.where(here, word[np.minimum(place, len(word) - 1)], np.uint64(i))
        mixed ^= mixed >> np.uint64(29)
    keys = (doc.astype(np.uint64) << _ID_BITS) | ((mixed * _ODD) >> (np.uint64(64) - _ID_BITS))
    keys.sort()
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    counts = np.diff(np.append(new, len(keys)))
    keys = keys[new]
    return (keys >> _ID_BITS).astype(np.int64), keys & np.uint64((1 << 40) - 1), counts


def _place(shingle: np.ndarray) -> np.ndarray:
    return (shingle & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)


def shingle_weights(texts: DataFrame) -> np.ndarray:
    """Weight of a shingle by its hashed place, between 1 and 1.25.

    Every text of the corpus is counted.  Each task adds up its own texts and
    sends fixed slices of the table; the damping keeps text that has very many
    copies from weighing next to nothing in its own comparison.
    """
    slices = 64

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, docs = np.zeros(1 << PLACE_BITS, np.int64), 0
        for batch in batches:
            for data, at in text_blocks(batch.column(0)):
                found += np.bincount(_place(_shingles(data, at)[1]), minlength=len(found))
                docs += len(at) - 1
        if docs:
            parts = pa.array(list(found.reshape(slices, -1)), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(slices)), parts, pa.array([docs] + [0] * (slices - 1))], ["slice", "counts", "docs"]
            )

    def add(tables: pa.Table) -> pa.Table:
        total = np.add.reduce([np.asarray(c.values) for c in tables["counts"]])
        docs = sum(tables["docs"].to_pylist())
        return pa.table({"slice": tables["slice"][:1], "counts": pa.array([total], pa.list_(pa.int64())), "docs": [docs]})

    schema = "slice long, counts array<long>, docs long"
    rows = texts.mapInArrow(count, schema).groupBy("slice").applyInArrow(add, schema).orderBy("slice").collect()
    if not rows:
        return np.ones(1 << PLACE_BITS, np.float32)
    found, docs = np.concatenate([r["counts"] for r in rows]), sum(r["docs"] for r in rows)
    rarity = np.log1p(docs / np.maximum(found, 1))
    return (1 + 0.25 * rarity / rarity.max()).astype(np.float32)


@lru_cache(maxsize=1)
def _draws() -> tuple[np.ndarray, ...]:
    """Random values of the sampling scheme: two gamma(2, 1) variables and a uniform one."""
    rng = np.random.default_rng(11)
    size = 1 << 16
    r, c = rng.gamma(2, 1, size).astype(np.float32), rng.gamma(2, 1, size)
    return r, (1 / r).astype(np.float32), np.log(c).astype(np.float32), rng.random(size, dtype=np.float32)


def weighted_samples(doc: np.ndarray, shingle: np.ndarray, weight: np.ndarray, docs: int) -> np.ndarray:
    """``SAMPLES`` 32-bit samples of each text; zeros for a text without shingles."""
    samples = np.zeros((docs, SAMPLES), np.uint32)
    if not len(doc):
        return samples
    start = np.flatnonzero(np.concatenate([[True], doc[1:] != doc[:-1]]))
    length = np.diff(np.append(start, len(doc)))
    r_of, inverse_of, c_of, shift_of = _draws()
    log_weight = np.log(weight).astype(np.float32)
    for k in range(SAMPLES):
        mixed = (shingle + np.uint64(k + 1)) * np.uint64((0xD1342543DE82EF95 + 2 * 0x632BE59BD9B4E019 * k) % (1 << 64))
        draw = (mixed >> np.uint64(48)).astype(np.intp)
        r, shift = r_of[draw], shift_of[draw]
        level = np.floor(log_weight * inverse_of[draw] + shift)
        value = c_of[draw] - r * (level - shift + 1)
        least = np.minimum.reduceat(value, start)
        hits = np.flatnonzero(value == np.repeat(least, length))
        first = hits[np.searchsorted(hits, start)]
        drawn = (shingle[first] * _ODD) ^ (level[first].astype(np.int64).astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
        samples[doc[start], k] = (drawn >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    return samples


def _sketches(texts: DataFrame, weights: np.ndarray) -> DataFrame:
    """``(key, samples, content, bands, load)`` of every text that has a word.

    ``content`` is a hash of all shingles and their counts, ``load`` the bytes
    that the text takes in a comparison.
    """
    shared = texts.sparkSession.sparkContext.broadcast(weights)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, done = np.asarray(batch.column(0)), 0
            for data, at in text_blocks(batch.column(1)):
                doc, shingle, count = _shingles(data, at)
                samples = weighted_samples(doc, shingle, count * shared.value[_place(shingle)], len(at) - 1)
                some = np.flatnonzero(samples[:, 0])
                mixed = (shingle + np.uint64(1)) * _ODD
                mixed = (mixed ^ (mixed >> np.uint64(29))) * (2 * count.astype(np.uint64) + np.uint64(1)) * _BACK
                mixed ^= mixed >> np.uint64(32)
                content = np.add.reduceat(mixed, np.searchsorted(doc, some)) if len(some) else mixed
                parts = samples[some].reshape(len(some), BANDS, BAND_SAMPLES).astype(np.uint64)
                bands = np.zeros((len(some), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
                for i in range(BAND_SAMPLES):
                    bands = (bands ^ parts[:, :, i]) * _ODD
                    bands ^= bands >> np.uint64(32)
                lists = pa.ListArray.from_arrays(
                    np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.reshape(-1).view(np.int64)
                )
                raw = [s.tobytes() for s in samples[some]]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys[done + some]),
                        pa.array(raw, pa.binary()),
                        pa.array(content.view(np.int64)),
                        lists,
                        pa.array(np.diff(at)[some] + ROW_BYTES),
                    ],
                    ["key", "samples", "content", "bands", "load"],
                )
                done += len(at) - 1

    return texts.mapInArrow(sketch, "key long, samples binary, content long, bands array<long>, load long")


def _meeting_places(sketches: DataFrame) -> DataFrame:
    """``(key, place)``: texts that agree on a band share a place.

    A place is the smallest key of a bucket.  Near duplicates mostly have the
    same one in all their buckets, so few texts go to more than a few places.
    """
    banded = sketches.select("key", F.explode("bands").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.min("key").alias("place"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    return banded.join(shared, "bucket").select("key", "place").distinct()


def _joining_pairs(
    texts: pa.ChunkedArray, samples: np.ndarray, group: np.ndarray, side: np.ndarray, edges: np.ndarray, weights: np.ndarray
) -> tuple[list[int], list[int]]:
    """Pairs of near duplicates that join all rows which belong together between two ``edges``.

    Rows of one ``group`` are joined already.  Rows of the same ``side`` are
    not compared with each other, except on side 0.
    """
    doc, shingle, amount, done = [], [], [], 0
    for data, at in text_blocks(texts):
        owner, found, count = _shingles(data, at)
        doc.append(owner + done)
        shingle.append(found)
        amount.append(count * weights[_place(found)].astype(np.float64))
        done += len(at) - 1
    doc, amount = np.concatenate(doc), np.concatenate(amount)
    different, shingle = np.unique(np.concatenate(shingle), return_inverse=True)
    first = np.searchsorted(doc, np.arange(len(samples) + 1))
    total = np.bincount(doc, weights=amount, minlength=len(samples))
    group, own, a, b = group.copy(), np.zeros(len(different)), [], []
    for start, end in zip(edges, edges[1:]):
        for i in range(start, end - 1):
            apart = group[i + 1 : end] != group[i]
            if side[i]:
                apart &= side[i + 1 : end] != side[i]
            others = i + 1 + np.flatnonzero(apart)
            others = others[(samples[others] == samples[i]).sum(axis=1) >= MAYBE * SAMPLES]
            if not len(others):
                continue
            mine = slice(first[i], first[i + 1])
            own[shingle[mine]] = amount[mine]
            length = first[others + 1] - first[others]
            begin = np.cumsum(length) - length
            at = np.arange(length.sum()) + np.repeat(first[others] - begin, length)
            common = np.add.reduceat(np.minimum(own[shingle[at]], amount[at]), begin)
            own[shingle[mine]] = 0
            alike = others[common / (total[i] + total[others] - common) >= SIMILAR]
            # One link joins a whole group.
            joined, one = np.unique(group[alike], return_index=True)
            a += [i] * len(one)
            b += alike[one].tolist()
            here = group[start:end]
            here[np.isin(here, joined)] = group[i]
    return a, b


def _links(met: DataFrame, sketches: DataFrame, texts: DataFrame, weights: np.ndarray) -> DataFrame:
    """Links ``(a, b)`` among the rows of each meeting of ``met(meeting, key, component, side)``.

    Whole texts are compared where they meet; only links leave the task, fewer
    than a meeting has rows.
    """
    shared = texts.sparkSession.sparkContext.broadcast(weights)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_runs(batches, "meeting", 1):
            meeting = np.asarray(rows["meeting"])
            edges = np.flatnonzero(np.concatenate([[True], meeting[1:] != meeting[:-1], [True]]))
            load = np.concatenate([[0], np.cumsum(np.asarray(rows["load"]))])[edges]
            done = 0
            while done < len(edges) - 1:
                # Small meetings are read together.
                last = max(done + 1, int(np.searchsorted(load, load[done] + PIECE_BYTES, "right")) - 1)
                part, inner = rows.slice(edges[done], edges[last] - edges[done]), edges[done : last + 1] - edges[done]
                samples = np.frombuffer(b"".join(part["samples"].to_pylist()), np.uint32).reshape(-1, SAMPLES)
                keys, group, side = (np.asarray(part[c]) for c in ("key", "component", "side"))
                a, b = _joining_pairs(part["text"], samples, group, side, inner, shared.value)
                yield pa.RecordBatch.from_arrays([pa.array(keys[a], pa.int64()), pa.array(keys[b], pa.int64())], ["a", "b"])
                done = last

    rows = met.join(sketches.select("key", "samples", "load"), "key").join(texts, "key")
    rows = rows.select("meeting", "key", "component", "side", "load", "samples", "text")
    rows = rows.repartition(shuffle_partitions(texts), "meeting").sortWithinPartitions("meeting")
    return rows.mapInArrow(compare, "a long, b long")


def _pieces(load: Column) -> Column:
    return F.ceil(load / PIECE_BYTES).cast("int")


def _first_meetings(places: DataFrame, sizes: DataFrame) -> DataFrame:
    """Texts of a place meet in pieces that fit a task; the text that names the place is in all of them."""
    dealt = F.array(F.pmod(F.xxhash64("key"), F.col("pieces")).cast("int"))
    dealt = F.when(F.col("key") == F.col("place"), F.sequence(F.lit(0), F.col("pieces") - 1)).otherwise(dealt)
    rows = places.join(sizes, "place").select("key", "place", F.explode(dealt).alias("piece"))
    return rows.select(
        F.xxhash64("place", "piece").alias("meeting"), "key", F.col("key").alias("component"), F.lit(0).alias("side")
    )


def _later_meetings(places: DataFrame, groups: DataFrame) -> DataFrame:
    """Meetings of all texts of a place that lie in different groups.

    Texts are dealt into blocks, and blocks meet each other.  A group that
    fills blocks has its own, which need not meet.
    """
    grouped = places.join(groups.withColumnRenamed("id", "key"), "key", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "key"))
    parts = grouped.groupBy("place", "component").agg(F.sum("load").alias("size"))
    large = F.col("size") >= PIECE_BYTES
    mixed = parts.groupBy("place").agg(
        F.count(F.lit(1)).alias("groups"), F.coalesce(F.sum(F.when(~large, F.col("size"))), F.lit(0)).alias("rest")
    )
    # The blocks of a part: its own if it is large, else those that small parts share.
    dealt = parts.join(mixed.filter("groups > 1"), "place").select(
        "place",
        "component",
        F.when(large, F.col("component")).otherwise(F.lit(-1)).alias("owner"),
        _pieces(F.when(large, F.col("size")).otherwise(F.col("rest"))).alias("blocks"),
    )
    block = F.struct("owner", F.pmod(F.xxhash64("key"), F.col("blocks")).alias("part"))
    rows = grouped.join(dealt, ["place", "component"]).select("key", "place", "component", block.alias("block"))
    rows = materialized(rows, "near-copies-blocks")
    blocks = rows.select("place", "block").distinct()
    meetings = (
        blocks.join(blocks.select("place", F.col("block").alias("other")), "place")
        .filter("block.owner = -1 or block.owner != other.owner")
        .select(
            "place",
            "block",
            F.xxhash64("place", F.least("block", "other"), F.greatest("block", "other")).alias("meeting"),
            F.when(F.col("block") == F.col("other"), 0).when(F.col("block") < F.col("other"), 1).otherwise(2).alias("side"),
        )
    )
    return rows.join(meetings, ["place", "block"]).select("meeting", "key", "component", "side")


def _near_groups(texts: DataFrame) -> DataFrame:
    """``(id, component)`` of every row of ``texts(key, text)`` that has a near duplicate."""
    weights = shingle_weights(texts.select("text"))
    sketches = materialized(_sketches(texts, weights), "near-copies-sketches")
    same = sketches.groupBy("content", "samples").agg(F.min("key").alias("b"))
    same = materialized(sketches.join(same, ["content", "samples"]).select(F.col("key").alias("a"), "b"), "near-copies-same")
    copies = same.filter("a != b")
    sketches = sketches.join(copies.select(F.col("a").alias("key")), "key", "left_anti")
    places = materialized(_meeting_places(sketches), "near-copies-places")
    sizes = places.join(sketches.select("key", "load"), "key").groupBy("place").agg(_pieces(F.sum("load")).alias("pieces"))
    sizes = materialized(sizes, "near-copies-sizes")
    met = materialized(_first_meetings(places, sizes), "near-copies-meetings")
    links = materialized(_links(met, sketches, texts, weights), "near-copies-links")
    cut = sizes.filter("pieces > 1").select("place")
    if not cut.isEmpty():
        # Texts of different pieces have only met through the one that names their place.
        places = places.join(cut, "place").join(sketches.select("key", "load"), "key")
        met = materialized(_later_meetings(places, connected_components(links)), "near-copies-meetings")
        links = links.unionByName(materialized(_links(met, sketches, texts, weights), "near-copies-links"))
    return connected_components(links.unionByName(copies))


def mark_near_duplicates(docs: DataFrame) -> DataFrame:
    """All rows of ``docs`` plus ``group_id``, ``group_rows`` and ``kept``.

    Near duplicates have a weighted Jaccard similarity of at least 0.8 over
    five-word shingles; groups are linked by them.  ``group_id`` is the
    smallest ``doc_id`` of a group, and the first row with it is kept.  Texts
    that are null or have no word are near duplicates of nothing.
    """
    rows = materialized(packed(docs).withColumn("key", F.monotonically_increasing_id()), "near-copies-rows")
    texts = rows.select("key", F.col("row.text").alias("text"))
    groups = _near_groups(texts).withColumnRenamed("id", "key")
    ids = groups.join(rows.select("key", F.col("row.doc_id").alias("doc_id")), "key")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))
    heads = ids.groupBy("component").agg(first.alias("head"), F.count(F.lit(1)).alias("group_rows"))
    members = groups.join(heads, "component").select("key", "head", "group_rows")
    return unpacked(
        rows.join(members, "key", "left"),
        {
            "group_id": F.when(F.col("head").isNull(), F.col("row.doc_id")).otherwise(F.col("head.doc_id")),
            "group_rows": F.coalesce("group_rows", F.lit(1)),
            "kept": F.coalesce(F.col("head.key") == F.col("key"), F.lit(True)),
        },
    )


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near duplicates of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return mark_near_duplicates(docs).select("doc_id", "group_id", "group_rows", "kept")
