"""Links between embedding vectors by nearest-neighbour descent.

A first neighbour graph comes from random hyperplanes: vectors on the same
side of all planes lie close together, and each is compared with the vectors
of its block.  Vectors that links connect within a block stay connected,
however full their lists are, and such a group also keeps its best neighbours
outside.  The graph is then refined: neighbours of neighbours that no link
connects yet are compared, until a round finds no new link.  A sample of
vectors, compared with all others, audits how many links are known; as long as
too few are, more planes are drawn.

A neighbour list has room for a few entries.  Where a list is full of links
there may be more, so it is enlarged to everything that the links connect,
and that is compared block by block to count each vector's links exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.llm.arrays import whole_runs
from ticketlake.llm.components import connected_components
from ticketlake.llm.frames import materialized, shuffle_partitions

#: Cosine from which vectors are linked, and from which they are neighbours.
LINKED, NEAR = 0.93, 0.7
#: Entries of a neighbour list.
NEIGHBOURS = 8
#: Vectors of a block.
BLOCK = 512
#: Sets of planes drawn at a time.
FORESTS = 6
#: Vectors of the audit, and the share of their links that must be known.
AUDITED, RECALL = 200, 0.99


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Unit vectors, in double precision, of a column of lists of one length."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    found = np.asarray(column.flatten()).astype(np.float64).reshape(len(column), -1)
    # Dividing by the largest part first keeps the squares in range.
    found /= np.abs(found).max(axis=1, keepdims=True)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def _comparable(vectors: DataFrame) -> DataFrame:
    """``(id, kind, embedding)`` of usable vectors; only vectors of a kind are compared."""
    part = F.col("embedding")
    sound = (
        F.col("label").isNotNull()
        & (F.size(part) > 0)
        & F.forall(part, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(part, lambda x: x != 0)
    )
    kind = F.concat_ws("/", F.col("label").cast("string"), F.size(part).cast("string"))
    return vectors.filter(sound).select("id", kind.alias("kind"), "embedding")


def _group_edges(cosine: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges that connect all linked vectors of a block, and those to the best neighbours of each full group."""
    linked, unseen = cosine >= LINKED, np.ones(len(cosine), dtype=bool)
    a, b = [], []
    for root in np.flatnonzero(linked.any(axis=1)):
        if not unseen[root]:
            continue
        unseen[root], group = False, [root]
        for member in group:
            new = np.flatnonzero(linked[member] & unseen)
            unseen[new] = False
            group += new.tolist()
            a += [member] * len(new)
            b += new.tolist()
        if len(group) > NEIGHBOURS:
            # The lists of such a group may hold nothing but its own members.
            outside = cosine[group]
            outside[:, group] = -1
            nearest = np.argsort(-outside.max(axis=0))[:NEIGHBOURS]
            a += np.array(group)[outside[:, nearest].argmax(axis=0)].tolist()
            b += nearest.tolist()
    return np.array(a, dtype=np.int64), np.array(b, dtype=np.int64)


def _first_neighbours(vectors: DataFrame, planes: int, seed: int) -> DataFrame:
    """Neighbours ``(a, b, cosine)`` within blocks of vectors on the same side of random planes."""

    def sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.asarray(batch.column(2).value_lengths())
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                unit = _matrix(part.column(2))
                for forest in range(FORESTS):
                    normal = np.random.default_rng([seed, forest, int(length)]).normal(size=(int(length), planes))
                    side = (unit @ normal > 0) @ (1 << np.arange(planes, dtype=np.int64))
                    yield pa.RecordBatch.from_arrays(
                        [*part.columns, pa.array([forest] * len(unit), pa.int32()), pa.array(side, pa.int64())],
                        ["id", "kind", "embedding", "forest", "side"],
                    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group = np.asarray(batch.column(3).cast(pa.int64())), np.asarray(batch.column(1).dictionary_encode().indices)
            change = np.flatnonzero((np.diff(group[0]) != 0) | (np.diff(group[1]) != 0)) + 1
            for start, end in zip([0, *change], [*change, batch.num_rows]):
                for first in range(start, end, BLOCK):
                    # Blocks overlap by half, so that their borders part no neighbours.
                    rows = batch.slice(first, min(end, first + BLOCK + BLOCK // 2) - first)
                    unit, ids = _matrix(rows.column(2)), np.asarray(rows.column(0))
                    cosine = unit @ unit.T
                    np.fill_diagonal(cosine, -1)
                    most = min(NEIGHBOURS, len(ids) - 1)
                    if most < 1:
                        continue
                    best = np.argpartition(-cosine, most - 1, axis=1)[:, :most]
                    value = np.take_along_axis(cosine, best, axis=1)
                    a, b = np.nonzero(value >= NEAR)
                    more_a, more_b = _group_edges(cosine)
                    a, b = np.concatenate([a, more_a]), np.concatenate([best[a, b], more_b])
                    a, b = a[cosine[a, b] >= NEAR], b[cosine[a, b] >= NEAR]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[a]), pa.array(ids[b]), pa.array(cosine[a, b])], ["a", "b", "cosine"]
                    )

    drawn = vectors.mapInArrow(sides, "id long, kind string, embedding array<float>, forest int, side long")
    order = ["forest", "kind", "side", "turn"]
    spread = drawn.withColumn("turn", F.xxhash64("id", F.lit(seed))).repartitionByRange(shuffle_partitions(vectors), *order)
    spread = spread.sortWithinPartitions(*order).drop("turn")
    return spread.mapInArrow(compare, "a long, b long, cosine double")


def _cosines(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """``(a, b, cosine)`` of pairs of comparable vectors."""
    left = vectors.select(F.col("id").alias("a"), F.col("kind").alias("_kind"), F.col("embedding").alias("left"))
    right = vectors.select(F.col("id").alias("b"), "kind", F.col("embedding").alias("right"))
    both = pairs.join(left, "a").join(right, "b").filter("kind = _kind").select("a", "b", "left", "right", F.size("left").alias("n"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.asarray(batch.column(4))
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                cosine = np.einsum("ij,ij->i", _matrix(part.column(2)), _matrix(part.column(3)))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(cosine)], ["a", "b", "cosine"])

    return both.mapInArrow(compare, "a long, b long, cosine double")


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"), "cosine")).distinct()


def _refined(edges: DataFrame, vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Neighbours and components once comparing neighbours of neighbours finds no new link."""
    while True:
        parts = connected_components(edges.filter(F.col("cosine") >= LINKED))
        # What links connect already is compared in full later; only steps to other components are news.
        where = parts.withColumnRenamed("id", "a")
        near = edges.join(where, "a", "left").withColumn("from", F.coalesce("component", "a")).drop("component")
        hop = near.select("a", "b", "from")
        onward = near.select(F.col("a").alias("b"), F.col("b").alias("c"))
        target = parts.select(F.col("id").alias("c"), "component")
        steps = (
            hop.join(onward, "b")
            .filter("a < c")
            .join(target, "c", "left")
            .filter(F.col("from") != F.coalesce("component", "c"))
            .select("a", F.col("c").alias("b"))
            .distinct()
            .join(edges.select("a", "b"), ["a", "b"], "left_anti")
        )
        found = materialized(_cosines(steps, vectors).filter(F.col("cosine") >= NEAR), "neighbours-steps")
        if found.filter(F.col("cosine") >= LINKED).isEmpty():
            return edges, parts
        edges = materialized(_both_ways(edges.unionByName(found)), "neighbours-graph")


def _recall(vectors: DataFrame, parts: DataFrame) -> float:
    """Share of the links of sampled vectors, found by comparing them with all, that lie within components."""
    sample = vectors.orderBy(F.xxhash64("id", F.lit(5)), "id").limit(AUDITED).toPandas()
    shared = vectors.sparkSession.sparkContext.broadcast(
        {k: (g["id"].to_numpy(), _matrix(pa.array(list(g["embedding"])))) for k, g in sample.groupby("kind")}
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds = np.asarray(batch.column(1).to_pylist())
            for kind in set(kinds) & set(shared.value):
                part, (ids, unit) = batch.filter(pa.array(kinds == kind)), shared.value[kind]
                own = np.asarray(part.column(0))
                row, other = np.nonzero((_matrix(part.column(2)) @ unit.T >= LINKED) & (own[:, None] != ids))
                yield pa.RecordBatch.from_arrays([pa.array(own[row]), pa.array(ids[other])], ["a", "b"])

    true = vectors.mapInArrow(compare, "a long, b long")
    place = lambda end: parts.select(F.col("id").alias(end), F.col("component").alias(f"{end}_part"))
    placed = true.join(place("a"), "a", "left").join(place("b"), "b", "left")
    total, known = placed.agg(F.count(F.lit(1)), F.count_if(F.col("a_part") == F.col("b_part"))).first()
    return known / total if total else 1.0


def _link_counts(vectors: DataFrame, parts: DataFrame) -> DataFrame:
    """``(id, n_links)`` within every component, compared block against block.

    A component of n vectors sends each of them to n / 512 blocks, and only
    counts come back.
    """
    sizes = parts.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    placed = vectors.join(parts, "id").join(sizes, "component")
    mine = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    spread = (
        placed.withColumn("mine", mine)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            F.xxhash64("component", F.least("mine", "other"), F.greatest("mine", "other")).alias("pair"),
            "id",
            (F.col("mine") <= F.col("other")).alias("first"),
            (F.col("mine") >= F.col("other")).alias("second"),
            "embedding",
        )
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_runs(batches, "pair", 4 * BLOCK):
            pair = np.asarray(rows["pair"])
            edges = np.flatnonzero(np.concatenate([[True], pair[1:] != pair[:-1], [True]]))
            ids, links = np.asarray(rows["id"]), np.zeros(len(pair), np.int64)
            first, second = np.asarray(rows["first"]), np.asarray(rows["second"])
            for start, end in zip(edges, edges[1:]):
                unit = _matrix(rows["embedding"].slice(start, end - start))
                x, y = np.flatnonzero(first[start:end]), np.flatnonzero(second[start:end])
                linked = unit[x] @ unit[y].T >= LINKED
                linked &= ids[start + x][:, None] != ids[start + y]
                links[start + x] += linked.sum(axis=1)
                if len(x) + len(y) == end - start:
                    links[start + y] += linked.sum(axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links)], ["id", "n"])

    ordered = spread.repartition(shuffle_partitions(vectors), "pair").sortWithinPartitions("pair")
    return ordered.mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n_links"))


def link_vectors(vectors: DataFrame) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` of every id in ``vectors(vec_id, embedding, label)``.

    Vectors are linked if their labels are equal and their cosine is at least
    0.93.  Those without a label, or with a null, zero or non-finite
    embedding, link with nothing.  Rows that repeat an id count as one vector,
    the smallest by label and embedding; rows without an id have no result.
    """
    rows = (
        vectors.filter(F.col("vec_id").isNotNull())
        .groupBy(F.col("vec_id").alias("id"))
        .agg(F.min(F.struct("label", F.col("embedding").cast("array<float>").alias("embedding"))).alias("v"))
        .select("id", "v.label", "v.embedding")
    )
    usable = materialized(_comparable(rows), "neighbours-vectors")
    planes = max(1, int(usable.count() // BLOCK).bit_length())
    edges = None
    for draw in count():
        fresh = _first_neighbours(usable, planes, draw)
        edges = materialized(_both_ways(fresh if edges is None else edges.unionByName(fresh)), "neighbours-graph")
        edges, parts = _refined(edges, usable)
        if _recall(usable, parts) >= RECALL:
            break
    counts = _link_counts(usable, parts)
    everything = vectors.filter(F.col("vec_id").isNotNull()).select(F.col("vec_id").alias("id")).distinct()
    found = everything.join(parts, "id", "left").join(counts, "id", "left")
    component = F.coalesce("component", "id")
    return found.select(
        F.col("id").alias("vec_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (F.col("id") == component).alias("kept"),
    )


def embedding_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all embeddings."""
    return link_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
