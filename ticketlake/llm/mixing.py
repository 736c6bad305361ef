"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order.  A document
finishes at the virtual time at which its source, served at a speed equal to
its target, has sent all words up to and including it.  Taking documents in
order of finish until the budget is spent serves all sources in proportion,
whatever the budget.  A queue starts over when a source has to give more than
it holds.

Neither a source nor the whole mix is ever sorted in one task: running totals
are taken over slices first, and only inside one slice over documents.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlake.llm.frames import materialized, packed, unpacked

#: Words are runs of anything but ASCII white space.
WORD = "[^\\x20\\x09-\\x0D]+"
#: Documents that a slice of a queue holds on average.
SLICE_ROWS = 2000


def source_targets(sources: DataFrame, weights: Sequence[float], budget: float, repeats: int) -> DataFrame:
    """Add ``target`` to ``(source, source_size)``: the words each source shall give.

    Sources in order of name, null last, take the ``weights`` in turn and
    share ``budget`` times all words.  No target exceeds ``repeats`` times its
    source; what is cut off goes to the others by weight.  One row per source
    is sorted here, no documents.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("_n") % len(weights) + 1).cast("int"))
    ranked = (
        sources.withColumn("_n", F.row_number().over(by_name) - 1)
        .withColumn("_weight", weight)
        .withColumn("_most", F.col("source_size") * F.lit(float(repeats)))
    )
    # Served together at one speed per weight, sources reach their limit in
    # this order; a source is limited if it does so before the budget is spent.
    fill = Window.orderBy(F.col("_most") / F.col("_weight"), "_n")
    before, after = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (
        F.sum("source_size").over(everything) * budget - F.coalesce(F.sum("_most").over(before), F.lit(0.0))
    ) / F.sum("_weight").over(after)
    leveled = ranked.withColumn("_level", level)
    free = F.when(F.col("_most") > F.col("_level") * F.col("_weight"), F.col("_level"))
    # The level at the first source that stays below its limit holds for all that follow.
    shared = leveled.withColumn("_shared", F.first(free, ignorenulls=True).over(fill.rowsBetween(Window.unboundedPreceding, 0)))
    return shared.select(
        "source",
        "source_size",
        F.coalesce(F.col("_shared") * F.col("_weight"), F.col("_most")).alias("target"),
    )


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), budget: float = 1.5, repeats: int = 2
) -> DataFrame:
    """All rows of ``docs`` plus ``size``, ``source_size``, ``target`` and ``taken``.

    ``size`` is the number of words (null text: 0) and ``taken`` how many of
    them the mix takes, repeats counted: always a whole number of times the
    size.  Null is a source of its own.  The shuffled order follows a hash of
    ``doc_id``, so reruns agree; rows that repeat an id are told apart by size,
    and if that is the same too, it doesn't matter which comes first.
    """
    # Texts are written once and never dealt out again; queueing is done with a few numbers per document.
    size = F.coalesce(F.regexp_count(F.col("row.text"), F.lit(WORD)), F.lit(0)).cast("long")
    rows = materialized(
        packed(docs).select("row", F.monotonically_increasing_id().alias("key"), size.alias("size")), "mixing-rows"
    )
    sized = rows.select(
        "key", "size", F.col("row.source").alias("source"), F.col("row.doc_id").alias("doc_id")
    ).withColumn("turn", F.xxhash64("doc_id"))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sources, weights, budget, repeats)

    # Leading bits of the turn cut every queue into slices that follow each other.
    count = rows.count()
    bits = (count // SLICE_ROWS).bit_length()
    part = F.shiftright("turn", 64 - bits) if bits else F.lit(0).cast("long")
    sliced = sized.withColumn("slice", part)
    in_queue = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (
        sliced.groupBy("source", "slice")
        .agg(F.sum("size").alias("words"))
        .withColumn("before", F.coalesce(F.sum("words").over(in_queue), F.lit(0)))
        .select(F.col("source").alias("_source"), F.col("slice").alias("_slice"), "before")
    )
    targets = targets.withColumnRenamed("source", "_target_source")
    slices = slices.join(targets, F.col("_source").eqNullSafe(F.col("_target_source"))).drop("_target_source")
    in_slice = (
        Window.partitionBy("source", "slice")
        .orderBy("turn", "doc_id", "size", "key")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    queued = (
        sliced.withColumn("within", F.sum("size").over(in_slice))
        .join(slices, F.col("source").eqNullSafe(F.col("_source")) & (F.col("slice") == F.col("_slice")))
        .withColumn("sent", F.col("before") + F.col("within"))
        .select("source", _place(F.col("turn"), F.col("doc_id")).alias("place"), "size", "source_size", "target", "sent")
    )
    queued = materialized(queued, "mixing-queues")
    words = targets.agg(F.sum("target")).first()[0] or 0.0
    last = _last_finish(queued, words, count, repeats)
    # Whatever a queue gives is its front, so the last place given tells for each text whether it is in.
    given = [F.max(F.when(_finish(i) <= F.lit(last), F.col("place"))).alias(f"last_{i}") for i in range(repeats)]
    fronts = queued.groupBy(F.col("source").alias("_source")).agg(
        F.first("source_size").alias("source_size"), F.first("target").alias("target"), *given
    )
    fronts = materialized(fronts, "mixing-fronts")
    place = _place(F.xxhash64("row.doc_id"), F.col("row.doc_id"))
    times = sum(F.when(place <= F.col(f"last_{i}"), 1).otherwise(0) for i in range(repeats))
    return unpacked(
        rows.join(fronts, F.col("row.source").eqNullSafe(F.col("_source"))),
        {
            "size": F.col("size"),
            "source_size": F.col("source_size"),
            "target": F.col("target"),
            "taken": F.col("size") * times,
        },
    )


def _place(turn: Column, doc_id: Column) -> Column:
    """Place of a document in the queue of its source."""
    return F.struct(turn.alias("turn"), doc_id.alias("doc_id"), "size", "key")


def _finish(turn: int) -> Column:
    """Virtual finish time of a document when its queue runs for the ``turn``-th time after the first."""
    return F.when(F.col("target") > 0, (F.col("sent") + F.col("source_size") * turn) / F.col("target"))


def _last_finish(queued: DataFrame, budget: float, rows: int, repeats: int) -> float:
    """Finish time of the last document taken before the budget is spent.

    Words are summed over short spans of virtual time first; only the span in
    which the budget runs out is looked at document by document.
    """
    copies = queued.select("size", F.explode(F.array(*[_finish(i) for i in range(repeats)])).alias("finish"))
    spans = max(1, rows // SLICE_ROWS)
    copies = copies.filter(F.col("finish").isNotNull()).withColumn("span", F.floor(F.col("finish") * spans))
    so_far = Window.orderBy("span").rowsBetween(Window.unboundedPreceding, 0)
    full = (
        copies.groupBy("span")
        .agg(F.sum("size").alias("words"))
        .withColumn("total", F.sum("words").over(so_far))
        .filter(F.col("total") > budget)
        .orderBy("span")
        .first()
    )
    if full is None:
        return math.inf
    before = full["total"] - full["words"]
    fits = (
        copies.filter(F.col("span") == full["span"])
        .withColumn("total", F.sum("size").over(Window.orderBy("finish")) + before)
        .filter(F.col("total") <= budget)
        .agg(F.max("finish"))
        .first()[0]
    )
    return math.nextafter(full["span"] / spans, -math.inf) if fits is None else fits


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")
