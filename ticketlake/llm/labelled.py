"""Bounded training samples for the text classifiers."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int) -> Column:
    """Stable fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def slices(text: str, count: int, size: int) -> Column:
    """``count`` evenly spread slices of ``size`` characters, one to a line; shorter texts stay whole."""
    room = F.length(text) - size
    spread = F.transform(
        F.sequence(F.lit(0), F.lit(count - 1)),
        lambda i: F.substring(F.col(text), (i * room / (count - 1)).cast("int") + 1, F.lit(size)),
    )
    return F.when(F.length(text) <= count * size, F.col(text)).otherwise(F.array_join(spread, "\n"))


def training_sample(
    docs: DataFrame, labels: DataFrame, label: str, usable: Column, per_class: int, text: Column | None = None
) -> pd.DataFrame:
    """``(text, label, weight)`` of at most ``per_class`` documents of each class.

    ``labels`` holds ``doc_id`` and ``label``; ``usable`` chooses the rows of
    it that may be learned from.  Documents labelled both ways are left out.
    The choice follows a hash of the id, so it is the same on every run, and
    it is bounded, so it fits the driver at any corpus size.  Texts travel
    only for the chosen ids; ``text`` says what of them (by default, all).  ``weight`` is how many labelled documents a row
    stands for, so a classifier can learn how frequent each class is.
    """
    known = (
        labels.filter(usable & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("_other"))
        .filter(F.col("label") == F.col("_other"))
        .select("doc_id", "label", F.xxhash64("doc_id").alias("_turn"))
    )
    counts = known.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    # One row of counts for each class goes to every task, so that a frequent class stays spread.
    # Twice as many rows as needed pass by the place of their hash, so only few are left to rank.
    place = F.col("_turn") / F.lit(2.0**64) + 0.5
    few = known.join(F.broadcast(counts), "label").filter(place * F.col("size") <= 2 * per_class + 50)
    turn = F.row_number().over(Window.partitionBy("label").orderBy("_turn", "doc_id"))
    chosen = few.withColumn("_nth", turn).filter(F.col("_nth") <= per_class).select("doc_id", "label", "size")
    # At most per_class ids of each class: small enough to send to every task.
    rows = (
        docs.select("doc_id", "text")
        .filter(F.length("text") > 0)
        .join(F.broadcast(chosen), "doc_id")
        .select("doc_id", (F.col("text") if text is None else text).alias("text"), "label", "size")
        .toPandas()
    )
    rows = rows.sort_values(["doc_id", "text"]).drop_duplicates("doc_id", ignore_index=True)
    rows["weight"] = rows["size"] / rows.groupby("label")["label"].transform("size")
    return rows[["text", "label", "weight"]]
