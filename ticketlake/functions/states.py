"""States that pass along the rows of a group.

When each row turns one of a few states into another, what it does is a small
table from state to state, and the tables of neighbouring rows join into one.
So the state before every row follows from joining tables pairwise, in as many
steps as the logarithm of the rows, and a long group can be split: each piece
is one table to the pieces after it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from ticketlake.functions.chains import PIECE, Chains


def joined_tables(tables: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each row the table of all rows from ``first``, its group's first row, up to itself."""
    tables, row, back = tables.copy(), np.arange(len(tables)), 1
    while (rows := np.flatnonzero(row - back >= first)).size:
        tables[rows] = np.take_along_axis(tables[rows], tables[rows - back], axis=1)
        back *= 2
    return tables


def _piece_tables(batches: list[pa.RecordBatch], group: str, effect: str, tables: np.ndarray):
    """``(first, joined)`` of a partition's rows; rows of a piece of a group follow each other."""
    piece, key, does = (
        np.concatenate([np.asarray(b.column(c)) for b in batches]) for c in (PIECE, group, effect)
    )
    begins = np.append(True, (piece[1:] != piece[:-1]) | (key[1:] != key[:-1]))
    first = np.maximum.accumulate(np.where(begins, np.arange(len(key)), 0))
    return first, joined_tables(tables[does], first)


def with_state_before(chains: Chains, rows: DataFrame, tables: np.ndarray, effect: str, start: str, name: str) -> DataFrame:
    """Add ``name``, the number of the state before each row.

    ``tables[effect][state]`` is the state that a row with that effect makes of
    ``state``; ``start`` is the state before the group's first row.  ``rows`` come
    from ``chains.lay_out`` and are grouped by one whole-number column.  A task
    holds the rows of one partition.
    """
    (group,) = chains.by
    tables = tables.astype(np.int64)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if held := [b for b in batches if b.num_rows]:
            first, joined = _piece_tables(held, group, effect, tables)
            ends = np.flatnonzero(np.append(first[1:] != first[:-1], True))
            rows = pa.Table.from_batches(held).select([PIECE, group]).take(ends)
            yield from rows.append_column("table", pa.array(joined[ends].tolist(), pa.list_(pa.int64()))).combine_chunks().to_batches()

    def states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (held := [b for b in batches if b.num_rows]):
            return
        first, joined = _piece_tables(held, group, effect, tables)
        state = np.concatenate([np.asarray(b.column(start)) for b in held]).astype(np.int64)
        later = np.flatnonzero(first != np.arange(len(first)))
        state[later] = joined[later - 1, state[later]]
        at = 0
        for batch in held:
            found = pa.array(state[at : at + batch.num_rows], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, name])
            at += batch.num_rows

    def in_order(df: DataFrame) -> DataFrame:
        return df.repartition(PIECE, group).sortWithinPartitions(PIECE, group, *chains.order)

    # Only groups that lie in several partitions, at most one for each, hand states on.
    split = rows.groupBy(group).agg(F.min(PIECE).alias("_low"), F.max(PIECE).alias("_high"))
    split = split.filter("_low < _high").select(F.col(group).alias("_split"))
    parts = rows.select(PIECE, group, *chains.order, effect).join(F.broadcast(split), F.col(group) == F.col("_split"), "left_semi")
    pieces = in_order(parts).mapInArrow(whole, f"{PIECE} int, {group} long, table array<long>")
    # As many rows as a group has pieces.
    before = Window.partitionBy(group).orderBy(PIECE).rowsBetween(Window.unboundedPreceding, -1)
    entered = F.aggregate("_tables", F.col(start), lambda state, table: F.get(table, state.cast("int")).cast("int"))
    pieces = pieces.select(
        F.col(PIECE).alias("_at_piece"), F.col(group).alias("_of"), F.collect_list("table").over(before).alias("_tables")
    )
    same = (F.col(PIECE) == F.col("_at_piece")) & (F.col(group) == F.col("_of"))
    rows = rows.withColumn(start, F.col(start).cast("int")).join(F.broadcast(pieces), same, "left")
    rows = rows.withColumn(start, F.when(F.col("_tables").isNull(), F.col(start)).otherwise(entered))
    rows = rows.drop("_at_piece", "_of", "_tables")
    return in_order(rows).mapInArrow(states, StructType([*rows.schema.fields, StructField(name, IntegerType())]))
