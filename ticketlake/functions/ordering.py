"""Skew-safe positions within groups and over a whole table.

Lists in the service are shown in a fixed order (a requester's tickets newest
first, a ticket's conversation oldest first, ...), so many jobs expose a
1-based ``position``.  A plain ``row_number`` window puts each group into a
single task; one requester or one ticket holding a large share of the rows
would then run alone.  Here the rows are range-partitioned on the full sort
key, so a hot group is split across many partitions in order; each partition
numbers its own piece, and a small table of per-piece offsets (at most one
continuing group per partition, so bounded by the partition count) is
broadcast to stitch the pieces together.

The rows themselves are partitioned, written once and numbered where they
lie, so nothing is computed twice or joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.sources.storage import checkpoint_dir


# An ordering key is a column name, optionally with one of the directions
# below; a bare name sorts ascending with NULLs first, as Spark does.
OrderKey = str | tuple[str, str]

_DIRECTIONS = {
    "asc": lambda c: c.asc_nulls_first(),
    "asc_nulls_first": lambda c: c.asc_nulls_first(),
    "asc_nulls_last": lambda c: c.asc_nulls_last(),
    "desc": lambda c: c.desc_nulls_last(),
    "desc_nulls_last": lambda c: c.desc_nulls_last(),
    "desc_nulls_first": lambda c: c.desc_nulls_first(),
}


def _name(o: OrderKey) -> str:
    return o if isinstance(o, str) else o[0]


def _sort_expr(o: OrderKey) -> Column:
    if isinstance(o, str):
        return F.col(o).asc_nulls_first()
    return _DIRECTIONS[o[1]](F.col(o[0]))


def _num_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def with_position(
    df: DataFrame,
    row_id: str | Sequence[str],
    by: Sequence[str],
    order: Sequence[OrderKey],
    name: str = "position",
    kind: str = "int",
) -> DataFrame:
    """``df`` with a column ``name``: the 1-based position of each row within ``by``.

    ``row_id`` names the column (or columns) that identify a row uniquely and
    ends the order.  With ``by`` empty the position is global.
    """
    ids = [row_id] if isinstance(row_id, str) else list(row_id)
    order = [*order, *[i for i in ids if i not in map(_name, order)]]
    sort = [F.col(b).asc() for b in by] + [_sort_expr(o) for o in order]

    # One range exchange, materialised once, so every consumer below sees
    # the same partition boundaries (sampling is not repeatable across
    # separate exchanges).
    checkpoint_dir(df.sparkSession)
    ranged = (
        df.repartitionByRange(_num_partitions(df), *sort)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )

    local_w = Window.partitionBy("_pid", *by).orderBy(*[_sort_expr(o) for o in order])
    local = ranged.withColumn("_local", F.row_number().over(local_w))

    pieces = ranged.groupBy("_pid", *by).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        pieces.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .filter(F.col("_off") > 0)
        .select("_pid", *[F.col(b).alias(f"_by_{b}") for b in by], "_off")
        .withColumnRenamed("_pid", "_piece")
    )
    # Only the first group of a partition can continue from earlier
    # partitions, so ``offsets`` has fewer rows than there are partitions.
    same = F.col("_pid") == F.col("_piece")
    for b in by:
        same &= F.col(b).eqNullSafe(F.col(f"_by_{b}"))
    joined = local.join(F.broadcast(offsets), same, "left")
    return joined.select(*df.columns, (F.col("_local") + F.coalesce(F.col("_off"), F.lit(0))).cast(kind).alias(name))


def positions(
    df: DataFrame,
    row_id: str | Sequence[str],
    by: Sequence[str],
    order: Sequence[OrderKey],
    name: str = "position",
) -> DataFrame:
    """``(*row_id, name)`` of :func:`with_position`, as BIGINT, for numbers that become ids."""
    ids = [row_id] if isinstance(row_id, str) else list(row_id)
    needed = list(dict.fromkeys([*by, *ids, *map(_name, order)]))
    return with_position(df.select(*needed), ids, by, order, name, "long").select(*ids, name)
