"""Looking back and ahead along the rows of a group, however long it is.

A window function brings every row of a group into one task.  Where one ticket
or account may hold a large share of all rows, these are cut in order into
pieces for many tasks.  Each task looks along its own rows; what the pieces
before or after have to say arrives in a small table with at most a few rows
for each partition.  All other groups stay whole and need no such table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.sources.storage import checkpoint_dir

PIECE = "_piece"
# The piece of a group that isn't cut.
WHOLE = -1


def _sorted(names: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in names]


class Chains:
    """Groups of rows, by the columns ``by``, each in ascending ``order``.

    ``order`` must tell the rows of a group apart, unless equal rows say the same.
    """

    def __init__(self, by: Sequence[str], order: Sequence[str]):
        self.by, self.order = list(by), list(order)

    def lay_out(self, df: DataFrame) -> DataFrame:
        """``df``, written once, with its frequent groups cut in order; ``_piece`` numbers the pieces.

        A group that could fill a partition is sure to be among the frequent
        ones.  All others are ``WHOLE`` and wait for the first look along them.
        """
        checkpoint_dir(df.sparkSession)
        parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        rows, group = df.checkpoint(), F.xxhash64(*self.by)
        # Finds every value with this share of the rows or more, and keeps as many counters as there are partitions.
        frequent = rows.select(group.alias("group")).stat.freqItems(["group"], max(1 / parts, 2e-4)).first()[0]
        cut = rows.filter(group.isin(frequent)).repartitionByRange(parts, *_sorted([*self.by, *self.order]))
        cut = cut.withColumn(PIECE, F.spark_partition_id()).checkpoint()
        # _cut() keeps all these rows.  Without it, the union can fail on what Spark knows of the columns' earlier names.
        return rows.filter(~group.isin(frequent)).withColumn(PIECE, F.lit(WHOLE)).unionByName(self._cut(cut))

    def in_pieces(self) -> Window:
        """The rows of a group that belong to one piece, in order."""
        return Window.partitionBy(PIECE, *self.by).orderBy(*_sorted(self.order))

    @staticmethod
    def _cut(rows: DataFrame) -> DataFrame:
        """The rows of groups that may go on in another piece."""
        return rows.filter(F.col(PIECE) != WHOLE)

    def _joined(self, rows: DataFrame, found: dict[str, Column], pieces: DataFrame, both) -> DataFrame:
        """Rows with what their own piece has ``found``, completed by the other ``pieces``."""
        some = F.lit(False)
        for n in found:
            some |= F.col(n).isNotNull()
        elsewhere = pieces.filter(some).select(
            *[F.col(c).alias(f"_of_{c}") for c in (PIECE, *self.by)], *[F.col(n).alias(f"_far_{n}") for n in found]
        )
        same = F.lit(True)
        for c in (PIECE, *self.by):
            same &= F.col(c).eqNullSafe(F.col(f"_of_{c}"))
        joined = rows.withColumns(found).join(F.broadcast(elsewhere), same, "left")
        return joined.select(*[c for c in rows.columns if c not in found], *[both(F.col(n), F.col(f"_far_{n}")).alias(n) for n in found])

    def look_back(self, rows: DataFrame, **values: Column) -> DataFrame:
        """Add, under each name, the latest value that is not null among the rows before."""
        earlier = self.in_pieces().rowsBetween(Window.unboundedPreceding, -1)
        place = F.struct(*self.order)
        pieces = self._cut(rows).groupBy(PIECE, *self.by).agg(
            *[F.max_by(v, F.when(v.isNotNull(), place)).alias(n) for n, v in values.items()]
        )
        over = Window.partitionBy(*self.by).orderBy(PIECE).rowsBetween(Window.unboundedPreceding, -1)
        pieces = pieces.select(PIECE, *self.by, *[F.last(n, True).over(over).alias(n) for n in values])
        found = {n: F.last(v, True).over(earlier) for n, v in values.items()}
        return self._joined(rows, found, pieces, F.coalesce)

    def look_ahead(self, rows: DataFrame, **values: Column) -> DataFrame:
        """Add, under each name, the first value that is not null among the rows after."""
        place = F.struct(*self.order)
        pieces = self._cut(rows).groupBy(PIECE, *self.by).agg(
            *[F.min_by(v, F.when(v.isNotNull(), place)).alias(n) for n, v in values.items()]
        )
        over = Window.partitionBy(*self.by).orderBy(PIECE).rowsBetween(1, Window.unboundedFollowing)
        pieces = pieces.select(PIECE, *self.by, *[F.first(n, True).over(over).alias(n) for n in values])
        # Unlike a frame up to the last row, this takes one pass, however long the piece is.
        found = {n: F.expr(f"lead(`{n}`) IGNORE NULLS").over(self.in_pieces()) for n in values}
        return self._joined(rows.withColumns(values), found, pieces, F.coalesce)

    def sum_up(self, rows: DataFrame, **values: Column) -> DataFrame:
        """Add, under each name, the sum of a value over the rows so far, the row itself included."""
        so_far = self.in_pieces().rowsBetween(Window.unboundedPreceding, Window.currentRow)
        pieces = self._cut(rows).groupBy(PIECE, *self.by).agg(*[F.sum(v).alias(n) for n, v in values.items()])
        over = Window.partitionBy(*self.by).orderBy(PIECE).rowsBetween(Window.unboundedPreceding, -1)
        pieces = pieces.select(PIECE, *self.by, *[F.sum(n).over(over).alias(n) for n in values])
        found = {n: F.sum(v).over(so_far) for n, v in values.items()}
        return self._joined(rows, found, pieces, lambda near, far: near + F.coalesce(far, F.lit(0)))
