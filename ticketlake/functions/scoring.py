"""Shared metric expressions: priority rank, percentage shares, bands, stars."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticketlake.sources import schemas


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def priority_rank(col: Column | str = "priority") -> Column:
    """4 for 'urgente', 3 'alta', 2 'media', 1 for anything else."""
    p = _c(col)
    return (
        F.when(p == "urgente", 4).when(p == "alta", 3).when(p == "media", 2).otherwise(1)
    ).cast("int")


def pct(part: Column | str, whole: Column | str) -> Column:
    """``Math.round(part / whole * 100)`` in doubles; 0 when ``whole`` is 0."""
    w = _c(whole).cast("double")
    return F.when(w == 0, F.lit(0).cast("long")).otherwise(
        F.floor(_c(part).cast("double") / w * 100.0 + 0.5)
    )


def bar(part: Column | str, peak: Column | str) -> Column:
    """Bar length scaled to ``max(peak, 1)``."""
    return F.floor(_c(part).cast("double") / F.greatest(_c(peak), F.lit(1)).cast("double") * 100.0 + 0.5)


def round1_of_ratio(total: Column | str, count: Column | str) -> Column:
    """``total / count`` rounded half up to one decimal, exactly.

    Integer arithmetic on the sum and count avoids binary ties such as 4.35;
    NULL when ``count`` is 0.
    """
    s = _c(total).cast("long")
    n = _c(count).cast("long")
    tenths = F.floor((s * 20 + n).cast("double") / (n * 2).cast("double"))
    return F.when(n > 0, tenths.cast("double") / 10.0)


def stars(mean: Column | str) -> Column:
    """Five booleans: element n (1..5) is ``n <= round(mean)``; NULL for NULL."""
    m = _c(mean)
    r = F.floor(m + 0.5)
    return F.when(m.isNotNull(), F.transform(F.sequence(F.lit(1), F.lit(5)), lambda n: n <= r))


def rate_band(rate: Column | str) -> Column:
    r = _c(rate)
    return F.when(r >= 75, "good").when(r >= 40, "normal").otherwise("critical")


def is_done(status: Column | str = "status") -> Column:
    return _c(status).isin(*schemas.DONE_STATUSES)


def is_active(status: Column | str = "status") -> Column:
    return _c(status).isin(*schemas.ACTIVE_STATUSES)


def not_done(status: Column | str = "status") -> Column:
    """Neither resolved nor closed; an out-of-domain status counts as not done."""
    return ~_c(status).isin(*schemas.DONE_STATUSES)


def count_if(cond: Column) -> Column:
    """Count of rows where ``cond`` holds, 0 on no match (BIGINT)."""
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")
