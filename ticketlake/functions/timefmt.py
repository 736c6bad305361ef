"""Time expressions for TIMESTAMP_NTZ columns holding UTC wall time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when end is earlier)."""
    return F.timestamp_diff("SECOND", _c(start), _c(end))


def hours_between(start: Column | str, end: Column | str) -> Column:
    return seconds_between(start, end).cast("double") / 3600.0


def ts_literal(value: str) -> Column:
    """A TIMESTAMP_NTZ literal from ``'YYYY-MM-DD HH:MM:SS'`` text."""
    return F.to_timestamp_ntz(F.lit(value))


def month_start(ts: Column) -> Column:
    return F.to_timestamp_ntz(F.trunc(F.to_date(ts), "month"))


def format_it(ts: Column | str) -> Column:
    """'dd/MM/yyyy, HH:mm' (24-hour, zero-padded); empty text for NULL."""
    return F.coalesce(F.date_format(_c(ts), "dd/MM/yyyy, HH:mm"), F.lit(""))
