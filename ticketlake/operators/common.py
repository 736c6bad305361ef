"""Small shared building blocks for the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.sources import schemas


def agents(users: DataFrame) -> DataFrame:
    """Users whose role is exactly 'operatore'."""
    return users.filter(F.col("role") == schemas.AGENT_ROLE)


def staff(users: DataFrame) -> DataFrame:
    """Users whose role is exactly 'operatore' or 'admin'."""
    return users.filter(F.col("role").isin(*schemas.STAFF_ROLES))


def non_admins(users: DataFrame) -> DataFrame:
    return users.filter(F.col("role") != schemas.ADMIN_ROLE)


def names(users: DataFrame, id_as: str, name_as: str) -> DataFrame:
    """``(id, name)`` of every user, renamed for a join."""
    return users.select(F.col("id").alias(id_as), F.col("name").alias(name_as))


def distinct_commands(commands: DataFrame, *actions: str) -> DataFrame:
    """One row per cmd_id; redelivered copies differ only in received_at.

    The earliest delivery time is kept.  Restricting to ``actions`` first
    keeps the aggregation small.
    """
    cmds = commands.filter(F.col("action").isin(*actions)) if actions else commands
    cols = [c for c in cmds.columns if c not in ("cmd_id", "received_at")]
    return cmds.groupBy("cmd_id").agg(
        *[F.first(c).alias(c) for c in cols],
        F.min("received_at").alias("received_at"),
    )
