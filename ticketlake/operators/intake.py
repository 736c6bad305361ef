"""Command intake: keep each ticket command once, from its first delivery.

Commands can be delivered more than once; the copies differ only in
``received_at``.  The batch form groups by ``cmd_id`` (partial aggregation,
so a command redelivered many times costs one row per task); the streaming
form is :func:`ticketlake.streaming.intake.start_command_intake`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.timefmt import seconds_between
from ticketlake.sources.tables import Tables

PAYLOAD = (
    "actor_id",
    "action",
    "ticket_id",
    "channel",
    "title",
    "description",
    "category",
    "priority",
    "status",
    "assignee_id",
    "content",
    "is_internal",
    "score",
    "note",
)

INTAKE_COLUMNS = ("cmd_id", "ts", "first_received_at", "deliveries", "delay_seconds", *PAYLOAD)


def first_deliveries(commands: DataFrame) -> DataFrame:
    """One row per cmd_id with its first arrival, delivery count and delay."""
    d = commands.groupBy("cmd_id").agg(
        F.first("ts").alias("ts"),
        F.min("received_at").alias("first_received_at"),
        F.count(F.lit(1)).alias("deliveries"),
        *[F.first(c).alias(c) for c in PAYLOAD],
    )
    return d.withColumn("delay_seconds", seconds_between("ts", "first_received_at")).select(*INTAKE_COLUMNS)


def command_intake(t: Tables) -> DataFrame:
    """The ticket command log, each command once, with delivery facts."""
    return first_deliveries(t.require_commands())


COMMAND_INTAKE_SQL = """
SELECT cmd_id, any_value(ts) AS ts, min(received_at) AS first_received_at, CAST(count(*) AS BIGINT) AS deliveries,
       date_diff('second', any_value(ts), min(received_at)) AS delay_seconds,
       any_value(actor_id) AS actor_id, any_value(action) AS action, any_value(ticket_id) AS ticket_id,
       any_value(channel) AS channel, any_value(title) AS title, any_value(description) AS description,
       any_value(category) AS category, any_value(priority) AS priority, any_value(status) AS status,
       any_value(assignee_id) AS assignee_id, any_value(content) AS content, any_value(is_internal) AS is_internal,
       any_value(score) AS score, any_value(note) AS note
FROM commands GROUP BY cmd_id
"""
