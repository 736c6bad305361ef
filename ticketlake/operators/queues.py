"""Work queues and top-k lists: each agent's active queue, the unassigned
backlog, the newest tickets, and the least-loaded agent."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.functions import scoring as S
from ticketlake.functions.ordering import with_position
from ticketlake.operators.common import names
from ticketlake.operators.metrics import active_loads
from ticketlake.sources.tables import Tables


def with_requester_name(tickets: DataFrame, users: DataFrame) -> DataFrame:
    """Inner join to the requester's name; tickets whose requester is
    missing drop out, as the service's views did."""
    return tickets.join(names(users, "user_id", "user_name"), "user_id", "inner")


def with_operator_name(tickets: DataFrame, users: DataFrame) -> DataFrame:
    """Left join to the assignee's name (NULL when unassigned or unknown)."""
    return tickets.join(names(users, "assigned_to", "operator_name"), "assigned_to", "left")


def agent_active_queue(t: Tables) -> DataFrame:
    """Each assignee's open and in-progress tickets, most urgent then oldest."""
    q = (
        t.tickets.filter(F.col("assigned_to").isNotNull() & S.is_active())
        .select(
            F.col("id").alias("ticket_id"),
            "user_id",
            "assigned_to",
            "title",
            "status",
            "priority",
            "category",
            "created_at",
        )
        .withColumn("_rank", S.priority_rank("priority"))
    )
    q = with_requester_name(q, t.users)
    q = with_position(
        q, "ticket_id", ["assigned_to"], [("_rank", "desc"), ("created_at", "asc"), "ticket_id"]
    )
    return q.select(
        "assigned_to", "position", "ticket_id", "title", "status", "priority", "category", "created_at", "user_name"
    )


AGENT_ACTIVE_QUEUE_SQL = """
SELECT t.assigned_to,
       CAST(row_number() OVER (
         PARTITION BY t.assigned_to
         ORDER BY CASE t.priority WHEN 'urgente' THEN 4 WHEN 'alta' THEN 3 WHEN 'media' THEN 2 ELSE 1 END DESC,
                  t.created_at ASC NULLS FIRST, t.id) AS INTEGER) AS position,
       t.id AS ticket_id, t.title, t.status, t.priority, t.category, t.created_at, u.name AS user_name
FROM tickets t JOIN users u ON u.id = t.user_id
WHERE t.assigned_to IS NOT NULL AND t.status IN ('aperto', 'in_corso')
"""


def _top(df: DataFrame, k: int, order: list) -> DataFrame:
    """The first ``k`` rows in ``order`` with positions 1..k.

    ``orderBy().limit(k)`` plans as a per-partition top-k merged on one
    task, so only ``k`` rows per partition move; the window then numbers at
    most ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def unassigned_backlog(t: Tables, size: int = 10) -> DataFrame:
    """The most urgent, oldest unassigned tickets not yet done, with the
    true size of the whole backlog on every row."""
    cand = with_requester_name(
        t.tickets.filter(F.col("assigned_to").isNull() & S.not_done()).select(
            F.col("id").alias("ticket_id"), "user_id", "title", "priority", "status", "created_at"
        ),
        t.users,
    ).withColumn("_rank", S.priority_rank("priority"))
    top = _top(
        cand,
        size,
        [F.col("_rank").desc(), F.col("created_at").asc_nulls_first(), F.col("ticket_id").asc()],
    )
    backlog = cand.agg(F.count(F.lit(1)).alias("backlog_size"))
    # ``backlog`` is one row: a bounded broadcast.
    return top.crossJoin(F.broadcast(backlog)).select(
        "position", "ticket_id", "title", "priority", "status", "created_at", "user_name", "backlog_size"
    )


UNASSIGNED_BACKLOG_SQL = """
WITH c AS (
  SELECT t.id AS ticket_id, t.title, t.priority, t.status, t.created_at, u.name AS user_name,
         row_number() OVER (
           ORDER BY CASE t.priority WHEN 'urgente' THEN 4 WHEN 'alta' THEN 3 WHEN 'media' THEN 2 ELSE 1 END DESC,
                    t.created_at ASC NULLS FIRST, t.id) AS position,
         count(*) OVER () AS backlog_size
  FROM tickets t JOIN users u ON u.id = t.user_id
  WHERE t.assigned_to IS NULL AND t.status NOT IN ('risolto', 'chiuso')
)
SELECT CAST(position AS INTEGER) AS position, ticket_id, title, priority, status, created_at, user_name,
       CAST(backlog_size AS BIGINT) AS backlog_size
FROM c WHERE position <= 10
"""


def recent_tickets(t: Tables, size: int = 5) -> DataFrame:
    """The newest tickets with requester and agent names."""
    cand = with_requester_name(
        t.tickets.select(
            F.col("id").alias("ticket_id"),
            "user_id",
            "assigned_to",
            "title",
            "status",
            "priority",
            "category",
            "created_at",
        ),
        t.users,
    )
    top = _top(cand, size, [F.col("created_at").desc_nulls_last(), F.col("ticket_id").desc()])
    top = with_operator_name(top, t.users)
    return top.select(
        "position", "ticket_id", "title", "status", "priority", "category", "created_at", "user_name", "operator_name"
    )


RECENT_TICKETS_SQL = """
WITH c AS (
  SELECT t.id AS ticket_id, t.title, t.status, t.priority, t.category, t.created_at,
         u.name AS user_name, op.name AS operator_name,
         row_number() OVER (ORDER BY t.created_at DESC NULLS LAST, t.id DESC) AS position
  FROM tickets t JOIN users u ON u.id = t.user_id LEFT JOIN users op ON op.id = t.assigned_to
)
SELECT CAST(position AS INTEGER) AS position, ticket_id, title, status, priority, category, created_at,
       user_name, operator_name
FROM c WHERE position <= 5
"""


def least_loaded_agent(t: Tables) -> DataFrame:
    """The agent with the fewest not-done tickets, ties to the lowest id.

    A global minimum over ``(load, id)``: one row, NULLs when there are no
    agents.
    """
    best = active_loads(t).agg(F.min(F.struct("active_load", "agent_id")).alias("_best"))
    return best.select(F.col("_best.agent_id").alias("agent_id"), F.col("_best.active_load").alias("active_load"))


LEAST_LOADED_AGENT_SQL = """
WITH l AS (
  SELECT u.id AS agent_id, count(t.id) AS active_load
  FROM users u LEFT JOIN tickets t ON t.assigned_to = u.id AND t.status NOT IN ('risolto', 'chiuso')
  WHERE u.role = 'operatore'
  GROUP BY u.id
), one AS (SELECT 1 AS k)
SELECT b.agent_id, CAST(b.active_load AS BIGINT) AS active_load
FROM one LEFT JOIN (SELECT * FROM l ORDER BY active_load, agent_id LIMIT 1) b ON true
"""
