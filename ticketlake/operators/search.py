"""Lookups, searches and row-level access.

Lookups that the service answered one id at a time take a DataFrame of
requested keys here (the ids named by a command log) and answer them all in
one semi join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.functions import scoring as S
from ticketlake.functions.ordering import with_position
from ticketlake.functions.text import js_trim_py, sqlite_contains
from ticketlake.operators.common import agents, distinct_commands
from ticketlake.operators.queues import with_operator_name, with_requester_name
from ticketlake.sources import schemas
from ticketlake.sources.tables import Tables

TICKET_COLUMNS = (
    "ticket_id",
    "user_id",
    "title",
    "description",
    "category",
    "status",
    "priority",
    "assigned_to",
    "created_at",
    "updated_at",
)


def tickets_keyed(t: Tables) -> DataFrame:
    """Tickets with ``id`` renamed to ``ticket_id``."""
    return t.tickets.withColumnRenamed("id", "ticket_id")


def lookup_tickets(t: Tables, keys: DataFrame | None = None) -> DataFrame:
    """Full ticket rows for the requested ids (default: ids named by commands)."""
    if keys is None:
        keys = t.require_commands().select("ticket_id").filter(F.col("ticket_id").isNotNull())
    return tickets_keyed(t).join(keys.select("ticket_id"), "ticket_id", "left_semi").select(*TICKET_COLUMNS)


LOOKUP_TICKETS_SQL = """
SELECT t.id AS ticket_id, t.user_id, t.title, t.description, t.category, t.status, t.priority,
       t.assigned_to, t.created_at, t.updated_at
FROM tickets t WHERE t.id IN (SELECT ticket_id FROM commands WHERE ticket_id IS NOT NULL)
"""


def requester_tickets(t: Tables) -> DataFrame:
    """Every requester's tickets, newest first."""
    d = tickets_keyed(t).select(
        "user_id", "ticket_id", "title", "status", "priority", "category", "created_at", "updated_at"
    )
    d = with_position(d, "ticket_id", ["user_id"], [("created_at", "desc_nulls_last"), ("ticket_id", "desc")])
    return d.select(
        "user_id", "position", "ticket_id", "title", "status", "priority", "category", "created_at", "updated_at"
    )


REQUESTER_TICKETS_SQL = """
SELECT user_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC NULLS LAST, id DESC) AS INTEGER)
         AS position,
       id AS ticket_id, title, status, priority, category, created_at, updated_at
FROM tickets
"""


def _term(search: str | None) -> str | None:
    term = js_trim_py(search) if search else None
    return term or None


def agent_ticket_search(
    t: Tables,
    status: str | None = None,
    priority: str | None = None,
    category: str | None = None,
    search: str | None = None,
) -> DataFrame:
    """Every agent's search over their own tickets.

    Filter values outside their domain are ignored; the trimmed term must
    appear in the title or the description (ASCII letters without case).
    Ordered by urgency, then newest first.
    """
    cond: Column = F.col("assigned_to").isNotNull()
    if status and status in schemas.STATUSES:
        cond = cond & (F.col("status") == status)
    if priority and priority in schemas.PRIORITIES:
        cond = cond & (F.col("priority") == priority)
    if category and category in schemas.CATEGORIES:
        cond = cond & (F.col("category") == category)
    term = _term(search)
    if term:
        cond = cond & (sqlite_contains("title", term) | sqlite_contains("description", term))
    d = tickets_keyed(t).filter(cond).select(
        "ticket_id", "user_id", "assigned_to", "title", "status", "priority", "category", "created_at"
    )
    d = with_requester_name(d, t.users).withColumn("_rank", S.priority_rank("priority"))
    d = with_position(
        d,
        "ticket_id",
        ["assigned_to"],
        [("_rank", "desc"), ("created_at", "desc_nulls_last"), ("ticket_id", "desc")],
    )
    return d.select(
        "assigned_to", "position", "ticket_id", "title", "status", "priority", "category", "created_at", "user_name"
    )


AGENT_TICKET_SEARCH_SQL = """
SELECT t.assigned_to,
       CAST(row_number() OVER (
         PARTITION BY t.assigned_to
         ORDER BY CASE t.priority WHEN 'urgente' THEN 4 WHEN 'alta' THEN 3 WHEN 'media' THEN 2 ELSE 1 END DESC,
                  t.created_at DESC NULLS LAST, t.id DESC) AS INTEGER) AS position,
       t.id AS ticket_id, t.title, t.status, t.priority, t.category, t.created_at, u.name AS user_name
FROM tickets t JOIN users u ON u.id = t.user_id
WHERE t.assigned_to IS NOT NULL AND t.status = 'in_corso'
  AND (translate(t.title, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%vpn%'
       OR translate(t.description, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%vpn%')
"""


def admin_ticket_search(
    t: Tables,
    status: str | None = None,
    priority: str | None = None,
    category: str | None = None,
    assigned_to: str | None = None,
    search: str | None = None,
) -> DataFrame:
    """The administrator's search over all tickets.

    Filter values are used as given, so an unknown one matches nothing;
    ``assigned_to='null'`` asks for unassigned tickets.  The trimmed term
    must appear in the title only.
    """
    cond: Column = F.lit(True)
    if status:
        cond = cond & (F.col("status") == status)
    if priority:
        cond = cond & (F.col("priority") == priority)
    if category:
        cond = cond & (F.col("category") == category)
    if assigned_to == "null":
        cond = cond & F.col("assigned_to").isNull()
    elif assigned_to:
        cond = cond & (F.col("assigned_to") == F.lit(assigned_to).try_cast("long"))
    term = _term(search)
    if term:
        cond = cond & sqlite_contains("title", term)
    d = tickets_keyed(t).filter(cond).select(
        "ticket_id", "user_id", "assigned_to", "title", "category", "priority", "status", "created_at"
    )
    d = with_operator_name(with_requester_name(d, t.users), t.users)
    d = d.withColumn("_rank", S.priority_rank("priority"))
    d = with_position(
        d, "ticket_id", [], [("_rank", "desc"), ("created_at", "desc_nulls_last"), ("ticket_id", "desc")]
    )
    return d.select(
        "position", "ticket_id", "title", "category", "priority", "status", "created_at", "user_name", "operator_name"
    )


ADMIN_TICKET_SEARCH_SQL = """
SELECT CAST(row_number() OVER (
         ORDER BY CASE t.priority WHEN 'urgente' THEN 4 WHEN 'alta' THEN 3 WHEN 'media' THEN 2 ELSE 1 END DESC,
                  t.created_at DESC NULLS LAST, t.id DESC) AS INTEGER) AS position,
       t.id AS ticket_id, t.title, t.category, t.priority, t.status, t.created_at,
       u.name AS user_name, op.name AS operator_name
FROM tickets t JOIN users u ON u.id = t.user_id LEFT JOIN users op ON op.id = t.assigned_to
WHERE t.status = 'in_corso'
  AND translate(t.title, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%errore%'
"""


def lookup_users(t: Tables, keys: DataFrame | None = None) -> DataFrame:
    """Non-admin account rows for requested ids, never with the hash."""
    if keys is None:
        keys = t.require_user_commands().select("user_id").filter(F.col("user_id").isNotNull())
    return (
        t.users.filter(F.col("role") != schemas.ADMIN_ROLE)
        .join(keys.select(F.col("user_id").alias("id")), "id", "left_semi")
        .select("id", "email", "name", "role", "created_at")
    )


LOOKUP_USERS_SQL = """
SELECT id, email, name, role, created_at FROM users
WHERE role <> 'admin' AND id IN (SELECT user_id FROM user_commands WHERE user_id IS NOT NULL)
"""


def list_agents(t: Tables) -> DataFrame:
    """Agents by name, for assignment pickers."""
    d = agents(t.users).select(F.col("id").alias("agent_id"), "name")
    d = with_position(d, "agent_id", [], ["name", "agent_id"])
    return d.select("agent_id", "name", "position")


LIST_AGENTS_SQL = """
SELECT id AS agent_id, name, CAST(row_number() OVER (ORDER BY name, id) AS INTEGER) AS position
FROM users WHERE role = 'operatore'
"""


def visibility(actor_role: Column, actor_id: Column, owner: Column, assignee: Column, channel: Column,
               ticket_exists: Column, actor_exists: Column) -> Column:
    """Whether an actor may see a ticket on a channel (never NULL)."""
    rule = (
        F.when(channel == "requester", owner == actor_id)
        .when(channel == "agent", actor_role.isin(*schemas.STAFF_ROLES) & (assignee == actor_id))
        .when(channel == "admin", actor_role == schemas.ADMIN_ROLE)
        .otherwise(F.lit(False))
    )
    return F.coalesce(ticket_exists & actor_exists & rule, F.lit(False))


def visible_tickets(t: Tables) -> DataFrame:
    """For each command naming a ticket: may its actor see it on its channel?

    Two equi-joins (ticket by id, actor by id) and a boolean column, rather
    than a join with an OR condition.
    """
    req = distinct_commands(t.require_commands()).filter(F.col("ticket_id").isNotNull()).select(
        "cmd_id", "actor_id", "ticket_id", "channel"
    )
    tk = tickets_keyed(t).select("ticket_id", F.col("user_id").alias("_owner"), F.col("assigned_to").alias("_assignee"),
                                 F.lit(True).alias("_t"))
    ac = t.users.select(F.col("id").alias("actor_id"), F.col("role").alias("_role"), F.lit(True).alias("_a"))
    d = req.join(tk, "ticket_id", "left").join(ac, "actor_id", "left")
    vis = visibility(
        F.col("_role"), F.col("actor_id"), F.col("_owner"), F.col("_assignee"), F.col("channel"),
        F.col("_t").isNotNull(), F.col("_a").isNotNull(),
    )
    return d.select("cmd_id", "actor_id", "ticket_id", "channel", vis.alias("visible"))


VISIBLE_TICKETS_SQL = """
WITH c AS (SELECT DISTINCT cmd_id, actor_id, ticket_id, channel FROM commands WHERE ticket_id IS NOT NULL)
SELECT c.cmd_id, c.actor_id, c.ticket_id, c.channel,
       coalesce(t.id IS NOT NULL AND u.id IS NOT NULL AND CASE
         WHEN c.channel = 'requester' THEN t.user_id = c.actor_id
         WHEN c.channel = 'agent' THEN u.role IN ('operatore', 'admin') AND t.assigned_to = c.actor_id
         WHEN c.channel = 'admin' THEN u.role = 'admin'
         ELSE false END, false) AS visible
FROM c LEFT JOIN tickets t ON t.id = c.ticket_id LEFT JOIN users u ON u.id = c.actor_id
"""


def rated_tickets(t: Tables) -> DataFrame:
    """``(ticket_id)`` of tickets named by at least one rating."""
    return t.ratings.select("ticket_id").distinct()


def action_flags(status: Column, rated: Column) -> list[Column]:
    """can_close, can_reopen, can_comment, can_edit_priority."""
    return [
        ((status == "risolto") & ~rated).alias("can_close"),
        (status == "chiuso").alias("can_reopen"),
        (status != "chiuso").alias("can_comment"),
        (~status.isin(*schemas.DONE_STATUSES)).alias("can_edit_priority"),
    ]


def ticket_actions(t: Tables) -> DataFrame:
    """Which actions each ticket allows now."""
    rated = rated_tickets(t).withColumn("_rated", F.lit(True))
    d = tickets_keyed(t).select("ticket_id", "status").join(rated, "ticket_id", "left")
    return d.select("ticket_id", *action_flags(F.col("status"), F.col("_rated").isNotNull()))


TICKET_ACTIONS_SQL = """
SELECT t.id AS ticket_id,
       t.status = 'risolto' AND NOT EXISTS (SELECT 1 FROM ratings r WHERE r.ticket_id = t.id) AS can_close,
       t.status = 'chiuso' AS can_reopen,
       t.status <> 'chiuso' AS can_comment,
       t.status NOT IN ('risolto', 'chiuso') AS can_edit_priority
FROM tickets t
"""


def ticket_status_lookup(t: Tables) -> DataFrame:
    """Answer status polls: the ticket's status and update time, or why not."""
    req = distinct_commands(t.require_commands()).select("cmd_id", "actor_id", "ticket_id")
    tk = tickets_keyed(t).select(
        "ticket_id", F.col("user_id").alias("_owner"), "status", "updated_at", F.lit(True).alias("_t")
    )
    d = req.join(tk, "ticket_id", "left")
    result = (
        F.when(F.col("ticket_id").isNull(), "invalid_id")
        .when(F.col("actor_id").isNull(), "unauthenticated")
        .when(F.col("_t").isNull(), "not_found")
        .when(F.col("_owner") != F.col("actor_id"), "forbidden")
        .otherwise("ok")
    )
    d = d.withColumn("result", result)
    ok = F.col("result") == "ok"
    return d.select(
        "cmd_id", "result", F.when(ok, F.col("status")).alias("status"), F.when(ok, F.col("updated_at")).alias("updated_at")
    )


TICKET_STATUS_LOOKUP_SQL = """
WITH c AS (SELECT DISTINCT cmd_id, actor_id, ticket_id FROM commands),
r AS (
  SELECT c.cmd_id, t.status, t.updated_at,
         CASE WHEN c.ticket_id IS NULL THEN 'invalid_id'
              WHEN c.actor_id IS NULL THEN 'unauthenticated'
              WHEN t.id IS NULL THEN 'not_found'
              WHEN t.user_id <> c.actor_id THEN 'forbidden'
              ELSE 'ok' END AS result
  FROM c LEFT JOIN tickets t ON t.id = c.ticket_id
)
SELECT cmd_id, result, CASE WHEN result = 'ok' THEN status END AS status,
       CASE WHEN result = 'ok' THEN updated_at END AS updated_at
FROM r
"""
