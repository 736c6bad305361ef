"""Detail views: ticket headers with names, conversations, the change
timeline, ratings, e-mail conflicts, deletion blockers, export report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.functions import scoring as S
from ticketlake.functions.ordering import with_position
from ticketlake.functions.text import JS_WHITESPACE_CLASS, capitalize_first, js_trim
from ticketlake.functions.timefmt import format_it
from ticketlake.operators.common import distinct_commands, non_admins
from ticketlake.operators.queues import with_operator_name, with_requester_name
from ticketlake.operators.search import TICKET_COLUMNS, tickets_keyed
from ticketlake.sources.tables import Tables

# Separator of the readable change line: space, RIGHTWARDS ARROW, space.
CHANGE_ARROW = " → "
# Shown for a ticket nobody handles.
NO_AGENT_LABEL = "—"


def ticket_details(t: Tables) -> DataFrame:
    """Each ticket with requester name and e-mail and the agent's name."""
    u = t.users.select(F.col("id").alias("user_id"), F.col("name").alias("user_name"), F.col("email").alias("user_email"))
    d = tickets_keyed(t).join(u, "user_id", "inner")
    d = with_operator_name(d, t.users)
    return d.select(*TICKET_COLUMNS, "user_name", "user_email", "operator_name")


TICKET_DETAILS_SQL = """
SELECT t.id AS ticket_id, t.user_id, t.title, t.description, t.category, t.status, t.priority,
       t.assigned_to, t.created_at, t.updated_at, u.name AS user_name, u.email AS user_email,
       op.name AS operator_name
FROM tickets t JOIN users u ON u.id = t.user_id LEFT JOIN users op ON op.id = t.assigned_to
"""


def _conversation(t: Tables, include_internal: bool) -> DataFrame:
    c = t.comments_once()
    if not include_internal:
        c = c.filter(F.col("is_internal") == 0)
    c = c.select(
        F.col("id").alias("comment_id"), "ticket_id", "user_id", "content", "is_internal", "created_at"
    )
    tk = tickets_keyed(t).select("ticket_id", F.col("user_id").alias("_owner"), F.col("assigned_to").alias("_assignee"))
    authors = t.users.select(
        F.col("id").alias("user_id"), F.col("name").alias("author_name"), F.col("role").alias("author_role")
    )
    c = c.join(tk, "ticket_id", "inner").join(authors, "user_id", "inner")
    return with_position(c, "comment_id", ["ticket_id"], [("created_at", "asc"), "comment_id"])


def public_comments(t: Tables) -> DataFrame:
    """Each ticket's public conversation as the requester sees it."""
    c = _conversation(t, include_internal=False)
    return c.select(
        "ticket_id",
        "position",
        "comment_id",
        "user_id",
        "author_name",
        "author_role",
        "content",
        "created_at",
        F.coalesce(F.col("user_id") == F.col("_owner"), F.lit(False)).alias("is_own"),
    )


PUBLIC_COMMENTS_SQL = """
WITH c AS (SELECT DISTINCT * FROM comments WHERE is_internal = 0)
SELECT c.ticket_id,
       CAST(row_number() OVER (PARTITION BY c.ticket_id ORDER BY c.created_at ASC NULLS FIRST, c.id)
            AS INTEGER) AS position,
       c.id AS comment_id, c.user_id, u.name AS author_name, u.role AS author_role, c.content, c.created_at,
       c.user_id = t.user_id AS is_own
FROM c JOIN tickets t ON t.id = c.ticket_id JOIN users u ON u.id = c.user_id
"""


def staff_comments(t: Tables) -> DataFrame:
    """Each ticket's full conversation, internal notes included."""
    c = _conversation(t, include_internal=True)
    own = F.coalesce((F.col("user_id") == F.col("_assignee")) & (F.col("is_internal") == 0), F.lit(False))
    return c.select(
        "ticket_id",
        "position",
        "comment_id",
        "user_id",
        "author_name",
        "author_role",
        "content",
        "is_internal",
        "created_at",
        own.alias("is_own"),
    )


STAFF_COMMENTS_SQL = """
WITH c AS (SELECT DISTINCT * FROM comments)
SELECT c.ticket_id,
       CAST(row_number() OVER (PARTITION BY c.ticket_id ORDER BY c.created_at ASC NULLS FIRST, c.id)
            AS INTEGER) AS position,
       c.id AS comment_id, c.user_id, u.name AS author_name, u.role AS author_role, c.content,
       c.is_internal, c.created_at,
       coalesce(c.user_id = t.assigned_to AND c.is_internal = 0, false) AS is_own
FROM c JOIN tickets t ON t.id = c.ticket_id JOIN users u ON u.id = c.user_id
"""


def change_text(event_type: Column, old_value: Column, new_value: Column) -> Column:
    """'old → new' for status and priority events, the new value otherwise."""
    return F.when(
        event_type.isin("status", "priority"),
        F.concat(F.coalesce(old_value, F.lit("")), F.lit(CHANGE_ARROW), new_value),
    ).otherwise(new_value)


def ticket_timeline(t: Tables) -> DataFrame:
    """Each ticket's change history, oldest first, with readable lines."""
    h = t.history_once().select(
        "ticket_id", F.col("id").alias("history_id"), "event_type", "old_value", "new_value", "changed_by", "changed_at"
    )
    h = h.join(t.users.select(F.col("id").alias("changed_by"), F.col("name").alias("changed_by_name")), "changed_by", "inner")
    h = h.withColumn("change_text", change_text(F.col("event_type"), F.col("old_value"), F.col("new_value")))
    h = with_position(h, "history_id", ["ticket_id"], [("changed_at", "asc"), "history_id"])
    return h.select(
        "ticket_id",
        "position",
        "history_id",
        "event_type",
        "old_value",
        "new_value",
        "change_text",
        "changed_by",
        "changed_by_name",
        "changed_at",
    )


TICKET_TIMELINE_SQL = """
WITH h AS (SELECT DISTINCT * FROM status_history)
SELECT h.ticket_id,
       CAST(row_number() OVER (PARTITION BY h.ticket_id ORDER BY h.changed_at ASC NULLS FIRST, h.id)
            AS INTEGER) AS position,
       h.id AS history_id, h.event_type, h.old_value, h.new_value,
       CASE WHEN h.event_type IN ('status', 'priority')
            THEN coalesce(h.old_value, '') || ' → ' || h.new_value ELSE h.new_value END AS change_text,
       h.changed_by, u.name AS changed_by_name, h.changed_at
FROM h JOIN users u ON u.id = h.changed_by
"""


def first_rating(t: Tables) -> DataFrame:
    """``(ticket_id, score, note, rated_at)`` of each ticket's lowest-id rating.

    A minimum over a struct led by the id: partial aggregation, no window.
    """
    best = t.ratings.groupBy("ticket_id").agg(
        F.min(F.struct("id", "score", "note", F.col("created_at").alias("rated_at"))).alias("_r")
    )
    return best.select("ticket_id", "_r.score", "_r.note", "_r.rated_at")


def ticket_ratings(t: Tables) -> DataFrame:
    """Each ticket's rating, if any, with a five-star display."""
    d = tickets_keyed(t).select("ticket_id").join(first_rating(t), "ticket_id", "left")
    return d.select(
        "ticket_id",
        "score",
        "note",
        "rated_at",
        F.when(F.col("score").isNotNull(), F.transform(F.sequence(F.lit(1), F.lit(5)), lambda n: n <= F.col("score"))).alias(
            "stars"
        ),
    )


TICKET_RATINGS_SQL = """
WITH r AS (
  SELECT ticket_id, score, note, created_at, row_number() OVER (PARTITION BY ticket_id ORDER BY id) AS k
  FROM ratings
)
SELECT t.id AS ticket_id, r.score, r.note, r.created_at AS rated_at,
       CASE WHEN r.score IS NULL THEN NULL
            ELSE [1 <= r.score, 2 <= r.score, 3 <= r.score, 4 <= r.score, 5 <= r.score] END AS stars
FROM tickets t LEFT JOIN r ON r.ticket_id = t.id AND r.k = 1
"""


def normalised_email(action: Column, email: Column) -> Column:
    """Trimmed e-mail, lower-cased on every path except a profile edit."""
    trimmed = js_trim(email)
    return F.when(action == "update_profile", trimmed).otherwise(F.lower(trimmed))


def email_holders(users: DataFrame) -> DataFrame:
    """``(email, first_id, second_id)``: the two lowest ids holding each exact
    e-mail, so "held by someone other than X" needs no fan-out join."""
    first = users.groupBy("email").agg(F.min("id").alias("first_id"))
    second = (
        users.select("email", "id")
        .join(first, "email", "inner")
        .filter(F.col("id") > F.col("first_id"))
        .groupBy("email")
        .agg(F.min("id").alias("second_id"))
    )
    return first.join(second, "email", "left")


def holder_other_than(first_id: Column, second_id: Column, user_id: Column) -> Column:
    return F.when(first_id != user_id, first_id).otherwise(second_id)


def email_conflicts(t: Tables) -> DataFrame:
    """Proposed e-mail changes that another account already holds."""
    p = (
        distinct_commands(t.require_user_commands(), "update_profile", "update_user")
        .filter(F.col("user_id").isNotNull() & F.col("email").isNotNull())
        .select("cmd_id", "user_id", normalised_email(F.col("action"), F.col("email")).alias("proposed_email"))
    )
    holders = email_holders(t.users).withColumnRenamed("email", "proposed_email")
    d = p.join(holders, "proposed_email", "inner").withColumn(
        "holder_id", holder_other_than(F.col("first_id"), F.col("second_id"), F.col("user_id"))
    )
    return d.filter(F.col("holder_id").isNotNull()).select("cmd_id", "user_id", "proposed_email", "holder_id")


_JS_WS = JS_WHITESPACE_CLASS

EMAIL_CONFLICTS_SQL = f"""
WITH p AS (
  SELECT DISTINCT cmd_id, user_id, action,
         regexp_replace(regexp_replace(email, '^{_JS_WS}+', ''), '{_JS_WS}+$', '') AS e
  FROM user_commands
  WHERE action IN ('update_profile', 'update_user') AND user_id IS NOT NULL AND email IS NOT NULL
), q AS (
  SELECT cmd_id, user_id, CASE WHEN action = 'update_user' THEN lower(e) ELSE e END AS proposed_email FROM p
)
SELECT q.cmd_id, q.user_id, q.proposed_email, min(u.id) AS holder_id
FROM q JOIN users u ON u.email = q.proposed_email AND u.id <> q.user_id
GROUP BY q.cmd_id, q.user_id, q.proposed_email
"""


def deletion_counts(t: Tables) -> DataFrame:
    """``(user_id, tickets_raised, comments_written, history_rows)`` for every
    non-admin, each count pre-aggregated before the join."""
    raised = t.tickets.groupBy("user_id").agg(F.count(F.lit(1)).alias("_t"))
    wrote = t.comments_once().groupBy("user_id").agg(F.count(F.lit(1)).alias("_c"))
    changed = t.history_once().groupBy(F.col("changed_by").alias("user_id")).agg(F.count(F.lit(1)).alias("_h"))
    u = non_admins(t.users).select(F.col("id").alias("user_id"))
    d = u.join(raised, "user_id", "left").join(wrote, "user_id", "left").join(changed, "user_id", "left")
    return d.select(
        "user_id",
        F.coalesce("_t", F.lit(0)).cast("long").alias("tickets_raised"),
        F.coalesce("_c", F.lit(0)).cast("long").alias("comments_written"),
        F.coalesce("_h", F.lit(0)).cast("long").alias("history_rows"),
    )


def blocker(tickets_raised: Column, comments_written: Column, history_rows: Column) -> Column:
    return (
        F.when(tickets_raised > 0, "tickets")
        .when(comments_written > 0, "comments")
        .when(history_rows > 0, "history")
    )


def user_deletability(t: Tables) -> DataFrame:
    """For every non-admin: the counts that block deletion and the first blocker."""
    d = deletion_counts(t).withColumn(
        "blocker", blocker(F.col("tickets_raised"), F.col("comments_written"), F.col("history_rows"))
    )
    return d.withColumn("deletable", F.col("blocker").isNull())


USER_DELETABILITY_SQL = """
WITH u AS (SELECT id FROM users WHERE role <> 'admin'),
tr AS (SELECT user_id, count(*) AS n FROM tickets GROUP BY user_id),
cw AS (SELECT user_id, count(DISTINCT id) AS n FROM comments GROUP BY user_id),
hr AS (SELECT changed_by, count(DISTINCT id) AS n FROM status_history GROUP BY changed_by),
d AS (
  SELECT u.id AS user_id, coalesce(tr.n, 0) AS tickets_raised, coalesce(cw.n, 0) AS comments_written,
         coalesce(hr.n, 0) AS history_rows
  FROM u LEFT JOIN tr ON tr.user_id = u.id LEFT JOIN cw ON cw.user_id = u.id LEFT JOIN hr ON hr.changed_by = u.id
), b AS (
  SELECT *, CASE WHEN tickets_raised > 0 THEN 'tickets' WHEN comments_written > 0 THEN 'comments'
                 WHEN history_rows > 0 THEN 'history' END AS blocker
  FROM d
)
SELECT user_id, CAST(tickets_raised AS BIGINT) AS tickets_raised, CAST(comments_written AS BIGINT) AS comments_written,
       CAST(history_rows AS BIGINT) AS history_rows, blocker, blocker IS NULL AS deletable
FROM b
"""


def ticket_report(t: Tables) -> DataFrame:
    """Export-ready ticket list: formatted dates, capitalised labels, a dash
    for no agent."""
    d = with_requester_name(
        tickets_keyed(t).select(
            "ticket_id", "user_id", "assigned_to", "title", "category", "priority", "status", "created_at", "updated_at"
        ),
        t.users,
    )
    d = with_operator_name(d, t.users)
    operator_label = F.when(
        F.col("operator_name").isNull() | (F.col("operator_name") == ""), F.lit(NO_AGENT_LABEL)
    ).otherwise(F.col("operator_name"))
    return d.select(
        "ticket_id",
        "title",
        "user_name",
        operator_label.alias("operator_label"),
        capitalize_first("category").alias("category_label"),
        capitalize_first("priority").alias("priority_label"),
        capitalize_first("status").alias("status_label"),
        format_it("created_at").alias("created_text"),
        format_it("updated_at").alias("updated_text"),
    )


TICKET_REPORT_SQL = """
SELECT t.id AS ticket_id, t.title, u.name AS user_name,
       CASE WHEN op.name IS NULL OR op.name = '' THEN '—' ELSE op.name END AS operator_label,
       upper(substring(t.category, 1, 1)) || substring(t.category, 2) AS category_label,
       upper(substring(t.priority, 1, 1)) || substring(t.priority, 2) AS priority_label,
       upper(substring(t.status, 1, 1)) || substring(t.status, 2) AS status_label,
       coalesce(strftime(t.created_at, '%d/%m/%Y, %H:%M'), '') AS created_text,
       coalesce(strftime(t.updated_at, '%d/%m/%Y, %H:%M'), '') AS updated_text
FROM tickets t JOIN users u ON u.id = t.user_id LEFT JOIN users op ON op.id = t.assigned_to
"""
