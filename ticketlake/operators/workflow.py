"""Ticket write requests applied as batch transforms.

Each job takes the current tables and a command log, judges every command
alone against the tables as they were at the start of the batch, and
returns one outcome row per command (``applied``, ``noop`` or ``rejected``)
together with the rows it owes to the append-only tables.  Guards are plain
column expressions over one joined "command context" row, so a whole batch
is one pass of joins and projections.

Ordered application, where each command sees the previous one's effect, is
in :mod:`ticketlake.operators.ordered`.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.ordering import positions
from ticketlake.functions.text import js_parse_int, js_trim
from ticketlake.operators.common import distinct_commands
from ticketlake.operators.validation import comment_error, internal_flag
from ticketlake.sources import schemas
from ticketlake.sources.tables import Tables

APPLIED, NOOP, REJECTED = "applied", "noop", "rejected"


@dataclass(frozen=True)
class WriteResult:
    """Outcome rows plus, per table, the rows owed to it.

    Owed rows are built on request (``rows("status_history")``): numbering
    new ids runs a job, which a caller that only wants outcomes should not
    pay for.  They are appended, except to the tables named in ``whole``,
    which they replace, and those in ``keys``, where they take the place of rows
    with the same key.

    ``judged`` holds the requests with all that was found out about them.
    Outcomes and owed rows come from it, so whoever wants both should keep it.
    """

    outcomes: DataFrame
    owed: dict[str, Callable[[], DataFrame]] = field(default_factory=dict)
    whole: frozenset[str] = frozenset()
    keys: dict[str, str] = field(default_factory=dict)
    judged: DataFrame | None = None

    def rows(self, table: str) -> DataFrame:
        return self.owed[table]()


def command_context(t: Tables, commands: DataFrame) -> DataFrame:
    """Commands joined to their ticket (``_t*`` columns) and actor (``_actor_*``).

    Left joins keep commands on unknown tickets and actors; ``_t_exists`` and
    ``_actor_exists`` say whether each was found.
    """
    tk = t.tickets.select(
        F.col("id").alias("ticket_id"),
        F.col("user_id").alias("_t_owner"),
        F.col("status").alias("_t_status"),
        F.col("priority").alias("_t_priority"),
        F.col("assigned_to").alias("_t_assignee"),
        F.col("updated_at").alias("_t_updated_at"),
        F.lit(True).alias("_t_exists"),
    )
    actor = t.users.select(
        F.col("id").alias("actor_id"), F.col("role").alias("_actor_role"), F.lit(True).alias("_actor_exists")
    )
    return (
        commands.join(tk, "ticket_id", "left")
        .join(actor, "actor_id", "left")
        .withColumn("_t_exists", F.coalesce("_t_exists", F.lit(False)))
        .withColumn("_actor_exists", F.coalesce("_actor_exists", F.lit(False)))
    )


def _is(c: Column) -> Column:
    """NULL-safe truth: NULL counts as false."""
    return F.coalesce(c, F.lit(False))


def actor_is_staff() -> Column:
    return _is(F.col("_actor_role").isin(*schemas.STAFF_ROLES))


def actor_is_admin() -> Column:
    return _is(F.col("_actor_role") == schemas.ADMIN_ROLE)


def actor_is_owner() -> Column:
    return _is(F.col("_t_owner") == F.col("actor_id"))


def actor_is_assignee() -> Column:
    return _is(F.col("_t_assignee") == F.col("actor_id"))


def events(*items: tuple[Column, Column, Column, Column]) -> Column:
    """Array of owed change-log events; each item is (when, type, old, new)."""
    arr = F.array(
        *[
            F.when(cond, F.struct(F.lit(et).alias("event_type"), old.alias("old_value"), new.alias("new_value")))
            for cond, et, old, new in items
        ]
    )
    return F.array_compact(arr)


# ---------------------------------------------------------------------------
# Fresh ids for appended rows


def with_fresh_ids(
    rows: DataFrame, existing: DataFrame, key: list[str], order: list, id_col: str = "id"
) -> DataFrame:
    """Give ``rows`` ids after the largest existing id, in ``order``.

    ``key`` identifies a new row uniquely and ends the order.  The offset is
    a one-row maximum; the numbering is the skew-safe global position, so no
    single task sees all new rows.
    """
    pos = positions(rows, key, [], [*order, *key], name="_pos")
    top = existing.agg(F.coalesce(F.max(id_col), F.lit(0)).alias("_max_id"))
    return (
        rows.join(pos, key, "inner")
        .crossJoin(F.broadcast(top))
        .withColumn(id_col, (F.col("_max_id") + F.col("_pos")).cast("long"))
        .drop("_pos", "_max_id")
    )


def owed_history(outcomes: DataFrame, existing: DataFrame) -> DataFrame:
    """Explode each applied command's ``_events`` into change-log rows.

    Columns follow the change log: id, ticket_id, changed_by, event_type,
    old_value, new_value, changed_at (the command's request time).
    """
    rows = outcomes.filter(F.size("_events") > 0).select(
        "cmd_id", "ts", "ticket_id", "actor_id", F.posexplode("_events").alias("_seq", "_e")
    )
    rows = rows.select(
        "cmd_id",
        "_seq",
        "ticket_id",
        F.col("actor_id").alias("changed_by"),
        F.col("_e.event_type").alias("event_type"),
        F.col("_e.old_value").alias("old_value"),
        F.col("_e.new_value").alias("new_value"),
        F.col("ts").alias("changed_at"),
    )
    rows = with_fresh_ids(rows, existing, ["cmd_id", "_seq"], ["changed_at"])
    return rows.select("id", "ticket_id", "changed_by", "event_type", "old_value", "new_value", "changed_at")


# ---------------------------------------------------------------------------
# Comments


def add_comments(t: Tables, commands: DataFrame | None = None) -> WriteResult:
    """Comments and internal notes from the three channels.

    Access: the requester on a ticket not closed, the assigned staff member,
    or an administrator.  Text is trimmed; over 1000 UTF-16 units is refused
    outside the admin channel.  The ticket itself is not touched.
    """
    cmds = distinct_commands(commands if commands is not None else t.require_commands(), "comment")
    c = command_context(t, cmds).withColumn("_content", js_trim("content"))
    access = F.col("_t_exists") & (
        F.when(F.col("channel") == "requester", actor_is_owner() & _is(F.col("_t_status") != "chiuso"))
        .when(F.col("channel") == "agent", actor_is_staff() & actor_is_assignee())
        .when(F.col("channel") == "admin", actor_is_admin())
        .otherwise(F.lit(False))
    )
    ok = access & comment_error(F.col("_content"), F.col("channel")).isNull()
    c = c.withColumn("outcome", F.when(ok, APPLIED).otherwise(REJECTED))
    applied = F.col("outcome") == APPLIED
    c = c.withColumn("content", F.when(applied, F.col("_content"))).withColumn(
        "is_internal", F.when(applied, internal_flag(F.col("is_internal"), F.col("channel")))
    )
    outcomes = c.select("cmd_id", "ticket_id", "outcome", "content", "is_internal")
    new = c.filter(applied).select(
        "cmd_id", "ticket_id", F.col("actor_id").alias("user_id"), "content", "is_internal", F.col("ts").alias("created_at")
    )

    def new_comments() -> DataFrame:
        return with_fresh_ids(new, t.comments, ["cmd_id"], ["created_at"]).select(
            "id", "ticket_id", "user_id", "content", "is_internal", "created_at"
        )

    return WriteResult(outcomes=outcomes, owed={"comments": new_comments}, judged=c)


# ---------------------------------------------------------------------------
# Status changes


def _status_result(c: DataFrame, outcome: Column, new_status: Column) -> DataFrame:
    """Attach outcome, the ticket after the command and the owed event."""
    c = c.withColumn("outcome", outcome)
    applied = F.col("outcome") == APPLIED
    c = c.withColumn("new_status", F.when(applied, new_status).otherwise(F.col("_t_status")))
    c = c.withColumn("new_updated_at", F.when(applied, F.col("ts")).otherwise(F.col("_t_updated_at")))
    return c.withColumn("_events", events((applied, "status", F.col("_t_status"), F.col("new_status"))))


def agent_set_status(t: Tables, commands: DataFrame | None = None) -> WriteResult:
    """The assigned agent sets 'in_corso' or 'risolto', from any status."""
    cmds = distinct_commands(commands if commands is not None else t.require_commands(), "set_status")
    c = command_context(t, cmds.filter(F.col("channel") == "agent"))
    wanted = F.col("status")
    reject = (
        ~actor_is_staff()
        | ~F.col("_t_exists")
        | ~actor_is_assignee()
        | ~_is(wanted.isin("in_corso", "risolto"))
    )
    outcome = F.when(reject, REJECTED).when(wanted == F.col("_t_status"), NOOP).otherwise(APPLIED)
    c = _status_result(c, outcome, wanted)
    out = c.select("cmd_id", "ticket_id", "outcome", "new_status", "new_updated_at")
    return WriteResult(outcomes=out, owed={"status_history": lambda: owed_history(c, t.status_history)}, judged=c)


def admin_set_status(t: Tables, commands: DataFrame | None = None) -> WriteResult:
    """An administrator sets any status; unknown or unchanged is a no-op."""
    cmds = distinct_commands(commands if commands is not None else t.require_commands(), "set_status")
    c = command_context(t, cmds.filter(F.col("channel") == "admin"))
    wanted = F.col("status")
    reject = ~actor_is_admin() | ~F.col("_t_exists")
    noop = ~_is(wanted.isin(*schemas.STATUSES)) | (wanted == F.col("_t_status"))
    outcome = F.when(reject, REJECTED).when(noop, NOOP).otherwise(APPLIED)
    c = _status_result(c, outcome, wanted)
    out = c.select("cmd_id", "ticket_id", "outcome", "new_status", "new_updated_at")
    return WriteResult(outcomes=out, owed={"status_history": lambda: owed_history(c, t.status_history)}, judged=c)


# ---------------------------------------------------------------------------
# Priority


def set_priority(t: Tables, commands: DataFrame | None = None) -> WriteResult:
    """Agents (their own tickets) and administrators change the priority of
    tickets not yet done; an unchanged value is a no-op only for agents."""
    cmds = distinct_commands(commands if commands is not None else t.require_commands(), "set_priority")
    c = command_context(t, cmds)
    wanted = F.col("priority")
    channel_ok = (
        F.when(F.col("channel") == "agent", actor_is_staff() & actor_is_assignee())
        .when(F.col("channel") == "admin", actor_is_admin())
        .otherwise(F.lit(False))
    )
    reject = (
        ~F.col("_t_exists")
        | ~_is(wanted.isin(*schemas.PRIORITIES))
        | _is(F.col("_t_status").isin(*schemas.DONE_STATUSES))
        | ~channel_ok
    )
    noop = (F.col("channel") == "agent") & (wanted == F.col("_t_priority"))
    c = c.withColumn("outcome", F.when(reject, REJECTED).when(noop, NOOP).otherwise(APPLIED))
    applied = F.col("outcome") == APPLIED
    c = c.withColumn("new_priority", F.when(applied, wanted).otherwise(F.col("_t_priority")))
    c = c.withColumn("_events", events((applied, "priority", F.col("_t_priority"), wanted)))
    out = c.select("cmd_id", "ticket_id", "outcome", "new_priority")
    return WriteResult(outcomes=out, owed={"status_history": lambda: owed_history(c, t.status_history)}, judged=c)


# ---------------------------------------------------------------------------
# Close and reopen


def rating_score(score_text: Column) -> Column:
    """The integer read from the form's score text when it is 1..5, else NULL."""
    n = js_parse_int(score_text)
    return F.when((n >= 1) & (n <= 5), n)


def blank_to_null(text: Column) -> Column:
    trimmed = js_trim(text)
    return F.when(trimmed != "", trimmed)


def close_tickets(t: Tables, commands: DataFrame | None = None) -> WriteResult:
    """The requester closes a resolved ticket, optionally rating it 1..5.

    A valid score on a ticket that already has a rating rejects the whole
    close (the rating would break uniqueness); without a valid score the
    ticket still closes, unrated.
    """
    cmds = distinct_commands(commands if commands is not None else t.require_commands(), "close")
    rated = t.ratings.select("ticket_id").distinct().withColumn("_has_rating", F.lit(True))
    c = command_context(t, cmds).join(rated, "ticket_id", "left")
    c = c.withColumn("_score", rating_score(F.col("score")))
    due = F.col("_score").isNotNull()
    reject = (
        ~F.col("_t_exists")
        | ~actor_is_owner()
        | ~_is(F.col("_t_status") == "risolto")
        | (due & _is(F.col("_has_rating")))
    )
    c = c.withColumn("outcome", F.when(reject, REJECTED).otherwise(APPLIED))
    applied = F.col("outcome") == APPLIED
    c = (
        c.withColumn("rated", applied & due)
        .withColumn("score", F.when(F.col("rated"), F.col("_score")).cast("int"))
        .withColumn("note", F.when(F.col("rated"), blank_to_null(F.col("note"))))
        .withColumn("_events", events((applied, "status", F.col("_t_status"), F.lit("chiuso"))))
    )
    out = c.select("cmd_id", "ticket_id", "outcome", "rated", "score", "note")
    new_ratings = c.filter(F.col("rated")).select(
        "cmd_id", "ticket_id", F.col("actor_id").alias("user_id"), "score", "note", F.col("ts").alias("created_at")
    )

    def ratings_rows() -> DataFrame:
        return with_fresh_ids(new_ratings, t.ratings, ["cmd_id"], ["created_at"]).select(
            "id", "ticket_id", "user_id", "score", "note", "created_at"
        )

    return WriteResult(
        outcomes=out,
        owed={"status_history": lambda: owed_history(c, t.status_history), "ratings": ratings_rows},
        judged=c,
    )


def reopen_tickets(t: Tables, commands: DataFrame | None = None) -> WriteResult:
    """The requester reopens a closed ticket; assignee and rating are kept."""
    cmds = distinct_commands(commands if commands is not None else t.require_commands(), "reopen")
    c = command_context(t, cmds)
    reject = ~F.col("_t_exists") | ~actor_is_owner() | ~_is(F.col("_t_status") == "chiuso")
    c = c.withColumn("outcome", F.when(reject, REJECTED).otherwise(APPLIED))
    applied = F.col("outcome") == APPLIED
    c = c.withColumn("new_status", F.when(applied, F.lit("aperto")).otherwise(F.col("_t_status")))
    c = c.withColumn("_events", events((applied, "status", F.col("_t_status"), F.lit("aperto"))))
    out = c.select("cmd_id", "ticket_id", "outcome", "new_status")
    return WriteResult(outcomes=out, owed={"status_history": lambda: owed_history(c, t.status_history)}, judged=c)


# ---------------------------------------------------------------------------
# Assignment by an administrator


def assignee_context(t: Tables, c: DataFrame) -> DataFrame:
    """Add the current assignee's name and the requested assignee's row."""
    cur = t.users.select(F.col("id").alias("_t_assignee"), F.col("name").alias("_cur_name"))
    new = t.users.select(
        F.col("id").alias("assignee_id"), F.col("name").alias("_new_name"), F.lit(True).alias("_new_exists")
    )
    return c.join(cur, "_t_assignee", "left").join(new, "assignee_id", "left")


def assignment_effect(c: DataFrame, applied: Column, new_assignee: Column, new_name: Column) -> DataFrame:
    """Ticket after an assignment and the one or two events it owes.

    The assign event holds names ('Non assegnato' for nobody); an 'aperto'
    ticket given an assignee also moves to 'in_corso', logged second.
    """
    moves = applied & new_assignee.isNotNull() & _is(F.col("_t_status") == "aperto")
    old_label = F.coalesce(F.col("_cur_name"), F.lit(schemas.NOBODY_NAME))
    new_label = F.coalesce(F.when(new_assignee.isNotNull(), new_name), F.lit(schemas.NOBODY_NAME))
    return (
        c.withColumn("assigned_to", F.when(applied, new_assignee).otherwise(F.col("_t_assignee")))
        .withColumn("status", F.when(moves, F.lit("in_corso")).otherwise(F.col("_t_status")))
        .withColumn("old_name", F.when(applied, old_label))
        .withColumn("new_name", F.when(applied, new_label))
        .withColumn(
            "_events",
            events(
                (applied, "assign", old_label, new_label),
                (moves, "status", F.lit("aperto"), F.lit("in_corso")),
            ),
        )
        .withColumn("events", F.size("_events").cast("int"))
    )


def assign_tickets(t: Tables, commands: DataFrame | None = None) -> WriteResult:
    """An administrator sets or clears the assignee; always logged."""
    cmds = distinct_commands(commands if commands is not None else t.require_commands(), "assign")
    c = assignee_context(t, command_context(t, cmds))
    reject = ~actor_is_admin() | ~F.col("_t_exists") | (
        F.col("assignee_id").isNotNull() & F.col("_new_exists").isNull()
    )
    c = c.withColumn("outcome", F.when(reject, REJECTED).otherwise(APPLIED))
    c = assignment_effect(c, F.col("outcome") == APPLIED, F.col("assignee_id"), F.col("_new_name"))
    out = c.select("cmd_id", "ticket_id", "outcome", "assigned_to", "status", "old_name", "new_name", "events")
    return WriteResult(outcomes=out, owed={"status_history": lambda: owed_history(c, t.status_history)}, judged=c)
