"""Ordered application of a mixed ticket command log.

Each command sees its ticket as the previous command on the same ticket left
it.  What it needs from outside its ticket (the actor's role, whether a named
assignee exists, the form checks, the agent an auto-assign request gets) is
joined on first, as of the start of the batch.

The rest is worked out for all commands at once, part by part:

* who the ticket is assigned to: the latest assignment before the command;
* its status, and whether it is rated: each command is a small map from the
  state before it to the state after it (:mod:`ticketlake.functions.states`);
* its priority and time of change: again the latest command that set them.

No step needs all commands of a ticket in one place.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.chains import Chains
from ticketlake.functions.states import with_state_before
from ticketlake.functions.text import js_trim
from ticketlake.operators.assignment import allocate, create_tickets, opening_requests
from ticketlake.operators.common import distinct_commands
from ticketlake.operators.metrics import active_loads
from ticketlake.operators.validation import comment_error
from ticketlake.operators.workflow import (
    APPLIED,
    NOOP,
    REJECTED,
    WriteResult,
    actor_is_admin,
    actor_is_owner,
    actor_is_staff,
    command_context,
    rating_score,
)
from ticketlake.sources import schemas
from ticketlake.sources.tables import Tables

OUTCOME_COLUMNS = (
    "cmd_id", "ticket_id", "action", "outcome", "status", "priority", "assigned_to", "updated_at", "rated", "step",
    "old_status", "old_priority", "old_assigned_to",
)

# What a command can do to a ticket's status, besides setting one outright.
_CLOSE_RATED, _CLOSE, _REOPEN, _ASSIGN = "close with rating", "close", "reopen", "assign"
_EFFECTS = (*schemas.STATUSES, _CLOSE_RATED, _CLOSE, _REOPEN, _ASSIGN)


def _after(effect: str | None, status: str | None, rated: bool) -> tuple[str | None, bool]:
    """A ticket's status, None for one outside the domain, and whether it is rated, after a command."""
    if effect in schemas.STATUSES:
        return effect, rated
    if status == "risolto" and (effect == _CLOSE or (effect == _CLOSE_RATED and not rated)):
        return "chiuso", rated or effect == _CLOSE_RATED
    if (effect, status) == (_REOPEN, "chiuso"):
        return "aperto", rated
    if (effect, status) == (_ASSIGN, "aperto"):
        return "in_corso", rated
    return status, rated


def _tables() -> np.ndarray:
    """For each effect, 0 being none, what it makes of each state: twice the status's place, plus 1 if rated."""
    statuses = (None, *schemas.STATUSES)
    states = [(s, r) for s in statuses for r in (False, True)]
    return np.array([[states.index(_after(e, *s)) for s in states] for e in (None, *_EFFECTS)])


def _place(c: Column, values: tuple[str, ...]) -> Column:
    """1-based place of a value among ``values``; 0 if it is none of them."""
    return F.coalesce(F.array_position(F.array(*map(F.lit, values)), c), F.lit(0)).cast("int")


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def _picks(t: Tables, src: DataFrame) -> DataFrame:
    """``(cmd_id, agent_id)``: the agent for every new ticket and every request to pick one.

    Each takes the least-loaded agent, in request order, and adds one to that
    agent's load; loads start as they are before the batch.
    """
    asked = command_context(t, distinct_commands(src, "auto_assign")).filter(actor_is_admin() & F.col("_t_exists"))
    requests = opening_requests(t, src).select("cmd_id", "ts").unionByName(asked.select("cmd_id", "ts"))
    return allocate(requests, active_loads(t).select("agent_id", "active_load"), ["ts"], ["cmd_id"])


def _with_context(t: Tables, asked: DataFrame, picks: DataFrame) -> DataFrame:
    """Commands on existing and missing tickets with all that doesn't depend on other commands."""
    rated = t.ratings.select("ticket_id").distinct().withColumn("_t_rated", F.lit(True))
    known = t.users.select(F.col("id").alias("assignee_id"), F.lit(True).alias("_known"))
    c = (
        command_context(t, asked)
        .join(rated, "ticket_id", "left")
        .join(picks.withColumnRenamed("agent_id", "_pick"), "cmd_id", "left")
        .join(known, "assignee_id", "left")
    )
    picked = F.col("action") == "auto_assign"
    assigns = picked & F.col("_pick").isNotNull()
    assigns |= (F.col("action") == "assign") & (F.col("assignee_id").isNull() | F.col("_known").isNotNull())
    return c.select(
        *["cmd_id", "ts", "action", "channel", "ticket_id", "actor_id", "status", "priority"],
        F.when(picked, F.col("_pick")).otherwise(F.col("assignee_id")).alias("assignee"),
        (assigns & actor_is_admin() & F.col("_t_exists")).alias("assigns"),
        comment_error(js_trim("content"), F.col("channel")).isNull().alias("comment_ok"),
        rating_score(F.col("score")).isNotNull().alias("scored"),
        actor_is_staff().alias("by_staff"),
        actor_is_admin().alias("by_admin"),
        (F.col("_t_exists") & actor_is_owner()).alias("by_owner"),
        *["_t_exists", "_t_status", "_t_priority", "_t_assignee", "_t_updated_at"],
        _true(F.col("_t_rated")).alias("_t_rated"),
    )


def _effect() -> Column:
    """What a command does to the status if the status allows it, or null."""
    action, wanted = F.col("action"), F.col("status")
    by_agent = (F.col("channel") == "agent") & F.col("by_staff") & F.col("by_assignee") & wanted.isin("in_corso", "risolto")
    by_admin = (F.col("channel") == "admin") & F.col("by_admin") & wanted.isin(*schemas.STATUSES)
    return F.when(
        F.col("_t_exists"),
        F.when((action == "set_status") & (by_agent | by_admin), wanted)
        .when((action == "close") & F.col("by_owner"), F.when(F.col("scored"), _CLOSE_RATED).otherwise(_CLOSE))
        .when((action == "reopen") & F.col("by_owner"), _REOPEN)
        .when(F.col("assigns") & F.col("assignee").isNotNull(), _ASSIGN),
    )


def _outcome() -> Column:
    """The answer to each command, given its ticket's state before it."""
    channel, status = F.col("channel"), F.col("old_status")
    own = F.col("by_staff") & F.col("by_assignee")
    comments = (
        ((channel == "requester") & F.col("by_owner") & (status != "chiuso"))
        | ((channel == "agent") & own)
        | ((channel == "admin") & F.col("by_admin"))
    )
    wanted = F.col("status")
    sets = (
        F.when((channel == "agent") & own & wanted.isin("in_corso", "risolto"), F.when(wanted == status, NOOP).otherwise(APPLIED))
        .when((channel == "agent") | ~F.col("by_admin") | (channel != "admin"), REJECTED)
        .when(wanted.isin(*schemas.STATUSES) & (wanted != status), APPLIED)
        .otherwise(NOOP)
    )
    same = (channel == "agent") & (F.col("priority") == F.col("old_priority"))
    closes = F.col("by_owner") & (status == "risolto") & ~(F.col("scored") & F.col("old_rated"))
    simple = {
        "comment": comments & F.col("comment_ok"),
        "close": closes,
        "reopen": F.col("by_owner") & (status == "chiuso"),
        "assign": F.col("assigns"),
        "auto_assign": F.col("assigns"),
    }
    action = F.col("action")
    out = F.when(~F.col("_t_exists"), REJECTED).when(action == "set_status", sets)
    out = out.when((action == "set_priority") & F.col("prioritises"), F.when(same, NOOP).otherwise(APPLIED))
    for name, ok in simple.items():
        out = out.when((action == name) & _true(ok), APPLIED)
    return out.otherwise(REJECTED)


def _folded(c: DataFrame) -> DataFrame:
    """Outcome of every command, and its ticket before and after it."""
    chains = Chains(["ticket_id"], ["ts", "cmd_id"])
    rows = chains.lay_out(c)
    # The assignee may be cleared, so it travels inside a struct that is never null.
    rows = chains.look_back(rows, _assigned=F.when(F.col("assigns"), F.struct("assignee")))
    before = F.when(F.col("_assigned").isNull(), F.col("_t_assignee")).otherwise(F.col("_assigned.assignee"))
    rows = rows.withColumn("old_assigned_to", before)
    rows = rows.withColumn("by_assignee", F.col("_t_exists") & _true(F.col("old_assigned_to") == F.col("actor_id")))
    start = 2 * _place(F.col("_t_status"), schemas.STATUSES) + F.col("_t_rated").cast("int")
    rows = rows.withColumn("_effect", _place(_effect(), _EFFECTS)).withColumn("_start", start)
    rows = with_state_before(chains, rows, _tables(), "_effect", "_start", "_state")
    # A status outside the domain can only be the one the ticket came with.
    status = F.get(F.array(F.lit(None), *map(F.lit, schemas.STATUSES)), F.floor(F.col("_state") / 2).cast("int"))
    rows = rows.withColumn("old_status", F.coalesce(status, "_t_status"))
    rows = rows.withColumn("old_rated", F.col("_state") % 2 == 1)
    allowed = ((F.col("channel") == "agent") & F.col("by_staff") & F.col("by_assignee")) | (
        (F.col("channel") == "admin") & F.col("by_admin")
    )
    sets = (F.col("action") == "set_priority") & allowed & F.col("priority").isin(*schemas.PRIORITIES)
    sets &= F.col("_t_exists") & ~F.col("old_status").isin(*schemas.DONE_STATUSES)
    rows = rows.withColumn("prioritises", _true(sets)).checkpoint()
    rows = chains.look_back(rows, _priority=F.when(F.col("prioritises"), F.col("priority")))
    rows = rows.withColumn("old_priority", F.coalesce("_priority", "_t_priority")).withColumn("outcome", _outcome())
    applied = F.col("outcome") == APPLIED
    touches = applied & (F.col("action") != "comment")
    rows = chains.look_back(rows.withColumn("_one", F.lit(1)), _updated=F.when(touches, F.col("ts")))
    rows = chains.sum_up(rows, step=F.col("_one"))
    status = (
        F.when(applied & (F.col("action") == "set_status"), F.col("status"))
        .when(applied & (F.col("action") == "close"), "chiuso")
        .when(applied & (F.col("action") == "reopen"), "aperto")
        .when(applied & F.col("assigns") & F.col("assignee").isNotNull() & (F.col("old_status") == "aperto"), "in_corso")
        .otherwise(F.col("old_status"))
    )
    return rows.select(
        *["cmd_id", "ticket_id", "action", "outcome"],
        status.alias("status"),
        F.when(F.col("prioritises"), F.col("priority")).otherwise(F.col("old_priority")).alias("priority"),
        F.when(F.col("assigns"), F.col("assignee")).otherwise(F.col("old_assigned_to")).alias("assigned_to"),
        F.when(touches, F.col("ts")).otherwise(F.coalesce("_updated", "_t_updated_at")).alias("updated_at"),
        (F.col("old_rated") | (applied & (F.col("action") == "close") & F.col("scored"))).alias("rated"),
        F.col("step").cast("int"),
        *["old_status", "old_priority", "old_assigned_to"],
    )


def apply_commands(t: Tables, commands: DataFrame | None = None) -> WriteResult:
    """Apply a mixed command log in request order, each ticket's commands one after another.

    Every command gets one outcome, also one that opens a ticket or names
    none.  Outcomes carry the ticket's state before (``old_*``) and after each
    command; ``rows("tickets")`` gives every ticket after the whole log.
    """
    src = commands if commands is not None else t.require_commands()
    asked = distinct_commands(src).filter(F.coalesce(F.col("action") != "create", F.lit(True)))
    picks = _picks(t, src)
    created = create_tickets(t, src, picks)
    folded = _folded(_with_context(t, asked.filter(F.col("ticket_id").isNotNull()), picks))
    opened = F.col("outcome") == APPLIED
    when = distinct_commands(src, "create").select("cmd_id", "ts")
    new = created.outcomes.join(when, "cmd_id").select(
        "cmd_id",
        "ticket_id",
        F.lit("create").alias("action"),
        "outcome",
        F.when(opened, F.lit("aperto")).alias("status"),
        "priority",
        "assigned_to",
        F.when(opened, F.col("ts")).alias("updated_at"),
        F.lit(False).alias("rated"),
        F.lit(1).alias("step"),
        F.when(opened, F.lit("")).alias("old_status"),
    )
    # A request that names no ticket changes nothing, but it gets its answer.
    nowhere = asked.filter(F.col("ticket_id").isNull()).select(
        "cmd_id", "ticket_id", "action", F.lit(REJECTED).alias("outcome"), F.lit(False).alias("rated"), F.lit(1).alias("step")
    )
    outcomes = folded.unionByName(new, True).unionByName(nowhere, True).select(*OUTCOME_COLUMNS)
    return WriteResult(outcomes=outcomes, owed={"tickets": lambda: tickets_after(t, folded).unionByName(created.rows("tickets"))})


def tickets_after(t: Tables, outcomes: DataFrame) -> DataFrame:
    """Every ticket of ``t`` as the applied commands leave it."""
    state = ["status", "priority", "assigned_to", "updated_at"]
    last = (
        outcomes.filter((F.col("action") != "create") & (F.col("outcome") == APPLIED))
        .groupBy(F.col("ticket_id").alias("id"))
        .agg(F.max(F.struct("step", *state)).alias("_last"))
    )
    return t.tickets.join(last, "id", "left").select(
        *[
            F.when(F.col("_last").isNull(), F.col(c)).otherwise(F.col("_last")[c]).alias(c) if c in state else F.col(c)
            for c in schemas.TICKETS.names
        ]
    )
