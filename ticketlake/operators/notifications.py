"""Notification outbox: one row per e-mail owed by the applied commands of a
batch.  Choosing recipients is data work; delivery is not done here.

Routing: a new account is welcomed; a new ticket notifies its requester; an
assignment to someone notifies the assignee and the requester; a status
set by staff notifies the requester (inviting a rating when resolved); a
requester's comment notifies the assignee, if any; a public comment on the
agent channel notifies the requester.  Internal notes, admin-channel
comments, priority changes, closing, reopening and unassigning notify
nobody.  Messages never carry passwords or hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.operators.accounts import create_users
from ticketlake.operators.common import distinct_commands
from ticketlake.operators.ordered import apply_commands
from ticketlake.operators.validation import internal_flag
from ticketlake.operators.workflow import APPLIED
from ticketlake.sources.tables import Tables

OUTBOX_COLUMNS = ("cmd_id", "kind", "recipient_id", "recipient_email", "ticket_id", "subject")


def _msg(kind: str, recipient: Column, subject: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), recipient.alias("recipient_id"), subject.alias("subject"))


def ticket_messages(t: Tables, applied: DataFrame) -> DataFrame:
    """E-mails owed by applied ticket commands, given with the state each left its ticket in."""
    owners = t.tickets.select(F.col("id").alias("ticket_id"), F.col("user_id").alias("_owner"))
    f = applied.join(owners, "ticket_id", "left")
    ref = F.concat(F.lit("#"), F.col("ticket_id").cast("string"))
    public_agent_comment = (F.col("channel") == "agent") & (internal_flag(F.col("is_internal"), F.col("channel")) == 0)
    msgs = F.array_compact(
        F.array(
            F.when(
                F.col("action") == "create",
                _msg("ticket_created", F.col("actor_id"), F.concat(F.lit("Ticket opened: "), ref)),
            ),
            F.when(
                F.col("action").isin("assign", "auto_assign") & F.col("assigned_to").isNotNull(),
                _msg("ticket_assigned_agent", F.col("assigned_to"), F.concat(F.lit("Ticket assigned to you: "), ref)),
            ),
            F.when(
                F.col("action").isin("assign", "auto_assign") & F.col("assigned_to").isNotNull(),
                _msg("ticket_assigned_owner", F.col("_owner"), F.concat(F.lit("Your ticket has an agent: "), ref)),
            ),
            F.when(
                (F.col("action") == "set_status") & (F.col("status") == "risolto"),
                _msg("ticket_resolved", F.col("_owner"), F.concat(F.lit("Resolved, please rate us: "), ref)),
            ),
            F.when(
                (F.col("action") == "set_status") & (F.col("status") != "risolto"),
                _msg("status_changed", F.col("_owner"), F.concat(F.lit("Status now "), F.col("status"), F.lit(": "), ref)),
            ),
            F.when(
                (F.col("action") == "comment") & (F.col("channel") == "requester") & F.col("assigned_to").isNotNull(),
                _msg("new_comment", F.col("assigned_to"), F.concat(F.lit("New reply from the requester: "), ref)),
            ),
            F.when(
                (F.col("action") == "comment") & public_agent_comment,
                _msg("new_comment", F.col("_owner"), F.concat(F.lit("New reply from support: "), ref)),
            ),
        )
    )
    owed = f.select("cmd_id", "ticket_id", F.explode(msgs).alias("m")).select("cmd_id", "ticket_id", "m.*")
    emails = t.users.select(F.col("id").alias("recipient_id"), F.col("email").alias("recipient_email"))
    return owed.join(emails, "recipient_id", "left").select(*OUTBOX_COLUMNS)


def notification_outbox(t: Tables) -> DataFrame:
    """Every e-mail owed by the applied commands of both logs."""
    asked = distinct_commands(t.require_commands()).select("cmd_id", "actor_id", "channel", "is_internal")
    applied = apply_commands(t).outcomes.filter(F.col("outcome") == APPLIED).join(asked, "cmd_id")
    return ticket_messages(t, applied).unionByName(create_users(t).rows("notifications"))
