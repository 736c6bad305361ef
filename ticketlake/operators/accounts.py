"""Account writes: registration and creation, profile and admin edits,
deletion with ticket unassignment.

"First request wins" rules are a minimum over ``(ts, cmd_id)`` per key
(partial aggregation, so a hot e-mail or user costs one row per task),
joined back on the full ``(key, ts, cmd_id)`` so the join is not skewed.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.operators.common import distinct_commands
from ticketlake.operators.validation import user_form
from ticketlake.operators.views import deletion_counts, email_conflicts
from ticketlake.operators.workflow import APPLIED, REJECTED, WriteResult, with_fresh_ids
from ticketlake.sources import schemas
from ticketlake.sources.tables import Tables


def _actor_roles(t: Tables) -> DataFrame:
    return t.users.select(F.col("id").alias("actor_id"), F.col("role").alias("_actor_role"))


def first_per_key(df: DataFrame, key: str, eligible: Column) -> DataFrame:
    """``(cmd_id, _first)``: whether each eligible row is the earliest by
    ``(ts, cmd_id)`` among eligible rows sharing ``key``."""
    elig = df.filter(eligible)
    winners = elig.groupBy(key).agg(F.min(F.struct("ts", "cmd_id")).alias("_w")).select(
        key, F.col("_w.ts").alias("ts"), F.col("_w.cmd_id").alias("cmd_id")
    )
    return elig.select(key, "ts", "cmd_id").join(winners.withColumn("_first", F.lit(True)), [key, "ts", "cmd_id"], "left").select(
        "cmd_id", F.coalesce("_first", F.lit(False)).alias("_first")
    )


def create_users(t: Tables, user_commands: DataFrame | None = None) -> WriteResult:
    """Self-registrations and administrator-created accounts.

    Rejected on a form error, a non-admin creator, an e-mail already held
    exactly, or an earlier accepted request for the same e-mail.
    Registration always gives the requester role.  Each new account is owed a
    welcome message, which carries no password.
    """
    src = user_commands if user_commands is not None else t.require_user_commands()
    c = distinct_commands(src, "register", "create_user").join(_actor_roles(t), "actor_id", "left")
    n, e, errors = user_form(F.col("action"), F.col("name"), F.col("email"), F.col("role"))
    c = c.withColumn("_name", n).withColumn("_email", e).withColumn("_errors", errors)
    taken = t.users.select(F.col("email").alias("_email")).distinct().withColumn("_taken", F.lit(True))
    c = c.join(taken, "_email", "left")
    ok = (
        (F.size("_errors") == 0)
        & ((F.col("action") == "register") | F.coalesce(F.col("_actor_role") == schemas.ADMIN_ROLE, F.lit(False)))
        & F.col("_taken").isNull()
    )
    c = c.withColumn("_ok", ok)
    first = first_per_key(c.withColumnRenamed("_email", "_key"), "_key", F.col("_ok"))
    c = c.join(first, "cmd_id", "left")
    applied = F.col("_ok") & F.coalesce("_first", F.lit(False))
    c = c.withColumn("outcome", F.when(applied, APPLIED).otherwise(REJECTED))
    is_applied = F.col("outcome") == APPLIED
    c = c.withColumn(
        "_role", F.when(F.col("action") == "register", F.lit(schemas.REQUESTER_ROLE)).otherwise(F.col("role"))
    )
    new = c.filter(is_applied).select(
        "cmd_id",
        "ts",
        F.col("_email").alias("email"),
        "password_hash",
        F.col("_name").alias("name"),
        F.col("_role").alias("role"),
        F.col("ts").alias("created_at"),
    )
    new = with_fresh_ids(new, t.users, ["cmd_id"], ["ts"])
    ids = new.select("cmd_id", F.col("id").alias("user_id"))
    out = c.drop("user_id").join(ids, "cmd_id", "left").select(
        "cmd_id",
        "outcome",
        "user_id",
        F.when(is_applied, F.col("_name")).alias("name"),
        F.when(is_applied, F.col("_email")).alias("email"),
        F.when(is_applied, F.col("_role")).alias("role"),
    )
    users_rows = new.select("id", "email", "password_hash", "name", "role", "created_at")
    welcomes = new.select(
        "cmd_id",
        F.lit("welcome").alias("kind"),
        F.col("id").alias("recipient_id"),
        F.col("email").alias("recipient_email"),
        F.lit(None).cast("long").alias("ticket_id"),
        F.lit("Welcome to the help desk").alias("subject"),
    )
    return WriteResult(outcomes=out, owed={"users": lambda: users_rows, "notifications": lambda: welcomes}, judged=new)


def update_users(t: Tables, user_commands: DataFrame | None = None) -> WriteResult:
    """Profile edits by requesters and account edits by administrators,
    each judged alone against the current accounts."""
    src = user_commands if user_commands is not None else t.require_user_commands()
    c = distinct_commands(src, "update_profile", "update_user").join(_actor_roles(t), "actor_id", "left")
    target = t.users.select(
        F.col("id").alias("user_id"),
        F.col("name").alias("_cur_name"),
        F.col("email").alias("_cur_email"),
        F.col("role").alias("_cur_role"),
        F.lit(True).alias("_exists"),
    )
    c = c.join(target, "user_id", "left")
    n, e, errors = user_form(F.col("action"), F.col("name"), F.col("email"), F.col("role"))
    conflicts = email_conflicts(replace(t, user_commands=src)).select("cmd_id", F.lit(True).alias("_conflict"))
    c = c.withColumn("_name", n).withColumn("_email", e).withColumn("_errors", errors).join(conflicts, "cmd_id", "left")
    profile_ok = (
        (F.col("action") == "update_profile")
        & F.coalesce(F.col("actor_id") == F.col("user_id"), F.lit(False))
        & F.coalesce(F.col("_cur_role") == schemas.REQUESTER_ROLE, F.lit(False))
    )
    admin_ok = (
        (F.col("action") == "update_user")
        & F.coalesce(F.col("_actor_role") == schemas.ADMIN_ROLE, F.lit(False))
        & F.col("_exists").isNotNull()
        & F.coalesce(F.col("_cur_role") != schemas.ADMIN_ROLE, F.lit(False))
    )
    ok = (profile_ok | admin_ok) & (F.size("_errors") == 0) & F.col("_conflict").isNull()
    c = c.withColumn("outcome", F.when(ok, APPLIED).otherwise(REJECTED))
    applied = F.col("outcome") == APPLIED
    new_role = F.when(applied & (F.col("action") == "update_user"), F.col("role")).otherwise(F.col("_cur_role"))
    out = c.select(
        "cmd_id",
        "user_id",
        "outcome",
        F.when(applied, F.col("_name")).otherwise(F.col("_cur_name")).alias("name"),
        F.when(applied, F.col("_email")).otherwise(F.col("_cur_email")).alias("email"),
        new_role.alias("role"),
        (applied & F.col("password_hash").isNotNull()).alias("hash_changed"),
    )
    changes = c.filter(applied).select(
        "user_id", "ts", "cmd_id", F.col("_name").alias("name"), F.col("_email").alias("email"),
        F.when(F.col("action") == "update_user", F.col("role")).alias("role"), "password_hash",
    )
    return WriteResult(outcomes=out, owed={"user_changes": lambda: changes})


def delete_users(t: Tables, user_commands: DataFrame | None = None) -> WriteResult:
    """Delete non-admins with nothing raised or written; unassign their
    tickets first (done ones too), with no change-log row."""
    src = user_commands if user_commands is not None else t.require_user_commands()
    c = distinct_commands(src, "delete_user").join(_actor_roles(t), "actor_id", "left")
    counts = deletion_counts(t).select(
        "user_id", ((F.col("tickets_raised") + F.col("comments_written") + F.col("history_rows")) > 0).alias("_blocked")
    )
    target = t.users.select(F.col("id").alias("user_id"), F.col("role").alias("_role"))
    c = c.join(target, "user_id", "left").join(counts, "user_id", "left")
    ok = (
        F.coalesce(F.col("_actor_role") == schemas.ADMIN_ROLE, F.lit(False))
        & F.col("_role").isNotNull()
        & (F.col("_role") != schemas.ADMIN_ROLE)
        & ~F.coalesce(F.col("_blocked"), F.lit(False))
    )
    c = c.withColumn("_ok", ok)
    first = first_per_key(c.withColumn("_key", F.col("user_id")), "_key", F.col("_ok"))
    c = c.join(first, "cmd_id", "left")
    c = c.withColumn("outcome", F.when(F.col("_ok") & F.coalesce("_first", F.lit(False)), APPLIED).otherwise(REJECTED))
    held = (
        t.tickets.filter(F.col("assigned_to").isNotNull())
        .groupBy(F.col("assigned_to").alias("user_id"))
        .agg(F.count(F.lit(1)).alias("_held"))
    )
    c = c.join(held, "user_id", "left")
    applied = F.col("outcome") == APPLIED
    out = c.select(
        "cmd_id",
        "user_id",
        "outcome",
        F.when(applied, F.coalesce("_held", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("tickets_unassigned"),
    )
    deleted = c.filter(applied).select("user_id")

    def users_after() -> DataFrame:
        return t.users.join(deleted.withColumnRenamed("user_id", "id"), "id", "left_anti").select(*t.users.columns)

    def tickets_after() -> DataFrame:
        gone = deleted.select(F.col("user_id").alias("assigned_to"), F.lit(True).alias("_gone"))
        return (
            t.tickets.join(gone, "assigned_to", "left")
            .withColumn("assigned_to", F.when(F.col("_gone").isNull(), F.col("assigned_to")))
            .select(*t.tickets.columns)
        )

    return WriteResult(outcomes=out, owed={"users": users_after, "tickets": tickets_after}, whole=frozenset({"users", "tickets"}), judged=c)
