"""A batch of account requests, each seeing what the ones before it left.

Whether a request is accepted can hang on earlier ones: an address is free
because its holder moved to another one, which was free because an account was
deleted, and so on.  All requests are first taken as accepted if nothing
outside the batch speaks against them.  Then all are judged again at the same time, by
what the accepted ones before them did to the account and to the address, until
no answer changes.  An answer depends on earlier requests only, so each
round settles at least the next link of every chain, and the end is what one
request after another would give.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.chains import Chains
from ticketlake.operators.common import distinct_commands
from ticketlake.operators.validation import user_form
from ticketlake.operators.views import deletion_counts
from ticketlake.operators.workflow import APPLIED, REJECTED, WriteResult, with_fresh_ids
from ticketlake.sources import schemas
from ticketlake.sources.tables import Tables

_CREATES, _UPDATES = ("register", "create_user"), ("update_profile", "update_user")


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def _with_context(t: Tables, asked: DataFrame) -> DataFrame:
    """Requests with their account and address as before the batch, and what already speaks against them."""
    name, email, errors = user_form(F.col("action"), F.col("name"), F.col("email"), F.col("role"))
    action = F.col("action")
    form = action.isin(*_CREATES, *_UPDATES)
    c = asked.select(
        *["cmd_id", "ts", "action", "actor_id", "user_id", "password_hash"],
        name.alias("name"),
        F.when(form, email).alias("wants"),
        F.when(action == "register", schemas.REQUESTER_ROLE).when(form & (action != "update_profile"), F.col("role")).alias("role"),
        (form & (F.size(errors) > 0)).alias("_bad_form"),
    )
    account = t.users.select(F.col("id").alias("user_id"), F.col("email").alias("cur_email"), F.col("role").alias("cur_role"))
    actor = t.users.select(F.col("id").alias("actor_id"), (F.col("role") == schemas.ADMIN_ROLE).alias("_by_admin"))
    used = F.col("tickets_raised") + F.col("comments_written") + F.col("history_rows") > 0
    used = deletion_counts(t).filter(used).select("user_id", F.lit(True).alias("_used"))
    held = t.users.groupBy(F.col("email").alias("wants")).agg(F.count(F.lit(1)).alias("held"))
    c = c.join(account, "user_id", "left").join(actor, "actor_id", "left").join(used, "user_id", "left").join(held, "wants", "left")
    by_admin = _true(F.col("_by_admin"))
    against = (
        F.when(F.col("_bad_form"), "form")
        .when(~form & (action != "delete_user"), "unknown_action")
        .when((action == "update_profile") & ~_true(F.col("actor_id") == F.col("user_id")), "not_allowed")
        .when(~action.isin("register", "update_profile") & ~by_admin, "not_allowed")
        .when(~action.isin(*_CREATES) & F.col("cur_role").isNull(), "no_account")
        .when(action.isin("update_user", "delete_user") & (F.col("cur_role") == schemas.ADMIN_ROLE), "not_allowed")
        .when((action == "delete_user") & _true(F.col("_used")), "in_use")
    )
    c = c.withColumn("against", against).withColumn("held", F.coalesce("held", F.lit(0)))
    return c.withColumn("reason", F.col("against")).drop("_bad_form", "_by_admin", "_used")


def _judged(rows: DataFrame, by_account: Chains) -> DataFrame:
    """``rows`` with ``reason`` as it follows from the requests accepted so far; null accepts."""
    accepted = F.col("reason").isNull()
    updates, deletes = F.col("action").isin(*_UPDATES), F.col("action") == "delete_user"
    seen = by_account.look_back(
        rows,
        _gone=F.when(accepted & deletes, F.lit(True)),
        _email=F.when(accepted & updates, F.col("wants")),
        _role=F.when(accepted & (F.col("action") == "update_user"), F.col("role")),
    ).withColumn("_had", F.coalesce("_email", "cur_email"))

    def change(email: str, order: int, by: int) -> Column:
        return F.struct(F.col(email).alias("email"), F.lit(order).alias("order"), F.lit(by).alias("by"))

    # A request asks who holds its address, then gives one up and takes one.
    changes = F.array_compact(
        F.array(
            F.when(F.col("wants").isNotNull(), change("wants", 0, 0)),
            F.when(accepted & (updates | deletes), change("_had", 1, -1)),
            F.when(accepted & F.col("wants").isNotNull(), change("wants", 2, 1)),
        )
    )
    by_address = Chains(["email"], ["ts", "cmd_id", "order"])
    changes = by_address.lay_out(seen.select("ts", "cmd_id", F.explode(changes).alias("c")).select("ts", "cmd_id", "c.*"))
    holders = by_address.sum_up(changes, holders=F.col("by")).filter(F.col("order") == 0).select("cmd_id", "holders")
    itself = _true(updates & (F.col("_had") == F.col("wants"))).cast("int")
    taken = F.col("held") + F.coalesce("holders", F.lit(0)) - itself > 0
    own = (F.col("action") == "update_profile") & (F.coalesce("_role", "cur_role") != schemas.REQUESTER_ROLE)
    reason = (
        F.when(F.col("against").isNotNull(), F.col("against"))
        .when(_true(F.col("_gone")), "no_account")
        .when(own, "not_allowed")
        .when(F.col("wants").isNotNull() & taken, "email_taken")
    )
    judged = seen.join(holders, "cmd_id", "left").withColumn("_before", F.col("reason")).withColumn("reason", reason)
    return judged.select(*rows.columns, "_before").checkpoint()


def apply_account_requests(t: Tables, user_commands: DataFrame | None = None) -> WriteResult:
    """Registrations, new accounts, edits and deletions in request order.

    Outcomes say what became of each request: ``user_id`` is the account, also
    a new one, and ``reason`` why a request was rejected.  Owed are all
    accounts as the batch leaves them, the tickets that lost their assignee, and
    a welcome to each new account.  New ids lie above every id that the
    accounts or the requests name.
    """
    asked = distinct_commands(user_commands if user_commands is not None else t.require_user_commands())
    by_account = Chains(["user_id"], ["ts", "cmd_id"])
    rows = by_account.lay_out(_with_context(t, asked))
    while True:
        rows = _judged(rows, by_account)
        changed = ~F.col("reason").isNull().eqNullSafe(F.col("_before").isNull())
        if rows.filter(changed).isEmpty():
            break
        rows = rows.drop("_before")
    accepted = rows.filter(F.col("reason").isNull())
    new = accepted.filter(F.col("action").isin(*_CREATES)).select(
        "cmd_id", F.col("wants").alias("email"), "password_hash", "name", "role", F.col("ts").alias("created_at")
    )
    named = t.users.select("id").unionByName(asked.select(F.col("user_id").alias("id")))
    new = with_fresh_ids(new, named, ["cmd_id"], ["created_at"]).checkpoint()
    ids = new.select("cmd_id", F.col("id").alias("_new_id"))
    outcomes = rows.join(ids, "cmd_id", "left").select(
        "cmd_id",
        "action",
        F.when(F.col("action").isin(*_CREATES), F.col("_new_id")).otherwise(F.col("user_id")).alias("user_id"),
        F.when(F.col("reason").isNull(), APPLIED).otherwise(REJECTED).alias("outcome"),
        "reason",
    )
    gone = accepted.filter(F.col("action") == "delete_user").select(F.col("user_id").alias("id"))

    def users() -> DataFrame:
        place = F.struct("ts", "cmd_id")
        edits = accepted.filter(F.col("action").isin(*_UPDATES)).groupBy(F.col("user_id").alias("id"))
        given = {"email": "wants", "password_hash": "password_hash", "name": "name", "role": "role"}
        edits = edits.agg(*[F.max_by(c, F.when(F.col(c).isNotNull(), place)).alias(f"_{n}") for n, c in given.items()])
        kept = t.users.join(gone, "id", "left_anti").join(edits, "id", "left")
        kept = kept.select(*[F.coalesce(f"_{c}", c).alias(c) if c in given else F.col(c) for c in schemas.USERS.names])
        return kept.unionByName(new.select(*schemas.USERS.names))

    def tickets() -> DataFrame:
        lost = t.tickets.join(gone.withColumnRenamed("id", "assigned_to"), "assigned_to", "left_semi")
        return lost.withColumn("assigned_to", F.lit(None).cast("long")).select(*schemas.TICKETS.names)

    def notifications() -> DataFrame:
        return new.select(
            "cmd_id",
            F.lit("welcome").alias("kind"),
            F.col("id").alias("recipient_id"),
            F.col("email").alias("recipient_email"),
            F.lit(None).cast("long").alias("ticket_id"),
            F.lit("Welcome to the help desk").alias("subject"),
        )

    return WriteResult(
        outcomes=outcomes,
        owed={"users": users, "tickets": tickets, "notifications": notifications},
        whole=frozenset({"users"}),
        keys={"tickets": "id"},
    )
