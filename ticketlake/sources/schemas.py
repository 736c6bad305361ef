"""Declared schemas and value domains of the ticket tables and command logs.

Stored values are Italian because they are data; column names are English.
Times are TIMESTAMP_NTZ holding UTC wall time in whole seconds.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Value domains, in the service's own vocabulary.
ROLES = ("utente", "operatore", "admin")
STAFF_ROLES = ("operatore", "admin")
AGENT_ROLE = "operatore"
ADMIN_ROLE = "admin"
REQUESTER_ROLE = "utente"

STATUSES = ("aperto", "in_corso", "risolto", "chiuso")
ACTIVE_STATUSES = ("aperto", "in_corso")
DONE_STATUSES = ("risolto", "chiuso")
PRIORITIES = ("bassa", "media", "alta", "urgente")
CATEGORIES = ("tecnico", "account", "fatturazione", "altro")
EVENT_TYPES = ("status", "priority", "assign")

# Name written in the change log when a ticket has no assignee.
NOBODY_NAME = "Non assegnato"

TICKET_ACTIONS = (
    "create",
    "comment",
    "set_status",
    "set_priority",
    "close",
    "reopen",
    "assign",
    "auto_assign",
)
USER_ACTIONS = ("register", "create_user", "update_profile", "update_user", "delete_user")
CHANNELS = ("requester", "agent", "admin")

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


USERS = _struct(
    ("id", _L, False),
    ("email", _S, False),
    ("password_hash", _S, False),
    ("name", _S, False),
    ("role", _S, False),
    ("created_at", _TS, True),
)

TICKETS = _struct(
    ("id", _L, False),
    ("user_id", _L, False),
    ("title", _S, False),
    ("description", _S, False),
    ("category", _S, False),
    ("status", _S, False),
    ("priority", _S, False),
    ("assigned_to", _L, True),
    ("created_at", _TS, True),
    ("updated_at", _TS, True),
)

COMMENTS = _struct(
    ("id", _L, False),
    ("ticket_id", _L, False),
    ("user_id", _L, False),
    ("content", _S, False),
    ("is_internal", _I, False),
    ("created_at", _TS, True),
)

STATUS_HISTORY = _struct(
    ("id", _L, False),
    ("ticket_id", _L, False),
    ("changed_by", _L, False),
    ("event_type", _S, False),
    ("old_value", _S, True),
    ("new_value", _S, False),
    ("changed_at", _TS, True),
)

RATINGS = _struct(
    ("id", _L, False),
    ("ticket_id", _L, False),
    ("user_id", _L, False),
    ("score", _I, False),
    ("note", _S, True),
    ("created_at", _TS, True),
)

COMMANDS = _struct(
    ("cmd_id", _L, False),
    ("ts", _TS, False),
    ("received_at", _TS, False),
    ("actor_id", _L, True),
    ("action", _S, False),
    ("ticket_id", _L, True),
    ("channel", _S, False),
    ("title", _S, True),
    ("description", _S, True),
    ("category", _S, True),
    ("priority", _S, True),
    ("status", _S, True),
    ("assignee_id", _L, True),
    ("content", _S, True),
    ("is_internal", _S, True),
    ("score", _S, True),
    ("note", _S, True),
)

USER_COMMANDS = _struct(
    ("cmd_id", _L, False),
    ("ts", _TS, False),
    ("received_at", _TS, False),
    ("actor_id", _L, True),
    ("action", _S, False),
    ("user_id", _L, True),
    ("name", _S, True),
    ("email", _S, True),
    ("role", _S, True),
    ("password_hash", _S, True),
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "users": USERS,
    "tickets": TICKETS,
    "comments": COMMENTS,
    "status_history": STATUS_HISTORY,
    "ratings": RATINGS,
    "commands": COMMANDS,
    "user_commands": USER_COMMANDS,
}

# The five tables of the operational store, in the order their keys settle:
# accounts first, then tickets, then the tables that point at tickets.
CORE_TABLES = ("users", "tickets", "comments", "status_history", "ratings")


def not_null_columns(table: str) -> list[str]:
    """Columns declared NOT NULL, in declaration order."""
    return [f.name for f in TABLE_SCHEMAS[table].fields if not f.nullable]
