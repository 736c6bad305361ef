"""Plain-SQL statements of what jobs return, for checking them.

Each statement reads the raw tables as views named after them (users,
tickets, comments, status_history, ratings, commands, user_commands) and
returns the same columns as the job of the same name, with the job's
default parameters.  The statements sit beside the code of each job; this
module only gathers them by job name.
"""

from __future__ import annotations

import importlib

_MODULES = (
    "ticketlake.operators.history",
    "ticketlake.operators.metrics",
    "ticketlake.operators.queues",
    "ticketlake.operators.search",
    "ticketlake.operators.views",
    "ticketlake.operators.workflow",
    "ticketlake.operators.accounts",
    "ticketlake.operators.intake",
    "ticketlake.plans.reports",
    "ticketlake.sources.ingest",
    "ticketlake.streaming.status_feed",
)


def statements() -> dict[str, str]:
    """``{job name: SQL}`` for every job that has a plain-SQL statement."""
    out: dict[str, str] = {}
    for name in _MODULES:
        try:
            mod = importlib.import_module(name)
        except ModuleNotFoundError:
            continue
        for attr in dir(mod):
            if attr.endswith("_SQL") and isinstance(getattr(mod, attr), str) and not attr.startswith("_"):
                out[attr[: -len("_SQL")].lower()] = getattr(mod, attr)
    return out
