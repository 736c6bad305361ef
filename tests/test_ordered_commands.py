"""Mixed command logs against a model that applies one command after another.

Tickets, people and requests are made up for the test.
"""

import random

import pytest

from small_service import BIG, march
from ticketlake.operators.ordered import apply_commands
from ticketlake.sources import schemas

STAFF = {1: "admin", 11: "operatore", BIG: "operatore", 21: "utente", 22: "utente"}


def random_log(seed, n):
    """A third of all commands are for ticket 101."""
    rng = random.Random(seed)
    log = []
    for i in range(n):
        row = dict.fromkeys(schemas.COMMANDS.names)
        action = rng.choice(["comment", "set_status", "set_status", "set_priority", "close", "close", "reopen", "assign"])
        at = march(21, 8, rng.randrange(60))
        row |= dict(cmd_id=i, ts=at, received_at=at, action=action)
        row["ticket_id"] = rng.choice([101, 101, 101, 101, 102, 103, 104, 105, 106, 107, 108, 999])
        row["actor_id"] = rng.choice([1, 1, 1, 11, BIG, 21, 21, 22, None])
        row["channel"] = rng.choice(["requester", "agent", "admin", "admin"])
        row["status"] = rng.choice([*schemas.STATUSES, "boh", None])
        row["priority"] = rng.choice([*schemas.PRIORITIES, "boh", None])
        row["assignee_id"] = rng.choice([None, 11, BIG, 21, 998])
        row["score"] = rng.choice([None, None, "5", "9"])
        row["content"] = rng.choice(["ok", " ", None])
        log.append(row)
    return log


def one_by_one(tickets, rated, log):
    """Outcome and ticket after each command, by the service's rules."""
    state = {t.id: dict(status=t.status, priority=t.priority, to=t.assigned_to, at=t.updated_at, owner=t.user_id, rated=t.id in rated) for t in tickets}
    found = {}
    for c in sorted(log, key=lambda c: (c["ts"], c["cmd_id"])):
        t, outcome = state.get(c["ticket_id"]), "rejected"
        if t:
            role, me, action, channel = STAFF.get(c["actor_id"]), c["actor_id"], c["action"], c["channel"]
            admin = role == "admin"
            owner = me is not None and me == t["owner"]
            agent = role in schemas.STAFF_ROLES and me == t["to"]
            change = {}
            if action == "comment" and c["content"] == "ok":
                if (channel == "requester" and owner and t["status"] != "chiuso") or (channel == "agent" and agent) or (channel == "admin" and admin):
                    outcome = "applied"
            elif action == "set_status" and channel == "agent" and agent and c["status"] in ("in_corso", "risolto"):
                change = {"status": c["status"]} if c["status"] != t["status"] else None
            elif action == "set_status" and channel == "admin" and admin:
                change = {"status": c["status"]} if c["status"] in schemas.STATUSES and c["status"] != t["status"] else None
            elif action == "set_priority" and c["priority"] in schemas.PRIORITIES and t["status"] not in schemas.DONE_STATUSES:
                if channel == "agent" and agent:
                    change = {"priority": c["priority"]} if c["priority"] != t["priority"] else None
                elif channel == "admin" and admin:
                    change = {"priority": c["priority"]}
            elif action == "close" and owner and t["status"] == "risolto" and not (c["score"] == "5" and t["rated"]):
                change = {"status": "chiuso", "rated": t["rated"] or c["score"] == "5"}
            elif action == "reopen" and owner and t["status"] == "chiuso":
                change = {"status": "aperto"}
            elif action == "assign" and admin and c["assignee_id"] in (None, *STAFF):
                change = {"to": c["assignee_id"]}
                if t["status"] == "aperto" and c["assignee_id"] is not None:
                    change["status"] = "in_corso"
            if change is None:
                outcome = "noop"
            elif change:
                t |= change | {"at": c["ts"]}
                outcome = "applied"
        found[c["cmd_id"]] = (outcome, *((t["status"], t["priority"], t["to"], t["at"], t["rated"]) if t else (None, None, None, None, False)))
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_equal_to_one_by_one(spark, tables, seed):
    log = random_log(seed, 1500)
    asked = spark.createDataFrame([tuple(c.values()) for c in log], schemas.COMMANDS)
    expected = one_by_one(tables.tickets.collect(), {103}, log)
    result = apply_commands(tables, asked)
    rows = result.outcomes.collect()
    assert {r.cmd_id: (r.outcome, r.status, r.priority, r.assigned_to, r.updated_at, r.rated) for r in rows} == expected
    assert {"applied", "noop", "rejected"} == {r.outcome for r in rows}
    assert sorted(r.step for r in rows if r.ticket_id == 101) == list(range(1, 1 + sum(c["ticket_id"] == 101 for c in log)))
    last = {}
    for c in sorted(log, key=lambda c: (c["ts"], c["cmd_id"])):
        last[c["ticket_id"]] = expected[c["cmd_id"]]
    after = {t.id: (t.status, t.priority, t.assigned_to, t.updated_at) for t in result.rows("tickets").collect()}
    assert len(after) == 8 and all(after[i] == found[1:5] for i, found in last.items() if i != 999)
