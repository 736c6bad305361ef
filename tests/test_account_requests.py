"""Account batches against a model that applies one request after another.

Accounts and requests are made up for the test.
"""

import random

import pytest

from small_service import BIG, march
from ticketlake.operators.account_requests import apply_account_requests
from ticketlake.sources import schemas

CREATES = ("register", "create_user")


def request(cmd_id, action, actor_id=None, minute=None, **given):
    row = dict.fromkeys(schemas.USER_COMMANDS.names)
    at = march(21, 8, cmd_id % 60 if minute is None else minute)
    return row | dict(cmd_id=cmd_id, ts=at, received_at=at, action=action, actor_id=actor_id) | given


def frame(spark, log):
    return spark.createDataFrame([tuple(r.values()) for r in log], schemas.USER_COMMANDS)


def idle_accounts(spark, tables):
    more = [(i, f"e{i % 5}@x.it" if i < 35 else f"u{i}@x.it", "h", "N", "utente", march(1)) for i in range(31, 41)]
    held = [(120, 21, "z", "d", "altro", "risolto", "alta", 33, march(2), march(2))]
    return tables.with_(
        users=tables.users.unionByName(spark.createDataFrame(more, schemas.USERS)),
        tickets=tables.tickets.unionByName(spark.createDataFrame(held, schemas.TICKETS)),
    )


def one_by_one(users, used, log):
    state = {u.id: dict(email=u.email, name=u.name, role=u.role, hash=u.password_hash) for u in users}
    outcomes, new = {}, 0
    for r in sorted(log, key=lambda r: (r["ts"], r["cmd_id"])):
        action, target = r["action"], state.get(r["user_id"])
        by_admin = r["actor_id"] == 1
        ok = action == "delete_user" or (r["name"] == "N" and (action in ("register", "update_profile") or r["role"] != "capo"))
        if action in CREATES:
            ok &= action == "register" or by_admin
        elif action == "update_profile":
            ok &= target is not None and r["actor_id"] == r["user_id"] and target["role"] == "utente"
        else:
            ok &= target is not None and by_admin and target["role"] != "admin"
        if action == "delete_user":
            ok &= r["user_id"] not in used
        else:
            ok &= all(u["email"] != r["email"] for u in state.values() if u is not target)
        outcomes[r["cmd_id"]] = "applied" if ok else "rejected"
        if not ok:
            continue
        if action == "delete_user":
            del state[r["user_id"]]
            continue
        if action in CREATES:
            new += 1
            target = state[f"new {new}"] = dict(role="utente")
        target |= dict(email=r["email"], name=r["name"])
        if action in ("create_user", "update_user"):
            target["role"] = r["role"]
        if r["password_hash"] or action in CREATES:
            target["hash"] = r["password_hash"]
    return outcomes, sorted(tuple(map(str, (u["email"], u["name"], u["role"], u["hash"]))) for u in state.values())


@pytest.mark.parametrize("seed", [1])
def test_equal_to_one_by_one(spark, tables, seed):
    """A third of the requests want the same address, and many addresses pass from hand to hand."""
    t, rng, log = idle_accounts(spark, tables), random.Random(seed), []
    for i in range(36):
        user = rng.choice([*range(31, 41), *range(31, 41), 1, 11, 999])
        given = dict(
            user_id=user, name=rng.choice(["N"] * 9 + [" "]), email=f"e{rng.choice([0, 0, 0, 1, 2, 3, 4, 5, 6])}@x.it",
            role=rng.choice(["utente", "utente", "operatore", "capo"]), password_hash=rng.choice(["p", "q"]),
        )
        action = rng.choice([*["update_profile"] * 6, *["update_user"] * 6, "register", "create_user", "delete_user"])
        if action in CREATES:
            given["user_id"] = None
        elif action == "delete_user":
            given = dict(user_id=user)
        log.append(request(i, action, user if action == "update_profile" else rng.choice([1, 1, 1, 11]), rng.randrange(60), **given))
    expected, accounts = one_by_one(t.users.collect(), {1, 11, BIG, 21, 22} - {11}, log)
    result = apply_account_requests(t, frame(spark, log))
    assert {r.cmd_id: r.outcome for r in result.outcomes.collect()} == expected
    assert len(set(expected.values())) == 2
    users = result.rows("users").collect()
    assert sorted((u.email, u.name, u.role, u.password_hash) for u in users) == accounts
    assert len({u.id for u in users}) == len(users)
