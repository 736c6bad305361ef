"""Past states and gaps of the log, worked out by hand; long chains against plain loops.

Tickets, people and messages are made up for the test.
"""

import datetime as dt
import random

import pytest

from small_service import march
from ticketlake.functions.chains import WHOLE, Chains
from ticketlake.operators import history
from ticketlake.sources import schemas


@pytest.fixture(scope="module")
def service(spark, tables):
    log = [
        (1, 101, 21, "status", None, "aperto", march(20, 8)),
        (2, 102, 1, "status", "aperto", "risolto", march(19, 12)),
        (3, 102, 1, "status", "risolto", "chiuso", march(20)),
        (3, 102, 1, "status", "risolto", "chiuso", march(20)),
        (4, 102, 1, "status", "aperto", "in_corso", march(22)),
        (5, 102, 1, "priority", "alta", "media", march(20)),
        (6, 999, 1, "status", "", "aperto", march(20)),
    ]
    said = [
        (1, 102, 21, "aiuto", 0, march(19, 10)),
        (2, 102, 21, "allora?", 0, march(19, 12)),
        (3, 102, 11, "nota", 1, march(19, 13)),
        (4, 102, 11, "fatto", 0, march(19, 14)),
        (5, 102, 11, "ok?", 0, march(20)),
        (6, 102, 21, "no", 0, march(21)),
        (7, 102, 22, "anch'io", 0, march(22)),
        (8, 999, 22, "perso", 0, march(22)),
    ]
    return tables.with_(
        status_history=spark.createDataFrame(log, schemas.STATUS_HISTORY), comments=spark.createDataFrame(said, schemas.COMMENTS)
    )


def test_unlogged_changes(service):
    found = {tuple(r) for r in history.change_log_breaks(service).collect()}
    assert found == {(3, 102, "status", "chiuso", "aperto", 4), (5, 102, "priority", "media", "bassa", None)}


def test_stock_by_day(service):
    found = {r.day.day: tuple(r)[1:] for r in history.backlog_by_day(service, "2026-03-21 12:00:00").collect()}
    assert sorted(found) == list(range(1, 22))
    assert found[1] == (1, 1, 0, 0, 0) and found[12] == (0, 1, 0, 0, 0)
    # Ticket 102 was opened and resolved on the 19th and closed on the 20th.
    assert found[18] == (2, 6, 0, 0, 0) and found[19] == (1, 6, 0, 1, 0)
    assert found[20] == (1, 7, 0, 0, 1) == (1, *found[21][1:])


def test_service_levels(service):
    (low,) = [r for r in history.service_level_report(service).collect() if r.priority == "bassa"]
    assert tuple(low) == (dt.date(2026, 3, 1), "bassa", 1, 1, 4.0, 4.0, 1, 3.0, 3.0)


def test_context_and_waits(service):
    context = {r.comment_id: (r.status_then, r.status_since, r.priority_then) for r in history.comment_context(service).collect()}
    assert context[1] == ("aperto", None, "alta") and context[2] == ("risolto", march(19, 12), "alta")
    assert context[5] == ("chiuso", march(20), "media") and 8 not in context
    waits = {r.comment_id: tuple(r)[2:] for r in history.customer_waits(service).collect()}
    assert waits == {1: (march(19, 10), 2, march(19, 14), 11, 4.0), 6: (march(21), 1, None, None, None)}


def test_chains_with_a_hot_group(spark):
    rng = random.Random(4)
    rows = [(rng.choice([None, *[1] * 4, *range(2, 8)]), i, rng.choice([None, None, i])) for i in range(900)]
    rng.shuffle(rows)
    chains = Chains(["k"], ["at"])
    laid = chains.lay_out(spark.createDataFrame(rows, "k long, at long, v long"))
    assert laid.filter("k = 1").select("_piece").distinct().count() > 1
    found = chains.sum_up(chains.look_ahead(chains.look_back(laid, before=laid.v), after=laid.v), total=laid.at).collect()
    assert len(found) == 900
    for r in found:
        group = sorted((at, v) for k, at, v in rows if k == r.k)
        before = [v for at, v in group if at < r.at and v is not None]
        after = [v for at, v in group if at > r.at and v is not None]
        assert (r.before, r.after) == (before[-1] if before else None, after[0] if after else None)
        assert r.total == sum(at for at, _ in group if at <= r.at)


def test_waits_look_along_a_conversation_twice(service):
    plan = history.customer_waits(service)._jdf.queryExecution().executedPlan().toString()
    # Each look has a window along the rows and one along the pieces; the second look's pieces rest on the first look.
    assert plan.count("Window ") <= 6


def test_many_messages_in_one_wait(spark, tables):
    said = [(i, 102, 21, "ancora", 0, march(19, 10)) for i in range(1, 400)]
    said += [(400, 102, 11, "eccomi", 0, march(19, 12)), (401, 102, 22, "anch'io", 0, march(19, 13)), (402, 102, 21, "grazie", 0, march(20))]
    # Every message comes twice, and one names a ticket that doesn't exist.
    comments = spark.createDataFrame([*said, *said, (403, 999, 21, "perso", 0, march(20))], schemas.COMMENTS)
    waits = {r.comment_id: tuple(r)[2:] for r in history.customer_waits(tables.with_(comments=comments)).collect()}
    assert waits == {1: (march(19, 10), 399, march(19, 12), 11, 2.0), 402: (march(20), 1, None, None, None)}


def test_only_long_groups_are_cut(spark):
    rows = [(i % 300 + 2 if i % 5 else 1, i, i) for i in range(3000)]
    laid = Chains(["k"], ["at"]).lay_out(spark.createDataFrame(rows, "k long, at long, v long"))
    pieces = {}
    for r in laid.collect():
        pieces.setdefault(r.k, set()).add(r._piece)
    assert len(pieces[1]) > 4 and WHOLE not in pieces[1]
    # Each of the others holds a 300th of the rows; a few may count as frequent.
    assert sum(found == {WHOLE} for found in pieces.values()) > 200


def test_looking_ahead_takes_one_pass(spark):
    chains = Chains(["k"], ["at"])
    laid = chains.lay_out(spark.createDataFrame([(i % 300, i, i) for i in range(3000)], "k long, at long, v long"))
    plan = chains.look_ahead(laid, after=laid.v)._jdf.queryExecution().optimizedPlan().toString()
    # A frame from each row to the last would be read anew for every row.
    along = [line for line in plan.splitlines() if "Window" in line and "at#" in line]
    assert along and not any("unboundedfollowing" in line for line in along)


def test_empty_tables(spark, tables):
    empty = tables.with_(**{n: spark.createDataFrame([], schemas.TABLE_SCHEMAS[n]) for n in schemas.CORE_TABLES})
    assert history.backlog_by_day(empty, "2026-03-21 12:00:00").count() == 0
    for job in (history.change_log_breaks, history.service_level_report, history.comment_context, history.customer_waits):
        assert job(empty).count() == 0
