"""Results of the small service, worked out by hand."""

from small_service import BIG, command
from ticketlake.operators import metrics, queues
from ticketlake.operators.ordered import apply_commands
from ticketlake.sources import schemas


def test_totals_and_loads(tables):
    r = metrics.ticket_status_totals(tables).first()
    assert (r.total, r.aperto, r.in_corso, r.risolto, r.chiuso) == (8, 3, 3, 1, 1)
    assert {r.agent_id: r.active_load for r in metrics.agent_active_load(tables).collect()} == {11: 1, BIG: 3}
    assert queues.least_loaded_agent(tables).first().agent_id == 11


def test_workload_and_performance(tables):
    load = {r.agent_id: r for r in metrics.agent_workload(tables).collect()}
    values = {i: (r.total, r.active, r.resolved, r.closed, r.active_bar, r.resolved_bar) for i, r in load.items()}
    assert values == {11: (2, 1, 0, 1, 33, 4), BIG: (4, 3, 1, 0, 100, 33)}
    rows = metrics.agent_performance(tables).orderBy("position").collect()
    # Both have one ticket done; the smaller id comes first.
    assert [(r.agent_id, r.assigned, r.done) for r in rows] == [(11, 2, 1), (BIG, 4, 1)]
    assert rows[0].avg_rating == 2.0


def test_category_rates(tables):
    rows = {r.category: r.rate for r in metrics.category_resolution_rate(tables).collect()}
    assert rows == {"tecnico": 33, "account": 50, "altro": 0, "fatturazione": 0}


def test_trend_and_queues(tables):
    rows = metrics.daily_ticket_trend(tables, "2026-03-20 18:00:00").orderBy("day").collect()
    assert [r.tickets for r in rows] == [2, 0, 0, 0, 2, 1, 1]
    assert [r.bar for r in rows] == [100, 0, 0, 0, 100, 50, 50]
    assert [r.ticket_id for r in queues.unassigned_backlog(tables).orderBy("position").collect()] == [105, 101]
    assert [r.ticket_id for r in queues.recent_tickets(tables).orderBy("position").collect()] == [101, 102, 104, 103, 106]


def test_every_command_gets_one_outcome(spark, tables):
    asked = [
        command(1, "assign", 101, assignee_id=BIG),
        command(2, "set_status", 101, actor_id=BIG, channel="agent", status="risolto"),
        command(3, "close", 101, actor_id=21, channel="requester", score="4"),
        command(4, "close", 101, actor_id=21, channel="requester"),
        command(5, "set_status", None, status="chiuso"),
        command(6, "create", None, actor_id=21, channel="requester", title="t", description="d",
                category="altro", priority="alta"),
        command(7, "create", None, actor_id=None, channel="requester"),
        command(8, "set_status", 999, status="chiuso"),
        command(9, "set_status", 102, status="in_corso"),
    ]
    found = apply_commands(tables, spark.createDataFrame(asked, schemas.COMMANDS))
    rows = {r.cmd_id: r for r in found.outcomes.collect()}
    outcomes = {i: r.outcome for i, r in rows.items()}
    assert outcomes == {
        1: "applied", 2: "applied", 3: "applied", 4: "rejected", 5: "rejected",
        6: "applied", 7: "rejected", 8: "rejected", 9: "noop",
    }
    assert (rows[1].status, rows[1].assigned_to) == ("in_corso", BIG)
    assert (rows[3].status, rows[3].assigned_to, rows[3].rated) == ("chiuso", BIG, True)
    assert (rows[6].ticket_id, rows[6].assigned_to) == (109, 11)
    after = {r.id: (r.status, r.assigned_to) for r in found.rows("tickets").collect()}
    assert after[101] == ("chiuso", BIG) and after[109] == ("aperto", 11) and len(after) == 9
