"""The streams across restarts, and the lists of the reports.

The requests are made up for the test.
"""

from small_service import command, march
from ticketlake.plans import reports
from ticketlake.sources import schemas
from ticketlake.streaming.intake import read_command_table, start_command_intake
from ticketlake.streaming.status_feed import read_status_table, start_status_feed


def test_redeliveries_count_across_restarts(spark, tmp_path):
    source, table, state = (str(tmp_path / name) for name in ("in", "table", "state"))
    for ids in ([1, 1, 2], [1, 3]):
        asked = [command(i, "reopen", 100 + i) for i in ids]
        spark.createDataFrame(asked, schemas.COMMANDS).write.mode("append").parquet(source)
        start_command_intake(spark, source, table, state).awaitTermination()
    rows = read_command_table(spark, table).collect()
    assert sorted((r.cmd_id, r.ticket_id, r.deliveries) for r in rows) == [(1, 101, 3), (2, 102, 1), (3, 103, 1)]


def test_a_late_copy_can_be_the_earliest(spark, tmp_path):
    source, table, state = (str(tmp_path / name) for name in ("in", "table", "state"))
    for day in (22, 21, 23):
        asked = [command(1, "reopen", 101, ts=march(20), received_at=march(day))]
        spark.createDataFrame(asked, schemas.COMMANDS).write.mode("append").parquet(source)
        start_command_intake(spark, source, table, state).awaitTermination()
    (row,) = read_command_table(spark, table).collect()
    assert (row.first_received_at, row.delay_seconds, row.deliveries) == (march(21), 86400, 3)


def test_status_table_across_a_restart(spark, tmp_path):
    source, table, state = (str(tmp_path / name) for name in ("in", "table", "state"))
    log = [
        [(1, 101, 1, "status", "", "aperto", march(1)), (2, 102, 1, "status", "", "aperto", march(1))],
        [(4, 101, 1, "status", "in_corso", "risolto", march(3)), (4, 101, 1, "status", "in_corso", "risolto", march(3))],
        [(3, 101, 1, "status", "aperto", "in_corso", march(2)), (5, 102, 1, "priority", "alta", "media", march(4))],
    ]
    for rows in log:
        spark.createDataFrame(rows, schemas.STATUS_HISTORY).write.mode("append").parquet(source)
        start_status_feed(spark, source, table, state).awaitTermination()
    # The last micro-batch runs again, as after a stop before it was noted as done.
    last = max((tmp_path / "state" / "commits").glob("[0-9]*"), key=lambda f: int(f.name))
    last.unlink()
    last.with_name(f".{last.name}.crc").unlink(missing_ok=True)
    start_status_feed(spark, source, table, state).awaitTermination()
    rows = read_status_table(spark, table).collect()
    assert sorted(tuple(r) for r in rows) == [(101, "risolto", march(3)), (102, "aperto", march(1))]


def test_report_lists_are_built_on_request(spark, tables):
    status = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("reports", "building reports")
    statistics = reports.analytics_summary(tables)
    dashboards = [reports.admin_dashboard(tables), reports.agent_dashboard(tables, "2026-03-20 18:00:00")]
    assert not status.getJobIdsForGroup("reports")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert statistics.main.first().total_tickets == 8
    sizes = {name: statistics.rows(name).count() for name in statistics.lists}
    assert sizes == {
        "category_distribution": 4, "status_distribution": 4, "priority_distribution": 4,
        "agent_workload": 2, "agent_performance": 2, "category_resolution_rate": 4,
    }
    assert dashboards[0].rows("unassigned_backlog").count() == 2
    assert dashboards[1].rows("agent_active_queue").count() == 4
