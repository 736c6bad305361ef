"""Runnable jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds one Parquet dataset per table (``users.parquet``,
``tickets.parquet``, ...).  Report jobs that depend on "today" take their
reporting time from the session setting ``spark.ticketlake.as_of``
(``YYYY-MM-DD HH:MM:SS``, UTC), defaulting to the snapshot time of the
exported tables.  Jobs that change tables store the changes as a new version
under the session's output folder and return the outcome of each request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketlake.plans import batches, reports
from ticketlake.operators import assignment, notifications, ordered
from ticketlake.operators import account_requests, accounts, history, metrics, queues, search, validation, views, workflow
from ticketlake.sources import ingest
from ticketlake.sources.storage import new_run_dir
from ticketlake.sources.tables import create_store, load_tables, table_path
from ticketlake.streaming import status_feed
from ticketlake.streaming.commands import read_outcomes, start_command_stream
from ticketlake.streaming.intake import read_command_table, start_command_intake

AS_OF_CONF = "spark.ticketlake.as_of"
# Snapshot time of the exported operational tables (end of 2026-06-30, UTC).
SNAPSHOT_AS_OF = "2026-06-30 23:59:59"


def report_as_of(spark: SparkSession) -> str:
    return spark.conf.get(AS_OF_CONF, None) or SNAPSHOT_AS_OF


def ticket_status_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.ticket_status_totals(load_tables(spark, tables_dir))


def user_role_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.user_role_totals(load_tables(spark, tables_dir))


def avg_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.avg_rating(load_tables(spark, tables_dir))


def avg_first_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.avg_first_response(load_tables(spark, tables_dir))


def avg_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.avg_resolution(load_tables(spark, tables_dir))


def category_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.category_distribution(load_tables(spark, tables_dir))


def status_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.status_distribution(load_tables(spark, tables_dir))


def priority_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.priority_distribution(load_tables(spark, tables_dir))


def category_resolution_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.category_resolution_rate(load_tables(spark, tables_dir))


def agent_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.agent_status_counts(load_tables(spark, tables_dir))


def agent_resolved_in_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.agent_resolved_in_month(load_tables(spark, tables_dir), report_as_of(spark))


def agent_avg_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.agent_avg_rating(load_tables(spark, tables_dir))


def agent_active_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.agent_active_load(load_tables(spark, tables_dir))


def user_ticket_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.user_ticket_counts(load_tables(spark, tables_dir))


def agent_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.agent_workload(load_tables(spark, tables_dir))


def agent_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.agent_performance(load_tables(spark, tables_dir))


def daily_ticket_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.daily_ticket_trend(load_tables(spark, tables_dir), report_as_of(spark))


def agent_active_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return queues.agent_active_queue(load_tables(spark, tables_dir))


def unassigned_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return queues.unassigned_backlog(load_tables(spark, tables_dir))


def recent_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return queues.recent_tickets(load_tables(spark, tables_dir))


def least_loaded_agent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return queues.least_loaded_agent(load_tables(spark, tables_dir))


def lookup_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search.lookup_tickets(load_tables(spark, tables_dir))


def requester_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search.requester_tickets(load_tables(spark, tables_dir))


def lookup_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search.lookup_users(load_tables(spark, tables_dir))


def list_agents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search.list_agents(load_tables(spark, tables_dir))


def visible_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search.visible_tickets(load_tables(spark, tables_dir))


def ticket_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search.ticket_actions(load_tables(spark, tables_dir))


def ticket_status_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search.ticket_status_lookup(load_tables(spark, tables_dir))


def ticket_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.ticket_details(load_tables(spark, tables_dir))


def public_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.public_comments(load_tables(spark, tables_dir))


def staff_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.staff_comments(load_tables(spark, tables_dir))


def ticket_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.ticket_timeline(load_tables(spark, tables_dir))


def ticket_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.ticket_ratings(load_tables(spark, tables_dir))


def email_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.email_conflicts(load_tables(spark, tables_dir))


def user_deletability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.user_deletability(load_tables(spark, tables_dir))


def ticket_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.ticket_report(load_tables(spark, tables_dir))


# Search parameters of the agent and administrator ticket searches.
AGENT_SEARCH = {"status": "in_corso", "priority": "critica", "category": None, "search": "  vpn "}
ADMIN_SEARCH = {"status": "in_corso", "search": " ERRORE "}


def agent_ticket_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search.agent_ticket_search(load_tables(spark, tables_dir), **AGENT_SEARCH)


def admin_ticket_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search.admin_ticket_search(load_tables(spark, tables_dir), **ADMIN_SEARCH)


def validate_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.validate_tickets(load_tables(spark, tables_dir))


def validate_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.validate_comments(load_tables(spark, tables_dir))


def validate_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.validate_users(load_tables(spark, tables_dir))


def add_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    result = workflow.add_comments(load_tables(spark, tables_dir))
    return batches.store_result(spark, result, new_run_dir(spark, "add_comments"))


def agent_set_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    result = workflow.agent_set_status(load_tables(spark, tables_dir))
    return batches.store_result(spark, result, new_run_dir(spark, "agent_set_status"))


def admin_set_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    result = workflow.admin_set_status(load_tables(spark, tables_dir))
    return batches.store_result(spark, result, new_run_dir(spark, "admin_set_status"))


def set_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    result = workflow.set_priority(load_tables(spark, tables_dir))
    return batches.store_result(spark, result, new_run_dir(spark, "set_priority"))


def close_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    result = workflow.close_tickets(load_tables(spark, tables_dir))
    return batches.store_result(spark, result, new_run_dir(spark, "close_tickets"))


def reopen_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    result = workflow.reopen_tickets(load_tables(spark, tables_dir))
    return batches.store_result(spark, result, new_run_dir(spark, "reopen_tickets"))


def assign_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    result = workflow.assign_tickets(load_tables(spark, tables_dir))
    return batches.store_result(spark, result, new_run_dir(spark, "assign_tickets"))


def create_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    result = accounts.create_users(load_tables(spark, tables_dir))
    return batches.store_result(spark, result, new_run_dir(spark, "create_users"))


def update_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accounts.update_users(load_tables(spark, tables_dir)).outcomes


def delete_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    result = accounts.delete_users(load_tables(spark, tables_dir))
    return batches.store_result(spark, result, new_run_dir(spark, "delete_users"))


def analytics_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.analytics_summary(load_tables(spark, tables_dir)).main


def admin_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.admin_dashboard(load_tables(spark, tables_dir)).main


def agent_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.agent_dashboard(load_tables(spark, tables_dir), report_as_of(spark)).main


def ticket_dossier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.ticket_dossier(load_tables(spark, tables_dir))


def ticket_sla_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.ticket_sla_facts(load_tables(spark, tables_dir))


def constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.constraint_violations(load_tables(spark, tables_dir))


def ingest_ticket_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes a clean version under the session's output folder; returns counts."""
    return ingest.ingest_ticket_tables(spark, load_tables(spark, tables_dir))


def command_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the intake stream over the command log until caught up, then
    returns the command table it keeps."""
    run = new_run_dir(spark, "command_intake")
    query = start_command_intake(spark, table_path(tables_dir, "commands"), f"{run}/table", f"{run}/checkpoint")
    query.awaitTermination()
    return read_command_table(spark, f"{run}/table")


def stream_ticket_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the status stream over the change log until caught up, then
    returns the status table it maintains."""
    run = new_run_dir(spark, "status_feed")
    query = status_feed.start_status_feed(
        spark, table_path(tables_dir, "status_history"), f"{run}/table", f"{run}/checkpoint"
    )
    query.awaitTermination()
    return status_feed.read_status_table(spark, f"{run}/table")


def create_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    result = assignment.create_tickets(load_tables(spark, tables_dir))
    return batches.store_result(spark, result, new_run_dir(spark, "create_tickets"))


def auto_assign_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    result = assignment.auto_assign_tickets(load_tables(spark, tables_dir))
    return batches.store_result(spark, result, new_run_dir(spark, "auto_assign_tickets"))


def apply_commands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ordered.apply_commands(load_tables(spark, tables_dir)).outcomes


def notification_outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notifications.notification_outbox(load_tables(spark, tables_dir))


def process_command_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batches.process_command_batch(spark, load_tables(spark, tables_dir))


def stream_apply_commands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the command stream over the command log until caught up, on a
    store that starts with the given tables; returns the answer to every command."""
    run = new_run_dir(spark, "command_stream")
    store = create_store(spark, f"{run}/store", tables_dir)
    start_command_stream(spark, table_path(tables_dir, "commands"), store, f"{run}/checkpoint").awaitTermination()
    return read_outcomes(store)


def process_user_command_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    result = account_requests.apply_account_requests(load_tables(spark, tables_dir))
    return batches.store_result(spark, result, new_run_dir(spark, "process_user_command_batch"))


def change_log_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.change_log_breaks(load_tables(spark, tables_dir))


def backlog_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.backlog_by_day(load_tables(spark, tables_dir), report_as_of(spark))


def service_level_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.service_level_report(load_tables(spark, tables_dir))


def comment_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.comment_context(load_tables(spark, tables_dir))


def customer_waits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.customer_waits(load_tables(spark, tables_dir))


def status_at_poll(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.status_at_poll(load_tables(spark, tables_dir))
