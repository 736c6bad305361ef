"""Composite reports: the statistics page, the two dashboards, the ticket
dossier and per-ticket service-level facts.

Each report returns its headline DataFrame and, alongside it, the lists the
page shows with it.  Headline rows are built from one-row aggregates joined
with bounded broadcasts; per-ticket facts pre-aggregate every child table
to one row per ticket before joining, so no join fans out.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.functions import scoring as S
from ticketlake.functions.timefmt import hours_between
from ticketlake.operators import metrics, queues, search, views
from ticketlake.sources.tables import Tables


@dataclass(frozen=True)
class Report:
    """A headline DataFrame and the named lists shown with it.

    A list is built when it is asked for, as some start a job to number their rows.
    """

    main: DataFrame
    lists: dict[str, Callable[[], DataFrame]] = field(default_factory=dict)

    def rows(self, name: str) -> DataFrame:
        return self.lists[name]()


def _one_row_join(*parts: DataFrame) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        # Each part is a global aggregate: exactly one row.
        out = out.crossJoin(F.broadcast(p))
    return out


def analytics_summary(t: Tables) -> Report:
    """The statistics page's KPI row and its six distributions."""
    total = t.tickets.agg(F.count(F.lit(1)).alias("total_tickets"))
    fr = metrics.avg_first_response(t).select("avg_first_response_hours")
    res = metrics.avg_resolution(t).select("avg_resolution_hours")
    rating = t.ratings.agg(
        F.sum(F.col("score").cast("long")).alias("_s"), F.count(F.lit(1)).alias("_n")
    )
    row = _one_row_join(total, fr, res, rating)
    mean = F.when(F.col("_n") > 0, F.col("_s").cast("double") / F.col("_n"))
    main = row.select(
        "total_tickets",
        "avg_first_response_hours",
        "avg_resolution_hours",
        S.round1_of_ratio("_s", "_n").alias("avg_rating"),
        S.stars(mean).alias("stars"),
    )
    lists = {
        "category_distribution": lambda: metrics.category_distribution(t),
        "status_distribution": lambda: metrics.status_distribution(t),
        "priority_distribution": lambda: metrics.priority_distribution(t),
        "agent_workload": lambda: metrics.agent_workload(t),
        "agent_performance": lambda: metrics.agent_performance(t),
        "category_resolution_rate": lambda: metrics.category_resolution_rate(t),
    }
    return Report(main, lists)


ANALYTICS_SUMMARY_SQL = """
WITH c AS (SELECT DISTINCT * FROM comments), h AS (SELECT DISTINCT * FROM status_history),
fr AS (
  SELECT c.ticket_id, min(c.created_at) AS first_at
  FROM c JOIN users u ON u.id = c.user_id
  WHERE u.role IN ('operatore', 'admin') AND c.created_at IS NOT NULL GROUP BY c.ticket_id
),
a AS (
  SELECT CAST(sum(date_diff('second', t.created_at, fr.first_at)) AS DOUBLE) / count(*) / 3600.0 AS v
  FROM tickets t JOIN fr ON fr.ticket_id = t.id WHERE t.created_at IS NOT NULL
),
b AS (
  SELECT CAST(sum(date_diff('second', t.created_at, h.changed_at)) AS DOUBLE) / count(*) / 3600.0 AS v
  FROM tickets t JOIN h ON h.ticket_id = t.id
  WHERE h.new_value = 'risolto' AND t.status IN ('risolto', 'chiuso')
    AND t.created_at IS NOT NULL AND h.changed_at IS NOT NULL
),
r AS (SELECT sum(score) AS s, count(*) AS n FROM ratings)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM tickets) AS total_tickets,
       a.v AS avg_first_response_hours, b.v AS avg_resolution_hours,
       CASE WHEN r.n > 0 THEN floor((r.s * 20 + r.n) / (r.n * 2)) / 10 END AS avg_rating,
       CASE WHEN r.n > 0 THEN [1 <= floor(r.s / r.n + 0.5), 2 <= floor(r.s / r.n + 0.5),
                               3 <= floor(r.s / r.n + 0.5), 4 <= floor(r.s / r.n + 0.5),
                               5 <= floor(r.s / r.n + 0.5)] END AS stars
FROM a, b, r
"""


def admin_dashboard(t: Tables) -> Report:
    """The administrator's dashboard row and its three lists."""
    totals = metrics.ticket_status_totals(t)
    roles = metrics.user_role_totals(t)
    unassigned = t.tickets.filter(F.col("assigned_to").isNull() & S.not_done()).agg(
        F.count(F.lit(1)).alias("unassigned")
    )
    main = _one_row_join(totals, roles, unassigned)
    lists = {
        "unassigned_backlog": lambda: queues.unassigned_backlog(t),
        "agent_active_load": lambda: metrics.agent_active_load(t),
        "recent_tickets": lambda: queues.recent_tickets(t),
    }
    return Report(main, lists)


ADMIN_DASHBOARD_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total,
       CAST(sum(CASE WHEN status = 'aperto' THEN 1 ELSE 0 END) AS BIGINT) AS aperto,
       CAST(sum(CASE WHEN status = 'in_corso' THEN 1 ELSE 0 END) AS BIGINT) AS in_corso,
       CAST(sum(CASE WHEN status = 'risolto' THEN 1 ELSE 0 END) AS BIGINT) AS risolto,
       CAST(sum(CASE WHEN status = 'chiuso' THEN 1 ELSE 0 END) AS BIGINT) AS chiuso,
       (SELECT CAST(sum(CASE WHEN role = 'utente' THEN 1 ELSE 0 END) AS BIGINT) FROM users WHERE role <> 'admin')
         AS requesters,
       (SELECT CAST(sum(CASE WHEN role = 'operatore' THEN 1 ELSE 0 END) AS BIGINT) FROM users WHERE role <> 'admin')
         AS agents,
       CAST(sum(CASE WHEN assigned_to IS NULL AND status NOT IN ('risolto', 'chiuso') THEN 1 ELSE 0 END) AS BIGINT)
         AS unassigned
FROM tickets
"""


def agent_dashboard(t: Tables, as_of: str) -> Report:
    """Every staff member's dashboard row, and the active queues."""
    counts = metrics.agent_status_counts(t)
    month = metrics.agent_resolved_in_month(t, as_of)
    rating = metrics.agent_avg_rating(t).select("agent_id", "avg_rating")
    main = (
        counts.join(month, "agent_id", "inner")
        .join(rating, "agent_id", "inner")
        .withColumn("stars", S.stars("avg_rating"))
        .select("agent_id", "aperto", "in_corso", "risolto", "chiuso", "resolved_in_month", "avg_rating", "stars")
    )
    return Report(main, {"agent_active_queue": lambda: queues.agent_active_queue(t)})


AGENT_DASHBOARD_SQL = """
WITH s AS (SELECT id FROM users WHERE role IN ('operatore', 'admin')),
c AS (
  SELECT s.id AS agent_id,
         count(CASE WHEN t.status = 'aperto' THEN 1 END) AS aperto,
         count(CASE WHEN t.status = 'in_corso' THEN 1 END) AS in_corso,
         count(CASE WHEN t.status = 'risolto' THEN 1 END) AS risolto,
         count(CASE WHEN t.status = 'chiuso' THEN 1 END) AS chiuso,
         count(CASE WHEN t.status IN ('risolto', 'chiuso') AND t.updated_at >= TIMESTAMP '2026-06-01 00:00:00'
                     AND t.updated_at < TIMESTAMP '2026-07-01 00:00:00' THEN 1 END) AS resolved_in_month
  FROM s LEFT JOIN tickets t ON t.assigned_to = s.id GROUP BY s.id
),
r AS (
  SELECT t.assigned_to, sum(r.score) AS sc, count(*) AS n
  FROM tickets t JOIN ratings r ON r.ticket_id = t.id GROUP BY t.assigned_to
),
m AS (
  SELECT c.*, CASE WHEN r.n > 0 THEN floor((r.sc * 20 + r.n) / (r.n * 2)) / 10 END AS avg_rating
  FROM c LEFT JOIN r ON r.assigned_to = c.agent_id
)
SELECT agent_id, CAST(aperto AS BIGINT) AS aperto, CAST(in_corso AS BIGINT) AS in_corso,
       CAST(risolto AS BIGINT) AS risolto, CAST(chiuso AS BIGINT) AS chiuso,
       CAST(resolved_in_month AS BIGINT) AS resolved_in_month, avg_rating,
       CASE WHEN avg_rating IS NULL THEN NULL
            ELSE [1 <= floor(avg_rating + 0.5), 2 <= floor(avg_rating + 0.5), 3 <= floor(avg_rating + 0.5),
                  4 <= floor(avg_rating + 0.5), 5 <= floor(avg_rating + 0.5)] END AS stars
FROM m
"""


def _nulls_first_key(c: str):
    """Sort key fields that put NULL times first, then the time itself."""
    return [F.col(c).isNotNull().alias("_has_" + c), F.col(c)]


def ticket_dossier(t: Tables) -> DataFrame:
    """One nested row per ticket: header, conversation, history, rating and
    the actions allowed.

    Child rows are gathered per ticket and sorted inside the array before
    the one-to-one joins on ticket_id; no position numbering is needed
    because the array order is the display order.
    """
    header = views.ticket_details(t).select(
        "ticket_id", "title", "status", "priority", "category", "user_name", "user_email", "operator_name"
    )
    authors = t.users.select(
        F.col("id").alias("user_id"), F.col("name").alias("author_name"), F.col("role").alias("author_role")
    )
    changers = t.users.select(F.col("id").alias("changed_by"), F.col("name").alias("changed_by_name"))
    comment_fields = ["comment_id", "user_id", "author_name", "author_role", "content", "is_internal", "created_at"]
    named = t.with_(
        comments=t.comments.join(authors, "user_id", "inner"),
        status_history=t.status_history.join(changers, "changed_by", "inner"),
    )
    comments = (
        named.comments_once("ticket_id")
        .withColumnRenamed("id", "comment_id")
        .groupBy("ticket_id")
        .agg(
            F.array_sort(
                F.collect_list(F.struct(*_nulls_first_key("created_at"), F.col("comment_id").alias("_k"),
                                        F.struct(*comment_fields).alias("v")))
            ).alias("_c")
        )
        .select("ticket_id", F.transform("_c", lambda x: x["v"]).alias("comments"))
    )
    history_fields = ["history_id", "event_type", "old_value", "new_value", "change_text", "changed_by_name", "changed_at"]
    history = (
        named.history_once("ticket_id")
        .withColumnRenamed("id", "history_id")
        .withColumn("change_text", views.change_text(F.col("event_type"), F.col("old_value"), F.col("new_value")))
        .groupBy("ticket_id")
        .agg(
            F.array_sort(
                F.collect_list(F.struct(*_nulls_first_key("changed_at"), F.col("history_id").alias("_k"),
                                        F.struct(*history_fields).alias("v")))
            ).alias("_h")
        )
        .select("ticket_id", F.transform("_h", lambda x: x["v"]).alias("history"))
    )
    rating = views.first_rating(t).select(
        "ticket_id", F.struct("score", "note", "rated_at").alias("rating")
    )
    rated = search.rated_tickets(t).withColumn("_rated", F.lit(True))
    empty_c = F.array().cast(comments.schema["comments"].dataType)
    empty_h = F.array().cast(history.schema["history"].dataType)
    d = (
        header.join(comments, "ticket_id", "left")
        .join(history, "ticket_id", "left")
        .join(rating, "ticket_id", "left")
        .join(rated, "ticket_id", "left")
    )
    return d.select(
        "ticket_id",
        "title",
        "status",
        "priority",
        "category",
        "user_name",
        "user_email",
        "operator_name",
        F.coalesce("comments", empty_c).alias("comments"),
        F.coalesce("history", empty_h).alias("history"),
        "rating",
        *search.action_flags(F.col("status"), F.col("_rated").isNotNull()),
    )


def ticket_sla_facts(t: Tables) -> DataFrame:
    """One fact row per ticket: first staff response, resolution events,
    comment counts and whether it was rated."""
    first = metrics.first_staff_response(t)
    res = (
        metrics.resolution_events(t)
        .groupBy("ticket_id")
        .agg(F.count(F.lit(1)).alias("_res"), F.min("changed_at").alias("first_resolved_at"))
    )
    com = (
        t.comments_once()
        .groupBy("ticket_id")
        .agg(F.count(F.lit(1)).alias("_com"), S.count_if(F.col("is_internal") == 0).alias("_pub"))
    )
    rated = search.rated_tickets(t).withColumn("_rated", F.lit(True))
    d = (
        t.tickets.select(F.col("id").alias("ticket_id"), "created_at")
        .join(first, "ticket_id", "left")
        .join(res, "ticket_id", "left")
        .join(com, "ticket_id", "left")
        .join(rated, "ticket_id", "left")
    )
    return d.select(
        "ticket_id",
        "first_response_at",
        hours_between("created_at", "first_response_at").alias("first_response_hours"),
        F.coalesce("_res", F.lit(0)).cast("long").alias("resolutions"),
        "first_resolved_at",
        hours_between("created_at", "first_resolved_at").alias("hours_to_first_resolution"),
        F.coalesce("_com", F.lit(0)).cast("long").alias("comments"),
        F.coalesce("_pub", F.lit(0)).cast("long").alias("public_comments"),
        F.col("_rated").isNotNull().alias("rated"),
    )


TICKET_SLA_FACTS_SQL = """
WITH c AS (SELECT DISTINCT * FROM comments), h AS (SELECT DISTINCT * FROM status_history),
fr AS (
  SELECT c.ticket_id, min(c.created_at) AS first_at
  FROM c JOIN users u ON u.id = c.user_id
  WHERE u.role IN ('operatore', 'admin') AND c.created_at IS NOT NULL GROUP BY c.ticket_id
),
rs AS (SELECT ticket_id, count(*) AS n, min(changed_at) AS first_res FROM h WHERE new_value = 'risolto' GROUP BY ticket_id),
cc AS (SELECT ticket_id, count(*) AS n, count(CASE WHEN is_internal = 0 THEN 1 END) AS p FROM c GROUP BY ticket_id)
SELECT t.id AS ticket_id, fr.first_at AS first_response_at,
       date_diff('second', t.created_at, fr.first_at) / 3600.0 AS first_response_hours,
       CAST(coalesce(rs.n, 0) AS BIGINT) AS resolutions, rs.first_res AS first_resolved_at,
       date_diff('second', t.created_at, rs.first_res) / 3600.0 AS hours_to_first_resolution,
       CAST(coalesce(cc.n, 0) AS BIGINT) AS comments, CAST(coalesce(cc.p, 0) AS BIGINT) AS public_comments,
       EXISTS (SELECT 1 FROM ratings r WHERE r.ticket_id = t.id) AS rated
FROM tickets t LEFT JOIN fr ON fr.ticket_id = t.id LEFT JOIN rs ON rs.ticket_id = t.id LEFT JOIN cc ON cc.ticket_id = t.id
"""
