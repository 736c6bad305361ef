"""Service metrics: totals, distributions, agent workload and performance,
response and resolution times, daily trend.

Every job pre-aggregates the large table on its grouping key (partial
aggregation runs map-side, so a busy agent or a hot value costs one row per
map task) and only then joins the small per-key result to the accounts.
Each ``*_SQL`` constant states the same result in plain SQL over the raw
tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.functions import scoring as S
from ticketlake.functions.ordering import with_position
from ticketlake.functions.timefmt import seconds_between, ts_literal
from ticketlake.operators.common import agents, non_admins, staff
from ticketlake.sources import schemas
from ticketlake.sources.tables import Tables

# ---------------------------------------------------------------------------
# One-row totals


def ticket_status_totals(t: Tables) -> DataFrame:
    """Total tickets and the count in each of the four statuses.

    On an empty table the total is 0 and the four counts are NULL, as a
    plain ``SUM`` over no rows gives.
    """
    aggs = [F.count(F.lit(1)).alias("total")]
    for s in schemas.STATUSES:
        aggs.append(F.sum(F.when(F.col("status") == s, 1).otherwise(0)).cast("long").alias(s))
    return t.tickets.agg(*aggs)


TICKET_STATUS_TOTALS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total,
       CAST(sum(CASE WHEN status = 'aperto' THEN 1 ELSE 0 END) AS BIGINT) AS aperto,
       CAST(sum(CASE WHEN status = 'in_corso' THEN 1 ELSE 0 END) AS BIGINT) AS in_corso,
       CAST(sum(CASE WHEN status = 'risolto' THEN 1 ELSE 0 END) AS BIGINT) AS risolto,
       CAST(sum(CASE WHEN status = 'chiuso' THEN 1 ELSE 0 END) AS BIGINT) AS chiuso
FROM tickets
"""


def user_role_totals(t: Tables) -> DataFrame:
    """Requester and agent account counts over non-admin users."""
    u = non_admins(t.users)
    return u.agg(
        F.sum(F.when(F.col("role") == schemas.REQUESTER_ROLE, 1).otherwise(0)).cast("long").alias("requesters"),
        F.sum(F.when(F.col("role") == schemas.AGENT_ROLE, 1).otherwise(0)).cast("long").alias("agents"),
    )


USER_ROLE_TOTALS_SQL = """
SELECT CAST(sum(CASE WHEN role = 'utente' THEN 1 ELSE 0 END) AS BIGINT) AS requesters,
       CAST(sum(CASE WHEN role = 'operatore' THEN 1 ELSE 0 END) AS BIGINT) AS agents
FROM users WHERE role <> 'admin'
"""


def avg_rating(t: Tables) -> DataFrame:
    """Unrounded mean of every rating row, and the number of rows."""
    return t.ratings.agg(
        (F.sum(F.col("score").cast("long")).cast("double") / F.count(F.lit(1))).alias("avg_rating"),
        F.count(F.lit(1)).alias("ratings_count"),
    )


AVG_RATING_SQL = """
SELECT CAST(avg(score) AS DOUBLE) AS avg_rating, CAST(count(*) AS BIGINT) AS ratings_count
FROM ratings
"""

# ---------------------------------------------------------------------------
# Response and resolution times


def first_staff_response(t: Tables) -> DataFrame:
    """``(ticket_id, first_response_at)``: earliest staff comment per ticket.

    Internal notes count; the author's current role decides.  Copies of a
    comment share its time, so they cannot change a minimum and need no
    de-duplication here.
    """
    staff_ids = staff(t.users).select(F.col("id").alias("user_id"))
    return (
        t.comments.filter(F.col("created_at").isNotNull())
        .select("ticket_id", "user_id", "created_at")
        .join(staff_ids, "user_id", "left_semi")
        .groupBy("ticket_id")
        .agg(F.min("created_at").alias("first_response_at"))
    )


def avg_first_response(t: Tables) -> DataFrame:
    """Mean hours from creation to the first staff comment, and the count."""
    first = first_staff_response(t)
    samples = (
        t.tickets.filter(F.col("created_at").isNotNull())
        .select(F.col("id").alias("ticket_id"), "created_at")
        .join(first, "ticket_id", "inner")
        .select(seconds_between("created_at", "first_response_at").alias("secs"))
    )
    return samples.agg(
        (F.sum("secs").cast("double") / F.count(F.lit(1)) / 3600.0).alias("avg_first_response_hours"),
        F.count(F.lit(1)).alias("tickets_measured"),
    )


AVG_FIRST_RESPONSE_SQL = """
WITH fr AS (
  SELECT c.ticket_id, min(c.created_at) AS first_at
  FROM (SELECT DISTINCT * FROM comments) c JOIN users u ON u.id = c.user_id
  WHERE u.role IN ('operatore', 'admin') AND c.created_at IS NOT NULL
  GROUP BY c.ticket_id
), s AS (
  SELECT date_diff('second', t.created_at, fr.first_at) AS secs
  FROM tickets t JOIN fr ON fr.ticket_id = t.id
  WHERE t.created_at IS NOT NULL
)
SELECT CAST(sum(secs) AS DOUBLE) / count(*) / 3600.0 AS avg_first_response_hours,
       CAST(count(*) AS BIGINT) AS tickets_measured
FROM s
"""


def resolution_events(t: Tables) -> DataFrame:
    """``(ticket_id, changed_at)`` of each distinct history row into 'risolto'.

    The event type is not checked, as the service never did.
    """
    return (
        t.status_history.filter(F.col("new_value") == "risolto")
        .select("id", "ticket_id", "changed_at")
        .dropDuplicates(["id"])
    )


def avg_resolution(t: Tables) -> DataFrame:
    """Mean hours from creation to every resolution event of a done ticket."""
    done = t.tickets.filter(S.is_done()).select(F.col("id").alias("ticket_id"), "created_at")
    samples = (
        resolution_events(t)
        .join(done, "ticket_id", "inner")
        .filter(F.col("created_at").isNotNull() & F.col("changed_at").isNotNull())
        .select(seconds_between("created_at", "changed_at").alias("secs"))
    )
    return samples.agg(
        (F.sum("secs").cast("double") / F.count(F.lit(1)) / 3600.0).alias("avg_resolution_hours"),
        F.count(F.lit(1)).alias("samples"),
    )


AVG_RESOLUTION_SQL = """
WITH h AS (SELECT DISTINCT * FROM status_history WHERE new_value = 'risolto'),
s AS (
  SELECT date_diff('second', t.created_at, h.changed_at) AS secs
  FROM tickets t JOIN h ON h.ticket_id = t.id
  WHERE t.status IN ('risolto', 'chiuso') AND t.created_at IS NOT NULL AND h.changed_at IS NOT NULL
)
SELECT CAST(sum(secs) AS DOUBLE) / count(*) / 3600.0 AS avg_resolution_hours,
       CAST(count(*) AS BIGINT) AS samples
FROM s
"""

# ---------------------------------------------------------------------------
# Distributions


def _distribution(t: Tables, column: str) -> DataFrame:
    counts = t.tickets.groupBy(column).agg(F.count(F.lit(1)).alias("tickets"))
    total = t.tickets.agg(F.count(F.lit(1)).alias("_total"))
    # ``total`` is one row: a bounded broadcast.
    return counts.crossJoin(F.broadcast(total)).withColumn("share", S.pct("tickets", "_total")).drop("_total")


def category_distribution(t: Tables) -> DataFrame:
    """Count and rounded share per exact category value, largest first."""
    d = _distribution(t, "category")
    d = with_position(d, "category", [], [("tickets", "desc"), "category"])
    return d.select("category", "tickets", "share", "position")


CATEGORY_DISTRIBUTION_SQL = """
SELECT category, CAST(count(*) AS BIGINT) AS tickets,
       CAST(floor(count(*) / (SELECT count(*) FROM tickets) * 100 + 0.5) AS BIGINT) AS share,
       CAST(row_number() OVER (ORDER BY count(*) DESC, category) AS INTEGER) AS position
FROM tickets GROUP BY category
"""


def status_distribution(t: Tables) -> DataFrame:
    """Count and rounded share per exact status value, largest first."""
    d = _distribution(t, "status")
    d = with_position(d, "status", [], [("tickets", "desc"), "status"])
    return d.select("status", "tickets", "share", "position")


STATUS_DISTRIBUTION_SQL = """
SELECT status, CAST(count(*) AS BIGINT) AS tickets,
       CAST(floor(count(*) / (SELECT count(*) FROM tickets) * 100 + 0.5) AS BIGINT) AS share,
       CAST(row_number() OVER (ORDER BY count(*) DESC, status) AS INTEGER) AS position
FROM tickets GROUP BY status
"""


def priority_distribution(t: Tables) -> DataFrame:
    """Count and rounded share per exact priority value, most urgent first."""
    d = _distribution(t, "priority").withColumn("rank", S.priority_rank("priority"))
    d = with_position(d, "priority", [], [("rank", "desc"), "priority"])
    return d.select("priority", "tickets", "share", "rank", "position")


PRIORITY_DISTRIBUTION_SQL = """
WITH d AS (
  SELECT priority, count(*) AS tickets,
         CASE priority WHEN 'urgente' THEN 4 WHEN 'alta' THEN 3 WHEN 'media' THEN 2 ELSE 1 END AS rank
  FROM tickets GROUP BY priority
)
SELECT priority, CAST(tickets AS BIGINT) AS tickets,
       CAST(floor(tickets / (SELECT count(*) FROM tickets) * 100 + 0.5) AS BIGINT) AS share,
       CAST(rank AS INTEGER) AS rank,
       CAST(row_number() OVER (ORDER BY rank DESC, priority) AS INTEGER) AS position
FROM d
"""


def category_resolution_rate(t: Tables) -> DataFrame:
    """Per exact category: total, done, active, the done rate and its band."""
    d = (
        t.tickets.groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("total"),
            S.count_if(S.is_done()).alias("done"),
            S.count_if(S.is_active()).alias("active"),
        )
        .withColumn("rate", S.pct("done", "total"))
        .withColumn("band", S.rate_band("rate"))
    )
    d = with_position(d, "category", [], [("total", "desc"), "category"])
    return d.select("category", "total", "done", "active", "rate", "band", "position")


CATEGORY_RESOLUTION_RATE_SQL = """
WITH d AS (
  SELECT category, count(*) AS total,
         sum(CASE WHEN status IN ('risolto', 'chiuso') THEN 1 ELSE 0 END) AS done,
         sum(CASE WHEN status IN ('aperto', 'in_corso') THEN 1 ELSE 0 END) AS active
  FROM tickets GROUP BY category
), r AS (SELECT *, floor(done / total * 100 + 0.5) AS rate FROM d)
SELECT category, CAST(total AS BIGINT) AS total, CAST(done AS BIGINT) AS done,
       CAST(active AS BIGINT) AS active, CAST(rate AS BIGINT) AS rate,
       CASE WHEN rate >= 75 THEN 'good' WHEN rate >= 40 THEN 'normal' ELSE 'critical' END AS band,
       CAST(row_number() OVER (ORDER BY total DESC, category) AS INTEGER) AS position
FROM r
"""

# ---------------------------------------------------------------------------
# Per-agent and per-staff metrics


def _assigned(t: Tables) -> DataFrame:
    return t.tickets.filter(F.col("assigned_to").isNotNull())


def agent_status_counts(t: Tables) -> DataFrame:
    """Tickets per staff member and exact status, zero-filled."""
    counts = (
        _assigned(t)
        .groupBy("assigned_to")
        .pivot("status", list(schemas.STATUSES))
        .agg(F.count(F.lit(1)))
        .withColumnRenamed("assigned_to", "agent_id")
    )
    people = staff(t.users).select(F.col("id").alias("agent_id"))
    out = people.join(counts, "agent_id", "left")
    return out.select(
        "agent_id", *[F.coalesce(F.col(s), F.lit(0)).cast("long").alias(s) for s in schemas.STATUSES]
    )


AGENT_STATUS_COUNTS_SQL = """
SELECT u.id AS agent_id,
       CAST(count(CASE WHEN t.status = 'aperto' THEN 1 END) AS BIGINT) AS aperto,
       CAST(count(CASE WHEN t.status = 'in_corso' THEN 1 END) AS BIGINT) AS in_corso,
       CAST(count(CASE WHEN t.status = 'risolto' THEN 1 END) AS BIGINT) AS risolto,
       CAST(count(CASE WHEN t.status = 'chiuso' THEN 1 END) AS BIGINT) AS chiuso
FROM users u LEFT JOIN tickets t ON t.assigned_to = u.id
WHERE u.role IN ('operatore', 'admin')
GROUP BY u.id
"""


def agent_resolved_in_month(t: Tables, as_of: str) -> DataFrame:
    """Done tickets per staff member whose ``updated_at`` is in as_of's month.

    The month is a half-open range on ``updated_at`` so Parquet statistics
    can skip row groups.
    """
    at = ts_literal(as_of)
    start = F.to_timestamp_ntz(F.trunc(F.to_date(at), "month"))
    end = F.to_timestamp_ntz(F.add_months(F.trunc(F.to_date(at), "month"), 1))
    counts = (
        _assigned(t)
        .filter(S.is_done() & (F.col("updated_at") >= start) & (F.col("updated_at") < end))
        .groupBy(F.col("assigned_to").alias("agent_id"))
        .agg(F.count(F.lit(1)).alias("resolved_in_month"))
    )
    people = staff(t.users).select(F.col("id").alias("agent_id"))
    return people.join(counts, "agent_id", "left").select(
        "agent_id", F.coalesce("resolved_in_month", F.lit(0)).cast("long").alias("resolved_in_month")
    )


AGENT_RESOLVED_IN_MONTH_SQL = """
SELECT u.id AS agent_id,
       CAST(count(t.id) AS BIGINT) AS resolved_in_month
FROM users u LEFT JOIN tickets t
  ON t.assigned_to = u.id AND t.status IN ('risolto', 'chiuso')
 AND t.updated_at >= TIMESTAMP '2026-06-01 00:00:00' AND t.updated_at < TIMESTAMP '2026-07-01 00:00:00'
WHERE u.role IN ('operatore', 'admin')
GROUP BY u.id
"""


def _ratings_by_assignee(t: Tables) -> DataFrame:
    """``(agent_id, score_sum, ratings_count)`` credited to current assignees."""
    per_ticket = t.ratings.groupBy("ticket_id").agg(
        F.sum(F.col("score").cast("long")).alias("_s"), F.count(F.lit(1)).alias("_n")
    )
    return (
        _assigned(t)
        .select(F.col("id").alias("ticket_id"), "assigned_to")
        .join(per_ticket, "ticket_id", "inner")
        .groupBy(F.col("assigned_to").alias("agent_id"))
        .agg(F.sum("_s").alias("score_sum"), F.sum("_n").alias("ratings_count"))
    )


def agent_avg_rating(t: Tables) -> DataFrame:
    """Mean score (one decimal) of ratings on tickets each staff member holds."""
    people = staff(t.users).select(F.col("id").alias("agent_id"))
    r = _ratings_by_assignee(t)
    out = people.join(r, "agent_id", "left")
    return out.select(
        "agent_id",
        S.round1_of_ratio("score_sum", "ratings_count").alias("avg_rating"),
        F.coalesce("ratings_count", F.lit(0)).cast("long").alias("ratings_count"),
    )


AGENT_AVG_RATING_SQL = """
WITH p AS (
  SELECT t.assigned_to, sum(r.score) AS s, count(*) AS n
  FROM tickets t JOIN ratings r ON r.ticket_id = t.id
  GROUP BY t.assigned_to
)
SELECT u.id AS agent_id,
       CASE WHEN p.n > 0 THEN floor((p.s * 20 + p.n) / (p.n * 2)) / 10 END AS avg_rating,
       CAST(coalesce(p.n, 0) AS BIGINT) AS ratings_count
FROM users u LEFT JOIN p ON p.assigned_to = u.id
WHERE u.role IN ('operatore', 'admin')
"""


def active_loads(t: Tables) -> DataFrame:
    """``(agent_id, name, active_load)`` for every agent, idle ones with 0.

    Tickets are counted first and then joined to the agents, so the large
    side is reduced to one row per assignee before any join.
    """
    counts = (
        _assigned(t)
        .filter(S.not_done())
        .groupBy(F.col("assigned_to").alias("agent_id"))
        .agg(F.count(F.lit(1)).alias("_load"))
    )
    a = agents(t.users).select(F.col("id").alias("agent_id"), "name")
    return a.join(counts, "agent_id", "left").select(
        "agent_id", "name", F.coalesce("_load", F.lit(0)).cast("long").alias("active_load")
    )


def agent_active_load(t: Tables) -> DataFrame:
    """Not-done tickets per agent, busiest first."""
    d = with_position(active_loads(t), "agent_id", [], [("active_load", "desc"), "agent_id"])
    return d.select("agent_id", "name", "active_load", "position")


AGENT_ACTIVE_LOAD_SQL = """
WITH l AS (
  SELECT u.id AS agent_id, u.name, count(t.id) AS active_load
  FROM users u LEFT JOIN tickets t
    ON t.assigned_to = u.id AND t.status NOT IN ('risolto', 'chiuso')
  WHERE u.role = 'operatore'
  GROUP BY u.id, u.name
)
SELECT agent_id, name, CAST(active_load AS BIGINT) AS active_load,
       CAST(row_number() OVER (ORDER BY active_load DESC, agent_id) AS INTEGER) AS position
FROM l
"""


def user_ticket_counts(t: Tables) -> DataFrame:
    """Every non-admin account with the number of tickets it raised."""
    counts = t.tickets.groupBy(F.col("user_id")).agg(F.count(F.lit(1)).alias("_n"))
    u = non_admins(t.users).select(F.col("id").alias("user_id"), "name", "email", "role", "created_at")
    d = u.join(counts, "user_id", "left").withColumn(
        "tickets", F.coalesce("_n", F.lit(0)).cast("long")
    )
    d = with_position(d, "user_id", [], ["role", "name", "user_id"])
    return d.select("user_id", "name", "email", "role", "created_at", "tickets", "position")


USER_TICKET_COUNTS_SQL = """
WITH c AS (
  SELECT u.id AS user_id, u.name, u.email, u.role, u.created_at, count(t.id) AS tickets
  FROM users u LEFT JOIN tickets t ON t.user_id = u.id
  WHERE u.role <> 'admin'
  GROUP BY u.id, u.name, u.email, u.role, u.created_at
)
SELECT user_id, name, email, role, created_at, CAST(tickets AS BIGINT) AS tickets,
       CAST(row_number() OVER (ORDER BY role, name, user_id) AS INTEGER) AS position
FROM c
"""


def agent_workload(t: Tables) -> DataFrame:
    """Per agent: total, active, resolved, closed, and bars scaled to the
    busiest agent's active count (a bar of exactly 0 is drawn as 4)."""
    counts = (
        _assigned(t)
        .groupBy(F.col("assigned_to").alias("agent_id"))
        .agg(
            F.count(F.lit(1)).alias("_total"),
            S.count_if(S.is_active()).alias("_active"),
            S.count_if(F.col("status") == "risolto").alias("_resolved"),
            S.count_if(F.col("status") == "chiuso").alias("_closed"),
        )
    )
    a = agents(t.users).select(F.col("id").alias("agent_id"), "name")
    d = a.join(counts, "agent_id", "left").select(
        "agent_id",
        "name",
        *[
            F.coalesce(F.col(f"_{c}"), F.lit(0)).cast("long").alias(c)
            for c in ("total", "active", "resolved", "closed")
        ],
    )
    peak = d.agg(F.greatest(F.max("active"), F.lit(1)).alias("_peak"))
    # ``peak`` is one row: a bounded broadcast.
    d = d.crossJoin(F.broadcast(peak))

    def four_if_zero(c):
        return F.when(c == 0, F.lit(4).cast("long")).otherwise(c)

    d = d.withColumn("active_bar", four_if_zero(S.bar("active", "_peak"))).withColumn(
        "resolved_bar", four_if_zero(S.bar("resolved", "_peak"))
    )
    d = with_position(d, "agent_id", [], [("active", "desc"), "agent_id"])
    return d.select(
        "agent_id", "name", "total", "active", "resolved", "closed", "active_bar", "resolved_bar", "position"
    )


AGENT_WORKLOAD_SQL = """
WITH c AS (
  SELECT u.id AS agent_id, u.name,
         count(t.id) AS total,
         count(CASE WHEN t.status IN ('aperto', 'in_corso') THEN 1 END) AS active,
         count(CASE WHEN t.status = 'risolto' THEN 1 END) AS resolved,
         count(CASE WHEN t.status = 'chiuso' THEN 1 END) AS closed
  FROM users u LEFT JOIN tickets t ON t.assigned_to = u.id
  WHERE u.role = 'operatore'
  GROUP BY u.id, u.name
), m AS (SELECT greatest(coalesce(max(active), 0), 1) AS peak FROM c),
b AS (
  SELECT c.*, floor(active / peak * 100 + 0.5) AS ab, floor(resolved / peak * 100 + 0.5) AS rb
  FROM c, m
)
SELECT agent_id, name, CAST(total AS BIGINT) AS total, CAST(active AS BIGINT) AS active,
       CAST(resolved AS BIGINT) AS resolved, CAST(closed AS BIGINT) AS closed,
       CAST(CASE WHEN ab = 0 THEN 4 ELSE ab END AS BIGINT) AS active_bar,
       CAST(CASE WHEN rb = 0 THEN 4 ELSE rb END AS BIGINT) AS resolved_bar,
       CAST(row_number() OVER (ORDER BY active DESC, agent_id) AS INTEGER) AS position
FROM b
"""


def agent_performance(t: Tables) -> DataFrame:
    """Per agent: tickets assigned, done (per rating pair), mean rating, stars.

    Ratings are first reduced to one row per ticket, so the join to tickets
    is one-to-one and no distinct count is needed: a ticket with ``k``
    ratings stands for ``max(k, 1)`` (ticket, rating) pairs.
    """
    per_ticket = t.ratings.groupBy("ticket_id").agg(
        F.sum(F.col("score").cast("long")).alias("_s"), F.count(F.lit(1)).alias("_k")
    )
    pairs = (
        _assigned(t)
        .select(F.col("id").alias("ticket_id"), "assigned_to", "status")
        .join(per_ticket, "ticket_id", "left")
        .groupBy(F.col("assigned_to").alias("agent_id"))
        .agg(
            F.count(F.lit(1)).alias("_assigned"),
            F.sum(F.when(S.is_done(), F.greatest(F.coalesce("_k", F.lit(0)), F.lit(1))).otherwise(0))
            .cast("long")
            .alias("_done"),
            F.sum("_s").alias("_score_sum"),
            F.sum("_k").alias("_ratings"),
        )
    )
    a = agents(t.users).select(F.col("id").alias("agent_id"), "name")
    d = a.join(pairs, "agent_id", "left").select(
        "agent_id",
        "name",
        F.coalesce("_assigned", F.lit(0)).cast("long").alias("assigned"),
        F.coalesce("_done", F.lit(0)).cast("long").alias("done"),
        S.round1_of_ratio(F.coalesce("_score_sum", F.lit(0)), F.coalesce("_ratings", F.lit(0))).alias(
            "avg_rating"
        ),
    )
    d = d.withColumn("stars", S.stars("avg_rating"))
    d = with_position(d, "agent_id", [], [("done", "desc"), "agent_id"])
    return d.select("agent_id", "name", "assigned", "done", "avg_rating", "stars", "position")


AGENT_PERFORMANCE_SQL = """
WITH p AS (
  SELECT t.id AS ticket_id, t.assigned_to, t.status, r.score
  FROM tickets t LEFT JOIN ratings r ON r.ticket_id = t.id
  WHERE t.assigned_to IS NOT NULL
), a AS (
  SELECT u.id AS agent_id, u.name,
         count(DISTINCT p.ticket_id) AS assigned,
         count(CASE WHEN p.status IN ('risolto', 'chiuso') THEN 1 END) AS done,
         sum(p.score) AS s, count(p.score) AS n
  FROM users u LEFT JOIN p ON p.assigned_to = u.id
  WHERE u.role = 'operatore'
  GROUP BY u.id, u.name
), b AS (
  SELECT *, CASE WHEN n > 0 THEN floor((s * 20 + n) / (n * 2)) / 10 END AS avg_rating FROM a
)
SELECT agent_id, name, CAST(assigned AS BIGINT) AS assigned, CAST(done AS BIGINT) AS done,
       CAST(avg_rating AS DOUBLE) AS avg_rating,
       CASE WHEN avg_rating IS NULL THEN NULL
            ELSE [1 <= floor(avg_rating + 0.5), 2 <= floor(avg_rating + 0.5), 3 <= floor(avg_rating + 0.5),
                  4 <= floor(avg_rating + 0.5), 5 <= floor(avg_rating + 0.5)] END AS stars,
       CAST(row_number() OVER (ORDER BY done DESC, agent_id) AS INTEGER) AS position
FROM b
"""

# ---------------------------------------------------------------------------
# Daily trend


def daily_ticket_trend(t: Tables, as_of: str, predicate=None) -> DataFrame:
    """Tickets created on each of the seven UTC days ending on as_of's date.

    ``predicate`` optionally narrows the tickets counted (a Column).  The
    seven-day calendar is generated, so empty days show 0; the ticket scan
    is filtered by a half-open time range before grouping.
    """
    day_end = F.to_date(ts_literal(as_of))
    first_day = F.date_sub(day_end, 6)
    lo = F.to_timestamp_ntz(first_day)
    hi = F.to_timestamp_ntz(F.date_add(day_end, 1))
    tickets = t.tickets
    if predicate is not None:
        tickets = tickets.filter(predicate)
    counts = (
        tickets.filter((F.col("created_at") >= lo) & (F.col("created_at") < hi))
        .groupBy(F.to_date("created_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    spark = t.tickets.sparkSession
    calendar = spark.range(1).select(F.explode(F.sequence(first_day, day_end)).alias("day"))
    # The calendar has seven rows: a bounded broadcast.
    d = F.broadcast(calendar).join(counts, "day", "left").select(
        "day", F.coalesce("_n", F.lit(0)).cast("long").alias("tickets")
    )
    peak = d.agg(F.max("tickets").alias("_peak"))
    d = d.crossJoin(F.broadcast(peak))
    return d.select(
        "day",
        F.date_format("day", "dd/MM").alias("label"),
        "tickets",
        S.bar("tickets", "_peak").alias("bar"),
    )


DAILY_TICKET_TREND_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS day
  FROM range(DATE '2026-06-24', DATE '2026-07-01', INTERVAL 1 DAY) r(d)
), c AS (
  SELECT days.day, count(t.id) AS tickets
  FROM days LEFT JOIN tickets t ON CAST(t.created_at AS DATE) = days.day
  GROUP BY days.day
), m AS (SELECT max(tickets) AS peak FROM c)
SELECT day, strftime(day, '%d/%m') AS label, CAST(tickets AS BIGINT) AS tickets,
       CAST(floor(tickets / greatest(peak, 1) * 100 + 0.5) AS BIGINT) AS bar
FROM c, m
"""
