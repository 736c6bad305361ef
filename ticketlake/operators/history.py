"""What the change log and the conversations say about the past.

A ticket's current row tells nothing about yesterday.  These jobs rebuild it:
the stock of tickets at the end of each day, the state of a ticket when somebody wrote, how
long customers waited and how long service took; and they find where the log
itself has gaps.  Rows of one ticket are followed with
:class:`~ticketlake.functions.chains.Chains`, so a ticket with very many rows is
spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.functions.chains import Chains
from ticketlake.functions.timefmt import hours_between, seconds_between, ts_literal
from ticketlake.operators.common import distinct_commands, staff
from ticketlake.operators.metrics import first_staff_response
from ticketlake.operators.search import ticket_status_lookup
from ticketlake.sources import schemas
from ticketlake.sources.tables import Tables


def change_log_breaks(t: Tables) -> DataFrame:
    """Rows of the change log after which a status or priority changed unlogged.

    The value a row sets must be the one the ticket's next row starts from, and
    that of the last row the ticket's current one.
    """
    chains = Chains(["ticket_id", "event_type"], ["changed_at", "id"])
    log = t.history_once().filter(F.col("event_type").isin("status", "priority") & F.col("changed_at").isNotNull())
    log = chains.lay_out(log.select("id", "ticket_id", "event_type", "old_value", "new_value", "changed_at"))
    log = chains.look_ahead(log, next=F.struct("id", "old_value"))
    # One row per ticket and kind is the last of its chain.
    last = log.filter(F.col("next").isNull()).join(
        t.tickets.select(F.col("id").alias("ticket_id"), "status", "priority"), "ticket_id"
    )
    now = F.when(F.col("event_type") == "status", F.col("status")).otherwise(F.col("priority"))
    columns = ["id", "ticket_id", "event_type", "new_value"]
    pairs = log.filter(F.col("next").isNotNull()).select(*columns, F.col("next.old_value").alias("found"), F.col("next.id").alias("next_id"))
    pairs = pairs.unionByName(last.select(*columns, now.alias("found"), F.lit(None).cast("long").alias("next_id")))
    return pairs.withColumn("found", F.coalesce("found", F.lit(""))).filter(~F.col("new_value").eqNullSafe(F.col("found"))).select(
        F.col("id").alias("history_id"),
        "ticket_id",
        "event_type",
        F.col("new_value").alias("logged_value"),
        F.col("found").alias("found_value"),
        F.col("next_id").alias("next_history_id"),
    )


CHANGE_LOG_BREAKS_SQL = """
WITH h AS (SELECT DISTINCT * FROM status_history WHERE event_type IN ('status', 'priority') AND changed_at IS NOT NULL),
n AS (
  SELECT h.*, lead(id) OVER w AS next_id, lead(old_value) OVER w AS next_old
  FROM h WINDOW w AS (PARTITION BY ticket_id, event_type ORDER BY changed_at, id)
), f AS (
  SELECT n.*, coalesce(CASE WHEN next_id IS NOT NULL THEN next_old
                            WHEN event_type = 'status' THEN t.status ELSE t.priority END, '') AS found
  FROM n LEFT JOIN tickets t ON t.id = n.ticket_id WHERE next_id IS NOT NULL OR t.id IS NOT NULL
)
SELECT id AS history_id, ticket_id, event_type, new_value AS logged_value, found AS found_value, next_id AS next_history_id
FROM f WHERE new_value IS DISTINCT FROM found
"""


def backlog_by_day(t: Tables, as_of: str) -> DataFrame:
    """Tickets created and tickets in each status at the end of every day up to ``as_of``.

    A ticket counts once on each day its status differs from the day before:
    one more in the new status, one less in the old.  Sums along the calendar
    give the stock, so no row per ticket and day is made.
    """
    end = ts_literal(as_of)
    tickets = t.tickets.filter(F.col("created_at") <= end).select(F.col("id").alias("ticket_id"), F.to_date("created_at").alias("opened"))
    log = t.status_history.filter((F.col("event_type") == "status") & (F.to_date("changed_at") <= F.to_date(end)))
    # The last change of each day comes first, so a busy ticket has one row a day.
    daily = log.groupBy("ticket_id", F.to_date("changed_at").alias("day")).agg(F.max(F.struct("changed_at", "id", "new_value")).alias("last"))
    # What was logged before the ticket's first day holds on that day.
    known = tickets.join(daily, "ticket_id").select("ticket_id", F.greatest("day", "opened").alias("day"), "last")
    start = tickets.select("ticket_id", F.col("opened").alias("day"), F.lit(None).cast(daily.schema["last"].dataType).alias("last"))
    days = known.unionByName(start).groupBy("ticket_id", "day").agg(F.max("last").alias("last"))
    days = days.withColumn("status", F.when(F.col("last").isNull(), "aperto").otherwise(F.col("last.new_value")))
    # As many rows as the calendar has days, however busy the ticket is.
    before = F.lag("status").over(Window.partitionBy("ticket_id").orderBy("day"))
    moves = days.withColumn("before", before)

    def moved(status: str) -> Column:
        return F.sum((F.col("status") == status).cast("long") - F.coalesce(F.col("before") == status, F.lit(False)).cast("long"))

    changes = moves.groupBy("day").agg(*[moved(s).alias(s) for s in schemas.STATUSES])
    opened = tickets.groupBy(F.col("opened").alias("day")).agg(F.count(F.lit(1)).alias("created"))
    first = tickets.agg(F.min("opened").alias("first")).filter(F.col("first").isNotNull())
    calendar = first.select(F.explode(F.sequence("first", F.to_date(end))).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return calendar.join(opened, "day", "left").join(changes, "day", "left").select(
        "day",
        F.coalesce("created", F.lit(0)).alias("created"),
        *[F.sum(F.coalesce(s, F.lit(0))).over(so_far).alias(s) for s in schemas.STATUSES],
    )


BACKLOG_BY_DAY_SQL = """
WITH t AS (SELECT id, CAST(created_at AS DATE) AS opened FROM tickets WHERE created_at <= TIMESTAMP '2026-06-30 23:59:59'),
c AS (SELECT CAST(unnest(generate_series((SELECT min(opened) FROM t), DATE '2026-06-30', INTERVAL 1 DAY)) AS DATE) AS day),
h AS (
  SELECT ticket_id, CAST(changed_at AS DATE) AS day, arg_max(new_value, (changed_at, id)) AS status
  FROM status_history WHERE event_type = 'status' AND changed_at IS NOT NULL GROUP BY ALL
),
s AS (
  SELECT c.day, t.id, t.opened = c.day AS is_new, coalesce(h.status, 'aperto') AS status
  FROM c JOIN t ON t.opened <= c.day ASOF LEFT JOIN h ON h.ticket_id = t.id AND h.day <= c.day
)
SELECT day, count(CASE WHEN is_new THEN 1 END) AS created, count(CASE WHEN status = 'aperto' THEN 1 END) AS aperto,
       count(CASE WHEN status = 'in_corso' THEN 1 END) AS in_corso, count(CASE WHEN status = 'risolto' THEN 1 END) AS risolto,
       count(CASE WHEN status = 'chiuso' THEN 1 END) AS chiuso
FROM s GROUP BY day
"""


def service_level_report(t: Tables) -> DataFrame:
    """Answered and resolved tickets by month and priority, with the typical and the slow times.

    Percentiles are exact: values are counted, and running sums of the counts
    tell where each share of them is reached.
    """
    resolved = t.status_history.filter(F.col("new_value") == "risolto").groupBy("ticket_id").agg(F.min("changed_at").alias("resolved_at"))
    tickets = t.tickets.filter(F.col("created_at").isNotNull())
    tickets = tickets.select(F.col("id").alias("ticket_id"), F.to_date(F.trunc("created_at", "month")).alias("month"), "priority", "created_at")
    times = tickets.join(first_staff_response(t), "ticket_id", "left").join(resolved, "ticket_id", "left").select(
        "month",
        "priority",
        F.explode(
            F.create_map(
                *[F.lit("ticket"), F.lit(None).cast("long")],
                *[F.lit("response"), seconds_between("created_at", "first_response_at")],
                *[F.lit("resolution"), seconds_between("created_at", "resolved_at")],
            )
        ).alias("kind", "seconds"),
    )
    groups = ["month", "priority", "kind"]
    values = times.filter((F.col("kind") == "ticket") | F.col("seconds").isNotNull()).groupBy(*groups, "seconds").agg(F.count(F.lit(1)).alias("n"))
    chains = Chains(groups, ["seconds"])
    values = chains.sum_up(chains.lay_out(values), so_far=F.col("n"))
    totals = values.groupBy(*groups).agg(F.sum("n").alias("all"))
    # Few rows: one for each month, priority and kind.
    reached = values.join(totals, groups).groupBy("month", "priority")

    def share(kind: str, tenths: int) -> Column:
        enough = (F.col("kind") == kind) & (10 * F.col("so_far") >= tenths * F.col("all"))
        return F.min(F.when(enough, F.col("seconds"))).cast("double") / 3600.0

    def many(kind: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("n"))), F.lit(0))

    return reached.agg(
        many("ticket").alias("tickets"),
        many("response").alias("answered"),
        share("response", 5).alias("response_p50"),
        share("response", 9).alias("response_p90"),
        many("resolution").alias("resolved"),
        share("resolution", 5).alias("resolution_p50"),
        share("resolution", 9).alias("resolution_p90"),
    )


SERVICE_LEVEL_REPORT_SQL = """
WITH fr AS (
  SELECT c.ticket_id, min(c.created_at) AS at FROM comments c JOIN users u ON u.id = c.user_id
  WHERE u.role IN ('operatore', 'admin') GROUP BY c.ticket_id
), rs AS (SELECT ticket_id, min(changed_at) AS at FROM status_history WHERE new_value = 'risolto' GROUP BY ticket_id),
f AS (
  SELECT CAST(date_trunc('month', t.created_at) AS DATE) AS month, priority,
         date_diff('second', t.created_at, fr.at) / 3600.0 AS a, date_diff('second', t.created_at, rs.at) / 3600.0 AS b
  FROM tickets t LEFT JOIN fr ON fr.ticket_id = t.id LEFT JOIN rs ON rs.ticket_id = t.id WHERE t.created_at IS NOT NULL
)
SELECT month, priority, count(*) AS tickets, count(a) AS answered, quantile_disc(a, 0.5) AS response_p50,
       quantile_disc(a, 0.9) AS response_p90, count(b) AS resolved, quantile_disc(b, 0.5) AS resolution_p50,
       quantile_disc(b, 0.9) AS resolution_p90
FROM f GROUP BY month, priority
"""


def states_then(t: Tables, moments: DataFrame) -> DataFrame:
    """The state of a ticket at each of ``moments(id, ticket_id, at)``: ``status_then``, ``status_since``, ``priority_then``.

    Tickets, log rows and moments stand in one chain by time, so a moment finds
    its ticket and the latest changes by looking back.  Moments without a time
    or on unknown tickets are left out.
    """
    changes = t.history_once().filter(F.col("event_type").isin("status", "priority") & F.col("changed_at").isNotNull())
    changes = changes.withColumnRenamed("changed_at", "at").select("ticket_id", F.lit(1).alias("kind"), "id", "at", "event_type", "old_value", "new_value")
    moments = moments.filter(F.col("at").isNotNull()).select("ticket_id", F.lit(2).alias("kind"), "id", "at")
    tickets = t.tickets.select(F.col("id").alias("ticket_id"), F.lit(0).alias("kind"), "id", F.col("priority").alias("new_value"))
    # A log row of the same second counts as before the moment.
    chains = Chains(["ticket_id"], ["at", "kind", "id"])
    rows = chains.lay_out(tickets.unionByName(changes, True).unionByName(moments, True))
    status, priority = F.col("event_type") == "status", F.col("event_type") == "priority"
    rows = chains.look_back(
        rows,
        ticket=F.when(F.col("kind") == 0, F.struct("new_value")),
        status=F.when(status, F.struct("new_value", "at")),
        priority=F.when(priority, F.struct("new_value")),
    )
    rows = chains.look_ahead(rows, later=F.when(priority, F.struct("old_value")))
    return rows.filter((F.col("kind") == 2) & F.col("ticket").isNotNull()).select(
        "id",
        "ticket_id",
        "at",
        F.when(F.col("status").isNull(), "aperto").otherwise(F.col("status.new_value")).alias("status_then"),
        F.col("status.at").alias("status_since"),
        F.when(F.col("priority").isNotNull(), F.col("priority.new_value"))
        .when(F.col("later").isNotNull(), F.col("later.old_value"))
        .otherwise(F.col("ticket.new_value"))
        .alias("priority_then"),
    )


def comment_context(t: Tables) -> DataFrame:
    """The status and priority that each comment's ticket had when it was written."""
    written = states_then(t, t.comments_once().withColumnRenamed("created_at", "at"))
    return written.withColumnsRenamed({"id": "comment_id", "at": "created_at"})


COMMENT_CONTEXT_SQL = """
WITH c AS (SELECT DISTINCT id, ticket_id, created_at FROM comments WHERE created_at IS NOT NULL),
h AS (SELECT DISTINCT * FROM status_history WHERE changed_at IS NOT NULL),
s AS (
  SELECT c.id, max((h.changed_at, h.id, h.new_value)) FILTER (event_type = 'status' AND h.changed_at <= c.created_at) AS st,
         max((h.changed_at, h.id, h.new_value)) FILTER (event_type = 'priority' AND h.changed_at <= c.created_at) AS pr,
         min((h.changed_at, h.id, h.old_value)) FILTER (event_type = 'priority' AND h.changed_at > c.created_at) AS nx
  FROM c JOIN h ON h.ticket_id = c.ticket_id GROUP BY c.id
)
SELECT c.id AS comment_id, c.ticket_id, c.created_at, CASE WHEN st IS NULL THEN 'aperto' ELSE st[3] END AS status_then,
       st[1] AS status_since, CASE WHEN pr IS NOT NULL THEN pr[3] WHEN nx IS NOT NULL THEN nx[3] ELSE t.priority END AS priority_then
FROM c JOIN tickets t ON t.id = c.ticket_id LEFT JOIN s ON s.id = c.id
"""


def status_at_poll(t: Tables) -> DataFrame:
    """Answers to status polls as they were right when they were asked.

    :func:`~ticketlake.operators.search.ticket_status_lookup` answers from the
    current tables; here each allowed poll gets the status that its ticket had at
    the time of the poll, and since when.
    """
    asked = distinct_commands(t.require_commands()).select(F.col("cmd_id").alias("id"), "ticket_id", F.col("ts").alias("at"))
    then = states_then(t, asked.filter(F.col("ticket_id").isNotNull())).withColumnRenamed("id", "cmd_id")
    polls = ticket_status_lookup(t).select("cmd_id", "result").join(then, "cmd_id", "left")
    ok = F.col("result") == "ok"
    return polls.select("cmd_id", "result", *[F.when(ok, F.col(c)).alias(c) for c in ("status_then", "status_since")])


STATUS_AT_POLL_SQL = """
WITH c AS (SELECT DISTINCT cmd_id, ts, actor_id, ticket_id FROM commands),
h AS (
  SELECT c.cmd_id, max((h.changed_at, h.id, h.new_value)) AS last FROM c JOIN status_history h ON h.ticket_id = c.ticket_id
  WHERE h.event_type = 'status' AND h.changed_at <= c.ts GROUP BY c.cmd_id
), r AS (
  SELECT c.cmd_id, last, CASE WHEN c.ticket_id IS NULL THEN 'invalid_id' WHEN c.actor_id IS NULL THEN 'unauthenticated'
              WHEN t.id IS NULL THEN 'not_found' WHEN t.user_id <> c.actor_id THEN 'forbidden' ELSE 'ok' END AS result
  FROM c LEFT JOIN tickets t ON t.id = c.ticket_id LEFT JOIN h ON h.cmd_id = c.cmd_id
)
SELECT cmd_id, result, CASE WHEN result = 'ok' THEN CASE WHEN last IS NULL THEN 'aperto' ELSE last[3] END END AS status_then,
       CASE WHEN result = 'ok' THEN last[1] END AS status_since
FROM r
"""


def customer_waits(t: Tables) -> DataFrame:
    """Every stretch in which a ticket's customer waited for an answer, and who still waits.

    Tickets and comments stand in one chain by time, so a comment finds its
    ticket's customer by looking back.  The answer that comes next tells which
    messages belong to the same wait.
    """
    public = t.comments.filter((F.col("is_internal") == 0) & F.col("created_at").isNotNull())
    team = staff(t.users).select(F.col("id").alias("user_id"), F.lit(True).alias("of_team"))
    said = t.with_(comments=public).comments_once().select("ticket_id", "created_at", "id", "user_id").join(team, "user_id", "left")
    tickets = t.tickets.select(F.col("id").alias("ticket_id"), F.struct("user_id").alias("ticket"))
    # A ticket has no time here and so comes before its comments.
    chains = Chains(["ticket_id"], ["created_at", "id"])
    said = chains.look_back(chains.lay_out(said.unionByName(tickets, True)), opened=F.col("ticket"))
    said = said.withColumn("asks", F.col("user_id") == F.col("opened.user_id"))
    said = said.filter(F.col("opened").isNotNull() & (F.col("asks") | F.col("of_team")))
    said = chains.look_ahead(said, answer=F.when(~F.col("asks"), F.struct("id", "created_at", "user_id")))
    waits = said.filter("asks").groupBy("ticket_id", "answer").agg(
        F.min(F.struct("created_at", "id")).alias("first"), F.count(F.lit(1)).alias("messages")
    )
    return waits.select(
        F.col("first.id").alias("comment_id"),
        "ticket_id",
        F.col("first.created_at").alias("started_at"),
        "messages",
        F.col("answer.created_at").alias("answered_at"),
        F.col("answer.user_id").alias("answered_by"),
        hours_between("first.created_at", "answer.created_at").alias("wait_hours"),
    )


CUSTOMER_WAITS_SQL = """
WITH c AS (SELECT DISTINCT id, ticket_id, user_id, created_at FROM comments WHERE is_internal = 0 AND created_at IS NOT NULL),
k AS (
  SELECT c.*, c.user_id = t.user_id AS asks FROM c JOIN tickets t ON t.id = c.ticket_id LEFT JOIN users u ON u.id = c.user_id
  WHERE c.user_id = t.user_id OR u.role IN ('operatore', 'admin')
), g AS (
  SELECT *, count(CASE WHEN NOT asks THEN 1 END) OVER (PARTITION BY ticket_id ORDER BY created_at, id) AS answers FROM k
), w AS (
  SELECT ticket_id, answers, min((created_at, id)) AS first, count(*) AS messages FROM g WHERE asks GROUP BY ticket_id, answers
)
SELECT w.first[2] AS comment_id, w.ticket_id, w.first[1] AS started_at, w.messages, a.created_at AS answered_at,
       a.user_id AS answered_by, date_diff('second', w.first[1], a.created_at) / 3600.0 AS wait_hours
FROM w LEFT JOIN g a ON a.ticket_id = w.ticket_id AND NOT a.asks AND a.answers = w.answers + 1
"""
