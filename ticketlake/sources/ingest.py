"""Ingest of the raw ticket tables: key-rule report and clean versions.

The operational store declared primary keys, one unique e-mail per account,
one rating per ticket, NOT NULL columns and foreign keys; raw exports can
break all of them.  ``constraint_violations`` reports every breach;
``ingest_ticket_tables`` drops repeated copies, quarantines offending rows
with the rule they break, and writes clean tables as a new version.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.sources import schemas
from ticketlake.sources.storage import new_run_dir
from ticketlake.sources.tables import Tables
from ticketlake.sources.versioned import VersionWriter

# References checked by the foreign-key rules: (table, column, parent table).
FOREIGN_KEYS = (
    ("tickets", "user_id", "users"),
    ("tickets", "assigned_to", "users"),
    ("comments", "ticket_id", "tickets"),
    ("comments", "user_id", "users"),
    ("status_history", "ticket_id", "tickets"),
    ("status_history", "changed_by", "users"),
    ("ratings", "ticket_id", "tickets"),
    ("ratings", "user_id", "users"),
)


def _table(t: Tables, name: str) -> DataFrame:
    return getattr(t, name)


def _null_rules(df: DataFrame, table: str) -> DataFrame:
    """``(id, rule)`` for each NULL in a NOT NULL column other than the id."""
    cols = [c for c in schemas.not_null_columns(table) if c != "id"]
    rules = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(f"null_{c}")) for c in cols]))
    return df.select("id", F.explode(rules).alias("rule"))


def _lower_id_holds(df: DataFrame, key: str) -> DataFrame:
    """``(id)`` of rows whose ``key`` value a row with a lower id holds."""
    first = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.min("id").alias("_first"))
    return df.join(first, key, "inner").filter(F.col("id") > F.col("_first")).select("id")


def _missing_parent(df: DataFrame, column: str, parent_ids: DataFrame) -> DataFrame:
    """``(id)`` of rows whose non-NULL ``column`` names no parent id."""
    parents = parent_ids.select(F.col("id").alias(column)).distinct()
    return df.filter(F.col(column).isNotNull()).join(parents, column, "left_anti").select("id")


def constraint_violations(t: Tables) -> DataFrame:
    """Every ``(table_name, id, rule)`` breach in the raw tables."""
    parts: list[DataFrame] = []

    def add(table: str, ids: DataFrame, rule) -> None:
        rule_col = F.lit(rule) if isinstance(rule, str) else rule
        parts.append(ids.select(F.lit(table).alias("table_name"), "id", rule_col.alias("rule")))

    for table in schemas.CORE_TABLES:
        df = _table(t, table)
        repeated = df.groupBy("id").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
        add(table, repeated, "pk_repeated")
        nulls = _null_rules(df, table)
        parts.append(nulls.select(F.lit(table).alias("table_name"), "id", "rule"))
    add("users", _lower_id_holds(t.users, "email"), "email_repeated")
    add("ratings", _lower_id_holds(t.ratings, "ticket_id"), "ticket_repeated")
    for table, column, parent in FOREIGN_KEYS:
        add(table, _missing_parent(_table(t, table), column, _table(t, parent)), f"fk_{column}")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


CONSTRAINT_VIOLATIONS_SQL = """
WITH v AS (
  SELECT 'users' AS table_name, id, 'pk_repeated' AS rule FROM users GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'tickets', id, 'pk_repeated' FROM tickets GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'comments', id, 'pk_repeated' FROM comments GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'status_history', id, 'pk_repeated' FROM status_history GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'ratings', id, 'pk_repeated' FROM ratings GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'users', id, 'null_email' FROM users WHERE email IS NULL
  UNION ALL SELECT 'users', id, 'null_password_hash' FROM users WHERE password_hash IS NULL
  UNION ALL SELECT 'users', id, 'null_name' FROM users WHERE name IS NULL
  UNION ALL SELECT 'users', id, 'null_role' FROM users WHERE role IS NULL
  UNION ALL SELECT 'tickets', id, 'null_user_id' FROM tickets WHERE user_id IS NULL
  UNION ALL SELECT 'tickets', id, 'null_title' FROM tickets WHERE title IS NULL
  UNION ALL SELECT 'tickets', id, 'null_description' FROM tickets WHERE description IS NULL
  UNION ALL SELECT 'tickets', id, 'null_category' FROM tickets WHERE category IS NULL
  UNION ALL SELECT 'tickets', id, 'null_status' FROM tickets WHERE status IS NULL
  UNION ALL SELECT 'tickets', id, 'null_priority' FROM tickets WHERE priority IS NULL
  UNION ALL SELECT 'comments', id, 'null_ticket_id' FROM comments WHERE ticket_id IS NULL
  UNION ALL SELECT 'comments', id, 'null_user_id' FROM comments WHERE user_id IS NULL
  UNION ALL SELECT 'comments', id, 'null_content' FROM comments WHERE content IS NULL
  UNION ALL SELECT 'comments', id, 'null_is_internal' FROM comments WHERE is_internal IS NULL
  UNION ALL SELECT 'status_history', id, 'null_ticket_id' FROM status_history WHERE ticket_id IS NULL
  UNION ALL SELECT 'status_history', id, 'null_changed_by' FROM status_history WHERE changed_by IS NULL
  UNION ALL SELECT 'status_history', id, 'null_event_type' FROM status_history WHERE event_type IS NULL
  UNION ALL SELECT 'status_history', id, 'null_new_value' FROM status_history WHERE new_value IS NULL
  UNION ALL SELECT 'ratings', id, 'null_ticket_id' FROM ratings WHERE ticket_id IS NULL
  UNION ALL SELECT 'ratings', id, 'null_user_id' FROM ratings WHERE user_id IS NULL
  UNION ALL SELECT 'ratings', id, 'null_score' FROM ratings WHERE score IS NULL
  UNION ALL SELECT 'users', u.id, 'email_repeated' FROM users u
    WHERE EXISTS (SELECT 1 FROM users o WHERE o.email = u.email AND o.id < u.id)
  UNION ALL SELECT 'ratings', r.id, 'ticket_repeated' FROM ratings r
    WHERE EXISTS (SELECT 1 FROM ratings o WHERE o.ticket_id = r.ticket_id AND o.id < r.id)
  UNION ALL SELECT 'tickets', id, 'fk_user_id' FROM tickets
    WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
  UNION ALL SELECT 'tickets', id, 'fk_assigned_to' FROM tickets
    WHERE assigned_to IS NOT NULL AND assigned_to NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
  UNION ALL SELECT 'comments', id, 'fk_user_id' FROM comments
    WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
  UNION ALL SELECT 'status_history', id, 'fk_changed_by' FROM status_history
    WHERE changed_by IS NOT NULL AND changed_by NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
  UNION ALL SELECT 'ratings', id, 'fk_user_id' FROM ratings
    WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
  UNION ALL SELECT 'comments', id, 'fk_ticket_id' FROM comments
    WHERE ticket_id IS NOT NULL AND ticket_id NOT IN (SELECT id FROM tickets WHERE id IS NOT NULL)
  UNION ALL SELECT 'status_history', id, 'fk_ticket_id' FROM status_history
    WHERE ticket_id IS NOT NULL AND ticket_id NOT IN (SELECT id FROM tickets WHERE id IS NOT NULL)
  UNION ALL SELECT 'ratings', id, 'fk_ticket_id' FROM ratings
    WHERE ticket_id IS NOT NULL AND ticket_id NOT IN (SELECT id FROM tickets WHERE id IS NOT NULL)
)
SELECT DISTINCT table_name, id, rule FROM v
"""


def _broken_rules(once: DataFrame, name: str, clean: dict[str, DataFrame]) -> DataFrame:
    """``(id, rule)`` of rows that can't be kept, given the clean parent tables."""
    rules = _null_rules(once, name)
    found = [
        (_missing_parent(once, column, clean[parent]), f"fk_{column}")
        for table, column, parent in FOREIGN_KEYS
        if table == name
    ]
    if name == "users":
        found.append((_lower_id_holds(once, "email"), "email_repeated"))
    if name == "ratings":
        found.append((_lower_id_holds(once, "ticket_id"), "ticket_repeated"))
    for ids, rule in found:
        rules = rules.unionByName(ids.select("id", F.lit(rule).alias("rule")))
    return rules.distinct()


def ingest_ticket_tables(spark: SparkSession, t: Tables, version_dir: str | None = None) -> DataFrame:
    """Write clean tables as a new version; return the row counts of each.

    Repeated copies are dropped.  Rows that break a key rule go whole to
    ``quarantine_<table>``, once for each ``rule`` they break.  Accounts are
    written first, then tickets, then the tables that refer to both, each
    checked against its parents as written.
    """
    version = VersionWriter(spark, version_dir or new_run_dir(spark, "ingest"))
    clean: dict[str, DataFrame] = {}
    counts = []
    for name in schemas.CORE_TABLES:
        raw = _table(t, name)
        once = raw.dropDuplicates(["id"])
        bad = version.write(f"quarantine_{name}", once.join(_broken_rules(once, name, clean), "id"))
        clean[name] = version.write(name, once.join(bad.select("id").distinct(), "id", "left_anti"), whole=True)
        counts.append(
            raw.agg(F.count(F.lit(1)).alias("rows_read"), F.count_distinct("id").alias("_ids"))
            .crossJoin(F.broadcast(bad.agg(F.count_distinct("id").alias("rows_quarantined"))))
            .crossJoin(F.broadcast(clean[name].agg(F.count(F.lit(1)).alias("rows_written"))))
            .select(
                F.lit(name).alias("table_name"),
                "rows_read",
                (F.col("rows_read") - F.col("_ids")).alias("rows_repeated"),
                "rows_quarantined",
                "rows_written",
            )
        )
    version.finish()
    return reduce(DataFrame.unionByName, counts)
