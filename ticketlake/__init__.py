"""ticketlake: support-ticket analytics and workflow jobs on Apache Spark.

The package turns the raw tables of a ticketing service (accounts, tickets,
comments, the change log and satisfaction ratings) plus logs of write commands
into service metrics, role-aware views and queues, validated writes with an
audit trail, and a notification outbox.  Every job is a DataFrame-in,
DataFrame-out transformation, so Catalyst plans it and the cluster runs it.

Layout:

* ``sources``    typed reads of the tables and command logs, ingest checks,
                 versioned table writes.
* ``functions``  shared column expressions (JavaScript-compatible trimming and
                 lengths, case-folded search, shares, stars, date labels) and
                 skew-safe ordering helpers.
* ``operators``  the jobs themselves: metrics, queues, searches, views,
                 validation, ticket and account writes, assignment, the
                 ordered command fold and the outbox.
* ``plans``      composite reports and whole batch jobs, plus the catalogue of
                 runnable jobs taking ``(spark, tables_dir)``.
* ``streaming``  Structured Streaming versions of the status feed, the
                 command intake and the command applier.
"""

from ticketlake.sources.tables import Tables, load_tables

__all__ = ["Tables", "load_tables"]
