"""Live ticket status from the change log read as a stream.

The latest status event of each ticket is kept as streaming aggregation
state: a maximum over ``(changed_at, id, new_value)`` per ticket, which is
order-insensitive, so repeated copies, late rows and arrival order cannot
change the result.  Tickets can reopen at any time, so the state is never
expired by a watermark; it lives in the query's checkpoint, and a restart
resumes from it.

The status table lies in a store (:mod:`ticketlake.sources.store`), cut into
parts by ticket.  Each micro-batch replaces the rows of the tickets whose status
changed, writes only the parts they are in, and publishes them with its number;
a micro-batch that runs again after a stop finds its number and changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticketlake.sources.storage import checkpoint_dir
from ticketlake.sources.store import Store
from ticketlake.sources.tables import stream_reader

TABLE = "ticket_status"


def latest_status(history: DataFrame) -> DataFrame:
    """``(ticket_id, status, changed_at)`` of each ticket's latest status event."""
    best = (
        history.filter((F.col("event_type") == "status") & F.col("changed_at").isNotNull())
        .groupBy("ticket_id")
        .agg(F.max(F.struct("changed_at", "id", "new_value")).alias("_l"))
    )
    return best.select("ticket_id", F.col("_l.new_value").alias("status"), F.col("_l.changed_at").alias("changed_at"))


def start_status_feed(
    spark: SparkSession,
    history_path: str,
    table_dir: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream from change-log files under ``history_path``.

    ``available_now`` processes what is there and stops (for scheduled
    runs); otherwise the query runs continuously with ``processing_time``.
    """
    reader, folder = stream_reader(spark, "status_history", history_path)
    src = reader.parquet(folder)
    store = Store(spark, table_dir)
    checkpoint_dir(spark)

    def upsert(batch: DataFrame, number: int) -> None:
        # Reading the whole micro-batch once is what moves the stream's state on.
        batch = batch.checkpoint()
        base = store.latest()
        if base.progress.get(TABLE, -1) < number:
            parts = store.replaced(base, TABLE, batch, "ticket_id", f"{table_dir}/batch-{number}-{uuid.uuid4().hex}")
            store.publish(base, {TABLE: parts}, {TABLE: number})

    writer = latest_status(src).writeStream.outputMode("update").foreachBatch(upsert).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_status_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The status table, one row per ticket; empty before the first micro-batch."""
    store = Store(spark, table_dir)
    return store.read(store.latest(), TABLE, "ticket_id long, status string, changed_at timestamp_ntz")


STREAM_TICKET_STATUS_SQL = """
WITH h AS (SELECT DISTINCT * FROM status_history WHERE event_type = 'status' AND changed_at IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY changed_at DESC, id DESC) AS k FROM h)
SELECT ticket_id, new_value AS status, changed_at FROM r WHERE k = 1
"""
