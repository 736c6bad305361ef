"""What write jobs store, read back and worked out by hand.

Tickets, people and requests are made up for the test.
"""

import pytest

from small_service import  march
from ticketlake.sources import schemas
from ticketlake.sources.ingest import constraint_violations, ingest_ticket_tables


def history(t):
    rows = t.status_history.orderBy("id").collect()
    return [(r.id, r.ticket_id, r.changed_by, r.event_type, r.old_value, r.new_value) for r in rows]


def test_ingest_quarantines_whole_rows(spark, tables, tmp_path):
    lost = spark.createDataFrame([(7, 555, 21, "resta intero", 0, march(3))] * 2, schemas.COMMENTS)
    where = str(tmp_path / "v")
    rows = {r.table_name: r for r in ingest_ticket_tables(spark, tables.with_(comments=lost), where).collect()}
    c = rows["comments"]
    assert (c.rows_read, c.rows_repeated, c.rows_quarantined, c.rows_written) == (2, 1, 1, 0)
    assert rows["tickets"].rows_written == 8
    kept = spark.read.parquet(f"{where}/quarantine_comments.parquet").first()
    assert (kept.content, kept.rule) == ("resta intero", "fk_ticket_id")
