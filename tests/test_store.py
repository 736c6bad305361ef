"""Published tables, writers that meet, and the stream of commands.

Tickets, people and requests are made up for the test.
"""

import pytest
from ticketlake.sources import schemas
from ticketlake.sources.store import BUCKETS, Store
from ticketlake.sources.tables import create_store, table_path


@pytest.fixture
def store(spark, tables, tmp_path):
    for name in schemas.CORE_TABLES:
        getattr(tables, name).write.parquet(table_path(f"{tmp_path}/export", name))
    return create_store(spark, f"{tmp_path}/store", f"{tmp_path}/export")


def test_only_touched_parts_are_written_again(spark, tmp_path):
    store = Store(spark, f"{tmp_path}/s")
    schema = "id long, v string"
    first = spark.range(1000).selectExpr("id", "'a' v")
    base = store.publish(store.latest(), {"t": store.replaced(store.latest(), "t", first, "id", f"{tmp_path}/1")})
    new = spark.createDataFrame([(5, "b"), (2000, "b")], schema)
    after = store.publish(base, {"t": store.replaced(base, "t", new, "id", f"{tmp_path}/2")})
    assert sum(a != b for a, b in zip(base.tables["t"], after.tables["t"])) <= 2 < BUCKETS
    rows = store.read(after, "t", schema).collect()
    assert len(rows) == 1001 and {r.id for r in rows if r.v == "b"} == {5, 2000}
