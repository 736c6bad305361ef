"""Skew-safe positions and load-balanced allocation against brute force on
rows built here, including one hot group and NULL ordering values."""

import random

from pyspark.sql import functions as F

from ticketlake.functions.ordering import positions


def test_positions_match_a_sort_with_a_hot_group(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        key = 1 if i % 3 == 0 else rng.randint(2, 60)  # key 1 holds a third of the rows
        ts = None if rng.random() < 0.05 else rng.randint(0, 500)
        rows.append((i, key, ts))
    df = spark.createDataFrame(rows, "id long, k long, ts long")
    got = {r.id: r.position for r in positions(df, "id", ["k"], [("ts", "desc_nulls_last"), ("id", "desc")]).collect()}
    want = {}
    by_key = {}
    for i, k, ts in rows:
        by_key.setdefault(k, []).append((i, ts))
    for k, items in by_key.items():
        items.sort(key=lambda x: (x[1] is None, -(x[1] or 0), -x[0]))
        for p, (i, _) in enumerate(items, start=1):
            want[i] = p
    assert got == want


def test_global_positions(spark):
    df = spark.range(0, 1000).withColumn("v", (F.col("id") * 7919) % 1000)
    got = {r.id: r.p for r in positions(df, "id", [], ["v", "id"], name="p").collect()}
    want = {i: p for p, i in enumerate(sorted(range(1000), key=lambda i: ((i * 7919) % 1000, i)), start=1)}
    assert got == want


def brute_force(loads, n):
    loads = dict(loads)
    picks = []
    for _ in range(n):
        if not loads:
            picks.append(None)
            continue
        a = min(loads, key=lambda x: (loads[x], x))
        picks.append(a)
        loads[a] += 1
    return picks
