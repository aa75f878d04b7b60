"""Exact global positions and top-n against plain Python sorting."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from roomrates.operators.ordering import top_n, with_global_position


def test_global_positions_are_a_total_order(spark):
    rng = random.Random(7)
    rows = [(rng.choice([None, "a", "b", "c", "é"]), rng.randint(0, 30), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "k string, v int, i int").repartition(7)
    order = [F.col("k").asc_nulls_last(), F.col("v").desc(), F.col("i")]
    got = [(r.k, r.v, r.i) for r in sorted(with_global_position(df, order, partitions=5).collect(),
                                           key=lambda r: r.position)]
    want = sorted(rows, key=lambda r: (r[0] is None, r[0] or "", -r[1], r[2]))
    assert got == want
    positions = sorted(r.position for r in with_global_position(df, order, start=0, partitions=3).collect())
    assert positions == list(range(2000))


def test_top_n_positions(spark):
    df = spark.createDataFrame([(f"k{i % 13}", i) for i in range(100)], "k string, v int")
    got = [(r.position, r.v) for r in top_n(df, [F.col("v").desc()], 5).collect()]
    assert sorted(got) == [(1, 99), (2, 98), (3, 97), (4, 96), (5, 95)]
