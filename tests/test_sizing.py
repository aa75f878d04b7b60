"""Broadcast only after a size check, with a shuffle join beyond the bound; ids counted in parts of bounded size."""

from __future__ import annotations

from roomrates.operators import sizing
from roomrates.operators.audits import foreign_key_audit, key_audit
from roomrates.operators.sizing import broadcast_if_small


def _hinted(df) -> bool:
    return "broadcast" in df._jdf.queryExecution().analyzed().toString().lower()


def test_small_side_is_broadcast_and_large_side_is_not(spark):
    small = spark.range(10)
    large = spark.range(1000)
    assert _hinted(broadcast_if_small(small, max_rows=10))
    assert not _hinted(broadcast_if_small(large, max_rows=999))
    joined = spark.range(5000).join(broadcast_if_small(small, max_rows=10), "id")
    assert "BroadcastHashJoin" in joined._jdf.queryExecution().executedPlan().toString()
    assert joined.count() == 10


def test_room_ids_are_compared_in_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_PART", 100)
    ids = spark.range(900).selectExpr("concat('RM', id) id", "concat('RM', id + 1) product_id")
    found = foreign_key_audit(ids, ids.union(ids), ids.where("id != 'RM0'").selectExpr("lower(product_id) product_id").limit(2))
    assert found.rdd.getNumPartitions() > 9
    assert sorted(tuple(r) for r in found.collect()) == [("bookings", "RM900", 2), ("prices", "rm2", 1), ("prices", "rm3", 1)]


def test_repeated_ids_are_counted_in_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_PART", 100)
    rows = spark.range(900).selectExpr("if(id < 3, null, concat('K', id div if(id < 6, 3, 1))) id", "if(id < 2, null, 'North') building")
    found = key_audit(rows, rows, rows)
    assert found.rdd.getNumPartitions() > 18
    ids = [(t, problem, key, 3) for t in ("bookings", "products") for problem, key in (("null", None), ("repeated", "K1"))]
    assert sorted((tuple(r) for r in found.collect()), key=repr) == sorted([*ids, ("buildings", "null", None, 2)], key=repr)
