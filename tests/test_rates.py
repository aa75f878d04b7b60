"""Rate rounding and the two demand ladders at their boundaries."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from roomrates.functions.rates import demand_label, price_multiplier, rate_3dp


def test_rate_rounds_half_up_exactly(spark):
    pairs = [(1599, 2000), (201, 400), (1, 3), (2, 3), (0, 5), (5, 5), (7995, 10000), (1, 0), (0, 0)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r.rate for r in df.select(rate_3dp(F.col("n"), F.col("d")).alias("rate")).collect()]
    assert got == [Decimal("0.800"), Decimal("0.503"), Decimal("0.333"), Decimal("0.667"), Decimal("0.000"),
                   Decimal("1.000"), Decimal("0.800"), None, None]


def test_rate_matches_integer_rule_on_many_pairs(spark):
    pairs = [(n, d) for d in range(1, 120) for n in range(0, d + 1)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = {(r.n, r.d): r.rate for r in df.select("n", "d", rate_3dp(F.col("n"), F.col("d")).alias("rate")).collect()}
    for (n, d), rate in got.items():
        assert rate == Decimal((2000 * n + d) // (2 * d)) / 1000


@pytest.mark.parametrize(
    "rate,label,multiplier",
    [
        ("0.800", "HIGH_DEMAND", "1.20"), ("1.000", "HIGH_DEMAND", "1.20"),
        ("0.600", "MODERATE_DEMAND", "1.10"), ("0.799", "MODERATE_DEMAND", "1.10"),
        ("0.500", "MODERATE_DEMAND", "1.05"), ("0.599", "MODERATE_DEMAND", "1.05"),
        ("0.400", "LOW_DEMAND", "1.05"), ("0.499", "LOW_DEMAND", "1.05"),
        ("0.200", "LOW_DEMAND", "0.95"), ("0.399", "LOW_DEMAND", "0.95"),
        ("0.000", "VERY_LOW_DEMAND", "0.95"), ("0.199", "VERY_LOW_DEMAND", "0.95"),
        (None, "VERY_LOW_DEMAND", "1.05"),
    ],
)
def test_ladders(spark, rate, label, multiplier):
    df = spark.createDataFrame([(None if rate is None else Decimal(rate),)], "rate decimal(5,3)")
    row = df.select(demand_label(F.col("rate")).alias("l"), price_multiplier(F.col("rate")).alias("m")).first()
    assert row.l.split(" ")[0] == label
    assert row.m == Decimal(multiplier)
