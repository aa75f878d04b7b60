"""Strict typing of raw text against a plain-Python statement of the same rules."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roomrates.functions.parsing import strict_date, strict_int, strict_price

WS = " \t\n\r\f\v"


def py_date(v):
    if v is None:
        return None
    t = v.strip(WS)
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t):
        return None
    try:
        return dt.date(int(t[:4]), int(t[5:7]), int(t[8:]))
    except ValueError:
        return None


def py_int(v):
    if v is None:
        return None
    t = v.strip(WS)
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    n = int(t)
    return n if -(2**31) <= n < 2**31 else None


def py_price(v):
    if v is None:
        return None
    t = v.strip(WS)
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t):
        return None
    r = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return r if abs(r) < Decimal("100000000") else None


pad = st.sampled_from(["", " ", "  ", "\t", " \n"])
digits = st.text("0123456789", min_size=1, max_size=12)
date_like = st.builds(
    lambda y, m, d, sep: f"{y:04d}{sep}{m:02d}{sep}{d:02d}",
    st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32), st.sampled_from(["-", "-", "/", "."]),
)
number_like = st.builds(lambda s, a, b: f"{s}{a}{b}", st.sampled_from(["", "-", "+"]), digits,
                        st.sampled_from(["", ".", ".5", ".005", ".125", ".999", ".0049"]))
raw = st.one_of(
    st.none(),
    st.builds(lambda p, v, q: p + v + q, pad, st.one_of(date_like, number_like, digits), pad),
    st.text(max_size=8),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(raw, min_size=1, max_size=60))
def test_typing_matches_plain_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(
        strict_date("v").cast("string").alias("d"), strict_int("v").alias("i"), strict_price("v").alias("p")
    ).collect()
    for v, row in zip(values, got):
        want_date = py_date(v)
        assert row.d == (None if want_date is None else want_date.isoformat()), v
        assert row.i == py_int(v), v
        assert row.p == py_price(v), v


def test_typing_keeps_row_order_and_count(spark):
    df = spark.createDataFrame([("2025-02-31",), (" 2024-02-29 ",), ("12",), ("1,295.00",)], "v string")
    out = df.select(strict_date("v").alias("d"), strict_int("v").alias("i"), strict_price("v").alias("p"))
    rows = out.collect()
    assert [r.d for r in rows] == [None, dt.date(2024, 2, 29), None, None]
    assert [r.i for r in rows] == [None, None, 12, None]
    assert [r.p for r in rows] == [None, None, Decimal("12.00"), None]
    assert out.where(F.col("d").isNull()).count() == 3
