"""Rates, demand labels and price multipliers.

Rates are rounded half up to three places with integer arithmetic, so the rounding is exact and
the same on every engine. Both ladders test the rounded rate, so 0.7995 counts as 0.800.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

RATE_TYPE = "decimal(5,3)"
MULTIPLIER_TYPE = "decimal(3,2)"
RECOMMENDED_TYPE = "decimal(14,4)"

# Demand labels by booking rate, highest threshold first; anything lower (NULL included)
# gets VERY_LOW_DEMAND_LABEL.
DEMAND_LABELS: tuple[tuple[str, str], ...] = (
    ("0.800", "HIGH_DEMAND - Consider increasing prices"),
    ("0.500", "MODERATE_DEMAND - Monitor and adjust"),
    ("0.200", "LOW_DEMAND - Consider promotions"),
)
VERY_LOW_DEMAND_LABEL = "VERY_LOW_DEMAND - Review pricing strategy"

# Price multipliers by booking rate, highest threshold first; lower rates get the fallback.
# This ladder differs from the label ladder on purpose (0.45 is LOW demand yet gets 1.05).
PRICE_MULTIPLIERS: tuple[tuple[str, str], ...] = (
    ("0.8", "1.20"),
    ("0.6", "1.10"),
    ("0.4", "1.05"),
)
FALLBACK_MULTIPLIER = "0.95"
# A cluster with no measured rate is priced as if half its rooms were booked.
MISSING_RATE = "0.5"


def _dec(value: str, type_: str) -> Column:
    return F.lit(Decimal(value)).cast(type_)


def rate_3dp(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator rounded half up to three places as ``decimal(5,3)``.

    NULL when the denominator is 0 or NULL. Uses ``(2000 n + d) div (2 d)`` thousandths so no
    floating point or double rounding is involved; counts are non-negative. The integral
    quotient is taken as an exact decimal division of a multiple of the divisor.
    """
    top = (F.lit(2000) * numerator.cast("decimal(20,0)") + denominator.cast("decimal(20,0)")).cast("decimal(24,0)")
    bottom = (F.lit(2) * denominator.cast("decimal(20,0)")).cast("decimal(24,0)")
    exact_multiple = (top - F.pmod(top, bottom)).cast("decimal(24,0)")
    thousandths = F.when(denominator > 0, (exact_multiple / bottom).cast("decimal(24,0)"))
    return (thousandths * _dec("0.001", "decimal(4,3)")).cast(RATE_TYPE)


def demand_label(rate: Column) -> Column:
    """Demand label for a rounded booking rate; NULL falls through to the lowest label."""
    expr = None
    for threshold, label in DEMAND_LABELS:
        cond = rate >= _dec(threshold, RATE_TYPE)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(VERY_LOW_DEMAND_LABEL))


def price_multiplier(rate: Column) -> Column:
    """Multiplier for a rounded booking rate; a NULL rate counts as 0.5."""
    r = F.coalesce(rate, _dec(MISSING_RATE, RATE_TYPE))
    expr = None
    for threshold, multiplier in PRICE_MULTIPLIERS:
        cond = r >= _dec(threshold, RATE_TYPE)
        value = _dec(multiplier, MULTIPLIER_TYPE)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(_dec(FALLBACK_MULTIPLIER, MULTIPLIER_TYPE)).cast(MULTIPLIER_TYPE)


def recommended_price(current_price: Column, multiplier: Column) -> Column:
    """Exact product of a ``decimal(10,2)`` price and a ``decimal(3,2)`` multiplier."""
    return (current_price * multiplier).cast(RECOMMENDED_TYPE)
