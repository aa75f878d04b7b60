"""Strict typing of raw extract text.

Raw extracts hold every value as text. A value is typed only when its trimmed text has exactly
the expected layout; anything else becomes NULL and is reported by the raw-value audit. All rules
are built-in expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layouts a trimmed raw value must match to be typed.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"

PRICE_TYPE = "decimal(10,2)"
# Characters counted as surrounding white space: space, tab, line feed, carriage return, form
# feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: str | Column) -> Column:
    """The value with surrounding white space removed."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def strict_date(c: str | Column) -> Column:
    """``yyyy-MM-dd`` naming a real calendar day, else NULL (2025-02-31, 2025/03/04, 2025 fail).

    Once the layout is exact, Spark's ISO date cast does the calendar check; it is much cheaper
    than a pattern-driven parser.
    """
    t = trimmed(c)
    return F.when(t.rlike(ISO_DATE_PATTERN), t.try_cast("date"))


def strict_int(c: str | Column) -> Column:
    """Optional sign and ASCII digits that fit INT, else NULL (2.5, 4.0, two and '' fail)."""
    t = trimmed(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def is_decimal_text(c: str | Column) -> Column:
    """Whether the trimmed text is a plain signed decimal number (no grouping, no exponent)."""
    return trimmed(c).rlike(DECIMAL_PATTERN)


def strict_price(c: str | Column) -> Column:
    """Plain decimal text rounded half away from zero to two places.

    NULL when the text is not a plain number or the rounded value needs more than eight digits
    before the point (the cast overflows ``decimal(10,2)``).
    """
    t = trimmed(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(PRICE_TYPE))
