"""Text rendering of decimal amounts for reports."""

from __future__ import annotations

from pyspark.sql import Column


def decimal_text(amount: Column, scale: int) -> Column:
    """Plain decimal text with exactly ``scale`` places: no grouping, minus only when negative."""
    return amount.cast(f"decimal(38,{scale})").cast("string")
