"""Size checks before a broadcast or a count of many different keys.

A side is broadcast only after counting it against a row bound; beyond the bound the join is
left to the planner (a shuffle join, which adaptive execution may still convert at run time).
Count only frames that are cheap to count: stored tables, checkpoints or small request tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is broadcast after an explicit check.
DEFAULT_BROADCAST_ROWS = 1_000_000
# Rows of different keys that one task counts, about 100 MB of its memory.
ROWS_PER_PART = 500_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df`` unchanged."""
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


def spread_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` with the rows of a key together, in as many parts as its size asks for.

    Grouping by ``keys`` then needs no further shuffle. Without this, adaptive execution merges parts
    by their compressed size, which says little of the memory that well compressed ids take.
    """
    return df.repartition(df.count() // ROWS_PER_PART + 1, *keys)
