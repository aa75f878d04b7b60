"""Ordered outputs: top-n reports and exact global positions.

``top_n`` keeps a bounded heap per task (Spark's TakeOrderedAndProject), so only n rows per task
ever move. ``with_global_position`` numbers every row of an arbitrarily large frame in a total
order without funnelling it through one task: the frame is range-partitioned and sorted within
partitions, each row gets its partition index and local index, the per-partition counts (one
small row per partition) are summed into offsets, and the offsets are broadcast back.
Range partitioning samples its input, so the ranged frame is checkpointed to the session's
checkpoint folder before it is read twice; that also makes positions survive a lost executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomrates.sources.sinks import require_checkpoint_dir

# Bits of monotonically_increasing_id() that hold the row index within a partition.
_LOCAL_INDEX_BITS = 33


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's checkpoint folder and cut its lineage."""
    require_checkpoint_dir(df)
    return df.checkpoint(eager=True)


def top_n(df: DataFrame, order: list[Column], n: int, position: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based INT position column first.

    ``order`` must be a total order over the kept rows for positions to be unique.
    """
    head = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return head.select(F.row_number().over(w).cast("int").alias(position), *df.columns)


def with_global_position(
    df: DataFrame,
    order: list[Column],
    position: str = "position",
    start: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Every row of ``df`` with a consecutive BIGINT position in ``order``, from ``start``.

    Rows equal in every ordering column may take either position; nothing else is ambiguous.
    """
    spark = df.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = (
        df.repartitionByRange(max(1, partitions), *order)
        .sortWithinPartitions(*order)
        .withColumn("_row_id", F.monotonically_increasing_id())
    )
    ranged = reliable_checkpoint(ranged)
    part = F.shiftright(F.col("_row_id"), _LOCAL_INDEX_BITS)
    local = F.col("_row_id").bitwiseAND(F.lit((1 << _LOCAL_INDEX_BITS) - 1))
    sizes = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_offset"),
    )
    numbered = ranged.join(F.broadcast(offsets), part == offsets["_part"], "inner")
    return numbered.select(
        (F.col("_offset") + local + F.lit(start)).cast("long").alias(position),
        *[ranged[c] for c in df.columns],
    )
