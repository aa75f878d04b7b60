"""Exact top-k inner products over a bit-sliced index of quantised vectors.

A block of rows keeps, for each vector component, one bitmap per bit of its integer value. The
score of every row of a block is then a sum of bitmaps, itself held as bitmaps, and the best rows
are found from its highest bit downward.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomrates.llm.common import ids_repeat, stored

BLOCK_ROWS = 8192
BLOCK_QUERIES = 128


def quantise(vectors: list[np.ndarray], scale: int) -> np.ndarray:
    """floor(scale * component) as integers, one row per vector, short vectors filled up with 0."""
    out = np.zeros((len(vectors), max(map(len, vectors), default=0)), dtype=np.int64)
    for row, vector in enumerate(vectors):
        values = np.floor(scale * np.asarray(vector, dtype=np.float64))
        if (np.abs(values) >= 2.0**63).any():
            raise OverflowError("A quantised vector component does not fit 64 bits")
        out[row, : len(vector)] = values
    return out


def slice_bits(values: np.ndarray) -> np.ndarray:
    """Bitmaps over the rows for each component and bit (two's complement, lowest bit first)."""
    bits = int(max(values.max(initial=0), -values.min(initial=0) - 1)).bit_length() + 1
    words = -(-len(values) // 64)
    out = np.zeros((values.shape[1], bits, words * 8), dtype=np.uint8)
    for bit in range(bits):
        packed = np.packbits((values.T >> bit & 1).astype(np.uint8), axis=1, bitorder="little")
        out[:, bit, : packed.shape[1]] = packed
    return out.view(np.uint64)


def _add(total: np.ndarray, rows: np.ndarray, slices: np.ndarray, shift: int, minus: bool) -> None:
    """Add one component's slices, shifted, to the running sums of some queries (or subtract them)."""
    # Subtracting is adding the complement and 1, which comes in as the first carry.
    carry = np.full((len(rows), total.shape[2]), np.uint64(0xFFFFFFFFFFFFFFFF) if minus else np.uint64(0))
    for bit in range(shift, total.shape[1]):
        ours = total[rows, bit]
        theirs = slices[min(bit - shift, len(slices) - 1)]  # the highest slice carries the sign on
        half = ours ^ (~theirs if minus else theirs)
        total[rows, bit] = half ^ carry
        carry = (ours & ~half) | (half & carry)


def score_slices(slices: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Bitmaps of every row's inner product with each query: (query, bit, word)."""
    parts = min(len(slices), queries.shape[1])
    # Sums are as wide as they can get, which may be beyond 64 bits.
    largest = max(np.abs(queries[:, :parts]).astype(object).sum(axis=1), default=0) << (slices.shape[1] - 1)
    total = np.zeros((len(queries), largest.bit_length() + 1, slices.shape[2]), dtype=np.uint64)
    for part in range(parts):
        weights = queries[:, part]
        for bit in range(int(np.abs(weights).max(initial=0)).bit_length()):
            has = np.abs(weights) >> bit & 1 == 1
            for minus in (False, True):
                if len(rows := np.flatnonzero(has & ((weights < 0) == minus))):
                    _add(total, rows, slices[part], bit, minus)
    return total


def select_top(total: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Bitmaps of each query's ``k`` highest rows among ``allowed``; of equal rows the first ones.

    From the highest bit downward: rows with the bit beat the others. Where they are too many, only
    they stay open; where they are not enough, they are in and the search goes on among the rest.
    """
    sure, still = np.zeros_like(allowed), allowed.copy()
    for bit in range(total.shape[1] - 1, -1, -1):
        # The sign comes first, and there 0 beats 1.
        higher = still & (~total[:, bit] if bit == total.shape[1] - 1 else total[:, bit])
        reached = np.bitwise_count(sure | higher).sum(axis=1)[:, None] <= k
        sure = np.where(reached, sure | higher, sure)
        still = np.where(reached, still & ~higher, higher)
    # What is still open ties for the last places.
    missing = k - np.bitwise_count(sure).sum(axis=1, dtype=np.int64)
    ties = np.unpackbits(still.view(np.uint8), axis=1, bitorder="little")
    ties &= np.cumsum(ties, axis=1, dtype=np.int64) <= missing[:, None]
    return sure | np.packbits(ties, axis=1, bitorder="little").view(np.uint64)


def search_block(ids: np.ndarray, slices: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pd.DataFrame:
    """The best rows of one block for each query, with their exact scores."""
    total = score_slices(slices, queries)
    rows = np.zeros((len(queries), slices.shape[2] * 64), dtype=np.uint8)
    rows[:, : len(ids)] = ids[None, :] != query_ids[:, None]
    top = select_top(total, np.packbits(rows, axis=1, bitorder="little").view(np.uint64), k)
    query, row = np.nonzero(np.unpackbits(top.view(np.uint8), axis=1, bitorder="little"))
    bits = total[query, :, row // 64] >> (row % 64).astype(np.uint64)[:, None] & np.uint64(1)
    if (bits[:, 63:] != bits[:, -1:]).any():
        raise OverflowError("A score does not fit 64 bits")
    bits = bits[:, :64]
    worth = np.int64(1) << np.arange(bits.shape[1], dtype=np.int64)
    worth[-1] *= -1
    return pd.DataFrame({"query_id": query_ids[query], "vec_id": ids[row], "score": bits.astype(np.int64) @ worth})


def _blocks(scale: int, rows: int, sliced: bool):
    """Gather vectors into blocks of ``rows``, as bit slices or as plain quantised values."""

    def build(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.sort_values("vec_id")  # so that ties within a block go to the smaller id
            for start in range(0, len(batch), rows):
                part = batch.iloc[start : start + rows]
                values = quantise(list(part["embedding"]), scale)
                if not values.shape[1]:
                    values = np.zeros((len(values), 1), dtype=np.int64)
                data = slice_bits(values) if sliced else values
                yield pd.DataFrame(
                    {
                        "ids": [part["vec_id"].to_numpy(dtype=np.int64).tobytes()],
                        "shape": [list(data.shape)],
                        "data": [data.tobytes()],
                    }
                )

    return build


def top_products(
    vectors: DataFrame,
    is_query: Column | None = None,
    k: int = 20,
    scale: int = 64,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Each query's ``k`` rows of highest inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``is_query`` says which rows are queries, by default those whose id is divisible by 20; all
    other rows and the other queries are candidates. Vectors are quantised to floor(scale *
    component); one that does not fit 64 bits, or a resulting score that does not, is an error. Ties
    go to the smaller id. Rows that repeat an id count once, with the vector that sorts last. Rows
    without an id, and vectors that are missing or
    hold a missing or non-finite component, take no part; a shorter vector counts as filled up
    with 0.

    Every block of queries meets every block of the index once, and only the block's best rows
    leave the task.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN is above infinity
    rows = vectors.select(
        F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast("array<double>").alias("embedding")
    ).where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
    if ids_repeat(vectors, id_column):
        rows = rows.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
    query = is_query if is_query is not None else F.col("vec_id") % 20 == 0
    block = "ids binary, shape array<int>, data binary"
    index = stored(rows.mapInPandas(_blocks(scale, BLOCK_ROWS, True), block), "bit-slices")
    queries = stored(rows.where(query).mapInPandas(_blocks(scale, BLOCK_QUERIES, False), block), "query-blocks")

    def search(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples(index=False):
                yield search_block(
                    np.frombuffer(pair.ids, np.int64),
                    np.frombuffer(pair.data, np.uint64).reshape(pair.shape),
                    np.frombuffer(pair.query_ids, np.int64),
                    np.frombuffer(pair.query_data, np.int64).reshape(pair.query_shape),
                    k,
                )

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    renamed = queries.select(*[F.col(name).alias(f"query_{name}") for name in queries.columns])
    pairs = renamed.repartition(tasks).crossJoin(index)  # blocks of a stated query set, not rows
    found = pairs.mapInPandas(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.select("query_id", F.row_number().over(best).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
