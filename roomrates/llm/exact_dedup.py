"""Exact duplicates by content hash, with the texts of each group compared byte by byte."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomrates.llm.common import WHITE_SPACE_CLASS, sha256_hex, whole_text


def content_hash(text: Column) -> Column:
    """128-bit hash of a text as 16 bytes."""
    return F.unhex(F.md5(text))


def normalised_text(column: str) -> Column:
    """The text with each run of white space replaced by one blank."""
    return F.regexp_replace(whole_text(column), WHITE_SPACE_CLASS + "+", " ")


def exact_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    hash_text: Callable[[Column], Column] = content_hash,
) -> DataFrame:
    """One row per input row: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are grouped by their 128-bit hash and, inside it, by their bytes, so two texts that only
    share a hash stay apart. The row with the smallest id of each group stays. Grouping combines
    copies inside each task before anything moves: a text that a third of all rows repeat costs
    one row per task. Rows then find their group by both hashes, without moving their texts.

    A missing text counts as empty. Rows that repeat the kept id are kept with it. Rows without an
    id are kept only where no row of their text has one.
    """
    texts = documents.select(F.col(id_column).alias("doc_id"), normalised_text(text_column).alias("_text"))
    groups = (
        texts.groupBy(hash_text(F.col("_text")).alias("_hash"), "_text")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("_hash", sha256_hex(F.col("_text")).alias("text_sha256"), "keep_id", "group_size")
    )
    rows = texts.select("doc_id", hash_text(F.col("_text")).alias("_hash"), sha256_hex(F.col("_text")).alias("text_sha256"))
    return rows.join(groups, ["_hash", "text_sha256"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )
