"""Lines that many documents share: navigation, disclaimers and other boilerplate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomrates.llm.common import WHITE_SPACE, ascii_lower, ids_repeat, stored, whole_text


def line_key(line: Column) -> Column:
    """A line without white space at its ends and with A to Z in lower case."""
    return ascii_lower(F.btrim(line, F.lit(WHITE_SPACE)))


def _hashed(key: Column) -> list[Column]:
    """128 bits of a key: two 64-bit hashes with different seeds."""
    return [F.xxhash64(key).alias("_h1"), F.xxhash64(F.lit(1), key).alias("_h2")]


def drop_repeated_lines(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_documents: int = 5,
    min_length: int = 40,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Drop lines whose key at least ``min_documents`` documents hold.

    Returns the id, ``text`` (the lines that stay, in order), ``n_lines``, ``n_dropped`` and the
    columns named in ``keep`` as they are. Keys
    shorter than ``min_length`` characters never count. The document with the largest id keeps its
    copies of the line. A missing or empty text is one empty line. Rows that repeat an id count as
    one document, and each loses its own copies of a line; rows without an id keep their text.

    Lines are counted by hash with partial aggregation, each once per document, so a line found
    everywhere costs one row per task. The repeated keys are stored, so that Spark knows their size
    and broadcasts them, or splits the rows of a very common line over several tasks. Only
    positions travel back to the texts.
    """
    text = whole_text(text_column)
    texts = documents.select(F.col(id_column).alias("doc_id"), text.alias("_text"), F.xxhash64(text).alias("_version"), *keep)
    lines = F.split(F.col("_text"), "\n", -1)
    keys = F.transform(lines, line_key)
    long_enough = F.char_length("_key") >= min_length

    held = (
        texts.where(F.col("doc_id").isNotNull())
        .select("doc_id", F.explode(F.array_distinct(keys)).alias("_key"))
        .where(long_enough)
        .select("doc_id", *_hashed(F.col("_key")))
    )
    if ids_repeat(documents, id_column):
        held = held.distinct()
    frequent = stored(
        held.groupBy("_h1", "_h2")
        .agg(F.count(F.lit(1)).alias("_documents"), F.max("doc_id").alias("_last"))
        .where(F.col("_documents") >= min_documents)
        .drop("_documents"),
        "repeated-lines",
    )
    dropped = (
        texts.select("doc_id", "_version", F.posexplode(keys).alias("_pos", "_key"))
        .where(long_enough)
        .select("doc_id", "_version", "_pos", *_hashed(F.col("_key")))
        .join(frequent, ["_h1", "_h2"])
        .where(F.col("doc_id") != F.col("_last"))
        .groupBy("doc_id", "_version")
        .agg(F.collect_set("_pos").alias("_dropped"))
    )
    count = F.size("_lines")
    staying = F.array_except(F.sequence(F.lit(0), count - 1), F.col("_dropped"))
    return (
        texts.join(dropped.hint("shuffle_hash"), ["doc_id", "_version"], "left")
        .withColumn("_lines", lines)
        .select(
            "doc_id",
            F.when(F.col("_dropped").isNull(), F.col("_text"))
            .otherwise(F.array_join(F.transform(staying, lambda i: F.get(F.col("_lines"), i)), "\n"))
            .alias("text"),
            count.cast("long").alias("n_lines"),
            F.coalesce(F.size("_dropped"), F.lit(0)).cast("long").alias("n_dropped"),
            *keep,
        )
    )
