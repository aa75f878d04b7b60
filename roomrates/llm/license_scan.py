"""Licences by the digest of a canonical text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomrates.llm.common import whole_text
from roomrates.llm.known_licenses import known_texts

# Spellings that mean the same in a licence, after lower-casing.
EQUIVALENT = {
    "licence": "license",
    "sub-license": "sublicense",
    "sub license": "sublicense",
    "non-infringement": "noninfringement",
    "non-commercial": "noncommercial",
    "copyright owner": "copyright holder",
    "organisation": "organization",
    "favour": "favor",
    "fulfil ": "fulfill ",
    "http:": "https:",
    "©": "copyright",
    "(c)": "copyright",
}
# Lines that name the holder of the copyright differ from copy to copy. They say so with a sign, a
# year or "by", where a licence that only speaks of copyright goes on with other words.
COPYRIGHT_LINE = r"^copyright (copyright|by|\p{N})|^all rights reserved$"


def canonical_lines(text: Column) -> Column:
    """The lines in lower case and one spelling, without punctuation, empty and copyright lines."""
    text = F.lower(text)
    for spelling, usual in EQUIVALENT.items():
        text = F.replace(text, F.lit(spelling), F.lit(usual))
    lines = F.transform(F.split(F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " "), "\n", -1), lambda line: F.btrim(line))
    return F.filter(lines, lambda line: (line != "") & ~line.rlike(COPYRIGHT_LINE))


def known_digests(known: DataFrame) -> DataFrame:
    """One row per canonical text of ``known`` (``license_id``, ``text``); the first id where several claim it."""
    return known.groupBy(F.sha2(F.array_join(canonical_lines(F.col("text")), " "), 256).alias("_digest")).agg(F.min("license_id").alias("license_id"))


def find_licenses(
    documents: DataFrame, known: DataFrame | None = None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``doc_id``, ``text_license``, ``line_licenses`` and ``n_license_lines`` for every row.

    ``text_license`` is the licence that the whole text is a copy of, or NULL. ``line_licenses``
    lists in order the licences that single lines stand for, such as a notice at the end, and
    ``n_license_lines`` counts those lines. ``known`` has ``license_id`` and ``text``; without it,
    common licences and notices are used. Empty and missing texts match nothing.

    Only digests are joined, so no text moves; rows repeated with the same id share the result.
    """
    if known is None:
        known = documents.sparkSession.createDataFrame(known_texts(), "license_id string, text string")
    digests = known_digests(known)
    texts = documents.select(F.col(id_column).alias("doc_id"), whole_text(text_column).alias("_text"))
    lines = texts.select("doc_id", canonical_lines(F.col("_text")).alias("_lines")).where(F.size("_lines") > 0)
    # The whole text stands before its lines.
    units = F.concat(F.array(F.array_join("_lines", " ")), F.col("_lines"))
    found = (
        lines.select("doc_id", F.posexplode(units).alias("place", "_canonical"))
        .select("doc_id", "place", F.sha2("_canonical", 256).alias("_digest"))
        .join(digests, "_digest")
        .groupBy("doc_id")
        .agg(
            F.max(F.when(F.col("place") == 0, F.col("license_id"))).alias("text_license"),
            F.array_sort(F.collect_set(F.when(F.col("place") > 0, F.struct("place", "license_id")))).alias("_lines"),
        )
    )
    listed = F.transform("_lines", lambda line: line["license_id"])
    return texts.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id",
        "text_license",
        F.coalesce(F.array_distinct(listed), F.array().cast("array<string>")).alias("line_licenses"),
        F.coalesce(F.size("_lines"), F.lit(0)).cast("long").alias("n_license_lines"),
    )
