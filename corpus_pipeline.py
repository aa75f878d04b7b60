"""From raw documents to packed training sequences.

Each stage works on all that the stage before it kept: texts of poor quality go, lines that many
documents share go, one document of each group of near duplicates stays, credentials are masked,
and the rest is packed. ``python corpus_pipeline.py INPUT OUTPUT`` runs all stages on the folder
INPUT, which holds ``documents.parquet`` and ``labels.parquet``, and writes the packed pieces.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomrates.llm import line_dedup, near_dedup, packing, quality, secrets
from roomrates.llm.common import ids_repeat, read_table, share_package_path, stored
from roomrates.llm.queries import GOOD_QUALITY, held_out, vocabulary_file


def _with_text(documents: DataFrame, columns: list[str]) -> DataFrame:
    """The columns of documents, with the length of the text as it is now."""
    if "n_chars" in columns:
        length = F.char_length("text").cast(documents.schema["n_chars"].dataType)
        documents = documents.withColumn("n_chars", length)
    return documents.select(*columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = read_table(spark, sf_dir, "labels").where(~held_out())
    return quality.drop_bad_texts(docs, quality.fit_quality(docs, labels), GOOD_QUALITY)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop long lines that five documents or more hold."""
    others = [name for name in docs.columns if name not in ("doc_id", "text")]
    if not others:
        return line_dedup.drop_repeated_lines(docs).select(*docs.columns)
    # The other columns travel as one, so that none clashes with the counts of lines.
    packed = docs.select("doc_id", "text", F.struct(*[F.col(f"`{name}`") for name in others]).alias("_others"))
    left = line_dedup.drop_repeated_lines(packed, keep=("_others",))
    return _with_text(left.select("doc_id", "text", "_others.*"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one of rows that repeat id and text."""
    repeated = near_dedup.near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    left = docs.join(repeated, "doc_id", "left_anti").select(*docs.columns)
    return left.dropDuplicates(["doc_id", "text"]) if ids_repeat(docs) else left


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials in the texts."""
    return _with_text(secrets.mask_secrets(docs, secrets.fit_tagger(docs)), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of 4096; one row per piece."""
    return packing.pack_documents(docs, vocabulary_file("word_bpe_49k.json").decode())


STAGES = [
    ("quality", keep_good_texts),
    ("lines", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns the packed pieces."""
    share_package_path(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)


if __name__ == "__main__":
    from roomrates.session import build_session

    run(build_session("corpus-pipeline"), sys.argv[1]).write.parquet(sys.argv[2])
