"""Each corpus operator applied to the tables of a data folder.

Every function takes ``(spark, base_dir)``, reads ``<base_dir>/<table>.parquet`` whole and returns
one report as a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomrates.llm import (
    bit_sliced,
    byte_bpe,
    exact_dedup,
    lexical,
    license_scan,
    line_dedup,
    mixing,
    near_dedup,
    packing,
    passage_dedup,
    quality,
    secrets,
)
from roomrates.llm.common import read_table, sha256_hex

# The split pattern that goes with the byte-level rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A document counts as good from this score on.
GOOD_QUALITY = 0.3


def held_out(doc_id: str = "doc_id") -> Column:
    """Every fifth document by a checksum of its id; its label is for testing only."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def vocabulary_file(name: str, tokenizer_dir: str | None = None) -> bytes:
    """A file of the public tokenizers' folder, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.exact_duplicates(read_table(spark, base_dir, "documents"))


def repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines dropped from each document because many documents share them."""
    kept = line_dedup.drop_repeated_lines(read_table(spark, base_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", sha256_hex("text").alias("kept_sha256"))


def byte_bpe_tokens(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document in byte-level BPE, and of the text decoded again."""
    rank_file = vocabulary_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    encoded = byte_bpe.encode_texts(read_table(spark, base_dir, "documents"), rank_file, SPLIT_PATTERN)
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        sha256_hex("ids").alias("ids_sha256"),
        sha256_hex("decoded").alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each document's tokens lie when all are packed into sequences of 4096 tokens."""
    definition = vocabulary_file("word_bpe_49k.json", tokenizer_dir).decode()
    return packing.pack_documents(read_table(spark, base_dir, "documents"), definition)


def similar_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty most similar vectors of every twentieth vector, by exact integer inner product."""
    return bit_sliced.top_products(read_table(spark, base_dir, "embeddings"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How good each document's text is, by the labels of similar documents."""
    documents, labels = (read_table(spark, base_dir, table) for table in ("documents", "labels"))
    model = quality.fit_quality(documents, labels.where(~held_out()))
    return quality.score_quality(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted")
    )


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document holds credentials, by fixed patterns and by the trained tagger."""
    documents = read_table(spark, base_dir, "documents")
    found = secrets.find_secrets(documents, secrets.fit_tagger(documents))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, ("assign", "access", "hex")),
        sha256_hex(listed(F.filter("spans", lambda x: x["kind"] != "tagged"))).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents are licence texts or carry licence notices."""
    return license_scan.find_licenses(read_table(spark, base_dir, "documents"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that are nearly the same, and which one of each stays."""
    return near_dedup.near_duplicates(read_table(spark, base_dir, "documents"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document lie in passages that occur earlier, and what is left of it."""
    left = passage_dedup.drop_repeated_passages(read_table(spark, base_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", sha256_hex("text").alias("kept_sha256"))


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words to take from each document so that the sources' shares follow their weights."""
    mixed = mixing.mix_sources(read_table(spark, base_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def ranked_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, by the words they share."""
    index = lexical.index_documents(read_table(spark, base_dir, "documents"))
    return lexical.search(index, read_table(spark, base_dir, "benchmark")).withColumnRenamed("query_id", "item_id")
