"""Text quality by the votes of similar labelled documents in a latent-semantic space."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomrates.llm.common import whole_text

# Labelled documents that the model is fitted on, chosen by a hash of their id, at most. They bound
# what is sent to every executor: one vector of DIMENSIONS numbers each.
SAMPLE = 4000
DIMENSIONS = 64
NEIGHBOURS = 25
BUCKETS = 4096
# Buckets among which words that follow themselves are spread, so that together they weigh enough.
ECHOES = 16
REMEMBERED_WORDS = 1_000_000

_RUNS = [(re.compile(r"[^\W\d_]{2,}"), "a"), (re.compile(r"\d+"), "0"), (re.compile(r"([^\w\s])\1+"), r"\1\1")]


def word_shape(word: str) -> str:
    """How a word is written: its case, digits and signs, without its letters."""
    case = "A" if word.isupper() else "Aa" if word[:1].isupper() else "a"
    for run, short in _RUNS:
        word = run.sub(short, word)
    return case + word[:12]


class _Terms(dict):
    """The two buckets of each word: of the word itself and of its shape."""

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        half = BUCKETS // 2
        term = zlib.crc32(word.lower().encode()) % half * half + zlib.crc32(word_shape(word).encode()) % (half - ECHOES)
        self[word] = term
        return term


def term_counts(texts: list[str], terms: _Terms) -> np.ndarray:
    """How often each bucket's terms occur in each whole text."""
    out = np.zeros((len(texts), BUCKETS), dtype=np.float32)
    for row, text in enumerate(texts):
        words = text.split()
        both = np.fromiter(map(terms.__getitem__, words), dtype=np.int64, count=len(words))
        half = BUCKETS // 2
        out[row, :half] = np.bincount(both // half, minlength=half)
        out[row, half:] = np.bincount(both % half, minlength=half)
        echoes = np.flatnonzero(both[1:] == both[:-1])
        out[row, BUCKETS - ECHOES :] = np.bincount(echoes % ECHOES, minlength=ECHOES)
    return out


@dataclass
class QualityModel:
    """Labelled vectors and the projection that puts a text among them."""

    weights: np.ndarray  # inverse document frequency of each bucket
    projection: np.ndarray  # bucket x dimension
    vectors: np.ndarray  # one unit vector per labelled document
    labels: np.ndarray

    def embed(self, counts: np.ndarray) -> np.ndarray:
        return _unit(_unit(np.log1p(counts) * self.weights) @ self.projection)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """The share of label 1 among the nearest labelled documents, weighted by cosine similarity.

        A text without words, and any text where no label is known, gets the labels' mean or 0.5.
        """
        usual = float(self.labels.mean()) if len(self.labels) else 0.5
        if not len(self.labels):
            return np.full(len(counts), usual)
        similarity = np.clip(self.embed(counts) @ self.vectors.T, 0, None)
        k = min(NEIGHBOURS, len(self.labels))
        nearest = np.argpartition(-similarity, k - 1, axis=1)[:, :k]
        votes = np.take_along_axis(similarity, nearest, axis=1).astype(np.float64) ** 4
        total = votes.sum(axis=1)
        score = (votes * self.labels[nearest]).sum(axis=1) / np.where(total > 0, total, 1)
        return np.clip(np.where(total > 0, score, usual), 0, 1)


def _unit(rows: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(length > 0, length, 1)


def inverse_frequency(holders: np.ndarray, documents: int) -> np.ndarray:
    """The weight of each bucket that ``holders`` of all ``documents`` have terms in."""
    return np.log((1 + documents) / (1 + holders)).astype(np.float32) + 1


def document_frequency(documents: DataFrame) -> tuple[np.ndarray, int]:
    """In how many documents each bucket has terms, and how many documents there are.

    Each task counts its own documents, so at most one row per bucket and task moves.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, holders = _Terms(), np.zeros(BUCKETS + 1, dtype=np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                texts = batch.column(0).slice(start, 500).to_pylist()
                holders[:BUCKETS] += np.count_nonzero(term_counts(texts, terms), axis=0)
                holders[BUCKETS] += len(texts)
        used = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(holders[used])], ["bucket", "holders"])

    rows = documents.select(whole_text("text").alias("_text")).mapInArrow(count, "bucket long, holders long")
    holders = np.zeros(BUCKETS + 1, dtype=np.int64)
    for row in rows.groupBy("bucket").agg(F.sum("holders").alias("holders")).collect():
        holders[row["bucket"]] = row["holders"]
    return holders[:BUCKETS], int(holders[BUCKETS])


def fit(counts: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> QualityModel:
    """Latent-semantic vectors of the labelled texts: the leading singular vectors of their tf-idf table."""
    table = _unit(np.log1p(counts) * weights)
    basis = np.random.default_rng(0).standard_normal((BUCKETS, DIMENSIONS + 16)).astype(np.float32)
    for _ in range(5):
        basis, _ = np.linalg.qr(table.T @ (table @ basis))
    _, _, turn = np.linalg.svd(table @ basis, full_matrices=False)
    model = QualityModel(weights, (basis @ turn.T)[:, :DIMENSIONS].astype(np.float32), np.zeros((0, DIMENSIONS)), labels)
    model.vectors = model.embed(counts)
    return model


def fit_quality(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Fit on at most ``sample`` labelled documents, those with the smallest hash of their id.

    ``documents`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``quality`` (0 or 1).
    How much a word weighs follows from all documents, labelled or not.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
        .select("doc_id", F.col("quality").cast("int").alias("_quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample)
    )
    texts = documents.select("doc_id", whole_text("text").alias("_text")).join(F.broadcast(chosen), "doc_id")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = _Terms()
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                counts = term_counts(part.column(1).to_pylist(), terms)
                used = [np.flatnonzero(row) for row in counts]
                found = [row[at] for row, at in zip(counts, used)]
                kinds = pa.list_(pa.int32()), pa.list_(pa.float32())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), pa.array(used, kinds[0]), pa.array(found, kinds[1])],
                    ["doc_id", "quality", "bucket", "count"],
                )

    id_type = texts.schema["doc_id"].dataType.simpleString()
    rows = texts.select("doc_id", "_text", "_quality").mapInArrow(
        count, f"doc_id {id_type}, quality int, bucket array<int>, count array<float>"
    )
    collected = rows.toArrow().sort_by("doc_id").to_pylist()
    counts = np.zeros((len(collected), BUCKETS), dtype=np.float32)
    for at, row in enumerate(collected):
        counts[at, row["bucket"]] = row["count"]
    weights = inverse_frequency(*document_frequency(documents))
    return fit(counts, np.array([row["quality"] for row in collected], dtype=float), weights)


def score_quality(documents: DataFrame, model: QualityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``score``: how likely each whole text deserves label 1."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = _Terms()
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                found = shared.value.score(term_counts(part.column(1).to_pylist(), terms))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, pa.float64())], ["doc_id", "score"])

    texts = documents.select(F.col(id_column).alias("doc_id"), whole_text(text_column).alias("_text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(score, f"doc_id {id_type}, score double")


def drop_bad_texts(documents: DataFrame, model: QualityModel, least: float, text_column: str = "text") -> DataFrame:
    """The rows, with all their columns, whose text scores ``least`` or more."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    at = documents.columns.index(text_column)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = _Terms()
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [text or "" for text in part.column(at).to_pylist()]
                yield part.filter(pa.array(shared.value.score(term_counts(texts, terms)) >= least))

    return documents.mapInArrow(keep, documents.schema)
