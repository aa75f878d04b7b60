"""Ranked search by words: the best documents for each query, exactly, without scoring most of them.

Documents are indexed in parts of a few thousand. From each part an extract is drawn for the queries to
come: their terms' places and impacts, and for pairs of terms the most that the two add to the score
of one document that holds both. Such a joint maximum is often less than the sum of both terms' own
maxima, so a search that adds up joint maxima can tell sooner that the terms still to come can't lift
a new document into the result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomrates.llm.common import ascii_lower, stored, whole_text

# A term is a run of these: digits, letters and everything beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# For each byte of a text in UTF-8: A to Z in lower case, and a blank where no term goes on.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()

# A part of the index ends at whichever comes first.
PART_DOCUMENTS = 8192
PART_TERMS = 4_000_000
# Queries that search a part together.
QUERIES_PER_BLOCK = 256

PART_COLUMNS = "size long, documents binary, lengths binary, terms array<string>, counts array<int>, places binary, times binary"
# An extract of a part for a block of queries: the documents that hold each term (by their place in the
# part) and what it adds to their scores, one term after the other up to its end; for each query its
# terms (by number), the joint maxima of its pairs, and a score that a document of the part reaches.
EXTRACT_COLUMNS = """
    block long, documents binary, ends array<int>, places binary, impacts binary,
    queries array<array<int>>, joint array<array<long>>, reached array<long>
"""


class _Numbers(dict):
    """Numbers new terms in the order they are met."""

    def __missing__(self, term: bytes) -> int:
        self[term] = number = len(self)
        return number


def _index_part(ids: list[int], texts: list[np.ndarray], terms: _Numbers) -> pa.RecordBatch:
    """One part as a row: for each term the documents that hold it, by their place in the part, and how often."""
    lengths = np.array([len(text) for text in texts], dtype=np.int64)
    keys = np.concatenate(texts) * len(ids) + np.repeat(np.arange(len(ids)), lengths)
    keys, times = np.unique(keys, return_counts=True)
    held_by = np.bincount(keys // len(ids), minlength=len(terms))
    values = {
        "size": pa.array([int(lengths.sum())], pa.int64()),
        "documents": pa.array([np.array(ids, dtype=np.int64).tobytes()], pa.binary()),
        "lengths": pa.array([lengths.tobytes()], pa.binary()),
        "terms": pa.array([[term.decode() for term in terms]], pa.list_(pa.string())),
        "counts": pa.array([held_by.astype(np.int32)], pa.list_(pa.int32())),
        "places": pa.array([(keys % len(ids)).astype(np.int32).tobytes()], pa.binary()),
        "times": pa.array([times.astype(np.int32).tobytes()], pa.binary()),
    }
    return pa.RecordBatch.from_pydict(values)


def _index(part_documents: int):
    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, terms, size = [], [], _Numbers(), 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = text.as_py().translate(TERM_BYTES).split()
                if not found:
                    continue
                ids.append(doc_id)
                texts.append(np.fromiter(map(terms.__getitem__, found), dtype=np.int64, count=len(found)))
                size += len(found)
                if len(ids) == part_documents or size >= PART_TERMS:
                    yield _index_part(ids, texts, terms)
                    ids, texts, terms, size = [], [], _Numbers(), 0
        if ids:
            yield _index_part(ids, texts, terms)

    return index


def index_documents(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", part_documents: int = PART_DOCUMENTS
) -> DataFrame:
    """Index whole texts for ``search``; stored, one row per part.

    Texts without terms are left out. Rows that repeat an id count and rank one by one.
    """
    texts = documents.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("doc_id"), whole_text(text_column).cast("binary").alias("text")
    )
    return stored(texts.mapInArrow(_index(part_documents), PART_COLUMNS), "lexical-index")


class Part:
    """A part of the index, opened for scoring."""

    def __init__(self, row: dict, all_documents: int, all_terms: int):
        self.documents = np.frombuffer(row["documents"], np.int64)
        # Longer documents gain less from each occurrence.
        self.damping = 10 + 90 * np.frombuffer(row["lengths"], np.int64) * all_documents // all_terms
        self.row = row
        self.known: dict[str, tuple[np.ndarray, np.ndarray]] = {}

    @cached_property
    def spans(self) -> dict[str, tuple[int, int]]:
        ends = np.cumsum(self.row["counts"]).tolist()
        return dict(zip(self.row["terms"], zip([0, *ends], ends)))

    def impacts(self, term: str, weight: int) -> tuple[np.ndarray, np.ndarray]:
        """Where a term occurs, and what it adds to the score there."""
        if term not in self.known:
            start, end = self.spans.get(term, (0, 0))
            at = np.frombuffer(self.row["places"], np.int32)[start:end]
            times = np.frombuffer(self.row["times"], np.int32)[start:end].astype(np.int64)
            self.known[term] = at, weight * (1_000_000_000 * times // (1000 * times + 8 * self.damping[at]))
        return self.known[term]

    def meet(self, first: tuple[str, int], second: tuple[str, int]) -> int:
        """The most that two terms add to the score of one document that holds both; 0 without one."""
        (at, impact), (other_at, other) = self.impacts(*first), self.impacts(*second)
        both, left, right = np.intersect1d(at, other_at, assume_unique=True, return_indices=True)
        return int((impact[left] + other[right]).max()) if len(both) else 0


def pairs_of(terms: list) -> list[tuple]:
    """A query's terms in twos, from the most common ones on; the rarest may stay alone."""
    return list(zip(terms[len(terms) % 2 :: 2], terms[len(terms) % 2 + 1 :: 2]))


def most_from(maxima: list[int], joint: list[int]) -> list[int]:
    """The most that the terms from each position on can add to one document's score together."""
    most, at = [0] * (len(maxima) + 1), len(maxima)
    for together in reversed(joint):
        at -= 2
        most[at + 1] = most[at + 2] + maxima[at + 1]
        # A document may also hold just one of the two.
        most[at] = most[at + 2] + max(together, maxima[at], maxima[at + 1])
    if at:
        most[0] = most[1] + maxima[0]
    return most


def best_in_part(
    documents: np.ndarray, lists: list[tuple[np.ndarray, np.ndarray]], joint: list[int], floor: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of a part's ``k`` best documents among those that score ``floor`` or more.

    ``lists`` holds the places and impacts of a query's terms, rarest first. Once the terms still to
    come can't lift a new document to the threshold, only documents that can still reach it are
    looked up.
    """
    most = most_from([int(impact.max(initial=0)) for _, impact in lists], joint)
    scores, alive, threshold = np.zeros(len(documents), dtype=np.int64), None, max(floor, 1)

    def kth(values: np.ndarray) -> int:
        return int(np.partition(values, len(values) - k)[len(values) - k]) if len(values) >= k else 0

    if most[0] < threshold:
        return documents[:0], scores[:0]
    for (at, impact), later in zip(lists, most[1:]):
        if alive is None:
            scores[at] += impact
            if later < max(threshold, int(scores.max())):
                threshold = max(threshold, kth(scores))
                if later < threshold:
                    alive = np.flatnonzero(scores + later >= threshold)
        else:
            if len(at):
                near = np.minimum(np.searchsorted(at, alive), len(at) - 1)
                scores[alive] += np.where(at[near] == alive, impact[near], 0)
            threshold = max(threshold, kth(scores[alive]))
            alive = alive[scores[alive] + later >= threshold]
    # After the last term nothing is still to come, so those left have reached the threshold.
    order = alive[np.lexsort((documents[alive], -scores[alive]))][:k]
    return documents[order], scores[order]


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(batch.num_rows):
            yield batch.slice(at, 1).to_pylist()[0]


def _extract(all_documents: int, all_terms: int):
    """Draw the extract of a part for a block of queries."""

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            part, known, numbers = Part(row, all_documents, all_terms), {}, _Numbers()
            queries, joint, reached = [], [], []
            for query in row["queries"]:
                terms = [(term["term"], term["weight"]) for term in query["terms"]]
                pairs = pairs_of(terms)
                for pair in pairs:
                    if pair not in known:
                        known[pair] = part.meet(*pair)
                queries.append([numbers[term] for term in terms])
                joint.append([known[pair] for pair in pairs])
                reached.append(max([*joint[-1], *(int(part.impacts(*term)[1].max(initial=0)) for term in terms)]))
            places, impacts = zip(*(part.impacts(*term) for term in numbers))
            values = {
                "block": pa.array([row["block"]], pa.int64()),
                "documents": pa.array([row["documents"]], pa.binary()),
                "ends": pa.array([np.cumsum([len(each) for each in places])], pa.list_(pa.int32())),
                "places": pa.array([np.concatenate(places).tobytes()], pa.binary()),
                "impacts": pa.array([np.concatenate(impacts).tobytes()], pa.binary()),
                "queries": pa.array([queries], pa.list_(pa.list_(pa.int32()))),
                "joint": pa.array([joint], pa.list_(pa.list_(pa.int64()))),
                "reached": pa.array([reached], pa.list_(pa.int64())),
            }
            yield pa.RecordBatch.from_pydict(values)

    return extract


def _search(k: int):
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            documents = np.frombuffer(row["documents"], np.int64)
            ends = row["ends"][:-1]
            places = np.split(np.frombuffer(row["places"], np.int32), ends)
            impacts = np.split(np.frombuffer(row["impacts"], np.int64), ends)
            found: list[tuple[np.ndarray, ...]] = []
            for at, (terms, joint, floor) in enumerate(zip(row["queries"], row["joint"], row["floors"])):
                ids, scores = best_in_part(documents, [(places[term], impacts[term]) for term in terms], joint, floor, k)
                found.append((np.full(len(ids), at), ids, scores))
            columns = [np.concatenate(values) for values in zip(*found)]
            columns.insert(0, np.full(len(columns[0]), row["block"]))
            yield pa.RecordBatch.from_arrays([pa.array(values, pa.int64()) for values in columns], ["block", "query", "doc_id", "score"])

    return search


def weighted_queries(index: DataFrame, queries: DataFrame, all_documents: int, id_column: str, text_column: str) -> DataFrame:
    """Blocks of queries with their terms, rarest first, and the terms' weights; terms of no document are left out."""
    found = F.regexp_extract_all(ascii_lower(whole_text(text_column)), F.lit(TERM), F.lit(0))
    terms = queries.select(F.col(id_column).alias("query_id"), F.explode(found).alias("term")).distinct()
    held = index.select(F.explode(F.arrays_zip("terms", "counts")).alias("_held")).select(F.col("_held.terms").alias("term"), "_held.counts")
    held = held.join(terms.select("term").distinct(), "term").groupBy("term").agg(F.sum("counts").alias("_documents"))
    weight = F.floor(1000 * F.log((2.0 * all_documents + 2) / (2.0 * F.col("_documents") + 1)))
    ranked = terms.join(held.select("term", weight.alias("weight")), "term")
    rarest_first = F.array_sort(F.collect_list(F.struct((-F.col("weight")).alias("_order"), "term", "weight")))
    by_query = ranked.groupBy("query_id").agg(F.transform(rarest_first, lambda x: F.struct(x["term"], x["weight"])).alias("terms"))
    by_query = stored(by_query, "lexical-queries")
    blocks = -(-by_query.count() // QUERIES_PER_BLOCK) or 1
    block = F.pmod(F.xxhash64("query_id"), F.lit(blocks)).alias("block")
    return stored(by_query.groupBy(block).agg(F.collect_list(F.struct("query_id", "terms")).alias("queries")), "lexical-blocks")


def search(
    index: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "item_id", text_column: str = "text"
) -> DataFrame:
    """The ``k`` documents of highest score for each query: ``query_id``, ``rank``, ``doc_id``, ``score``.

    A term weighs more the fewer documents hold it, and counts once per query; further occurrences
    in a document add less and less, and less in long documents. Equal scores rank by ascending
    ``doc_id``. Only scores above 0 count, so a query without a known term has no rows. Queries with
    the same id are one query with the terms of all. A missing text has no terms.

    The best score that each part surely reaches gives every part a common floor: a document below
    the k-th of these can't be among the results, whichever part it is in.
    """
    sizes = index.agg(F.sum(F.octet_length("documents") / 8).cast("long"), F.sum("size")).first()
    all_documents, all_terms = sizes[0] or 0, sizes[1] or 0
    blocks = weighted_queries(index, queries, all_documents, id_column, text_column)
    extracts = stored(index.crossJoin(blocks).mapInArrow(_extract(all_documents, all_terms), EXTRACT_COLUMNS), "lexical-extracts")
    best = Window.partitionBy("block", "query").orderBy(F.desc("floor"))
    floors = stored(
        extracts.select("block", F.posexplode("reached").alias("query", "floor"))
        .withColumn("_nth", F.row_number().over(best))
        .where(F.col("_nth") <= k)
        .groupBy("block", "query")
        .agg(F.when(F.count(F.lit(1)) == k, F.min("floor")).otherwise(0).alias("floor"))
        .groupBy("block")
        .agg(F.transform(F.array_sort(F.collect_list(F.struct("query", "floor"))), lambda x: x["floor"]).alias("floors")),
        "lexical-floors",
    )
    found = extracts.join(floors, "block").mapInArrow(_search(k), "block long, query long, doc_id long, score long")
    order = Window.partitionBy("block", "query").orderBy(F.desc("score"), "doc_id")
    top = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = blocks.select("block", F.posexplode("queries").alias("query", "_query")).select("block", "query", "_query.query_id")
    return top.join(names, ["block", "query"]).select("query_id", "rank", "doc_id", "score")
