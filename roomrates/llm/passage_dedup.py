"""Passages that occur more than once, within a text or across texts.

Level-wise doubling: runs of half the window's length are counted first, and only where one is
repeated is it extended to the whole window, which is then looked up among the windows left.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomrates.llm.common import whole_text
from roomrates.llm.shingles import WordHashes, windows

# Places per output batch.
BATCH_PLACES = 1_000_000
# Bytes of text whose runs of words are compared at once. More text makes more buckets, not larger ones.
BUCKET_BYTES = 32 << 20
# A second, independent hash of each word: its hash, turned over.
_TURN = np.uint64(0x9E3779B97F4A7C15)

# Where runs of words start: hashes (one column or more), document ids and word positions.
Places = tuple[np.ndarray, np.ndarray, np.ndarray]


def anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each run of half a window, and for each window which of its runs stands for it.

    It is the run with the smallest hash. Equal windows have equal runs, so if a window is
    repeated, that run is too; the other runs need not be counted.
    """
    half = window // 2
    runs = windows(words, half)
    inside = np.lib.stride_tricks.sliding_window_view(runs, window - half + 1)
    return runs, inside.argmin(axis=1) + np.arange(len(inside))


def half_windows(words: np.ndarray, window: int, _: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and positions of the runs that stand for a text's windows."""
    runs, chosen = anchors(words, window)
    places = np.unique(chosen)
    return runs[places, None], places


def whole_windows(words: np.ndarray, window: int, repeated: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """128-bit hashes and positions of the windows whose run of half the length is repeated."""
    _, chosen = anchors(words, window)
    places = np.flatnonzero(np.isin(chosen, repeated))
    return np.stack([windows(words, window)[places], windows(words ^ _TURN, window)[places]], axis=1), places


def sort_runs(places: Places) -> tuple[Places, np.ndarray, np.ndarray, np.ndarray]:
    """Places by hash, document and position; whether each is its hash's first, its only one, or a later one.

    A place that is given twice, as a repeated row gives it, is not later than itself.
    """
    hashes, ids, starts = places
    order = np.lexsort((starts, ids, *hashes.T))
    hashes, ids, starts = hashes[order], ids[order], starts[order]
    first = np.append(True, (hashes[1:] != hashes[:-1]).any(axis=1))[: len(ids)]
    earliest = np.maximum.accumulate(np.where(first, np.arange(len(ids)), 0))
    later = (ids != ids[earliest]) | (starts != starts[earliest])
    return (hashes, ids, starts), first, first & np.append(first[1:], True)[: len(ids)], later


def _spread(level: Callable, window: int, buckets: int, keep_first: bool):
    """Hash the runs of whole texts and deal them out by hash.

    Runs that a batch of texts repeats are settled on the spot, and only the first of them is sent
    on, so a passage found everywhere costs one row per batch.
    """

    def spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000)
                known = part.column(2).to_numpy(zero_copy_only=False) if part.num_columns > 2 else [None] * len(part)
                found, ids = [], part.column(0).to_numpy()
                for doc_id, text, repeated in zip(ids.tolist(), part.column(1).to_pylist(), known):
                    hashed = words.of(text)
                    if len(hashed) >= window:
                        hashes, places = level(hashed, window, repeated)
                        found.append((hashes, np.full(len(places), doc_id), places))
                if not found:
                    continue
                places, first, single, later = sort_runs(tuple(map(np.concatenate, zip(*found))))
                bucket = (places[0][:, 0] % np.uint64(buckets)).astype(np.int64)
                yield _packed(places, later if keep_first else ~single, bucket[:1].repeat(len(bucket)), True)
                yield _packed(places, first, bucket, False)

    return spread


def _packed(places: Places, chosen: np.ndarray, bucket: np.ndarray, settled: bool) -> pa.RecordBatch:
    """The chosen places as one row of arrays for each bucket, in the order of ids, which then compress well."""
    at = np.flatnonzero(chosen)
    at = at[np.lexsort((places[1][at], bucket[at]))]
    numbers, starts = np.unique(bucket[at], return_index=True)
    parts = np.split(at, starts[1:]) if len(at) else []
    columns = [
        pa.array(numbers, pa.int64()),
        pa.array([settled] * len(parts), pa.bool_()),
        *(pa.array([values[part].tobytes() for part in parts], pa.binary()) for values in (places[0], places[1], places[2].astype(np.int32))),
    ]
    return pa.RecordBatch.from_arrays(columns, ["bucket", "settled", "hashes", "ids", "starts"])


def _gather(width: int, keep_first: bool):
    """Find the repeated runs among those dealt to one task, which come bucket by bucket."""

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            settled = batch.column("settled")
            yield from _starts(*_places(batch.filter(settled), width)[1:])
            rows = pa.Table.from_batches([batch.filter(pc.invert(settled))])
            rows = rows if rest is None else pa.concat_tables([rest, rows])
            buckets = rows["bucket"].to_numpy()
            # The last bucket may go on in the next batch.
            whole = int(np.searchsorted(buckets, buckets[-1])) if len(buckets) else 0
            yield from repeated(rows.slice(0, whole))
            rest = rows.slice(whole)
        if rest is not None:
            yield from repeated(rest)

    def repeated(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        if rows.num_rows:
            places, _, single, later = sort_runs(_places(rows, width))
            chosen = later if keep_first else ~single
            yield from _starts(places[1][chosen], places[2][chosen])

    return gather


def _places(rows: pa.RecordBatch | pa.Table, width: int) -> Places:
    hashes, ids, starts = (b"".join(rows.column(name).to_pylist()) for name in ("hashes", "ids", "starts"))
    return np.frombuffer(hashes, np.uint64).reshape(-1, width), np.frombuffer(ids, np.int64), np.frombuffer(starts, np.int32)


def _starts(ids: np.ndarray, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
    for at in range(0, len(ids), BATCH_PLACES):
        part = slice(at, at + BATCH_PLACES)
        yield pa.RecordBatch.from_arrays([pa.array(ids[part]), pa.array(starts[part])], ["doc_id", "start"])


def _repeated(texts: DataFrame, level: Callable, window: int, width: int, keep_first: bool, least_buckets: int) -> DataFrame:
    """``doc_id`` and the sorted positions of its runs that are repeated (or only those that are not the first)."""
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    buckets = -(-least_buckets // tasks) * tasks
    dealt = texts.mapInArrow(
        _spread(level, window, buckets, keep_first), "bucket long, settled boolean, hashes binary, ids binary, starts binary"
    )
    dealt = dealt.repartitionById(tasks, (F.col("bucket") % tasks).cast("int")).sortWithinPartitions("bucket")
    found = dealt.mapInArrow(_gather(width, keep_first), "doc_id long, start int")
    return found.groupBy("doc_id").agg(F.collect_set("start").alias("starts"))


def _without(window: int):
    """Drop the words that repeated windows cover."""

    def drop(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                texts, counts, removed = [], [], []
                for text, starts in zip(part.column(1).to_pylist(), part.column(2).to_numpy(zero_copy_only=False)):
                    words = text.split()
                    counts.append(len(words))
                    if starts is not None:
                        change = np.bincount(starts, minlength=len(words) + 1)
                        change[window:] -= np.bincount(starts, minlength=len(words) + 1)[:-window]
                        words = [words[at] for at in np.flatnonzero(change.cumsum()[:-1] == 0).tolist()]
                    removed.append(counts[-1] - len(words))
                    texts.append(b" ".join(words).decode())
                columns = [part.column(0), pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n_words", "n_removed"])

    return drop


def drop_repeated_passages(
    documents: DataFrame, window: int = 20, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Remove every passage of ``window`` words or more that occurs earlier.

    Earlier means in a document with a smaller id, or before in the same one; windows are judged on
    the input, not on what is left of it. Returns ``doc_id``, ``text`` (the words left, joined by
    blanks), ``n_words`` (before) and ``n_removed``. Words end at white space and count as they
    are. A missing or empty text has no words. Ids are unique integers; a row that is there several
    times counts once and gives the same result each time. Rows without an id keep their words and
    are compared with nothing.
    """
    texts = documents.select(
        F.col(id_column).cast("long").alias("doc_id"), whole_text(text_column).cast("binary").alias("_text")
    )
    named = texts.where("doc_id is not null")
    size = named.agg(F.sum(F.octet_length("_text"))).first()[0] or 0
    buckets = 1 + size // BUCKET_BYTES
    halves = _repeated(named, half_windows, window, 1, False, buckets)
    candidates = named.join(halves.hint("shuffle_hash"), "doc_id").select("doc_id", "_text", "starts")
    later = _repeated(candidates, whole_windows, window, 2, True, buckets)
    # Both joins take the same texts by id, so Spark shuffles them once and reads them twice.
    marked = named.join(later.hint("shuffle_hash"), "doc_id", "left").select("doc_id", "_text", "starts")
    nameless = texts.where("doc_id is null").withColumn("starts", F.lit(None).cast("array<int>"))
    return nameless.unionByName(marked).mapInArrow(_without(window), "doc_id long, text string, n_words long, n_removed long")
