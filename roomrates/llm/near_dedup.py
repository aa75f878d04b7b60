"""Near duplicates by an LSH forest over MinHash signatures.

A signature is read in several orders, one for each tree, and each tree keeps the documents sorted by
it. Documents that agree on the first values of an order form a region of that tree. The neighbours of
a document in a sorted order share the longest prefix with it, a short one in a sparse region and a
long one in a crowded region, so these are its candidates; they are confirmed on their full shingle
sets. Documents of a region that are still apart after that are compared with all others there,
however many these are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomrates.llm.common import stored, whole_text
from roomrates.llm.components import connected_components
from roomrates.llm.shingles import WordHashes, mix, shingle_set

SHINGLE_WORDS = 5
TREES = 21
# Values that two documents of a region share. At a similarity of 0.75 a pair meets in some tree
# with a probability of 1 - (1 - 0.75 ** 3) ** 21 = 0.99999.
DEPTH = 3
VALUES = TREES * DEPTH
# Places in a sorted order within which a document looks for candidates at first.
REACH = 64
# Documents on either side of what a task compares at once.
REGION_SIZE = 2048
# Equal signature values from which on a pair is confirmed: 4.4 standard deviations under 0.75.
LEAST_EQUAL = 32
# Bits of a shingle set's profile. Each shingle sets one, so a bit that only one of two sets has
# stands for a shingle that they do not share.
PROFILE_BITS = 2048
# Partners that a document is first compared with, the likeliest ones. Every pair whose documents
# are still apart after that follows.
FIRST_PARTNERS = 3

_random = np.random.default_rng(20)
_FLIPS = _random.integers(0, 1 << 32, VALUES, dtype=np.uint32)
_FACTORS = _random.integers(0, 1 << 31, VALUES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a shingle set."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.full(VALUES, np.iinfo(np.uint32).max, dtype=np.uint32)
    for start in range(0, len(short), 4096):
        np.minimum(out, ((short[start : start + 4096, None] ^ _FLIPS) * _FACTORS).min(axis=0), out=out)
    return out


def profile(shingles: np.ndarray) -> np.ndarray:
    """Which bits the members of a shingle set fall on, as 64-bit words."""
    bits = np.zeros(PROFILE_BITS, dtype=np.uint8)
    bits[(shingles % np.uint64(PROFILE_BITS)).astype(np.int64)] = 1
    return np.packbits(bits).view(np.uint64)


def may_be_alike(
    profiles: np.ndarray, sizes: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int
) -> np.ndarray:
    """Which pairs can reach a similarity of ``percent``; no pair that does is ruled out."""
    of_a, of_b = profiles[a], profiles[b]
    only_a = np.bitwise_count(of_a & ~of_b).sum(axis=1, dtype=np.int64)
    only_b = np.bitwise_count(of_b & ~of_a).sum(axis=1, dtype=np.int64)
    shared = np.minimum(sizes[a] - only_a, sizes[b] - only_b)
    return 100 * shared >= percent * (sizes[a] + sizes[b] - shared)


def regions(signatures: np.ndarray) -> np.ndarray:
    """The region of each signature (row) in each tree (column)."""
    out = np.broadcast_to(mix(np.arange(1, TREES + 1, dtype=np.uint64)), (len(signatures), TREES))
    for place in range(DEPTH):
        out = mix(out * np.uint64(3) + signatures[:, place::DEPTH])
    return out.view(np.int64)


def _describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, digest, shortened signature, profile and first regions of each text's shingle set."""
    words = WordHashes()
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            part = batch.slice(start, 1000)
            sets = [shingle_set(words.of(text.lower()), SHINGLE_WORDS) for text in part.column(1).to_pylist()]
            signed = np.stack([signature(each) for each in sets])
            columns = [
                part.column(0),
                pa.array([len(each) for each in sets], pa.int64()),
                pa.array([each.tobytes() and np.array([each.sum(), mix(each).sum()]).tobytes() for each in sets], pa.binary()),
                pa.array([row.tobytes() for row in signed.astype(np.uint8)], pa.binary()),  # enough to compare
                pa.array([profile(each).tobytes() for each in sets], pa.binary()),
                pa.array(list(regions(signed)), pa.list_(pa.int64())),
            ]
            names = ["doc_id", "n_shingles", "digest", "sketch", "profile", "regions"]
            yield pa.RecordBatch.from_arrays(columns, names)


def _shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words = WordHashes()
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            part = batch.slice(start, 1000)
            sets = [shingle_set(words.of(text.lower()), SHINGLE_WORDS).view(np.int64) for text in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "shingles"])


def _shared_regions(unique: DataFrame) -> DataFrame:
    """``doc_id``, ``tree`` and ``region`` for every region of two documents or more."""
    spread = unique.select("doc_id", F.posexplode("regions").alias("tree", "region"))
    shared = spread.groupBy("region").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    return stored(spread.join(shared.select("region"), "region").select("doc_id", "tree", "region"), "regions")


def nearest_in_order(
    ids: np.ndarray, regions: np.ndarray, sketches: np.ndarray, profiles: np.ndarray, sizes: np.ndarray, percent: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of sorted documents of the same region, at most ``REACH`` places apart, that may be alike,
    and how many signature values are equal. Of each document's partners with a smaller id, only the
    ``FIRST_PARTNERS`` likeliest stay."""
    left, right, same = [ids[:0]], [ids[:0]], [ids[:0]]
    at = np.arange(len(ids))
    for lag in range(1, REACH + 1):
        at = at[at + lag < len(ids)]
        at = at[regions[at] == regions[at + lag]]
        if not len(at):
            break
        equal = (sketches[at] == sketches[at + lag]).sum(axis=1)
        likely = np.flatnonzero((equal >= LEAST_EQUAL) & (ids[at] != ids[at + lag]))
        likely = likely[may_be_alike(profiles, sizes, at[likely], at[likely] + lag, percent)]
        one, other = ids[at[likely]], ids[at[likely] + lag]
        left.append(np.maximum(one, other))
        right.append(np.minimum(one, other))
        same.append(equal[likely])
    a, b, equal = map(np.concatenate, (left, right, same))
    order = np.lexsort((b, -equal, a))
    a, b, equal = a[order], b[order], equal[order]
    best = np.append(np.ones(min(len(a), FIRST_PARTNERS), bool), a[FIRST_PARTNERS:] != a[:-FIRST_PARTNERS])
    return a[best], b[best], equal[best]


def _neighbours(percent: int):
    """Read sorted orders and pair each document with the likeliest of its neighbours."""

    def pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for table in _as_tables(batches):
            table = table if before is None else pa.concat_tables([before, table])
            before = table.slice(max(0, table.num_rows - REACH))
            found = nearest_in_order(table["doc_id"].to_numpy(), table["region"].to_numpy(), *_features(table), percent)
            yield pa.RecordBatch.from_arrays([pa.array(each, pa.int64()) for each in found], ["a", "b", "equal"])

    return pairs


def _features(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shortened signatures, profiles and sizes."""
    sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(-1, VALUES)
    profiles = np.frombuffer(b"".join(table["profile"].to_pylist()), np.uint64).reshape(len(sketches), -1)
    return sketches, profiles, table["n_shingles"].to_numpy()


def _first_pairs(regions: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Each document with its likeliest neighbours over all trees.

    A tree's order starts at its own place in the signature and goes round. Ranges of the order are
    dealt to tasks, so a crowded region takes several; a pair that a boundary parts is not lost, as
    documents that stay apart are compared later.
    """
    turned = F.expr(f"concat(substring(sketch, {DEPTH} * tree + 1), substring(sketch, 1, {DEPTH} * tree))")
    rows = regions.join(sketches, "doc_id").select("region", turned.alias("sketch"), "doc_id", "n_shingles", "profile")
    rows = rows.repartitionByRange("region", "sketch").sortWithinPartitions("region", "sketch", "doc_id")
    pairs = rows.mapInArrow(_neighbours(percent), "a long, b long, equal long")
    likeliest = F.sort_array(F.collect_set(F.struct((-F.col("equal")).alias("unequal"), "b")))
    best = pairs.groupBy("a").agg(F.slice(likeliest, 1, FIRST_PARTNERS).alias("best"))
    return best.select("a", F.explode("best").alias("best")).select("a", "best.b")


def _still_apart(regions: DataFrame, labels: DataFrame, region_size: int) -> DataFrame:
    """Regions whose documents are in several components, cut into cells of bounded size.

    Every document outside a region's largest component meets every other document of the region in
    some cell: the outer ones are dealt into rows of cells, all documents into columns. ``outer``
    marks those that a cell compares with all its documents.
    """
    named = regions.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    named = named.withColumn("component", F.coalesce("component", "doc_id"))
    counts = named.groupBy("region", "component").agg(F.count(F.lit(1)).alias("members"))
    apart = counts.groupBy("region").agg(
        F.max(F.struct("members", "component")).alias("largest"), F.sum("members").alias("members")
    ).where("largest.members < members")
    outer = F.col("component") != F.col("largest.component")
    n_rows = F.ceil((F.col("members") - F.col("largest.members")) / region_size)
    n_columns = F.ceil(F.col("members") / region_size)
    row, column = F.pmod(F.xxhash64("doc_id"), n_rows), F.pmod(F.xxhash64("doc_id", F.lit(1)), n_columns)

    def cell(row: Column, column: Column, outer: Column) -> Column:
        return F.struct(row.alias("row"), column.alias("column"), outer.alias("outer"))

    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    down = F.transform(F.sequence(zero, n_rows - one), lambda at: cell(at, column, outer & (at == row)))
    others = F.filter(F.sequence(zero, n_columns - one), lambda at: outer & (at != column))
    across = F.transform(others, lambda at: cell(row, at, F.lit(True)))
    return (
        named.join(apart, "region")
        .select("region", "doc_id", "component", F.explode(F.concat(down, across)).alias("cell"))
        .select(F.xxhash64("region", "cell.row", "cell.column").alias("cell"), "doc_id", "component", "cell.outer")
    )


def likely_pairs(
    groups: np.ndarray, sketches: np.ndarray, profiles: np.ndarray, sizes: np.ndarray, percent: int, first: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a cell's documents, in different groups, whose signatures agree well enough and
    whose profiles allow a similarity of ``percent``. Documents before ``first`` are only paired with
    those from there on."""
    left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for start in range(first, len(groups), 64):
        rows = slice(start, start + 64)
        equal = (sketches[rows, None, :] == sketches[None, : start + 64, :]).sum(axis=2, dtype=np.int64)
        earlier = np.arange(equal.shape[1]) < np.arange(start, start + len(equal))[:, None]
        a, b = np.nonzero((equal >= LEAST_EQUAL) & earlier & (groups[rows, None] != groups[None, : start + 64]))
        alike = may_be_alike(profiles, sizes, a + start, b, percent)
        left.append(a[alike] + start)
        right.append(b[alike])
    return np.concatenate(left), np.concatenate(right)


def _compare(percent: int):
    """Read cells in order and pair their documents; a cell may go on in the next batch."""

    def pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in chain(_as_tables(batches), [None]):
            table = rest if batch is None else batch if rest is None else pa.concat_tables([rest, batch])
            if table is None or not table.num_rows:
                continue
            cell = table["cell"].to_numpy()
            starts = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
            ends = np.append(starts[1:], len(cell))
            if batch is not None:
                rest = table.slice(int(starts[-1]))
                starts, ends = starts[:-1], ends[:-1]
            ids, groups, outer = (table[name].to_numpy() for name in ("doc_id", "component", "outer"))
            features = _features(table)
            a, b = [ids[:0]], [ids[:0]]
            for start, end in zip(starts.tolist(), ends.tolist()):
                here = slice(start, end)
                x, y = likely_pairs(groups[here], *(each[here] for each in features), percent, int((~outer[here]).sum()))
                a.append(ids[here][x])
                b.append(ids[here][y])
            a, b = np.concatenate(a), np.concatenate(b)
            yield pa.RecordBatch.from_arrays([pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))], ["a", "b"])

    return pairs


def _as_tables(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    for batch in batches:
        yield pa.Table.from_batches([batch])


def _sets(texts: DataFrame, pairs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """The shingle sets of all documents in ``pairs``, those in ``known`` among them."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    if known is not None:
        wanted = wanted.join(known.select("doc_id"), "doc_id", "left_anti")
        if wanted.isEmpty():
            return known
    wanted = texts.join(wanted.hint("shuffle_hash"), "doc_id", "left_semi")
    sets = stored(wanted.mapInArrow(_shingles, "doc_id long, shingles array<long>"), "sets")
    return sets if known is None else known.unionAll(sets)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are alike enough."""
    side = {name: sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"of_{name}")) for name in "ab"}
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return (
        pairs.join(side["a"].hint("merge"), "a")
        .join(side["b"].hint("merge"), "b")
        .withColumn("shared", shared)
        .where(100 * F.col("shared") >= percent * (F.size("of_a") + F.size("of_b") - F.col("shared")))
        .select("a", "b")
    )


def _merged(labels: DataFrame, links: DataFrame) -> DataFrame:
    """The components that ``labels`` become once ``links`` join them."""
    ends = [labels.select(F.col("node").alias(name), F.col("component").alias(f"of_{name}")) for name in "ab"]
    joined = links.join(ends[0], "a", "left").join(ends[1], "b", "left")
    merged = connected_components(joined.select(F.coalesce("of_a", "a").alias("a"), F.coalesce("of_b", "b").alias("b")))
    merged = merged.select("node", F.col("component").alias("merged"))
    earlier = labels.join(merged.withColumnRenamed("node", "component"), "component", "left")
    alone = merged.join(labels, "node", "left_anti").select("node", F.col("merged").alias("component"))
    return earlier.select("node", F.coalesce("merged", "component").alias("component")).unionAll(alone)


def near_duplicates(
    documents: DataFrame,
    percent: int = 75,
    id_column: str = "doc_id",
    text_column: str = "text",
    region_size: int = REGION_SIZE,
) -> DataFrame:
    """Each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if their sets of five-word shingles have a similarity (intersection by
    union) of ``percent`` or more; A to Z count as lower case. ``component_id`` is the smallest id
    that links lead to, and only that document is kept. A text of fewer words is one shingle; a
    missing or empty one has none and is linked with nothing. Ids are integers. Rows without an id
    follow documents with the same set, and stay where there is none.

    Rows that repeat an id and its set share a result. An id that stands over different sets names no
    single document, so its rows stay and are linked with nothing.

    Documents with equal sets count as one from the start, so copies cost nothing later.
    ``region_size`` bounds how many documents a task compares at once, not which ones are compared.
    """
    texts = documents.select(
        F.col(id_column).cast("long").alias("doc_id"), whole_text(text_column).cast("binary").alias("_text")
    )
    columns = "doc_id long, n_shingles long, digest binary, sketch binary, profile binary, regions array<long>"
    described = stored(texts.mapInArrow(_describe, columns), "signatures")
    content = F.struct("n_shingles", "digest")
    versions = described.groupBy("doc_id").agg(F.min(content).alias("one"), F.max(content).alias("other"))
    unclear = stored(versions.where("one != other").select("doc_id"), "unclear-ids")
    first = described.join(unclear, "doc_id", "left_anti").where("n_shingles > 0").groupBy("n_shingles", "digest").agg(F.min("doc_id").alias("first_id"))
    first = stored(first, "equal-sets")
    unique = described.join(first.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    unique = stored(unique.dropDuplicates(["doc_id"]), "unique-sets")
    sketches = unique.select("doc_id", "n_shingles", "sketch", "profile")

    regions = _shared_regions(unique)
    near = stored(_first_pairs(regions, sketches, percent), "neighbours")
    sets = _sets(texts, near)
    labels = connected_components(_confirmed(near, sets, percent))

    rows = _still_apart(regions, labels, region_size).join(sketches, "doc_id")
    rows = rows.select("cell", "doc_id", "component", "outer", "n_shingles", "sketch", "profile")
    rows = rows.repartition("cell").sortWithinPartitions("cell", "outer", "doc_id")
    rest = rows.mapInArrow(_compare(percent), "a long, b long").distinct()
    rest = stored(rest.join(near, ["a", "b"], "left_anti"), "pairs")
    labels = _merged(labels, _confirmed(rest, _sets(texts, rest, sets), percent))
    return (
        described.select("doc_id", "n_shingles", "digest")
        .join(first, ["n_shingles", "digest"], "left")
        .join(labels.withColumnRenamed("node", "first_id"), "first_id", "left")
        .join(unclear.withColumn("unclear", F.lit(True)), "doc_id", "left")
        .withColumn("component", F.when(F.col("unclear").isNull(), F.coalesce("component", "first_id")))
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )

