"""A dataset manifest: a tree of digests over all rows, and what a changed row does to its root.

The rows of each source form a tree of their own, and the roots of the sources form one above them.
The tree is persistent: changing a row makes a new version that shares every untouched node and
copies only the row's ancestors. Nodes are handled in aligned blocks of 4096, three levels at a
time, so no task ever holds more of a source than one block, however large the source is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomrates.llm.common import sha256_hex, stored
from roomrates.operators.ordering import with_global_position

# Nodes that have one parent, and levels that a block of nodes spans.
FAN_OUT = 16
BLOCK_LEVELS = 3
BLOCK = FAN_OUT**BLOCK_LEVELS

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
NODES = "tree long, position long, size long, digest string"
# The runs of siblings from a node up to its root, each without the node's own ancestor.
SIBLINGS = "siblings array<struct<left: string, right: string>>"

Siblings = list[dict[str, str]]


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def field_text(value: Column) -> Column:
    """A value with its length in bytes before it, so that neighbouring values never run together."""
    value = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))


def leaf_digest(text: Column) -> Column:
    """The digest of a row whose text is ``text``."""
    return sha256_hex(F.concat(*[field_text(text if name == "text" else F.col(name)) for name in FIELDS]))


def _levels(size: int) -> int:
    """Levels that a block of a tree spans, where the tree has ``size`` nodes on the block's lowest level."""
    levels = 0
    while size > 1 and levels < BLOCK_LEVELS:
        size, levels = -(-size // FAN_OUT), levels + 1
    return levels


def climb(digests: list[str], size: int) -> list[list[str]]:
    """Each level of a block from its nodes up to its single root."""
    levels = [digests]
    for _ in range(_levels(size)):
        below = levels[-1]
        levels.append([digest("".join(below[at : at + FAN_OUT])) for at in range(0, len(below), FAN_OUT)])
    return levels


def sibling_runs(levels: list[list[str]], above: Siblings) -> list[Siblings]:
    """For each node of a block its runs of siblings, followed by those above the block."""
    runs = [above]
    for nodes in reversed(levels[:-1]):
        deeper = []
        for at, _ in enumerate(nodes):
            first = at - at % FAN_OUT
            own = {"left": "".join(nodes[first:at]), "right": "".join(nodes[at + 1 : first + FAN_OUT])}
            deeper.append([own, *runs[at // FAN_OUT]])
        runs = deeper
    return runs


def copied_path(changed: str, siblings: Siblings) -> list[str]:
    """The nodes that a new version copies: the ancestors of a changed node, up to the new root."""
    path = []
    for run in siblings:
        changed = digest(run["left"] + changed + run["right"])
        path.append(changed)
    return path


def _in_order(rows: pa.Table) -> dict[str, list]:
    return rows.sort_by("position").to_pydict()


def _block_root(rows: pa.Table) -> pa.Table:
    nodes = _in_order(rows)
    size = nodes["size"][0]
    root = climb(nodes["digest"], size)[-1][0]
    values = nodes["tree"][0], nodes["position"][0] // BLOCK, -(-size // BLOCK), root
    return pa.table([[value] for value in values], names=["tree", "position", "size", "digest"])


def _above(rows: pa.Table) -> Siblings:
    return rows.column("siblings")[0].as_py() if len(rows) else []


_SIBLINGS_TYPE = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def _spread_down(rows: pa.Table, above: pa.Table) -> pa.Table:
    """The siblings of each node of a block, given those of the block's root."""
    nodes = _in_order(rows)
    runs = sibling_runs(climb(nodes["digest"], nodes["size"][0]), _above(above))
    return pa.table({"tree": nodes["tree"], "position": nodes["position"], "siblings": pa.array(runs, _SIBLINGS_TYPE)})


def _prove(rows: pa.Table, above: pa.Table) -> pa.Table:
    """Proofs of a block of rows, and a new version of the tree for each changed row among them."""
    nodes = _in_order(rows)
    levels = climb(nodes["digest"], nodes["size"][0])
    proofs, folded, copies = [], [], []
    for leaf, changed, siblings in zip(nodes["digest"], nodes["changed"], sibling_runs(levels, _above(above))):
        proofs.append(digest("".join(run["left"] + run["right"] for run in siblings)))
        start = leaf if changed is None else changed
        path = [start, *copied_path(start, siblings)]
        folded.append(path[-1])
        copies.append(None if changed is None else path)
    return pa.table(
        {
            "doc_id": rows.sort_by("position").column("doc_id"),
            "tree": nodes["tree"],
            "leaf": nodes["digest"],
            "proof_sha256": proofs,
            "folded_root": folded,
            "copied": pa.array(copies, pa.list_(pa.string())),
        }
    )


def _block() -> Column:
    return F.floor(F.col("position") / BLOCK).cast("long").alias("block")


def _stages(nodes: DataFrame) -> Iterator[DataFrame]:
    """The nodes, their blocks' roots, the roots of those blocks and so on, up to one node a tree."""
    yield nodes
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        blocks = nodes.select("tree", "position", "size", "digest").groupBy("tree", _block())
        nodes = stored(blocks.applyInArrow(_block_root, NODES), "manifest-nodes")
        largest = -(-largest // BLOCK)
        yield nodes


def _join_down(nodes: DataFrame, above: DataFrame, apply: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Apply a function to each block of nodes and the row of ``above`` for the block's root."""
    upper = above.select("tree", F.col("position").alias("block"), "siblings")
    return nodes.groupBy("tree", _block()).cogroup(upper.groupBy("tree", "block")).applyInArrow(apply, schema)


def _siblings_of(stages: list[DataFrame], above: DataFrame) -> DataFrame:
    """The siblings of each node of the first stage, from the top stage down."""
    for nodes in reversed(stages[:-1]):
        above = stored(_join_down(nodes, above, _spread_down, f"tree long, position long, {SIBLINGS}"), "manifest-siblings")
    return above


@dataclass(frozen=True)
class Manifest:
    """``rows``: one row per document with its proof; ``sources``: one subroot per source; ``root``."""

    rows: DataFrame
    sources: DataFrame
    root: str | None


def build_manifest(documents: DataFrame, changed: Column | None = None) -> Manifest:
    """Digests of all documents, of each source and of the whole dataset.

    A leaf is the digest of a row's ``doc_id``, ``source``, ``lang``, ``n_chars`` and ``text``.
    Leaves ascend by ``doc_id`` within their source and sources by name, a missing one first; of
    more than one node, each run of 16 becomes one node of the next level. ``proof_sha256`` is the
    digest of all siblings on the way from the leaf to the root.

    ``changed`` gives the text that a row is suspected to hold now, NULL where there is no such
    suspicion. Each such row makes a version of the tree of its own: ``copied`` lists the new leaf
    and the ancestors copied for it, up to that version's root; all other nodes are shared. It is
    NULL for the other rows. ``folded_root`` is the root that a row's leaf, the new one if there is
    one, gives with its siblings; a row is as the manifest knows it where that is the ``root``.

    Missing values have a leaf text of their own, distinct from empty ones. Rows that repeat an id
    are ordered by their digests and each is a leaf. An empty table has no rows and no root. Other
    columns play no part, whatever their names.
    """
    new = F.lit(None).cast("string") if changed is None else F.when(changed.isNotNull(), leaf_digest(changed))
    source = F.col("source").cast("string").alias("source")
    rows = stored(
        documents.select("doc_id", source, leaf_digest(F.col("text")).alias("digest"), new.alias("changed")), "manifest-rows"
    )
    numbered = with_global_position(rows, [F.col("source"), F.col("doc_id"), F.col("digest")], start=0)
    spans = numbered.groupBy("source").agg(F.min("position").alias("_first"), F.count(F.lit(1)).alias("size"))
    spans = stored(with_global_position(spans, [F.col("source")], position="tree", start=0), "manifest-sources")
    leaves = stored(
        numbered.alias("r")
        .join(spans.alias("s"), F.col("r.source").eqNullSafe(F.col("s.source")))
        .select("tree", (F.col("position") - F.col("_first")).alias("position"), "size", "digest", "changed", "doc_id"),
        "manifest-leaves",
    )

    # Up: the nodes of each source, then those above the sources.
    lower = list(_stages(leaves))
    subroots = lower[-1].select("tree", "digest")
    count = spans.count()
    one_tree = [F.lit(0).cast("long").alias("tree"), F.col("tree").alias("position"), F.lit(count).cast("long").alias("size")]
    upper = list(_stages(subroots.select(*one_tree, "digest")))
    top = upper[-1].first()
    root = top["digest"] if top else None

    # Down: siblings of the sources' roots, of the nodes below them, and at last of the leaves.
    none_above = upper[-1].select("tree", "position", F.array().cast(SIBLINGS.split(" ", 1)[1]).alias("siblings"))
    of_sources = _siblings_of(upper, none_above)
    above = of_sources.select(F.col("position").alias("tree"), F.lit(0).cast("long").alias("position"), "siblings")
    if len(lower) > 1:
        above = _siblings_of(lower[1:], above)
    id_type = documents.schema["doc_id"].dataType.simpleString()
    proven = _join_down(
        leaves, above, _prove, f"doc_id {id_type}, tree long, leaf string, proof_sha256 string, folded_root string, copied array<string>"
    )
    sources = spans.join(subroots.withColumnRenamed("digest", "subroot"), "tree").select("tree", "source", "size", "subroot")
    result = proven.join(sources.select("tree", "subroot"), "tree").drop("tree")
    return Manifest(result, sources.drop("tree"), root)

