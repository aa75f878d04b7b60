"""Dataset manifest, source mixing and ranked search against plain versions, with odd rows among the input.

All texts are made up for these tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from roomrates.llm import lexical, merkle, mixing
from roomrates.llm.common import share_package_path

DOCUMENT = "doc_id long, source string, lang string, n_chars long, text string"


@pytest.fixture(scope="module", autouse=True)
def workers(spark):
    share_package_path(spark)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root of a run of nodes, and what stands left and right of each node's ancestors on the way."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            first = i - i % 16
            path.append(("".join(nodes[first:i]), "".join(nodes[i + 1 : first + 16])))
        nodes = [sha("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)]
        at = [i // 16 for i in at]
    return nodes[0], paths


def fold(leaf: str, path: list[tuple[str, str]]) -> str:
    for left, right in path:
        leaf = sha(left + leaf + right)
    return leaf


def leaf_of(doc_id, source, lang, n_chars, text) -> str:
    values = [None if value is None else str(value) for value in (doc_id, source, lang, n_chars, text)]
    return sha("".join("-" if value is None else f"{len(value.encode())}:{value}" for value in values))


# A hot source that needs two blocks, sources of exactly one run, one row and one run and a bit, and a missing one.
@pytest.mark.parametrize("sizes", [{"hot": 4100, "é": 16, None: 17, "": 1}, {"alone": 1}, {f"s{n}": 2 for n in range(40)}])
def test_manifest_equals_a_plain_tree(spark, sizes):
    rng, rows = random.Random(5), []
    ids = rng.sample(range(10**6), sum(sizes.values()))
    for source, size in sizes.items():
        rows += [(ids.pop(), source, rng.choice(["en", None]), rng.choice([3, None]), rng.choice(["Ab", "", None, "é"])) for _ in range(size)]
    rng.shuffle(rows)
    documents = spark.createDataFrame(rows, DOCUMENT).withColumns({"leaf": F.lit(1), "tree": F.lit("clash")})
    changed = F.when(F.col("doc_id") % 3 == 0, F.concat(F.col("text"), F.lit("!")))
    manifest = merkle.build_manifest(documents, changed)

    by_source = defaultdict(list)
    for row in sorted(rows):
        by_source[row[1]].append(row)
    order = sorted(by_source, key=lambda source: (source is not None, (source or "").encode()))
    trees = {source: climb([leaf_of(*row) for row in by_source[source]]) for source in order}
    root, upper = climb([trees[source][0] for source in order])
    assert manifest.root == root
    assert {row["source"]: row["subroot"] for row in manifest.sources.collect()} == {s: trees[s][0] for s in order}
    found = {row["doc_id"]: row for row in manifest.rows.collect()}
    assert len(found) == len(rows)
    for source, above in zip(order, upper):
        for row, below in zip(by_source[source], trees[source][1]):
            path, got = below + above, found[row[0]]
            assert got["leaf"] == leaf_of(*row)
            assert got["proof_sha256"] == sha("".join(left + right for left, right in path))
            if row[0] % 3 or row[4] is None:
                assert got["folded_root"] == root and got["copied"] is None
            else:
                new = leaf_of(*row[:4], row[4] + "!")
                assert got["folded_root"] == got["copied"][-1] == fold(new, path) != root
                assert got["copied"][0] == new and len(got["copied"]) == len(path) + 1


def test_manifest_of_an_empty_table_and_of_repeated_rows(spark):
    empty = merkle.build_manifest(spark.createDataFrame([], DOCUMENT))
    assert empty.root is None and empty.rows.count() == 0
    twice = [(1, "a", "en", 2, "hi")] * 2
    manifest = merkle.build_manifest(spark.createDataFrame(twice, DOCUMENT))
    assert manifest.root == sha(leaf_of(*twice[0]) * 2) and manifest.rows.count() == 2


def test_mixed_sources_reach_their_targets(spark):
    rng, rows = random.Random(6), []
    # The first source has most rows; the last ones are too small for their share.
    for source, size in {"a": 900, "b": 200, "c": 60, "d": 12, None: 40, "z": 1}.items():
        rows += [(len(rows) + n, source, " ".join(["w"] * min(int(rng.lognormvariate(3, 1)) + 1, 900))) for n in range(size)]
    rows += [(5000, "a", None), (5001, "a", ""), (5002, "empty", " \n"), *[(6000 + n, "a", "same size here") for n in range(300)]]
    documents = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumns({"size": F.lit("clash"), "rate": F.lit(1)})
    weights = (5, 2, 1)
    mixed = mixing.mix_sources(documents, weights).collect()
    again = mixing.mix_sources(documents.repartition(5), weights).collect()
    assert sorted(map(tuple, mixed)) == sorted(map(tuple, again)) and len(mixed) == len(rows)

    words, source_of = Counter(), {doc_id: source for doc_id, source, _ in rows}
    for _, source, text in rows:
        words[source] += len((text or "").split())
    order = sorted(words, key=lambda source: (source is None, source or ""))
    weight = {source: weights[n % 3] for n, source in enumerate(order)}
    full: set = set()
    while True:
        share = (sum(words.values()) - sum(3 * words[s] for s in full)) / sum(weight[s] for s in order if s not in full)
        over = {s for s in order if s not in full and weight[s] * share > 3 * words[s]}
        if not over:
            break
        full |= over
    taken = Counter()
    for row in mixed:
        source = source_of[row["doc_id"]]
        assert row["source_size"] == words[source]
        assert row["target"] == pytest.approx(3 * words[source] if source in full else weight[source] * share)
        assert row["taken"] == row["copies"] * row["size"] and 0 <= row["copies"] <= 3
        assert abs(row["copies"] - row["rate"]) < 1.5 or row["size"] < 30
        taken[source] += row["taken"]
    targets = {source_of[row["doc_id"]]: row["target"] for row in mixed}
    for source in order:
        assert abs(taken[source] - targets[source]) <= max(3, 0.01 * targets[source])
    assert full


def test_mixing_an_empty_table_and_texts_without_words(spark):
    schema = "doc_id long, source string, text string"
    assert mixing.mix_sources(spark.createDataFrame([], schema)).count() == 0
    rows = mixing.mix_sources(spark.createDataFrame([(1, "a", None), (2, None, " ")], schema)).collect()
    assert [(row["size"], row["target"], row["taken"]) for row in rows] == [(0, 0.0, 0)] * 2


def terms(text: str | None) -> list[str]:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return re.findall(lexical.TERM, (text or "").translate(lower))


def plain_search(documents, queries, k):
    texts = {doc_id: Counter(terms(text)) for doc_id, text in documents}
    texts = {doc_id: counts for doc_id, counts in texts.items() if counts}
    size, total = len(texts), sum(sum(counts.values()) for counts in texts.values())
    held = Counter(term for counts in texts.values() for term in counts)
    out = set()
    for item, wanted in queries.items():
        scores = {}
        for doc_id, counts in texts.items():
            damping = 10 + 90 * sum(counts.values()) * size // total
            scores[doc_id] = sum(
                math.floor(1000 * math.log((2 * size + 2) / (2 * held[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * damping))
                for t in wanted if t in counts
            )
        best = sorted((-score, doc_id) for doc_id, score in scores.items() if score > 0)[:k]
        out |= {(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(best, 1)}
    return out


@pytest.mark.parametrize("part", [7, 5000])
def test_search_ranks_as_scoring_every_document_does(spark, part):
    rng = random.Random(7)
    vocabulary = [f"w{n}" for n in range(150)] + ["É", "é", "漢字", "x_y", "A1"]
    frequencies = [1 / (n + 1) for n in range(len(vocabulary))]
    documents = [(n, " ".join(rng.choices(vocabulary, frequencies, k=rng.randrange(1, 60)))) for n in range(600)]
    documents += [(700 + n, documents[0][1]) for n in range(30)] + [(800, None), (801, ""), (802, "... -- "), (803, "w3 " * 20_000)]
    queries = [(n, " ".join(rng.choices(vocabulary, k=rng.randrange(1, 15)))) for n in range(25)]
    queries += [(90, None), (91, "unknown"), (92, "W1, w1; W2!"), (93, documents[0][1]), (94, "w1"), (94, "w9")]
    wanted = defaultdict(set)
    for item, text in queries:
        wanted[item] |= set(terms(text))
    rows = spark.createDataFrame(documents, "doc_id long, text string").withColumns({"terms": F.lit(1), "size": F.lit("clash")})
    index = lexical.index_documents(rows.repartition(3), part_documents=part)
    found = lexical.search(index, spark.createDataFrame(queries, "item_id long, text string"))
    assert {tuple(row) for row in found.collect()} == plain_search(documents, wanted, 10)


def test_search_of_empty_tables(spark):
    documents = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "two")], "item_id long, text string")
    assert lexical.search(lexical.index_documents(documents.limit(0)), queries).count() == 0
    assert lexical.search(lexical.index_documents(documents), queries.limit(0)).count() == 0


def test_joint_maxima_bound_what_terms_add_together():
    # Of terms with maxima 9, 5 and 4, the last two add 6 at most to one document that holds both.
    assert lexical.most_from([9, 5, 4], [6]) == [15, 6, 4, 0]
    assert lexical.most_from([5, 4], [0]) == [5, 4, 0]
    assert lexical.pairs_of(["a", "b", "c"]) == [("b", "c")]
