"""Byte-level BPE by prefix dynamic programming.

For each prefix of a byte string there is exactly one token that can end its encoding: the token
whose neighbour, the last token of the rest, merges with it in no other way. ``PrefixEncoding``
stores that token for every prefix. Appended bytes only add prefixes, and after an edit the stored
tokens are valid again as soon as a full token length of them has come out as before.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomrates.llm.common import whole_text

# Distinct split pieces whose ids a task remembers; beyond that it starts anew.
REMEMBERED_PIECES = 1_000_000
LONGEST_REMEMBERED = 64
# Token pairs whose fit is remembered.
REMEMBERED_PAIRS = 2_000_000


def read_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Tokens and their ids from a rank file: one base64 token and its id per line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}


class Vocabulary:
    """Tokens by rank, with the tables that prefix encoding needs."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        # Every ending of every token, with the token's id where the ending is itself a token.
        self.endings = {token[start:]: -1 for token in ranks for start in range(len(token))}
        self.endings.update(ranks)
        self._edges: dict[tuple[int, bool], list[tuple[bytes, float]]] = {}
        self._pairs: dict[tuple[int, int], bool] = {}

    def merge(self, text: bytes, below: float = float("inf")) -> list[bytes]:
        """Merge the leftmost pair of lowest rank again and again, with ranks under ``below`` only."""
        parts = [text[i : i + 1] for i in range(len(text))]
        while len(parts) > 1:
            merged = [self.ranks.get(a + b, below) for a, b in zip(parts, parts[1:])]
            if (lowest := min(merged)) >= below:
                break
            at = merged.index(lowest)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _edge(self, token: int, right: bool) -> list[tuple[bytes, float]]:
        """The parts that form the token's right or left edge while it is built, smallest first.

        Each comes with the rank of the merge that takes it up; nothing takes up the whole token.
        """
        known = self._edges.get((token, right))
        if known is None:
            known, part, taken = [], self.tokens[token], float("inf")
            while True:
                known.append((part, taken))
                if len(part) == 1:
                    break
                taken = self.ranks[part]
                part = self.merge(part, taken)[-1 if right else 0]
            known.reverse()
            self._edges[token, right] = known
        return known

    def adjoin(self, left: int, right: int) -> bool:
        """Whether the two tokens can stand side by side in an encoding.

        They can unless, while both are built, some merge across their border comes first.
        """
        known = self._pairs.get((left, right))
        if known is None:
            ours, theirs, i, j, known = self._edge(left, True), self._edge(right, False), 0, 0, True
            while True:
                (a, a_taken), (b, b_taken) = ours[i], theirs[j]
                across = self.ranks.get(a + b)
                # Of equal merges the leftmost comes first: the left token's own, then the one across.
                if across is not None and across < a_taken and across <= b_taken:
                    known = False
                    break
                if a_taken == b_taken == float("inf"):
                    break
                if a_taken <= b_taken:
                    i += 1
                else:
                    j += 1
            if len(self._pairs) >= REMEMBERED_PAIRS:
                self._pairs.clear()
            self._pairs[left, right] = known
        return known

    def extend(self, text: bytes, last: list[int], end: int) -> None:
        """Append to ``last`` the last token of each prefix of ``text``, up to ``end`` bytes."""
        endings, pairs, adjoin = self.endings.get, self._pairs.get, self.adjoin
        for stop in range(len(last) + 1, end + 1):
            found = []
            for start in range(stop - 1, -1, -1):
                token = endings(text[start:stop])
                if token is None:
                    break
                found.append(token)
            start = stop - len(found)
            while (token := found.pop()) < 0 or start and not (pairs((last[start - 1], token)) or adjoin(last[start - 1], token)):
                start += 1
            last.append(token)

    def trace(self, last: list[int]) -> list[int]:
        """Token ids of the longest prefix, read back from its end."""
        out, end = [], len(last)
        while end:
            out.append(last[end - 1])
            end -= len(self.tokens[out[-1]])
        return out[::-1]


class PrefixEncoding:
    """The encoding of a byte string that can grow and be edited."""

    def __init__(self, vocabulary: Vocabulary, text: bytes = b""):
        self.vocabulary = vocabulary
        self.text = b""
        self.last: list[int] = []  # the last token of each prefix, the shortest prefix first
        self.append(text)

    def append(self, more: bytes) -> None:
        """Add bytes at the end; the stored prefixes stay as they are."""
        self.text += more
        self.vocabulary.extend(self.text, self.last, len(self.text))

    def replace(self, start: int, stop: int, new: bytes) -> int:
        """Put ``new`` in place of bytes ``start`` to ``stop``; return how many prefixes were encoded again."""
        old_tail = self.last[stop:]
        self.text = self.text[:start] + new + self.text[stop:]
        del self.last[start:]
        settled, tail = 0, start + len(new)
        for end in range(start + 1, len(self.text) + 1):
            self.vocabulary.extend(self.text, self.last, end)
            if end > tail:
                settled = settled + 1 if self.last[-1] == old_tail[end - tail - 1] else 0
                if settled >= self.vocabulary.longest:
                    self.last.extend(old_tail[end - tail :])
                    return end - start
        return len(self.text) - start

    def ids(self) -> list[int]:
        return self.vocabulary.trace(self.last)


class _Pieces(dict):
    """Ids of each piece that the split pattern cuts, as little-endian unsigned 32-bit integers."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, piece: str) -> bytes:
        text = piece.encode()
        whole = self.vocabulary.ranks.get(text)
        if whole is None:
            self.vocabulary.extend(text, last := [], len(text))
            ids = self.vocabulary.trace(last)
        else:
            ids = (whole,)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED_PIECES:
                self.clear()
            self[piece] = packed
        return packed


class _Words(dict):
    """Ids of a blank and the word after it, where the split pattern surely cuts around both."""

    def __init__(self, split: Callable[[str], list[str]], pieces: _Pieces):
        super().__init__()
        self.split, self.pieces = split, pieces

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise _Spaces
        packed = b"".join(map(self.pieces.__getitem__, self.split(" " + word)))
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED_PIECES:
                self.clear()
            self[word] = packed
        return packed


class _Spaces(Exception):
    """White space in a row, which the split pattern treats by what follows it."""


class TextCodec:
    """Encodes texts piece by piece and decodes ids."""

    def __init__(self, rank_file: bytes, pattern: str):
        self.vocabulary = Vocabulary(read_ranks(rank_file))
        self.split = regex.compile(pattern).findall
        self.pieces = _Pieces(self.vocabulary)
        self.words = _Words(self.split, self.pieces)

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        first, *words = text.split(" ")
        if first and not first[-1].isspace():
            try:
                return b"".join((self._pieces(first), *map(self.words.__getitem__, words)))
            except _Spaces:
                pass
        return self._pieces(text)

    def _pieces(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self.split(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.vocabulary.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@lru_cache(maxsize=2)
def codec(rank_file: bytes, pattern: str) -> TextCodec:
    """One codec for each Python worker, kept between its tasks."""
    return TextCodec(rank_file, pattern)


def encode_texts(
    documents: DataFrame, rank_file: bytes, pattern: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Each row's id, its token ids (``ids``, little-endian unsigned 32-bit) and the text decoded from them.

    ``rank_file`` is the content of the vocabulary's rank file, which is sent to every executor
    once; ``pattern`` cuts a text into the pieces that are encoded separately. Each row is encoded
    whole; a missing or empty text has no tokens.
    """
    shared = documents.sparkSession.sparkContext.broadcast(rank_file)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(shared.value, pattern)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                ids = [own.encode(text) for text in part.column(1).to_pylist()]
                decoded = [own.decode(packed) for packed in ids]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())], ["doc_id", "ids", "decoded"]
                )

    texts = documents.select(F.col(id_column).alias("doc_id"), whole_text(text_column).alias("_text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(encode, f"doc_id {id_type}, ids binary, decoded binary")
