"""Pack token sequences of fixed length with as little padding as possible."""

from __future__ import annotations

import json
import os
import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roomrates.llm.common import stored, whole_text
from roomrates.llm.configurations import pack_lengths

# Distinct words, and distinct pieces of words, whose ids a task remembers; beyond that it starts anew.
REMEMBERED_WORDS = 1_000_000
REMEMBERED_PIECES = 500_000
TEXTS_AT_A_TIME = 1000
# Pieces that the tokenizer gets as one text.
PIECES_PER_TEXT = 100
# Words with a character other than visible ones up to the Latin letters. Those have had one lower case
# and one composed form since long ago, so Python and the tokenizer agree on them.
WITH_ODD_LETTER = regex.compile(r"[^\n]*[^\n\x21-\x7E\xA1-\xAC\xAE-\u024F][^\n]*")
# Stands for a line end among ids; no vocabulary is as large.
LINE_END = b"\xff\xff\xff\xff"



class WordTokenizer:
    """Ids of whole texts by a lower-casing tokenizer that drops white space and marks the ends of pieces.

    Each distinct word is looked up once. It is cut into pieces as the tokenizer cuts it, so words
    that differ in case or in signs around them share their pieces, and only new pieces are encoded.
    """

    def __init__(self, definition: str):
        # Tasks already keep all cores busy.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        parts = json.loads(definition)
        cut = next(part["pattern"]["Regex"] for part in parts["pre_tokenizer"]["pretokenizers"] if part["type"] == "Split")
        self.cut = regex.compile(cut + r"|\n")
        ends = parts["model"]["end_of_word_suffix"]
        self.ends_piece = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        self.ends_piece[[number for token, number in self.tokenizer.get_vocab(False).items() if token.endswith(ends)]] = True

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn_words([word for word in distinct if word not in self.words])
        # Arrow puts the ids of all words one after the other.
        ids = pa.array(map(self.words.__getitem__, distinct), pa.large_binary()).take(words.indices)
        _, offsets, joined = ids.buffers()
        word_ends = np.frombuffer(offsets, np.int64)[: len(ids) + 1]
        text_ends = word_ends[split.offsets.to_numpy() - split.offsets[0].as_py()].tolist()
        joined = joined.to_pybytes() if joined else b""
        return [joined[start:end] for start, end in zip(text_ends, text_ends[1:])]

    def _learn_words(self, words: list[str]) -> None:
        odd = set(WITH_ODD_LETTER.findall("\n".join(words)))
        if odd:
            words = [word for word in words if word not in odd]
            self.words.update(zip(odd, self._encode(list(odd))))
        # An empty text may count as an empty word.
        self.words[""] = b""
        words = [word for word in words if word]
        if not words:
            return
        # One pass cuts all words; line ends keep them apart, and so does their id.
        pieces = self.cut.findall("\n".join(words).lower())
        if len(self.pieces) > REMEMBERED_PIECES:
            self.pieces = {}
        self.pieces["\n"] = LINE_END
        self._learn_pieces(list(set(pieces).difference(self.pieces)))
        ids = b"".join(map(self.pieces.__getitem__, pieces))
        ends = 4 * np.flatnonzero(np.frombuffer(ids, "<u4") == np.frombuffer(LINE_END, "<u4"))
        starts, ends = [0, *(ends + 4).tolist()], [*ends.tolist(), len(ids)]
        self.words.update(zip(words, map(ids.__getitem__, map(slice, starts, ends))))

    def _learn_pieces(self, pieces: list[str]) -> None:
        texts = [" ".join(pieces[at : at + PIECES_PER_TEXT]) for at in range(0, len(pieces), PIECES_PER_TEXT)]
        ids = b"".join(self._encode(texts))
        ends = (4 * (np.flatnonzero(self.ends_piece[np.frombuffer(ids, "<u4")]) + 1)).tolist()
        if len(ends) == len(pieces):
            self.pieces.update(zip(pieces, map(ids.__getitem__, map(slice, [0, *ends], ends))))
        else:  # a piece without ids of its own leaves no end
            self.pieces.update(zip(pieces, self._encode(pieces)))

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [struct.pack(f"<{len(each.ids)}I", *each.ids) for each in found]


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer for each Python worker, kept between its tasks."""
    return WordTokenizer(definition)


def token_pieces(
    documents: DataFrame,
    definition: str,
    end_id: int = 1,
    capacity: int = 4096,
    with_ids: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Each document's tokens and an end token, cut into pieces of at most ``capacity`` tokens.

    ``definition`` is the content of the tokenizer's JSON file. Returns ``doc_id``, ``piece``
    (from 0), ``start``, ``length``, ``ids_crc32`` and, if asked for, ``ids``. Only documents
    longer than ``capacity`` have more than one piece. A missing or empty text is its end token.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)
    end = struct.pack("<I", end_id)
    width = 4 * capacity

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _tokenizer(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_A_TIME):
                part = batch.slice(start, TEXTS_AT_A_TIME)
                rows, pieces = [], []
                for row, ids in enumerate(own.encode(part.column(1))):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), width)):
                        rows.append((row, piece, at // 4))
                        pieces.append(ids[at : at + width])
                row, piece, at = zip(*rows)
                columns = {
                    "doc_id": part.column(0).take(pa.array(row)),
                    "piece": pa.array(piece, pa.int32()),
                    "start": pa.array(at, pa.int64()),
                    "length": pa.array([len(ids) // 4 for ids in pieces], pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(ids) for ids in pieces], pa.int64()),
                }
                yield pa.RecordBatch.from_pydict(columns | ({"ids": pa.array(pieces, pa.binary())} if with_ids else {}))

    texts = documents.select(F.col(id_column).alias("doc_id"), whole_text(text_column).alias("_text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return texts.mapInArrow(cut, columns)


def _places(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Where the pieces go, counted through from the shortest to the longest.

    Each row stands for a run of pieces of one length: ``each`` of them lie side by side from
    ``offset`` on, in every sequence from ``sequence`` on.
    """
    rows, sequence = [], 0
    for configuration, times in pack_lengths(counts, capacity):
        offset = 0
        for length, each in configuration.items():
            rows.append((length, each * times, each, sequence, offset))
            offset += length * each
        sequence += times
    places = pd.DataFrame(rows, columns=["length", "pieces", "each", "sequence", "offset"], dtype="int64")
    places = places.sort_values("length", kind="stable", ignore_index=True)
    places["first"] = places["pieces"].cumsum() - places["pieces"]
    return places


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Give each piece a ``sequence_id`` and an ``offset`` in it, using as few sequences as it can.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``); its columns stay. The
    driver sees only the histogram of lengths, at most ``capacity`` rows, and sends back the places
    for each length. Pieces are numbered within their length in hashed groups, so a length that
    most pieces share is numbered by many tasks.
    """
    spark = pieces.sparkSession
    histogram = pieces.groupBy("length").count().collect()
    places = _places({row["length"]: row["count"] for row in histogram}, capacity)
    first_of_length = places.groupby("length")["first"].min()
    shared = spark.sparkContext.broadcast((places, first_of_length))

    groups = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    keyed = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    earlier = Window.partitionBy("length").orderBy("_group")
    starts = (
        keyed.groupBy("length", "_group")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select("length", "_group", (F.sum("_rows").over(earlier) - F.col("_rows")).alias("_before"))
    )
    within = Window.partitionBy("length", "_group").orderBy("doc_id", "piece")
    numbered = keyed.withColumn("_rank", F.row_number().over(within)).join(starts, ["length", "_group"])
    numbered = numbered.withColumn("_rank", F.col("_before") + F.col("_rank") - 1).select(*pieces.columns, "_rank")

    def place(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        where, firsts = shared.value
        columns = {name: where[name].to_numpy() for name in where}
        for rows in batches:
            ordinal = firsts.reindex(rows["length"]).to_numpy() + rows.pop("_rank").to_numpy()
            at = np.searchsorted(columns["first"], ordinal, side="right") - 1
            turn, side = np.divmod(ordinal - columns["first"][at], columns["each"][at])
            rows["sequence_id"] = columns["sequence"][at] + turn
            rows["offset"] = columns["offset"][at] + side * rows["length"].to_numpy()
            yield rows

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return numbered.mapInPandas(place, f"{fields}, sequence_id long, offset long")


def pack_documents(documents: DataFrame, definition: str, end_id: int = 1, capacity: int = 4096) -> DataFrame:
    """Tokenise, cut and pack whole documents; one row per piece.

    Rows that repeat an id are packed one by one.
    """
    return pack(stored(token_pieces(documents, definition, end_id, capacity), "token-pieces"), capacity)
