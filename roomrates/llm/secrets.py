"""Credentials in texts: fixed patterns, and what a trained tagger finds beside them."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomrates.llm.common import stored, whole_text
from roomrates.llm.secret_tagger import BEGIN, INSIDE, TOKEN, SecretTagger, file_kind, fit

# Documents whose secrets the tagger learns from, chosen by a hash of their id, and the token
# windows kept of them, at most.
SAMPLE = 20_000
WINDOWS = 900
REACH_CHARACTERS = 40  # on either side of a window's middle

# Words that name a credential, signs between the name and its value, and alphabets that credentials
# are written in. Examples are made of them, so that the tagger knows more credentials than the
# documents happen to hold.
CUES = ("password", "passwd", "pwd", "secret", "token", "apikey", "api_key", "bearer", "credential", "auth", "key", "login")
LINKS = ((), ("=",), (":",), ("is",), ("->",), (">",), ('="',), ('":', '"'), ("(",), (",",))
ALPHABETS = (
    string.hexdigits.lower(),
    string.ascii_letters + string.digits,
    string.ascii_uppercase + string.digits,
    string.ascii_letters + string.digits + "+/_-",
)
LONG_NUMBER = re.compile(r"\d{5,}")

# Kinds in the order in which spans with the same start are listed. An assignment's value has 12
# characters or more, an access key 18, a hexadecimal run 16.
KINDS = ("assign", "access", "hex", "tagged")
ASSIGN = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")

# Whether a pattern can match at all is found much faster than the match itself.
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
HEX_DIGITS = bytes(1 if chr(byte) in "0123456789abcdef" else 0 for byte in range(256))
HEX_RUN = bytes([1]) * 16

Span = tuple[int, int, int]  # start, number of the kind, end


def _matches(text: str) -> Iterator[tuple[int, re.Match]]:
    """Every match of the fixed patterns with the number of its kind."""
    small = text.lower()
    if any(name in small for name in NAMES):
        yield from ((0, m) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12)
    if "AKIA" in text:
        yield from ((1, m) for m in ACCESS.finditer(text))
    if HEX_RUN in text.encode().translate(HEX_DIGITS):
        yield from ((2, m) for m in HEX.finditer(text))


def pattern_spans(text: str) -> list[Span]:
    """What the fixed patterns find: leftmost matches that don't overlap others of their kind."""
    return sorted((match.start(), kind, match.end()) for kind, match in _matches(text))


def tagged_spans(text: str, tagger: SecretTagger, known: list[Span]) -> list[Span]:
    """Spans that the tagger adds; those that touch a known one are left out."""
    tags = tagger.tag(tagger.encode(tokens := TOKEN.findall(text)), file_kind(text))
    if not tags.any():
        return []
    found: list[list[int]] = []
    before = 0
    for match, tag in zip(TOKEN.finditer(text), tags.tolist()):
        if tag == BEGIN or tag == INSIDE and before not in (BEGIN, INSIDE):
            found.append([match.start(), match.end()])
        elif tag == INSIDE:
            found[-1][1] = match.end()
        before = tag
    return [(start, 3, end) for start, end in found if all(end <= a or start >= b for a, _, b in known)]


def masked(text: str, spans: list[Span], mask: str = "[secret]") -> str:
    """The text with every span, or overlapping spans together, replaced by a mask."""
    out, done = [], 0
    for start, _, end in sorted(spans):
        if start >= done:
            out += [text[done:start], mask]
        done = max(done, end)
    return "".join([*out, text[done:]])


def _learnable(text: str) -> list[tuple[int, int]]:
    """Secret values that the patterns find. Long numbers match as hexadecimal, but are no secrets."""
    spans = [match.span(2 if kind == 0 else 0) for kind, match in _matches(text)]
    spans = [(start, end) for start, end in spans if not text[start:end].isdigit() and not text[start:end].isalpha()]
    return sorted(spans)


def _window(text: str, middle: int, secret: list[tuple[int, int]], kind: int) -> tuple[bool, list[str], list[int], int]:
    """The tokens around a position and their tags."""
    start = max(0, middle - REACH_CHARACTERS)
    tokens, tags = [], []
    for match in TOKEN.finditer(text, start, middle + REACH_CHARACTERS):
        inside = any(match.start() < end and match.end() > begin for begin, end in secret)
        inside = inside and any(map(str.isalnum, match[0]))
        tokens.append(match[0])
        tags.append((INSIDE if tags and tags[-1] else BEGIN) if inside else 0)
    return any(tags), tokens, tags, kind


def _windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Token windows around secrets that the patterns find, and around other places of each text."""
    for batch in batches:
        rows = []
        for number, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            secret, kind = _learnable(text), file_kind(text)
            digits = [m.start() for m in LONG_NUMBER.finditer(text)][:3]  # what is taken for a secret most easily
            for middle in [len(text) // 2, *digits, *(start for start, _ in secret)]:
                rows.append((number, *_window(text, middle, secret, kind)))
        if rows:
            kinds = pa.int64(), pa.bool_(), pa.list_(pa.string()), pa.list_(pa.int32()), pa.int32()
            names = ["hash", "secret", "tokens", "tags", "kind"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def _made_value(rng: random.Random) -> str:
    """A random credential with at least one digit."""
    value = "".join(rng.choices(rng.choice(ALPHABETS), k=rng.choice((16, 20, 24, 32, 40))))
    at = rng.randrange(1, len(value))
    return value[:at] + rng.choice(string.digits) + value[at + 1 :]


def _planted(tokens: list[str], rng: random.Random) -> Iterator[tuple[list[str], list[int]]]:
    """Ordinary tokens with a made credential among them, and with an ordinary token named like one."""
    at = rng.randrange(len(tokens) + 1)
    # Half of the credentials have no name that is known, only their own shape.
    name = (rng.choice(CUES), *rng.choice(LINKS)) if rng.random() < 0.5 else ()
    for value, tag in ((_made_value(rng), BEGIN), (rng.choice(tokens), 0)):
        added = [*name, value]
        yield tokens[:at] + added + tokens[at:], [0] * (at + len(name)) + [tag] + [0] * (len(tokens) - at)


def _varied(tokens: list[str], tags: list[int], rng: random.Random) -> tuple[list[str], list[int]]:
    """The same window with its secrets drawn anew, another word naming them and fewer signs around."""
    out = []
    for token, tag in zip(tokens, tags):
        if tag:
            token = _made_value(rng)
        elif token.lower() in CUES:
            token = rng.choice(CUES)
        elif not token[0].isalnum() and rng.random() < 0.6:
            continue
        out.append((token, tag))
    return [token for token, _ in out], [tag for _, tag in out]


def fit_tagger(documents: DataFrame, sample: int = SAMPLE, windows: int = WINDOWS) -> SecretTagger:
    """Fit the tagger on at most ``sample`` documents and ``windows`` runs of tokens in them.

    Examples are what the patterns find, the same with other names and values, and made credentials
    put among ordinary words. Up to three long numbers of each document serve as counterexamples.
    """
    number = F.xxhash64(F.col("doc_id").cast("string"))
    chosen = documents.select(number.alias("_hash")).where("_hash is not null").orderBy("_hash").limit(sample)
    texts = documents.select(number.alias("_hash"), whole_text("text").alias("_text"))
    texts = texts.join(F.broadcast(chosen.distinct()), "_hash")
    found = stored(texts.mapInArrow(_windows, "hash long, secret boolean, tokens array<string>, tags array<int>, kind int"), "token-windows")
    order = [F.desc("secret"), F.col("hash"), F.col("tokens")]
    half = [found.where(only).orderBy(*order).limit(windows // 2) for only in ("secret", "not secret")]
    rows = [(row["tokens"], row["tags"], row["kind"]) for row in half[0].unionAll(half[1]).collect()]
    rng = random.Random(0)
    varied = [(*_varied(tokens, tags, rng), kind) for tokens, tags, kind in rows if any(tags)]
    ordinary = [(tokens, kind) for tokens, tags, kind in rows if tokens and not any(tags)]
    return fit(rows + varied + [(*made, kind) for tokens, kind in ordinary for made in _planted(tokens, rng)])


def _scan(batches: Iterable[pa.RecordBatch], shared, with_text: bool) -> Iterator[pa.RecordBatch]:
    tagger = shared.value
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    for batch in batches:
        for first in range(0, batch.num_rows, 1000):
            part = batch.slice(first, 1000)
            texts, found = part.column(1).to_pylist(), []
            for text in texts:
                known = pattern_spans(text)
                found.append(sorted(known + tagged_spans(text, tagger, known)))
            listed = [[{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in spans] for spans in found]
            columns = {"doc_id": part.column(0), "spans": pa.array(listed, pa.list_(span))}
            if with_text:
                columns["text"] = pa.array([masked(*pair) for pair in zip(texts, found)], pa.string())
            yield pa.RecordBatch.from_pydict(columns)


def find_secrets(
    documents: DataFrame,
    tagger: SecretTagger,
    with_text: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end) of each whole text, sorted by start and kind.

    Positions count characters, the end is exclusive. Kinds ``assign``, ``access`` and ``hex``
    come from fixed patterns and always stay; ``tagged`` spans are the tagger's. ``with_text`` adds
    ``text`` with the spans masked. A missing or empty text has no spans.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tagger)
    texts = documents.select(F.col(id_column).alias("doc_id"), whole_text(text_column).alias("_text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {id_type}, spans array<struct<kind:string,start:int,end:int>>" + ", text string" * with_text
    return texts.mapInArrow(partial(_scan, shared=shared, with_text=with_text), columns)


def mask_secrets(documents: DataFrame, tagger: SecretTagger, text_column: str = "text") -> DataFrame:
    """The rows with all their columns, and every secret in the text masked; a missing text stays missing."""
    shared = documents.sparkSession.sparkContext.broadcast(tagger)
    at = documents.columns.index(text_column)

    def mask(text: str | None) -> str | None:
        if not text:
            return text
        known = pattern_spans(text)
        return masked(text, known + tagged_spans(text, shared.value, known))

    def replace(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                texts = pa.array([mask(text) for text in part.column(at).to_pylist()], part.schema.field(at).type)
                yield part.set_column(at, part.schema.field(at), texts)

    return documents.mapInArrow(replace, documents.schema)
