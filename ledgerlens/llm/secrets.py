"""Secret scanning: keyword prefilter, anchored patterns near hits, checksum validation.

An Aho-Corasick automaton finds every keyword of every whole text in one pass. Only at a keyword
is a pattern tried, anchored there, and tokens that carry their own checksum are kept only when
it holds. Runs of hexadecimal digits have no keyword and are searched directly.

Kinds of spans, in the order in which equal starts are listed:

``assign``   a credential name with an assigned value of 12 or more characters
``access``   ``AKIA`` and capitals or digits, 18 or more characters
``hex``      16 or more lower-case hexadecimal digits
``checked``  a prefixed token whose last six characters are the checksum of the rest
``key``      a private key block, from its first line to its last; if the last line is missing, to
             the end of the encoded lines
"""

from __future__ import annotations

import re
import zlib
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.rows import utf8
from ledgerlens.sources.tables import read_table

NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
CHECKED_PREFIXES = ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_")
KINDS = ("assign", "access", "hex", "checked", "key")
BASE_KINDS = KINDS[:3]

# Texts are matched as bytes read as Latin-1, so only A-Z and a-z pair up when case is ignored.
ASSIGN = re.compile(r"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
                    r"([A-Za-z0-9+/_.=-]+)", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
CHECKED = re.compile(r"(?:gh[pousr]|npm)_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")
KEY = re.compile(r"-----BEGIN (?:[A-Z0-9]+ )*PRIVATE KEY(?: BLOCK)?-----")
KEY_END = re.compile(r"-----END (?:[A-Z0-9]+ )*PRIVATE KEY(?: BLOCK)?-----")
# Lines of a key without an end; they may be quoted, joined by blanks or hold escaped line breaks.
KEY_LINES = re.compile(r"""(?:
    (?:[\s"'>+,;]|\\[nrt])*
    (?:(?:Proc-Type|DEK-Info|Version|Comment|MessageID|Hash|Charset):[^\r\n\\]*
      |[A-Za-z0-9+/]{16,}={0,2}|[A-Za-z0-9+/]+={1,2}(?![A-Za-z0-9+/=]))
    |["'+,;\x20\t]*(?:\r?\n|(?:\\r)?\\n)["'>\x20\t]*            # a shorter line has nothing else on it
    =?[A-Za-z0-9+/]+={0,2}(?=["'+,;\x20\t]*(?:[\r\n\\]|\Z))
    )*""", re.ASCII | re.VERBOSE)

BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
CONTINUATION = bytes(range(0x80, 0xC0))
SPANS = "array<struct<start: long, stop: long, kind: string>>"


@lru_cache(maxsize=1)
def keyword_automaton():
    import ahocorasick

    automaton = ahocorasick.Automaton()
    words = [(w, "assign") for w in NAMES] + [("akia", "access"), ("-----begin ", "key")]
    for word, kind in words + [(p, "checked") for p in CHECKED_PREFIXES]:
        automaton.add_word(word, (len(word), kind))
    automaton.make_automaton()
    return automaton


def token_checksum(body: str) -> str:
    """The CRC-32 of a token's body as six base-62 digits."""
    value, digits = zlib.crc32(body.encode("latin-1")), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits


def key_end(text: str, start: int) -> int:
    """Where the private key ends whose first line ends at ``start``."""
    following = text.find("-----BEGIN ", start)
    end = KEY_END.search(text, start, following if following >= 0 else len(text))
    return end.end() if end else KEY_LINES.match(text, start).end()


def match_at(text: str, start: int, kind: str) -> int:
    """Where a match of ``kind`` that starts at ``start`` ends, and whether it counts.

    Returns 0 without a match, the end of one that counts, or minus the end of one that doesn't:
    it is no secret, but the search goes on behind it.
    """
    pattern = {"assign": ASSIGN, "access": ACCESS, "checked": CHECKED, "key": KEY}[kind]
    found = pattern.match(text, start)
    if not found:
        return 0
    if kind == "key":
        return key_end(text, found.end())
    counts = (kind == "assign" and len(found[1]) >= 12
              or kind == "access" and found.end() - start >= 18
              or kind == "checked" and token_checksum(found[1]) == found[2])
    return found.end() if counts else -found.end()


def byte_spans(data: bytes) -> list[tuple[int, int, str]]:
    """All secrets of one text as byte offsets, by start and kind."""
    text = data.decode("latin-1")
    reached = dict.fromkeys(KINDS, 0)
    spans = [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    for last, (length, kind) in keyword_automaton().iter(data.lower().decode("latin-1")):
        start = last - length + 1
        if start >= reached[kind]:
            stop = match_at(text, start, kind)
            if stop > 0:
                spans.append((start, stop, kind))
            reached[kind] = max(reached[kind], abs(stop))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def character_spans(data: bytes) -> list[tuple[int, int, str]]:
    """The same in code points."""
    spans = byte_spans(data)
    places, before, characters = {}, 0, 0
    for place in sorted({p for span in spans for p in span[:2]}):
        characters += len(data[before:place].translate(None, CONTINUATION))
        places[place], before = characters, place
    return [(places[a], places[b], kind) for a, b, kind in spans]


def span_batches(batches):
    kind_type = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("kind", pa.string())]))
    for batch in batches:
        found = [[dict(zip(("start", "stop", "kind"), s)) for s in character_spans(text)]
                 for text in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind_type)],
                                         ["doc_id", "spans"])


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row the id and all spans of secrets (code points, end exclusive) of its whole text.

    A null or empty text has none; repeated rows and null ids are returned as they come.
    """
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), utf8(text_col).alias("t"))
    return rows.mapInArrow(span_batches, f"doc_id long, spans {SPANS}")


def masked(data: bytes) -> bytes:
    """The text with ``[kind]`` in place of every secret; overlapping spans become one."""
    parts, reached = [], 0
    for start, stop, kind in byte_spans(data):
        if start >= reached:
            parts += [data[reached:start], f"[{kind}]".encode()]
        reached = max(reached, stop)
    return b"".join([*parts, data[reached:]]) if parts else data


def mask_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every secret in the text replaced by its kind; null texts stay null."""
    place = docs.columns.index(text_col)

    def mask_batches(batches):
        for batch in batches:
            texts = batch.column(place).cast(pa.binary()).to_pylist()
            clean = pa.array([None if t is None else masked(t) for t in texts], pa.binary())
            columns = list(batch.columns)
            columns[place] = clean.cast(batch.schema.field(place).type)
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return docs.mapInArrow(mask_batches, docs.schema)


def secret_report(found: DataFrame) -> DataFrame:
    """Counts per kind, a digest of the base kinds' spans and the list of all spans as text."""
    def of(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id", of("assign").alias("n_assign"), of("access").alias("n_access"), of("hex").alias("n_hex"),
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def secret_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in the ``documents`` of a data folder, one row per document."""
    return secret_report(find_secrets(read_table(spark, data_dir, "documents")))
