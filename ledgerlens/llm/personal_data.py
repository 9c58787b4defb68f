"""Personal data in texts: fixed patterns, and a learned tagger for other ways of writing it.

E-mail addresses, network addresses, card numbers and phone numbers in their usual form are found by
patterns. People also write ``anna (at) example.org`` or ``(017) 555-7713``. A character-level tagger
finds these: it is trained on passages of the corpus itself, with the spans that the patterns find and with
made-up data in many notations, and its finds are checked: each stands alone and has what its kind must have.

Every kind holds a digit, an @ or a bracketed "at". The tagger reads all stretches around these; no
other text can hold a span.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from ipaddress import AddressValueError, IPv6Address

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.rows import utf8
from ledgerlens.llm.span_tagger import MARGIN, WINDOW, Tagger, character_numbers
from ledgerlens.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
#: Spans of the tagger have kinds of their own and follow the others.
ALL_KINDS = KINDS + tuple(f"other_{k}" for k in KINDS)

LOCAL_PART = bytes(c if chr(c).isascii() and (chr(c).isalnum() or chr(c) in "._%+-") else 32 for c in range(256))
DOMAIN = re.compile(rb"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match always starts where a stretch of digits starts, so no digit is read twice.
IP = re.compile(rb"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(rb"[0-9](?:[\x20-]?+[0-9])++")
PHONE = re.compile(rb"\+[0-9][\x20().0-9-]+[0-9]")
TRIGGER = re.compile(rb"[0-9@]+|[(\[{]\x20?at\x20?[)\]}]", re.IGNORECASE)
ANY_EMAIL = re.compile(r"[\w.%+-]+\s?(?:@|[(\[{]\s?at\s?[)\]}])\s?[\w-]+(?:\s?(?:\.|[(\[{]\s?dot\s?[)\]}])\s?[\w-]+)+", re.IGNORECASE)

#: Notations of the made-up training data: # is a digit, * a hexadecimal digit, ~ a word of letters.
NOTATIONS = {
    "email": ["~.##@~#.~.com", "~@~.org", "~.~@~.net", "~ (at) ~.org", "~.~ [at] ~.com", "~(at)~.~.net", "~ @ ~.com",
              "~ [at] ~ [dot] org", "~_## {at} ~.com"],
    "ip": ["##.###.##.#", "###.##.###.##", "#.#.#.#", "****:****:****:****:****:****:****:****", "****:***::**:****", "****::****:*"],
    "card": ["####.####.####.####", "################", "#### #### #### ####", "####-####-####-####", "#### ###### #####",
             "####/####/####/####", "##############"],
    "phone": ["+# (###) ###-####", "(###) ###-####", "###-###-####", "###.###.####", "1-###-###-####", "0## ### ## ## ##",
              "00## ### #######", "(0##) #### ####", "+## ### ### ####", "0###/### ## ##"],
}
#: Notations of other numbers, which are no personal data.
HARMLESS = ["####-##-##", "##:##:##", "##.##.####", "#,###,###.##", "### - ###", "#.#.#", "v#.##.#", "################.#", "********************",
            "§ ### (#)", "####/##", "## ## ##", "#####", "@~", "@~_##", "(###)", "#-#-#", "ISBN ###-#-###-#####-#", "#.###.###.###"]


# ---- Patterns --------------------------------------------------------------------------------

def digits_of(data: bytes) -> bytes:
    return bytes(c for c in data if 48 <= c < 58)


def passes_luhn(digits: bytes) -> bool:
    """The checksum of card numbers: every second digit from the right counts twice."""
    own = [c - 48 for c in reversed(digits)]
    return sum(own[::2] + [2 * d - 9 * (d > 4) for d in own[1::2]]) % 10 == 0


def is_card(data: bytes) -> bool:
    return len(data) < 64 and 14 <= len(digits := digits_of(data)) <= 19 and passes_luhn(digits)


def email_spans(data: bytes) -> Iterator[tuple[int, int]]:
    """At each @ the address reaches back as far as its characters go; no text is read twice."""
    at, reached = data.find(b"@"), 0
    local = data.translate(LOCAL_PART) if at >= 0 else b""
    while at >= 0:
        start, domain = local.rfind(b" ", reached, at) + 1 or reached, DOMAIN.match(data, at + 1)
        if domain and start < at:
            yield start, domain.end()
        # What a domain has taken is no part of the next address.
        reached = domain.end() if domain and start < at else at + 1
        at = data.find(b"@", reached)


def pattern_spans(data: bytes) -> list[tuple[int, int, str]]:
    """The spans of the fixed patterns, as byte offsets."""
    found = [(a, b, "email") for a, b in email_spans(data)]
    found += [(m.start(), m.end(), "ip") for m in IP.finditer(data)
              if all(len(part := p.lstrip(b"0")) <= 3 and int(part or 0) <= 255 for p in m[0].split(b"."))]
    found += [(m.start(), m.end(), "card") for m in CARD.finditer(data) if is_card(m[0])]
    found += [(m.start(), m.end(), "phone") for m in PHONE.finditer(data) if 10 <= len(digits_of(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def in_characters(data: bytes, places: set[int]) -> dict[int, int]:
    """Byte offsets as numbers of code points."""
    found, before, characters = {}, 0, 0
    for place in sorted(places):
        raw = np.frombuffer(data, np.uint8, place - before, before)
        characters += int(np.count_nonzero((raw & 0xC0) != 0x80))
        found[place], before = characters, place
    return found


# ---- Training --------------------------------------------------------------------------------

def made_up(notation: str, rng: np.random.Generator) -> str:
    fill = {"#": lambda: str(rng.integers(10)), "*": lambda: "0123456789abcdef"[rng.integers(16)],
            "~": lambda: "".join(chr(97 + c) for c in rng.integers(0, 26, rng.integers(2, 10)))}
    return "".join(fill[c]() if c in fill else c for c in notation)


def labelled_windows(passages: list[str], examples: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows of character numbers and a label per character: 0, or 1 and more for the kinds.

    The windows come from the passages. The patterns label what is in them, and most get made-up
    personal data or a harmless number put between two words.
    """
    rng = np.random.default_rng(seed)
    windows, labels = np.zeros((examples, WINDOW), np.uint8), np.zeros((examples, WINDOW), np.int64)
    for row in range(examples):
        text = passages[rng.integers(len(passages))] if passages else ""
        spans, chance = [], rng.random()
        if chance < 0.8:
            kind = KINDS[rng.integers(len(KINDS))] if chance < 0.55 else None
            notations = NOTATIONS[kind] if kind else HARMLESS
            own = made_up(notations[rng.integers(len(notations))], rng)
            gaps = [m.start() for m in re.finditer(r"\s", text)] or [len(text)]
            gap = gaps[rng.integers(len(gaps))]
            before = text[:gap] + " " * (gap > 0)
            spans = [(len(before), len(before) + len(own), kind)] if kind else []
            text = f"{before}{own}{rng.choice(['', '', ',', '.', ')', ';'])}{text[gap:]}"
        data = text.encode("utf-8", "replace")
        if chance >= 0.8:
            found = pattern_spans(data)
            at = in_characters(data, {p for s in found for p in s[:2]})
            spans = [(at[a], at[b], kind) for a, b, kind in found]
        numbers = character_numbers(data)
        marks = np.zeros(len(numbers), np.int64)
        for start, stop, kind in spans:
            marks[start:stop] = 1 + KINDS.index(kind)
        middle = spans[0][0] if spans else len(numbers) // 2
        first = int(np.clip(middle - rng.integers(0, WINDOW - 8), 0, max(0, len(numbers) - WINDOW)))
        part = numbers[first:first + WINDOW]
        shift = rng.integers(0, WINDOW - len(part) + 1)
        windows[row, shift:shift + len(part)] = part
        labels[row, shift:shift + len(part)] = marks[first:first + WINDOW]
    return windows, labels


def passage_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text around the first place of each whole text that may hold personal data, or around its middle."""
    for batch in batches:
        found = []
        for text in batch.column(0):
            data = text.as_py()
            hit = TRIGGER.search(data)
            place = hit.start() if hit else len(data) // 2
            found.append(data[max(0, place - 2 * WINDOW):place + 2 * WINDOW].decode("utf-8", "ignore"))
        yield pa.RecordBatch.from_arrays([pa.array(found)], ["passage"])


def train_tagger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", passages: int = 4_000, examples: int = 12_000,
                 rounds: int = 300) -> Tagger:
    """A tagger trained on ``examples`` windows from ``passages`` passages of the corpus, at most.

    The passages are from the documents whose ids have the smallest hashes, so the same corpus gives the same
    model. They are few enough for one task, which trains the model and returns its weights.
    """
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample = [text for batch in batches for text in batch.column(0).to_pylist()]
        model = Tagger(1 + len(KINDS)).fit(*labelled_windows(sample, examples, seed=3), rounds=rounds)
        yield pa.RecordBatch.from_arrays([pa.array([w.tobytes() for w in model.weights], pa.binary())], ["weights"])

    # Only the lowest hashes, a few times as many as are needed, are read and sorted.
    share = min(1.0, 4 * passages / max(docs.count(), 1))
    chosen = F.pmod(F.xxhash64(F.col(f"`{id_col}`")), F.lit(1 << 32)) < int(share * (1 << 32))
    rows = docs.where(chosen).select(utf8(text_col).alias("t")).where("length(t) > 0").mapInArrow(passage_batches, "passage string")
    sample = rows.orderBy(F.xxhash64("passage"), "passage").limit(passages).coalesce(1)
    tagger = Tagger(1 + len(KINDS))
    trained = [r.weights for r in sample.mapInArrow(train, "weights binary").collect()]
    tagger.weights = [np.frombuffer(own, np.float32).reshape(w.shape) for own, w in zip(trained, tagger.weights)] or tagger.weights
    return tagger


# ---- Search ----------------------------------------------------------------------------------

def stretches(data: bytes) -> list[tuple[int, int]]:
    """Parts of the text (in bytes) that may hold personal data, with their context."""
    found: list[list[int]] = []
    for hit in TRIGGER.finditer(data):
        start, stop = max(0, hit.start() - WINDOW), min(len(data), hit.end() + WINDOW)
        if found and start <= found[-1][1]:
            found[-1][1] = stop
        else:
            found.append([start, stop])
    # Parts start and end at characters.
    for part in found:
        while part[0] and data[part[0]] & 0xC0 == 0x80:
            part[0] -= 1
        while part[1] < len(data) and data[part[1]] & 0xC0 == 0x80:
            part[1] += 1
    return [tuple(part) for part in found]


def confirmed(kind: str, text: str) -> bool:
    """Whether a find of the tagger has what its kind must have."""
    digits = digits_of(text.encode())
    if kind == "email":
        return bool(ANY_EMAIL.fullmatch(text))
    if kind == "card":
        return is_card(text.encode())
    if kind == "phone":
        return 10 <= len(digits) <= 15 and len(re.findall(r"[^0-9]+", text.strip("("))) >= 2 and not re.search(r"[^0-9()+./\s-]", text)
    try:
        return text.count(":") > 1 and bool(IPv6Address(text))
    except AddressValueError:
        return False


def found_spans(texts: list[bytes], tagger: Tagger) -> list[list[tuple[int, int, str]]]:
    """All spans of each text in code points, by start and kind."""
    parts = [(k, start, stop) for k, data in enumerate(texts) for start, stop in stretches(data)]
    learned: dict[int, list] = {}
    for (k, start, stop), labels in zip(parts, tagger.tag([character_numbers(texts[k][a:b]) for k, a, b in parts])):
        edges = np.flatnonzero(np.diff(labels, prepend=0, append=0))
        edges = [(a, b) for a, b in zip(edges, edges[1:]) if labels[a]]
        if edges:
            part = texts[k][start:stop].decode("utf-8", "replace")
            for a, b in edges:
                own, kind = part[a:b], KINDS[labels[a] - 1]
                a, b = a + len(own) - len(own.lstrip()), b - len(own) + len(own.rstrip())
                alone = not (part[:a][-1:].isalnum() or part[b:][:1].isalnum())
                if alone and confirmed(kind, own.strip()):
                    learned.setdefault(k, []).append((start, int(a), int(b), f"other_{kind}"))
    found = []
    for k, data in enumerate(texts):
        base, more = pattern_spans(data), learned.get(k, [])
        at = in_characters(data, {p for s in base for p in s[:2]} | {s[0] for s in more})
        spans = [(at[a], at[b], kind) for a, b, kind in base]
        # A find that a pattern has covered in part is the pattern's.
        more = [(at[s] + a, at[s] + b, kind) for s, a, b, kind in more]
        more = [m for m in more if not any(m[0] < b and a < m[1] for a, b, _ in spans)]
        found.append(sorted(spans + more, key=lambda s: (s[0], ALL_KINDS.index(s[2]))))
    return found


def find_personal_data(docs: DataFrame, tagger: Tagger, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row doc_id and all spans (code points, end exclusive) of personal data in its whole text.

    Kinds are email, ip, card and phone for the fixed patterns, and the same after ``other_`` for what
    only the tagger finds. A null or empty text has no spans; repeated rows and null ids are returned as they come.
    """
    span_type = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("kind", pa.string())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1_000):
                part = batch.slice(first, 1_000)
                spans = [[dict(zip(("start", "stop", "kind"), s)) for s in own]
                         for own in found_spans(part.column(1).to_pylist(), tagger)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(spans, span_type)], ["doc_id", "spans"])

    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), utf8(text_col).alias("t"))
    return rows.mapInArrow(search, "doc_id long, spans array<struct<start: long, stop: long, kind: string>>")


def personal_data_report(found: DataFrame) -> DataFrame:
    """Counts of the fixed patterns' spans, their digest, and the list of all spans as text."""
    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def number(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*KINDS))
    return found.select("doc_id", *map(number, KINDS), F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in the ``documents`` of a data folder, one row per document."""
    docs = read_table(spark, data_dir, "documents")
    return personal_data_report(find_personal_data(docs, train_tagger(docs)))
