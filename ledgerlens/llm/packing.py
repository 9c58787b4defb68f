"""Best-fit packing of documents into training sequences of several permitted lengths.

Every task packs the documents it reads, in windows of a bounded number of tokens, so packing
needs no shuffle and a task's memory doesn't grow with its input. In a window, pieces are placed
from the longest to the shortest into the open sequence with the least room that still holds
them. When none does, a new one is opened in the length whose cost per token is least, judging
by how well the pieces still to come would fill it. In the end each sequence shrinks to the
shortest permitted length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.rows import utf8
from ledgerlens.llm.tokens import encode, end_of_text, read_ranks
from ledgerlens.sources.tables import read_table

LENGTHS = (256, 512, 1024, 2048, 4096)
#: The length at which attention costs as much as all other work on a sequence.
EVEN_LENGTH = 8192
#: Tokens that are packed together.
WINDOW_TOKENS = 4_000_000

SEQUENCES = pa.schema([
    ("capacity", pa.int32()), ("n_tokens", pa.int32()), ("token_ids", pa.list_(pa.int32())),
    ("doc_ids", pa.list_(pa.int64())), ("starts", pa.list_(pa.int32())),
    ("offsets", pa.list_(pa.int64()))])


def cost(length: int, even_length: int) -> float:
    """Training cost of one sequence: a linear part and attention's square."""
    return length * (1 + length / even_length)


def cheapest_length(first: int, negated: Sequence[int], after: int, lengths: Sequence[int],
                    even_length: int) -> int:
    """The permitted length with the least cost per token for a sequence that starts with a piece.

    ``negated[after:]`` are the lengths of the pieces still to be placed, longest first, as
    negative numbers; the longest that fit are taken to estimate how full the sequence gets.
    """
    best, least = lengths[-1], float("inf")
    for length in lengths:
        if length < first:
            continue
        room, place = length - first, after
        for _ in range(8):
            place = bisect_left(negated, -room, place)
            if not room or place == len(negated):
                break
            room += negated[place]
            place += 1
        price = cost(length, even_length) / (length - room)
        if price < least:
            best, least = length, price
    return best


def pack(sizes: Sequence[int], lengths: Sequence[int] = LENGTHS,
         even_length: int = EVEN_LENGTH) -> list[tuple[int, list[int]]]:
    """Pack pieces of the given sizes, none above the largest length.

    Returns each sequence's final length and its pieces by position in ``sizes``. Equal sizes are
    placed in their given order.
    """
    lengths = sorted(lengths)
    order = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    negated = [-sizes[i] for i in order]
    contents: list[list[int]] = []
    rooms: list[tuple[int, int]] = []  # of the open sequences, least room first
    for place, piece in enumerate(order):
        size = sizes[piece]
        fit = bisect_left(rooms, (size, -1))
        if fit < len(rooms):
            room, sequence = rooms.pop(fit)
        else:
            room = cheapest_length(size, negated, place + 1, lengths, even_length)
            sequence = len(contents)
            contents.append([])
        contents[sequence].append(piece)
        if room > size:
            insort(rooms, (room - size, sequence))
    return [(lengths[bisect_left(lengths, sum(sizes[i] for i in pieces))], pieces)
            for pieces in contents]


def packed_batches(batches: Iterator[pa.RecordBatch], ranks: bytes, lengths: Sequence[int],
                   even_length: int, window_tokens: int) -> Iterator[pa.RecordBatch]:
    stop_id, longest = end_of_text(ranks), max(lengths)
    pieces: list[tuple[int | None, int, np.ndarray]] = []
    held = 0

    def packed() -> Iterator[pa.RecordBatch]:
        done = pack([len(p[2]) for p in pieces], lengths, even_length)
        for first in range(0, len(done), 1000):
            rows = []
            for capacity, members in done[first:first + 1000]:
                parts = [pieces[i] for i in members]
                starts = np.cumsum([0] + [len(p[2]) for p in parts])
                rows.append({"capacity": capacity, "n_tokens": int(starts[-1]),
                             "token_ids": np.concatenate([p[2] for p in parts]),
                             "doc_ids": [p[0] for p in parts], "starts": starts[:-1],
                             "offsets": [p[1] for p in parts]})
            yield pa.RecordBatch.from_pylist(rows, SEQUENCES)

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = np.array([*encode(text.as_py(), ranks), stop_id], np.int32)
            for offset in range(0, len(ids), longest):
                pieces.append((doc_id, offset, ids[offset:offset + longest]))
            held += len(ids)
            if held >= window_tokens:
                yield from packed()
                pieces, held = [], 0
    if pieces:
        yield from packed()


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   lengths: Sequence[int] = LENGTHS, even_length: int = EVEN_LENGTH,
                   window_tokens: int = WINDOW_TOKENS, rank_file: str | None = None) -> DataFrame:
    """One row per training sequence.

    Columns: the sequence's permitted length (``capacity``), its tokens, and for each document
    piece in it the document's id, where the piece starts in the sequence and which token of the
    document it starts with. Every document ends with the end-of-text id, so a null or empty text
    is a piece of one token; a document longer than the largest length continues in further
    pieces. Repeated rows and null ids are packed as they come.
    """
    ranks = read_ranks(rank_file)
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), utf8(text_col).alias("t"))
    return rows.mapInArrow(
        lambda batches: packed_batches(batches, ranks, lengths, even_length, window_tokens),
        "capacity int, n_tokens int, token_ids array<int>, doc_ids array<long>, "
        "starts array<int>, offsets array<long>")


def packed_sequences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` of a data folder as packed training sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"))
