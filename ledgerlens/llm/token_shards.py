"""Token ids written to binary shards in training order.

Documents become one stream of 16-bit token ids per input partition, cut into sequences of equal
length. Each sequence has a number, and a keyed Feistel permutation turns the number into its
slot in the training order: the permutation runs over the next power of four and walks its cycle
until it lands inside the range, so every slot is taken exactly once without sorting or storing
an order. A shard holds a range of slots at a fixed stride; a reader finds slot ``s`` in shard
``s // shard_slots`` at byte ``(s % shard_slots) * stride`` and can stop and go on anywhere.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.rows import utf8, written
from ledgerlens.llm.tokens import encode, end_of_text, read_ranks
from ledgerlens.session import scratch_path
from ledgerlens.sources.tables import read_table

SEQUENCE_TOKENS = 2048
SHARD_SLOTS = 4096
#: Up to so many shards each get a task of their own; beyond, a task writes up to 16 shards of 16 MB.
FEW_TASKS, MOST_SHARDS_PER_TASK = 2000, 16
#: Bytes of common token sequences that help to compress single sequences on their way.
DICTIONARY_BYTES = 110_000
ROUNDS = 6


def round_keys(key: str) -> np.ndarray:
    """One odd 64-bit number per round, derived from the key."""
    digests = [hashlib.blake2b(f"{key}/{i}".encode(), digest_size=8).digest() for i in range(ROUNDS)]
    return np.array([int.from_bytes(d, "big") | 1 for d in digests], np.uint64)


def permute(numbers: np.ndarray, size: int, key: str) -> np.ndarray:
    """A permutation of ``range(size)`` that the key selects, at the given places."""
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = round_keys(key)

    def feistel(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & mask
        for k in keys:
            mixed = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * k
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        return (left << half) | right

    slots = feistel(numbers.astype(np.uint64))
    while (outside := slots >= np.uint64(size)).any():
        slots[outside] = feistel(slots[outside])
    return slots.astype(np.int64)


def compression_dictionary(texts: DataFrame, ranks: bytes) -> bytes:
    """Tokens of a few short texts. They only make the compressed sequences smaller."""
    few = texts.where("length(t) between 1000 and 65536").limit(64).collect()
    return b"".join(np.array(encode(row.t, ranks), np.uint16).tobytes() for row in few)[:DICTIONARY_BYTES]


def zstd(dictionary: bytes, pack: bool):
    import zstandard

    known = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if dictionary else None
    if pack:
        return zstandard.ZstdCompressor(level=6, dict_data=known).compress
    return zstandard.ZstdDecompressor(dict_data=known).decompress


def sequence_batches(batches: Iterator[pa.RecordBatch], ranks: bytes, length: int,
                     dictionary: bytes) -> Iterator[pa.RecordBatch]:
    """The partition's token stream in compressed sequences; the last one is filled up."""
    compress = zstd(dictionary, pack=True)
    stop_id, part = end_of_text(ranks), TaskContext.get().partitionId()
    rest, place = np.empty(0, np.uint16), 0

    def rows(tokens: np.ndarray) -> pa.RecordBatch:
        cut = [compress(t.tobytes()) for t in tokens.reshape(-1, length)]
        return pa.RecordBatch.from_arrays(
            [pa.array([part] * len(cut), pa.int32()), pa.array(range(place, place + len(cut)), pa.int64()),
             pa.array(cut, pa.binary())], ["part", "place", "tokens"])

    for batch in batches:
        found, held = [rest], len(rest)
        for text in batch.column(0):
            found.append(np.array([*encode(text.as_py(), ranks), stop_id], np.uint16))
            held += len(found[-1])
            if held >= 1 << 20:
                stream = np.concatenate(found)
                whole = len(stream) // length * length
                yield rows(stream[:whole])
                place += whole // length
                found, held = [stream[whole:]], len(stream) - whole
        rest = np.concatenate(found)
    if len(rest):
        fill = np.full(-len(rest) % length, stop_id, np.uint16)
        yield rows(np.concatenate([rest, fill]))


def write_shards(batches: Iterator[pa.RecordBatch], folder: str, shard_slots: int,
                 dictionary: bytes) -> Iterator[pa.RecordBatch]:
    """Write the shards of one partition, whose rows come by slot; returns a row per shard.

    A shard is written under a name of its own and renamed when it is complete, so a repeated or
    speculative task replaces it with the same bytes and a lost one leaves no half shard.
    """
    files, root = pafs.FileSystem.from_uri(folder)
    decompress = zstd(dictionary, pack=False)
    shard, out, name, count, digest = -1, None, "", 0, None

    def closed() -> pa.RecordBatch:
        out.close()
        files.move(name, f"{root}/shard-{shard:08d}.bin")
        return pa.RecordBatch.from_arrays(
            [pa.array([shard], pa.int64()), pa.array([f"shard-{shard:08d}.bin"]), pa.array([count], pa.int64()),
             pa.array([digest.hexdigest()])], ["shard", "file", "n_sequences", "sha256"])

    for batch in batches:
        for slot, tokens in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if slot // shard_slots != shard:
                if out:
                    yield closed()
                shard, count, digest = slot // shard_slots, 0, hashlib.sha256()
                name = f"{root}/.writing-{shard:08d}-{uuid.uuid4().hex}"
                out = files.open_output_stream(name)
            data = decompress(tokens)
            out.write(data)
            digest.update(data)
            count += 1
    if out:
        yield closed()


def write_token_shards(docs: DataFrame, folder: str, key: str = "epoch-0", text_col: str = "text",
                       length: int = SEQUENCE_TOKENS, shard_slots: int = SHARD_SLOTS,
                       rank_file: str | None = None) -> DataFrame:
    """Write the tokens of all texts to ``folder`` in the training order that ``key`` selects.

    ``folder`` is a URI that all executors can write to. Returns one row per shard: number, file
    name, sequences and SHA-256. Every document ends with the end-of-text id, so a null or empty
    text adds just that; repeated rows are written as often as they come. Without rows there are
    no shards.
    """
    ranks = read_ranks(rank_file)
    texts = docs.select(utf8(text_col).alias("t"))
    dictionary = compression_dictionary(texts, ranks)
    sequences = written(texts.mapInArrow(lambda b: sequence_batches(b, ranks, length, dictionary),
                                         "part int, place long, tokens binary"), "token-sequences")
    # One row per input partition: where its sequences start in the numbering of all.
    parts = sequences.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    starts = written(parts.withColumn("start", F.sum("n").over(Window.orderBy("part")) - F.col("n")),
                     "sequence-starts")
    size = starts.agg(F.sum("n")).first()[0] or 0
    files, root = pafs.FileSystem.from_uri(folder)
    files.create_dir(root, recursive=True)

    @F.pandas_udf("long")
    def slot_of(number):
        import pandas as pd
        return pd.Series(permute(number.to_numpy(), size, key))

    shards = max(1, -(-size // shard_slots))
    placed = (sequences.join(starts, "part").select(slot_of(F.col("start") + F.col("place")).alias("slot"), "tokens")
              .withColumn("shard", F.floor(F.col("slot") / shard_slots)))
    # Neighbouring shards share a task where there are very many.
    together = min(MOST_SHARDS_PER_TASK, -(-shards // FEW_TASKS))
    ranges = placed.repartitionById(-(-shards // together), F.floor(F.col("shard") / together).cast("int"))
    return written(ranges.sortWithinPartitions("slot").select("slot", "tokens")
                   .mapInArrow(lambda b: write_shards(b, folder, shard_slots, dictionary),
                               "shard long, file string, n_sequences long, sha256 string"), "shard-list")


def read_slots(folder: str, first: int, count: int, length: int = SEQUENCE_TOKENS,
               shard_slots: int = SHARD_SLOTS) -> np.ndarray:
    """``count`` sequences from slot ``first`` on, each read at its place in its shard."""
    files, root = pafs.FileSystem.from_uri(folder)
    stride, found = length * 2, []
    while count > 0:
        shard, place = divmod(first, shard_slots)
        with files.open_input_file(f"{root}/shard-{shard:08d}.bin") as source:
            source.seek(place * stride)
            data = source.read(min(count, shard_slots - place) * stride)
        if not data:
            break
        found.append(np.frombuffer(data, np.uint16).reshape(-1, length))
        first, count = first + len(found[-1]), count - len(found[-1])
        if len(data) < stride * min(count + len(found[-1]), shard_slots - place):
            break
    return np.concatenate(found) if found else np.empty((0, length), np.uint16)


def token_shards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ``documents`` of a data folder to shards under the cluster's shared folder."""
    folder = scratch_path(spark, "token-shards")
    return write_token_shards(read_table(spark, data_dir, "documents"), folder).withColumn(
        "folder", F.lit(folder))
