"""Exact deduplication with composable polynomial fingerprints.

A text is normalised by deleting white space, cut into chunks, and every chunk is read as a
number to base 256 modulo a prime. Fingerprints of neighbouring chunks combine by shifting the
left one by the right one's length, so a text of any size is hashed chunk by chunk in constant
memory. Texts with equal fingerprints are then compared chunk by chunk: Spark aggregates the
smallest and the largest content at each chunk position, which are equal exactly if all texts
of the group are. That comparison combines on the map side, so a group that holds a third of
all rows costs no more than any other. Texts whose fingerprint occurs once take no part in it.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.rows import bitmap, utf8, written
from ledgerlens.sources.tables import read_table

#: A prime of 61 bits, so that a fingerprint fits a long.
PRIME = 1791266465460836701
#: Bytes of text that are hashed and compared at a time.
CHUNK_BYTES = 65_536
#: Size of the bitmap of repeated fingerprints. It only saves work: texts it lets through by chance equal no other.
FILTER_BITS = 1 << 25
WHITE_SPACE = b"\t\n\x0b\x0c\r "
CONTINUATION = bytes(range(0x80, 0xC0))

PRINT_COLUMNS = "n_chars long, fingerprint long, n_bytes long, text_sha256 string"


def chunk_fingerprint(chunk: bytes, prime: int = PRIME) -> int:
    """The chunk's bytes as digits of a number to base 256, modulo the prime."""
    return int.from_bytes(chunk, "big") % prime


def join_fingerprints(left: int, right: int, right_bytes: int, prime: int = PRIME) -> int:
    """The fingerprint of two neighbouring pieces from theirs and the right one's length."""
    return (left * pow(256, right_bytes, prime) + right) % prime


def chunks_of(text: bytes, size: int = CHUNK_BYTES) -> list[bytes]:
    """The text without white space in chunks of ``size`` bytes; an empty text is one chunk."""
    solid = text.translate(None, WHITE_SPACE)
    return [solid[i:i + size] for i in range(0, max(len(solid), 1), size)]


def text_fingerprint(chunks: list[bytes], prime: int = PRIME) -> int:
    total = 0
    for chunk in chunks:
        total = join_fingerprints(total, chunk_fingerprint(chunk, prime), len(chunk), prime)
    return total


def fingerprint_batches(batches, chunk_bytes: int, prime: int):
    for batch in batches:
        ids, texts = batch.column(0), batch.column(1).to_pylist()
        n_chars, prints, sizes, digests = [], [], [], []
        for text in texts:
            chunks = chunks_of(text, chunk_bytes)
            digest = hashlib.sha256()
            for chunk in chunks:
                digest.update(chunk)
            n_chars.append(len(text.translate(None, CONTINUATION)))
            prints.append(text_fingerprint(chunks, prime))
            sizes.append(sum(map(len, chunks)))
            digests.append(digest.hexdigest())
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array(n_chars, pa.int64()), pa.array(prints, pa.int64()),
             pa.array(sizes, pa.int64()), pa.array(digests, pa.string())],
            ["doc_id", "n_chars", "fingerprint", "n_bytes", "text_sha256"])


def chunk_batches(batches, chunk_bytes: int, prime: int, repeated: bytes):
    """One row per chunk of the texts with repeated fingerprints, a bounded number of chunks in each batch."""
    schema = pa.schema([("fingerprint", pa.int64()), ("n_bytes", pa.int64()),
                        ("chunk_no", pa.int32()), ("chunk", pa.binary())])
    for batch in batches:
        rows, held = [], 0
        for text in batch.column(0).to_pylist():
            chunks = chunks_of(text, chunk_bytes)
            fingerprint, n_bytes = text_fingerprint(chunks, prime), sum(map(len, chunks))
            bit = fingerprint % FILTER_BITS
            if not repeated[bit >> 3] >> (bit & 7) & 1:
                continue
            for number, chunk in enumerate(chunks):
                rows.append((fingerprint, n_bytes, number, chunk))
                held += len(chunk)
                if held > 1 << 24:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 chunk_bytes: int = CHUNK_BYTES, prime: int = PRIME) -> DataFrame:
    """Per row: code points of the text, and fingerprint, length and SHA-256 without white space."""
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), utf8(text_col).alias("t"))
    return rows.mapInArrow(lambda b: fingerprint_batches(b, chunk_bytes, prime),
                           f"doc_id long, {PRINT_COLUMNS}")


def false_matches(docs: DataFrame, prints: DataFrame, text_col: str = "text",
                  chunk_bytes: int = CHUNK_BYTES, prime: int = PRIME) -> DataFrame:
    """Fingerprints that different texts share, found by comparing the texts chunk by chunk.

    ``prints`` holds the fingerprints of all ``docs``.
    """
    several = prints.groupBy("fingerprint", "n_bytes").count().where("count > 1")
    repeated = bitmap(several, "fingerprint", FILTER_BITS)
    chunks = docs.select(utf8(text_col).alias("t")).mapInArrow(
        lambda b: chunk_batches(b, chunk_bytes, prime, repeated),
        "fingerprint long, n_bytes long, chunk_no int, chunk binary")
    # Copies meet in the map tasks, before the shuffle, so a large group is never gathered.
    spread = chunks.groupBy("fingerprint", "n_bytes", "chunk_no").agg(
        F.min("chunk").alias("least"), F.max("chunk").alias("most"))
    return spread.where("least <> most").select("fingerprint", "n_bytes").distinct()


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 chunk_bytes: int = CHUNK_BYTES, prime: int = PRIME) -> DataFrame:
    """One row per document with the document that stays for its text.

    Texts are equal when they are identical without white space; a null text counts as empty,
    and empty texts equal each other. Of equal texts the row with the most code points stays,
    then the smallest id; a null id loses against any other, and of wholly equal rows one stays.
    Columns: doc_id, keep_id, group_size, kept, text_sha256.
    """
    prints = written(fingerprints(docs, id_col, text_col, chunk_bytes, prime)
                     .withColumn("row_no", F.monotonically_increasing_id()), "fingerprints")
    false = written(false_matches(docs, prints, text_col, chunk_bytes, prime), "false-matches")
    # Only texts that share a fingerprint by chance need their digest to tell them apart.
    keyed = (prints.join(false.withColumn("apart", F.lit(True)), ["fingerprint", "n_bytes"], "left")
             .withColumn("content", F.when(F.col("apart"), F.col("text_sha256")).otherwise("")))
    key = ["fingerprint", "n_bytes", "content"]
    first = F.min(F.struct((-F.col("n_chars")).alias("size"), F.col("doc_id").isNull().alias("no_id"),
                           "doc_id", "row_no"))
    groups = written(keyed.groupBy(key).agg(first.alias("first"), F.count(F.lit(1)).alias("group_size"))
                     .where("group_size > 1"), "copied-texts")
    alone = F.col("first").isNull()
    return keyed.join(groups, key, "left").select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (alone | (F.col("row_no") == F.col("first.row_no"))).alias("kept"), "text_sha256")


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, one for each different text, with all their columns."""
    found = written(exact_copies(docs, id_col, text_col), "exact-copies")
    # An id may name several rows; those few are settled by content, all others by id alone.
    ids = found.groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows"),
                                      F.sum(F.col("kept").cast("int")).alias("stay"))
    odd = ids.where("(rows > 1 and stay > 0) or (doc_id is null and stay > 0)").select(
        F.col("doc_id").alias("__id"), F.lit(True).alias("__odd"))
    gone = ids.where("stay = 0").select(F.col("doc_id").alias("__id"))
    same = F.col(f"`{id_col}`").eqNullSafe(F.col("__id"))
    left = docs.join(gone, same, "left_anti")
    columns = [F.col(f"`{c}`") for c in docs.columns]
    if odd.isEmpty():
        return left.select(columns)
    simple = left.join(odd, same, "left_anti").select(columns)
    solid = F.sha2(F.translate(F.coalesce(F.col(f"`{text_col}`"), F.lit("")),
                               WHITE_SPACE.decode(), "").cast("binary"), 256)
    wanted = found.where("kept").select(F.col("doc_id").alias("__keep"), F.col("text_sha256").alias("__sha"))
    several = (left.join(odd, same, "left_semi").withColumn("__sha", solid)
               .join(wanted, "__sha").where(F.col(f"`{id_col}`").eqNullSafe(F.col("__keep"))))
    longest = Window.partitionBy("__sha").orderBy(F.desc_nulls_last(F.length(F.col(f"`{text_col}`"))))
    best = several.withColumn("__place", F.row_number().over(longest)).where("__place = 1")
    return simple.unionByName(best.select(columns))


def exact_copies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among the ``documents`` of a data folder."""
    return exact_copies(read_table(spark, data_dir, "documents"))
