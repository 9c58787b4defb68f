"""SentencePiece encoding with a relational lattice, and decoding.

Texts are cut into words that no piece crosses. The frequent words of the corpus are encoded once,
with Spark: all their substrings up to the longest piece are exploded and joined to the piece
table, and what matches is grouped by word again as the edges of a lattice. A fold over the edges
(the higher-order function ``aggregate``) finds the pieces: the Viterbi path for unigram models,
the merges in order of their rank for byte-pair models. The resulting dictionary is of bounded
size and goes to the tasks that encode the texts, which apply the same rule to the words that are
not in it. So texts are never shuffled, and every text is encoded whole.
"""

from __future__ import annotations

import heapq
import os
import re
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.rows import utf8, written
from ledgerlens.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
BLANK = "▁"  # stands for a space in pieces
WORDS = re.compile(f"{BLANK}*[^{BLANK}\n]+|{BLANK}+|\n")
#: Words up to this length are encoded in the lattice if they make up at least one in so many, which
#: also bounds their number.
DICTIONARY_WORDS = 3_000_000
DICTIONARY_CHARS = 24
#: Words that a task remembers besides.
REMEMBERED = 200_000
#: Bytes of texts whose new words a task encodes together.
TOGETHER = 2_000_000
SIDE_BY_SIDE = 2_000
ID_BYTES = 4


class Model:
    """The pieces of a SentencePiece model with byte fallback and no text normalisation."""

    def __init__(self, content: bytes):
        from sentencepiece import sentencepiece_model_pb2 as protocol

        model = protocol.ModelProto.FromString(content)
        kinds = protocol.ModelProto.SentencePiece
        self.unigram = model.trainer_spec.model_type == protocol.TrainerSpec.UNIGRAM
        self.prefix = BLANK if model.normalizer_spec.add_dummy_prefix else ""
        self.pieces = {p.piece: (i, p.score) for i, p in enumerate(model.pieces)
                       if p.type in (kinds.NORMAL, kinds.USER_DEFINED)}
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE}
        self.names = [p.piece if p.type != kinds.BYTE else int(p.piece[3:5], 16) for p in model.pieces]
        self.special = {i for i, p in enumerate(model.pieces) if p.type in (kinds.CONTROL, kinds.UNKNOWN)}
        self.longest = max(map(len, self.pieces))
        self.unknown_score = min(score for _, score in self.pieces.values()) - 10
        crossing = re.compile(f"[^{BLANK}]{BLANK}|.\n|\n.", re.DOTALL)
        if (model.normalizer_spec.precompiled_charsmap or model.normalizer_spec.remove_extra_whitespaces
                or len(self.bytes) < 256 or any(crossing.search(p) for p in self.pieces)):
            raise ValueError("only models without normalisation, with byte fallback and pieces within words")

    def words(self, text: str) -> list[str]:
        return WORDS.findall(self.prefix + text.replace(" ", BLANK)) if text else []

    def cut(self, word: str) -> list[int]:
        """Where the pieces of a word begin and end, by the model's own rule."""
        return self.best_path(word) if self.unigram else self.merged(word)

    def best_path(self, word: str) -> list[int]:
        scores, last = [0.0], [0]
        for stop in range(1, len(word) + 1):
            score, start = scores[-1] + self.unknown_score, stop - 1
            for first in range(max(0, stop - self.longest), stop):
                piece = self.pieces.get(word[first:stop])
                if piece and scores[first] + piece[1] > score:
                    score, start = scores[first] + piece[1], first
            scores.append(score)
            last.append(start)
        cuts = [len(word)]
        while cuts[-1]:
            cuts.append(last[cuts[-1]])
        return cuts[::-1]

    def merged(self, word: str) -> list[int]:
        """Join the two neighbours whose union has the best score, the left one of equals, until none has."""
        if len(word) > DICTIONARY_CHARS * 10:
            return self.merged_long(word)
        find, none = self.pieces.get, (0, float("-inf"))
        parts = list(word)
        scores = [find(a + b, none)[1] for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) > none[1]:
            i = scores.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del scores[i]
            if i:
                scores[i - 1] = find(parts[i - 1] + parts[i], none)[1]
            if i < len(scores):
                scores[i] = find(parts[i] + parts[i + 1], none)[1]
        return list(accumulate(map(len, parts), initial=0))

    def merged_long(self, word: str) -> list[int]:
        """The same with a queue, whose time grows little faster than the word."""
        size = len(word)
        after, before = list(range(1, size + 2)), list(range(-1, size))
        queue: list[tuple[float, int, int, int]] = []

        def offer(start: int) -> None:
            middle = after[start]
            if start >= 0 and middle < size:
                piece = self.pieces.get(word[start:after[middle]])
                if piece:
                    heapq.heappush(queue, (-piece[1], start, middle, after[middle]))

        for start in range(size - 1):
            offer(start)
        while queue:
            _, start, middle, stop = heapq.heappop(queue)
            if after[start] == middle and after[middle] == stop:
                after[start], after[middle] = stop, 0
                if stop < size:
                    before[stop] = start
                offer(start)
                if before[start] >= 0:
                    offer(before[start])
        cuts = [0]
        while cuts[-1] < size:
            cuts.append(after[cuts[-1]])
        return cuts

    @cached_property
    def joins(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For merging many words at once: the piece of each single character, the pairs of pieces that
        make up a piece (ascending), what each pair makes, and the rank of each piece by score.

        Ids of bytes stand for no characters here, so -1 means that a character has no piece.
        """
        single = np.full(0x110000, -1, np.int32)
        made = {}
        for piece, (i, _) in self.pieces.items():
            if len(piece) == 1:
                single[ord(piece)] = i
            for k in range(1, len(piece)):
                left, right = self.pieces.get(piece[:k]), self.pieces.get(piece[k:])
                if left and right:
                    made[left[0] * len(self.names) + right[0]] = i
        pairs = np.array(sorted(made), np.int64)
        ranks = np.full(len(self.names) + 1, -1, np.int32)  # the last one is that of no piece
        ids, scores = (np.array([p[k] for p in self.pieces.values()]) for k in (0, 1))
        ranks[ids] = np.unique(scores, return_inverse=True)[1]
        return single, pairs, np.array([made[p] for p in pairs.tolist()], np.int64), ranks

    def merged_ids(self, words: list[str]) -> list[list[int]]:
        """Piece ids by the rule of ``merged`` for many words, whose merges go on side by side."""
        single, pairs, made, ranks = self.joins
        none, width = len(self.names), max(map(len, words), default=0)
        if width < 2 or not len(pairs):
            return [self.ids(word, self.cut(word)) for word in words]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        inside = np.arange(width) < sizes[:, None]
        parts = np.where(inside, single[np.array(words, f"U{width}").view(np.uint32).reshape(-1, width)], -1).astype(np.int64)
        plain = ((parts >= 0) == inside).all(1)  # words with other characters go one by one
        parts = np.pad(parts, ((0, 0), (0, 1)), constant_values=-1)

        def union(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            wanted = left * none + right
            at = np.minimum(np.searchsorted(pairs, wanted), len(pairs) - 1)
            return np.where((left >= 0) & (right >= 0) & (pairs[at] == wanted), made[at], none)

        unions = union(parts[:, :-1], parts[:, 1:])
        order = ranks[unions]
        after = np.tile(np.arange(1, width + 2), (len(words), 1))
        before = after - 2
        rows = np.flatnonzero(plain)
        while len(rows):
            start = order[rows].argmax(1)  # the first one of equals
            more = order[rows, start] >= 0
            rows, start = rows[more], start[more]
            gone = after[rows, start]
            stop = after[rows, gone]
            parts[rows, start], parts[rows, gone], order[rows, gone] = unions[rows, start], -1, -1
            after[rows, start] = stop
            before[rows, np.minimum(stop, width)] = start
            for left, right in ((start, stop), (before[rows, start], start)):
                known = left >= 0
                row, left, right = rows[known], left[known], np.minimum(right[known], width)
                unions[row, left] = union(parts[row, left], parts[row, right])
                order[row, left] = ranks[unions[row, left]]
        found = parts >= 0
        ends = np.cumsum(found.sum(1)).tolist()
        ids = parts[found].tolist()
        return [ids[start:stop] if whole else self.ids(word, self.cut(word))
                for word, whole, start, stop in zip(words, plain.tolist(), [0, *ends], ends)]

    def ids(self, word: str, cuts: list[int]) -> list[int]:
        """Ids of the pieces between the cuts; a character without a piece becomes its bytes."""
        out = []
        for start, stop in zip(cuts, cuts[1:]):
            piece = self.pieces.get(word[start:stop])
            out += [piece[0]] if piece else [self.bytes[b] for b in word[start:stop].encode("utf-8", "replace")]
        return out

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids; control ids are left out."""
        out = bytearray()
        for i in ids:
            name = self.names[i]
            if isinstance(name, int):
                out.append(name)
            elif i not in self.special:
                out += name.replace(BLANK, " ").encode()
        text = out.decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


def read_model(path: str | None = None) -> bytes:
    """A model file's content; by default the 32k one in the folder that TOKENIZER_DIR names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)).read_bytes()


def packed(ids: list[int]) -> bytes:
    """Ids as 32-bit numbers, which take a fraction of a list's memory and are joined without unpacking."""
    return array("i", ids).tobytes()


@lru_cache(maxsize=2)
def model_of(content: bytes) -> Model:
    return Model(content)


def frequent_words(texts: DataFrame, content: bytes, most: int = DICTIONARY_WORDS) -> DataFrame:
    """The words of a column ``t`` of UTF-8 texts that are at least one in ``most``."""
    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = model_of(content).words, Counter()

        def counted() -> pa.RecordBatch:
            found = [word for word in counts if 1 < len(word) <= DICTIONARY_CHARS]
            return pa.RecordBatch.from_arrays([pa.array(found, pa.string()),
                                               pa.array(map(counts.__getitem__, found), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                counts.update(words(text.as_py().decode("utf-8", "replace")))
                if len(counts) > REMEMBERED:
                    yield counted()
                    counts.clear()
        yield counted()

    counts = written(texts.select("t").mapInArrow(count_batches, "word string, n long").groupBy("word")
                     .agg(F.sum("n").alias("n")), "word-counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.where(F.col("n") * most >= total).select("word")


def lattice(words: DataFrame, content: bytes) -> DataFrame:
    """Per word the edges of its lattice: every substring that is a piece, with its score."""
    model = model_of(content)
    # An Arrow table needs no Python on the executors.
    table = words.sparkSession.createDataFrame(pa.table({
        "piece": pa.array(model.pieces, pa.string()),
        "score": pa.array([score for _, score in model.pieces.values()], pa.float64())}))
    size = F.length("word")
    starts = words.withColumn("start", F.explode(F.sequence(F.lit(0), size - 1)))
    last = F.least(size, F.col("start") + model.longest)
    spans = starts.withColumn("stop", F.explode(F.sequence(F.col("start") + 1, last))).withColumn(
        "piece", F.substring("word", F.col("start") + 1, F.col("stop") - F.col("start")))
    # The piece table is part of the model, tens of thousands of rows whatever the corpus.
    edges = spans.join(F.broadcast(table), "piece").groupBy("word").agg(
        F.sort_array(F.collect_list(F.struct("stop", "start", "score"))).alias("edges"))
    return words.join(edges, "word", "left").withColumn(
        "edges", F.coalesce("edges", F.array().cast("array<struct<stop:int,start:int,score:double>>")))


def viterbi_path(unknown_score: float) -> Column:
    """Fold over the positions of ``word``: the best score up to each one and where its last piece starts."""
    def step(path: Column, stop: Column) -> Column:
        # A single character is always possible, at the score of an unknown one.
        unknown = F.struct((F.element_at(path, stop)["score"] + unknown_score).alias("score"), (stop - 1).alias("start"))
        known = F.transform(F.filter("edges", lambda e: e["stop"] == stop), lambda e: F.struct(
            (F.element_at(path, e["start"] + 1)["score"] + e["score"]).alias("score"), e["start"].alias("start")))
        # Of equal scores the longer piece, which starts first.
        best = F.array_max(F.transform(F.concat(F.array(unknown), known), lambda x: F.struct(
            x["score"].alias("score"), (-x["start"]).alias("back"))))
        return F.concat(path, F.transform(F.array(best), lambda b: F.struct(
            b["score"].alias("score"), (-b["back"]).alias("start"))))

    begin = F.array(F.struct(F.lit(0.0).alias("score"), F.lit(0).alias("start")))
    return F.aggregate(F.sequence(F.lit(1), F.length("word")), begin, step)


def path_cuts() -> Column:
    """Follow a column ``path`` back from the end of ``word``."""
    def back(cuts: Column, _: Column) -> Column:
        first = F.element_at(cuts, 1)
        return F.when(first == 0, cuts).otherwise(
            F.concat(F.array(F.element_at(F.col("path"), first + 1)["start"]), cuts))

    size = F.length("word")
    return F.aggregate(F.sequence(F.lit(1), size), F.array(size), back)


def merge_cuts() -> Column:
    """Fold over merges: each step removes the cut inside the best edge that joins two neighbours."""
    def step(cuts: Column, _: Column) -> Column:
        joins = F.filter("edges", lambda e: F.array_contains(cuts, e["start"]) & F.array_contains(cuts, e["stop"])
                         & (F.size(F.filter(cuts, lambda c: (c > e["start"]) & (c < e["stop"]))) == 1))
        best = F.array_max(F.transform(joins, lambda e: F.struct(
            e["score"].alias("score"), (-e["start"]).alias("back"), e["stop"].alias("stop"))))
        return F.element_at(F.transform(F.array(best), lambda b: F.when(b.isNull(), cuts).otherwise(
            F.filter(cuts, lambda c: (c <= -b["back"]) | (c >= b["stop"])))), 1)

    size = F.length("word")
    return F.aggregate(F.sequence(F.lit(1), size), F.sequence(F.lit(0), size), step)


def encoded_words(words: DataFrame, content: bytes) -> DataFrame:
    """Per word the positions at which its pieces begin and end. Columns: word, cuts."""
    model, edges = model_of(content), lattice(words, content)
    if model.unigram:
        return edges.withColumn("path", viterbi_path(model.unknown_score)).select("word", path_cuts().alias("cuts"))
    return edges.select("word", merge_cuts().alias("cuts"))


def encoded_batches(batches: Iterator[pa.RecordBatch], content: bytes,
                    ids: dict[str, bytes]) -> Iterator[pa.RecordBatch]:
    """Ids and UTF-8 texts with the texts encoded. ``ids`` has the packed ids of known words, and gets
    those of new ones until they are too many."""
    own, remembered = model_of(content), []

    def encoded(texts: list[bytes]) -> list[bytes]:
        texts = [own.words(text.decode("utf-8", "replace")) for text in texts]
        new = {word for words in texts for word in words if word not in ids}
        # Words of about one length together, as many as fit a processor's cache.
        short = sorted((word for word in new if len(word) <= DICTIONARY_CHARS and not own.unigram), key=len)
        for k in range(0, len(short), SIDE_BY_SIDE):
            ids.update(zip(short[k:k + SIDE_BY_SIDE], map(packed, own.merged_ids(short[k:k + SIDE_BY_SIDE]))))
        ids.update((word, packed(own.ids(word, own.cut(word)))) for word in new.difference(short))
        out = [b"".join(map(ids.__getitem__, words)) for words in texts]
        remembered.extend(word for word in new if len(word) <= DICTIONARY_CHARS)
        forgotten = [word for word in new if len(word) > DICTIONARY_CHARS]
        if len(remembered) > REMEMBERED:
            forgotten += remembered
            remembered.clear()
        for word in forgotten:
            del ids[word]
        return out

    for batch in batches:
        texts = batch.column(1)
        group = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64) // TOGETHER
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
        # Each group goes on at once, so a task never holds the ids of a whole batch.
        for start, stop in zip(cuts, cuts[1:]):
            values = encoded(texts.slice(start, stop - start).to_pylist())
            ends = np.cumsum([0, *map(len, values)]) // ID_BYTES
            flat = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(values))])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(start, stop - start), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)],
                ["doc_id", "piece_ids"])


def encode_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", model_file: str | None = None,
                  dictionary_words: int = DICTIONARY_WORDS) -> DataFrame:
    """One row per document with its piece ids, those that the model's own encoder gives.

    (With a unigram model, paths of exactly equal scores may differ; here the last piece is the longer one.)

    Columns: doc_id, piece_ids. A null or empty text has no ids. Repeated rows and null ids are returned as they come; bytes that are not UTF-8
    are encoded as replacement characters.
    """
    content = read_model(model_file)
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), utf8(text_col).alias("t"))
    frequent = written(frequent_words(rows, content, dictionary_words), "frequent-words")
    model = model_of(content)
    known = {r["word"]: packed(model.ids(r["word"], r["cuts"])) for r in encoded_words(frequent, content).collect()}

    return rows.mapInArrow(lambda batches: encoded_batches(batches, content, known), "doc_id long, piece_ids array<int>")


def decode_pieces(encoded: DataFrame, ids_col: str = "piece_ids", model_file: str | None = None) -> DataFrame:
    """``encoded`` with the text of its piece ids in a column ``decoded``; null ids give null."""
    content = read_model(model_file)

    @F.pandas_udf("string")
    def decoded(ids):
        decode = model_of(content).decode
        return ids.map(lambda row: None if row is None else decode(row))

    return encoded.withColumn("decoded", decoded(F.col(f"`{ids_col}`")))


def document_pieces_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of the ``documents`` of a data folder."""
    return encode_pieces(read_table(spark, data_dir, "documents"))
