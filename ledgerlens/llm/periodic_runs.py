"""Stretches of text that repeat themselves word by word, found with a recompression grammar.

A run is a stretch of words with a period: words that many places apart are identical. It is as
long as it can be without losing the period, and it repeats at least four times.

Candidates come from a harmonic grid: a run with period ``q`` covers at least three neighbouring
multiples of ``q``, so only ``n / q`` places are looked at for each period, ``n log n`` in all. How
far a candidate really extends to either side is answered by a grammar of the text. It is built
by recompression: equal neighbours are joined to a block, then neighbours of a left and a right
kind to a pair, until all extensions are known. Equal stretches get equal symbols except at
their ends, so two places are compared symbol by symbol upwards and, where they differ, downwards
again, in logarithmic time.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.rows import utf8

#: A run repeats its period at least so often and has at least so many words.
REPEATS = 4
LEAST_WORDS = 6
#: Bytes of text that are searched at a time; a longer text is searched alone.
CHUNK_BYTES = 4_000_000

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class Level(NamedTuple):
    """One step of the grammar: ``symbols`` and which of them the next level joins."""

    symbols: np.ndarray
    right: np.ndarray | None  # which symbols end a pair; None where equal symbols form blocks
    start: np.ndarray         # first symbol of each symbol of the next level
    size: np.ndarray
    up: np.ndarray            # the next level's symbol for each symbol


def compressed(symbols: np.ndarray, fresh: int, salt: int | None) -> tuple[Level, np.ndarray, int]:
    """Join blocks (``salt`` None) or pairs; ``fresh`` is the first unused symbol."""
    if salt is None:
        right, joined = None, symbols[1:] == symbols[:-1]
    else:
        odd = np.uint64((0x9E3779B97F4A7C15 * (2 * salt + 1)) % (1 << 64))
        right = symbols.astype(np.uint64) * odd >> np.uint64(63) == 1
        joined = right[1:] & ~right[:-1]
    first = np.concatenate([[True], ~joined])
    start = np.flatnonzero(first)
    size = np.diff(start, append=len(symbols))
    level = Level(symbols, right, start, size, np.cumsum(first) - 1)
    merged, longer = symbols[start], np.flatnonzero(size > 1)
    other = size[longer] if salt is None else symbols[start[longer] + 1]
    rules, named = np.unique(merged[longer] * max(fresh, len(symbols) + 1) + other, return_inverse=True)
    merged[longer] = fresh + named
    return level, merged, fresh + len(rules)


def common_extensions(symbols: np.ndarray, left: np.ndarray, right: np.ndarray, way: np.ndarray) -> np.ndarray:
    """How many symbols from ``left`` and ``right`` on are equal, forwards (1) or backwards (-1).

    A symbol that occurs nowhere else must stop every comparison.
    """
    x, y, ahead = left.copy(), right.copy(), way > 0
    levels, fresh = [], int(symbols.max()) + 1
    differs = np.zeros(len(x), np.int64)  # the level on which a comparison meets different symbols
    alive = np.arange(len(x))
    while len(alive):
        level, merged, fresh = compressed(symbols, fresh, len(levels) if len(levels) % 2 else None)
        equal = symbols[x[alive]] == symbols[y[alive]]
        differs[alive[~equal]] = len(levels)
        alive = alive[equal]
        a, b, forward = x[alive], y[alive], ahead[alive]
        if level.right is None:
            # The rest of both blocks is equal as far as the shorter one goes.
            rest_a, rest_b = (np.where(forward, level.start[level.up[p]] + level.size[level.up[p]] - p,
                                       p - level.start[level.up[p]] + 1) for p in (a, b))
            step, even = np.minimum(rest_a, rest_b), rest_a == rest_b
        else:
            # A symbol whose pair may reach back over the place compared from is passed here.
            step, even = (level.right[a] == forward).astype(np.int64), np.ones(len(a), bool)
        x[alive], y[alive] = a + way[alive] * step, b + way[alive] * step
        differs[alive[~even]] = len(levels)
        alive = alive[even]
        x[alive], y[alive] = level.up[x[alive]], level.up[y[alive]]
        levels.append(level)
        symbols = merged
    for depth in range(len(levels) - 2, -1, -1):
        level, rows = levels[depth], np.flatnonzero(differs > depth)
        a, b, forward = x[rows], y[rows], ahead[rows]
        step = np.minimum(level.size[a], level.size[b]) if level.right is None else 1
        a, b = (level.start[p] + np.where(forward, 0, level.size[p] - 1) for p in (a, b))
        step = step * way[rows] * (level.symbols[a] == level.symbols[b])
        x[rows], y[rows] = a + step, b + step
    return np.abs(x - left)


def grid_candidates(symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods of possible runs in texts that stand in ``symbols`` by falling length."""
    ends = np.cumsum(lengths + 1) + 1
    places, periods = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for period in range(1, int(lengths.max(initial=0)) // REPEATS + 1):
        texts = np.searchsorted(-lengths, -max(LEAST_WORDS, REPEATS * period), side="right")
        if not texts:
            break
        grid = symbols[:ends[texts - 1]:period]
        same = grid[1:] == grid[:-1]
        at = np.flatnonzero(same[2:] & same[1:-1] & same[:-2]) * period
        # What lies between the grid points must repeat too.
        for offset in (1, period + 1, period // 2, 2 * period - 1):
            at = at[symbols[at + offset] == symbols[at + offset + period]]
        places.append(at)
        periods.append(np.full(len(at), period))
    return np.concatenate(places), np.concatenate(periods)


def find_runs(texts: list[np.ndarray]) -> list[np.ndarray]:
    """Start, length and period of all runs of each text, given as arrays of word numbers."""
    lengths = np.array([len(t) for t in texts], np.int64)
    order = np.argsort(-lengths, kind="stable")
    words = 1 + max((int(t.max()) for t in texts if len(t)), default=0)
    # Before every text and at the end stands a symbol of its own.
    parts = [part for k, t in enumerate(order) for part in ([words + k], texts[t])]
    symbols = np.concatenate([*parts, [words + len(texts)]]).astype(np.int64)
    begins = np.cumsum(lengths[order] + 1) - lengths[order]
    place, period = grid_candidates(symbols, lengths[order])
    found = [np.empty((0, 3), np.int64)] * len(texts)
    if not len(place):
        return found

    # The grammar holds only texts with candidates.
    text = np.searchsorted(begins, place, side="right") - 1
    chosen = np.unique(text)
    kept = np.concatenate([np.arange(begins[t] - 1, begins[t] + lengths[order[t]]) for t in chosen])
    offsets = np.cumsum(lengths[order[chosen]] + 1) - lengths[order[chosen]]
    at = place - begins[text] + offsets[np.searchsorted(chosen, text)]
    both = common_extensions(np.append(symbols[kept], words + len(texts)), np.concatenate([at, at - 1]),
                             np.concatenate([at, at - 1]) + np.tile(period, 2), np.repeat([1, -1], len(at)))
    ahead, behind = both[:len(at)], both[len(at):]
    start, length = place - begins[text] - behind, ahead + behind + period
    rows = np.flatnonzero(length >= np.maximum(LEAST_WORDS, REPEATS * period))
    # Multiples of a period find the same stretch; the smallest one is its period.
    rows = rows[np.lexsort((period[rows], length[rows], start[rows], text[rows]))]
    runs = np.stack([text[rows], start[rows], length[rows], period[rows]], 1)
    runs = runs[np.concatenate([[True], (runs[1:, :3] != runs[:-1, :3]).any(1)])[:len(runs)]]
    runs = runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]
    for t, own in zip(chosen, np.split(runs[:, 1:], np.searchsorted(runs[:, 0], chosen[1:]))):
        found[order[t]] = own
    return found


def without_repeats(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words that no run repeats, joined by one blank."""
    if len(runs):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words)


def chunks(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of successive texts, a bounded number of bytes at a time."""
    held, size = [], 0
    for text in texts:
        data = text.as_py()
        if held and size + len(data) > CHUNK_BYTES:
            yield held
            held, size = [], 0
        held.append(data.split())
        size += len(data)
    if held:
        yield held


def run_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for texts in chunks(batch.column(1)):
            number = defaultdict(count().__next__)
            found = find_runs([np.fromiter(map(number.__getitem__, t), np.int64, len(t)) for t in texts])
            runs = [[dict(zip(("start", "length", "period"), run)) for run in own.tolist()] for own in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(done, len(texts)), pa.array(runs, RUNS),
                 pa.array([without_repeats(t, own) for t, own in zip(texts, found)], pa.binary())],
                ["doc_id", "runs", "collapsed"])
            done += len(texts)


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, all runs of its whole text, and the text without repetitions.

    ``runs`` holds start (number of the first word, from 0), length and smallest period, by start and
    then period. ``collapsed`` keeps of every run only its first period and joins the words with one
    blank. Words are cut at ASCII white space and compared exactly. A null, empty or blank text has
    no runs and an empty ``collapsed``; repeated rows and null ids are returned as they come.
    """
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), utf8(text_col).alias("t"))
    runs = "array<struct<start: long, length: long, period: long>>"
    return (rows.mapInArrow(run_batches, f"doc_id long, runs {runs}, collapsed binary")
            .withColumn("collapsed", F.col("collapsed").cast("string")))


def run_report(found: DataFrame) -> DataFrame:
    """Per row of ``periodic_runs`` the number of runs, the most repetitive one, and digests of both results."""
    def more(best: Column, run: Column) -> Column:
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)

    nothing = F.lit(None).cast("struct<start: long, length: long, period: long>")
    best = F.aggregate("runs", nothing, more)
    listed = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(F.lit(1000) * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
