from __future__ import annotations

import random

import numpy as np

from ledgerlens.llm import periodic_runs


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """All runs, by comparing every word with the one a period later."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            if stop - start + period >= max(6, 4 * period):
                found.setdefault((start, stop - start + period), period)
            start = stop + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive_text(rng: random.Random) -> list[int]:
    words: list[int] = []
    while len(words) < rng.randrange(1, 120):
        piece = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randrange(1, 9))]
        words += (piece * rng.randrange(1, 9))[:rng.randrange(1, 60)]
    return words


def test_runs_equal_plain_comparison():
    rng = random.Random(3)
    for _ in range(150):
        texts = [repetitive_text(rng) if rng.random() < 0.9 else [] for _ in range(rng.randrange(1, 12))]
        found = periodic_runs.find_runs([np.array(t, np.int64) for t in texts])
        assert [list(map(tuple, own.tolist())) for own in found] == [plain_runs(t) for t in texts]


def test_long_texts_and_long_periods():
    rng = np.random.default_rng(4)
    period = rng.integers(0, 10**6, 50_000)
    text = np.concatenate([rng.integers(0, 10**6, 7), np.tile(period, 5)[:220_000], [-1 + 10**7]])
    ones = np.zeros(100_000, np.int64)
    found = periodic_runs.find_runs([ones, text])
    assert found[0].tolist() == [[0, 100_000, 1]] and found[1].tolist() == [[7, 220_000, 50_000]]


def test_rows_and_report(spark, odd_docs, no_docs):
    # The repeated phrases are made up for the test.
    texts = ["a b " * 5 + "c", "x\ty\nz  x y z x y z x y z x q q q q q q", None, " \n", "é é é é é é é", "no runs here"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in periodic_runs.periodic_runs(docs).collect()}
    assert [r.collapsed for _, r in sorted(found.items())] == ["a b c", "x y z q", "", "", "é", "no runs here"]
    report = {r.doc_id: r[1:6] for r in periodic_runs.run_report(periodic_runs.periodic_runs(docs)).collect()}
    assert report[0] == (1, 0, 10, 2, 5000) and report[1] == (2, 13, 6, 1, 6000) and report[5] == (0, None, None, None, None)
    odd = periodic_runs.periodic_runs(odd_docs)
    assert odd.count() == odd_docs.count() and periodic_runs.run_report(periodic_runs.periodic_runs(no_docs)).count() == 0
