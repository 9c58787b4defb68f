from __future__ import annotations

import glob
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import shingles, similar_texts
from ledgerlens.llm.rows import written
from tests.llm.conftest import sentence


def brute_force(texts: dict, words: int, percent: int) -> dict:
    """Sizes and groups from comparing every text with every other."""
    sets = {}
    for i, text in texts.items():
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(found[j:j + words]) for j in range(max(1, len(found) - words + 1))} if found else set()
    group = {i: i for i in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


@pytest.mark.parametrize("words,percent", [(4, 85), (5, 80)])
def test_groups_equal_brute_force(spark, words, percent):
    rng = random.Random(3)
    shared, texts = sentence(rng, 60), {}
    for i in range(12):  # chains of ever further copies, each near the threshold to the next
        current = sentence(rng, rng.randint(30, 150)).split()
        for _ in range(8):
            texts[len(texts)] = " ".join(current)
            current[rng.randrange(len(current))] = "changed"
            current.insert(rng.randrange(len(current)), sentence(rng, 1))
    for i in range(60):  # unrelated texts around a passage that all of them hold
        texts[len(texts)] = f"{sentence(rng, 20)} {shared} {sentence(rng, 20)}"
    texts |= {1000: None, 1001: "", 1002: "Two Words", 1003: "two\twords", 1004: " \n", 1005: "two words more"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in
             similar_texts.similar_texts(docs, words=words, percent=percent).collect()}
    assert found == brute_force(texts, words, percent)


def test_tree_finds_all_that_the_bound_allows():
    rng = np.random.default_rng(1)
    points = rng.poisson(3, (500, similar_texts.GROUPS)).astype(np.uint8)
    points[100:200] = points[:100]
    points[100:200, 0] += 1
    sizes = points.sum(1).astype(np.int64)
    tree = similar_texts.CountTree(points, sizes)
    for i in range(0, 500, 25):
        bound = np.minimum(points, points[i]).sum(1)
        expected = np.flatnonzero(bound >= similar_texts.needed_overlap(sizes[i], sizes, 85))
        assert sorted(tree.partners(points[i], int(sizes[i]), 85)) == expected.tolist()


def test_places_larger_than_a_block(spark, monkeypatch):
    monkeypatch.setattr(similar_texts, "BLOCK", 40)
    monkeypatch.setattr(similar_texts, "MARKS", 1)
    rng = random.Random(8)
    base, texts = sentence(rng, 80).split(), {}
    for i in range(130):
        own = list(base)
        for _ in range(3):
            own[rng.randrange(80)] = sentence(rng, 1)
        texts[i] = " ".join(own)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_texts.similar_texts(docs, words=2, percent=85).collect()}
    assert found == brute_force(texts, 2, 85)


def test_word_hashes_ignore_case_and_white_space():
    one, two = shingles.word_hashes(b"Ab cd\n\tEF "), shingles.word_hashes(b" ab CD ef")
    assert one.tolist() == two.tolist() and len(set(one.tolist())) == 3
    long = (b"word " * 300_000) + b"end"  # longer than one piece
    assert len(shingles.word_hashes(long)) == 300_001 and len(set(shingles.word_hashes(long).tolist())) == 2


def test_odd_rows(odd_docs, no_docs):
    found = similar_texts.similar_texts(odd_docs)
    assert found.count() == odd_docs.count()
    groups = {(r.doc_id, r.component_id) for r in found.collect()}
    assert {(1, 1), (2, 1), (3, 1), (None, 1), (4, 4), (5, 5), (11, 7)} <= groups
    kept = similar_texts.keep_one_of_similar(odd_docs)
    assert kept.columns == odd_docs.columns
    # The row without an id that copies row 1 goes, and so do two of the three rows that say "one".
    stay = sorted((r.doc_id or 0, (r.text or "")[:12]) for r in kept.collect())
    assert [i for i, _ in stay] == [0, 1, 4, 5, 6, 7, 7, 8, 9, 10] and stay[0][1] == "no id at all" and (7, "one") in stay
    assert similar_texts.similar_texts(no_docs).count() == similar_texts.keep_one_of_similar(no_docs).count() == 0


def test_a_word_longer_than_a_piece_is_one_word():
    run = b"xyz" * shingles.PIECE
    hashes = shingles.word_hashes(b"a b c " + run)
    assert len(hashes) == 4 and len(shingles.shingle_set(b"a b c " + run, 4)) == 1
    for before in (b"", b"other words ", b" " * (shingles.PIECE - 1), b"w " * shingles.PIECE):
        assert shingles.word_hashes(before + run + b" end")[-2] == hashes[-1]
    assert shingles.word_hashes(run + b"x")[0] != hashes[-1]
    exact = b"v" * shingles.PIECE  # ends where the piece does
    assert shingles.word_hashes(exact + b" v").tolist() == [*shingles.word_hashes(exact), *shingles.word_hashes(b"v")]


def test_only_texts_that_are_asked_for_are_packed(spark):
    # Row numbers of 40 partitions, which differ in their high bits only.
    rows = spark.createDataFrame([(p << 33, f"text {p}".encode()) for p in range(40)], "doc_id long, t binary")
    nodes = rows.select("doc_id", F.col("doc_id").alias("node"))
    packed = similar_texts.packed_texts(rows, nodes, nodes.where(F.col("doc_id") == 3 << 33).select("node"), 5)
    assert packed.count() == 1


def test_written_rows_leave_no_shuffle_files(spark):
    folders = [d.getPath() for d in spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()]

    def files():
        return {f for d in folders for f in glob.glob(f"{d}/*/shuffle_*")}

    before = files()
    kept = written(spark.range(1_000).groupBy((F.col("id") % 7).alias("k")).count(), "counted")
    deadline = time.monotonic() + 20  # Spark removes them in the background
    while files() - before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not files() - before and kept.count() == 7


def test_groups_that_just_miss_each_other_write_few_pairs(spark, monkeypatch):
    sizes = []
    plain = similar_texts.written

    def counted(df, label):
        out = plain(df, label)
        sizes.append((label, out.count()))
        return out

    monkeypatch.setattr(similar_texts, "written", counted)
    monkeypatch.setattr(similar_texts, "HOSTS", 30)
    rng = random.Random(4)
    base = sentence(rng, 300).split()
    other, texts = list(base), {}
    other[100:107] = sentence(rng, 7).split()
    for i in range(160):
        own = list(base if i % 2 else other)
        own[rng.randrange(120, 300)] = sentence(rng, 1)
        texts[i] = " ".join(own)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_texts.similar_texts(docs, words=2, percent=95).collect()}
    assert found == brute_force(texts, 2, 95) and {group for _, group in found.values()} == {0, 1}
    assert max(n for label, n in sizes if label in ("visits", "links", "untested-pairs")) <= 4 * len(texts)


def test_long_texts_that_share_a_sentence_are_not_compared(spark, monkeypatch):
    sizes = {}
    plain = similar_texts.written

    def counted(df, label):
        out = plain(df, label)
        sizes[label] = out.count()
        return out

    monkeypatch.setattr(similar_texts, "written", counted)
    rng = random.Random(6)
    # Words made up for the test; so many that count vectors of unrelated texts lie close together.
    texts = {i: " ".join(f"w{rng.randrange(10**6)}" for _ in range(6_000)) + " a sentence that all of them quote" for i in range(12)}
    texts[12] = texts[3].replace(" w", " changed w", 1)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in similar_texts.similar_texts(docs).collect()}
    assert found == {i: 3 if i == 12 else i for i in texts}
    assert sizes["untested-pairs"] == 0 and sizes.get("visits", 0) == 0


def test_links_in_several_batches_form_groups(spark):
    chain = [(i, i + 1) for i in range(0, 60)] + [(100, 101), (103, 102), (102, 101)]
    random.Random(2).shuffle(chain)
    links = [spark.createDataFrame(part, "a long, b long").repartition(5) for part in (chain[:40], chain[40:])]
    found = similar_texts.groups_of(links[1], similar_texts.groups_of(links[0])).collect()
    assert {r.node: r.component for r in found} == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 104)}


def test_long_words_made_to_collide_differ():
    # Thue-Morse words: sums of powers modulo a power of two agree for them, whatever the base.
    a, b = b"a", b"b"
    for _ in range(11):
        a, b = a + b, b + a
    assert shingles.word_hashes(a)[0] != shingles.word_hashes(b)[0]
