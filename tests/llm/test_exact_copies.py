from __future__ import annotations

import hashlib
import re

import pyarrow as pa

from ledgerlens.llm import exact_copies as ec


def test_fingerprints_compose_at_any_cut():
    text = bytes(range(33, 127)) * 40
    whole = ec.chunk_fingerprint(text)
    for cut in (0, 1, 999, len(text)):
        left, right = text[:cut], text[cut:]
        assert ec.join_fingerprints(ec.chunk_fingerprint(left), ec.chunk_fingerprint(right), len(right)) == whole
    assert ec.text_fingerprint(ec.chunks_of(text, 17)) == whole


def test_groups_equal_brute_force(odd_docs):
    solid = {}
    for row in odd_docs.collect():
        solid.setdefault(re.sub(r"[\x20\x09-\x0D]", "", row.text or ""), []).append((row.doc_id, len(row.text or "")))
    expected = []
    for text, rows in solid.items():
        first = min(rows, key=lambda r: (-r[1], r[0] is None, r[0] or 0))[0]
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected += [(i, first, len(rows), digest) for i, _ in rows]
    found = ec.exact_copies(odd_docs, chunk_bytes=64).collect()
    key = lambda r: tuple(str(x) for x in r)
    assert sorted([(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found], key=key) == sorted(expected, key=key)
    assert sum(r.kept for r in found) == len(solid)


def test_different_texts_with_one_fingerprint_stay_apart(spark):
    texts = [f"text {i:03d}" for i in range(40)] * 2
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    # A tiny prime makes fingerprints of equally long texts collide.
    prints = ec.fingerprints(docs, prime=7)
    assert ec.false_matches(docs, prints, prime=7).count() == prints.select("fingerprint").distinct().count() <= 7
    found = ec.exact_copies(docs, prime=7).collect()
    assert {(r.doc_id, r.keep_id, r.group_size) for r in found} == {(i, i % 40, 2) for i in range(80)}


def test_one_row_of_each_text_stays(odd_docs, no_docs):
    kept = ec.drop_exact_copies(odd_docs)
    texts = [re.sub(r"\s", "", r.text or "") for r in kept.collect()]
    assert len(texts) == len(set(texts)) == 9
    assert kept.columns == odd_docs.columns
    assert ec.exact_copies(no_docs).count() == ec.drop_exact_copies(no_docs).count() == 0


def test_only_texts_with_repeated_fingerprints_are_compared():
    texts = [b"one text", b"another text", b"a third text"]
    bits = bytearray(ec.FILTER_BITS // 8)
    bit = ec.text_fingerprint(ec.chunks_of(texts[1])) % ec.FILTER_BITS
    bits[bit >> 3] |= 1 << (bit & 7)
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.binary())], ["t"])
    sent = [row for out in ec.chunk_batches([batch], 64, ec.PRIME, bytes(bits)) for row in out.column("chunk").to_pylist()]
    assert sent == [b"anothertext"]
