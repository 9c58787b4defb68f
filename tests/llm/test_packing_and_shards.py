from __future__ import annotations

import random
import tempfile

import numpy as np
import pytest

from ledgerlens.llm import packing, token_shards, tokens


def test_every_piece_is_packed_once_and_fits():
    rng = random.Random(2)
    sizes = [min(4096, int(rng.lognormvariate(6, 1)) + 1) for _ in range(3000)]
    done = packing.pack(sizes)
    assert sorted(i for _, members in done for i in members) == list(range(3000))
    for capacity, members in done:
        held = sum(sizes[i] for i in members)
        assert held <= capacity and all(held > c for c in packing.LENGTHS if c < capacity)
    assert sum(c for c, _ in done) < 1.02 * sum(sizes)
    assert packing.pack([]) == [] and packing.pack([4096, 1]) == [(4096, [0]), (256, [1])]


def test_packed_documents_are_whole(odd_docs, no_docs):
    ranks = tokens.read_ranks()
    parts: dict = {}
    for row in packing.pack_documents(odd_docs, window_tokens=5000).collect():
        ends = [*row.starts[1:], row.n_tokens]
        assert len(row.token_ids) == row.n_tokens <= row.capacity
        for doc_id, start, end, offset in zip(row.doc_ids, row.starts, ends, row.offsets):
            parts.setdefault(doc_id, []).append((offset, row.token_ids[start:end]))
    for row in odd_docs.where("doc_id in (1, 4, 5, 8, 9, 10)").collect():
        ids = [i for _, piece in sorted(parts[row.doc_id]) for i in piece]
        assert ids == [*tokens.encode((row.text or "").encode(), ranks), tokens.end_of_text(ranks)]
    assert packing.pack_documents(no_docs).count() == 0


@pytest.mark.parametrize("text", ["", " ", "a  b\n\n c", "word " * 60_000, "é" * 150_000, " " * 250_000])
def test_long_texts_encode_as_in_one_piece(text):
    ranks = tokens.read_ranks()
    ids = tokens.encode(text.encode(), ranks)
    assert tokens.encoding(ranks).decode(ids) == text
    if not text.isspace():
        assert ids == tokens.encoding(ranks).encode_ordinary(text)


def test_cuts_change_no_id(monkeypatch):
    ranks, rng = tokens.read_ranks(), random.Random(9)
    plain = tokens.encoding(ranks).encode_ordinary
    long = ["word\n" * 42_000, "".join(rng.choices("漢字文本天地人。", k=200_000)), "x" * 200_000, "a" + " " * 21_000 + "\nb" + "\t" * 20_500]
    assert all(tokens.encode(text.encode(), ranks) == plain(text) for text in long)
    monkeypatch.setattr(tokens, "PIECE_CHARS", 7)
    monkeypatch.setattr(tokens, "LONGEST_SPACE", 4)
    for _ in range(5_000):
        text = "".join(rng.choices(["a", "'s", "12", " ", " ", "\n", "\t", "\u3000", "\x1c", "é漢", "!?"], k=40))
        assert tokens.encode(text.encode(), ranks) == plain(text), repr(text)


def test_permutation_takes_every_slot_once():
    for size in (1, 2, 3, 5, 64, 1000, 4097):
        for key in ("a", "b"):
            assert sorted(token_shards.permute(np.arange(size), size, key)) == list(range(size))
    assert token_shards.permute(np.arange(1000), 1000, "a").tolist() != token_shards.permute(np.arange(1000), 1000, "b").tolist()


def test_shards_hold_all_sequences_in_training_order(odd_docs, no_docs):
    ranks, length, slots = tokens.read_ranks(), 64, 100
    stop = tokens.end_of_text(ranks)
    docs = odd_docs.coalesce(1)
    folder = "file://" + tempfile.mkdtemp(prefix="token-shards-")
    shards = token_shards.write_token_shards(docs, folder, "epoch", length=length, shard_slots=slots).collect()
    stream = [i for r in docs.collect() for i in [*tokens.encode((r.text or "").encode(), ranks), stop]]
    stream += [stop] * (-len(stream) % length)
    size = len(stream) // length
    assert sum(s.n_sequences for s in shards) == size and len(shards) == -(-size // slots)
    order = token_shards.permute(np.arange(size), size, "epoch")
    expected = np.empty((size, length), np.uint16)
    expected[order] = np.array(stream, np.uint16).reshape(-1, length)
    assert (token_shards.read_slots(folder, 0, size + 9, length, slots) == expected).all()
    assert (token_shards.read_slots(folder, 95, 10, length, slots) == expected[95:105]).all()
    empty = "file://" + tempfile.mkdtemp(prefix="token-shards-")
    assert token_shards.write_token_shards(no_docs, empty).count() == 0
