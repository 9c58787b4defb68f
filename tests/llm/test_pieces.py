from __future__ import annotations

import random
import tempfile

import pyarrow as pa
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as protocol

from ledgerlens.llm import pieces


@pytest.fixture(scope="module")
def unigram_model():
    """The public model's pieces with made-up scores that fall with the rank, read as a unigram model."""
    model = protocol.ModelProto.FromString(pieces.read_model())
    model.trainer_spec.model_type = protocol.TrainerSpec.UNIGRAM
    for rank, piece in enumerate(model.pieces):
        if piece.type == piece.NORMAL:
            piece.score = -(4 + rank ** 0.3 + rank * 7919 % 1000 / 1000)
    return model.SerializeToString()


def test_ids_equal_the_models_own_encoder(odd_docs, no_docs):
    own = sentencepiece.SentencePieceProcessor(model_proto=pieces.read_model())
    expected = sorted((str(r.doc_id), own.encode(r.text or "")) for r in odd_docs.collect())
    encoded = pieces.encode_pieces(odd_docs, dictionary_words=2000)
    assert sorted((str(r.doc_id), r.piece_ids) for r in encoded.collect()) == expected
    decoded = pieces.decode_pieces(encoded).collect()
    assert sorted(r.decoded for r in decoded) == sorted(r.text or "" for r in odd_docs.collect())
    assert pieces.encode_pieces(no_docs).count() == 0


def test_fold_equals_the_rule_for_single_words(spark, unigram_model):
    words = ["▁the", "▁hello", "▁segmentation", "▁▁▁two", "漢字", "▁ünï", "xyzzy", "aaaaaaa"]
    frame = spark.createDataFrame([(w,) for w in words], "word string")
    for content in (pieces.read_model(), unigram_model):
        model = pieces.model_of(content)
        assert {r.word: r.cuts for r in pieces.encoded_words(frame, content).collect()} == {w: model.cut(w) for w in words}


def test_words_encoded_side_by_side_equal_single_ones():
    model, rng = pieces.model_of(pieces.read_model()), random.Random(5)
    words = ["".join(rng.choices("abehinorst▁é漢\0.,(=07", k=rng.randint(1, 24))) for _ in range(3_000)]
    assert model.merged_ids(words) == [model.ids(word, model.cut(word)) for word in words]
    assert model.merged_ids([]) == [] and model.merged_ids(["a"]) == [model.ids("a", [0, 1])]


def test_tasks_pass_ids_on_in_parts_and_forget_rare_words(monkeypatch):
    monkeypatch.setattr(pieces, "TOGETHER", 1_000)
    monkeypatch.setattr(pieces, "REMEMBERED", 50)
    content, rng = pieces.read_model(), random.Random(7)
    own = sentencepiece.SentencePieceProcessor(model_proto=content)
    texts = ["", *(" ".join("".join(rng.choices("aeinrst漢", k=rng.randint(1, 30))) for _ in range(20)) for _ in range(60)), ""]
    batch = pa.record_batch({"doc_id": pa.array(range(len(texts)), pa.int64()), "t": pa.array([t.encode() for t in texts])})
    known = {"▁the": pieces.packed(own.encode("the"))}
    rows = []
    for part in pieces.encoded_batches(iter([batch, batch.slice(0, 0), batch]), content, known):
        assert sum(len(texts[i].encode()) for i in part["doc_id"].to_pylist()) < 2_000
        assert len(known) <= 51
        rows += part.to_pylist()
    assert [(r["doc_id"], r["piece_ids"]) for r in rows] == [(i, own.encode(t)) for i, t in enumerate(texts)] * 2


def test_viterbi_path_scores_as_well_as_the_library(spark, unigram_model):
    path = tempfile.mkdtemp(prefix="pieces-") + "/unigram.model"
    with open(path, "wb") as out:
        out.write(unigram_model)
    own = sentencepiece.SentencePieceProcessor(model_proto=unigram_model)
    texts = ["The quick brown fox jumps over the lazy dog.", "internationalization of segmentations", "a b  c"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    score = lambda ids: sum(own.get_score(i) for i in ids)
    for row in pieces.encode_pieces(docs, model_file=path).collect():
        assert score(row.piece_ids) == pytest.approx(score(own.encode(texts[row.doc_id])), abs=1e-3)
        assert pieces.model_of(unigram_model).decode(row.piece_ids) == texts[row.doc_id]
