from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlens.llm import language

# Words that make up the invented texts of each language.
WORDS = {"en": "the and of with that from this have were which about there would their".split(),
         "de": "der und die nicht eine sich auch werden über können schließlich zwischen haben".split(),
         "fr": "les des une dans pour qui être avec plus était leurs français également où".split()}


def invented(rng: random.Random, name: str, words: int) -> str:
    return " ".join(rng.choices(WORDS[name], k=words))


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(6)
    rows = [(i, invented(rng, name, rng.randint(3, 60)), name if i < 300 else None, f"host{i % 3}")
            for i in range(600) for name in [list(WORDS)[i % 3]]]
    rows += [(1000, "漢字の文章はここにあります。" * 9, None, None), (1001, None, None, None), (1002, "123 !!", "en", "x"),
             (None, "the and of with that", None, None), (1003, "", "en", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")


def test_held_out_accuracy(labelled):
    found = {r.doc_id: r for r in language.identify_languages(labelled).collect()}
    right = sum(found[i].language == list(WORDS)[i % 3] for i in range(300, 600))
    assert right >= 297 and len(found) == 605
    assert all(not found[i].accepted and found[i].language == "none" for i in (1000, 1001, 1002, 1003))
    assert found[None].language == "en"


def test_evidence_decides_where_the_text_does_not(spark, labelled):
    texts = labelled.unionByName(spark.createDataFrame([(5000, "die des", None, None), (5001, "die des", None, None)], labelled.schema))
    pages = [(i, list(WORDS)[i % 3], f"www.site.{['uk', 'de', 'fr'][i % 3]}") for i in range(600)]
    pages += [(5000, "de", "www.site.de"), (5001, "fr", "www.site.fr"), (5001, "fr", "www.site.fr"), (None, "de", None)]
    evidence = spark.createDataFrame(pages, "doc_id long, declared string, host string")
    found = {r.doc_id: r.language for r in language.identify_languages(texts, evidence).collect()}
    assert (found[5000], found[5001]) == ("de", "fr")


def test_texts_in_rare_or_unknown_languages_stay(spark, labelled):
    rare = [(2000, "ಕನ್ನಡ ಭಾಷೆಯ ಒಂದು ಸಣ್ಣ ಬರಹ ಇಲ್ಲಿದೆ", "kn", None), (2001, "これは日本語で書かれた短い文章です", None, None),
            (2002, "— … €", "en", None)]
    docs = labelled.where("doc_id < 600").unionByName(spark.createDataFrame(rare, labelled.schema))
    found = {r.doc_id: (r.language, r.accepted) for r in language.identify_languages(docs).collect()}
    assert found[2000] == ("kn", True) and found[2001][1] and found[2002] == ("none", False)
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    unlabelled = docs.where("doc_id % 20 = 0 or doc_id > 2000").withColumn("lang", F.lit(None).cast("string"))
    assert {r.doc_id for r in language.keep_identified(unlabelled, pages).collect()} == {*range(0, 600, 20), 2000, 2001}


def test_text_models_use_a_bounded_number_of_labels(labelled, monkeypatch):
    monkeypatch.setattr(language, "MOST_LANGUAGES", 2)
    names, model = language.fit_text_models(labelled.where("doc_id < 299"), "doc_id", "text", "lang", 20)
    assert len(names) == 2 and "en" in names and model.shape[1] == 3
    monkeypatch.undo()
    found = {r.doc_id: r.language for r in language.identify_languages(labelled, per_language=50).collect()}
    assert sum(found[i] == list(WORDS)[i % 3] for i in range(300, 600)) >= 295


def test_empty_table(labelled):
    assert language.identify_languages(labelled.limit(0)).count() == 0


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(9)
    base = invented(rng, "en", 200)
    # The credential is made up for the test.
    rows = [(0, base), (1, base), (2, base + " more words"), (3, "secret=abcdefghijklmnop " + invented(rng, "en", 90)),
            (4, "漢字" * 50), (5, None), (None, invented(rng, "de", 80))]
    rows += [(i, invented(rng, list(WORDS)[i % 3], 60)) for i in range(10, 70)]
    docs = spark.createDataFrame([(i, t, None if i == 4 else list(WORDS)[(i or 1) % 3], "src", len(t or "")) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    texts = {r.doc_id: r.text for r in kept.collect()}
    assert set(texts) == {0, 3, None, *range(10, 70)}
    assert texts[3].startswith("[assign] ")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {i for r in packed.collect() for i in r.doc_ids} == set(texts)
