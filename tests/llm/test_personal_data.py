from __future__ import annotations

import random
import re

import numpy as np
import pytest

from ledgerlens.llm import personal_data
from ledgerlens.llm.span_tagger import Tagger, best_labels
from ledgerlens.sources.tables import read_table

# All personal data here is made up for the test.
TEXTS = [
    None, "", "nothing here", "é anna.b@mail.example.org, a@b a@b.c@d.e @x.y x@.y..z@q.r-s", "1.2.3.4.5.6.7.8 256.1.1.1 001.02.3.0004 1.2.3",
    "4111 1111 1111 1111 and 4111-1111-1111-1112 4111  111111111111", "漢 +1 (017) 555-7713. +49 30 12 +1-234-567-8901-2345-6789",
    "x" * 200_000 + "@" + "y" * 10, "7" * 200_000, "+1" * 50_000, "@" * 10_000, "1.2.3.4@host.example"]


def luhn(text: str) -> bool:
    own = [int(c) for c in text if c.isdigit()][::-1]
    return (sum(own[::2]) + sum(sum(divmod(2 * d, 10)) for d in own[1::2])) % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, str]]:
    """The four patterns, each searched over the whole text."""
    def digits(m) -> int:
        return len(re.sub("[^0-9]", "", m[0]))

    found = [(m.start(), m.end(), "email") for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), m.end(), "ip") for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(p) <= 255 for p in m[0].split("."))]
    found += [(m.start(), m.end(), "card") for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 14 <= digits(m) <= 19 and luhn(m[0])]
    found += [(m.start(), m.end(), "phone") for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= digits(m) <= 15]
    return sorted(found, key=lambda s: (s[0], personal_data.KINDS.index(s[2])))


@pytest.fixture(scope="module")
def tagger(spark, sf001):
    return personal_data.train_tagger(read_table(spark, sf001, "documents").where("doc_id % 2 = 0"))


def test_patterns_equal_plain_search():
    rng = random.Random(6)
    texts = [t for t in TEXTS if t and len(t) < 1000]
    texts += ["".join(rng.choices("ab1.2@+- ()é4", k=rng.randrange(60))) for _ in range(20_000)]
    texts += ["".join(rng.choices("0123456789 -.", k=rng.randrange(40))) for _ in range(5_000)]
    for text in texts:
        data = text.encode()
        found = personal_data.pattern_spans(data)
        at = personal_data.in_characters(data, {p for s in found for p in s[:2]})
        assert [(at[a], at[b], k) for a, b, k in found] == plain_spans(text), text


def test_tagger_on_held_out_windows(spark, sf001, tagger):
    held_out = read_table(spark, sf001, "documents").where("doc_id % 2 = 1 and length(text) > 0").limit(300)
    windows, labels = personal_data.labelled_windows([r.text[-200:] for r in held_out.collect()], 1_500, seed=77)
    found = best_labels(tagger.scores(windows), tagger.weights[4])
    right = (found == labels) & (labels > 0)
    assert right.sum() > 0.9 * (labels > 0).sum() and right.sum() > 0.9 * (found > 0).sum()


def test_other_notations_are_found_across_windows(tagger):
    filler = "the and thing of here on the tion, " * 9
    for text, kind in (("(017) 555-7713", "phone"), ("maria (at) example.org", "email"), ("4111.1111.1111.1111", "card")):
        hits = 0
        for shift in range(0, 64, 7):
            before = filler[:100 + shift] + " "
            spans = personal_data.found_spans([f"{before}{text} {filler}".encode()], tagger)[0]
            hits += spans == [(len(before), len(before) + len(text), f"other_{kind}")]
        assert hits >= 8, (kind, hits)
    assert personal_data.found_spans([filler.encode(), b"on 2016-03-04 at 12:30, page 17"], tagger) == [[], []]


def test_gradients_match_differences():
    rng = np.random.default_rng(1)
    model = Tagger(3, hidden=3)
    model.weights = [w.astype(np.float64) for w in model.weights]
    windows, labels = rng.integers(0, 9, (4, 6)), rng.integers(0, 3, (4, 6))

    def loss() -> float:
        scores, moves = model.scores(windows), model.weights[4]
        ways, total = scores[:, 0], scores[np.arange(4)[:, None], np.arange(6), labels].sum() + moves[labels[:, :-1], labels[:, 1:]].sum()
        for t in range(1, 6):
            ways = np.logaddexp.reduce(ways[:, :, None] + moves, 1) + scores[:, t]
        return (np.logaddexp.reduce(ways, 1).sum() - total) / 4

    for weight, gradient in zip(model.weights, model.gradients(windows, labels)):
        place = np.unravel_index(np.abs(gradient).argmax(), weight.shape)
        weight[place] += 1e-3
        more = loss()
        weight[place] -= 2e-3
        assert abs((more - loss()) / 2e-3 - gradient[place]) < 1e-3
        weight[place] += 1e-3


def test_rows_are_kept(spark, tagger, odd_docs, no_docs):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.personal_data_report(personal_data.find_personal_data(docs, tagger)).collect()}
    assert len(found) == len(TEXTS) and found[3].n_email == 3 and found[5].n_card == 1 and found[0].spans == found[1].spans == ""
    assert personal_data.find_personal_data(odd_docs, tagger).count() == odd_docs.count()
    assert personal_data.find_personal_data(no_docs, personal_data.train_tagger(no_docs)).count() == 0
