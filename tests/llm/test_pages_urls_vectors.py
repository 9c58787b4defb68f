from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from ledgerlens.llm import main_text, nearest, url_filter

PAGE = """<html><head><title>x</title></head><body><header>Site</header><nav><ul><li>a<li>b</ul></nav>
<div class="cookie-notice">We use cookies</div><main><article><header><h1>Title &amp; more</h1></header>
<p>One <span class="ad">buy</span>two<br>three &eacute; &#8212; <script>x("</p>")</script>four<p>Five<ul><li>i1<li>i2</ul>
<table><tr><td>c1<td>c2</table><section class="comments"><p>nice</p></section><form>f<input></form></article></main>
<aside>s</aside><footer>f</footer></body></html>"""


def test_main_text_of_one_page():
    assert main_text.main_text(PAGE) == "Title & more\n\nOne two three é — four\n\nFive\n\ni1\n\ni2\n\nc1\n\nc2"
    assert main_text.main_text("") == "" and main_text.main_text("plain < text & so") == "plain < text & so"
    assert main_text.main_text("<div>" * 5000 + "deep") == "deep"


def test_names_hide_only_what_they_name():
    for name in ("content has-sidebar", "no-sidebar", "social-policy", "menu-open"):
        assert main_text.main_text(f'<div class="{name}"><p>One</p><p>Two</p></div>') == "One\n\nTwo"
    for name in ("sidebar", "left ad", "ad-slot", "ad-300x250", "cookie-notice", "comment-list"):
        assert main_text.main_text(f'<div><div class="{name}"><p>x</p></div><p>One</p></div>') == "One"
    for tag in ("article", "main", "h1"):
        for around in ("div", "span"):
            assert main_text.main_text(f'<{around} class="banner"><{tag}>One</{tag}></{around}>') == "One"
    comments = '<div class="comments"><article class="comment"><p>x</p></article><article><p>y</p></article></div>'
    assert main_text.main_text(f"<article><p>One</p>{comments}</article>") == "One"


def test_names_say_what_stands_at_their_end():
    for name in ("post-comments", "user-comments", "site-footer", "main-nav", "topnav", "page-sidebar-wrapper"):
        assert main_text.main_text(f'<div><div class="{name}"><p>x</p></div><p>One</p></div>') == "One"


def test_an_article_in_a_page_wide_form_stays():
    inner = "<article><p>One</p><form><p>Your name</p></form></article>"
    assert main_text.main_text(f"<body><form>{inner}</form></body>") == "One"
    assert main_text.main_text(f'<body><div aria-hidden="true"><main>{inner}</main></div></body>') == "One"


def test_a_sentence_of_some_recipes_stays(spark):
    step = "<div>Heat the oven to 200 degrees.</div>"
    rows = [(i, f"http://food.example/r/{i}", f"<div><div>Our recipes</div><div>Recipe {i}</div>{step if i % 5 == 0 else ''}</div>") for i in range(60)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()}
    assert found == {i: f"Recipe {i}" + ("\n\nHeat the oven to 200 degrees." if i % 5 == 0 else "") for i in range(60)}


def test_templates_go_and_copied_articles_stay(spark):
    rows = [(i, f"http://Host.example/{i}", f"<div><div>Our site promises</div><p>Story {i} told.</p></div>") for i in range(20)]
    rows += [(100 + i, f"http://copies.example/{i}", "<article><p>The same article.</p></article>") for i in range(20)]
    rows += [(200, None, None), (200, None, None), (201, "http://host.example/x", ""), (None, "no scheme", "<p>text</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: (r.text, r.n_chars) for r in main_text.extract_main_text(pages).collect()}
    assert all(found[i][0] == f"Story {i} told." for i in range(20))
    assert all(found[100 + i] == ("The same article.", 17) for i in range(20))
    assert found[200] == found[201] == ("", 0) and found[None] == ("text", 4)
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


def test_each_section_of_a_host_has_its_own_templates(spark):
    rows = [(i, f"http://host.example/{i % 4}/{i}",
             f"<div><div>All about section {i % 4}</div><p>Story {i} told.</p></div>") for i in range(80)]
    rows += [(100 + i, f"http://host.example/a/{i}",
              f"<article><p>Article {i}.</p><div>Read more of our articles</div></article>") for i in range(12)]
    # One page under many addresses, and one article in pages that differ around it.
    rows += [(200 + i, f"http://host.example/?s={i}", "<div><p>The same page.</p></div>") for i in range(12)]
    rows += [(300 + i, f"http://host.example/b/{i}", f"<p>Page {i}</p><article><h1>Title</h1><div><p>Copied.</p></div></article>")
             for i in range(12)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()}
    assert found == ({i: f"Story {i} told." for i in range(80)} | {100 + i: f"Article {i}." for i in range(12)}
                     | {200 + i: "The same page." for i in range(12)} | {300 + i: "Title\n\nCopied." for i in range(12)})


URLS = [
    (1, "https://www.CheapPillsOnline.net/a"), (2, None), (3, "no scheme"), (4, "x://notexample.org/es/1"),
    (5, "http://a.example.org/es/?x"), (6, "http://example.org/en/12"), (7, "https://freecasinobonus.biz"),
    (8, "https://dailynews.net/sports/article"), (9, "http://org/q"), (10, "a\nb://H.ORG/p#f?"), (11, "http://example.org"),
    (12, "http://a.com/de/x"), (13, "http://a.com/fr/x"), (14, "http://a.com?u=/de/"), (None, ""), (1, "http://x.net/")]


def test_rules_come_before_words(spark):
    pages = spark.createDataFrame(URLS, "page_id long, url string")
    texts = spark.createDataFrame([("the news of the day is free online",), (None,)], "text string")
    found = [(r.page_id, r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, texts).collect()]
    assert set(found) == {
        (1, "www.cheappillsonline.net", "/a", None, "block"), (2, "", "", None, "allow"), (3, "", "", None, "allow"),
        (4, "notexample.org", "/es/1", "org/", "allow"), (5, "a.example.org", "/es/", "example.org/es/", "block"),
        (6, "example.org", "/en/12", "example.org/en/1", "block"), (7, "freecasinobonus.biz", "", None, "block"),
        (8, "dailynews.net", "/sports/article", None, "allow"), (9, "org", "/q", "org/", "allow"),
        (10, "h.org", "/p", "org/", "allow"), (11, "example.org", "", None, "allow"), (12, "a.com", "/de/x", "com/de/", "block"),
        (13, "a.com", "/fr/x", "com/fr/", "allow"), (14, "a.com", "", None, "allow"), (None, "", "", None, "allow"),
        (1, "x.net", "/", None, "allow")}
    assert url_filter.judge_urls(pages.limit(0), texts.limit(0)).count() == 0


def test_segmentation_takes_the_likeliest_words():
    segmenter = url_filter.Segmenter({"the": 900, "casino": 30, "free": 50, "bonus": 20, "no": 400, "news": 60, "a": 500})
    assert segmenter.split("freecasinobonus") == ("free", "casino", "bonus")
    assert segmenter.split("zzqx") == ("zzqx",) and segmenter.split("") == ()
    # All ways to split a short name, compared one by one.
    rng = random.Random(8)
    for _ in range(200):
        name = "".join(rng.choices(["the", "no", "a", "news", "s", "t", "free"], k=3))[:9]
        ways = [[name[a:b] for a, b in itertools.pairwise([0, *cuts, len(name)])]
                for n in range(len(name)) for cuts in itertools.combinations(range(1, len(name)), n)]
        best = min(sum(map(segmenter.cost, way)) for way in ways)
        assert sum(map(segmenter.cost, segmenter.split(name))) == pytest.approx(best)


def test_harmless_names_with_unwanted_endings_are_allowed(spark):
    hosts = {"essex.ac.uk": "allow", "middlesex.edu": "allow", "alphabets.net": "allow", "tibet.net": "allow",
             "cheapviagra.net": "block", "sexshop.net": "block", "sex.net": "block", "freeporn.net": "block"}
    pages = spark.createDataFrame([(i, f"http://{h}/", "x") for i, h in enumerate(hosts)], "page_id long, url string, host string")
    texts = spark.createDataFrame([("es ti alpha middle cheap news of the free shop " * 20,)], "text string")
    found = {r.host: r.verdict for r in url_filter.judge_urls(pages, texts).collect()}
    assert found == hosts


def test_words_of_unwanted_hosts_are_learned(spark):
    rows = [f"http://casino{i}.net/{'freispiele' if i % 2 else 'x'}/jetons" for i in range(800)]
    rows += [f"http://verein{i}.net/satzung" for i in range(800)] + ["http://other.net/freispiele/jetons", "http://one.net/satzung"]
    pages = spark.createDataFrame(list(enumerate(rows)), "page_id long, url string")
    texts = spark.createDataFrame([("freispiele jetons verein satzung other one " * 9 + "word " * 20_000,)], "text string")
    found = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, texts).collect()}
    assert found == {i: "block" if i < 800 or i == 1600 else "allow" for i in range(len(rows))}


def test_recall_ties_and_unusable_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(1500, 16))
    vectors[300:900] = vectors[300]  # a large group of equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [None] * 16), (2080, [1.0]),
             (None, [1.0] * 16), (5, vectors[5].tolist())]
    found: dict = {}
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    for r in nearest.nearest_neighbours(frame, centroids=8, sample=1000).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert set(found) == set(range(0, 1500, 20))
    hits = 0
    for query, rows in found.items():
        exact = vectors @ vectors[query]
        order = [i for i in np.lexsort((np.arange(1500), -exact.round(9))) if i != query][:20]
        rows.sort()
        assert [r[0] for r in rows] == list(range(1, 21)) and query not in {r[1] for r in rows}
        assert all(score == pytest.approx(exact[i], abs=1e-9) for _, i, score in rows)
        assert rows == sorted(rows, key=lambda r: (-r[2], r[1]))
        hits += len(set(order) & {r[1] for r in rows})
    assert hits >= 0.9 * 20 * len(found)
    assert nearest.nearest_neighbours(frame.where("vec_id >= 2000")).count() == 0
    assert nearest.nearest_neighbours(frame.where("vec_id in (0, 3)")).count() == 1


@pytest.mark.parametrize("spread", [0.5, 1.0])
def test_recall_with_differing_lengths(spark, spread):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(3000, 32))
    vectors *= np.exp(spread * rng.normal(size=(3000, 1))) / np.linalg.norm(vectors, axis=1, keepdims=True)
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in nearest.nearest_neighbours(frame, centroids=16).collect()}
    exact = {(q, int(i)) for q in range(0, 3000, 20)
             for i in [i for i in np.argsort(-(vectors @ vectors[q])) if i != q][:20]}
    assert len(found & exact) >= 0.9 * len(exact)


def test_each_length_of_vectors_is_searched(spark):
    rng = np.random.default_rng(11)
    rows = [(i, rng.normal(size=(8, 3, 1)[i % 3]).tolist()) for i in range(600)]
    found: dict = {}
    for r in nearest.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), k=3, recall=1.0).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id))
    for query in range(0, 600, 20):
        same = [i for i in range(600) if i != query and i % 3 == query % 3]
        best = sorted(same, key=lambda i: -np.dot(rows[i][1], rows[query][1]))[:3]
        assert len({i for _, i in found[query]} & set(best)) >= 2
        assert {i % 3 for _, i in found[query]} == {query % 3}


def test_clustered_vectors_need_little_of_the_index():
    rng = np.random.default_rng(12)
    shares = []
    for spread in (0.05, 5.0):
        points = np.repeat(rng.normal(size=(40, 16)), 50, axis=0) + spread * rng.normal(size=(2000, 16))
        points = nearest.levelled(points / np.linalg.norm(points, axis=1, keepdims=True), 1.0)
        grid = nearest.Grid(nearest.fit_centroids(points[:, :8], 16), nearest.fit_centroids(points[:, 8:], 16))
        shares.append(nearest.share_to_read(points, grid, 20, 0.95))
    assert shares[0] < 0.2 < shares[1]
