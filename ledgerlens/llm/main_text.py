"""Main text of web pages, with site templates removed.

A first pass hashes the element subtrees of every page; Spark counts on how many pages of a host
each one occurs. Subtrees that recur on many pages of a host are templates, however large the host
is, since its sections and languages may each have their own. A second pass leaves them out, along
with what markup itself marks as navigation, adverts, forms, notices, comments or code.

A text that many pages copy stays whole: pages with the same text count as one, paragraphs,
headings and lists of an article are never taken for a template, and an article keeps all its
blocks when nothing but headings would be left of it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.rows import written
from ledgerlens.sources.tables import read_table

#: A subtree is a template when it is on so many pages of a host that differ in their text, and there only in
#: sections of the host (the first part of the path) where it is on so large a share of them.
LEAST_PAGES = 10
LEAST_SHARE = 0.25

# Elements whose content is never main text.
LEFT_OUT = frozenset("""nav footer aside script style noscript template button select textarea
    svg iframe object title dialog menu canvas audio video""".split())
# Names in class, id or role that mark an element as no part of the article.
MARKS = frozenset("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion
    nav navbar navigation menu breadcrumb breadcrumbs sidebar footer masthead banner cookie cookies consent
    notice notification popup modal overlay newsletter subscribe signup login comment comments disqus
    related recommended share sharing social widget skip complementary contentinfo topnav subnav sidenav""".split())
COMMENTS = frozenset(("comment", "comments"))
# Words that may follow a mark, as in "ad-slot".
SHAPES = frozenset("""area bar block box container inner item items link links list panel posts section slot
    unit wrap wrapper""".split())
# First words that turn a name into a remark about the page, as in "has-sidebar".
REMARKS = frozenset("has no not with without is hide hides show shows toggle".split())
TELLING = frozenset(("class", "id", "role", "hidden", "aria-hidden", "style"))
# Elements that begin and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav
    ol option p pre section summary table tbody td tfoot th thead tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd blockquote pre table tbody thead tr td th figure".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Start tags that end an open element before them, and elements that keep those outside open.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
        "td": {"td", "th"}, "th": {"td", "th"}}
SCOPES = frozenset("table ul ol dl div section article main aside nav footer header form body html td th".split())


def marked(names: str, marks: frozenset[str]) -> bool:
    """Whether one of the names, separated by white space, names a mark.

    The last word says what a name stands for, as in "site-footer", but for words like "list" or "box".
    """
    for name in names.split():
        words = re.findall(r"(?<![a-z0-9])[a-z]+", name)
        kind = [w for w in words if w not in SHAPES]
        if kind and kind[-1] in marks and words[0] not in REMARKS:
            return True
    return False


class Element:
    """An open element: where its text and subtrees began, and what its subtree's hash is made of.

    ``marked`` elements are left out by their names, or as forms, unless they turn out to hold the article.
    """

    __slots__ = ("tag", "hidden", "marked", "main", "first", "first_subtree", "holds_article", "digest")

    def __init__(self, tag: str, hidden: bool, marked: bool, main: bool, first: int, first_subtree: int):
        self.tag, self.hidden, self.marked, self.main = tag, hidden, marked, main
        self.first, self.first_subtree, self.holds_article = first, first_subtree, False
        self.digest = hashlib.blake2b(tag.encode(), digest_size=8)


class Page(HTMLParser):
    """Reads one page into blocks of text and the subtrees they stand in.

    ``blocks`` holds for each block its text, whether it is in an article or main element, and
    whether it is a heading;
    ``subtrees`` the hash of each closed element that may be a template, and its range of blocks.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, bool, bool]] = []
        self.subtrees: list[tuple[int, int, int]] = []
        self.open = [Element("", False, False, False, 0, 0)]
        self.articles = 0  # open article elements
        self.text: list[str] = []
        self.muted, self.muted_depth = "", 0  # the inline element whose content is left out
        self.muted_by_name = False
        self.feed(html)
        self.close()
        while len(self.open) > 1:
            self.pop()
        self.flush()

    def flush(self) -> None:
        block = " ".join("".join(self.text).split())
        self.text.clear()
        if block:
            here = self.open[-1]
            here.digest.update(block.encode("utf-8", "replace"))
            if not here.hidden:
                self.blocks.append((block, here.main, here.tag in HEADINGS))

    def pop(self) -> None:
        self.flush()
        done = self.open.pop()
        above = self.open[-1]
        above.digest.update(done.digest.digest())
        self.articles -= done.tag == "article"
        if done.marked and not done.holds_article:
            del self.blocks[done.first:], self.subtrees[done.first_subtree:]
        elif not done.hidden:
            # An article inside another one is a comment or a teaser.
            above.holds_article |= (done.holds_article or done.tag in ("main", "h1")
                                    or done.tag == "article" and not self.articles)
        prose = done.main and done.tag in PROSE or done.tag in ("article", "main", "body", "html")
        if not done.hidden and not prose and len(self.blocks) > done.first:
            key = int.from_bytes(done.digest.digest(), "big", signed=True)
            self.subtrees.append((key, done.first, len(self.blocks)))

    def left_out(self, tag: str, attrs: dict[str, str]) -> bool:
        """Whether the element is by its tag, role or visibility no part of the article."""
        if tag in LEFT_OUT or tag == "header" and not self.open[-1].main:
            return True
        if not attrs or tag in ("html", "body", "main"):
            return False
        return (marked(attrs.get("role", ""), COMMENTS if tag == "article" else MARKS) or "hidden" in attrs
                or "display:none" in attrs.get("style", "").replace(" ", ""))

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.muted_by_name and tag in ("article", "main", "h1"):
            self.muted = ""
        if self.muted:
            self.muted_depth += tag == self.muted
            return
        if tag in VOID:
            self.text.append(" ")
            if tag == "hr":
                self.flush()
            return
        telling = {name: (value or "").lower() for name, value in attrs if name in TELLING}
        names = f"{telling.get('class', '')} {telling.get('id', '')}" if telling else ""
        # Some sites put the whole page into a form, or hide it from readers while a dialog is open.
        by_name = tag not in ("html", "body", "main") and (
            tag == "form" or telling.get("aria-hidden") == "true" or marked(names, COMMENTS if tag == "article" else MARKS))
        if tag in BLOCKS:
            self.flush()
            self.end_implied(tag)
            above = self.open[-1]
            self.open.append(Element(tag, above.hidden or self.left_out(tag, telling), by_name,
                                     above.main or tag in ("article", "main"), len(self.blocks), len(self.subtrees)))
            self.articles += tag == "article"
        elif (hidden := self.left_out(tag, telling)) or by_name:
            self.muted, self.muted_depth, self.muted_by_name = tag, 1, not hidden

    def end_implied(self, tag: str) -> None:
        """A new block ends an open paragraph, and an item the item before it."""
        for place in range(len(self.open) - 1, 0, -1):
            if self.open[place].tag == "p" or self.open[place].tag in ENDS.get(tag, ()):
                while len(self.open) > place:
                    self.pop()
                return
            if self.open[place].tag in SCOPES:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag == self.muted:
            self.muted_depth -= 1
            if not self.muted_depth:
                self.muted = ""
            return
        if tag not in BLOCKS:
            return
        for place in range(len(self.open) - 1, 0, -1):
            if self.open[place].tag == tag:
                self.muted = ""  # an inline element that was never closed ends with its block
                while len(self.open) > place:
                    self.pop()
                return
            if self.open[place].tag in SCOPES and tag not in SCOPES:
                return

    def handle_data(self, data: str) -> None:
        if not self.muted:
            self.text.append(data)


def main_text(html: str, templates: frozenset[int] = frozenset()) -> str:
    """The page's main text, blocks joined by an empty line; ``templates`` are subtrees to leave out."""
    page = Page(html)
    gone = {i for key, first, stop in page.subtrees if key in templates for i in range(first, stop)}
    article = [i for i, (_, main, _) in enumerate(page.blocks) if main]
    if all(i in gone or page.blocks[i][2] for i in article):
        gone.difference_update(article)
    return "\n\n".join(page.blocks[i][0] for i in article or range(len(page.blocks)) if i not in gone)


def host_of(url_col: str = "url"):
    return F.lower(F.regexp_extract(F.coalesce(F.col(f"`{url_col}`"), F.lit("")), r"://([^/?#]*)", 1))


def page_templates(pages: DataFrame, least_pages: int = LEAST_PAGES, least_share: float = LEAST_SHARE) -> DataFrame:
    """For each host and ``content`` the hashes of the templates in it; a page without any has no row.

    ``pages`` has the columns host, section, content (a hash of the html) and html.
    """
    def subtree_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, keys = [], []
            for html in batch.column(2).to_pylist():
                page = Page(html)
                text = "\n".join(block[0] for block in page.blocks).encode("utf-8", "replace")
                texts.append(int.from_bytes(hashlib.blake2b(text, digest_size=8).digest(), "big", signed=True))
                keys.append(list({key for key, _, _ in page.subtrees}))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.int64()), pa.array(keys, pa.list_(pa.int64())), batch.column(3)],
                ["host", "content", "text", "subtrees", "section"])

    found = written(pages.select("host", "content", "html", "section")
                    .mapInArrow(subtree_batches, "host string, content long, text long, subtrees array<long>, section string"),
                    "page-subtrees")
    rows = found.select("host", "section", "content", "text", F.explode("subtrees").alias("subtree"))
    often = rows.groupBy("host", "subtree").agg(F.countDistinct("text").alias("n")).where(F.col("n") >= least_pages)
    sections = found.groupBy("host", "section").agg(F.countDistinct("text").alias("pages"))
    here = (rows.join(often.select("host", "subtree"), ["host", "subtree"], "left_semi")
            .groupBy("host", "section", "subtree").agg(F.countDistinct("text").alias("n")))
    templates = written(here.join(sections, ["host", "section"]).where(F.col("n") >= least_share * F.col("pages"))
                        .select("host", "section", "subtree"), "host-templates")
    return rows.join(templates, ["host", "section", "subtree"]).groupBy("host", "content").agg(
        F.collect_set("subtree").alias("templates"))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                      least_pages: int = LEAST_PAGES) -> DataFrame:
    """One row per page: page_id, url, the main text and its length in code points.

    A block that recurs on many pages and a good share of its section goes, also from an article in plain ``div`` blocks.
    A page without html or without main text gets an empty text. Repeated rows and null ids are
    returned as they come; pages without an address form one host.
    """
    rows = pages.select(F.col(f"`{id_col}`").cast("long").alias("page_id"), F.col(f"`{url_col}`").alias("url"),
                        F.coalesce(F.col(f"`{html_col}`"), F.lit("")).alias("html"), host_of(url_col).alias("host"))
    section = F.regexp_extract(F.coalesce("url", F.lit("")), r"://[^/?#]*/([^/?#]+)/", 1)
    rows = rows.withColumn("content", F.xxhash64("html")).withColumn("section", section)
    templates = written(page_templates(rows, least_pages), "page-templates")

    def text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html, frozenset(keys or ())) for html, keys in
                     zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    # The planner broadcasts the templates when their files are small and splits hot pages otherwise.
    return rows.join(templates, ["host", "content"], "left").select("page_id", "url", "html", "templates").mapInArrow(
        text_batches, "page_id long, url string, text string, n_chars long")


def page_texts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of the ``pages`` of a data folder."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
