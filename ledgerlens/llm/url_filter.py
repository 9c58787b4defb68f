"""URL filter: allow and block rules, host word segmentation and naive Bayes.

A rule names a host, with all its subdomains, and the start of a path; the longest rule that fits
decides. All other addresses are judged by their words. Host names often run words together, so a
unigram model splits each name into its likeliest words with the Viterbi algorithm, and a
multinomial naive Bayes classifier scores the words of host and path.

The word frequencies come from the corpus itself, counted over all texts. Both classes are learned
from the addresses themselves: hosts whose names hold a listed term are examples of unwanted sites,
all others of usual ones. Each host's words count once, so a large site doesn't drown out the
others. The listed terms are what the unwanted class starts from while there are few examples.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.rows import written
from ledgerlens.sources.tables import read_table

#: Host, start of the path, and what happens to addresses under them.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

# Words that mark sites which are kept out of a training corpus.
UNWANTED = """ads adserver adult bet bets betting bingo botnet casino casinos clickbait crack cracked
    escort escorts fetish gambling hookup jackpot keygen lottery malware milf nude nudes payday phishing
    pill pills pirated poker porn porno roulette scam sex sexy slots spam sportsbook torrent viagra warez
    webcam xxx""".split()
# Words of ordinary addresses, which also teach the segmenter words that texts may lack.
USUAL = """about api app archive article articles bank blog book books cheap city cloud club code college
    community company credit data deals design dev digital docs drugs edu education en events example family
    farm food forum free gallery garden green group guide health help history home house html http image
    images index info journal lab library life loan local magazine mail market media mobile museum music net
    network news online open page pages paper people pharmacy photo photos post posts press project public
    radio research review reviews school science search service services shop site society sport sports
    static store story studio support team tech times today track travel university video weather web wiki
    win work world www""".split()
#: Unwanted addresses hold ordinary words too; this share of their words is from the list above.
LISTED_SHARE = 0.15
#: With so many words of unwanted hosts, these words make up a quarter of the unwanted class; with ever more, a half.
FEW_EXAMPLES = 1000
#: What a word counts that no ordinary host has.
UNSEEN = 0.02

#: The segmenter knows the words that are at least one in so many, up to a greatest length.
VOCABULARY = 1_000_000
LONGEST_WORD = 24
#: The share of addresses that are unwanted, before their words are known.
UNWANTED_SHARE = 0.05


def address_parts(url_col: str = "url") -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path; both empty without a ``://``."""
    url = F.coalesce(F.col(f"`{url_col}`"), F.lit(""))
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    capitals, small = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(host, capitals, small), F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, as ``host/path`` text, and its verdict; null without one."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for name, start, decision in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == name) | F.endswith(host, F.lit(f".{name}"))) & F.startswith(path, F.lit(start))
        rule = F.when(fits, name + start).otherwise(rule)
        verdict = F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def corpus_words(texts: DataFrame, text_col: str = "text", most: int = VOCABULARY) -> dict[str, int]:
    """Words of two or more letters that are at least one in ``most`` of all, with their counts.

    There can't be more than ``most`` such words, whatever the corpus.
    """
    words = F.explode(F.split(F.lower(F.col(f"`{text_col}`")), r"[^\p{L}]+"))
    counts = written(texts.select(words.alias("word")).where(f"length(word) between 2 and {LONGEST_WORD}")
                     .groupBy("word").count(), "word-counts")
    total = counts.agg(F.sum("count")).first()[0] or 0
    return {r["word"]: r["count"] for r in counts.where(F.col("count") * most >= total).collect()}


class Segmenter:
    """Splits names into their likeliest words under a unigram model."""

    def __init__(self, counts: dict[str, int]):
        total = sum(counts.values()) + 1
        self.costs = {word: math.log(total / n) for word, n in counts.items()}
        self.unknown = math.log(total) + 2
        self.split = lru_cache(maxsize=100_000)(self.split_name)

    def cost(self, word: str) -> float:
        """Unknown strings cost more the longer they are, but less than a chain of single letters."""
        return self.costs.get(word, self.unknown + 2.5 * len(word))

    def split_name(self, name: str) -> tuple[str, ...]:
        best, last = [0.0], [0]
        for stop in range(1, len(name) + 1):
            first = max(0, stop - LONGEST_WORD)
            cost, start = min((best[i] + self.cost(name[i:stop]), i) for i in range(first, stop))
            best.append(cost)
            last.append(start)
        words, stop = [], len(name)
        while stop:
            words.append(name[last[stop]:stop])
            stop = last[stop]
        return tuple(reversed(words))

    def words(self, text: str) -> list[str]:
        """The words of a text that tell something about it.

        Names end in short words by chance, as in "essex", "tibet" or "alphabets". So inside a longer name a word
        of up to three letters, or its plural, counts only at the start and before a longer word.
        """
        found = []
        for name in re.findall(r"[^\W\d_]+", text.lower()):
            parts = self.split(name)
            found += [part for i, part in enumerate(parts) if len(parts) == 1 or len(part.removesuffix("s")) > 3
                      or i == 0 and len(parts[1]) > 3 and parts[1] in self.costs]
        return found


def host_name(host: str) -> str:
    """The host without its public suffix, which says nothing about its subject."""
    return host.rpartition(".")[0]


def word_counts(addresses: DataFrame, known: dict[str, int],
                most: int = VOCABULARY) -> tuple[dict[str, int], dict[str, int]]:
    """On how many usual hosts, and on how many unwanted ones, each word of name or path occurs.

    A host is an example of the unwanted ones when its name holds a listed term.
    """
    listed = frozenset(UNWANTED)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = Segmenter(known)
        for batch in batches:
            names = [segmenter.words(host_name(h)) for h in batch.column(0).to_pylist()]
            found = [sorted({*name, *segmenter.words(p)}) for name, p in zip(names, batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([not listed.isdisjoint(n) for n in names], pa.bool_()),
                 pa.array(found, pa.list_(pa.string()))], ["host", "unwanted", "words"])

    by_host = (addresses.select("host", "path").mapInArrow(split_batches, "host string, unwanted boolean, words array<string>")
               .select("host", "unwanted", F.explode("words").alias("word")).distinct())
    counts = written(by_host.groupBy("word").agg(F.count_if(~F.col("unwanted")).alias("usual"),
                                                 F.count_if("unwanted").alias("unwanted")), "host-words")
    totals = counts.agg(F.sum("usual"), F.sum("unwanted")).first()
    often = [F.col(c) * most >= (total or 0) for c, total in zip(("usual", "unwanted"), totals)]
    rows = counts.where(often[0] & (F.col("usual") > 0) | often[1] & (F.col("unwanted") > 0)).collect()
    return {r.word: r.usual for r in rows if r.usual}, {r.word: r.unwanted for r in rows if r.unwanted}


def word_weights(usual: dict[str, int], unwanted: dict[str, int]) -> tuple[dict[str, float], float]:
    """Per word the log odds of unwanted against usual, and those of a word that is in neither."""
    counted = {word: n for word, n in usual.items() if word not in UNWANTED}
    for word in USUAL:
        counted[word] = counted.get(word, 0) + 5
    words = counted.keys() | unwanted.keys() | set(UNWANTED)
    examples = sum(unwanted.values())
    learned = 0.5 * examples / (examples + FEW_EXAMPLES)
    total = sum(counted.values()) + UNSEEN * len(words)

    def weight(word: str) -> float:
        ordinary = (counted.get(word, 0) + UNSEEN) / total
        listed = LISTED_SHARE / len(UNWANTED) if word in UNWANTED else 0.0
        seen = unwanted.get(word, 0) / max(1, examples)
        return math.log((learned * seen + (1 - learned) * (listed + (1 - LISTED_SHARE) * ordinary)) / ordinary)

    return {word: weight(word) for word in words}, math.log((1 - learned) * (1 - LISTED_SHARE))


def judge_urls(pages: DataFrame, texts: DataFrame, id_col: str = "page_id", url_col: str = "url",
               text_col: str = "text", rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict and the classifier's log odds.

    ``rule`` is the rule that decided, or null when the words did. An address without ``://`` has an
    empty host and path and no words, so it is allowed, as is any without known words. Repeated rows
    and null ids are returned as they come.
    """
    known = corpus_words(texts, text_col)
    # Listed words count as frequent, so that names made of them split where texts lack them.
    often = max([*known.values(), 1]) // 100 + 1
    names = known | {w: max(known.get(w, 0), often) for w in [*UNWANTED, *USUAL] if len(w) > 1}
    host, path = address_parts(url_col)
    rows = pages.select(F.col(f"`{id_col}`").cast("long").alias("page_id"), host.alias("host"), path.alias("path"))
    weights, other = word_weights(*word_counts(rows, names))
    prior = math.log(UNWANTED_SHARE / (1 - UNWANTED_SHARE))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = Segmenter(names)
        for batch in batches:
            scores = [prior + sum(weights.get(w, other) for w in segmenter.words(f"{host_name(h)} {p}"))
                      for h, p in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                             ["page_id", "host", "path", "log_odds"])

    scored = rows.mapInArrow(score_batches, "page_id long, host string, path string, log_odds double")
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    by_words = F.when(F.col("log_odds") > 0, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", rule.alias("rule"),
                         F.coalesce(verdict, by_words).alias("verdict"), "log_odds")


def page_verdicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on the addresses of ``pages``, with word frequencies from ``documents``."""
    return judge_urls(read_table(spark, data_dir, "pages"), read_table(spark, data_dir, "documents"))
