"""Language identification that fuses text, declared language, address suffix and host.

Each document gets the posterior probability of every language from four sources:

* the likelihood of its whole text under byte-trigram models, one per language, and under a
  uniform model that stands for "none of them";
* the language that the page's markup declares;
* the suffix of the page's address;
* a prior of its host, smoothed towards that of its domain, that of the suffix, and that of all
  documents, in this order.

How far the last three can be trusted is counted over all documents with grouped aggregation,
taking the language that the text alone suggests. Texts never leave the tasks that read them: the
shuffles carry an id and a few numbers per document.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.rows import utf8, without_rows, written
from ledgerlens.operators import top_k, top_k_per_group
from ledgerlens.sources.tables import read_table

#: Buckets of hashed byte trigrams.
BUCKETS = 1 << 15
#: Labelled documents per language that the text models are fitted on.
SAMPLE_PER_LANGUAGE = 500
#: Labels that get a text model, the most frequent first; there are about as many written languages.
#: Documents with other labels keep these.
MOST_LANGUAGES = 1000
#: Parts in which the sample of a language is chosen first, so that no task reads a whole language.
SAMPLE_PARTS = 64
#: A text counts as at most this many independent trigrams, since neighbours depend on each other.
INDEPENDENT_TRIGRAMS = 40
#: Documents that a parent in the host hierarchy counts as.
PARENT_WEIGHT = 20.0
#: A text in no known language that compresses to less than this share of its bytes only repeats itself.
REPEATED_SHARE = 0.2
NONE = "none"
UNKNOWN = "unknown"

SPLIT_NUMBER = r"^[^:]*://[^/?#]*/[^?#]*?(\d+)"


def trigram_buckets(text: bytes) -> np.ndarray:
    """The hashed trigrams of a text's bytes in lower case, white space and digits taken as blanks."""
    flat = np.frombuffer(b" " + text.lower().translate(FLAT) + b" ", np.uint8).astype(np.uint32)
    codes = (flat[:-2] * 65_599 + flat[1:-1]) * 65_599 + flat[2:]
    codes = codes[flat[1:-1] != 32]  # those around a letter
    return (codes ^ (codes >> 15)) & (BUCKETS - 1)


FLAT = bytes(b if b > 64 else 32 for b in range(256))


def fit_text_models(docs: DataFrame, id_col: str, text_col: str, label_col: str,
                    per_language: int = SAMPLE_PER_LANGUAGE) -> tuple[list[str], np.ndarray]:
    """Languages and the log probabilities of trigrams in each, the uniform model last.

    The sample is the same on every run: the labelled documents with the smallest hashes of their
    ids, up to ``per_language`` of each of the ``MOST_LANGUAGES`` most frequent languages.
    """
    order = [F.xxhash64("id"), F.col("id")]
    labelled = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{label_col}`").alias("label")).where(
        "id is not null and trim(label) <> ''")
    frequent = top_k(labelled.groupBy("label").count(), [F.desc("count"), F.asc("label")], MOST_LANGUAGES).select("label")
    parts = labelled.join(F.broadcast(frequent), "label").withColumn("part", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(SAMPLE_PARTS)))
    chosen = top_k_per_group(top_k_per_group(parts, ["label", "part"], order, per_language), ["label"], order, per_language)
    chosen = chosen.select("id", "label").distinct()
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{label_col}`").alias("label"),
                        utf8(text_col).alias("t")).where("trim(label) <> ''").join(F.broadcast(chosen), ["id", "label"])

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for label, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = counts.setdefault(label, np.zeros(BUCKETS, np.int64))
                own += np.bincount(trigram_buckets(text), minlength=BUCKETS)
        for label, own in counts.items():
            used = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array([label] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(own[used], pa.int64())],
                ["label", "bucket", "n"])

    counted = (texts.select("label", "t").mapInArrow(count_batches, "label string, bucket int, n long")
               .groupBy("label", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages, rows = [], []
    for label, own in counted.groupby("label"):
        counts = np.zeros(BUCKETS)
        counts[own["bucket"]] = own["n"]
        if counts.any():
            languages.append(label)
            rows.append(np.log((counts + 0.05) / (counts.sum() + 0.05 * BUCKETS)))
    rows.append(np.full(BUCKETS, -math.log(BUCKETS)))
    return languages, np.stack(rows, axis=1).astype(np.float32)


def text_likelihoods(docs: DataFrame, model: np.ndarray, id_col: str, text_col: str, *more: Column) -> DataFrame:
    """Per row the log likelihood of its text in each language, relative to the best.

    It is null for a text without letters. ``repeated`` tells of a text in none of the languages
    whether it only repeats itself.
    """
    step = max(1, min(65_536, (1 << 24) // model.shape[1]))  # trigrams looked up at once
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), utf8(text_col).alias("t"), *more)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, repeated = [], []
            for text in batch.column(1).to_pylist():
                buckets = trigram_buckets(text)
                if len(buckets) and any(map(str.isalpha, text.decode("utf-8", "ignore"))):
                    mean = sum(model[buckets[i:i + step]].sum(0, dtype=np.float64)
                               for i in range(0, len(buckets), step)) / len(buckets)
                    mean = (mean - mean.max()) * min(len(buckets), INDEPENDENT_TRIGRAMS)
                else:
                    mean = None
                scores.append(mean)
                repeated.append(mean is not None and mean[-1] == 0
                                and len(zlib.compress(text)) < REPEATED_SHARE * len(text))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.list_(pa.float64())), pa.array(repeated, pa.bool_()),
                 *batch.columns[2:]], ["doc_id", "likelihoods", "repeated", *batch.schema.names[2:]])

    extra = "".join(f", {f.name} string" for f in rows.schema.fields[2:])
    return rows.mapInArrow(score_batches, f"doc_id long, likelihoods array<double>, repeated boolean{extra}")


def shares(counted: DataFrame, level: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Smoothed shares of the languages for each value of ``level``, towards those of its parent."""
    keys = list(dict.fromkeys([level, parent_key]))
    own = (counted.where(F.col(level).isNotNull()).groupBy(*keys, "guess").agg(F.sum("n").alias("n")).groupBy(*keys)
           .agg(F.map_from_entries(F.collect_list(F.struct("guess", "n"))).alias("counts"), F.sum("n").alias("total")))
    up = own.join(parent.withColumnRenamed("shares", "above"), parent_key, "left")
    return up.select(level, F.transform("above", lambda above, i: (
        F.coalesce(F.try_element_at("counts", i), F.lit(0)) + PARENT_WEIGHT * above)
        / (F.col("total") + PARENT_WEIGHT)).alias("shares"))


def identify_languages(docs: DataFrame, evidence: DataFrame | None = None, id_col: str = "doc_id",
                       text_col: str = "text", label_col: str = "lang", host_col: str | None = "source",
                       least: float = 0.5, per_language: int = SAMPLE_PER_LANGUAGE) -> DataFrame:
    """One row per document: its language, the probability of it, and whether it is accepted.

    ``evidence`` may hold for a document (``doc_id``) the ``declared`` language of its markup and
    the ``host`` of its address; without an address the document's own ``host_col`` is the host.
    When no language reaches the probability ``least``, the document's own label counts, or else
    ``unknown``. A document is rejected, with language ``none``, only when its text has no letters,
    or when it is in no known language, has no label and only repeats itself. Null ids are judged by text and host alone; of
    several evidence rows for one id the first by host and declaration counts.
    """
    languages, model = fit_text_models(docs, id_col, text_col, label_col, per_language)
    n = len(languages) + 1
    source = F.col(f"`{host_col}`").cast("string") if host_col else F.lit(None).cast("string")
    scored = text_likelihoods(docs, model, id_col, text_col, source.alias("source"),
                              F.col(f"`{label_col}`").cast("string").alias("label"))
    if evidence is None:
        evidence = docs.sparkSession.createDataFrame([], "doc_id long, declared string, host string")
    first = evidence.where("doc_id is not null").groupBy("doc_id").agg(
        F.min(F.struct("host", "declared")).alias("page"))
    labels = F.regexp_extract(F.col("page.host"), r"([^.]+\.[^.]+)$", 1)
    rows = written(scored.join(first, "doc_id", "left").select(
        "doc_id", "likelihoods", "repeated", "label", F.lower("page.declared").alias("declared"),
        F.coalesce("page.host", "source").alias("host"), F.coalesce(labels, F.lit("")).alias("domain"),
        F.regexp_extract(F.coalesce("page.host", F.lit("")), r"\.([^.]+)$", 1).alias("suffix"),
        (F.array_position("likelihoods", F.array_max("likelihoods")) - 1).cast("int").alias("guess")),
        "language-scores")

    counted = rows.where("guess is not null").groupBy("host", "domain", "suffix", "declared", "guess").agg(
        F.count(F.lit(1)).alias("n"))
    counted = written(counted.withColumn("everything", F.lit("")), "language-counts")
    even = docs.sparkSession.range(1).select(F.lit("").alias("everything"),
                                             F.array_repeat(F.lit(1.0 / n), n).alias("shares"))
    overall = shares(counted, "everything", even, "everything")
    by_suffix = shares(counted, "suffix", overall, "everything")
    by_domain = shares(counted.withColumn("domain", F.struct("domain", "suffix")), "domain", by_suffix, "suffix")
    by_host = shares(counted.withColumn("domain", F.struct("domain", "suffix"))
                     .withColumn("host", F.struct("host", "domain")), "host", by_domain, "domain")
    # What a declaration says about a language: its share among the language's documents.
    in_language = Window.partitionBy("guess")
    declared = (counted.where("declared is not null").groupBy("declared", "guess").agg(F.sum("n").alias("n"))
                .withColumn("share", (F.col("n") + 1) / (F.sum("n").over(in_language) + 20))
                .groupBy("declared").agg(F.map_from_entries(F.collect_list(F.struct("guess", "share"))).alias("said")))

    prior = written(by_host.select(F.col("host.host").alias("host"), F.col("host.domain.domain").alias("domain"),
                                   F.col("host.domain.suffix").alias("suffix"), "shares"), "host-priors")
    joined = (rows.join(written(declared, "declarations"), "declared", "left")
              .join(prior, ["host", "domain", "suffix"], "left"))
    logs = F.transform("likelihoods", lambda likelihood, i: (
        likelihood + F.log(F.coalesce(F.get("shares", i), F.lit(1.0 / n)))
        + F.when(F.col("said").isNull(), 0.0).otherwise(F.log(F.coalesce(F.try_element_at("said", i), F.lit(0.05))))))
    best = F.array_max("logs")
    weights = F.aggregate("logs", F.lit(0.0), lambda total, x: total + F.exp(x - best))
    names = F.array(*[F.lit(x) for x in [*languages, NONE]])
    result = joined.withColumn("logs", logs).select(
        "doc_id", "likelihoods", "repeated", "label",
        F.element_at(names, F.array_position("logs", best).cast("int")).alias("found"), (1 / weights).alias("probability"))
    language = (F.when(F.col("likelihoods").isNull(), NONE)
                .when((F.col("found") != NONE) & (F.col("probability") >= least), F.col("found"))
                .when(~F.trim("label").isin("", NONE), F.col("label")).when(F.col("repeated"), NONE).otherwise(UNKNOWN))
    return result.select("doc_id", language.alias("language"), "probability", (language != NONE).alias("accepted"))


def page_evidence(pages: DataFrame) -> DataFrame:
    """What pages say about the documents whose numbers their addresses end in."""
    return pages.select(
        F.expr(f"try_cast(nullif(regexp_extract(url, r'{SPLIT_NUMBER}', 1), '') as long)").alias("doc_id"),
        F.expr(r"nullif(regexp_extract(html, r'(?i)<html\b[^>]*?\blang\s*=\s*[\"\x27]?([a-z]+)', 1), '')").alias("declared"),
        F.expr("nullif(lower(regexp_extract(url, r'://([^/?#:]*)', 1)), '')").alias("host"),
    ).where("doc_id is not null")


def keep_identified(docs: DataFrame, pages: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are text in some language, known or not, with all their columns."""
    return without_rows(docs, identify_languages(docs, page_evidence(pages)), ~F.col("accepted"))


def document_languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of the ``documents`` of a data folder, with evidence from its ``pages``."""
    return identify_languages(read_table(spark, data_dir, "documents"),
                              page_evidence(read_table(spark, data_dir, "pages")))
