"""Stored customer summaries, frequent product sets, and event streams over restarts."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from ledgerlens.plans.baskets import also_bought_products, frequent_baskets, frequent_baskets_job
from ledgerlens.plans.customer_overlap import (add_sales, month_summaries, shared_customers_by_month,
                                               shared_customers_by_month_job, stored_summaries)
from ledgerlens.sources import read_table
from ledgerlens.streaming import visits
from ledgerlens.streaming.windows import run_to_sink


def exact_overlap(tx) -> dict:
    months = defaultdict(set)
    for r in tx.where("CustomerId is not null and InvoiceDate is not null").select(
            "CustomerId", F.date_format("InvoiceDate", "yyyy-MM-01").alias("m")).distinct().collect():
        months[dt.date.fromisoformat(r.m)].add(r.CustomerId)
    return {(a, b): (len(months[a] & months[b]), min(len(months[a]), len(months[b])))
            for a, b in itertools.combinations(sorted(months), 2)}


def assert_close(found, exact: dict):
    rows = {(r.month_a, r.month_b): r.shared for r in found.collect()}
    assert rows.keys() == exact.keys()
    assert all(abs(rows[k] - both) <= 0.05 * smaller + 1 for k, (both, smaller) in exact.items())


def test_shared_customers(spark, sf001, odd, tmp_dir):
    for folder in (sf001, odd):
        tx = read_table(spark, folder, "retail_tx")
        assert_close(shared_customers_by_month_job(spark, folder), exact_overlap(tx))
    # Month by month, with one month in two parts, gives the same as all at once.
    half = F.crc32(F.col("ProductCode").cast("binary")) % 2 == 0
    for part in (F.year("InvoiceDate") == 2016, (F.year("InvoiceDate") == 2017) & half, (F.year("InvoiceDate") == 2017) & ~half,
                 F.year("InvoiceDate") >= 2018):
        add_sales(tx.where(part), f"{tmp_dir}/summaries")
    assert_close(shared_customers_by_month(stored_summaries(spark, f"{tmp_dir}/summaries")), exact_overlap(tx))


def test_shared_customers_beyond_the_size_of_a_summary(spark):
    # Two made-up months with 30,000 and 6,000 customers, of whom 3,000 are in both, in summaries of 16,384 ids.
    ids = spark.range(33_000).select(F.col("id").cast("string").alias("CustomerId"), F.when(F.col("id") < 30_000, 1).otherwise(2).alias("m"))
    again = spark.range(3_000).select(F.col("id").cast("string").alias("CustomerId"), F.lit(2).alias("m"))
    tx = ids.unionByName(again).withColumn("InvoiceDate", F.make_timestamp(F.lit(2017), "m", F.lit(5), F.lit(0), F.lit(0), F.lit(0)))
    assert abs(shared_customers_by_month(month_summaries(tx, 14)).first().shared - 3_000) <= 0.05 * 6_000


def plain_sets(baskets: dict, one_in: int) -> dict:
    counts = Counter(s for items in baskets.values() for n in range(3, len(items) + 1)
                     for s in itertools.combinations(sorted(items), n))
    return {s: n for s, n in counts.items() if n >= 2 and n * one_in >= len(baskets)}


def test_frequent_baskets(spark, sf001, odd):
    rng = random.Random(5)
    made_up = [(i, f"P{min(rng.randrange(1, 14), rng.randrange(1, 14))}") for i in range(300) for _ in range(rng.randrange(1, 9))]
    tables = [(spark.createDataFrame(made_up, "InvoiceNumber long, ProductCode string"), 50)]
    tables += [(read_table(spark, folder, "retail_tx").select("InvoiceNumber", "ProductCode"), 10_000) for folder in (sf001, odd)]
    for tx, one_in in tables:
        baskets = defaultdict(set)
        for invoice, product in tx.collect():
            baskets[invoice].add(product)
        found = frequent_baskets(tx, one_in).collect()
        assert len(found) == len({tuple(r.products) for r in found})
        assert {tuple(r.products): r.invoices for r in found} == plain_sets(baskets, one_in)
    assert frequent_baskets(tables[0][0].limit(0)).count() == 0
    assert frequent_baskets_job(spark, sf001).columns == ["products", "invoices"]


def test_products_of_a_huge_invoice_are_paired_in_blocks(spark):
    rng = random.Random(6)
    rows = [(1, f"P{i:02}") for i in range(40)] + [(1, None), (None, "P01"), (None, "P02"), (1, "P07")]
    rows += [(rng.randrange(2, 60), f"P{rng.randrange(40):02}") for _ in range(300)]
    baskets = defaultdict(set)
    for invoice, product in rows:
        if invoice and product:
            baskets[invoice].add(product)
    together = Counter(pair for items in baskets.values() for pair in itertools.permutations(items, 2))
    expected = set()
    for product in {a for a, _ in together}:
        best = sorted((-n, b) for (a, b), n in together.items() if a == product)[:5]
        expected |= {(product, place, b, -n) for place, (n, b) in enumerate(best, 1)}
    tx = spark.createDataFrame(rows, "InvoiceNumber long, ProductCode string")
    for block in (3, 1_000):
        assert {tuple(r) for r in also_bought_products(tx, block=block).collect()} == expected


def event_files(spark, path: str, parts: list[list[tuple]]):
    """Made-up events, one file per part: id, minute, user, kind."""
    start = dt.datetime(2024, 1, 1)
    for rows in parts:
        rows = [(i, start + dt.timedelta(minutes=m), user, kind) for i, m, user, kind in rows]
        spark.createDataFrame(rows, visits.EVENTS).coalesce(1).write.mode("append").parquet(path)


def test_sessions_over_batches_and_restarts(spark, tmp_dir):
    folder, sink = f"{tmp_dir}/events", f"{tmp_dir}/slots"
    late = [[(1, 0, 1, "view"), (2, 61, 1, "view"), (3, 5, 2, "view"), (3, 5, 2, "view")], [(4, 30, 1, "click"), (5, 36, 2, "view")],
            [(6, 31, 1, "view"), (7, 10, 3, "view")]]
    for part in late:
        event_files(spark, folder, [part])
        visits.keep_visits(visits.read_events(spark, folder, 1), sink, f"{tmp_dir}/checkpoint")
    start = dt.datetime(2024, 1, 1)
    found = {(r.user_id, (r.session_start - start).seconds // 60, (r.session_end - start).seconds // 60, r.events)
             for r in visits.stored_sessions(spark, sink).collect()}
    assert found == {(1, 0, 61, 4), (2, 5, 5, 2), (2, 36, 36, 1), (3, 10, 10, 1)}


def test_errors_after_click_over_batches(spark, tmp_dir):
    folder = f"{tmp_dir}/events"
    rng = random.Random(1)
    rows = sorted(((i, rng.randrange(2000), rng.randrange(4), rng.choice(["click", "error", "view"])) for i in range(400)), key=lambda r: r[1])
    expected = {(c[0], e[0]) for c in rows for e in rows
                if c[3] == "click" and e[3] == "error" and c[2] == e[2] and 0 <= e[1] - c[1] <= 60}
    sink = f"{tmp_dir}/matches"
    for cut in range(0, 400, 100):
        part = rows[cut:cut + 100]
        event_files(spark, folder, [part[:50], part[50:] + part[-3:]])
        clicks, errors = (visits.read_events(spark, folder, files).where(F.col("event_type") == kind)
                          for kind, files in (("click", 1), ("error", 2)))
        run_to_sink(visits.errors_after_click(clicks, errors), sink, f"{tmp_dir}/checkpoint", "append")
    found = [(r.click_id, r.error_id) for r in spark.read.schema(visits.MATCHES).parquet(sink).collect()]
    assert len(found) == len(set(found)) and set(found) == expected
