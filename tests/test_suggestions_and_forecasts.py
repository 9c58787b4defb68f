"""Suggestions, forecasts, suspicious sales and price models against plain computations."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.sql import register_functions
from ledgerlens.plans import fair_prices, forecasts, suggestions
from ledgerlens.sources import read_table
from ledgerlens.streaming import fraud
from ledgerlens.streaming.topic import read_topic

SALES = "CustomerId string, InvoiceNumber bigint, InvoiceDate timestamp, ProductCode string, Category string, Quantity int"
START = dt.datetime(2018, 1, 1, tzinfo=dt.timezone.utc)


def plain_popular(rows, k):
    """The popular list of each customer and the products on their last invoice."""
    lines, last = defaultdict(list), {}
    for r in rows:
        if r.CustomerId is not None and r.InvoiceDate is not None:
            lines[r.CustomerId].append((r.InvoiceDate, r.InvoiceNumber, r.ProductCode))
    own = {}
    for customer, bought in lines.items():
        invoice = max(bought)[1]
        last[customer] = {p for _, n, p in bought if n == invoice}
        own[customer] = {p for _, n, p in bought if n != invoice}
    buyers = Counter(p for products in own.values() for p in products)
    order = sorted(buyers, key=lambda p: (-buyers[p], p))
    return {c: [p for p in order if p not in own[c]][:k] for c in own if own[c]}, own, last


def test_suggestions_are_new_products_and_beat_the_popular_list(spark, odd, tmp_dir):
    tx = read_table(spark, odd, "retail_tx")
    popular, own, last = plain_popular(tx.select("CustomerId", "InvoiceDate", "InvoiceNumber", "ProductCode").collect(), 5)
    made = suggestions.suggested_products(tx, f"{tmp_dir}/s")
    found = defaultdict(dict)
    for r in made.products.collect():
        assert r.hit == (r.product_code in last[r.customer_id]) and r.product_code not in own[r.customer_id]
        found[r.customer_id][r["rank"]] = r.product_code
    hits = {r.method: (r.hits, r.delivered) for r in made.hits.collect()}
    assert hits["popular"][0] == sum(p in last[c] for c, places in popular.items() for p in places)
    assert {c: len(set(p.values())) for c, p in found.items()} == {c: len(p) for c, p in popular.items()}
    assert hits["learned"][1] == (hits["learned"][0] >= hits["popular"][0])
    if hits["popular"][1]:
        assert {c: [p[i] for i in sorted(p)] for c, p in found.items()} == popular


def test_learned_suggestions_win_where_customers_differ_in_taste(spark, tmp_dir):
    rng, rows = random.Random(5), []
    for c in range(120):  # made-up customers who each buy from one of three shelves only
        shelf = [f"{c % 3}-{i}" for i in range(12)]
        for n, p in enumerate(rng.sample(shelf, 8)):
            rows.append((f"c{c}", c * 100 + n // 2, START + dt.timedelta(days=n // 2), p, "x", 1))
    made = suggestions.suggested_products(spark.createDataFrame(rows, SALES), f"{tmp_dir}/s", k=4)
    hits = {r.method: (r.hits, r.delivered) for r in made.hits.collect()}
    assert hits["learned"][1] and hits["learned"][0] > 1.5 * hits["popular"][0]


def test_best_new_products_equal_scoring_all_but_few_are_scored(monkeypatch):
    rng, k, n = np.random.default_rng(7), 4, 3_000
    tastes = rng.normal(size=(n, 6)) / np.arange(1, n + 1)[:, None]
    wishes = rng.normal(size=(50, 6)).astype(np.float32)
    own = [sorted(rng.choice(60, rng.integers(0, 30), replace=False) + 1) for _ in wishes]
    scores = wishes.astype(float) @ tastes.T
    for row, places in zip(scores, own):
        row[np.array(places, int) - 1] = -np.inf
    batch = pa.RecordBatch.from_arrays(
        [pa.array(range(50), pa.int32()), pa.array(own, pa.list_(pa.int32())), pa.array(list(wishes), pa.list_(pa.float32())),
         pa.array([[-np.inf] * k] * 50), pa.array([[0] * k] * 50, pa.list_(pa.int32()))], ["user", "own", "features", "scores", "places"])
    monkeypatch.setattr(suggestions, "BLOCK", 100)
    scored, partition = [], np.argpartition
    monkeypatch.setattr(np, "argpartition", lambda values, *a, **o: scored.append(values.size) or partition(values, *a, **o))
    for first in (1, 1_001):  # in two parts, the second of which starts from the best of the first
        part = slice(first - 1, 1_000 if first == 1 else n)
        batch, = suggestions.best_new_places([batch], first, np.arange(1, n + 1, dtype=np.int32)[part], tastes[part], k)
    assert batch.column(4).to_pylist() == (np.argsort(-scores, axis=1)[:, :k] + 1).tolist()
    assert sum(scored) < 0.2 * scores.size


def test_no_suggestions_without_sales_or_earlier_invoices(spark, tmp_dir):
    once = [("a", 1, START, "p", "x", 1), (None, 2, START, "q", "x", 1), ("b", 3, None, "q", "x", 1)]
    for name, rows in [("none", []), ("once", once)]:
        assert suggestions.suggested_products(spark.createDataFrame(rows, SALES), f"{tmp_dir}/{name}").products.count() == 0


def test_forecasts_rest_on_earlier_sales_and_beat_the_average_month(spark, sf001):
    units = forecasts.monthly_units(read_table(spark, sf001, "retail_tx"))
    made = forecasts.category_forecasts(units)
    error = forecasts.forecast_errors(made).first()
    assert error.error <= 0.5 * error.average_error
    last = units.agg(F.max("month")).first()[0]
    changed = units.withColumn("units", F.when(F.col("month") > last - 3, F.col("units") * 7 + 1).otherwise(F.col("units")))
    again = {(r.category, r.month): r.forecast for r in forecasts.category_forecasts(changed).where("actual IS NOT NULL").collect()}
    rows = made.collect()
    assert again == {(r.category, r.month): r.forecast for r in rows if r.actual is not None}
    assert all(r.forecast >= 0 for r in rows) and set(Counter(r.category for r in rows).values()) == {6}


def test_forecast_of_steady_new_and_returned_sales(spark):
    rows = [("a", 24_000 + m, 10) for m in range(30)] + [("late", 24_029, 4), ("back", 24_010, -5)]
    made = forecasts.category_forecasts(spark.createDataFrame(rows, "category string, month int, units bigint")).collect()
    by = {(r.category, r.month): r for r in made}
    assert by["a", dt.date(2002, 7, 1)].actual is None and by["a", dt.date(2002, 6, 1)].actual == 10
    assert 8 < by["a", dt.date(2002, 6, 1)].forecast < 12
    assert by["late", dt.date(2002, 5, 1)].actual == 0 and by["late", dt.date(2002, 6, 1)].forecast == 0
    assert by["late", dt.date(2002, 7, 1)].forecast > 0 and by["back", dt.date(2002, 7, 1)].forecast == 0
    assert forecasts.category_forecasts(spark.createDataFrame([], "category string, month int, units bigint")).count() == 0


def test_suspicious_sales_equal_comparing_all_over_a_restart(spark, tmp_dir):
    rng, messages, sales = random.Random(3), [], {}
    for i in range(400):
        at = START + dt.timedelta(hours=rng.randrange(24 * 40))
        customer, country = rng.choice(["x", "y", "Y", "z"]) + str(rng.randrange(4)), rng.choice(["SE", " se ", "Fr", "fr", "de", ""])
        text = f'P,"a, b",B,C,s,1,1,0,1,9.5,{at:%Y-%m-%d %H:%M:%S},Online,7,{customer},{country}'
        text = rng.choice([text] * 12 + [text + ",more", "", text.replace("2018-", "18/")])
        messages.append(("t", i % 2, i, START, text))
        if text.count(",") == 15 and "18/" not in text and country:
            sales[i] = (customer, at, country.strip().lower())
    want = {}
    for i, (customer, at, _) in sales.items():
        near = {c for who, when, c in sales.values() if who == customer and abs(when - at) <= dt.timedelta(hours=24)}
        if len(near) > 1:
            want[i] = len(near)
    table = spark.createDataFrame(messages, "topic string, partition int, offset bigint, timestamp timestamp, value string")
    for part in ("offset % 3 = 0", "offset % 3 > 0"):
        table.where(part).repartition(3).write.mode("append").parquet(f"{tmp_dir}/topic")
        fraud.keep_placed_sales(read_topic(spark, f"{tmp_dir}/topic", max_files_per_trigger=2), f"{tmp_dir}/sales", f"{tmp_dir}/ckpt")
    found = fraud.stored_suspicions(spark, f"{tmp_dir}/sales").collect()
    assert len(found) == len(want) and {r.offset: r.countries for r in found} == want


def test_fair_prices_come_from_models_that_never_saw_the_stone(spark, sf001, tmp_dir):
    d = read_table(spark, sf001, "diamond_prices")
    fair_prices.train_price_models(d, f"{tmp_dir}/a", rounds=10)
    prices = fair_prices.fair_prices(d, f"{tmp_dir}/a")
    error = fair_prices.fair_price_errors(prices).first()
    assert prices.count() == d.count() and error.rmse <= 0.5 * error.mean_price_rmse
    # Other prices in one fold leave the fair prices of that fold as they are.
    own = fair_prices.fold_of(F.col("index"), fair_prices.FOLDS) == 0
    other = F.when((F.col("price") > 0) & own, F.col("price") * 3).otherwise(F.col("price"))
    fair_prices.train_price_models(d.withColumn("price", other.cast("float")), f"{tmp_dir}/b", rounds=10)
    again = fair_prices.fair_prices(d, f"{tmp_dir}/b").where(own)
    assert again.exceptAll(prices).count() == 0
    fair_prices.train_price_models(d.limit(0), f"{tmp_dir}/c")
    assert fair_prices.fair_prices(d, f"{tmp_dir}/c").where("fair_price IS NOT NULL").count() == 0


def test_session_functions_answer_from_sql(spark):
    assert len(register_functions(spark)) == 7
    row = spark.sql("""SELECT to_month(t), to_year(t), to_quarter(t), to_month_name(to_month(t)), to_quarter_name(to_quarter(t)),
                       format_amount(1234567.125), profit(25, 80) FROM VALUES (TIMESTAMP '2018-11-30 23:59:59+00:00') AS v(t)""").first()
    assert tuple(row) == (10, 2018, 4, "November", "4th Quarter", "1,234,567.12", 20.0)
    assert tuple(spark.sql("SELECT to_month(NULL), to_month_name(12), profit(NULL, 1)").first()) == (None, None, None)
