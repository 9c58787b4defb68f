"""Customer, basket and cleaning reports, stored stream sales, feeds and shortest ways.

Expected values are written by hand or computed by plain loops.
"""

from __future__ import annotations

import csv
import datetime as dt
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.operators.graph import shortest_distances
from ledgerlens.operators.ranking import running_count
from ledgerlens.plans import airports, cleaning, customers, retail
from ledgerlens.streaming import feed, publish, sales_store, topic, windows


def line(brand="b", quantity="1", amount="1.5", time="2018-03-01 10:00:00", code="P1", text="tube"):
    return f"{code},{text},{brand},c,s,1.0,5,0,{quantity},{amount},{time},web,7,c1,FR"


def send(spark, path, values, first=0):
    rows = [("t", 0, first + i, dt.datetime(2018, 3, 1), v) for i, v in enumerate(values)]
    spark.createDataFrame(rows, topic.TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def sales(spark, rows):
    """Sales lines from (code, brand, quantity, amount, date, invoice, customer)."""
    full = [(c, "x", b, "c", "s", 1.0, 5, 0, q, a, d, "web", i, u, " fr") for c, b, q, a, d, i, u in rows]
    return spark.createDataFrame(full, retail.TX_SCHEMA)


def test_running_count_over_many_partitions(spark):
    rows = [(g, i, (i * 7) % 5) for g in ("a", "b") for i in range(300)] + [("c", 1, 4)]
    found = running_count(spark.createDataFrame(rows, "g string, i int, n int").repartition(9), "g", "i", "n", "up_to").collect()
    assert len(found) == 601
    assert all(r.up_to == sum(n for g, i, n in rows if g == r.g and i <= r.i) for r in found if r.i % 37 == 1)


def test_customer_scores_with_ties_and_missing_values(spark, tmp_dir):
    day = dt.datetime(2018, 1, 1)
    tx = sales(spark, [("P", "b", 1, None, None, 1, "a"), ("P", "b", 1, 2.0, day, 1, "b"), ("P", "b", 1, 2.0, day, 1, "c"),
                       ("P", "b", 1, 2.0, day, 1, "d"), ("P", "b", 1, 9.0, day, 1, "e"), ("P", "b", 1, 1.0, day, 2, "e"),
                       ("P", "b", 1, 9.0, day, 3, None)])
    found = {r.customer_id: (r.recency_score, r.frequency_score, r.value_score)
             for r in customers.customer_value_scores(tx, f"{tmp_dir}/customers").collect()}
    assert found == {"a": (1, 4, 1), "b": (5, 4, 4), "c": (5, 4, 4), "d": (5, 4, 4), "e": (5, 5, 5)}
    assert customers.customer_value_scores(tx.limit(0), f"{tmp_dir}/none").count() == 0


def test_cleaning_twice_changes_nothing(spark):
    tx = sales(spark, [("P", b, 1, 1.0, None, 1, None) for b in ("Émil", " émil", "émil", "ÉMIL ", "", " ", None, "x", "x")])
    once = cleaning.clean_sales_lines(tx)
    assert sorted(str(r.Brand) for r in once.collect()) == ["", "None", "x", "émil"]
    assert {r.Country for r in once.collect()} == {"fr"}
    assert sorted(map(str, cleaning.clean_sales_lines(once).collect())) == sorted(map(str, once.collect()))


def expected_store(values):
    found = defaultdict(lambda: [0, 0, Decimal(0)])
    for value in set(values):
        f = next(csv.reader([value]), [])
        try:
            when = dt.datetime.strptime(f[10], "%Y-%m-%d %H:%M:%S")
            number, amount = int(f[8]), Decimal(f[9].strip())
        except (IndexError, ValueError, ArithmeticError):
            continue
        if len(f) == 15 and f[0] != "ProductCode":
            row = found[when.year, when.month, f[2]]
            row[0], row[1], row[2] = row[0] + 1, row[1] + number, row[2] + amount
    return {key: (n, units, float(total)) for key, (n, units, total) in found.items()}


def stored_sales(store):
    return {(r.year, r.month, r.brand): (r.sales, r.units, r.revenue) for r in store.monthly_sales().collect()}


def test_stored_sales_count_redelivered_messages_once(spark, sf001, tmp_dir):
    messages = spark.read.parquet(f"{sf001}/tx_messages.parquet")
    values = [r.value for r in messages.select("value").collect()]
    store = sales_store.SalesStore(spark, f"{tmp_dir}/store")
    path = f"{tmp_dir}/topic"
    for part in (0, 1):
        messages.where(F.col("offset") % 2 == part).write.mode("append").parquet(path)
        sales_store.keep_current(topic.read_topic(spark, path), store, f"{tmp_dir}/checkpoint")
    assert stored_sales(store) == expected_store(values)
    invalid = store.invalid_messages().count()
    # A query that starts over reads every message again.
    sales_store.keep_current(topic.read_topic(spark, path), store, f"{tmp_dir}/other-checkpoint")
    assert stored_sales(store) == expected_store(values) and store.invalid_messages().count() == invalid > 0


def test_stored_sales_of_odd_messages(spark, tmp_dir):
    values = [line(), line(), line(quantity=" 2 ", brand=""), line(brand='"a, b"'), line(quantity="9" * 30), line(amount="NA"),
              line(time="2018-03-01"), line(quantity=""), "", "," * 14, line(code="ProductCode"), line() + ",more"]
    send(spark, f"{tmp_dir}/topic", values)
    store = sales_store.SalesStore(spark, f"{tmp_dir}/store")
    sales_store.keep_current(topic.read_topic(spark, f"{tmp_dir}/topic"), store, f"{tmp_dir}/checkpoint")
    assert stored_sales(store) == {(2018, 3, "b"): (1, 1, 1.5), (2018, 3, ""): (1, 2, 1.5), (2018, 3, "a, b"): (1, 1, 1.5)}
    assert sorted(r.offset for r in store.invalid_messages().collect()) == list(range(4, 12))


def test_closed_days_come_once_over_a_restart(spark, tmp_dir):
    def day(number):
        return line(time=f"2018-03-{number:02} 10:00:00", quantity=str(number))

    reported = []
    for first, days in ((0, [1, 2, 1]), (3, [4, 3]), (5, []), (5, [9, 8]), (7, [1, 9])):
        if days:
            send(spark, f"{tmp_dir}/topic", [day(d) for d in days], first)
        found = windows.closed_day_pass(spark, f"{tmp_dir}/topic", f"{tmp_dir}/query").collect()
        reported.append({(r.day.day, r.units) for r in found})
        assert len(found) == len(reported[-1])
    # A day is closed once it ended a day before the latest sale: the 10:00 sale of day 4 closes day 2.
    assert reported == [set(), {(1, 2), (2, 2)}, {(1, 2), (2, 2)}, {(1, 2), (2, 2), (3, 3), (4, 4)}, {(1, 2), (2, 2), (3, 3), (4, 4)}]


def test_feed_keeps_every_sale_over_a_restart(spark, tmp_dir):
    texts = ['a "b", c', "two\nlines", "\r", "x\r\ny", "", None, "\\", '"', "ProductCode", "é,  ", " "]
    rows = [(t or "P", t, 2, 0.1, dt.datetime(2018, 3, 1, 0, 0, 0, 5), 1, t) for t in texts]
    path = f"{tmp_dir}/topic"
    publish.publish_transaction_lines(spark, sales(spark, rows), path=path)
    assert [tuple(r) for r in feed.feed_pass(spark, path, tmp_dir).collect()] == [(2018, 3, 11, 22, 1.1)]
    publish.publish_transaction_lines(spark, sales(spark, [("P", "b", None, None, None, 1, None)]), path=path)
    assert {tuple(r) for r in feed.feed_pass(spark, path, tmp_dir).collect()} == {(2018, 3, 11, 22, 1.1), (None, None, 1, None, None)}


def test_shortest_ways_equal_a_plain_search(spark, sf001):
    fl = spark.read.parquet(f"{sf001}/flight_records.parquet")
    legs = {(r[0], r[1], r[2]) for r in fl.select("ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "DISTANCE").collect() if r[0] and r[1]}
    source = airports.quietest_origin(fl)
    best, changed = {source: 0}, True
    while changed:
        changed = False
        for a, b, miles in legs:
            if a in best and best[a] + miles < best.get(b, float("inf")):
                best[b], changed = best[a] + miles, True
    assert {r.airport: r.miles for r in airports.shortest_route_miles(fl, source).collect()} == best


def test_shortest_ways_on_a_small_network(spark):
    edges = spark.createDataFrame([("a", "b", 9), ("a", "c", 1), ("c", "b", 2), ("b", "a", 0), ("x", "a", 1), ("a", "b", 8)],
                                  "src string, dst string, distance bigint")
    assert {tuple(r) for r in shortest_distances(edges, "a").collect()} == {("a", 0), ("c", 1), ("b", 3)}
    assert [tuple(r) for r in shortest_distances(edges, "nowhere").collect()] == [("nowhere", 0)]
