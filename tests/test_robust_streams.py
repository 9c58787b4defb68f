"""Large values, crashes, late and malformed messages; expected values are written by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions import exact_sum
from ledgerlens.plans import flight_lines, retail
from ledgerlens.operators.graph import connected_components
from ledgerlens.sources.catalog import delimited_table_session
from ledgerlens.sources.csv import read_csv_typed
from ledgerlens.streaming import archive, messages, publish, topic, windows


def sale(quantity="1", amount="10.5", time="2018-03-01 10:00:00", description="tube", code="P1"):
    return f"{code},{description},b,c,s,1.0,5,0,{quantity},{amount},{time},web,7,c1,FR"


def topic_of(spark, path, values, day=1, first=0):
    rows = [("t", 0, first + i, dt.datetime(2018, 3, day, 12), v) for i, v in enumerate(values)]
    spark.createDataFrame(rows, topic.TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def test_large_values_count(spark, tmp_dir):
    topic_of(spark, f"{tmp_dir}/topic", [sale("3000000000", "200000000000"), sale("2", "0.25"), sale("NA", "NA")])
    units = windows.replay(spark, f"{tmp_dir}/topic", windows.stream_units_sold, "window_start TIMESTAMP, units BIGINT")
    revenue = windows.replay(spark, f"{tmp_dir}/topic", windows.stream_revenue_target, windows.REVENUE_TARGET_SCHEMA)
    assert [r.units for r in units.collect()] == [3000000002]
    assert [(r.revenue, r.status) for r in revenue.collect()] == [(200000000000.25, "Target Achieved")]
    assert spark.createDataFrame([(2e11,), (0.5,)], "a double").agg(exact_sum(F.col("a"))).first()[0] == 200000000000.5
    line = "2015,1,AA,1,N1,JFK,LAX,0900,5,0,3000000000"
    lines = spark.createDataFrame([(line,), (line,)], "line string")
    assert [r.cancelled for r in flight_lines.cancellations_by_period(lines).collect()] == [6000000000]


def test_trigger_replayed_after_a_crash(spark, tmp_dir):
    import os
    topic_of(spark, f"{tmp_dir}/topic", [sale(), sale()])
    windows.revenue_target_pass(spark, f"{tmp_dir}/topic", f"{tmp_dir}/query")
    # The crash came after the write and before the commit of the trigger.
    commits = f"{tmp_dir}/query/checkpoint/commits"
    for name in os.listdir(commits):
        if name.strip(".").startswith("0"):
            os.remove(f"{commits}/{name}")
    topic_of(spark, f"{tmp_dir}/topic", [sale()], first=2)
    found = windows.revenue_target_pass(spark, f"{tmp_dir}/topic", f"{tmp_dir}/query").collect()
    assert [r.revenue for r in found] == [31.5]


def test_late_messages_go_once_their_window_is_over(spark, tmp_dir):
    source = f"{tmp_dir}/topic"
    build = lambda: windows.stream_units_sold(topic.read_topic(spark, source), minutes=1440, lateness="1 day")
    for day, first in ((1, 0), (10, 1), (1, 2), (20, 3)):
        topic_of(spark, source, [sale("4")], day=day, first=first)
        windows.run_to_sink(build(), f"{tmp_dir}/sink", f"{tmp_dir}/checkpoint", output_mode="append")
    found = windows.read_sink(spark, f"{tmp_dir}/sink", "window_start TIMESTAMP, units BIGINT", "append")
    assert sorted((r.window_start.day, r.units) for r in found.collect()) == [(1, 4), (10, 4)]


def test_messages_that_are_hard_to_parse(spark):
    cases = {"plain": sale(), "long": sale(description='"' + "x," * 10_000 + '"'), "commas": "," * 30_000,
             "inches": sale(description='5" tube', code='6" X'), "blank": sale(quantity="  "), "padded": sale(quantity=" 3 "),
             "time": sale(time=" 2018-03-01 10:00:00 "), "empty": sale(quantity=""), "short": "a,b", "none": None, "nothing": ""}
    rows = [("t", 0, i, None, v) for i, v in enumerate(cases.values())]
    found = messages.typed_transactions(spark.createDataFrame(rows, topic.TOPIC_SCHEMA)).collect()
    valid = {name for name, row in zip(cases, sorted(found, key=lambda r: r.offset)) if row.valid}
    assert valid == {"plain", "long", "inches", "padded", "empty"}


def test_published_rows_can_be_streamed_and_typed(spark, tmp_dir):
    tx = spark.createDataFrame([("P1", 'a "b", c', "x", "c", "s", 1.0, 5, 0, 2, 3.5, dt.datetime(2018, 3, 1, 10), "web", 7, "c", "FR"),
                                ("P2", None, "x", "c", "s", 1.0, 5, 0, 4, 1.0, None, "web", 8, "c", "FR")], retail.TX_SCHEMA)
    publish.publish_transaction_lines(spark, tx, path=f"{tmp_dir}/topic")
    stored = spark.read.parquet(f"{tmp_dir}/topic")
    assert stored.select("partition", "offset").distinct().count() == 3
    typed = messages.typed_transactions(stored).where("valid").select(*messages.SALES_COLUMNS)
    assert sorted(map(str, typed.collect())) == sorted(map(str, tx.collect()))
    units = windows.replay(spark, f"{tmp_dir}/topic", windows.products_by_units,
                           "window_start TIMESTAMP, product_code STRING, description STRING, quantity BIGINT")
    assert {(r.product_code, r.quantity) for r in units.collect()} == {("P2", 4)}  # a quoted comma shifts the fields


def test_archive_keeps_line_breaks_over_a_restart(spark, tmp_dir):
    for first, values in ((0, ["one\ntwo", "", "x\r\n"]), (3, ["\n"])):
        topic_of(spark, f"{tmp_dir}/topic", values, first=first)
        archive.archive_topic(topic.read_topic(spark, f"{tmp_dir}/topic"), f"{tmp_dir}/archive", f"{tmp_dir}/checkpoint")
    assert sorted(r.value for r in archive.read_archive(spark, f"{tmp_dir}/archive").collect()) == ["", "\n", "one\ntwo", "x\r\n"]


def test_exports_with_spaced_headers_are_merged_in_date_order(spark, tmp_dir):
    header = ("Product Code,Description,Brand,Category,Sub Category,Actual Price,Margin percentage,Discount percentage,"
              "Quantity,Transaction Amount,Invoice Date,Mode,Invoice Number,Customer Id,Country")
    for name, days in (("a", (5, 1)), ("b", (3, 2))):
        rows = [sale(time=f"2018-03-0{d} 10:00:00", code=f"P{d}") for d in days]
        with open(f"{tmp_dir}/{name}.csv", "w") as out:
            out.write("\n".join([header, *rows]) + "\n")
    found = retail.consolidate_exports(spark, [f"{tmp_dir}/a.csv", f"{tmp_dir}/b.csv"], f"{tmp_dir}/out")
    assert found.columns == messages.SALES_COLUMNS
    assert [r.ProductCode for r in found.collect()] == ["P1", "P2", "P3", "P5"]
    tx = spark.createDataFrame([("", None) + (None,) * 13], retail.TX_SCHEMA)
    retail.consolidate_transactions([tx], f"{tmp_dir}/empty")
    assert retail.read_consolidated(spark, f"{tmp_dir}/empty").first()[:2] == ("", None)


def test_typed_csv_drops_malformed_lines_for_every_query(spark, tmp_dir):
    with open(f"{tmp_dir}/in.csv", "w") as out:
        out.write('First Name,Age\nann,3\nbob,x\n"a, b",4\nshort\none,2,three\n')
    rows = read_csv_typed(spark, f"{tmp_dir}/in.csv", "name string, age int")
    assert {tuple(r) for r in rows.collect()} == {("ann", 3), ("a, b", 4)}
    assert rows.select("name").count() == rows.count() == 2


def test_components_of_a_long_chain(spark):
    edges = spark.range(400).selectExpr("lpad(id, 4, '0') AS src", "lpad(id + 1, 4, '0') AS dst").where("src <> '0200'")
    found = {r.id: r.component for r in connected_components(edges.unionByName(edges.limit(1))).collect()}
    assert len(found) == 401 and set(found.values()) == {"0000", "0201"} and found["0400"] == "0201"


def test_delimited_table_keeps_carriage_returns_and_markers(spark, tmp_dir):
    rows = [("one\rtwo", 1), ("three\r\nfour", 2), ("\\N", 3), (None, None), ("", 4), (' "q", ', 5)]
    made = spark.createDataFrame(rows, "k string, v int").coalesce(1)
    found = delimited_table_session(spark, "line_ends", "k string, v int", f"{tmp_dir}/lines", made)
    assert sorted(map(str, found.collect())) == sorted(map(str, made.collect()))


def test_a_huge_amount_is_set_aside_and_the_stream_goes_on(spark, tmp_dir):
    # The sales lines are made up for the test.
    line = "P,d,B,C,S,1,1,1,{},{},2018-01-02 00:00:00,Store,1,C,India"
    values = [line.format(1, "10.5"), line.format(1, "1" + "0" * 40), line.format("9" * 30, "2"), line.format("NA", "3")]
    rows = [("t", 0, i, dt.datetime(2018, 1, 2), v) for i, v in enumerate(values)]
    spark.createDataFrame(rows, topic.TOPIC_SCHEMA).write.parquet(f"{tmp_dir}/topic")
    lines = topic.read_topic(spark, f"{tmp_dir}/topic")
    windows.run_to_sink(windows.stream_revenue_target(lines), f"{tmp_dir}/totals", f"{tmp_dir}/c1")
    windows.run_to_sink(windows.oversized_messages(lines), f"{tmp_dir}/aside", f"{tmp_dir}/c2", "append")
    assert [r.revenue for r in spark.read.parquet(f"{tmp_dir}/totals").collect()] == [15.5]
    assert sorted(r.offset for r in spark.read.parquet(f"{tmp_dir}/aside").collect()) == [1, 2]
