"""Streams, topic handling and the diamond models."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.plans import topic_transactions
from ledgerlens.streaming import windows
from ledgerlens.streaming.messages import SALES_COLUMNS
from ledgerlens.streaming.publish import transaction_lines

UTC = dt.timezone.utc
TOPIC = "topic string, partition int, offset bigint, timestamp timestamp, value string"


def _line(brand="B", qty="1", amount="10.00", ts="2018-01-01 00:00:00", desc="d"):
    return f"P1,{desc},{brand},Cat,sub,1.0,10,0,{qty},{amount},{ts},Online,7,C1,SE"


def _messages(spark, values, start=dt.datetime(2018, 1, 1, tzinfo=UTC)):
    """Sales messages made up for the test, one per value, an hour apart."""
    rows = [("t", 0, i, start + dt.timedelta(hours=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC)


def test_revenue_target_thresholds_and_invalid_messages(spark, tmp_dir):
    values = [",".join(SALES_COLUMNS), _line(amount="60000000"), _line(amount="NA"), "",
              "P1,trunc", _line(desc='"a,b"')]
    topic = f"{tmp_dir}/topic"
    _messages(spark, values).write.parquet(topic)
    out = windows.revenue_target_pass(spark, topic, f"{tmp_dir}/q").collect()
    assert [(r.revenue, r.status) for r in out] == [(60000000.0, "On Target")]


def test_restart_resumes_without_loss_or_repeat(spark, tmp_dir):
    values = [_line(amount=str(a)) for a in (1, 2, 3, 4, 5, 6)]
    msgs = _messages(spark, values)
    topic = f"{tmp_dir}/topic"
    msgs.where("offset < 4").write.parquet(topic)
    windows.revenue_target_pass(spark, topic, f"{tmp_dir}/q")
    msgs.where("offset >= 4").write.mode("append").parquet(topic)
    out = windows.revenue_target_pass(spark, topic, f"{tmp_dir}/q").collect()
    assert [r.revenue for r in out] == [21.0]


def test_trending_rank_ties_and_bottom(spark, tmp_dir):
    values = [_line(brand=b, qty=q) for b, q in
              [("b", "2"), ("a", "2"), ("c", "5"), ("c", " 1 "), ("d", "x")]]
    topic = f"{tmp_dir}/topic"
    _messages(spark, values).write.parquet(topic)
    ranked = windows.replay(spark, topic, lambda s: windows.stream_ranking(s, 2, "brand", "quantity"),
                            "window_start TIMESTAMP, rank INT, brand STRING, quantity BIGINT",
                            windows.ranked(5, "brand", "quantity", False))
    assert [(r.brand, r.quantity) for r in ranked.orderBy("rank").collect()] == \
           [("c", 6), ("a", 2), ("b", 2)]


def test_typed_transactions_split_valid_and_quarantine(spark):
    values = [",".join(SALES_COLUMNS), _line(desc='"x, y ""z"""'), _line(amount=" 5 "),
              _line(ts="2018-13-01 00:00:00"), _line(qty=""), "", "a,b"]
    msgs = _messages(spark, values)
    valid, quarantine = topic_transactions.transactions_from_topic(msgs)
    got = {r.offset: r for r in valid.collect()}
    assert sorted(got) == [1, 2, 4]
    assert got[1].Description == 'x, y "z"'
    assert got[2].TransactionAmount == 5.0 and got[4].Quantity is None
    assert got[1].InvoiceDate == dt.datetime(2018, 1, 1)
    assert valid.count() + quarantine.count() == msgs.count()


def test_published_lines_parse_back_to_rows(spark, odd):
    tx = spark.read.parquet(f"{odd}/retail_tx.parquet")
    lines = transaction_lines(tx)
    back = lines.select(F.from_csv("value", ", ".join(f"{f.name} {f.dataType.simpleString()}"
                                                         for f in tx.schema),
                                   {"escape": '"', "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
                                    "timeZone": "UTC"}).alias("r")).select("r.*")
    assert back.exceptAll(tx).count() == 0 and tx.exceptAll(back).count() == 0
