"""Hand-built edge cases for the retail reports, rollups and calendar functions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerlens.functions import utc_month
from ledgerlens.plans import retail

UTC = dt.timezone.utc
TX_COLS = retail.TX_SCHEMA


def _tx(spark, rows):
    """Sales lines made up for the test: (code, desc, brand, cat, sub, qty, amount, margin, ts)."""
    full = [(c, d, b, cat, sub, 10.0, m, 0, q, a, ts, "Online", 1, "C1", "X")
            for c, d, b, cat, sub, q, a, m, ts in rows]
    return spark.createDataFrame(full, TX_COLS)


def test_season_top_brands_ties_cutoff_and_null_brand(spark):
    jan = dt.datetime(2017, 1, 5, tzinfo=UTC)
    rows = [(f"P{i}", "d", b, "E", "mobile", q, 1.0, 10, jan)
            for i, (b, q) in enumerate([("B", 5), ("A", 5), ("C", 5), ("D", 5), ("E", 5),
                                        ("F", 5), (None, 9), ("acme", 1), ("Acme ", 1)])]
    rows.append(("X", "d", "Z", "E", "mobile", 100, 1.0, 10, dt.datetime(2017, 10, 1, tzinfo=UTC)))
    rows.append(("Y", "d", "Z", "E", "mobile", 100, 1.0, 10, None))
    got = retail.season_top_brands(_tx(spark, rows)).orderBy("rank").collect()
    assert [(r.month_name, r.rank, r.brand, r.order_count) for r in got] == [
        ("January", 1, None, 9), ("January", 2, "A", 5), ("January", 3, "B", 5),
        ("January", 4, "C", 5), ("January", 5, "D", 5)]


def test_calendar_fields_are_utc_whatever_the_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 1, 31, 23, 30, tzinfo=UTC),)], "ts timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(utc_month(F.col("ts"))).first()[0] == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_profit_is_exact_and_order_independent(spark):
    ts = dt.datetime(2017, 2, 1, tzinfo=UTC)
    rows = [("P", "d", "B", "E", "s", 1, a, 10, ts) for a in (0.1, 0.2, 0.3, 1e9, -1e9, 0.005)]
    one = retail.top_profit_products(_tx(spark, rows)).first().profit
    rev = retail.top_profit_products(_tx(spark, list(reversed(rows))).repartition(3)).first().profit
    assert one == rev == 0.0605


def test_quarterly_revenue_text_rounds_half_even(spark):
    ts = dt.datetime(2017, 2, 1, tzinfo=UTC)
    rows = [("P", "d", "B", "E", "s", 1, 1234567.125, 10, ts)]
    r = retail.quarterly_revenue(_tx(spark, rows)).first()
    assert (r.quarter_name, r.total_revenue_text) == ("1st Quarter", "1,234,567.12")


def test_duplicate_product_codes_counts_rarest_code(spark):
    ts = dt.datetime(2017, 2, 1, tzinfo=UTC)
    rows = ([("A", "phone", "B", "E", "s", 1, 1.0, 1, ts)] * 5
            + [("B", "phone", "B", "E", "s", 1, 1.0, 1, ts)] * 2
            + [("C", "phone", "B", "E", "s", 1, 1.0, 1, ts)] * 3
            + [("D", "solo", "B", "E", "s", 1, 1.0, 1, ts)])
    r = retail.duplicate_product_codes(_tx(spark, rows)).first()
    assert (r.extra_codes, r.affected_rows) == (2, 8)


def test_report_suite_equals_standalone_reports(spark, sf001):
    tx = spark.read.parquet(f"{sf001}/retail_tx.parquet")
    reports = retail.retail_reports(tx)
    for name in ("season_top_brands", "quarterly_revenue", "top_profit_brands",
                 "monthly_bottom_products"):
        assert sorted(reports[name].collect()) == sorted(getattr(retail, name)(tx).collect())


def test_reports_have_no_python_udf_and_scan_once(spark, sf001, capsys):
    tx = spark.read.parquet(f"{sf001}/retail_tx.parquet")
    for name in ("season_top_brands", "monthly_top_profit_products", "brand_monthly_scorecard"):
        getattr(retail, name)(tx).explain()
        plan = capsys.readouterr().out
        assert "EvalPython" not in plan
        assert plan.count("FileScan parquet") == 1


def test_consolidated_export_round_trips(spark, odd, tmp_dir):
    tx = spark.read.parquet(f"{odd}/retail_tx.parquet")
    out = f"{tmp_dir}/export"
    retail.consolidate_transactions([tx, tx.limit(5)], out)
    back = retail.read_consolidated(spark, out)
    assert back.exceptAll(tx.union(tx.limit(5))).count() == 0
    assert back.count() == tx.count() + 5


def test_merged_export_comes_back_in_date_order_from_one_reading(spark, odd, tmp_dir, monkeypatch):
    # Several files for each part, so that numbers of parts and files differ.
    monkeypatch.setitem(retail.EXPORT_CSV_OPTIONS, "maxRecordsPerFile", "3000")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tx = spark.read.parquet(f"{odd}/retail_tx.parquet")
        retail.consolidate_transactions([tx.union(tx.limit(50))], f"{tmp_dir}/export")
        retail.consolidate_transactions([tx.limit(0)], f"{tmp_dir}/none")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    back = retail.read_consolidated(spark, f"{tmp_dir}/export", by_parts=True)
    assert len(back.inputFiles()) > 4
    dates = [r.InvoiceDate for r in back.select("InvoiceDate").collect()]
    assert dates == sorted(dates, key=lambda d: (d is not None, d))
    assert None in dates
    assert back.exceptAll(tx.union(tx.limit(50))).count() == 0
    assert back.count() == tx.count() + 50
    assert retail.read_consolidated(spark, f"{tmp_dir}/none", by_parts=True).collect() == []


def test_consolidation_does_not_look_for_date_ranges_twice(spark, sf001):
    plan = retail.consolidate_transactions_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning" not in plan


def test_approx_distinct_customers_within_five_percent(spark, sf001):
    tx = spark.read.parquet(f"{sf001}/retail_tx.parquet")
    est = retail.approx_distinct_customers_by_month(tx)
    exact = (tx.where(F.col("InvoiceDate").isNotNull())
               .groupBy(retail.RAW.year().alias("year"), retail.RAW.month().alias("month"))
               .agg(F.countDistinct("CustomerId").alias("exact")))
    for r in est.join(exact, ["year", "month"]).collect():
        assert abs(r.customers - r.exact) <= 0.05 * r.exact
