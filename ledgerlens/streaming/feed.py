"""Monthly sales reported from a topic of published sales lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.money import MONEY
from ledgerlens.session import scratch_path
from ledgerlens.sources import read_table
from ledgerlens.streaming import messages as M
from ledgerlens.streaming.publish import publish_transaction_lines
from ledgerlens.streaming.topic import read_topic
from ledgerlens.streaming.windows import read_sink, run_to_sink

FEED_SCHEMA = "year INT, month INT, lines BIGINT, units BIGINT, revenue DOUBLE"


def monthly_feed_sales(messages: DataFrame) -> DataFrame:
    """Lines, units and exact revenue per UTC year and month of the published sales lines.

    Every message but the header counts as a line. Empty fields add nothing, and sales without a date
    have their own row. A published number or time that can't be read is an error, not a missing value.
    Columns: year, month, lines, units, revenue.
    """
    schema = ", ".join(f"c{i} STRING" for i in range(M.FIELD_COUNT))
    lines = messages.where(F.col("value") != ",".join(M.SALES_COLUMNS)).select(M.csv_record(F.col("value"), schema).alias("r"))
    day = F.to_date(F.substring(f"r.c{M.INVOICE_DATE}", 1, 10))
    return (lines.groupBy(F.year(day).alias("year"), F.month(day).alias("month"))
                 .agg(F.count(F.lit(1)).alias("lines"), F.sum(F.col(f"r.c{M.QUANTITY}").cast("bigint")).alias("units"),
                      F.sum(F.col(f"r.c{M.AMOUNT}").cast(MONEY)).cast("double").alias("revenue")))


def feed_pass(spark: SparkSession, topic_path: str, root: str) -> DataFrame:
    """Report all that a topic folder holds; a later pass with the same ``root`` goes on where this one ended."""
    run_to_sink(monthly_feed_sales(read_topic(spark, topic_path)), f"{root}/sink", f"{root}/checkpoint")
    return read_sink(spark, f"{root}/sink", FEED_SCHEMA)


def published_sales_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sales lines to a new topic and report monthly sales from what arrives there."""
    root = scratch_path(spark, "sales-feed")
    publish_transaction_lines(spark, read_table(spark, data_dir, "retail_tx"), path=f"{root}/topic")
    return feed_pass(spark, f"{root}/topic", root)


PUBLISHED_SALES_FEED_SQL = """
SELECT CAST(year(InvoiceDate AT TIME ZONE 'UTC') AS INTEGER) AS year,
       CAST(month(InvoiceDate AT TIME ZONE 'UTC') AS INTEGER) AS month, count(*) AS lines,
       CAST(sum(Quantity) AS BIGINT) AS units,
       CAST(CAST(sum(CAST(CAST(TransactionAmount AS VARCHAR) AS DECIMAL(32,16))) AS VARCHAR) AS DOUBLE) AS revenue
FROM retail_tx GROUP BY 1, 2
"""
