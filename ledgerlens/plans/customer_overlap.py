"""How many customers two months share, from small stored summaries of each month.

A summary is a theta sketch of the month's customer ids: of bounded size, and mergeable. New sales lines
only add summaries; no earlier line is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import utc_date
from ledgerlens.session import scratch_path
from ledgerlens.sources import read_table

#: Log2 of the ids a summary keeps. It is exact up to 131,072 customers (a megabyte); beyond, the shared number is within
#: 5 % of the smaller month with four standard deviations to spare if the larger month has up to 20 times its customers.
LOG_SIZE = 17


def month_summaries(tx: DataFrame, log_size: int = LOG_SIZE) -> DataFrame:
    """One summary per UTC month over lines with a customer and a date. Columns: month, customers."""
    known = tx.where(F.col("CustomerId").isNotNull() & F.col("InvoiceDate").isNotNull())
    # Sketches skip empty text, but an empty id is an id.
    customer = F.concat(F.lit("="), "CustomerId")
    return (known.groupBy(F.trunc(utc_date(F.col("InvoiceDate")), "month").alias("month"))
                 .agg(F.theta_sketch_agg(customer, F.lit(log_size)).alias("customers")))


def add_sales(tx: DataFrame, path: str) -> None:
    """Summarise the months of ``tx`` and add them to the store at ``path``, which may hold the same months."""
    month_summaries(tx).write.mode("append").parquet(path)


def stored_summaries(spark: SparkSession, path: str, log_size: int = LOG_SIZE) -> DataFrame:
    """The stored summaries, merged to one per month. Columns: month, customers."""
    rows = spark.read.schema("month DATE, customers BINARY").parquet(path)
    return rows.groupBy("month").agg(F.theta_union_agg("customers", F.lit(log_size)).alias("customers"))


def shared_customers_by_month(summaries: DataFrame) -> DataFrame:
    """About how many customers each two months share. Columns: month_a (the earlier), month_b, shared.

    The summaries are broadcast: there is one per calendar month, of a megabyte at most.
    """
    later = F.broadcast(summaries.select(F.col("month").alias("month_b"), F.col("customers").alias("b")))
    pairs = summaries.join(later, F.col("month") < F.col("month_b"))
    shared = F.theta_sketch_estimate(F.theta_intersection("customers", "b"))
    return pairs.select(F.col("month").alias("month_a"), "month_b", shared.cast("bigint").alias("shared"))


def shared_customers_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    path = scratch_path(spark, "customer-summaries")
    add_sales(read_table(spark, data_dir, "retail_tx"), path)
    return shared_customers_by_month(stored_summaries(spark, path))
