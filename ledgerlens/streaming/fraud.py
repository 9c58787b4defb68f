"""Sales of a customer who buys in different countries within a day, found while the sales arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import keep_rows
from ledgerlens.session import scratch_path
from ledgerlens.streaming.messages import FIELD_COUNT, INVOICE_DATE, csv_record, utc_time
from ledgerlens.streaming.topic import read_topic
from ledgerlens.streaming.windows import read_sink, run_to_sink, topic_glob

HOURS = 24
CUSTOMER, COUNTRY = 13, 14
PLACED_SALES = ("topic STRING, partition INT, offset BIGINT, customer_id STRING, country STRING, sold_at TIMESTAMP")


def placed_sales(messages: DataFrame) -> DataFrame:
    """The messages that say which customer bought in which country and when.

    Each is one CSV record of fifteen fields; countries are compared without case and outer blanks.
    """
    record = csv_record(F.col("value"), ", ".join(f"c{i} STRING" for i in range(FIELD_COUNT)))
    read = messages.withColumn("r", record).select(
        "topic", "partition", "offset", F.col("r.corrupt").alias("corrupt"), F.col("r.c0").alias("product"),
        F.col(f"r.c{CUSTOMER}").alias("customer_id"), F.lower(F.trim(f"r.c{COUNTRY}")).alias("country"),
        utc_time(F.col(f"r.c{INVOICE_DATE}")).alias("sold_at"))
    valid = (F.col("corrupt").isNull() & F.coalesce(F.col("product") != "ProductCode", F.lit(True))
             & (F.trim("customer_id") != "") & (F.col("country") != "") & F.col("sold_at").isNotNull())
    return keep_rows(read, F.coalesce(valid, F.lit(False))).drop("corrupt", "product")


def keep_placed_sales(messages: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Start the query that adds the sales of every trigger to ``sink``.

    A restart goes on where the query stopped, and a trigger that is repeated after a failure writes nothing a second time.
    """
    return run_to_sink(messages, sink, checkpoint, "append", placed_sales, available_now)


def suspicious_sales(sales: DataFrame, hours: int = HOURS) -> DataFrame:
    """Sales of customers who bought in two or more countries within ``hours`` before or after, in any order.

    Time is cut into slots of that length. All sales of a slot are close to each other, so of the slots before
    and after only each country's last and first sale matters. These are found by grouping, which adds up
    before the shuffle; no sale is compared with another, however many a customer has.
    Columns: topic, partition, offset, customer_id, sold_at, countries.
    """
    length = hours * 3600
    at = F.unix_seconds("sold_at")
    slotted = sales.withColumn("at", at).withColumn("slot", F.floor(F.col("at") / length))
    ends = slotted.groupBy("customer_id", "slot", "country").agg(F.min("at").alias("first"), F.max("at").alias("last"))

    # Each slot's countries go to the slot itself and to its neighbours, with the times at which they are still close.
    def reach(step: int, start: Column, stop: Column) -> Column:
        return F.struct((F.col("slot") + step).alias("slot"), start.alias("start"), stop.alias("stop"))

    anywhen = F.lit(None).cast("bigint")
    near = ends.select("customer_id", "country", F.inline(F.array(
        reach(0, anywhen, anywhen), reach(1, anywhen, F.col("last") + length), reach(-1, F.col("first") - length, anywhen))))
    places = near.groupBy("customer_id", "slot").agg(
        F.collect_set(F.struct("country", "start", "stop")).alias("near")).where(
        F.size(F.array_distinct("near.country")) > 1)
    close = F.filter("near", lambda c: F.coalesce(F.col("at") >= c["start"], F.lit(True))
                     & F.coalesce(F.col("at") <= c["stop"], F.lit(True)))
    counted = slotted.join(places, ["customer_id", "slot"]).withColumn(
        "countries", F.size(F.array_distinct(F.transform(close, lambda c: c["country"]))).cast("bigint"))
    return counted.where("countries > 1").select("topic", "partition", "offset", "customer_id", "sold_at", "countries")


def stored_suspicions(spark: SparkSession, sink: str, hours: int = HOURS) -> DataFrame:
    """The suspicious sales in the sink of ``keep_placed_sales``, up to date with its last trigger."""
    return suspicious_sales(read_sink(spark, sink, PLACED_SALES, "append"), hours)


def stream_suspicious_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "suspicious-sales")
    keep_placed_sales(read_topic(spark, topic_glob(data_dir)), f"{root}/sales", f"{root}/checkpoint")
    return stored_suspicions(spark, f"{root}/sales")
