"""A stored table of monthly brand sales, kept current from the message stream.

Topics redeliver messages, sometimes long after the first copy. Every trigger therefore keeps the sales
themselves, one row per different message text and month, and adds only those not stored before. Then the
totals of the months it touched are computed from the stored sales and appended. Both steps give the same
result when repeated, so a crash at any point, a restart or a second reading of the topic changes nothing.

Each trigger reads the stored sales of its own months, so a trigger interval of minutes suits it better than
one of seconds. One query at a time may write a store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.functions import is_decimal_text, is_integer_text, utc_date
from ledgerlens.functions.money import MONEY
from ledgerlens.session import scratch_path
from ledgerlens.sources.keyed_store import KeyedStore
from ledgerlens.streaming import messages as M
from ledgerlens.streaming.topic import read_topic
from ledgerlens.streaming.windows import topic_glob

# Period is year * 100 + month; both tables are partitioned by it.
SALES = f"period INT, sale STRING, brand STRING, units BIGINT, revenue {MONEY.simpleString()}"
TOTALS = "period INT, brand STRING, sales BIGINT, units BIGINT, revenue DOUBLE"
INVALID = "topic STRING, partition INT, offset BIGINT, value STRING"


def parsed_sales(messages: DataFrame) -> DataFrame:
    """Messages with period, sale (digest of the text), brand, units and revenue.

    The period is NULL for a message that is no sale: not one CSV record of fifteen fields, a header, or
    without a whole number of units, an amount and a time. Numbers too large to be summed count as invalid,
    so they are kept apart and not lost.
    """
    schema = ", ".join(f"c{i} STRING" for i in range(M.FIELD_COUNT))
    record = messages.withColumn("_r", M.csv_record(F.col("value"), schema))

    def number(index: int, valid, kind) -> Column:
        text = F.col(f"_r.c{index}")
        return F.when(valid(text), F.trim(text).try_cast(kind))

    typed = record.select(
        *messages.columns, "_r", number(M.QUANTITY, is_integer_text, "bigint").alias("units"),
        number(M.AMOUNT, is_decimal_text, MONEY).alias("revenue"), M.utc_time(F.col(f"_r.c{M.INVOICE_DATE}")).alias("_time"))
    valid = (F.col("_r.corrupt").isNull() & F.coalesce(F.col("_r.c0") != "ProductCode", F.lit(True))
             & F.col("units").isNotNull() & F.col("revenue").isNotNull())
    day = utc_date(F.col("_time"))
    return typed.select(*messages.columns, F.when(valid, F.year(day) * 100 + F.month(day)).alias("period"),
                        F.sha2("value", 256).alias("sale"), F.coalesce(f"_r.c{M.BRAND}", F.lit("")).alias("brand"),
                        "units", "revenue")


class SalesStore:
    """The stored sales, their monthly totals and the messages that are no sales, under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.store = KeyedStore(spark, root)
        for name, ddl, parts in (("sales", SALES, ["period"]), ("totals", TOTALS, ["period"]), ("invalid", INVALID, [])):
            self.store.ensure_table(name, StructType.fromDDL(ddl), parts)

    def add(self, batch: DataFrame) -> None:
        """Add the messages of one trigger."""
        rows = parsed_sales(batch).persist()
        self.store.insert_if_absent("invalid", rows.where("period IS NULL"), ["topic", "partition", "offset"])
        periods = [r.period for r in rows.where("period IS NOT NULL").select("period").distinct().collect()]
        touched = F.col("period").isin(periods)
        if periods:
            self.store.insert_if_absent("sales", rows.where(touched), ["period", "sale"], touched)
            totals = (self.store.read("sales").where(touched).groupBy("period", "brand")
                          .agg(F.count(F.lit(1)).alias("sales"), F.sum("units").alias("units"),
                               F.sum("revenue").cast("double").alias("revenue")))
            self.store.insert_if_absent("totals", totals, ["period", "brand", "sales"], touched)
        rows.unpersist()

    def monthly_sales(self) -> DataFrame:
        """The current table. Sales are only ever added, so of several totals the one with most sales is newest.

        Columns: year, month, brand, sales, units, revenue.
        """
        newest = (self.store.read("totals").groupBy("period", "brand")
                      .agg(F.max(F.struct("sales", "units", "revenue")).alias("t")))
        return newest.select(F.floor(F.col("period") / 100).cast("int").alias("year"), (F.col("period") % 100).alias("month"),
                             "brand", "t.sales", "t.units", "t.revenue")

    def invalid_messages(self) -> DataFrame:
        """Messages that are no sales. Columns: topic, partition, offset, value."""
        return self.store.read("invalid")


def keep_current(messages: DataFrame, store: SalesStore, checkpoint: str, available_now: bool = True):
    """Start the query that adds every trigger's messages to ``store``.

    With ``available_now`` it takes what the topic holds and stops, which is waited for.
    """
    writer = (messages.writeStream.foreachBatch(lambda batch, _: store.add(batch))
                      .option("checkpointLocation", checkpoint))
    if not available_now:
        return writer.start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def stream_sales_to_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "brand-sales")
    store = SalesStore(spark, f"{root}/store")
    keep_current(read_topic(spark, topic_glob(data_dir)), store, f"{root}/checkpoint")
    return store.monthly_sales()
