"""Publish a transactions table to a topic: a header message, then one CSV line per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import scratch_path
from ledgerlens.sources import read_table
from ledgerlens.streaming.topic import publish

# CSV text of a row: fields with a comma or quote are quoted, quotes doubled, NULL empty, and
# times written in UTC, to the microsecond where they have a fraction of a second.
CSV_LINE_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "quoteAll": "false",
                    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "timeZone": "UTC",
                    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def transaction_lines(tx: DataFrame) -> DataFrame:
    """One ``value`` per row: the row as a CSV record in column order."""
    def field(name: str, kind: str) -> Column:
        if kind != "timestamp":
            return F.col(name)
        text = F.regexp_replace(F.to_csv(F.struct(name), CSV_LINE_OPTIONS), r"\.000000$", "")
        return F.when(F.col(name).isNotNull(), text).alias(name)

    fields = [field(name, kind) for name, kind in tx.dtypes]
    return tx.select(F.to_csv(F.struct(*fields), CSV_LINE_OPTIONS).alias("value"))


def header_line(spark: SparkSession, tx: DataFrame) -> DataFrame:
    """The header message: column names joined by commas."""
    return spark.createDataFrame([(",".join(tx.columns),)], "value string")


def publish_transaction_lines(spark: SparkSession, tx: DataFrame, topic: str = "retail-transactions",
                              brokers: str | None = None, path: str | None = None) -> None:
    """Send the header, then every row (repeats included), as keyless messages."""
    publish(header_line(spark, tx), topic, brokers, path)
    publish(transaction_lines(tx), topic, brokers, path)


def publish_transaction_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ``retail_tx`` to a file-backed topic and return the messages sent."""
    path = scratch_path(spark, "published-topic")
    publish_transaction_lines(spark, read_table(spark, data_dir, "retail_tx"), path=path)
    return spark.read.parquet(path).select("topic", "value")
