"""Typed transactions from raw sales messages, with a quarantine for the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import keep_rows
from ledgerlens.session import scratch_path
from ledgerlens.sources import read_table
from ledgerlens.streaming.messages import SALES_COLUMNS, typed_transactions


def transactions_from_topic(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, quarantined) messages.

    valid: partition, offset and the fifteen typed sales columns; quarantined: partition,
    offset and the raw value. Every message lands in exactly one of them. Works on a batch or
    a streaming DataFrame of messages (stateless).
    """
    typed = typed_transactions(messages)
    valid = keep_rows(typed.select("partition", "offset", *SALES_COLUMNS, "valid"),
                      F.col("valid")).drop("valid")
    quarantine = keep_rows(typed.select("partition", "offset", "value", "valid"),
                           ~F.col("valid")).drop("valid")
    return valid, quarantine


def transactions_from_topic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the recorded topic once, into a folder for valid and one for quarantined messages."""
    typed = typed_transactions(read_table(spark, data_dir, "tx_messages"))
    out = scratch_path(spark, "typed-topic")
    typed.write.partitionBy("valid").parquet(out)
    return (spark.read.schema(typed.schema).parquet(out).where("valid")
            .select("partition", "offset", *SALES_COLUMNS))
