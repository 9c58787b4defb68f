"""Archive raw topic messages as text under ``topic=<topic>/day=<yy-MM-dd>`` folders.

Each message is written once, byte for byte, and ends with a record separator, so it may hold
line breaks; the day is the broker timestamp's
UTC date. Files hold at most ``roll`` messages. The file sink's commit log, kept beside the
checkpoint, makes the archive exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import utc_date
from ledgerlens.session import scratch_path
from ledgerlens.streaming.topic import read_topic
from ledgerlens.streaming.windows import topic_glob

RECORD_END = "\x1e\n"
ARCHIVE_SCHEMA = "value STRING, topic STRING, day STRING"


def archive_rows(messages: DataFrame) -> DataFrame:
    """Message values with their topic and UTC arrival day ('yy-MM-dd')."""
    return messages.select("value", "topic",
                           F.date_format(utc_date(F.col("timestamp")), "yy-MM-dd").alias("day"))


def archive_topic(messages: DataFrame, root: str, checkpoint: str, roll: int = 100,
                  available_now: bool = True):
    """Start the archiving stream; with ``available_now`` it drains the topic and stops."""
    writer = (archive_rows(messages).writeStream.format("text")
              .partitionBy("topic", "day")
              .option("maxRecordsPerFile", roll)
              .option("lineSep", RECORD_END)
              .option("path", root)
              .option("checkpointLocation", checkpoint))
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archived messages read back: topic, day, value."""
    df = spark.read.schema(ARCHIVE_SCHEMA).option("lineSep", RECORD_END).text(root)
    return df.select("topic", "day", "value")


def topic_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "topic-archive")
    archive_topic(read_topic(spark, topic_glob(data_dir)), f"{root}/archive", f"{root}/checkpoint")
    return read_archive(spark, f"{root}/archive")


TOPIC_ARCHIVE_SQL = """
SELECT topic, strftime(timestamp AT TIME ZONE 'UTC', '%y-%m-%d') AS day, value FROM tx_messages
"""
