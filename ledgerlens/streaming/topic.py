"""Topic sources and sinks.

A topic is read as rows of (topic, partition, offset, timestamp, value). With ``brokers`` the
Kafka source is used (value cast to text, reading from the earliest retained offset unless told
otherwise); without, a folder or file of Parquet rows with the same columns stands in for the
topic, which is how recorded topics are replayed and how the jobs are tested offline.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOPIC_SCHEMA = ("topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, "
                "value STRING")

MESSAGE_COLUMNS = ["topic", "partition", "offset", "timestamp", "value"]


def read_topic(spark: SparkSession, path: str | None = None, brokers: str | None = None,
               topic: str | None = None, starting_offsets: str = "earliest",
               max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of topic messages."""
    if brokers:
        raw = (spark.readStream.format("kafka")
               .option("kafka.bootstrap.servers", brokers)
               .option("subscribe", topic)
               .option("startingOffsets", starting_offsets)
               .load())
        return raw.select("topic", "partition", "offset", "timestamp",
                          F.col("value").cast("string").alias("value"))
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path).select(*MESSAGE_COLUMNS)


def publish(messages: DataFrame, topic: str, brokers: str | None = None,
            path: str | None = None) -> None:
    """Send one keyless message per row of ``messages.value`` to ``topic``.

    With ``brokers`` the rows go to Kafka; otherwise they are appended to the Parquet topic
    folder ``path`` with a partition, an offset and the time, as ``read_topic`` expects them.
    Offsets go on where those in the folder end.
    """
    out = messages.select(F.lit(topic).alias("topic"), F.col("value").cast("string"))
    if brokers:
        out.write.format("kafka").option("kafka.bootstrap.servers", brokers) \
           .option("topic", topic).save()
        return
    try:
        stored = messages.sparkSession.read.schema(TOPIC_SCHEMA).parquet(path)
        start = stored.agg(F.coalesce(F.max("offset") + 1, F.lit(0))).first()[0]
    except AnalysisException:  # the first messages make the folder
        start = 0
    row = F.monotonically_increasing_id()
    out = out.select("topic", F.shiftright(row, 33).cast("int").alias("partition"),
                     (row % F.lit(1 << 33) + start).alias("offset"), F.current_timestamp().alias("timestamp"), "value")
    out.write.mode("append").parquet(path)
