"""User events as streams: visits that end with a pause, and errors that follow a click."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import utc_instant
from ledgerlens.session import scratch_path
from ledgerlens.streaming.windows import read_sink, run_to_sink, topic_glob

EVENTS = "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING"
PAUSE_MINUTES = 30
SLOTS = "user_id BIGINT, first TIMESTAMP, last TIMESTAMP, events BIGINT"
MATCHES = "user_id BIGINT, click_id BIGINT, clicked_at TIMESTAMP, error_id BIGINT, failed_at TIMESTAMP"


def read_events(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of events with a user and a time; ``ts`` is taken as UTC."""
    reader = spark.readStream.schema(EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path).where("user_id IS NOT NULL AND ts IS NOT NULL").withColumn("ts", utc_instant(F.col("ts")))


# ---- Visits ----------------------------------------------------------------------------------

def visit_slots(events: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """Events counted per user and slot of the clock that is as long as a pause.

    Two events in one slot are always closer than a pause, so they belong to one visit. The counts are
    partly added up before the shuffle, so a user with very many events is no hot key.
    Columns: user_id, first, last, events.
    """
    slot = F.floor(F.unix_micros("ts") / (pause_minutes * 60_000_000))
    return events.groupBy("user_id", slot.alias("slot")).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("events")).drop("slot")


def keep_visits(events: DataFrame, sink: str, checkpoint: str, pause_minutes: int = PAUSE_MINUTES, available_now: bool = True):
    """Start the query that adds the slots of every trigger to ``sink``.

    A trigger that is repeated after a failure writes nothing a second time, and the stream keeps no state.
    """
    return run_to_sink(events, sink, checkpoint, "append", lambda batch: visit_slots(batch, pause_minutes), available_now)


def user_sessions(slots: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """The visits of each user as they stand, from the slots of all triggers in any order.

    A late event may lengthen a visit or join two: slots belong to one visit as long as no more than a pause
    lies between one and all before it. Columns: user_id, session_start, session_end, events.
    """
    by_time = Window.partitionBy("user_id").orderBy("first", "last")
    reached = F.max("last").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    pause = F.unix_micros("first") - F.unix_micros(reached)
    starts = F.when(pause <= pause_minutes * 60_000_000, 0).otherwise(1)
    visits = slots.withColumn("starts", starts).withColumn("visit", F.sum("starts").over(
        by_time.rowsBetween(Window.unboundedPreceding, 0)))
    return visits.groupBy("user_id", "visit").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("events").alias("events")).drop("visit")


def stored_sessions(spark: SparkSession, sink: str, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """The visits in the sink of ``keep_visits``, up to date with its last trigger."""
    return user_sessions(spark.read.schema(SLOTS).parquet(sink), pause_minutes)


STREAM_USER_SESSIONS_SQL = """
WITH e AS (SELECT user_id, ts, CASE WHEN ts - lag(ts) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
           FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
v AS (SELECT user_id, ts, sum(starts) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS visit FROM e)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events FROM v GROUP BY user_id, visit
"""


def stream_user_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "visits")
    keep_visits(read_events(spark, topic_glob(data_dir, "events")), f"{root}/slots", f"{root}/checkpoint")
    return stored_sessions(spark, f"{root}/slots")


# ---- Errors after a click ---------------------------------------------------------------------

def errors_after_click(clicks: DataFrame, errors: DataFrame, within: str = "1 hour", lateness: str = "10 minutes") -> DataFrame:
    """Each error with the clicks of its user at the same time or up to ``within`` earlier.

    Both are streams in order of time, give or take ``lateness``. The time bound lets Spark forget a click once
    no error can match it any more, and an error once no click can; the slower stream sets the pace.
    Repeated events are dropped. Columns: user_id, click_id, clicked_at, error_id, failed_at.
    """
    def side(events: DataFrame, user: str, event: str, time: str) -> DataFrame:
        own = events.select(F.col("user_id").alias(user), F.col("event_id").alias(event), F.col("ts").alias(time))
        return own.withWatermark(time, lateness).dropDuplicates([user, event, time])

    matches = side(clicks, "user_id", "click_id", "clicked_at").join(
        side(errors, "error_user", "error_id", "failed_at"),
        F.expr(f"user_id = error_user AND failed_at >= clicked_at AND failed_at <= clicked_at + INTERVAL {within}"))
    return matches.select("user_id", "click_id", "clicked_at", "error_id", "failed_at")


STREAM_ERRORS_AFTER_CLICK_SQL = """
SELECT DISTINCT c.user_id, c.event_id AS click_id, c.ts AS clicked_at, e.event_id AS error_id, e.ts AS failed_at
FROM events c JOIN events e ON c.user_id = e.user_id AND e.ts >= c.ts AND e.ts <= c.ts + INTERVAL 1 HOUR
WHERE c.event_type = 'click' AND e.event_type = 'error'
"""


def stream_errors_after_click_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "errors-after-click")
    clicks, errors = (read_events(spark, topic_glob(data_dir, "events")).where(F.col("event_type") == kind)
                      for kind in ("click", "error"))
    run_to_sink(errors_after_click(clicks, errors), f"{root}/matches", f"{root}/checkpoint", "append")
    return read_sink(spark, f"{root}/matches", MATCHES, "append")
