"""Windowed aggregates of the sales-message stream.

Every job reads the topic as a stream, keeps the valid sales lines, and aggregates them per
tumbling window (43,200 minutes = 30 days by default, aligned to the Unix epoch) of the broker
timestamp, optionally per key. Results reach a Parquet sink through ``foreachBatch``; the query
checkpoints its offsets and window state, so a restarted query resumes where it stopped.

Output modes:

* ``complete`` (default) for bounded replays of a recorded topic: each trigger writes the
  whole result, and the latest trigger's result holds every window once and no message is ever dropped
  as late. State grows with the number of windows, so it is meant for bounded input.
* ``append`` for endless topics: with a watermark of ``lateness`` a window is emitted once,
  whole, when the watermark passes its end; its state is then dropped.

Each trigger writes its own ``batch_id=<n>`` folder; nothing is deleted. A replayed trigger that
finds its folder complete computes its state again, which the checkpoint needs, but writes nothing.

Rankings (top or bottom n per window) are applied to each emitted batch of whole windows, as
streaming aggregates cannot be ranked inside the stream.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import utc_date
from ledgerlens.operators import keep_rows, top_k_per_group
from ledgerlens.session import scratch_path
from ledgerlens.sources import read_table
from ledgerlens.streaming import messages as M
from ledgerlens.streaming.topic import read_topic

WINDOW_MINUTES = 43200
LATENESS = "3 days"


def window_of(ts: Column, minutes: int = WINDOW_MINUTES) -> Column:
    """The epoch-aligned tumbling window holding ``ts``.

    Streams group by the window itself and take its start afterwards: only then does Spark know
    from the watermark when a window is over and its state can go.
    """
    return F.window(ts, f"{minutes} minutes").alias("window")


def window_start() -> Column:
    return F.col("window.start").alias("window_start")


def valid_lines(messages: DataFrame, required: Column | None = None) -> DataFrame:
    """Messages that are sales lines (fifteen fields, not a header) and meet ``required``."""
    df = M.with_fields(messages)
    cond = M.is_sales_line()
    if required is not None:
        cond = cond & required
    return keep_rows(df, cond)


def oversized_messages(messages: DataFrame) -> DataFrame:
    """Sales lines whose amount or quantity is too large to be summed.

    One such message must not stop a stream, so the windowed totals leave it out. Write this stream to a sink
    of its own to see them. Columns: topic, partition, offset, timestamp, value.
    """
    return valid_lines(messages, M.oversized(F.col("f"))).select("topic", "partition", "offset", "timestamp", "value")


def windowed(messages: DataFrame, measure: str, key_index: int | None = None,
             key_name: str | None = None, minutes: int = WINDOW_MINUTES,
             time_col: str = "timestamp", lateness: str | None = None,
             value_index: int | None = None) -> DataFrame:
    """Per window (and key): ``quantity`` (units), ``units``, ``revenue`` (exact) or ``orders``.

    Columns: window_start, [key_name], measure.
    """
    f = F.col("f")
    if measure in ("quantity", "units"):
        value = M.int_field(f, value_index if value_index is not None else M.QUANTITY)
    elif measure == "revenue":
        value = M.decimal_field(f, M.AMOUNT)
    elif measure == "orders":
        value = None
    else:
        raise ValueError(f"unknown measure {measure!r}")
    rows = valid_lines(messages, value.isNotNull() if value is not None else None)
    if lateness:
        rows = rows.withWatermark(time_col, lateness)
    keys = [window_of(F.col(time_col), minutes)]
    if key_index is not None:
        keys.append(M.field_at(f, key_index).alias(key_name))
    if measure == "orders":
        agg = F.count(F.lit(1)).alias(measure)
    elif measure == "revenue":
        agg = F.sum(value).alias(measure)
    else:
        agg = F.sum(value).alias(measure)
    named = [key_name] if key_index is not None else []
    return rows.groupBy(*keys).agg(agg).select(window_start(), *named, measure)


def ranked(n: int, key_name: str, measure: str, ascending: bool) -> Callable[[DataFrame], DataFrame]:
    """A batch transform keeping the n largest (or smallest) keys of every window."""
    def apply(batch: DataFrame) -> DataFrame:
        m = F.col(measure).asc() if ascending else F.col(measure).desc()
        top = top_k_per_group(batch, ["window_start"], [m, F.col(key_name).asc_nulls_last()], n)
        return top.select("window_start", "rank", key_name, measure)
    return apply


def _committed(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` completed (its success marker exists)."""
    try:
        spark.read.format("binaryFile").load(f"{path}/_SUCCESS")
        return True
    except AnalysisException:
        return False


def run_to_sink(result: DataFrame, sink: str, checkpoint: str, output_mode: str = "complete",
                transform: Callable[[DataFrame], DataFrame] | None = None,
                available_now: bool = True):
    """Start the streaming query writing each trigger's output via foreachBatch.

    Every trigger writes a new folder ``sink/batch_id=<n>``; nothing is deleted. A trigger
    replayed after a failure finds its folder already committed (success marker present) and only
    restores its state; a folder left uncommitted by a failed attempt is written again. With ``available_now`` the query processes what the topic holds and stops
    (waited for here); otherwise the running query is returned.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        target = f"{sink}/batch_id={batch_id}"
        if _committed(out.sparkSession, target):
            batch.write.format("noop").mode("overwrite").save()
            return
        out.write.mode("append").parquet(target)

    writer = (result.writeStream.outputMode(output_mode).foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def read_sink(spark: SparkSession, sink: str, schema: str, output_mode: str = "complete",
              key: list[str] | None = None) -> DataFrame:
    """Read a sink written by ``run_to_sink``.

    ``complete`` sinks: the latest trigger's folder holds the whole result. ``update`` sinks:
    the latest row per ``key`` across triggers is current. ``append`` sinks: every emitted
    window once, over all triggers.
    """
    cols = [c.strip().split(" ")[0] for c in schema.split(",")]
    df = spark.read.schema(f"{schema}, batch_id BIGINT").parquet(sink)
    if output_mode == "complete":
        latest = df.select(F.max("batch_id")).scalar()
        return df.where(F.col("batch_id") == latest).select(*cols)
    if output_mode == "update":
        others = [c for c in cols if c not in key]
        newest = F.max_by(F.struct(*others), F.col("batch_id")).alias("_l")
        return df.groupBy(*key).agg(newest).select(*key, *[F.col(f"_l.{c}").alias(c)
                                                            for c in others])
    return df.select(*cols)


# ---------------------------------------------------------------------------------------------
# Jobs. Each takes the message stream and returns the streaming result plus its batch transform.
# ---------------------------------------------------------------------------------------------

def revenue_target_status(revenue: Column, on_target: float = 60_000_000,
                          achieved: float = 80_000_000) -> Column:
    """'Target Achieved' from ``achieved``, 'On Target' from ``on_target``, else not achieved."""
    return (F.when(revenue >= F.lit(achieved), F.lit("Target Achieved"))
             .when(revenue >= F.lit(on_target), F.lit("On Target"))
             .otherwise(F.lit("Target not achieved")))


def stream_revenue_target(messages: DataFrame, minutes: int = WINDOW_MINUTES,
                          on_target: float = 60_000_000, achieved: float = 80_000_000,
                          lateness: str | None = None) -> DataFrame:
    """Exact revenue per window, classified against the targets.

    Columns: window_start, revenue, status.
    """
    w = windowed(messages, "revenue", minutes=minutes, lateness=lateness)
    return w.select("window_start", F.col("revenue").cast("double").alias("revenue"),
                    revenue_target_status(F.col("revenue"), on_target, achieved)
                    .alias("status"))


def stream_units_sold(messages: DataFrame, minutes: int = WINDOW_MINUTES, field: int = 8,
                      lateness: str | None = None) -> DataFrame:
    """Units per window, summed from integer field ``field``. Columns: window_start, units."""
    return windowed(messages, "units", minutes=minutes, lateness=lateness, value_index=field)


def stream_ranking(messages: DataFrame, key_index: int, key_name: str, measure: str,
                   minutes: int = WINDOW_MINUTES, lateness: str | None = None) -> DataFrame:
    """Per window and key totals for the trending reports (ranked per batch)."""
    w = windowed(messages, measure, key_index, key_name, minutes=minutes, lateness=lateness)
    if measure == "revenue":
        w = w.withColumn("revenue", F.col("revenue").cast("double"))
    return w


# name -> (key field, key column, measure, ascending)
TRENDING = {
    "stream_top_brands_by_units": (M.BRAND, "brand", "quantity", False),
    "stream_top_brands_by_revenue": (M.BRAND, "brand", "revenue", False),
    "stream_top_categories_by_units": (M.CATEGORY, "category", "quantity", False),
    "stream_top_subcategories": (M.SUB_CATEGORY, "sub_category", "quantity", False),
    "stream_top_categories_by_orders": (M.CATEGORY, "category", "orders", False),
    "stream_bottom_brands_by_orders": (M.BRAND, "brand", "orders", True),
}

_MEASURE_TYPES = {"quantity": "bigint", "revenue": "double", "orders": "bigint"}


def event_time_revenue(messages: DataFrame, minutes: int = WINDOW_MINUTES,
                       lateness: str = "1 day") -> DataFrame:
    """Exact revenue per window of the sale's own invoice time (field [10], UTC).

    The watermark trails the largest event time seen by ``lateness``; a window's state is kept
    until the watermark passes its end, and rows arriving later than that are dropped.
    Columns: window_start, revenue.
    """
    f = F.col("f")
    rows = valid_lines(messages, M.decimal_field(f, M.AMOUNT).isNotNull()
                       & M.utc_time(M.field_at(f, M.INVOICE_DATE)).isNotNull())
    rows = rows.withColumn("event_time", M.utc_time(M.field_at(f, M.INVOICE_DATE)))
    agg = (rows.withWatermark("event_time", lateness)
               .groupBy(window_of(F.col("event_time"), minutes))
               .agg(F.sum(M.decimal_field(f, M.AMOUNT)).alias("revenue")))
    return agg.select(window_start(), F.col("revenue").cast("double").alias("revenue"))


def closed_day_sales(messages: DataFrame, lateness: str = "1 day") -> DataFrame:
    """Units and exact revenue per UTC day of the sale, for topics without end.

    Run it in append mode: a day comes out once, when it ended at least ``lateness`` before the latest sale
    seen, and its state is dropped then. Messages that come later than that may be left out.
    Columns: day, units, revenue.
    """
    f = F.col("f")
    units, revenue, time = M.int_field(f, M.QUANTITY), M.decimal_field(f, M.AMOUNT), M.utc_time(M.field_at(f, M.INVOICE_DATE))
    rows = valid_lines(messages, units.isNotNull() & revenue.isNotNull() & time.isNotNull())
    days = (rows.select(time.alias("event_time"), units.alias("units"), revenue.alias("revenue"))
                .withWatermark("event_time", lateness).groupBy(window_of(F.col("event_time"), 24 * 60))
                .agg(F.sum("units").alias("units"), F.sum("revenue").cast("double").alias("revenue")))
    return days.select(utc_date(F.col("window.start")).alias("day"), "units", "revenue")


CLOSED_DAY_SCHEMA = "day DATE, units BIGINT, revenue DOUBLE"


def closed_day_pass(spark: SparkSession, topic_path: str, root: str) -> DataFrame:
    """Report the days that are closed by now; later passes with the same ``root`` add only new ones."""
    run_to_sink(closed_day_sales(read_topic(spark, topic_path)), f"{root}/sink", f"{root}/checkpoint", "append")
    return read_sink(spark, f"{root}/sink", CLOSED_DAY_SCHEMA, "append")


# ---------------------------------------------------------------------------------------------
# Runners: replay a recorded topic (a Parquet table of messages) through the streaming job.
# ---------------------------------------------------------------------------------------------

def topic_glob(data_dir: str, table: str = "tx_messages") -> str:
    """Path of a recorded topic table as a glob.

    The file stream source needs a folder or a glob; a one-character class matches exactly
    ``<table>.parquet``, whether that is a single file or a folder of part files.
    """
    return f"{data_dir.rstrip('/')}/{table}.parque[t]"


def _topic_path(data_dir: str) -> str:
    return topic_glob(data_dir)


def replay(spark: SparkSession, topic_path: str, build: Callable[[DataFrame], DataFrame],
           schema: str, transform: Callable[[DataFrame], DataFrame] | None = None,
           label: str = "stream", output_mode: str = "complete",
           key: list[str] | None = None) -> DataFrame:
    """Run ``build`` over the recorded topic once (available-now) and read its sink."""
    root = scratch_path(spark, label)
    result = build(read_topic(spark, topic_path))
    run_to_sink(result, f"{root}/sink", f"{root}/checkpoint", output_mode, transform)
    return read_sink(spark, f"{root}/sink", schema, output_mode, key)


REVENUE_TARGET_SCHEMA = "window_start TIMESTAMP, revenue DOUBLE, status STRING"


def revenue_target_pass(spark: SparkSession, topic_path: str, root: str) -> DataFrame:
    """One available-now pass of the revenue-target stream kept under ``root``.

    The first pass starts the query; later passes resume from ``root/checkpoint`` and read only
    messages that arrived since, so stopping and restarting loses and repeats nothing. Returns
    the sink, which holds each window once.
    """
    result = stream_revenue_target(read_topic(spark, topic_path))
    run_to_sink(result, f"{root}/sink", f"{root}/checkpoint")
    return read_sink(spark, f"{root}/sink", REVENUE_TARGET_SCHEMA)


def stream_revenue_target_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay(spark, _topic_path(data_dir), stream_revenue_target,
                  "window_start TIMESTAMP, revenue DOUBLE, status STRING", label="revenue-target")


def stream_units_sold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay(spark, _topic_path(data_dir), stream_units_sold,
                  "window_start TIMESTAMP, units BIGINT", label="units-sold")


def _trending_job(spark: SparkSession, data_dir: str, name: str, n: int = 5) -> DataFrame:
    key_index, key_name, measure, ascending = TRENDING[name]
    schema = (f"window_start TIMESTAMP, rank INT, {key_name} STRING, "
              f"{measure} {_MEASURE_TYPES[measure].upper()}")
    return replay(spark, _topic_path(data_dir),
                  lambda s: stream_ranking(s, key_index, key_name, measure),
                  schema, ranked(n, key_name, measure, ascending), label=name.replace("_", "-"))


def stream_top_brands_by_units_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _trending_job(spark, data_dir, "stream_top_brands_by_units")


def stream_top_brands_by_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _trending_job(spark, data_dir, "stream_top_brands_by_revenue")


def stream_top_categories_by_units_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _trending_job(spark, data_dir, "stream_top_categories_by_units")


def stream_top_subcategories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _trending_job(spark, data_dir, "stream_top_subcategories")


def stream_top_categories_by_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _trending_job(spark, data_dir, "stream_top_categories_by_orders")


def stream_bottom_brands_by_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _trending_job(spark, data_dir, "stream_bottom_brands_by_orders")


def products_by_units(messages: DataFrame, minutes: int = WINDOW_MINUTES,
                      lateness: str | None = None) -> DataFrame:
    """Units per window and product, a product being its code and description as written.

    Columns: window_start, product_code, description, quantity.
    """
    f = F.col("f")
    units = M.int_field(f, M.QUANTITY)
    rows = valid_lines(messages, units.isNotNull())
    if lateness:
        rows = rows.withWatermark("timestamp", lateness)
    return (rows.groupBy(window_of(F.col("timestamp"), minutes), M.field_at(f, 0).alias("product_code"),
                         M.field_at(f, 1).alias("description"))
            .agg(F.sum(units).alias("quantity")).select(window_start(), "product_code", "description", "quantity"))


def stream_top_products_by_units_job(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The products with most units in every window of the message stream."""
    def top(batch: DataFrame) -> DataFrame:
        order = [F.desc("quantity"), F.asc("product_code"), F.asc("description")]
        return top_k_per_group(batch, ["window_start"], order, n).select(
            "window_start", "rank", "product_code", "description", "quantity")

    return replay(spark, _topic_path(data_dir), products_by_units,
                  "window_start TIMESTAMP, rank INT, product_code STRING, description STRING, quantity BIGINT",
                  top, label="top-products-by-units")


def stream_event_time_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay(spark, _topic_path(data_dir), event_time_revenue,
                  "window_start TIMESTAMP, revenue DOUBLE", label="event-time-revenue",
                  output_mode="update", key=["window_start"])


def stream_closed_day_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return closed_day_pass(spark, _topic_path(data_dir), scratch_path(spark, "closed-days"))


# ---------------------------------------------------------------------------------------------
# Expected-result SQL over the recorded topic table, for DuckDB
# ---------------------------------------------------------------------------------------------

_VALID = """
WITH m AS (SELECT timestamp, string_split(value, ',') AS f FROM tx_messages),
v AS (SELECT timestamp, f,
             make_timestamp(CAST(floor(epoch_us(timestamp) / {w}) * {w} AS BIGINT)) AS window_start
      FROM m WHERE len(f) = 15 AND f[1] <> 'ProductCode')
"""
_W = WINDOW_MINUTES * 60 * 1_000_000
_DEC = ("CASE WHEN regexp_full_match(trim(f[10]), "
        "'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') "
        "THEN TRY_CAST(trim(f[10]) AS DECIMAL(32,16)) END")
_INT = ("CASE WHEN regexp_full_match(trim(f[{i}]), '[+-]?[0-9]+') "
        "THEN TRY_CAST(trim(f[{i}]) AS BIGINT) END")


def _valid_sql() -> str:
    return _VALID.format(w=_W)


STREAM_REVENUE_TARGET_SQL = _valid_sql() + f"""
, g AS (SELECT window_start, sum({_DEC}) AS rev FROM v WHERE {_DEC} IS NOT NULL GROUP BY 1)
SELECT window_start, CAST(CAST(rev AS VARCHAR) AS DOUBLE) AS revenue,
       CASE WHEN rev >= 80000000 THEN 'Target Achieved'
            WHEN rev >= 60000000 THEN 'On Target' ELSE 'Target not achieved' END AS status
FROM g
"""

STREAM_UNITS_SOLD_SQL = _valid_sql() + f"""
SELECT window_start, CAST(sum({_INT.format(i=9)}) AS BIGINT) AS units
FROM v WHERE {_INT.format(i=9)} IS NOT NULL GROUP BY 1
"""


def _trending_sql(name: str) -> str:
    key_index, key_name, measure, ascending = TRENDING[name]
    if measure == "quantity":
        value, cond = f"CAST(sum({_INT.format(i=9)}) AS BIGINT)", f"{_INT.format(i=9)} IS NOT NULL"
    elif measure == "revenue":
        value = f"CAST(CAST(sum({_DEC}) AS VARCHAR) AS DOUBLE)"
        cond = f"{_DEC} IS NOT NULL"
    else:
        value, cond = "count(*)", "true"
    direction = "ASC" if ascending else "DESC"
    return _valid_sql() + f"""
, g AS (SELECT window_start, f[{key_index + 1}] AS {key_name}, {value} AS {measure}
        FROM v WHERE {cond} GROUP BY 1, 2)
SELECT window_start, CAST(rk AS INTEGER) AS rank, {key_name}, {measure} FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start
             ORDER BY {measure} {direction}, {key_name} ASC) AS rk FROM g)
WHERE rk <= 5
"""


STREAM_TOP_PRODUCTS_BY_UNITS_SQL = _valid_sql() + f"""
, g AS (SELECT window_start, f[1] AS product_code, f[2] AS description,
               CAST(sum({_INT.format(i=9)}) AS BIGINT) AS quantity
        FROM v WHERE {_INT.format(i=9)} IS NOT NULL GROUP BY ALL)
SELECT window_start, CAST(rk AS INTEGER) AS rank, product_code, description, quantity FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start
             ORDER BY quantity DESC, product_code, description) AS rk FROM g)
WHERE rk <= 5
"""
STREAM_TOP_BRANDS_BY_UNITS_SQL = _trending_sql("stream_top_brands_by_units")
STREAM_TOP_BRANDS_BY_REVENUE_SQL = _trending_sql("stream_top_brands_by_revenue")
STREAM_TOP_CATEGORIES_BY_UNITS_SQL = _trending_sql("stream_top_categories_by_units")
STREAM_TOP_SUBCATEGORIES_SQL = _trending_sql("stream_top_subcategories")
STREAM_TOP_CATEGORIES_BY_ORDERS_SQL = _trending_sql("stream_top_categories_by_orders")
STREAM_BOTTOM_BRANDS_BY_ORDERS_SQL = _trending_sql("stream_bottom_brands_by_orders")
