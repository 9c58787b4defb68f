"""Flight statistics over typed flight rows (``flight_records``) and the airline code list.

Rows carry AIRLINE, FLIGHT_NUMBER, ORIGIN_AIRPORT, DESTINATION_AIRPORT, DISTANCE,
ARRIVAL_DELAY (minutes, NULL for cancelled/diverted flights), DIVERTED and CANCELLED. A route is
the directed triple (origin, distance, destination); a pair ignores the distance. NULL airports
are values. Every aggregate here is partial+final, so hub airports carrying most of the flights
are reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import top_k
from ledgerlens.sources import read_table


def _routes(fl: DataFrame) -> DataFrame:
    return fl.select(F.col("ORIGIN_AIRPORT").alias("origin"),
                     F.col("DESTINATION_AIRPORT").alias("destination"),
                     F.col("DISTANCE").alias("distance"))


def route_graph_size(fl: DataFrame) -> DataFrame:
    """Distinct origins, destinations and (origin, distance, destination) routes; NULL counts
    as one value in each. Columns: origins, destinations, edges."""
    return fl.agg(
        F.count_distinct(F.struct("ORIGIN_AIRPORT")).alias("origins"),
        F.count_distinct(F.struct("DESTINATION_AIRPORT")).alias("destinations"),
        F.count_distinct(F.struct("ORIGIN_AIRPORT", "DISTANCE", "DESTINATION_AIRPORT"))
         .alias("edges"))


ROUTE_GRAPH_SIZE_SQL = """
SELECT (SELECT count(*) FROM (SELECT DISTINCT ORIGIN_AIRPORT FROM flight_records)) AS origins,
       (SELECT count(*) FROM (SELECT DISTINCT DESTINATION_AIRPORT FROM flight_records))
         AS destinations,
       (SELECT count(*) FROM (SELECT DISTINCT ORIGIN_AIRPORT, DISTANCE, DESTINATION_AIRPORT
                              FROM flight_records)) AS edges
"""


def long_routes(fl: DataFrame, above: int = 1500) -> DataFrame:
    """Distinct directed routes longer than ``above`` miles (a pair with two such distances
    appears twice). Columns: origin, destination, distance."""
    return (_routes(fl).where(F.col("distance") > F.lit(above))
                       .select("origin", "destination", "distance").distinct())


LONG_ROUTES_SQL = """
SELECT DISTINCT ORIGIN_AIRPORT AS origin, DESTINATION_AIRPORT AS destination, DISTANCE AS distance
FROM flight_records WHERE DISTANCE > 1500
"""


def long_route_count(fl: DataFrame, above: int = 1500) -> DataFrame:
    """Number of distinct directed routes longer than ``above``. Columns: routes."""
    return long_routes(fl, above).agg(F.count(F.lit(1)).alias("routes"))


LONG_ROUTE_COUNT_SQL = """
SELECT count(*) AS routes FROM (
  SELECT DISTINCT ORIGIN_AIRPORT, DISTANCE, DESTINATION_AIRPORT FROM flight_records
  WHERE DISTANCE > 1500)
"""


def top_cancelled_routes(fl: DataFrame, k: int = 5) -> DataFrame:
    """The k directed pairs with most cancelled flights.

    Columns: rank, origin, destination, cancelled.
    """
    agg = (fl.groupBy(F.col("ORIGIN_AIRPORT").alias("origin"),
                      F.col("DESTINATION_AIRPORT").alias("destination"))
             .agg(F.sum("CANCELLED").cast("bigint").alias("cancelled")))
    ranked = top_k(agg, [F.col("cancelled").desc_nulls_last(), F.col("origin").asc_nulls_last(),
                         F.col("destination").asc_nulls_last()], k)
    return ranked.select("rank", "origin", "destination", "cancelled")


TOP_CANCELLED_ROUTES_SQL = """
WITH g AS (
  SELECT ORIGIN_AIRPORT AS origin, DESTINATION_AIRPORT AS destination,
         CAST(sum(CANCELLED) AS BIGINT) AS cancelled
  FROM flight_records GROUP BY 1, 2)
SELECT CAST(rk AS INTEGER) AS rank, origin, destination, cancelled FROM (
  SELECT *, row_number() OVER (ORDER BY cancelled DESC NULLS LAST, origin ASC NULLS LAST,
                               destination ASC NULLS LAST) AS rk FROM g)
WHERE rk <= 5
"""


def severely_delayed_routes(fl: DataFrame, above: int = 1300) -> DataFrame:
    """Origin and destination of every flight delayed more than ``above`` minutes, one row per
    flight. Columns: origin, destination."""
    return (fl.where(F.col("ARRIVAL_DELAY") > F.lit(above))
              .select(F.col("ORIGIN_AIRPORT").alias("origin"),
                      F.col("DESTINATION_AIRPORT").alias("destination")))


SEVERELY_DELAYED_ROUTES_SQL = """
SELECT ORIGIN_AIRPORT AS origin, DESTINATION_AIRPORT AS destination
FROM flight_records WHERE ARRIVAL_DELAY > 1300
"""


def airline_lookup_clean(codes: DataFrame) -> DataFrame:
    """One name per airline code: header lines dropped, code and name trimmed, the largest
    line_no winning for a repeated code. Columns: airline_code, airline_name."""
    header = (F.coalesce(F.col("IATA_CODE").contains("IATA_CODE"), F.lit(False))
              | F.coalesce(F.col("airline_name").contains("IATA_CODE"), F.lit(False)))
    return (codes.where(~header)
                 .groupBy(F.trim(F.col("IATA_CODE")).alias("airline_code"))
                 .agg(F.max_by(F.trim(F.col("airline_name")), F.col("line_no"))
                       .alias("airline_name")))


AIRLINE_LOOKUP_CLEAN_SQL = """
SELECT trim(IATA_CODE) AS airline_code, arg_max(trim(airline_name), line_no) AS airline_name
FROM airline_codes
WHERE NOT (coalesce(contains(IATA_CODE, 'IATA_CODE'), false)
           OR coalesce(contains(airline_name, 'IATA_CODE'), false))
GROUP BY 1
"""


def name_airlines(facts: DataFrame, lookup: DataFrame, code_col: str) -> DataFrame:
    """Attach ``airline_name`` to aggregated facts; an unknown code keeps the code as name.

    The facts are aggregated before the join, so both sides are small per airline; the planner
    broadcasts the lookup only when its measured size is under the broadcast threshold and
    falls back to a sort-merge join otherwise.
    """
    joined = facts.join(lookup, facts[code_col] == lookup["airline_code"], "left")
    return joined.select(*[facts[c] for c in facts.columns],
                         F.coalesce(lookup["airline_name"], facts[code_col]).alias("airline_name"))


def airline_reliability(fl: DataFrame, codes: DataFrame) -> DataFrame:
    """Per airline: flights, cancellations, diversions, late arrivals and cancellation rate.

    Columns: airline, airline_name, flights, cancelled, diverted, delayed, cancel_rate.
    """
    agg = fl.groupBy(F.col("AIRLINE").alias("airline")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum("CANCELLED").cast("bigint").alias("cancelled"),
        F.sum("DIVERTED").cast("bigint").alias("diverted"),
        F.count_if(F.col("ARRIVAL_DELAY") > 0).alias("delayed"))
    named = name_airlines(agg, airline_lookup_clean(codes), "airline")
    return named.select("airline", "airline_name", "flights", "cancelled", "diverted", "delayed",
                        (F.col("cancelled") / F.col("flights")).alias("cancel_rate"))


AIRLINE_RELIABILITY_SQL = f"""
WITH l AS ({AIRLINE_LOOKUP_CLEAN_SQL}),
g AS (
  SELECT AIRLINE AS airline, count(*) AS flights, CAST(sum(CANCELLED) AS BIGINT) AS cancelled,
         CAST(sum(DIVERTED) AS BIGINT) AS diverted,
         count(*) FILTER (WHERE ARRIVAL_DELAY > 0) AS delayed
  FROM flight_records GROUP BY 1)
SELECT g.airline, coalesce(l.airline_name, g.airline) AS airline_name, flights, cancelled,
       diverted, delayed, cancelled / flights AS cancel_rate
FROM g LEFT JOIN l ON g.airline = l.airline_code
"""


def route_delay_summary(fl: DataFrame) -> DataFrame:
    """Per directed pair: flights, cancellations, mean and worst arrival delay.

    Columns: origin, destination, flights, cancelled, avg_delay, max_delay.
    """
    return fl.groupBy(F.col("ORIGIN_AIRPORT").alias("origin"),
                      F.col("DESTINATION_AIRPORT").alias("destination")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum("CANCELLED").cast("bigint").alias("cancelled"),
        F.avg("ARRIVAL_DELAY").alias("avg_delay"),
        F.max("ARRIVAL_DELAY").alias("max_delay"))


ROUTE_DELAY_SUMMARY_SQL = """
SELECT ORIGIN_AIRPORT AS origin, DESTINATION_AIRPORT AS destination, count(*) AS flights,
       CAST(sum(CANCELLED) AS BIGINT) AS cancelled, avg(ARRIVAL_DELAY) AS avg_delay,
       max(ARRIVAL_DELAY) AS max_delay
FROM flight_records GROUP BY 1, 2
"""


def delay_percentiles_by_airline(fl: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of arrival delay per airline.

    ``percentile_approx`` keeps a mergeable quantile summary per airline (relative rank error
    about 1/accuracy) and returns values that occur in the data. Columns: airline, p50, p90.
    """
    q = F.percentile_approx("ARRIVAL_DELAY", [0.5, 0.9], accuracy)
    return (fl.groupBy(F.col("AIRLINE").alias("airline")).agg(q.alias("q"))
              .select("airline", F.col("q")[0].cast("int").alias("p50"),
                      F.col("q")[1].cast("int").alias("p90")))


def _fl(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flight_records")


def _codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "airline_codes")


def route_graph_size_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_graph_size(_fl(spark, data_dir))


def long_route_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return long_route_count(_fl(spark, data_dir))


def long_routes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return long_routes(_fl(spark, data_dir))


def top_cancelled_routes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_cancelled_routes(_fl(spark, data_dir))


def severely_delayed_routes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return severely_delayed_routes(_fl(spark, data_dir))


def airline_lookup_clean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return airline_lookup_clean(_codes(spark, data_dir))


def airline_reliability_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return airline_reliability(_fl(spark, data_dir), _codes(spark, data_dir))


def route_delay_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_delay_summary(_fl(spark, data_dir))


def delay_percentiles_by_airline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return delay_percentiles_by_airline(_fl(spark, data_dir))
