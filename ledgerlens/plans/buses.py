"""School-bus incident rankings (table ``bus_incidents``).

Each report counts incident rows per group (repeated reports count each time, NULL is a group)
and keeps the k largest groups with deterministic tie-breaks. Counting is a partial+final
aggregate, so a dominant reason such as heavy traffic is reduced map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import count_by, top_k
from ledgerlens.sources import read_table


def _top_counts(bus: DataFrame, source: str, name: str, k: int) -> DataFrame:
    counted = count_by(bus.select(F.col(source).alias(name)), [name], "incidents")
    ranked = top_k(counted, [F.col("incidents").desc(), F.col(name).asc_nulls_last()], k)
    return ranked.select("rank", name, "incidents")


def bus_top_reasons(bus: DataFrame, k: int = 5) -> DataFrame:
    """The k most common Reason values (exact text). Columns: rank, reason, incidents."""
    return _top_counts(bus, "Reason", "reason", k)


def bus_top_routes(bus: DataFrame, k: int = 5) -> DataFrame:
    """The k routes with most incidents. Columns: rank, route_number, incidents."""
    return _top_counts(bus, "Route_Number", "route_number", k)


def bus_top_years(bus: DataFrame, k: int = 5) -> DataFrame:
    """The k school years with most incidents. Columns: rank, school_year, incidents."""
    return _top_counts(bus, "School_Year", "school_year", k)


def has_students(students):
    """True when at least one student was aboard, false for 0, NULL when unknown."""
    return students > F.lit(0)


def bus_top_year_occupancy(bus: DataFrame, k: int = 5) -> DataFrame:
    """The k largest (school year, students aboard) groups.

    Ties go to school_year ascending, then has_students false before true, NULL last.
    Columns: rank, school_year, has_students, incidents.
    """
    groups = bus.select(F.col("School_Year").alias("school_year"),
                        has_students(F.col("Number_Of_Students_On_The_Bus")).alias("has_students"))
    counted = count_by(groups, ["school_year", "has_students"], "incidents")
    ranked = top_k(counted, [F.col("incidents").desc(), F.col("school_year").asc_nulls_last(),
                             F.col("has_students").asc_nulls_last()], k)
    return ranked.select("rank", "school_year", "has_students", "incidents")


def _top_counts_sql(source: str, name: str) -> str:
    return f"""
SELECT CAST(rk AS INTEGER) AS rank, {name}, incidents FROM (
  SELECT {source} AS {name}, count(*) AS incidents,
         row_number() OVER (ORDER BY count(*) DESC, {source} ASC NULLS LAST) AS rk
  FROM bus_incidents GROUP BY {source})
WHERE rk <= 5
"""


BUS_TOP_REASONS_SQL = _top_counts_sql("Reason", "reason")
BUS_TOP_ROUTES_SQL = _top_counts_sql("Route_Number", "route_number")
BUS_TOP_YEARS_SQL = _top_counts_sql("School_Year", "school_year")

BUS_TOP_YEAR_OCCUPANCY_SQL = """
WITH g AS (
  SELECT School_Year AS school_year, Number_Of_Students_On_The_Bus > 0 AS has_students,
         count(*) AS incidents
  FROM bus_incidents GROUP BY 1, 2)
SELECT CAST(rk AS INTEGER) AS rank, school_year, has_students, incidents FROM (
  SELECT *, row_number() OVER (ORDER BY incidents DESC, school_year ASC NULLS LAST,
                               has_students ASC NULLS LAST) AS rk FROM g)
WHERE rk <= 5
"""


def _bus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bus_incidents")


def bus_top_reasons_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bus_top_reasons(_bus(spark, data_dir))


def bus_top_routes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bus_top_routes(_bus(spark, data_dir))


def bus_top_years_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bus_top_years(_bus(spark, data_dir))


def bus_top_year_occupancy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bus_top_year_occupancy(_bus(spark, data_dir))
