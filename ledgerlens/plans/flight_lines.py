"""Flight statistics over schema-less comma-separated flight lines (``flight_lines``).

Fields by position: [0] year, [1] month, [2] airline code, [3] flight number, [4] tail,
[5] origin, [6] destination, [7] departure, [8] arrival delay, [9] diverted, [10] cancelled.
Lines are split on every comma with no quote handling and trailing empty fields are dropped,
so a quoted comma shifts later fields and a blank last field makes the line short. A measure
field counts when it exists and, trimmed, is blank or an integer; anything else skips the line
for that measure and never fails the job. Each report is one scan and one partial+final
aggregate; airline names come from the cleaned code list through a size-checked join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import field_at, is_integer_text, positional_fields
from ledgerlens.operators import keep_rows
from ledgerlens.plans.flights import airline_lookup_clean, name_airlines
from ledgerlens.sources import read_table
from ledgerlens.sources.text import read_key_value_text, write_key_value_text
from ledgerlens.session import scratch_path


def _fields(lines: DataFrame) -> DataFrame:
    return lines.select(positional_fields(F.col("line")).alias("f"))


def _blank(text: Column) -> Column:
    return F.trim(text) == F.lit("")


def _int_value(text: Column, kind: str = "int") -> Column:
    """Integer value of a trimmed field; NULL for blank or non-integer text."""
    return F.when(is_integer_text(text), F.trim(text).try_cast(kind))


def _countable(text: Column, kind: str = "int") -> Column:
    """The field exists and is blank or an integer."""
    return text.isNotNull() & (_blank(text) | _int_value(text, kind).isNotNull())


def flight_lines_parse(lines: DataFrame) -> DataFrame:
    """Typed rows from lines with at least 11 fields, integer year and month, and blank or
    integer delay, diverted and cancelled (blank gives NULL).

    Columns: year, month, airline, delay, diverted, cancelled.
    """
    f = F.col("f")
    year, month = field_at(f, 0), field_at(f, 1)
    measures = [field_at(f, i) for i in (8, 9, 10)]
    keep = (F.size(f) >= 11) & _int_value(year).isNotNull() & _int_value(month).isNotNull()
    for m in measures:
        keep = keep & _countable(m)
    return keep_rows(_fields(lines), keep).select(
        _int_value(year).alias("year"), _int_value(month).alias("month"),
        field_at(f, 2).alias("airline"), _int_value(measures[0]).alias("delay"),
        _int_value(measures[1]).alias("diverted"), _int_value(measures[2]).alias("cancelled"))


def _measure_lines(lines: DataFrame, index: int) -> DataFrame:
    """Fields plus the measure at ``index`` (blank counts 0) for lines where it is countable."""
    f = F.col("f")
    m = field_at(f, index)
    return keep_rows(_fields(lines), _countable(m, "bigint")).select(
        "f", F.coalesce(_int_value(m, "bigint"), F.lit(0)).alias("m"))


def cancellations_by_period(lines: DataFrame) -> DataFrame:
    """Cancelled flights per 'year-month' period, both parts exactly as written.

    Columns: period, cancelled.
    """
    f = F.col("f")
    return (_measure_lines(lines, 10)
            .groupBy(F.concat(field_at(f, 0), F.lit("-"), field_at(f, 1)).alias("period"))
            .agg(F.sum("m").cast("bigint").alias("cancelled")))


def _per_airline(lines: DataFrame, index: int, name: str) -> DataFrame:
    return (_measure_lines(lines, index)
            .groupBy(field_at(F.col("f"), 2).alias("airline_code"))
            .agg(F.sum("m").cast("bigint").alias(name)))


def diversions_by_airline(lines: DataFrame, codes: DataFrame) -> DataFrame:
    """Diverted flights per airline code, named from the cleaned code list.

    Columns: airline_code, airline_name, diverted.
    """
    named = name_airlines(_per_airline(lines, 9, "diverted"), airline_lookup_clean(codes),
                          "airline_code")
    return named.select("airline_code", "airline_name", "diverted")


def cancellations_by_airline(lines: DataFrame, codes: DataFrame) -> DataFrame:
    """Cancelled flights per airline code, named from the cleaned code list.

    Columns: airline_code, airline_name, cancelled.
    """
    named = name_airlines(_per_airline(lines, 10, "cancelled"), airline_lookup_clean(codes),
                          "airline_code")
    return named.select("airline_code", "airline_name", "cancelled")


def delays_by_airline(lines: DataFrame) -> DataFrame:
    """Late arrivals (delay > 0) per airline code; all-on-time airlines give 0.

    Columns: airline, delayed.
    """
    f = F.col("f")
    return (_measure_lines(lines, 8)
            .groupBy(field_at(f, 2).alias("airline"))
            .agg(F.count_if(F.col("m") > 0).alias("delayed")))


_LINE_SQL = """
WITH s AS (SELECT string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM flight_lines),
v AS (
  SELECT f, len(f) AS n,
         CASE WHEN regexp_full_match(trim(f[{i}]), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(f[{i}]) AS BIGINT) END AS m,
         trim(f[{i}]) = '' AS blank
  FROM s)
"""


def _line_sql(index: int) -> str:
    return _LINE_SQL.format(i=index + 1)


def _countable_sql(index: int) -> str:
    return f"n >= {index + 1} AND (blank OR m IS NOT NULL)"


CANCELLATIONS_BY_PERIOD_SQL = _line_sql(10) + f"""
SELECT f[1] || '-' || f[2] AS period, CAST(sum(coalesce(m, 0)) AS BIGINT) AS cancelled
FROM v WHERE {_countable_sql(10)} GROUP BY 1
"""

DELAYS_BY_AIRLINE_SQL = _line_sql(8) + f"""
SELECT f[3] AS airline, count(*) FILTER (WHERE coalesce(m, 0) > 0) AS delayed
FROM v WHERE {_countable_sql(8)} GROUP BY 1
"""


def _named_sql(index: int, name: str) -> str:
    return _line_sql(index) + f"""
, l AS (
  SELECT trim(IATA_CODE) AS airline_code, arg_max(trim(airline_name), line_no) AS airline_name
  FROM airline_codes
  WHERE NOT (coalesce(contains(IATA_CODE, 'IATA_CODE'), false)
             OR coalesce(contains(airline_name, 'IATA_CODE'), false))
  GROUP BY 1),
g AS (SELECT f[3] AS airline_code, CAST(sum(coalesce(m, 0)) AS BIGINT) AS {name}
      FROM v WHERE {_countable_sql(index)} GROUP BY 1)
SELECT g.airline_code, coalesce(l.airline_name, g.airline_code) AS airline_name, {name}
FROM g LEFT JOIN l ON g.airline_code = l.airline_code
"""


DIVERSIONS_BY_AIRLINE_SQL = _named_sql(9, "diverted")
CANCELLATIONS_BY_AIRLINE_SQL = _named_sql(10, "cancelled")

_INT_SQL = ("CASE WHEN regexp_full_match(trim(f[{i}]), '[+-]?[0-9]+') "
            "THEN TRY_CAST(trim(f[{i}]) AS INTEGER) END")

FLIGHT_LINES_PARSE_SQL = f"""
WITH s AS (SELECT string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM flight_lines),
v AS (
  SELECT f, {_INT_SQL.format(i=1)} AS year, {_INT_SQL.format(i=2)} AS month,
         {_INT_SQL.format(i=9)} AS delay, {_INT_SQL.format(i=10)} AS diverted,
         {_INT_SQL.format(i=11)} AS cancelled
  FROM s WHERE len(f) >= 11)
SELECT year, month, f[3] AS airline, delay, diverted, cancelled FROM v
WHERE year IS NOT NULL AND month IS NOT NULL
  AND (trim(f[9]) = '' OR delay IS NOT NULL)
  AND (trim(f[10]) = '' OR diverted IS NOT NULL)
  AND (trim(f[11]) = '' OR cancelled IS NOT NULL)
"""


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flight_lines")


def _codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "airline_codes")


def flight_lines_parse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return flight_lines_parse(_lines(spark, data_dir))


def cancellations_by_period_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes 'period<TAB>cancelled' lines ordered by period and reads them back."""
    out = scratch_path(spark, "cancellations-by-period")
    write_key_value_text(cancellations_by_period(_lines(spark, data_dir)), out, "period",
                         "cancelled")
    return read_key_value_text(spark, out, "period", "cancelled")


def diversions_by_airline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes 'airline_name<TAB>diverted' lines and returns the named totals."""
    result = diversions_by_airline(_lines(spark, data_dir), _codes(spark, data_dir))
    write_key_value_text(result, scratch_path(spark, "diversions-by-airline"), "airline_name",
                         "diverted")
    return result


def cancellations_by_airline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes 'airline_name<TAB>cancelled' lines and returns the named totals."""
    result = cancellations_by_airline(_lines(spark, data_dir), _codes(spark, data_dir))
    write_key_value_text(result, scratch_path(spark, "cancellations-by-airline"),
                         "airline_name", "cancelled")
    return result


def delays_by_airline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes 'airline<TAB>delayed' lines ordered by airline and reads them back."""
    out = scratch_path(spark, "delays-by-airline")
    write_key_value_text(delays_by_airline(_lines(spark, data_dir)), out, "airline", "delayed")
    return read_key_value_text(spark, out, "airline", "delayed")
