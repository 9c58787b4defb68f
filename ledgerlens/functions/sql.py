"""Session SQL functions for analysts working in SQL.

``register_functions`` defines temporary SQL functions whose bodies are native expressions, so
calls stay inside generated code (no Python in the executors):

* ``to_month(ts)``          month 0-11 of the UTC date
* ``to_year(ts)``           year of the UTC date
* ``to_quarter(ts)``        quarter 1-4 of the UTC date
* ``to_month_name(i)``      0 -> 'January' ... 11 -> 'December'
* ``to_quarter_name(q)``    1 -> '1st Quarter' ... 4 -> '4th Quarter'
* ``format_amount(x)``      '#,##0.00' text, half-even
* ``profit(margin, amount)`` amount * margin / 100
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from ledgerlens.functions.calendar import MONTH_NAMES, QUARTER_NAMES

_UTC_DATE = "date_from_unix_date(CAST(floor(unix_micros(ts) / 86400000000) AS INT))"


def _array(values: list[str]) -> str:
    return "array(" + ", ".join(f"'{v}'" for v in values) + ")"


FUNCTIONS = {
    "to_month": f"(ts TIMESTAMP) RETURNS INT RETURN month({_UTC_DATE}) - 1",
    "to_year": f"(ts TIMESTAMP) RETURNS INT RETURN year({_UTC_DATE})",
    "to_quarter": f"(ts TIMESTAMP) RETURNS INT RETURN quarter({_UTC_DATE})",
    "to_month_name": f"(i INT) RETURNS STRING RETURN try_element_at({_array(MONTH_NAMES)}, i + 1)",
    "to_quarter_name": f"(q INT) RETURNS STRING RETURN try_element_at({_array(QUARTER_NAMES)}, q)",
    "format_amount": "(x DOUBLE) RETURNS STRING RETURN format_number(x, '#,##0.00')",
    "profit": "(margin DOUBLE, amount DOUBLE) RETURNS DOUBLE RETURN amount * (margin / 100.0)",
}


def register_functions(spark: SparkSession) -> list[str]:
    """Define the functions for this session; returns their names."""
    for name, body in FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{body}")
    return list(FUNCTIONS)
