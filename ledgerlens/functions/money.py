"""Exact money arithmetic.

Amounts arrive as doubles. Summing doubles gives results that depend on the order rows meet in
a shuffle, so totals are summed as decimals (each double taken at its shortest decimal text) and
turned into a double once at the end. The decimal holds a line amount below 1e16 with 16 decimals,
and a sum below 1e22; anything beyond is an error, never a dropped row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(32, 16)


def exact(amount: Column) -> Column:
    """A double amount as an exact decimal."""
    return amount.cast(MONEY)


def exact_sum(amount: Column) -> Column:
    """Order-independent sum of a double amount, returned as double (NULL if all NULL)."""
    return F.sum(exact(amount)).cast("double")


def exact_profit_sum(amount: Column, margin_pct: Column) -> Column:
    """Order-independent sum of ``amount * margin_pct / 100`` per row, as double.

    The division by 100 is applied once to the exact sum, which is the same number as summing
    the per-row profits exactly. A row with a NULL amount or margin adds nothing.
    """
    return (F.sum(exact(amount) * margin_pct.cast("decimal(5,0)")) / F.lit(100)).cast("double")


def format_amount(x: Column, pattern: str = "#,##0.00") -> Column:
    """Display text of an amount: thousands separators, two decimals, half-even rounding."""
    return F.call_function("format_number", x, F.lit(pattern))
