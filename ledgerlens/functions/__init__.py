"""Column expressions shared by the jobs. All are native Spark expressions (no Python UDFs)."""

from ledgerlens.functions.calendar import (
    MONTH_NAMES,
    QUARTER_NAMES,
    month_name,
    quarter_name,
    utc_date,
    utc_month,
    utc_quarter,
    utc_year,
)
from ledgerlens.functions.money import exact, exact_sum, exact_profit_sum, format_amount
from ledgerlens.functions.fields import (
    field_at,
    is_integer_text,
    is_decimal_text,
    positional_fields,
    csv_fields,
)

__all__ = [
    "MONTH_NAMES", "QUARTER_NAMES", "month_name", "quarter_name", "utc_date", "utc_month",
    "utc_quarter", "utc_year", "exact", "exact_sum", "exact_profit_sum", "format_amount",
    "field_at", "is_integer_text", "is_decimal_text", "positional_fields", "csv_fields",
]
