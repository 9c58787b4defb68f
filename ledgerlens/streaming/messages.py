"""Validation and typing of raw sales messages.

A message value is one comma-separated sales line in the fifteen-column transaction layout:
ProductCode, Description, Brand, Category, SubCategory, ActualPrice, Marginpercentage,
Discountpercentage, Quantity, TransactionAmount, InvoiceDate ('yyyy-MM-dd HH:mm:ss', UTC),
Mode, InvoiceNumber, CustomerId, Country. Topics also carry resent header lines, truncated and
empty values, 'NA' amounts and descriptions with a quoted comma.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import csv_fields, field_at, is_decimal_text, is_integer_text
from ledgerlens.functions.money import MONEY

# Column names of a sales line, in message order.
SALES_COLUMNS = ["ProductCode", "Description", "Brand", "Category", "SubCategory",
                 "ActualPrice", "Marginpercentage", "Discountpercentage", "Quantity",
                 "TransactionAmount", "InvoiceDate", "Mode", "InvoiceNumber", "CustomerId",
                 "Country"]

SALES_TYPES = {"ActualPrice": "double", "Marginpercentage": "int", "Discountpercentage": "int",
               "Quantity": "int", "TransactionAmount": "double", "InvoiceDate": "timestamp",
               "InvoiceNumber": "bigint"}

FIELD_COUNT = len(SALES_COLUMNS)
BRAND, CATEGORY, SUB_CATEGORY, QUANTITY, AMOUNT, INVOICE_DATE = 2, 3, 4, 8, 9, 10


def with_fields(messages: DataFrame) -> DataFrame:
    """Adds ``f``: the value split on every comma (no quote handling, empty fields kept)."""
    return messages.withColumn("f", csv_fields(F.col("value")))


def is_sales_line(f: Column | None = None) -> Column:
    """Exactly fifteen fields and not a header line."""
    f = F.col("f") if f is None else f
    return (F.size(f) == F.lit(FIELD_COUNT)) & (field_at(f, 0) != F.lit("ProductCode"))


def int_field(f: Column, index: int) -> Column:
    """Trimmed integer field, NULL unless it is one of 64 bits at most."""
    text = field_at(f, index)
    return F.when(is_integer_text(text), F.trim(text).try_cast("bigint"))


def decimal_field(f: Column, index: int) -> Column:
    """Trimmed decimal field as an exact decimal, NULL unless it is one that can be summed."""
    text = field_at(f, index)
    return F.when(is_decimal_text(text), F.trim(text).try_cast(MONEY))


def oversized(f: Column) -> Column:
    """Whether the amount or the quantity is a number, but too large to be summed."""
    amount, units = field_at(f, AMOUNT), field_at(f, QUANTITY)
    return (F.coalesce(is_decimal_text(amount), F.lit(False)) & decimal_field(f, AMOUNT).isNull()
            | F.coalesce(is_integer_text(units), F.lit(False)) & int_field(f, QUANTITY).isNull())


def utc_time(text: Column, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Parse a wall-clock time written in UTC; NULL when it does not match the pattern."""
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")),
                              F.lit(f"{pattern} Z"))


# The parser keeps a record that has too few or too many fields in the column "corrupt".
MOST_FIELDS = 100_000
CSV_RECORD_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE",
                      "columnNameOfCorruptRecord": "corrupt", "maxColumns": str(MOST_FIELDS),
                      "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def csv_record(value: Column, columns_ddl: str) -> Column:
    """One CSV record as a struct with the further field ``corrupt``.

    Text with more commas than the parser has room for is no record: it gives NULL.
    """
    commas = F.length(value) - F.length(F.replace(value, F.lit(","), F.lit("")))
    return F.when(commas < MOST_FIELDS,
                  F.from_csv(value, f"{columns_ddl}, corrupt STRING", CSV_RECORD_OPTIONS))


def _empty(c: Column) -> Column:
    return c.isNull() | (c == F.lit(""))


def typed_transactions(messages: DataFrame) -> DataFrame:
    """Split messages into typed sales rows and quarantined raw messages.

    Each value is read as one quoted CSV record. Returns the messages with ``valid`` and the
    typed columns; callers select ``valid`` rows as transactions and the rest as quarantine.
    """
    string_schema = ", ".join(f"c{i} STRING" for i in range(FIELD_COUNT))
    parsed = messages.withColumn("_r", csv_record(F.col("value"), string_schema))
    fields = {name: F.col(f"_r.c{i}") for i, name in enumerate(SALES_COLUMNS)}

    typed: dict[str, Column] = {}
    ok = F.col("_r").isNotNull() & F.col("_r.corrupt").isNull() & (F.col("value") != F.lit("")) \
        & F.coalesce(fields["ProductCode"] != F.lit("ProductCode"), F.lit(True))
    for name in SALES_COLUMNS:
        raw = fields[name]
        kind = SALES_TYPES.get(name)
        if kind is None:
            typed[name] = F.when(raw != F.lit(""), raw)
            continue
        if kind == "timestamp":
            value = utc_time(raw)
        elif kind == "double":
            value = F.when(is_decimal_text(raw), F.trim(raw).try_cast("double"))
        else:
            value = F.when(is_integer_text(raw), F.trim(raw).try_cast(kind))
        ok = ok & (_empty(raw) | value.isNotNull())
        typed[name] = F.when(~_empty(raw), value)
    out = parsed.withColumn("valid", F.coalesce(ok, F.lit(False)))
    return out.select("topic", "partition", "offset", "timestamp", "value", "valid",
                      *[typed[n].alias(n) for n in SALES_COLUMNS])
