"""Field access for schema-less text records.

Two splitting rules exist in the inputs:

* positional text (flight lines): split on every comma with no quote handling, then drop empty
  fields at the end of the line, as Java's ``String.split`` does;
* sales messages: split on every comma and keep every field, so a valid line has exactly the
  declared number of fields; or, where quoting is honoured, parse the line as one CSV record.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_TEXT = r"^[+-]?[0-9]+$"
_DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def positional_fields(line: Column) -> Column:
    """Comma fields of a line with trailing empty fields removed (no quote handling)."""
    return F.split(F.regexp_replace(line, ",+$", ""), ",")


def csv_fields(line: Column) -> Column:
    """Comma fields of a line, keeping empty ones (no quote handling)."""
    return F.split(line, ",", -1)


def field_at(fields: Column, index: int) -> Column:
    """The 0-based field ``index`` or NULL when the record is shorter."""
    return F.get(fields, index)


def is_integer_text(text: Column) -> Column:
    """Whether trimmed text is a plain integer such as ' 42' or '-7'."""
    return F.trim(text).rlike(_INT_TEXT)


def is_decimal_text(text: Column) -> Column:
    """Whether trimmed text is a plain decimal number such as '57.10' or '3'."""
    return F.trim(text).rlike(_DECIMAL_TEXT)
