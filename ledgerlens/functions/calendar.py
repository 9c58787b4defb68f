"""Calendar fields of an instant, always in UTC whatever the session time zone.

An instant is turned into its UTC calendar date through whole days since the Unix epoch, so
``month``/``year``/``quarter`` of that date do not depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000

# English month names, January first; month index 1 maps to "January".
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December"]

# Display names of the calendar quarters 1 to 4.
QUARTER_NAMES = ["1st Quarter", "2nd Quarter", "3rd Quarter", "4th Quarter"]


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp; NULL stays NULL."""
    days = F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_instant(clock: Column) -> Column:
    """The instant at which clocks in UTC show ``clock``, a timestamp without a time zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, clock))


def utc_month(ts: Column) -> Column:
    """Month 1-12 of the instant in UTC."""
    return F.month(utc_date(ts))


def utc_year(ts: Column) -> Column:
    """Year of the instant in UTC."""
    return F.year(utc_date(ts))


def utc_quarter(ts: Column) -> Column:
    """Calendar quarter 1-4 of the instant in UTC."""
    return F.quarter(utc_date(ts))


def month_name(month: Column) -> Column:
    """English name of a 1-based month number."""
    return F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES]), month)


def quarter_name(quarter: Column) -> Column:
    """Display name of a quarter 1-4, e.g. '2nd Quarter'."""
    return F.element_at(F.array(*[F.lit(n) for n in QUARTER_NAMES]), quarter)
