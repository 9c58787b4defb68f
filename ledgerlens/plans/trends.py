"""Periods of steady sales: where a brand's monthly units rose or fell for good."""

from __future__ import annotations

from fractions import Fraction
from math import lcm

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import utc_date
from ledgerlens.sources import read_table


def steady_periods(values: list[int], gain: Fraction) -> list[int]:
    """First positions of the periods of the best division of a series.

    The best one has the least sum of squared differences from the periods' means, plus ``gain`` times that of the
    whole series for every period after the first; ties go to fewer, then to earlier periods. All
    sums are whole multiples of one fraction, so they are compared exactly.
    """
    n, unit = len(values), lcm(*range(1, len(values) + 1)) * gain.denominator
    sums, squares = [0], [0]
    for v in values:
        sums.append(sums[-1] + v)
        squares.append(squares[-1] + v * v)

    def spread(start: int, stop: int) -> int:
        total = sums[stop] - sums[start]
        return (squares[stop] - squares[start]) * unit - total * total * (unit // (stop - start))

    step = spread(0, n) * gain.numerator // gain.denominator
    # best[i]: cost, number of periods and first position of the second one, for the series from i on.
    best = [(0, 0, n)] * (n + 1)
    for i in range(n - 1, -1, -1):
        best[i] = min((spread(i, j) + best[j][0] + (step if j < n else 0), best[j][1] + 1, j) for j in range(i + 1, n + 1))
    starts = [0]
    while best[starts[-1]][2] < n:
        starts.append(best[starts[-1]][2])
    return starts


def sales_change_points(tx: DataFrame, gain: Fraction = Fraction(1, 10)) -> DataFrame:
    """Each brand's monthly units, divided into periods of steady level.

    A series goes from the brand's first month to the latest month of any brand; months without sales count
    as 0. Brands are compared without case and outer blanks. Sales are added up before a brand's months meet,
    so a task gets one row per month. Columns: brand, first_month, last_month, mean_units.
    """
    months = tx.where("InvoiceDate IS NOT NULL AND Brand IS NOT NULL").groupBy(
        F.lower(F.trim("Brand")).alias("brand"), F.trunc(utc_date(F.col("InvoiceDate")), "month").alias("month")).agg(
        F.coalesce(F.sum(F.col("Quantity").cast("bigint")), F.lit(0)).alias("units"))
    latest = months.agg(F.max("month")).first()[0]

    def divided(series: pd.DataFrame) -> pd.DataFrame:
        units = series.set_index(pd.PeriodIndex(series["month"], freq="M"))["units"]
        units = units.reindex(pd.period_range(units.index.min(), pd.Period(latest, "M")), fill_value=0)
        starts = steady_periods([int(u) for u in units], gain)
        ends = [*starts[1:], len(units)]
        return pd.DataFrame({"brand": series["brand"].iloc[0], "first_month": [units.index[a].start_time.date() for a in starts],
                             "last_month": [units.index[b - 1].start_time.date() for b in ends],
                             "mean_units": [int(units.iloc[a:b].sum()) / (b - a) for a, b in zip(starts, ends)]})

    return months.groupBy("brand").applyInPandas(divided, "brand STRING, first_month DATE, last_month DATE, mean_units DOUBLE")


def sales_change_points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_change_points(read_table(spark, data_dir, "retail_tx"))
