"""Monthly units of each category in the months to come, tested on the latest months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import utc_date
from ledgerlens.session import scratch_path
from ledgerlens.sources import read_table
from ledgerlens.sources.tables import stored

YEAR = 12


def monthly_units(tx: DataFrame) -> DataFrame:
    """Units per category and month; months are numbered from January of the year 0.

    Columns: category, month, units.
    """
    day = utc_date(F.col("InvoiceDate"))
    return tx.where("InvoiceDate IS NOT NULL AND Category IS NOT NULL").groupBy(
        F.col("Category").alias("category"), (F.year(day) * YEAR + F.month(day) - 1).alias("month")).agg(
        F.coalesce(F.sum(F.col("Quantity").cast("bigint")), F.lit(0)).alias("units"))


def seasons(units: DataFrame) -> Column:
    """How the twelve calendar months compare with an average month, over all categories, as an array.

    Single categories sell too little for seasons of their own. A calendar month without sales counts as average.
    """
    months = units.groupBy("month").agg(F.sum("units").alias("units"))
    means = {r.place: r.units for r in months.groupBy((F.col("month") % YEAR).alias("place"))
                                             .agg(F.avg("units").alias("units")).collect()}
    average = sum(means.values()) / len(means) if means else 0
    return F.array(*[F.lit(max(0.0, means.get(i, average) / average) if average > 0 else 1.0) for i in range(YEAR)])


def forecast_after(units: DataFrame, last: int, ahead: int) -> DataFrame:
    """Expected units of the ``ahead`` months after month ``last``, from the sales up to it alone.

    A category's level is what it sold in its latest twelve months, measured against the seasons of these
    months; a forecast is the level times the season. Columns: category, month, forecast, average (an earlier month).
    """
    known = units.where(F.col("month") <= last)
    season = seasons(known)
    first = F.greatest(F.min("month"), F.lit(last - YEAR + 1))
    levels = known.groupBy("category").agg(
        F.sum(F.when(F.col("month") > last - YEAR, F.col("units"))).alias("recent"), first.alias("first"),
        (F.sum("units") / (F.lit(last + 1) - F.min("month"))).alias("average"))
    weight = F.aggregate(F.sequence("first", F.lit(last)), F.lit(0.0), lambda total, m: total + F.get(season, m % YEAR))
    level = F.when(weight > 0, F.coalesce("recent", F.lit(0)) / weight).otherwise(0.0)
    return levels.select("category", "average", level.alias("level"),
                         F.explode(F.sequence(F.lit(last + 1), F.lit(last + ahead))).alias("month")).select(
        "category", "month", F.greatest(F.lit(0.0), F.col("level") * F.get(season, F.col("month") % YEAR)).alias("forecast"),
        "average")


def category_forecasts(units: DataFrame, ahead: int = 3) -> DataFrame:
    """Forecasts for the last ``ahead`` months with sales, made without them, and for as many months after.

    Columns: category, month (its first day), actual (NULL in the future), forecast, average.
    """
    last = units.agg(F.max("month")).first()[0]
    if last is None:
        return units.sparkSession.createDataFrame(
            [], "category STRING, month DATE, actual BIGINT, forecast DOUBLE, average DOUBLE")
    made = forecast_after(units, last - ahead, ahead).union(forecast_after(units, last, ahead))
    rows = units.select("category").distinct().select(
        "category", F.explode(F.sequence(F.lit(last - ahead + 1), F.lit(last + ahead))).alias("month"))
    joined = rows.join(units, ["category", "month"], "left").join(made, ["category", "month"], "left")
    return joined.select(
        "category", F.make_date(F.floor(F.col("month") / YEAR).cast("int"), F.col("month") % YEAR + 1, F.lit(1)).alias("month"),
        F.when(F.col("month") <= last, F.coalesce("units", F.lit(0))).alias("actual"),
        F.coalesce("forecast", F.lit(0.0)).alias("forecast"), F.coalesce("average", F.lit(0.0)).alias("average"))


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """How far the tested forecasts are off, beside each category's average earlier month.

    Columns: months, units, error, average_error (sums over all tested months).
    """
    return forecasts.where("actual IS NOT NULL").agg(
        F.count(F.lit(1)).alias("months"), F.sum("actual").alias("units"),
        F.sum(F.abs(F.col("forecast") - F.col("actual"))).alias("error"),
        F.sum(F.abs(F.col("average") - F.col("actual"))).alias("average_error"))


def category_sales_forecast(tx: DataFrame, path: str, ahead: int = 3) -> DataFrame:
    """Each category's monthly units, forecast ``ahead`` months on and for the last ``ahead`` months as a test.

    The monthly units, the forecasts and their ``errors`` are kept in new folders under ``path``.
    Columns: category, month, actual, forecast.
    """
    forecasts = stored(category_forecasts(stored(monthly_units(tx), f"{path}/months"), ahead), f"{path}/forecasts")
    stored(forecast_errors(forecasts), f"{path}/errors")
    return forecasts.drop("average")


def category_sales_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_sales_forecast(read_table(spark, data_dir, "retail_tx"), scratch_path(spark, "forecast"))
