"""Cleaning of sales lines before they are reported on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources import read_table


def other_spellings(df: DataFrame, column: str) -> DataFrame:
    """The values of ``column`` that should be written differently, with the spelling to use.

    Values that differ only in letter case or outer spaces are one name. It takes the trimmed spelling
    that most rows carry; ties go to the first in string order. Columns: written, spelling.
    """
    written = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("written")).agg(F.count(F.lit(1)).alias("rows"))
    trimmed = F.trim("written")
    spellings = written.groupBy(trimmed.alias("spelling")).agg(F.sum("rows").alias("rows"))
    best = spellings.groupBy(F.lower("spelling").alias("name")).agg(
        F.min(F.struct((-F.col("rows")).alias("rows"), "spelling")).getField("spelling").alias("spelling"))
    return written.join(best, F.lower(trimmed) == best["name"]).where("written <> spelling").select("written", "spelling")


def clean_sales_lines(tx: DataFrame, columns: tuple[str, ...] = ("Brand", "Country")) -> DataFrame:
    """Sales lines with one spelling per brand and country, and without repeated lines.

    Only values that change are joined, so the lookup is small and the rows of a frequent, well-spelled
    name never meet in one task. NULL and empty text stay as they are. Columns: those of ``tx``.
    """
    out = tx
    for column in columns:
        lookup = other_spellings(tx, column)
        out = (out.join(lookup, out[column] == lookup["written"], "left")
                  .withColumn(column, F.coalesce("spelling", column)).drop("written", "spelling"))
    return out.select(*tx.columns).distinct()


CLEAN_SALES_LINES_SQL = """
WITH b AS (SELECT lower(s) AS name, arg_min(s, (-n, s)) AS spelling FROM (
             SELECT trim(Brand) AS s, count(*) AS n FROM retail_tx WHERE Brand IS NOT NULL GROUP BY 1) GROUP BY 1),
c AS (SELECT lower(s) AS name, arg_min(s, (-n, s)) AS spelling FROM (
        SELECT trim(Country) AS s, count(*) AS n FROM retail_tx WHERE Country IS NOT NULL GROUP BY 1) GROUP BY 1)
SELECT DISTINCT t.* REPLACE (b.spelling AS Brand, c.spelling AS Country)
FROM retail_tx t LEFT JOIN b ON b.name = lower(trim(t.Brand)) LEFT JOIN c ON c.name = lower(trim(t.Country))
"""


def clean_sales_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_sales_lines(read_table(spark, data_dir, "retail_tx"))
