"""Sales by category, subcategory and brand, with subtotals and a grand total."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.money import exact
from ledgerlens.sources import read_table

LEVELS = {"category": "Category", "sub_category": "SubCategory", "brand": "Brand"}


def sales_drilldown(tx: DataFrame) -> DataFrame:
    """Units, revenue and customers of every group on four levels, from all sales (0) to single brands (3).

    Lines are first added up per brand and customer, so a customer with most of all lines is left with one row per
    brand. A customer counts in the first of their brands within each larger group; subtotals are then sums over
    brands, and no line is repeated for each level. A column that a level doesn't group by is NULL; ``level`` tells
    that from lines without a value. A table without rows has no groups.
    Columns: level, category, sub_category, brand, units, revenue, customers.
    """
    names = list(LEVELS)
    lines = tx.select(*[F.col(c).alias(n) for n, c in LEVELS.items()], F.col("CustomerId").alias("customer"),
                      F.col("Quantity").cast("bigint").alias("units"), exact(F.col("TransactionAmount")).alias("revenue"))
    sums = [F.sum(c).alias(c) for c in ("units", "revenue")]
    per_customer = lines.groupBy(*names, "customer").agg(*sums)

    # Whether a row is its customer's first of all, first in the category, first in the subcategory, and in the brand.
    in_order = Window.partitionBy("customer").orderBy(*names[:-1])
    first = [F.row_number().over(in_order) == 1]
    for name in names[:-1]:
        first.append(first[-1] | ~F.col(name).eqNullSafe(F.lag(name).over(in_order)))
    first.append(F.lit(True))
    marked = per_customer.select("*", *[is_first.alias(f"first_{i}") for i, is_first in enumerate(first)])
    brands = marked.groupBy(*names).agg(*sums, *[
        F.count(F.when(F.col(f"first_{i}"), F.col("customer"))).alias(f"customers_{i}") for i in range(len(first))])

    level = F.lit(len(names))
    for name in names:
        level = level - F.grouping(name)
    level = level.cast("int")
    customers = F.array(*[F.sum(f"customers_{i}") for i in range(len(first))])
    return brands.rollup(*names).agg(
        level.alias("level"), F.coalesce(F.sum("units"), F.lit(0)).alias("units"),
        F.coalesce(F.sum("revenue").cast("double"), F.lit(0.0)).alias("revenue"),
        F.get(customers, level).alias("customers")).select("level", *names, "units", "revenue", "customers")


SALES_DRILLDOWN_SQL = """
SELECT CAST(3 - grouping(Category) - grouping(SubCategory) - grouping(Brand) AS INTEGER) AS level,
       Category AS category, SubCategory AS sub_category, Brand AS brand, coalesce(sum(Quantity), 0)::BIGINT AS units,
       coalesce(CAST(CAST(sum(CAST(CAST(TransactionAmount AS VARCHAR) AS DECIMAL(32,16))) AS VARCHAR) AS DOUBLE), 0) AS revenue,
       count(DISTINCT CustomerId) AS customers
FROM retail_tx
GROUP BY GROUPING SETS ((), (Category), (Category, SubCategory), (Category, SubCategory, Brand))
"""


def sales_drilldown_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_drilldown(read_table(spark, data_dir, "retail_tx"))
