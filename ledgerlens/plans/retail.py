"""Batch retail reports over sales lines (table ``retail_tx``).

A sales line carries ProductCode, Description, Brand, Category, SubCategory, ActualPrice,
Marginpercentage, Discountpercentage, Quantity, TransactionAmount, InvoiceDate, Mode,
InvoiceNumber, CustomerId and Country.

Conventions shared by the reports:

* calendar fields are taken from InvoiceDate in UTC; months and quarters pool the years;
  a row with no InvoiceDate is skipped by every calendar report;
* a product is the pair (ProductCode, Description), compared exactly; NULL parts are values;
* "units" is ``sum(Quantity)``, revenue and profit are exact decimal sums returned as double,
  and a row's profit is ``TransactionAmount * Marginpercentage / 100``;
* rankings never return more than k rows; ties go to the keys ascending with NULL last.

Each report is one scan, one partial+final aggregate and (for rankings) a bounded top-k, so the
work is spread over the cluster and only k rows per group cross the last shuffle. The
``retail_report_suite`` job scans the table once into a compact monthly base and derives every
report from it.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.functions import (
    exact,
    exact_profit_sum,
    exact_sum,
    format_amount,
    month_name,
    quarter_name,
    utc_month,
    utc_quarter,
    utc_year,
)
from ledgerlens.operators import rank_within, top_k, top_k_per_group
from ledgerlens.sources import read_table
from ledgerlens.sources.csv import read_csv_typed
from ledgerlens.session import scratch_path
from ledgerlens.sources.tables import stored

# Months of the holiday season report: January, November and December.
SEASON_MONTHS = (1, 11, 12)

PRODUCT_KEYS = ("ProductCode", "Description")


@dataclass(frozen=True)
class TxView:
    """How calendar fields and measures are read from a transactions-shaped frame.

    ``RAW`` reads sales lines; ``ROLLED`` reads the monthly base of the report suite, whose
    measures are already partial sums. Reports are written once against this view.
    """

    year: Callable[[], Column]
    month: Callable[[], Column]
    quarter: Callable[[], Column]
    units: Callable[[], Column]
    revenue: Callable[[], Column]
    profit: Callable[[], Column]


RAW = TxView(
    year=lambda: utc_year(F.col("InvoiceDate")),
    month=lambda: utc_month(F.col("InvoiceDate")),
    quarter=lambda: utc_quarter(F.col("InvoiceDate")),
    units=lambda: F.sum("Quantity"),
    revenue=lambda: exact_sum(F.col("TransactionAmount")),
    profit=lambda: exact_profit_sum(F.col("TransactionAmount"), F.col("Marginpercentage")),
)

ROLLED = TxView(
    year=lambda: F.col("year"),
    month=lambda: F.col("month"),
    quarter=lambda: F.ceil(F.col("month") / F.lit(3)).cast("int"),
    units=lambda: F.sum("units"),
    revenue=lambda: F.sum("revenue").cast("double"),
    profit=lambda: (F.sum("profit_x100") / F.lit(100)).cast("double"),
)


def _desc(c: str) -> Column:
    return F.col(c).desc_nulls_last()


def _asc(c: str) -> Column:
    return F.col(c).asc_nulls_last()


def _product_cols() -> list[Column]:
    return [F.col("ProductCode").alias("product_code"), F.col("Description").alias("description")]


# ---------------------------------------------------------------------------------------------
# Seasonal reports
# ---------------------------------------------------------------------------------------------

def season_top_brands(tx: DataFrame, sub_category: str = "mobile", k: int = 5,
                      view: TxView = RAW) -> DataFrame:
    """For January, November and December, the k brands of one subcategory selling most units.

    Years are pooled; NULL brand is a group; ties go to brand ascending, NULL last.
    Columns: month_name, rank, brand, order_count.
    """
    month = view.month()
    rows = tx.where((F.col("SubCategory") == F.lit(sub_category)) & month.isin(*SEASON_MONTHS))
    agg = rows.groupBy(month.alias("month"), F.col("Brand").alias("brand")).agg(
        view.units().alias("order_count"))
    ranked = top_k_per_group(agg, ["month"], [_desc("order_count"), _asc("brand")], k)
    return ranked.select(month_name(F.col("month")).alias("month_name"), "rank", "brand",
                         "order_count")


SEASON_TOP_BRANDS_SQL = """
WITH g AS (
  SELECT month(InvoiceDate AT TIME ZONE 'UTC') AS m, Brand AS brand,
         CAST(sum(Quantity) AS BIGINT) AS order_count
  FROM retail_tx
  WHERE SubCategory = 'mobile' AND month(InvoiceDate AT TIME ZONE 'UTC') IN (1, 11, 12)
  GROUP BY 1, 2),
r AS (
  SELECT *, row_number() OVER (PARTITION BY m
             ORDER BY order_count DESC NULLS LAST, brand ASC NULLS LAST) AS rk FROM g)
SELECT monthname(make_date(2000, m, 1)) AS month_name, CAST(rk AS INTEGER) AS rank, brand,
       order_count
FROM r WHERE rk <= 5
"""


def season_top_products(tx: DataFrame, k: int = 5, view: TxView = RAW) -> DataFrame:
    """For January, November and December, the k products selling most units (all subcategories).

    Columns: month_name, rank, product_code, description, order_count.
    """
    month = view.month()
    agg = (tx.where(month.isin(*SEASON_MONTHS))
             .groupBy(month.alias("month"), *_product_cols())
             .agg(view.units().alias("order_count")))
    ranked = top_k_per_group(
        agg, ["month"], [_desc("order_count"), _asc("product_code"), _asc("description")], k)
    return ranked.select(month_name(F.col("month")).alias("month_name"), "rank", "product_code",
                         "description", "order_count")


SEASON_TOP_PRODUCTS_SQL = """
WITH g AS (
  SELECT month(InvoiceDate AT TIME ZONE 'UTC') AS m, ProductCode AS product_code,
         Description AS description, CAST(sum(Quantity) AS BIGINT) AS order_count
  FROM retail_tx
  WHERE month(InvoiceDate AT TIME ZONE 'UTC') IN (1, 11, 12)
  GROUP BY 1, 2, 3),
r AS (
  SELECT *, row_number() OVER (PARTITION BY m ORDER BY order_count DESC NULLS LAST,
             product_code ASC NULLS LAST, description ASC NULLS LAST) AS rk FROM g)
SELECT monthname(make_date(2000, m, 1)) AS month_name, CAST(rk AS INTEGER) AS rank,
       product_code, description, order_count
FROM r WHERE rk <= 5
"""


# ---------------------------------------------------------------------------------------------
# Quarterly reports
# ---------------------------------------------------------------------------------------------

def quarterly_revenue(tx: DataFrame, view: TxView = RAW) -> DataFrame:
    """Units and exact revenue per calendar quarter, plus the revenue as display text.

    Columns: quarter_name, inventory_sold, total_revenue, total_revenue_text.
    """
    quarter = view.quarter()
    agg = (tx.where(quarter.isNotNull())
             .groupBy(quarter.alias("quarter"))
             .agg(view.units().alias("inventory_sold"), view.revenue().alias("total_revenue")))
    return agg.select(quarter_name(F.col("quarter")).alias("quarter_name"), "inventory_sold",
                      "total_revenue",
                      format_amount(F.col("total_revenue")).alias("total_revenue_text"))


QUARTERLY_REVENUE_SQL = """
WITH g AS (
  SELECT quarter(InvoiceDate AT TIME ZONE 'UTC') AS q, CAST(sum(Quantity) AS BIGINT) AS units,
         sum(CAST(CAST(TransactionAmount AS VARCHAR) AS DECIMAL(32,16))) AS revenue
  FROM retail_tx WHERE InvoiceDate IS NOT NULL GROUP BY 1)
SELECT ['1st Quarter', '2nd Quarter', '3rd Quarter', '4th Quarter'][q] AS quarter_name,
       units AS inventory_sold,
       CAST(CAST(revenue AS VARCHAR) AS DOUBLE) AS total_revenue,
       format('{:,.2f}', CAST(CAST(revenue AS VARCHAR) AS DOUBLE)) AS total_revenue_text
FROM g
"""


def quarterly_units_by_category(tx: DataFrame, view: TxView = RAW) -> DataFrame:
    """Units per calendar quarter and Category. Columns: quarter_name, category, inventory_sold."""
    quarter = view.quarter()
    agg = (tx.where(quarter.isNotNull())
             .groupBy(quarter.alias("quarter"), F.col("Category").alias("category"))
             .agg(view.units().alias("inventory_sold")))
    return agg.select(quarter_name(F.col("quarter")).alias("quarter_name"), "category",
                      "inventory_sold")


QUARTERLY_UNITS_BY_CATEGORY_SQL = """
SELECT ['1st Quarter', '2nd Quarter', '3rd Quarter', '4th Quarter'][quarter(InvoiceDate AT TIME ZONE 'UTC')]
         AS quarter_name,
       Category AS category, CAST(sum(Quantity) AS BIGINT) AS inventory_sold
FROM retail_tx WHERE InvoiceDate IS NOT NULL GROUP BY 1, 2
"""


def quarterly_units_by_brand(tx: DataFrame, view: TxView = RAW) -> DataFrame:
    """Units per calendar quarter and Brand. Columns: quarter_name, brand, inventory_sold."""
    quarter = view.quarter()
    agg = (tx.where(quarter.isNotNull())
             .groupBy(quarter.alias("quarter"), F.col("Brand").alias("brand"))
             .agg(view.units().alias("inventory_sold")))
    return agg.select(quarter_name(F.col("quarter")).alias("quarter_name"), "brand",
                      "inventory_sold")


QUARTERLY_UNITS_BY_BRAND_SQL = """
SELECT ['1st Quarter', '2nd Quarter', '3rd Quarter', '4th Quarter'][quarter(InvoiceDate AT TIME ZONE 'UTC')]
         AS quarter_name,
       Brand AS brand, CAST(sum(Quantity) AS BIGINT) AS inventory_sold
FROM retail_tx WHERE InvoiceDate IS NOT NULL GROUP BY 1, 2
"""


# ---------------------------------------------------------------------------------------------
# Whole-history rankings
# ---------------------------------------------------------------------------------------------

def top_profit_products(tx: DataFrame, k: int = 5, view: TxView = RAW) -> DataFrame:
    """The k products with the largest exact profit over all rows (any date).

    Columns: rank, product_code, description, profit.
    """
    agg = tx.groupBy(*_product_cols()).agg(view.profit().alias("profit"))
    ranked = top_k(agg, [_desc("profit"), _asc("product_code"), _asc("description")], k)
    return ranked.select("rank", "product_code", "description", "profit")


_PROFIT_SQL = ("CAST(CAST(sum(CAST(CAST(TransactionAmount AS VARCHAR) AS DECIMAL(32,16))"
               " * CAST(Marginpercentage AS DECIMAL(10,0))) * 0.01 AS VARCHAR) AS DOUBLE)")

TOP_PROFIT_PRODUCTS_SQL = f"""
WITH g AS (
  SELECT ProductCode AS product_code, Description AS description, {_PROFIT_SQL} AS profit
  FROM retail_tx GROUP BY 1, 2)
SELECT CAST(rk AS INTEGER) AS rank, product_code, description, profit FROM (
  SELECT *, row_number() OVER (ORDER BY profit DESC NULLS LAST, product_code ASC NULLS LAST,
                               description ASC NULLS LAST) AS rk FROM g)
WHERE rk <= 5
"""


def top_profit_brands(tx: DataFrame, k: int = 5, view: TxView = RAW) -> DataFrame:
    """The k (category, sub_category, brand) triples with most profit, ranked across the table.

    Columns: rank, category, sub_category, brand, profit.
    """
    agg = (tx.groupBy(F.col("Category").alias("category"),
                      F.col("SubCategory").alias("sub_category"), F.col("Brand").alias("brand"))
             .agg(view.profit().alias("profit")))
    ranked = top_k(agg, [_desc("profit"), _asc("category"), _asc("sub_category"), _asc("brand")],
                   k)
    return ranked.select("rank", "category", "sub_category", "brand", "profit")


TOP_PROFIT_BRANDS_SQL = f"""
WITH g AS (
  SELECT Category AS category, SubCategory AS sub_category, Brand AS brand, {_PROFIT_SQL} AS profit
  FROM retail_tx GROUP BY 1, 2, 3)
SELECT CAST(rk AS INTEGER) AS rank, category, sub_category, brand, profit FROM (
  SELECT *, row_number() OVER (ORDER BY profit DESC NULLS LAST, category ASC NULLS LAST,
                               sub_category ASC NULLS LAST, brand ASC NULLS LAST) AS rk FROM g)
WHERE rk <= 5
"""


def bottom_unit_brands(tx: DataFrame, k: int = 5, view: TxView = RAW) -> DataFrame:
    """The k (category, sub_category, brand) triples with the fewest units (NULL sums last).

    Columns: rank, category, sub_category, brand, quantity.
    """
    agg = (tx.groupBy(F.col("Category").alias("category"),
                      F.col("SubCategory").alias("sub_category"), F.col("Brand").alias("brand"))
             .agg(view.units().alias("quantity")))
    ranked = top_k(agg, [_asc("quantity"), _asc("category"), _asc("sub_category"), _asc("brand")],
                   k)
    return ranked.select("rank", "category", "sub_category", "brand", "quantity")


BOTTOM_UNIT_BRANDS_SQL = """
WITH g AS (
  SELECT Category AS category, SubCategory AS sub_category, Brand AS brand,
         CAST(sum(Quantity) AS BIGINT) AS quantity
  FROM retail_tx GROUP BY 1, 2, 3)
SELECT CAST(rk AS INTEGER) AS rank, category, sub_category, brand, quantity FROM (
  SELECT *, row_number() OVER (ORDER BY quantity ASC NULLS LAST, category ASC NULLS LAST,
                               sub_category ASC NULLS LAST, brand ASC NULLS LAST) AS rk FROM g)
WHERE rk <= 5
"""


def top_unit_products(tx: DataFrame, k: int = 5, view: TxView = RAW) -> DataFrame:
    """The k products with most units over all rows. Columns: rank, product_code, description,
    quantity."""
    agg = tx.groupBy(*_product_cols()).agg(view.units().alias("quantity"))
    ranked = top_k(agg, [_desc("quantity"), _asc("product_code"), _asc("description")], k)
    return ranked.select("rank", "product_code", "description", "quantity")


TOP_UNIT_PRODUCTS_SQL = """
WITH g AS (
  SELECT ProductCode AS product_code, Description AS description,
         CAST(sum(Quantity) AS BIGINT) AS quantity
  FROM retail_tx GROUP BY 1, 2)
SELECT CAST(rk AS INTEGER) AS rank, product_code, description, quantity FROM (
  SELECT *, row_number() OVER (ORDER BY quantity DESC NULLS LAST, product_code ASC NULLS LAST,
                               description ASC NULLS LAST) AS rk FROM g)
WHERE rk <= 5
"""


# ---------------------------------------------------------------------------------------------
# Monthly rankings
# ---------------------------------------------------------------------------------------------

def _monthly_product_ranking(tx: DataFrame, measure: Column, name: str, ascending: bool, k: int,
                             view: TxView) -> DataFrame:
    month = view.month()
    agg = (tx.where(month.isNotNull())
             .groupBy(month.alias("month"), *_product_cols())
             .agg(measure.alias(name)))
    first = _asc(name) if ascending else _desc(name)
    ranked = top_k_per_group(agg, ["month"],
                             [first, _asc("product_code"), _asc("description")], k)
    return ranked.select(month_name(F.col("month")).alias("month_name"), "rank", "product_code",
                         "description", name)


def monthly_top_products(tx: DataFrame, k: int = 5, view: TxView = RAW) -> DataFrame:
    """For each calendar month, the k products with most units.

    Columns: month_name, rank, product_code, description, quantity.
    """
    return _monthly_product_ranking(tx, view.units(), "quantity", False, k, view)


def monthly_top_profit_products(tx: DataFrame, k: int = 5, view: TxView = RAW) -> DataFrame:
    """For each calendar month, the k products with most exact profit.

    Columns: month_name, rank, product_code, description, profit.
    """
    return _monthly_product_ranking(tx, view.profit(), "profit", False, k, view)


def monthly_bottom_products(tx: DataFrame, k: int = 5, view: TxView = RAW) -> DataFrame:
    """For each calendar month, the k products with fewest units among those sold that month.

    Columns: month_name, rank, product_code, description, quantity.
    """
    return _monthly_product_ranking(tx, view.units(), "quantity", True, k, view)


def _monthly_sql(measure_sql: str, name: str, direction: str) -> str:
    return f"""
WITH g AS (
  SELECT month(InvoiceDate AT TIME ZONE 'UTC') AS m, ProductCode AS product_code,
         Description AS description, {measure_sql} AS {name}
  FROM retail_tx WHERE InvoiceDate IS NOT NULL GROUP BY 1, 2, 3),
r AS (
  SELECT *, row_number() OVER (PARTITION BY m ORDER BY {name} {direction} NULLS LAST,
             product_code ASC NULLS LAST, description ASC NULLS LAST) AS rk FROM g)
SELECT monthname(make_date(2000, m, 1)) AS month_name, CAST(rk AS INTEGER) AS rank,
       product_code, description, {name}
FROM r WHERE rk <= 5
"""


MONTHLY_TOP_PRODUCTS_SQL = _monthly_sql("CAST(sum(Quantity) AS BIGINT)", "quantity", "DESC")
MONTHLY_TOP_PROFIT_PRODUCTS_SQL = _monthly_sql(_PROFIT_SQL, "profit", "DESC")
MONTHLY_BOTTOM_PRODUCTS_SQL = _monthly_sql("CAST(sum(Quantity) AS BIGINT)", "quantity", "ASC")


# ---------------------------------------------------------------------------------------------
# Data-quality and scorecard reports
# ---------------------------------------------------------------------------------------------

def duplicate_product_codes(tx: DataFrame) -> DataFrame:
    """How many extra product codes share a description, and how many lines they affect.

    Per description with c >= 2 distinct codes, r rows and m rows of its rarest code:
    extra_codes = sum(c - 1) and affected_rows = sum(r - m); both 0 when no description is
    shared. Three aggregation levels, each with a map-side partial step.
    Columns: extra_codes, affected_rows.
    """
    per_code = (tx.where(F.col("Description").isNotNull() & F.col("ProductCode").isNotNull())
                  .groupBy("Description", "ProductCode").agg(F.count(F.lit(1)).alias("rows")))
    per_desc = (per_code.groupBy("Description")
                        .agg(F.count(F.lit(1)).alias("codes"), F.sum("rows").alias("rows"),
                             F.min("rows").alias("rarest"))
                        .where(F.col("codes") >= 2))
    return per_desc.agg(
        F.coalesce(F.sum(F.col("codes") - 1), F.lit(0)).cast("bigint").alias("extra_codes"),
        F.coalesce(F.sum(F.col("rows") - F.col("rarest")), F.lit(0)).cast("bigint")
         .alias("affected_rows"))


DUPLICATE_PRODUCT_CODES_SQL = """
WITH pc AS (
  SELECT Description, ProductCode, count(*) AS n FROM retail_tx
  WHERE Description IS NOT NULL AND ProductCode IS NOT NULL GROUP BY 1, 2),
pd AS (
  SELECT Description, count(*) AS c, sum(n) AS r, min(n) AS m FROM pc GROUP BY 1 HAVING count(*) >= 2)
SELECT CAST(coalesce(sum(c - 1), 0) AS BIGINT) AS extra_codes,
       CAST(coalesce(sum(r - m), 0) AS BIGINT) AS affected_rows
FROM pd
"""


def brand_monthly_scorecard(tx: DataFrame, view: TxView = RAW) -> DataFrame:
    """Per (year, month, brand): units, revenue, profit and the brand's revenue rank that month.

    Ranks are 1, 2, 3, ... by revenue descending (NULL last), ties by brand ascending.
    Columns: year, month, brand, units, revenue, profit, revenue_rank.
    """
    year, month = view.year(), view.month()
    agg = (tx.where(year.isNotNull())
             .groupBy(year.alias("year"), month.alias("month"), F.col("Brand").alias("brand"))
             .agg(view.units().alias("units"), view.revenue().alias("revenue"),
                  view.profit().alias("profit")))
    ranked = rank_within(agg, ["year", "month"], [_desc("revenue"), _asc("brand")],
                         "revenue_rank")
    return ranked.select("year", "month", "brand", "units", "revenue", "profit", "revenue_rank")


BRAND_MONTHLY_SCORECARD_SQL = f"""
WITH g AS (
  SELECT CAST(year(InvoiceDate AT TIME ZONE 'UTC') AS INTEGER) AS year,
         CAST(month(InvoiceDate AT TIME ZONE 'UTC') AS INTEGER) AS month, Brand AS brand,
         CAST(sum(Quantity) AS BIGINT) AS units,
         CAST(CAST(sum(CAST(CAST(TransactionAmount AS VARCHAR) AS DECIMAL(32,16))) AS VARCHAR)
              AS DOUBLE) AS revenue,
         {_PROFIT_SQL} AS profit
  FROM retail_tx WHERE InvoiceDate IS NOT NULL GROUP BY 1, 2, 3)
SELECT year, month, brand, units, revenue, profit,
       CAST(row_number() OVER (PARTITION BY year, month
            ORDER BY revenue DESC NULLS LAST, brand ASC NULLS LAST) AS INTEGER) AS revenue_rank
FROM g
"""


def approx_distinct_customers_by_month(tx: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL CustomerId per (year, month), by HyperLogLog++.

    With ``rsd=0.01`` the standard error is 1%, well inside a 5% tolerance; the sketch is
    merged map-side, so no task ever holds a month's ids. Columns: year, month, customers.
    """
    year, month = RAW.year(), RAW.month()
    return (tx.where(year.isNotNull())
              .groupBy(year.alias("year"), month.alias("month"))
              .agg(F.approx_count_distinct("CustomerId", rsd).alias("customers")))


# ---------------------------------------------------------------------------------------------
# One-pass report suite
# ---------------------------------------------------------------------------------------------

BASE_KEYS = ("ProductCode", "Description", "Brand", "Category", "SubCategory")


def monthly_base(tx: DataFrame) -> DataFrame:
    """Sales lines rolled up per (year, month, product, brand, category, subcategory).

    Keeps exact decimal partial sums (units, revenue, profit x 100), so every report derived
    from it equals the report computed from the lines. Rows without InvoiceDate keep a NULL
    year and month, for the whole-history reports.
    """
    return (tx.groupBy(RAW.year().alias("year"), RAW.month().alias("month"), *BASE_KEYS)
              .agg(F.sum("Quantity").alias("units"),
                   F.sum(exact(F.col("TransactionAmount"))).alias("revenue"),
                   F.sum(exact(F.col("TransactionAmount"))
                         * F.col("Marginpercentage").cast("decimal(10,0)")).alias("profit_x100"),
                   F.count(F.lit(1)).alias("lines")))


def _long(df: DataFrame, report: str, period: str | None, item_cols: list[str],
          value: str) -> DataFrame:
    period_col = F.col(period) if period else F.lit(None).cast("string")
    rank_col = F.col("rank").cast("int") if "rank" in df.columns else F.lit(None).cast("int")
    item = F.concat_ws(" | ", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in item_cols])
    return df.select(F.lit(report).alias("report"), period_col.alias("period"),
                     rank_col.alias("rank"), item.alias("item"),
                     F.col(value).cast("double").alias("value"))


def retail_reports(tx: DataFrame, sub_category: str = "mobile", k: int = 5) -> dict[str, DataFrame]:
    """Every retail report computed from one rolled-up base of ``tx``.

    The base is written as Parquet to the shared folder, so the raw lines are scanned and shuffled
    once, each report reads only its own columns, and a lost executor recomputes nothing before the base.
    """
    base = stored(monthly_base(tx), scratch_path(tx.sparkSession, "monthly-base"))
    p = {"view": ROLLED}
    return {
        "transactions": base.agg(F.sum("lines").alias("rows")),
        "season_top_brands": season_top_brands(base, sub_category, k, **p),
        "season_top_products": season_top_products(base, k, **p),
        "quarterly_revenue": quarterly_revenue(base, **p),
        "quarterly_units_by_category": quarterly_units_by_category(base, **p),
        "quarterly_units_by_brand": quarterly_units_by_brand(base, **p),
        "top_profit_products": top_profit_products(base, k, **p),
        "top_profit_brands": top_profit_brands(base, k, **p),
        "bottom_unit_brands": bottom_unit_brands(base, k, **p),
        "monthly_top_products": monthly_top_products(base, k, **p),
        "monthly_top_profit_products": monthly_top_profit_products(base, k, **p),
        "monthly_bottom_products": monthly_bottom_products(base, k, **p),
    }


def retail_report_suite(tx: DataFrame, sub_category: str = "mobile", k: int = 5) -> DataFrame:
    """All retail reports as one long table: report, period, rank, item, value.

    ``transactions`` holds the row count; ranked reports carry their rank; ``item`` joins the
    report's key parts with ' | '.
    """
    r = retail_reports(tx, sub_category, k)
    parts = [
        _long(r["transactions"], "transactions", None, [], "rows"),
        _long(r["season_top_brands"], "season_top_brands", "month_name", ["brand"], "order_count"),
        _long(r["season_top_products"], "season_top_products", "month_name",
              ["product_code", "description"], "order_count"),
        _long(r["quarterly_revenue"], "quarterly_revenue", "quarter_name", ["total_revenue_text"],
              "total_revenue"),
        _long(r["quarterly_revenue"], "quarterly_units", "quarter_name", [], "inventory_sold"),
        _long(r["quarterly_units_by_category"], "quarterly_units_by_category", "quarter_name",
              ["category"], "inventory_sold"),
        _long(r["quarterly_units_by_brand"], "quarterly_units_by_brand", "quarter_name",
              ["brand"], "inventory_sold"),
        _long(r["top_profit_products"], "top_profit_products", None,
              ["product_code", "description"], "profit"),
        _long(r["top_profit_brands"], "top_profit_brands", None,
              ["category", "sub_category", "brand"], "profit"),
        _long(r["bottom_unit_brands"], "bottom_unit_brands", None,
              ["category", "sub_category", "brand"], "quantity"),
        _long(r["monthly_top_products"], "monthly_top_products", "month_name",
              ["product_code", "description"], "quantity"),
        _long(r["monthly_top_profit_products"], "monthly_top_profit_products", "month_name",
              ["product_code", "description"], "profit"),
        _long(r["monthly_bottom_products"], "monthly_bottom_products", "month_name",
              ["product_code", "description"], "quantity"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# ---------------------------------------------------------------------------------------------
# Runners over a data folder
# ---------------------------------------------------------------------------------------------

def _tx(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "retail_tx")


def season_top_brands_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return season_top_brands(_tx(spark, data_dir))


def season_top_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return season_top_products(_tx(spark, data_dir))


def quarterly_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarterly_revenue(_tx(spark, data_dir))


def quarterly_units_by_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarterly_units_by_category(_tx(spark, data_dir))


def quarterly_units_by_brand_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarterly_units_by_brand(_tx(spark, data_dir))


def top_profit_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_profit_products(_tx(spark, data_dir))


def top_profit_brands_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_profit_brands(_tx(spark, data_dir))


def bottom_unit_brands_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bottom_unit_brands(_tx(spark, data_dir))


def top_unit_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_unit_products(_tx(spark, data_dir))


def monthly_top_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_top_products(_tx(spark, data_dir))


def monthly_top_profit_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_top_profit_products(_tx(spark, data_dir))


def monthly_bottom_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_bottom_products(_tx(spark, data_dir))


def duplicate_product_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_product_codes(_tx(spark, data_dir))


def brand_monthly_scorecard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return brand_monthly_scorecard(_tx(spark, data_dir))


def approx_distinct_customers_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_customers_by_month(_tx(spark, data_dir))


def retail_report_suite_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return retail_report_suite(_tx(spark, data_dir))


# ---------------------------------------------------------------------------------------------
# Consolidation of exports
# ---------------------------------------------------------------------------------------------

TX_SCHEMA = ("ProductCode STRING, Description STRING, Brand STRING, Category STRING, "
             "SubCategory STRING, ActualPrice DOUBLE, Marginpercentage INT, "
             "Discountpercentage INT, Quantity INT, TransactionAmount DOUBLE, "
             "InvoiceDate TIMESTAMP, Mode STRING, InvoiceNumber BIGINT, CustomerId STRING, "
             "Country STRING")

EXPORT_CSV_OPTIONS = {"header": "true", "sep": ",", "quote": '"', "escape": '"',
                      "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX", "timeZone": "UTC",
                      "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                      "multiLine": "true"}
# Missing values are written as nothing and empty texts as "". The reader tells them apart only if its
# marker for missing values is a text that no field holds.
READ_NULL = {"nullValue": "\0"}


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename spaced export headers such as 'Product Code' to 'ProductCode'."""
    return df.withColumnsRenamed({c: c.replace(" ", "") for c in df.columns if " " in c})


def consolidate_transactions(exports: list[DataFrame], out: str,
                             single_file: bool = False) -> None:
    """Union exports by position, clean their headers and write one headered CSV dataset
    ordered by InvoiceDate (NULL first).

    The global sort range-partitions the rows, so part files follow each other in date order
    and are written in parallel; ``single_file`` instead funnels all rows through one task and
    suits only small exports.
    """
    merged = reduce_union([normalize_headers(e) for e in exports])
    ordered = merged.orderBy(F.col("InvoiceDate").asc_nulls_first())
    if single_file:
        ordered = merged.repartition(1).sortWithinPartitions(F.col("InvoiceDate").asc_nulls_first())
    ordered.write.mode("errorifexists").options(**EXPORT_CSV_OPTIONS).csv(out)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """The transaction columns of a headered CSV export, in any order; malformed lines are skipped.

    A header may write a name with spaces and in other letter case, such as 'Product Code'.
    """
    columns = {f.name.lower(): f for f in StructType.fromDDL(TX_SCHEMA)}
    names = normalize_headers(spark.read.csv(path, header=True)).columns
    rows = read_csv_typed(spark, path, StructType([columns[n.lower()] for n in names]), timeZone="UTC", multiLine=True,
                          **READ_NULL)
    return rows.select(*[f.name for f in columns.values()])


def consolidate_exports(spark: SparkSession, paths: list[str], out: str) -> DataFrame:
    """Merge CSV exports into one headered dataset under ``out`` and return it in date order."""
    consolidate_transactions([read_export(spark, p) for p in paths], out)
    return read_consolidated(spark, out)


def category_sales(tx: DataFrame) -> DataFrame:
    """What each category sold: lines, units, exact revenue and the first and last sale.

    Columns: category, lines, units, revenue, first_sale, last_sale.
    """
    return tx.groupBy(F.col("Category").alias("category")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("Quantity").alias("units"),
        exact_sum(F.col("TransactionAmount")).alias("revenue"), F.min("InvoiceDate").alias("first_sale"),
        F.max("InvoiceDate").alias("last_sale"))


def reduce_union(frames: list[DataFrame]) -> DataFrame:
    """Positional union that keeps duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.union(f)
    return out


def read_consolidated(spark: SparkSession, path: str, by_parts: bool = False) -> DataFrame:
    """Read a consolidated export back with the transaction schema, in the order of its dates.

    A sort by date first reads all files once more to divide the dates among tasks, unless the rows are only summed up.
    ``by_parts`` spares that: each part file goes to a task of its own, in the order of the parts. It suits only folders
    that hold what ``consolidate_transactions`` wrote and nothing else.
    """
    rows = spark.read.schema(TX_SCHEMA).options(**EXPORT_CSV_OPTIONS, **READ_NULL).csv(path)
    by_date = F.col("InvoiceDate").asc_nulls_first()
    if not by_parts:
        return rows.orderBy(by_date)
    # Part files are named part-<number>-..., numbered in the order of the rows.
    last = max(int(name.rpartition("/")[2].split("-")[1]) for name in rows.inputFiles())
    part = F.substring(F.substring_index("_metadata.file_name", "-", 2), len("part-") + 1, 10).cast("int")
    placed = rows.select("*", part.alias("part")).repartitionById(last + 1, "part")
    return placed.drop("part").sortWithinPartitions(by_date)


def consolidate_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = scratch_path(spark, "consolidated")
    consolidate_transactions([_tx(spark, data_dir)], out)
    return read_consolidated(spark, out, by_parts=True)


CONSOLIDATE_TRANSACTIONS_SQL = """
SELECT ProductCode, Description, Brand, Category, SubCategory, ActualPrice, Marginpercentage,
       Discountpercentage, Quantity, TransactionAmount, InvoiceDate, Mode, InvoiceNumber,
       CustomerId, Country
FROM retail_tx
"""
