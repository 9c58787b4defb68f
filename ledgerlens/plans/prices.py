"""What a product sold for before each sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions import utc_date
from ledgerlens.sources import read_table


def price_before_sale(tx: DataFrame) -> DataFrame:
    """Every sale with the time and the unit price of the product's last sale at an earlier moment.

    Lines need a date, an amount and a quantity above 0. Of several prices at that moment the highest counts.
    A product is searched day by day, so one with a large share of all lines is spread over many tasks; only
    its last price of each day goes on to later days.
    Columns: invoice_number, product_code, sold_at, unit_price, previous_at, previous_price.
    """
    sales = tx.where((F.col("Quantity") > 0) & F.col("InvoiceDate").isNotNull() & F.col("TransactionAmount").isNotNull()).select(
        F.col("InvoiceNumber").alias("invoice_number"), F.col("ProductCode").alias("product_code"),
        F.col("InvoiceDate").alias("sold_at"), (F.col("TransactionAmount") / F.col("Quantity")).alias("unit_price"),
        utc_date(F.col("InvoiceDate")).alias("day"))
    sale = F.struct("sold_at", "unit_price")
    earlier = (Window.partitionBy("product_code", "day").orderBy(F.unix_micros("sold_at"))
                     .rangeBetween(Window.unboundedPreceding, -1))
    days = sales.groupBy("product_code", "day").agg(F.max(sale).alias("last"))
    before = days.select("product_code", "day", F.lag("last").over(
        Window.partitionBy("product_code").orderBy("day")).alias("day_before"))
    found = (sales.withColumn("same_day", F.max(sale).over(earlier))
                  .join(before, ["product_code", "day"]).withColumn("previous", F.coalesce("same_day", "day_before")))
    return found.select("invoice_number", "product_code", "sold_at", "unit_price",
                        F.col("previous.sold_at").alias("previous_at"), F.col("previous.unit_price").alias("previous_price"))


PRICE_BEFORE_SALE_SQL = """
WITH s AS (SELECT InvoiceNumber AS invoice_number, ProductCode AS product_code, InvoiceDate AS sold_at,
                  TransactionAmount / Quantity AS unit_price
           FROM retail_tx WHERE Quantity > 0 AND InvoiceDate IS NOT NULL AND TransactionAmount IS NOT NULL),
m AS (SELECT product_code, sold_at, max(unit_price) AS price FROM s GROUP BY 1, 2),
p AS (SELECT product_code, sold_at, lag(sold_at) OVER w AS previous_at, lag(price) OVER w AS previous_price
      FROM m WINDOW w AS (PARTITION BY product_code ORDER BY sold_at))
SELECT invoice_number, s.product_code, s.sold_at, unit_price, previous_at, previous_price
FROM s JOIN p ON s.product_code = p.product_code AND s.sold_at = p.sold_at
"""


def price_before_sale_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_before_sale(read_table(spark, data_dir, "retail_tx"))
