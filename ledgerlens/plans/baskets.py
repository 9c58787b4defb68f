"""Products bought together on one invoice: pairs and larger sets."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import top_k_per_group
from ledgerlens.sources import read_table


#: Products of one invoice that a task pairs at a time.
BLOCK = 1_000


def also_bought_products(tx: DataFrame, k: int = 5, block: int = BLOCK) -> DataFrame:
    """For every product the ``k`` products that share most invoices with it.

    Repeated lines are merged first. Each pair of an invoice is made once, counted, and only then mirrored,
    so the join and its shuffle carry half of the pairs. The products of an invoice with more than ``block`` of
    them are dealt into blocks, and every two blocks are paired on their own, so a huge invoice is spread over
    many tasks. Ties go to the code that comes first. Columns: product_code, rank, also_bought, invoices.
    """
    lines = tx.where("ProductCode is not null").select("InvoiceNumber", "ProductCode").distinct()
    large = (lines.groupBy("InvoiceNumber").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
                  .where("blocks > 1"))
    dealt = (lines.join(large, "InvoiceNumber", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
                  .withColumn("own", F.pmod(F.xxhash64("ProductCode"), F.col("blocks")).cast("int"))
                  .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                  .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")))
    key = ["InvoiceNumber", "low", "high"]
    pairs = (dealt.where("own = low").select(*key, F.col("ProductCode").alias("x"))
                  .join(dealt.where("own = high").select(*key, F.col("ProductCode").alias("y")), key)
                  .where("low < high or x < y").groupBy(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
                  .agg(F.count(F.lit(1)).alias("invoices")))
    sides = F.array(F.struct(F.col("a").alias("product_code"), F.col("b").alias("also_bought")),
                    F.struct(F.col("b").alias("product_code"), F.col("a").alias("also_bought")))
    both = pairs.select("invoices", F.inline(sides))
    top = top_k_per_group(both, ["product_code"], [F.desc("invoices"), F.asc("also_bought")], k)
    return top.select("product_code", "rank", "also_bought", "invoices")


ALSO_BOUGHT_PRODUCTS_SQL = """
WITH l AS (SELECT DISTINCT InvoiceNumber, ProductCode FROM retail_tx),
p AS (SELECT a.ProductCode AS product_code, b.ProductCode AS also_bought, count(*) AS invoices
      FROM l a JOIN l b USING (InvoiceNumber) WHERE a.ProductCode <> b.ProductCode GROUP BY 1, 2)
SELECT product_code, CAST(rk AS INTEGER) AS rank, also_bought, invoices FROM (
  SELECT *, row_number() OVER (PARTITION BY product_code ORDER BY invoices DESC, also_bought) AS rk FROM p)
WHERE rk <= 5
"""


def also_bought_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return also_bought_products(read_table(spark, data_dir, "retail_tx"))


def frequent_baskets(tx: DataFrame, one_in: int = 10_000, at_least: int = 2, smallest: int = 3) -> DataFrame:
    """Sets of ``smallest`` or more products that one invoice in ``one_in``, and ``at_least`` in all, hold completely.

    Frequent sets are grown from prefix trees of the invoices, each task building the trees of its own share
    of the products, so sets that are rare are never made. Only invoices with enough products are searched.
    Columns: products (ascending), invoices.
    """
    lines = tx.select("InvoiceNumber", "ProductCode").distinct()
    total = lines.select("InvoiceNumber").distinct().count()
    needed = max(at_least, -(-total // one_in))
    baskets = (lines.groupBy("InvoiceNumber").agg(F.collect_list("ProductCode").alias("items"))
                    .where(F.size("items") >= smallest).select("items").checkpoint())
    searched = baskets.count()
    if searched < needed:
        return tx.sparkSession.createDataFrame([], "products ARRAY<STRING>, invoices BIGINT")
    # Half a basket less keeps the share from being rounded up to one more.
    model = FPGrowth(itemsCol="items", minSupport=(needed - 0.5) / searched).fit(baskets)
    return model.freqItemsets.where(F.size("items") >= smallest).select(
        F.array_sort("items").alias("products"), F.col("freq").alias("invoices"))


def frequent_baskets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequent_baskets(read_table(spark, data_dir, "retail_tx"))
