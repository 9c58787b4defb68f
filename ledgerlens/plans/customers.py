"""Customer reports over sales lines: value scores and retention by first month.

A customer is a CustomerId, compared exactly; lines without one are left out.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import exact_sum, utc_date
from ledgerlens.operators.ranking import running_count
from ledgerlens.session import scratch_path
from ledgerlens.sources import read_table
from ledgerlens.sources.tables import stored

# Score column -> the measure that it ranks.
SCORES = {"recency_score": "last_sale", "frequency_score": "invoices", "value_score": "revenue"}
BANDS = 5


def _comparable(measure: str) -> Column:
    """A measure as a double, so that all measures can be counted together."""
    value = F.unix_micros(measure) if measure == "last_sale" else F.col(measure)
    return value.cast("double")


def _rank_key(value: Column) -> Column:
    """Orders values with NULL before everything else."""
    return F.struct(value.isNotNull().alias("known"), F.coalesce(value, F.lit(0.0)).alias("value"))


def band_limits(customers: DataFrame) -> dict[str, list[tuple[bool, float]]]:
    """Per measure the smallest value of the bands 2 to 5.

    A customer is above band b if more than b fifths of all customers have at most their value.
    Customers are counted per distinct value first, so a value that many share is one row. Only the
    limits, four per measure, come to the driver.
    """
    values = customers.select(*[_comparable(m).alias(m) for m in SCORES.values()]) \
                      .unpivot([], list(SCORES.values()), "measure", "value")
    counts = values.groupBy("measure", _rank_key(F.col("value")).alias("key")).agg(F.count(F.lit(1)).alias("rows"))
    total = customers.count()
    reached = running_count(counts, "measure", "key", "rows", "reached")
    limits = reached.groupBy("measure").agg(F.array(*[
        F.min(F.when(F.col("reached") * BANDS > F.lit(b * total), F.col("key"))) for b in range(1, BANDS)
    ]).alias("limits")).collect()
    return {r.measure: [(key.known, key.value) for key in r.limits] for r in limits}


def customer_value_scores(tx: DataFrame, path: str) -> DataFrame:
    """Recency, frequency and value of every customer, each scored from 1 to 5.

    With c of N customers at or below a customer's own value the score is 5 * c / N, rounded up: equal
    values always score the same, and a missing value is below all others. The customers' totals are
    written to ``path`` once and read for both the limits and the result.
    Columns: customer_id, last_sale, invoices, revenue, recency_score, frequency_score, value_score.
    """
    customers = stored(
        tx.where(F.col("CustomerId").isNotNull()).groupBy(F.col("CustomerId").alias("customer_id"))
          .agg(F.max("InvoiceDate").alias("last_sale"), F.countDistinct("InvoiceNumber").alias("invoices"),
               exact_sum(F.col("TransactionAmount")).alias("revenue")), path)
    limits = band_limits(customers)

    def score(measure: str) -> Column:
        key = _rank_key(_comparable(measure))
        above = [(key >= F.struct(F.lit(known).alias("known"), F.lit(value).alias("value"))).cast("int")
                 for known, value in limits.get(measure, [])]
        return reduce(add, above, F.lit(1))

    return customers.select("*", *[score(measure).alias(name) for name, measure in SCORES.items()])


CUSTOMER_VALUE_SCORES_SQL = """
WITH c AS (
  SELECT CustomerId AS customer_id, max(InvoiceDate) AS last_sale, count(DISTINCT InvoiceNumber) AS invoices,
         CAST(CAST(sum(CAST(CAST(TransactionAmount AS VARCHAR) AS DECIMAL(32,16))) AS VARCHAR) AS DOUBLE) AS revenue
  FROM retail_tx WHERE CustomerId IS NOT NULL GROUP BY 1)
SELECT *, CAST((5 * count(*) OVER (ORDER BY last_sale NULLS FIRST) + n - 1) // n AS INTEGER) AS recency_score,
       CAST((5 * count(*) OVER (ORDER BY invoices) + n - 1) // n AS INTEGER) AS frequency_score,
       CAST((5 * count(*) OVER (ORDER BY revenue NULLS FIRST) + n - 1) // n AS INTEGER) AS value_score
FROM c, (SELECT count(*) AS n FROM c)
"""
CUSTOMER_VALUE_SCORES_SQL = f"SELECT * EXCLUDE (n) FROM ({CUSTOMER_VALUE_SCORES_SQL})"


def customer_retention_by_cohort(tx: DataFrame) -> DataFrame:
    """Of the customers who first bought in a month, how many buy in each later month.

    A customer's months are gathered into one set, which is no longer than the calendar of the sales, and
    merged before the shuffle; all further rows are months, not sales. Months without an active customer
    have no row. Columns: cohort_month, months_later, cohort_size, active, retention.
    """
    day = utc_date(F.col("InvoiceDate"))
    month = F.year(day) * 12 + F.month(day) - 1
    customers = (tx.where(F.col("CustomerId").isNotNull() & F.col("InvoiceDate").isNotNull())
                   .groupBy("CustomerId").agg(F.collect_set(month).alias("months")))
    active = (customers.select(F.array_min("months").alias("first"), F.explode("months").alias("month"))
                       .groupBy("first", (F.col("month") - F.col("first")).alias("months_later"))
                       .agg(F.count(F.lit(1)).alias("active")))
    # Every customer is active in the first month.
    sizes = active.where("months_later = 0").select("first", F.col("active").alias("cohort_size"))
    return active.join(sizes, "first").select(
        F.make_date(F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1)).alias("cohort_month"),
        "months_later", "cohort_size", "active", (F.col("active") / F.col("cohort_size")).alias("retention"))


CUSTOMER_RETENTION_BY_COHORT_SQL = """
WITH m AS (SELECT DISTINCT CustomerId, date_trunc('month', InvoiceDate AT TIME ZONE 'UTC') AS month
           FROM retail_tx WHERE CustomerId IS NOT NULL AND InvoiceDate IS NOT NULL),
f AS (SELECT *, min(month) OVER (PARTITION BY CustomerId) AS first FROM m),
s AS (SELECT first, count(DISTINCT CustomerId) AS size FROM f GROUP BY 1)
SELECT CAST(first AS DATE) AS cohort_month, CAST(date_diff('month', first, month) AS INTEGER) AS months_later,
       any_value(size) AS cohort_size, count(*) AS active, count(*) / any_value(size) AS retention
FROM f JOIN s USING (first) GROUP BY first, month
"""


def customer_value_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_value_scores(read_table(spark, data_dir, "retail_tx"), scratch_path(spark, "customers"))


def customer_retention_by_cohort_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_retention_by_cohort(read_table(spark, data_dir, "retail_tx"))
