"""Traffic-accident rollups into keyed tables, and key lookups on them.

``accident_stats`` has one row per year, accident type and reporting region, with eight
3-hour slot counts stored as text (``hrs_0_3`` ... ``hrs_21_24``) and an integer ``total``.
Slot text counts as its number after trimming; blank, 'NA', NULL or any other non-numeric text
adds nothing and never fails the job. Two keyed, first-write-wins tables are kept:

* ``traffic_accidents_yearly``        per (year, type): eight slot sums and the total,
                                      keyed 'year-type'
* ``total_traffic_accidents_yearly``  per year over all types, keyed 'year'
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from ledgerlens.functions import is_decimal_text
from ledgerlens.sources import read_table
from ledgerlens.sources.keyed_store import KeyedStore
from ledgerlens.session import scratch_path

# Hour ranges of the eight slot columns, in day order.
SLOTS = ["0_3", "3_6", "6_9", "9_12", "12_15", "15_18", "18_21", "21_24"]

BY_TYPE = "traffic_accidents_yearly"
BY_YEAR = "total_traffic_accidents_yearly"

BY_TYPE_SCHEMA = StructType(
    [StructField("row_key", StringType()), StructField("year", IntegerType()),
     StructField("type", StringType())]
    + [StructField(f"slot_{s}", DoubleType()) for s in SLOTS]
    + [StructField("total", LongType())])

BY_YEAR_SCHEMA = StructType([StructField("row_key", StringType()),
                             StructField("year", IntegerType()),
                             StructField("total", LongType())])


def slot_value(text_col: str):
    """Numeric value of a slot's text; NULL when blank or not a number."""
    c = F.col(text_col)
    return F.when(is_decimal_text(c), F.trim(c).try_cast("double"))


def accidents_by_year_type(acc: DataFrame) -> DataFrame:
    """Per (year, type), both known: summed slots and total.

    Columns: row_key, year, type, slot_0_3 ... slot_21_24, total.
    """
    agg = (acc.where(F.col("year").isNotNull() & F.col("type").isNotNull())
              .groupBy("year", "type")
              .agg(*[F.sum(slot_value(f"hrs_{s}")).alias(f"slot_{s}") for s in SLOTS],
                   F.sum("total").cast("bigint").alias("total")))
    key = F.concat_ws("-", F.col("year").cast("string"), F.col("type"))
    return agg.select(key.alias("row_key"), "year", "type", *[f"slot_{s}" for s in SLOTS],
                      "total")


def accidents_by_year(acc: DataFrame) -> DataFrame:
    """Per known year, the total over every type (NULL types included).

    Columns: row_key, year, total.
    """
    agg = (acc.where(F.col("year").isNotNull()).groupBy("year")
              .agg(F.sum("total").cast("bigint").alias("total")))
    return agg.select(F.col("year").cast("string").alias("row_key"), "year", "total")


def ensure_accident_tables(store: KeyedStore) -> None:
    store.ensure_table(BY_TYPE, BY_TYPE_SCHEMA, partition_by=["year"])
    store.ensure_table(BY_YEAR, BY_YEAR_SCHEMA)


def load_accidents(acc: DataFrame, store: KeyedStore) -> None:
    """Store both rollups; keys already stored keep their values."""
    ensure_accident_tables(store)
    store.insert_if_absent(BY_TYPE, accidents_by_year_type(acc), ["row_key"])
    store.insert_if_absent(BY_YEAR, accidents_by_year(acc), ["row_key"])


def accidents_store_load(acc: DataFrame, store: KeyedStore) -> DataFrame:
    """Load both tables and return their content. Columns: store, row_key, total."""
    load_accidents(acc, store)
    return (store.read(BY_TYPE).select(F.lit(BY_TYPE).alias("store"), "row_key", "total")
            .unionByName(store.read(BY_YEAR).select(F.lit(BY_YEAR).alias("store"), "row_key",
                                                    "total")))


def accidents_in_slot(store: KeyedStore, year: int = 2014, type_: str = "Road Accidents",
                      slot: str = "12-15") -> DataFrame:
    """One slot of one stored (year, type) row, looked up by key. Columns: row_key, accidents."""
    column = f"slot_{slot.replace('-', '_')}"
    return store.lookup(BY_TYPE, {"year": year, "row_key": f"{year}-{type_}"},
                        ["row_key", F.col(column).alias("accidents")])


def accidents_of_type(store: KeyedStore, year: int = 2014,
                      type_: str = "Road Accidents") -> DataFrame:
    """Total of one stored (year, type) row. Columns: row_key, total."""
    return store.lookup(BY_TYPE, {"year": year, "row_key": f"{year}-{type_}"},
                        ["row_key", "total"])


def accidents_in_year(store: KeyedStore, year: int = 2014) -> DataFrame:
    """Total of one stored year. Columns: row_key, total."""
    return store.lookup(BY_YEAR, {"row_key": str(year)}, ["row_key", "total"])


def _slot_sql(s: str) -> str:
    return (f"sum(CASE WHEN regexp_full_match(trim(hrs_{s}), "
            f"'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST(trim(hrs_{s}) AS DOUBLE) END) AS slot_{s}")


ACCIDENTS_BY_YEAR_TYPE_SQL = f"""
SELECT CAST(year AS VARCHAR) || '-' || type AS row_key, year, type,
       {', '.join(_slot_sql(s) for s in SLOTS)},
       CAST(sum(total) AS BIGINT) AS total
FROM accident_stats WHERE year IS NOT NULL AND type IS NOT NULL GROUP BY year, type
"""

ACCIDENTS_BY_YEAR_SQL = """
SELECT CAST(year AS VARCHAR) AS row_key, year, CAST(sum(total) AS BIGINT) AS total
FROM accident_stats WHERE year IS NOT NULL GROUP BY year
"""

ACCIDENTS_STORE_LOAD_SQL = f"""
SELECT 'traffic_accidents_yearly' AS store, row_key, total FROM ({ACCIDENTS_BY_YEAR_TYPE_SQL})
UNION ALL
SELECT 'total_traffic_accidents_yearly', row_key, total FROM ({ACCIDENTS_BY_YEAR_SQL})
"""

ACCIDENTS_IN_SLOT_SQL = f"""
SELECT row_key, slot_12_15 AS accidents FROM ({ACCIDENTS_BY_YEAR_TYPE_SQL})
WHERE row_key = '2014-Road Accidents'
"""

ACCIDENTS_OF_TYPE_SQL = f"""
SELECT row_key, total FROM ({ACCIDENTS_BY_YEAR_TYPE_SQL}) WHERE row_key = '2014-Road Accidents'
"""

ACCIDENTS_IN_YEAR_SQL = f"""
SELECT row_key, total FROM ({ACCIDENTS_BY_YEAR_SQL}) WHERE row_key = '2014'
"""


def _acc(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "accident_stats")


def _loaded_store(spark: SparkSession, data_dir: str) -> KeyedStore:
    store = KeyedStore(spark, scratch_path(spark, "accident-store"))
    load_accidents(_acc(spark, data_dir), store)
    return store


def accidents_store_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    store = KeyedStore(spark, scratch_path(spark, "accident-store"))
    return accidents_store_load(_acc(spark, data_dir), store)


def accidents_by_year_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _loaded_store(spark, data_dir).read(BY_TYPE)


def accidents_by_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _loaded_store(spark, data_dir).read(BY_YEAR)


def accidents_in_slot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return accidents_in_slot(_loaded_store(spark, data_dir))


def accidents_of_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return accidents_of_type(_loaded_store(spark, data_dir))


def accidents_in_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return accidents_in_year(_loaded_store(spark, data_dir))
