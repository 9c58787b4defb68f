"""Comma-delimited catalog tables: declare at a location, load, query, drop.

A table declared ``USING csv`` with an explicit ``LOCATION`` is external: dropping it removes
only the catalog entry, so its files remain readable afterwards.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Options shared by the table definition and by reads of its files.
# Blanks around values are data, so they are neither trimmed on write nor on read. Lines end with a
# line feed, whatever a text holds, and NULL is written as a character that no text holds.
CSV_OPTIONS = {"sep": ",", "header": "false", "quote": '"', "escape": '"', "multiLine": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "lineSep": "\n", "nullValue": "\0"}


def create_delimited_table(spark: SparkSession, name: str, columns_ddl: str,
                           location: str) -> None:
    """Declare a comma-delimited table over ``location`` (no header line is skipped).

    A name that is taken is an error, so no other table is ever loaded or dropped by mistake.
    """
    if spark.catalog.tableExists(name):
        raise ValueError(f"table {name} exists already")
    schema = spark.createDataFrame([], columns_ddl).schema
    spark.catalog.createTable(name, path=location, source="csv", schema=schema, **CSV_OPTIONS)


def load_into_table(df: DataFrame, name: str) -> None:
    """Append the rows of ``df`` (by position) to the table."""
    df.write.insertInto(name)


def drop_table(spark: SparkSession, name: str) -> None:
    """Remove the catalog entry; files under an explicit location stay."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def read_delimited(spark: SparkSession, columns_ddl: str, location: str) -> DataFrame:
    """Read the files of a delimited table directly."""
    return spark.read.schema(columns_ddl).options(**CSV_OPTIONS).csv(location)


def delimited_table_session(spark: SparkSession, name: str, columns_ddl: str, location: str,
                            rows: DataFrame) -> DataFrame:
    """Declare, load and drop a delimited table; return its content read from the files.

    The table's name starts with ``name`` and is used by this session alone.
    """
    name = f"{name}_{uuid.uuid4().hex[:12]}"
    create_delimited_table(spark, name, columns_ddl, location)
    try:
        load_into_table(rows, name)
    finally:
        drop_table(spark, name)
    return read_delimited(spark, columns_ddl, location)
