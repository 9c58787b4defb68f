"""Headered CSV readers for raw exports.

``read_csv_typed`` parses every field against a fixed schema and keeps only lines that parse
completely, so which rows survive does not depend on which columns a query reads. The first line
of each file is its header, whatever its names. All readers split files across tasks; none gathers a file in one place
except when a field may hold line breaks (``multiLine``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

QUOTED = {"sep": ",", "quote": '"', "escape": '"'}


def read_csv_typed(spark: SparkSession, path: str, schema: StructType | str, **options: object) -> DataFrame:
    """Typed rows of a headered CSV; lines with too few or too many fields or a value that
    does not fit its column are dropped. ``options`` are further options of Spark's CSV reader."""
    if isinstance(schema, str):
        schema = spark.createDataFrame([], schema).schema
    wide = StructType(list(schema.fields)).add("_corrupt", "string")
    rows = spark.read.schema(wide).options(**QUOTED, columnNameOfCorruptRecord="_corrupt", **options).csv(
        path, header=True, enforceSchema=True, mode="PERMISSIVE")
    # Spark notices a bad value only in columns that a query reads. This condition, which always
    # holds, makes every query read all of them.
    read = F.hash(*[f"`{f.name}`" for f in schema]) % 1 == 0
    return rows.where(F.col("_corrupt").isNull() & read).select(*[f"`{f.name}`" for f in schema])


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Headered CSV with column types inferred from the data; malformed lines dropped."""
    return spark.read.options(**QUOTED).csv(path, header=True, inferSchema=True,
                                            mode="DROPMALFORMED")


def read_csv_quoted(spark: SparkSession, path: str, schema: StructType | str,
                    header_field: str = "name") -> DataFrame:
    """CSV split only on commas outside quotes, skipping every line whose first field is
    ``header_field`` in any letter case (repeated header lines inside concatenated exports)."""
    df = spark.read.options(**QUOTED).schema(schema).csv(path)
    first = df.columns[0]
    return df.where(~F.coalesce(F.lower(F.col(first)) == F.lit(header_field.lower()),
                                F.lit(False)))
