"""Text sinks: ``key<TAB>value`` lines and headered CSV exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_key_value_text(df: DataFrame, path: str, key: str, value: str,
                         order: Sequence[Column] | None = None) -> None:
    """Write ``key<TAB>value`` lines, globally ordered by ``order`` (default: the key).

    The sort is a range-partitioned shuffle, so part files are in key order and each is
    written by its own task; read in file-name order they form one ordered listing.
    """
    ordered = df.orderBy(*(order or [F.col(key).asc_nulls_first()]))
    line = F.concat_ws("\t", F.coalesce(F.col(key).cast("string"), F.lit("")),
                       F.coalesce(F.col(value).cast("string"), F.lit("")))
    ordered.select(line.alias("value")).write.mode("errorifexists").text(path)


def read_key_value_text(spark: SparkSession, path: str, key: str, value: str,
                        value_type: str = "bigint") -> DataFrame:
    """Read ``key<TAB>value`` lines back into two typed columns; the last tab parts them."""
    last = F.substring_index("value", "\t", -1)
    first = F.substring(F.col("value"), F.lit(1), F.length("value") - F.length(last) - 1)
    return spark.read.text(path).select(first.alias(key), last.cast(value_type).alias(value))
