"""Shared steps of the corpus operators: column access, written results and row removal."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import scratch_path

#: Spark's setting that removes the shuffle files of a query when it ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def utf8(column: str) -> Column:
    """The bytes of a text column; null counts as empty."""
    return F.coalesce(F.col(f"`{column}`").cast("binary"), F.lit(b""))


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Later steps then start from files that survive a lost executor, instead of repeating the
    work that led to them, and the planner knows their size when it picks a join. Nothing reads the
    shuffle files of the write again, so they go at once and don't add up over the steps.
    """
    spark, path = df.sparkSession, scratch_path(df.sparkSession, label)
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def bitmap(rows: DataFrame, column: str, bits: int) -> bytes:
    """A bitmap of fixed size in which the bits of all values of a long column are set; null counts as -1."""
    places = rows.select(F.pmod(F.coalesce(column, F.lit(-1)), F.lit(bits)).alias("bit"))
    found = (places.groupBy(F.floor(F.col("bit") / 8).alias("byte"))
             .agg(F.expr("bit_or(shiftleft(1, cast(bit % 8 as int)))").alias("bits")).toPandas())
    out = np.zeros(bits // 8, np.uint8)
    out[found["byte"].to_numpy(np.int64)] = found["bits"].to_numpy(np.uint8)
    return out.tobytes()


def without_rows(docs: DataFrame, found: DataFrame, dropped: Column, key: str = "doc_id") -> DataFrame:
    """``docs`` without the rows that ``dropped`` holds for in ``found``, which has a row for each.

    An id that names several rows goes only when all of them do, and rows without an id stay.
    """
    gone = written(found.where(F.col(key).isNotNull()).groupBy(key).agg(F.every(dropped).alias("gone"))
                   .where("gone").select(key), "dropped-rows")
    return docs.join(gone, key, "left_anti").select([F.col(f"`{c}`") for c in docs.columns])
