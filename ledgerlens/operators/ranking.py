"""Deterministic top-k, globally and per group.

Both forms use ``row_number`` so that a cut-off never returns more than k rows; callers pass a
complete ordering (metric, then the group keys) so ties are broken the same way on every run.

Physical plans (Spark 3.5+):

* global: ``row_number() OVER (ORDER BY ...) <= k`` becomes ``TakeOrderedAndProject``: each
  task keeps its own k best rows and only those reach the single final task;
* per group: ``row_number() OVER (PARTITION BY g ORDER BY ...) <= k`` gets a partial
  ``WindowGroupLimit`` before the shuffle, so at most k rows per group and input partition are
  exchanged even when one group holds most of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows of ``df`` in ``order``, numbered 1..k in ``rank_col``."""
    w = Window.orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_k_per_group(df: DataFrame, group: Sequence[str | Column], order: Sequence[Column],
                    k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows of every group in ``order``, numbered 1..k in ``rank_col``."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def rank_within(df: DataFrame, group: Sequence[str | Column], order: Sequence[Column],
                rank_col: str = "rank") -> DataFrame:
    """Number every row of each group 1, 2, 3, ... in ``order`` (no shared numbers)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w))


def running_count(df: DataFrame, group: str, order: str, count: str, name: str) -> DataFrame:
    """Adds to every row the sum of ``count`` over its group's rows up to it, in ``order``.

    No group is gathered in one task: rows are range-partitioned by group and order, each partition is
    summed by itself, and the sums of the partitions before it (one small row per group and partition) are added.
    ``order`` must not repeat within a group. The partitioned rows are checkpointed, as the two steps must see the
    same partitions.
    """
    parts = df.repartitionByRange(group, order).withColumn("_part", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = (parts.groupBy(group, "_part").agg(F.sum(count).alias("_sum"))
                 .select(group, "_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before")))
    within = Window.partitionBy(group, "_part").orderBy(order)
    return (parts.withColumn("_within", F.sum(count).over(within)).join(sums, [group, "_part"])
                 .withColumn(name, F.col("_within") + F.col("_before")).drop("_part", "_within", "_before"))
