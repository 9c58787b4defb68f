"""Keyed aggregation helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def last_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """One row per key: the whole row with the largest ``order_col``.

    Written as ``max_by`` over a struct of the row, an aggregate with a map-side partial step,
    so a key repeated millions of times is reduced before the shuffle.
    """
    others = [c for c in df.columns if c not in keys]
    latest = F.max_by(F.struct(*others), F.col(order_col)).alias("_latest")
    return (df.groupBy(*keys).agg(latest)
              .select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in others])
              .select(*df.columns))


def count_by(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per group; NULL keys form their own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def keep_rows(df: DataFrame, predicate) -> DataFrame:
    """Rows of ``df`` where ``predicate`` holds, evaluated once per row.

    A plain ``where`` over columns computed by an expensive projection (CSV parsing, splits,
    regexes) is pushed below that projection with every column reference replaced by its
    defining expression, so the parse runs once per reference. Wrapping each row in a
    one-element array filtered by the predicate and unnesting it with ``inline`` keeps the
    projection, and so the parse, single.
    """
    row = F.struct(*[F.col(c) for c in df.columns], predicate.alias("_keep"))
    kept = df.select(F.inline(F.filter(F.array(row), lambda r: r["_keep"])))
    return kept.drop("_keep")
