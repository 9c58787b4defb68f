"""Approximate nearest neighbours by inner product with an inverted multi-index.

Both halves of a vector are quantised on their own, so K centroids per half address K * K cells.
A query walks the centroid pairs by summed distance with a heap until the cells it has seen hold
a certain share of the index, and the vectors in them are ranked by the exact inner product. The share is
measured on a sample: clustered vectors need little of the index, vectors without clusters most of it.

Long vectors have the largest inner products but lie far from a query. The index therefore gives
each vector one more coordinate that brings all of them to the length of the longest, and queries
a zero there: the nearest entries are then those with the largest inner products.

Equal vectors are one entry, which keeps only as many ids as a result can hold. Entries are dealt
into blocks of neighbouring cells, and so are queries; a block of entries goes only to the blocks of
queries that visit it. No task sees more than one block of each.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.rows import written
from ledgerlens.sources.tables import read_table

#: Centroids for each half of the vectors, at least.
CENTROIDS = 32
#: Vectors that the centroids are fitted on, and queries among them that show how much of the index to read.
SAMPLE_VECTORS = 20_000
TRIAL_QUERIES = 256
#: Share of the true neighbours that queries of the sample have to find; others may find a little less.
#: Vectors without clusters need more than half of the index for it.
RECALL = 0.97
ENTRY_BLOCK = 16_384
QUERY_BLOCK = 4_096


def fit_centroids(points: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """K-means centroids, started from evenly spaced points of the sample."""
    distinct = np.unique(points, axis=0)
    if len(distinct) <= count:
        return distinct
    centroids = distinct[np.linspace(0, len(distinct) - 1, count).astype(int)]
    for _ in range(rounds):
        near = distances(points, centroids).argmin(1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, near, points)
        sizes = np.bincount(near, minlength=count)
        centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)
    return centroids


def distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances to the centroids, less each point's own square."""
    return (centroids ** 2).sum(1)[None] - 2 * points @ centroids.T


def levelled(points: np.ndarray, longest: float) -> np.ndarray:
    """The points with one more coordinate, which brings each to the length ``longest``."""
    rest = np.sqrt(np.maximum(longest ** 2 - (points ** 2).sum(1), 0))
    return np.hstack([points, rest[:, None]])


def as_queries(vectors: pd.Series) -> np.ndarray:
    """Queries as points: they have a zero where entries are levelled."""
    points = np.stack(vectors.to_numpy())
    return np.hstack([points, np.zeros((len(points), 1))])


def walk_cells(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: float) -> list[int]:
    """Cells by summed distance of their two centroids until they hold ``wanted`` entries."""
    rows, columns = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    near_first, near_second = first[rows].tolist(), second[columns].tolist()
    counts = sizes[rows][:, columns].tolist()
    heap, cells, held = [(near_first[0] + near_second[0], 0, 0)], [], 0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        if counts[i][j]:
            cells.append(int(rows[i]) * len(columns) + int(columns[j]))
            held += counts[i][j]
        if j + 1 < len(columns):
            heapq.heappush(heap, (near_first[i] + near_second[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(rows):
            heapq.heappush(heap, (near_first[i + 1] + near_second[0], i + 1, 0))
    return cells


def usable(vector: str) -> Column:
    """Vectors with a direction: no null or non-finite component, and not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


class Blocks(NamedTuple):
    """How rows of numbered cells are dealt into blocks of bounded size, one cell after the other.

    A cell beyond a block's size is dealt over several.
    """

    sizes: np.ndarray
    first: np.ndarray
    last: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame, cells: int, block: int) -> Blocks:
        counted = {r["cell"]: r["count"] for r in rows.groupBy("cell").count().collect()}  # a row per cell at most
        sizes = np.array([counted.get(c, 0) for c in range(cells)])
        starts = np.cumsum(sizes) - sizes
        return cls(sizes, starts // block, np.maximum(starts + sizes - 1, starts) // block)

    def place(self, rows: DataFrame, key: str, name: str) -> DataFrame:
        """``rows`` with their block in the column ``name``."""
        spans = rows.sparkSession.createDataFrame(
            [(int(c), int(self.first[c]), int(self.last[c] - self.first[c] + 1)) for c in np.flatnonzero(self.sizes)],
            "cell int, first_block int, n_blocks int")
        block = F.col("first_block") + F.pmod(F.xxhash64(key), F.col("n_blocks"))
        return rows.join(F.broadcast(spans), "cell").withColumn(name, block.cast("int")).drop("first_block", "n_blocks")


class Grid(NamedTuple):
    """The centroids of both halves of the levelled vectors, whose pairs are the cells."""

    left: np.ndarray
    right: np.ndarray

    @property
    def cells(self) -> int:
        return len(self.left) * len(self.right)

    def distances(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half = self.left.shape[1]
        return distances(points[:, :half], self.left), distances(points[:, half:], self.right)

    def nearest(self, points: np.ndarray) -> np.ndarray:
        first, second = self.distances(points)
        return first.argmin(1) * len(self.right) + second.argmin(1)


def share_to_read(points: np.ndarray, grid: Grid, k: int, recall: float) -> float:
    """The share of the index in which queries find ``recall`` of their neighbours, measured on a sample.

    The neighbours in the whole index are nearer than those in a sample of it, so they are found no later.
    """
    points = np.unique(points, axis=0)
    k = min(k, len(points) - 1)
    if k < 1:
        return 1.0
    own = np.linspace(0, len(points) - 1, min(len(points), TRIAL_QUERIES)).astype(int)
    asked = points[own].copy()
    asked[:, -1] = 0
    scores = asked @ points.T
    scores[np.arange(len(own)), own] = -np.inf
    neighbours = np.argpartition(-scores, k - 1)[:, :k]
    cells = grid.nearest(points)
    first, second = grid.distances(asked)
    order = np.argsort((first[:, :, None] + second[:, None, :]).reshape(len(own), -1), kind="stable")
    read = np.empty(order.shape)
    np.put_along_axis(read, order, np.bincount(cells, minlength=grid.cells)[order].cumsum(1) / len(points), 1)
    return float(np.quantile(np.take_along_axis(read, cells[neighbours], 1), recall))


def nearest_neighbours(vectors: DataFrame, queries: str = "vec_id % 20 = 0", k: int = 20,
                       id_col: str = "vec_id", vector_col: str = "embedding", centroids: int | None = None,
                       sample: int = SAMPLE_VECTORS, recall: float = RECALL) -> DataFrame:
    """The ``k`` nearest vectors found for each query, every vector but the query's own being a candidate.

    Columns: query_id, rank (from 1), vec_id, score (the inner product in double precision); equal
    scores go by the smaller vec_id. ``queries`` is a condition on ``vec_id``. Vectors that are
    null or zero, or hold null or non-finite components, take no part, nor do rows without an id. Vectors of
    different lengths have no inner product, so each length has an index of its own. A repeated row counts once.

    A query reads as much of the index as a sample of ``sample`` vectors needs for ``recall``. The number of
    ``centroids`` for each half grows with the table if none is given.
    """
    rows = vectors.select(F.col(f"`{id_col}`").cast("long").alias("vec_id"),
                          F.col(f"`{vector_col}`").cast("array<double>").alias("vector"))
    rows = rows.where(F.col("vec_id").isNotNull() & usable("vector"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    lengths = (rows.groupBy(F.size("vector").alias("width"))
               .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.expr(queries)).alias("asked"), F.max(norm).alias("longest"))
               .where("rows > 1 and asked > 0").orderBy("width").collect())
    found = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    for r in lengths:
        count = centroids or max(CENTROIDS, min(round(2 * r["rows"] ** 0.25), math.isqrt(sample)))
        same = rows.where(F.size("vector") == r["width"])
        found = found.unionByName(neighbours_of_one_length(same, r["longest"], queries, k, count, sample, recall))
    return found


def neighbours_of_one_length(rows: DataFrame, longest: float, queries: str, k: int, centroids: int, sample: int,
                             recall: float) -> DataFrame:
    """The same for usable vectors (vec_id, vector) of one length, none of a norm above ``longest``."""
    fitted = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("vector").toPandas()
    points = levelled(np.stack(fitted["vector"].to_numpy()), longest)
    half = points.shape[1] // 2
    grid = Grid(fit_centroids(points[:, :half], centroids), fit_centroids(points[:, half:], centroids))
    read_share = share_to_read(points, grid, k, recall)

    @F.pandas_udf("int")
    def entry_cell(vector: pd.Series) -> pd.Series:
        return pd.Series(grid.nearest(levelled(np.stack(vector.to_numpy()), longest)))

    @F.pandas_udf("int")
    def query_cell(vector: pd.Series) -> pd.Series:
        return pd.Series(grid.nearest(as_queries(vector)))

    # Of equal vectors only the k + 1 smallest ids can be in a result, the query's own being one.
    smallest = Window.partitionBy("vector").orderBy("vec_id")
    entries = written(rows.distinct().withColumn("place", F.row_number().over(smallest))
                      .where(F.col("place") <= k + 1).groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
                      .withColumn("cell", entry_cell("vector")), "vector-entries")
    held = Blocks.of(entries, grid.cells, ENTRY_BLOCK)
    wanted = max(read_share * held.sizes.sum(), k + 1)
    # Queries of neighbouring cells visit much the same blocks, so they share a block as well.
    asked = written(rows.where(queries).distinct().withColumn("cell", query_cell("vector")), "vector-queries")
    asked = Blocks.of(asked, grid.cells, QUERY_BLOCK).place(asked, "vec_id", "query_block")

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A row for each block that a query visits, with the cells it visits there."""
        sizes = held.sizes.reshape(len(grid.left), len(grid.right))
        for batch in batches:
            out = []
            if len(batch):
                near, far = grid.distances(as_queries(batch["vector"]))
                for i, (query, vector, part) in enumerate(zip(batch["vec_id"], batch["vector"], batch["query_block"])):
                    cells = np.array(walk_cells(near[i], far[i], sizes, wanted))
                    first, last = held.first[cells], held.last[cells]
                    for block in np.unique(np.concatenate([np.arange(a, b + 1) for a, b in set(zip(first, last))])):
                        out.append((query, vector, part, block, cells[(first <= block) & (last >= block)]))
            yield pd.DataFrame(out, columns=["query_id", "vector", "query_block", "block", "cells"])

    visits = written(asked.select("vec_id", "vector", "query_block").mapInPandas(
        visit, "query_id long, vector array<double>, query_block int, block int, cells array<int>"), "block-visits")
    keys = ["query_block", "block"]
    dealt = held.place(entries, "vector", "block").join(visits.select(keys).distinct().toDF(*keys), "block")

    def rank_block(asking: pd.DataFrame, entries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asking) and len(entries):
            q, x = np.stack(asking["vector"].to_numpy()), np.stack(entries["vector"].to_numpy())
            cells, ids = entries["cell"].to_numpy(), entries["ids"].to_numpy()
            seen = np.zeros(grid.cells, bool)
            for first in range(0, len(q), 256):
                scores = q[first:first + 256] @ x.T
                for row, query, visited, vector in zip(scores, asking["query_id"][first:first + 256],
                                                       asking["cells"][first:first + 256], q[first:first + 256]):
                    seen[:] = False
                    seen[visited] = True
                    row[~seen[cells]] = -np.inf
                    # One more than k, as the query's own entry may hold no other id.
                    best = np.argpartition(-row, k + 1)[:k + 1] if len(row) > k + 1 else np.arange(len(row))
                    if len(row) > k + 1:  # entries that tie with the last one count as well
                        best = np.flatnonzero(row >= row[best].min() - 1e-9)
                    best = best[np.isfinite(row[best])]
                    exact = (x[best] * vector).sum(1)
                    hits = sorted((-s, v) for s, e in zip(exact.tolist(), best) for v in ids[e] if v != query)
                    out += [(query, v, -s) for s, v in hits[:k]]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    hits = visits.groupBy(keys).cogroup(dealt.select(*keys, "cell", "ids", "vector").groupBy(keys)).applyInPandas(
        rank_block, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector of ``embeddings``."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"))
