"""New products for every customer, learned from what all customers bought."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.ranking import running_count
from ledgerlens.session import scratch_path
from ledgerlens.sources import read_table
from ledgerlens.sources.tables import stored

log = logging.getLogger(__name__)

SEED = 11
#: Products whose factors a task holds at a time, and those that it scores at a time.
HELD, BLOCK = 1 << 18, 512


@dataclass
class Suggestions:
    """The delivered suggestions and how well both ways of suggesting did."""

    products: DataFrame        # customer_id, rank, product_code, hit
    hits: DataFrame            # method, suggested, hits, delivered


def purchases(tx: DataFrame) -> DataFrame:
    """Who bought what, with each customer's last invoice held back.

    The last invoice is that of the latest date, then of the largest number. Lines without a customer or a date
    don't count. Columns: customer_id, product_code, times (lines that are not held back), held (on the last invoice).
    """
    lines = tx.where("CustomerId IS NOT NULL AND InvoiceDate IS NOT NULL").groupBy(
        F.col("CustomerId").alias("customer_id"), F.col("InvoiceNumber").alias("invoice"),
        F.col("ProductCode").alias("product_code")).agg(F.max("InvoiceDate").alias("at"), F.count(F.lit(1)).alias("lines"))
    last = lines.groupBy("customer_id").agg(F.max(F.struct("at", "invoice")).alias("last"))
    held = F.col("invoice") == F.col("last.invoice")
    return lines.join(last, "customer_id").groupBy("customer_id", "product_code").agg(
        F.sum(F.when(held, 0).otherwise(F.col("lines"))).alias("times"), F.max(held).alias("held"))


def popular_places(own: Column, products: int, k: int) -> Column:
    """The first ``k`` places of the popularity list that are not among a customer's own."""
    return F.slice(F.array_except(F.sequence(F.lit(1), F.least(F.lit(products), F.size(own) + k)), own), 1, k)


def best_new_places(batches: Iterator[pa.RecordBatch], first: int, places: np.ndarray, tastes: np.ndarray,
                    k: int) -> Iterator[pa.RecordBatch]:
    """Improve each customer's ``k`` best new products (scores, places) by some more products.

    A score is at most the product of both factors' lengths. Products come by falling length, so a customer is done
    as soon as the next length can't beat the worst of their best. ``first`` is the smallest of ``places``.
    """
    lengths = np.linalg.norm(tastes, axis=1)
    order = np.argsort(-lengths, kind="stable")
    places, tastes, lengths = places[order], tastes[order], lengths[order]
    position = np.full(places.max() - first + 1, -1)
    position[places - first] = np.arange(len(places))
    for batch in batches:
        n, own = batch.num_rows, batch.column(1)
        wishes = batch.column(2).flatten().to_numpy().reshape(n, -1).astype(np.float64)
        scores = batch.column(3).flatten().to_numpy().reshape(n, k).copy()
        found = batch.column(4).flatten().to_numpy().reshape(n, k).copy()
        # Where in the order the customers' own products stand.
        owner, held = np.repeat(np.arange(n), own.value_lengths().to_numpy()), own.flatten().to_numpy() - first
        here = (held >= 0) & (held < len(position))
        owner, held = owner[here], position[held[here]]
        reach = np.linalg.norm(wishes, axis=1) * (1 + 1e-9)
        for start in range(0, len(places), BLOCK):
            waiting = np.flatnonzero(reach * lengths[start] > scores[:, -1])
            if not len(waiting):
                break
            block = slice(start, start + BLOCK)
            new = wishes[waiting] @ tastes[block].T
            row = np.full(n, -1)
            row[waiting] = np.arange(len(waiting))
            mine = (held >= start) & (held < start + BLOCK) & (row[owner] >= 0)
            new[row[owner[mine]], held[mine] - start] = -np.inf
            both = np.concatenate([scores[waiting], new], 1)
            names = np.concatenate([found[waiting], np.broadcast_to(places[block], new.shape)], 1)
            best = np.argpartition(-both, k - 1, axis=1)[:, :k]
            both, names = np.take_along_axis(both, best, 1), np.take_along_axis(names, best, 1)
            best = np.lexsort((names, -both))
            scores[waiting], found[waiting] = np.take_along_axis(both, best, 1), np.take_along_axis(names, best, 1)
        found[np.isneginf(scores)] = 0
        ends = pa.array(np.arange(n + 1, dtype=np.int32) * k)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:3], pa.ListArray.from_arrays(ends, pa.array(scores.ravel())),
             pa.ListArray.from_arrays(ends, pa.array(found.ravel()))], ["user", "own", "features", "scores", "places"])


def learned_places(customers: DataFrame, rated: DataFrame, products: int, k: int, factors: int, rounds: int) -> DataFrame:
    """The ``k`` new products that suit each customer best, by factors of customers and products.

    The result is that of scoring every customer against every product, but most products are ruled out by the length
    of their factors. Tasks hold the factors of ``HELD`` products at a time, the most popular ones first. Columns:
    user, places.
    """
    model = ALS(userCol="user", itemCol="place", ratingCol="times", implicitPrefs=True, alpha=1.0, regParam=0.1,
                rank=factors, maxIter=rounds, seed=SEED).fit(rated)
    best = customers.join(model.userFactors.withColumnRenamed("id", "user"), "user").select(
        "user", "own", "features", F.array_repeat(F.lit(float("-inf")), k).alias("scores"),
        F.array_repeat(F.lit(0), k).alias("places"))
    for first in range(1, products + 1, HELD):
        part = model.itemFactors.where(F.col("id").between(first, first + HELD - 1)).toArrow().combine_chunks()
        places = part["id"].to_numpy()
        tastes = pc.list_flatten(part["features"]).to_numpy().reshape(len(places), -1).astype(np.float64)
        best = best.mapInArrow(partial(best_new_places, first=first, places=places, tastes=tastes, k=k), best.schema)
    return best.select("user", F.filter("places", lambda place: place > 0).alias("places"))


def suggested_products(tx: DataFrame, path: str, k: int = 5, factors: int = 8, rounds: int = 8) -> Suggestions:
    """``k`` products for every customer that they have not bought yet, best first.

    Each customer's last invoice is held back; a suggestion is a hit if it is on that invoice. The
    learned suggestions are delivered if they have at least as many hits as the popular list, which gives each customer
    the new products with the most customers; otherwise the popular list is, and ``hits`` and the log say so.
    Customers with a single invoice get none. A customer's own products are gathered in one row, which is no longer
    than the catalogue. Intermediate tables go to new folders under ``path``.
    """
    bought = stored(purchases(tx), f"{path}/purchases")
    known = bought.where("times > 0")
    by_customers = F.struct((-F.count(F.lit(1))).alias("fewest"), F.col("product_code").alias("code"))
    ranked = running_count(known.groupBy("product_code").agg(by_customers.alias("order")).select(
        "product_code", "order", F.lit(0).alias("all"), F.lit(1).alias("one")), "all", "order", "one", "place")
    catalogue = stored(ranked.select("product_code", F.col("place").cast("int").alias("place")), f"{path}/catalogue")
    numbered = running_count(known.select("customer_id").distinct().select(
        "customer_id", F.lit(0).alias("all"), F.lit(1).alias("one")), "all", "customer_id", "one", "user")
    users = stored(numbered.select("customer_id", F.col("user").cast("int").alias("user")), f"{path}/users")
    rated = stored(known.join(catalogue, "product_code").join(users, "customer_id").select(
        "user", "place", F.col("times").cast("float").alias("times")), f"{path}/rated")
    customers = stored(rated.groupBy("user").agg(F.collect_list("place").alias("own")), f"{path}/own")

    products = catalogue.count()
    popular = customers.select("user", popular_places(F.col("own"), products, k).alias("places"))
    lists = popular.withColumn("method", F.lit("popular"))
    if products:
        lists = lists.union(learned_places(customers, rated, products, k, factors, rounds).withColumn("method", F.lit("learned")))
    last = bought.where("held").select("customer_id", "product_code", F.lit(True).alias("hit"))
    judged = stored(
        lists.select("method", "user", F.posexplode("places").alias("position", "place"))
             .join(catalogue, "place").join(users, "user").join(last, ["customer_id", "product_code"], "left")
             .select("method", "customer_id", (F.col("position") + 1).alias("rank"), "product_code",
                     F.coalesce("hit", F.lit(False)).alias("hit")), f"{path}/judged")

    counted = judged.groupBy("method").agg(F.count(F.lit(1)).alias("suggested"), F.count_if("hit").alias("hits"))
    hits = {r.method: r.hits for r in counted.collect()}
    best = "learned" if hits.get("learned", 0) >= hits.get("popular", 0) else "popular"
    log.warning("suggestions that customers bought next: learned %d, popular %d; delivering the %s ones",
                hits.get("learned", 0), hits.get("popular", 0), best)
    return Suggestions(judged.where(F.col("method") == best).drop("method"),
                       stored(counted.withColumn("delivered", F.col("method") == best), f"{path}/hits"))


def suggested_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return suggested_products(read_table(spark, data_dir, "retail_tx"), scratch_path(spark, "suggestions")).products
