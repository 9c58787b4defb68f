"""Route-network analyses of ``flight_records``: reachability, components and PageRank.

The network has an edge origin -> destination for every flight with both airports known;
distance, cancellation and repeats do not matter. Airports are identified by their codes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.graph import (bfs_hops, connected_components, minimum_spanning_forest, pagerank, shortest_distances,
                                        strongly_connected_components, triangle_counts)
from ledgerlens.sources import read_table
from ledgerlens.session import shared_dir


def route_edges(fl: DataFrame, *more: Column) -> DataFrame:
    """Directed (src, dst) pairs of flown routes and ``more`` columns; airports may be missing."""
    return fl.select(F.col("ORIGIN_AIRPORT").alias("src"),
                     F.col("DESTINATION_AIRPORT").alias("dst"), *more)


def busiest_origin(fl: DataFrame) -> str | None:
    """The origin airport with most flights (ties to the smallest code)."""
    row = (fl.where(F.col("ORIGIN_AIRPORT").isNotNull())
             .groupBy("ORIGIN_AIRPORT").count()
             .orderBy(F.col("count").desc(), F.col("ORIGIN_AIRPORT").asc()).first())
    return row[0] if row else None


def airport_reachability(fl: DataFrame, source: str) -> DataFrame:
    """Airports reachable from ``source`` with the fewest legs (source itself at 0).

    Columns: airport, hops.
    """
    return bfs_hops(route_edges(fl), source).select(F.col("id").alias("airport"), "hops")


def airport_components(fl: DataFrame) -> DataFrame:
    """Connected route networks ignoring direction, named by their smallest airport code.

    Columns: airport, component.
    """
    return connected_components(route_edges(fl)).select(F.col("id").alias("airport"),
                                                        "component")


def airport_pagerank(fl: DataFrame) -> DataFrame:
    """PageRank (damping 0.85) of every airport in the route network. Columns: airport, rank."""
    return pagerank(route_edges(fl)).select(F.col("id").alias("airport"), "rank")


def quietest_origin(fl: DataFrame) -> str | None:
    """The origin airport with fewest flights (ties to the smallest code)."""
    row = (fl.where(F.col("ORIGIN_AIRPORT").isNotNull()).groupBy("ORIGIN_AIRPORT").count()
             .orderBy("count", "ORIGIN_AIRPORT").first())
    return row[0] if row else None


def shortest_route_miles(fl: DataFrame, source: str) -> DataFrame:
    """Fewest miles from ``source`` to every airport that can be reached, changing planes at will.

    A pair flown with several distances counts with the shortest. Columns: airport, miles.
    """
    legs = route_edges(fl.where("DISTANCE >= 0"), F.col("DISTANCE").cast("bigint").alias("distance")).dropna()
    return shortest_distances(legs, source).select(F.col("id").alias("airport"), F.col("distance").alias("miles"))


_EDGES_SQL = """
e AS (SELECT DISTINCT ORIGIN_AIRPORT AS s, DESTINATION_AIRPORT AS d FROM flight_records
      WHERE ORIGIN_AIRPORT IS NOT NULL AND DESTINATION_AIRPORT IS NOT NULL)"""

AIRPORT_REACHABILITY_SQL = f"""
WITH RECURSIVE {_EDGES_SQL},
src AS (SELECT ORIGIN_AIRPORT AS a FROM flight_records WHERE ORIGIN_AIRPORT IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
n AS (SELECT count(*) AS v FROM (SELECT s FROM e UNION SELECT d FROM e)),
r(a, h) AS (SELECT a, 0 FROM src
            UNION SELECT e.d, r.h + 1 FROM r JOIN e ON e.s = r.a WHERE r.h < (SELECT v FROM n))
SELECT a AS airport, CAST(min(h) AS INTEGER) AS hops FROM r GROUP BY a
"""

AIRPORT_COMPONENTS_SQL = f"""
WITH RECURSIVE {_EDGES_SQL},
u AS (SELECT s AS a, d AS b FROM e UNION SELECT d, s FROM e),
r(v, c) AS (SELECT a, a FROM u UNION SELECT u.b, r.c FROM r JOIN u ON u.a = r.v)
SELECT v AS airport, min(c) AS component FROM r GROUP BY v
"""


def _fl(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flight_records")


def airport_reachability_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reachability from the busiest origin airport."""
    shared_dir(spark)
    fl = _fl(spark, data_dir)
    return airport_reachability(fl, busiest_origin(fl) or "")


def airport_components_job(spark: SparkSession, data_dir: str) -> DataFrame:
    shared_dir(spark)
    return airport_components(_fl(spark, data_dir))


def airport_pagerank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    shared_dir(spark)
    return airport_pagerank(_fl(spark, data_dir))


def shortest_route_miles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Miles from the quietest origin airport; no rows if no flight has an origin."""
    shared_dir(spark)
    fl = _fl(spark, data_dir)
    source = quietest_origin(fl)
    if source is None:
        return spark.createDataFrame([], "airport string, miles bigint")
    return shortest_route_miles(fl, source)


def cheapest_route_backbone(fl: DataFrame) -> DataFrame:
    """The routes with the fewest miles in total that still connect all airports connected over any routes.

    A route counts in both directions with its smallest distance; ties go to the smaller codes.
    Columns: airport_a (the smaller code), airport_b, miles.
    """
    known = fl.where("DISTANCE >= 0 AND ORIGIN_AIRPORT <> DESTINATION_AIRPORT")
    routes = known.groupBy(F.least("ORIGIN_AIRPORT", "DESTINATION_AIRPORT").alias("src"),
                           F.greatest("ORIGIN_AIRPORT", "DESTINATION_AIRPORT").alias("dst")).agg(
        F.min("DISTANCE").cast("bigint").alias("weight"))
    return minimum_spanning_forest(routes).toDF("airport_a", "airport_b", "miles")


def cheapest_route_backbone_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cheapest_route_backbone(read_table(spark, data_dir, "flight_records"))


def two_way_networks(fl: DataFrame) -> DataFrame:
    """Per airline the networks of airports that can be reached from each other on its own flights.

    A network goes by its smallest code. Columns: airline, airport, network, airports (of the network).
    """
    found = strongly_connected_components(route_edges(fl, F.col("AIRLINE").alias("part")))
    sizes = found.groupBy("part", "component").agg(F.count(F.lit(1)).alias("airports"))
    return found.join(sizes, ["part", "component"]).select(
        F.col("part").alias("airline"), F.col("id").alias("airport"), F.col("component").alias("network"), "airports")


TWO_WAY_NETWORKS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT AIRLINE AS l, ORIGIN_AIRPORT AS s, DESTINATION_AIRPORT AS d FROM flight_records
                     WHERE ORIGIN_AIRPORT IS NOT NULL AND DESTINATION_AIRPORT IS NOT NULL),
v AS (SELECT l, s AS a FROM e UNION SELECT l, d FROM e),
r AS (SELECT l, a AS s, a AS d FROM v UNION SELECT r.l, r.s, e.d FROM r JOIN e ON r.l = e.l AND r.d = e.s),
n AS (SELECT x.l AS airline, x.s AS airport, min(x.d) AS network, count(*) AS airports
      FROM r x JOIN r y ON x.l = y.l AND x.s = y.d AND x.d = y.s GROUP BY 1, 2)
SELECT * FROM n
"""


def two_way_networks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return two_way_networks(read_table(spark, data_dir, "flight_records"))


def airport_clustering(fl: DataFrame) -> DataFrame:
    """Which share of the pairs of an airport's neighbours are neighbours themselves.

    Columns: airport, neighbours, triangles, clustering (NULL for a single neighbour).
    """
    pairs = F.col("neighbours") * (F.col("neighbours") - 1) / 2
    return triangle_counts(route_edges(fl).dropna()).select(
        F.col("id").alias("airport"), "neighbours", "triangles",
        F.when(F.col("neighbours") > 1, F.col("triangles") / pairs).alias("clustering"))


AIRPORT_CLUSTERING_SQL = f"""
WITH {_EDGES_SQL},
n AS (SELECT s AS a, d AS b FROM e WHERE s <> d UNION SELECT d, s FROM e WHERE s <> d),
t AS (SELECT x.a, count(*) // 2 AS triangles FROM n x JOIN n y ON x.a = y.a JOIN n z ON z.a = x.b AND z.b = y.b GROUP BY 1),
c AS (SELECT a, count(*) AS neighbours FROM n GROUP BY 1)
SELECT a AS airport, neighbours, coalesce(triangles, 0) AS triangles,
       CASE WHEN neighbours > 1 THEN coalesce(triangles, 0) / (neighbours * (neighbours - 1) / 2) END AS clustering
FROM c LEFT JOIN t USING (a)
"""


def airport_clustering_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return airport_clustering(read_table(spark, data_dir, "flight_records"))
