"""Iterative graph algorithms on ``edges(src, dst)`` DataFrames.

Each algorithm is a loop of joins and aggregates over vertex and edge tables, never a collect
of the graph. Every iteration's state is cut from its lineage with ``checkpoint()`` (written to
the session's shared checkpoint folder), so plans stay small and a lost executor only repeats
the current step. The only values brought to the driver are convergence scalars.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import scratch_path
from ledgerlens.sources.tables import stored


def distinct_edges(edges: DataFrame) -> DataFrame:
    """Distinct directed (src, dst) pairs with both ends known."""
    return edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull()) \
                .select("src", "dst").distinct()


def vertices_of(edges: DataFrame) -> DataFrame:
    """Every endpoint of an edge, once. Column: id."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def bfs_hops(edges: DataFrame, source: str, max_hops: int | None = None) -> DataFrame:
    """Least number of directed edges from ``source`` to every reachable vertex.

    Level-synchronous breadth-first search: the frontier of level h joins the edges, and
    vertices not seen before form level h + 1. Stops when a level is empty (or at
    ``max_hops``). Columns: id, hops; the source has hops 0 even if it has no edges.
    """
    e = distinct_edges(edges).checkpoint()
    spark = edges.sparkSession
    visited = spark.createDataFrame([(source, 0)], "id string, hops int")
    frontier = visited
    hops = 0
    while max_hops is None or hops < max_hops:
        hops += 1
        nxt = (frontier.join(e, frontier["id"] == e["src"])
                       .select(F.col("dst").alias("id")).distinct()
                       .join(visited, "id", "left_anti")
                       .select("id", F.lit(hops).alias("hops"))
                       .checkpoint())
        if nxt.isEmpty():
            break
        visited = visited.unionByName(nxt).checkpoint()
        frontier = nxt
    return visited


def shortest_distances(edges: DataFrame, source: str) -> DataFrame:
    """Least total ``distance`` from ``source`` to every vertex it reaches, over any number of edges.

    Each step extends only the ways that the step before improved, and keeps an extended way if it is
    shorter than the best one known. It ends when nothing improves, after at most as many steps as the
    longest of the shortest ways has edges. ``edges`` is (src, dst, distance); distances must not be negative.
    Columns: id, distance; the source has 0.
    """
    legs = edges.groupBy("src", "dst").agg(F.min("distance").alias("leg")).checkpoint()
    best = edges.sparkSession.createDataFrame([(source, 0)], "id string, distance bigint")
    improved = best
    while not improved.isEmpty():
        ways = (improved.join(legs, improved["id"] == legs["src"])
                        .groupBy(F.col("dst").alias("id")).agg(F.min(F.col("distance") + F.col("leg")).alias("way")))
        both = best.join(ways, "id", "full").select(
            "id", F.least("distance", "way").alias("distance"),
            F.coalesce(F.col("way") < F.col("distance"), F.col("distance").isNull()).alias("improved")).checkpoint()
        best = both.drop("improved")
        improved = both.where("improved").drop("improved")
    return best


def connected_components(edges: DataFrame) -> DataFrame:
    """Undirected connected components labelled by their smallest vertex id.

    Alternates two steps until the edges stay the same: every vertex first links its larger
    neighbours to the smallest vertex it knows (large star), then its smaller ones and itself
    (small star). Components shrink to stars around their smallest vertex in a number of rounds
    that grows with the logarithm of their size, not with the length of their paths.
    Columns: id, component.
    """
    e = distinct_edges(edges)
    vertices = vertices_of(e)
    stars = e.where("src <> dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")) \
             .distinct().checkpoint()
    state = None
    while True:
        both = stars.unionByName(stars.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        least = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("least"))
        large = (both.where("dst > src").join(least, "src")
                 .select(F.col("dst").alias("src"), F.col("least").alias("dst")).distinct())
        least = large.groupBy("src").agg(F.min("dst").alias("least"))
        small = (large.join(least, "src").where("dst <> least").select(F.col("dst").alias("src"), F.col("least").alias("dst"))
                 .unionByName(least.select("src", F.col("least").alias("dst"))))
        stars = small.distinct().checkpoint()
        now = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst"))).first()
        if now == state:
            break
        state = now
    return vertices.join(stars.withColumnRenamed("src", "id"), "id", "left").select(
        "id", F.coalesce("dst", "id").alias("component"))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-7,
             steps_per_check: int = 10, max_iter: int = 2000) -> DataFrame:
    """Stationary random-surfer rank with uniform teleport and dangling mass spread evenly.

    The fixed point r = (1-d)/N + d * (M^T r + (dangling . r)/N) is proportional to the
    solution x of x = 1 + d * M^T x, which needs no global sum per step. One step is one join
    of x with the weighted edges and one aggregate over the pushed mass plus a unit row per
    vertex; x is normalised to sum 1 at the end. It starts at its mean, 1/(1-d) where no vertex is dangling:
    the total is what converges slowest, and so it is right from the start. Every ``steps_per_check`` steps the state is
    checkpointed and the largest relative change (one scalar) decides convergence; the
    remaining error is below ``tol * d / (1 - d)`` relative.
    Columns: id, rank.
    """
    e = distinct_edges(edges)
    out_deg = e.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    weighted = (e.join(out_deg, "src")
                 .select("src", "dst", (F.lit(damping) / F.col("deg")).alias("w"))
                 .checkpoint())
    units = vertices_of(e).select("id", F.lit(1.0).alias("mass")).checkpoint()
    x = units.select("id", (F.col("mass") / (1 - damping)).alias("x"))
    done = 0
    while done < max_iter:
        prev = x
        for _ in range(steps_per_check):
            pushed = (weighted.join(x, weighted["src"] == x["id"])
                              .select(weighted["dst"].alias("id"),
                                      (F.col("w") * F.col("x")).alias("mass")))
            x = (units.unionByName(pushed).groupBy("id")
                      .agg(F.sum("mass").alias("x")))
        x = x.checkpoint()
        done += steps_per_check
        change = (x.join(prev.withColumnRenamed("x", "p"), "id")
                   .agg(F.max(F.abs(F.col("x") - F.col("p")) / F.col("x")).alias("c"))
                   .first()["c"])
        if change is None or change < tol:
            break
    else:
        raise RuntimeError(f"ranks still change after {max_iter} steps")
    total = x.select(F.sum("x")).scalar()
    return x.select("id", (F.col("x") / total).alias("rank"))


def graph_triplets(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Edges with the attributes of both endpoints (``src_*`` and ``dst_*`` columns).

    Two left equi-joins on the vertex id; an endpoint missing from ``vertices`` keeps NULL
    attributes. Columns: the edge columns, then src_<attr>..., dst_<attr>....
    """
    attrs = [c for c in vertices.columns if c != "id"]
    src = vertices.select(F.col("id").alias("_s"), *[F.col(a).alias(f"src_{a}") for a in attrs])
    dst = vertices.select(F.col("id").alias("_d"), *[F.col(a).alias(f"dst_{a}") for a in attrs])
    out = (edges.join(src, edges["src"] == src["_s"], "left")
                .join(dst, edges["dst"] == dst["_d"], "left"))
    return out.drop("_s", "_d")


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back.

    The planner takes its size from the files. That of a checkpoint is a guess, which multiplies with every join of a long loop.
    """
    return stored(df, scratch_path(df.sparkSession, "graph-step"))


def minimum_spanning_forest(edges: DataFrame) -> DataFrame:
    """The edges of least total ``weight`` that connect all that ``edges`` (src, dst, weight) connects.

    In each round every component takes its least edge to another one (Borůvka), and components that are
    linked so become one; at least half of them go per round. Edges are ordered by weight, src and dst, which
    makes the result unique; give each undirected edge once. Columns: src, dst, weight.
    """
    rest = _stored(edges.where("src <> dst").select("src", "dst", "weight", F.col("src").alias("a"), F.col("dst").alias("b")))
    forest = rest.select("src", "dst", "weight").limit(0)
    while not rest.isEmpty():
        edge = F.struct("weight", "src", "dst", "a", "b")
        least = _stored(rest.select(F.explode(F.array("a", "b")).alias("component"), edge.alias("edge"))
                            .groupBy("component").agg(F.min("edge").alias("edge")).select("edge.*").distinct())
        forest = forest.unionByName(least.select("src", "dst", "weight"))
        merged = connected_components(least.select(F.col("a").alias("src"), F.col("b").alias("dst")))
        rest = _stored(rest.join(merged.select(F.col("id").alias("a"), F.col("component").alias("a2")), "a")
                           .join(merged.select(F.col("id").alias("b"), F.col("component").alias("b2")), "b")
                           .where("a2 <> b2").select("src", "dst", "weight", F.col("a2").alias("a"), F.col("b2").alias("b")))
    return forest


def triangle_counts(edges: DataFrame) -> DataFrame:
    """Neighbours and triangles of every vertex of an undirected graph; direction and repeats don't matter.

    Each edge points from the vertex with fewer neighbours to the one with more, and triangles are
    looked for only at their first vertex. There a vertex has at most about the square root of twice the number of
    edges left, so hubs stay cheap. Columns: id, neighbours, triangles.
    """
    links = edges.where("src <> dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct().checkpoint()
    degrees = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("neighbours")).checkpoint()
    both = (links.join(degrees.toDF("a", "n_a"), "a").join(degrees.toDF("b", "n_b"), "b"))
    up = F.struct("n_a", "a") < F.struct(F.col("n_b").alias("n_a"), F.col("b").alias("a"))
    pointed = both.select(F.when(up, F.col("a")).otherwise(F.col("b")).alias("first"), F.when(up, F.col("b")).otherwise(F.col("a")).alias("to"))
    wedges = (pointed.withColumnRenamed("to", "a").join(pointed.withColumnRenamed("to", "b"), "first").where("a < b"))
    corners = wedges.join(links, ["a", "b"]).select(F.explode(F.array("first", "a", "b")).alias("id"))
    return degrees.join(corners.groupBy("id").agg(F.count(F.lit(1)).alias("triangles")), "id", "left").select(
        "id", "neighbours", F.coalesce("triangles", F.lit(0)).alias("triangles"))


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Vertices that reach each other along directed ``edges`` (part, src, dst), within each part on its own.

    All parts are searched at once. In each the vertex with most edges is the pivot; what it reaches and what
    reaches it is its component. The rest falls into three parts that no component crosses: reached only, reaching
    only, and neither. A search takes as many steps as its longest shortest way has edges. Columns: part, id, component
    (its smallest vertex).
    """
    links = edges.where("src is not null and dst is not null").select("part", "src", "dst").distinct()
    names = _stored(links.select("part", F.explode(F.array("src", "dst")).alias("id")).distinct())
    links = links.where("src <> dst").select(F.struct("part").alias("group"), F.struct("part", "src").alias("src"),
                                             F.struct("part", F.col("dst").alias("src")).alias("dst"))
    links = _stored(links.withColumn("group", F.sha2(F.to_json("group"), 256)))
    found = []
    while not links.isEmpty():
        degrees = links.select("group", F.explode(F.array("src", "dst")).alias("id")).groupBy("group", "id").agg(F.count(F.lit(1)).alias("n"))
        pivots = degrees.groupBy("group").agg(F.max(F.struct("n", "id")).alias("top")).select("group", F.col("top.id").alias("pivot"))
        # ahead: reached from the pivot; behind: reaching it.
        reached = _stored(pivots.select("group", F.col("pivot").alias("id"), F.explode(F.array(F.lit(True), F.lit(False))).alias("ahead")))
        new = reached
        steps = links.select("group", F.col("src").alias("id"), F.col("dst").alias("next"), F.lit(True).alias("ahead")).unionByName(
            links.select("group", F.col("dst").alias("id"), F.col("src").alias("next"), F.lit(False).alias("ahead")))
        while True:
            new = _stored(new.join(steps, ["group", "id", "ahead"]).select("group", F.col("next").alias("id"), "ahead").distinct()
                             .join(reached, ["group", "id", "ahead"], "left_anti"))
            if new.isEmpty():
                break
            reached = reached.unionByName(new)
        sides = _stored(reached.groupBy("group", "id").agg(F.sum(F.when(F.col("ahead"), 1).otherwise(2)).alias("side")))
        found.append(_stored(sides.where("side = 3").join(pivots, "group").select("id", "pivot")))
        side = sides.select("id", "side")
        links = _stored(links.join(side.toDF("src", "s"), "src", "left").join(side.toDF("dst", "d"), "dst", "left")
                             .where("coalesce(s, 0) = coalesce(d, 0) and coalesce(s, 0) <> 3")
                             .select(F.sha2(F.concat("group", F.coalesce("s", F.lit(0)).cast("string")), 256).alias("group"), "src", "dst"))
    everything = names.select("part", "id", F.struct("part", F.col("id").alias("src")).alias("vertex"))
    if not found:
        return everything.select("part", "id", F.col("id").alias("component"))
    members = reduce(DataFrame.unionByName, found).select(F.col("id").alias("vertex"), "pivot")
    least = members.groupBy("pivot").agg(F.min("vertex.src").alias("component"))
    return everything.join(members.join(least, "pivot"), "vertex", "left").select("part", "id", F.coalesce("component", "id").alias("component"))
