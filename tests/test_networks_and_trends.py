"""Spanning forests, two-way networks, triangles and steady periods against plain algorithms."""

from __future__ import annotations

import itertools
import random
from fractions import Fraction

from ledgerlens.operators.graph import strongly_connected_components
from ledgerlens.plans import airports, trends
from ledgerlens.sources import read_table

FLIGHTS = "AIRLINE string, ORIGIN_AIRPORT string, DESTINATION_AIRPORT string, DISTANCE int"


def plain_forest(rows) -> set[tuple[str, str, int]]:
    miles = {}
    for a, b, d in rows:
        if a and b and a != b and d is not None and d >= 0:
            key = (min(a, b), max(a, b))
            miles[key] = min(d, miles.get(key, d))
    group, kept = {}, set()
    for d, a, b in sorted((d, a, b) for (a, b), d in miles.items()):
        ends = [group.setdefault(x, {x}) for x in (a, b)]
        if ends[0] is not ends[1]:
            kept.add((a, b, d))
            ends[0] |= ends[1]
            group.update(dict.fromkeys(ends[1], ends[0]))
    return kept


def test_backbone_equals_plain_algorithm(spark, sf001, odd):
    rng = random.Random(7)
    made_up = [("X", f"A{rng.randrange(40):02d}", f"A{rng.randrange(40):02d}", rng.choice([None, -5, 1, 2, 2, 3, 9])) for _ in range(90)]
    tables = [spark.createDataFrame(made_up, FLIGHTS), read_table(spark, sf001, "flight_records"), read_table(spark, odd, "flight_records")]
    for fl in tables:
        rows = fl.select("ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "DISTANCE").collect()
        found = [tuple(r) for r in airports.cheapest_route_backbone(fl).collect()]
        assert len(found) == len(set(found)) and set(found) == plain_forest(rows)


def test_components_of_chains_rings_and_single_vertices(spark):
    chain = [("a", f"{i:02d}", f"{i + 1:02d}") for i in range(12)]
    rings = [("b", "x", "y"), ("b", "y", "z"), ("b", "z", "x"), ("b", "z", "p"), ("b", "p", "q"), ("b", "q", "p"), ("b", "lone", "lone")]
    found = {(r.part, r.id): r.component for r in strongly_connected_components(
        spark.createDataFrame(chain + rings + [("a", None, "01")], "part string, src string, dst string")).collect()}
    assert found == {("a", f"{i:02d}"): f"{i:02d}" for i in range(13)} | {
        ("b", v): c for v, c in {"x": "x", "y": "x", "z": "x", "p": "p", "q": "p", "lone": "lone"}.items()}


def test_steady_periods_equal_exhaustive_search():
    rng, gain = random.Random(2), Fraction(1, 10)

    def spread(part):
        mean = Fraction(sum(part), len(part))
        return sum((v - mean) ** 2 for v in part)

    for _ in range(120):
        series = [rng.choice([0, 1, 5, 5, 9]) for _ in range(rng.randrange(1, 9))]
        n, ways = len(series), []
        for count in range(n):
            for cuts in itertools.combinations(range(1, n), count):
                edges = [0, *cuts, n]
                cost = sum(spread(series[a:b]) for a, b in itertools.pairwise(edges)) + gain * spread(series) * count
                ways.append((cost, count, cuts))
        assert trends.steady_periods(series, gain) == [0, *min(ways)[2]]


def test_periods_cover_every_month(spark, odd):
    rows = trends.sales_change_points_job(spark, odd).collect()
    brands = {r.brand for r in rows}
    assert len({(r.brand, r.first_month) for r in rows}) == len(rows) and all(b == b.strip(" ").lower() for b in brands)
    assert {max(r.last_month for r in rows if r.brand == b) for b in brands} == {max(r.last_month for r in rows)}
