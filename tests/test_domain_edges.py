"""Hand-built edge cases for companies, buses, awards, flights, accidents and graphs."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerlens.operators.graph import bfs_hops, connected_components, pagerank
from ledgerlens.plans import accidents, awards, buses, companies, flight_lines, flights

CO = ("name string, domain string, year_founded int, industry string, size_range string, "
      "country string, linkedin_url string, current_employee_estimate bigint, "
      "total_employee_estimate bigint, line_no bigint")


def test_old_company_rows_are_sorted_by_country_and_name(spark):
    rows = [(f"n{i * 7 % 50:02}", "se" if i % 3 else "no", 1950) for i in range(50)]
    co = spark.createDataFrame(rows, "name string, country string, year_founded int")
    found = [tuple(r) for r in companies.old_companies_by_country_rows(co).collect()]
    assert found == sorted((country, name) for name, country, _ in rows)


def test_company_year_bounds_header_and_latest_listing(spark):
    # Company listings made up for the test; one stray header line.
    rows = [("name", "domain", None, "industry", "size_range", "country", "u", None, None, 1),
            ("A", "a.x", 1979, "it", "10001+", "se", "u", 1, 500, 2),
            ("B", "b.x", 1980, "it", "10001+", "se", "u", 1, 400, 3),
            ("C", "c.x", 1990, "it", "10001+", "", "u", 1, 300, 4),
            ("D", "d.x", 2000, "it", "10001+", None, "u", 1, 200, 5),
            ("A", "a.x", 1979, "it", "10001+", "se", "u", 1, 5, 6)]
    co = spark.createDataFrame(rows, CO)
    assert companies.companies_founded_before(co).collect() == [("A", 2), ("A", 2)]
    assert sorted(r.name for r in companies.large_companies_founded(co).collect()) == ["C", "D"]
    assert [tuple(r) for r in companies.old_companies_by_country(co).collect()] == [("se", ["A", "A"])]
    top = [(r.company_key, r.employees) for r in companies.top_employers(co).orderBy("rank").collect()]
    assert top == [("B-b.x", 400), ("C-c.x", 300), ("D-d.x", 200), ("A-a.x", 5)]
    latest = companies.company_latest_profiles(co).where("name = 'A'").first()
    assert latest.line_no == 6


def test_bus_occupancy_flag_orders_false_before_true(spark):
    rows = [("2016-2017", 0), ("2016-2017", 1), ("2016-2017", None), ("2016-2017", 30)]
    bus = spark.createDataFrame(rows, "School_Year string, Number_Of_Students_On_The_Bus int")
    got = [(r.has_students, r.incidents) for r in
           buses.bus_top_year_occupancy(bus).orderBy("rank").collect()]
    assert got == [(True, 2), (False, 1), (None, 1)]


def test_frequent_directors_threshold_is_strict(spark):
    rows = [("x", "Won")] * 10 + [("y", "Won")] * 11 + [("y", "won")] * 11
    aw = spark.createDataFrame(rows, "director_name string, outcome string")
    got = sorted(tuple(r) for r in awards.frequent_directors(aw).collect())
    assert got == [("y", "Won", 11), ("y", "won", 11)]


def test_awards_table_keeps_header_row_and_blanks(spark, tmp_dir):
    rows = [("director_name", "ceremony", None, "category", "outcome", "original_language"),
            ("Ana, Jr.", 'The "Best" Fest', 2011, "Doc", "Won ", ""),
            ("Bo", None, 2011, "Doc", "Won", "fr")]
    aw = spark.createDataFrame(rows, awards.AWARD_COLUMNS)
    back = awards.awards_table_session(spark, aw, f"{tmp_dir}/awards", "awards_test")
    assert sorted(back.collect(), key=str) == sorted(aw.collect(), key=str)
    assert not spark.catalog.tableExists("awards_test")


def test_airline_lookup_unknown_duplicate_and_padded_codes(spark):
    codes = spark.createDataFrame(
        [("IATA_CODE", "AIRLINE", 1), (" AA ", " Alpha ", 2), ("BB", "Old", 3), ("BB", "New", 4),
         ("", "Empty", 5)], "IATA_CODE string, airline_name string, line_no bigint")
    clean = sorted(tuple(r) for r in flights.airline_lookup_clean(codes).collect())
    assert clean == [("", "Empty"), ("AA", "Alpha"), ("BB", "New")]
    lines = spark.createDataFrame(
        [("YEAR,MONTH,AIRLINE,F,T,O,D,S,DELAY,DIV,CAN",), ("2015,1,AA,1,t,o,d,1,5,1,0",),
         ("2015,1,ZZ,1,t,o,d,1,-3,0,1",), ("2015,1,BB,1,t,o,d,1,NA,0,",),
         ("2015,1,BB,1,t,o,d,1, 7 ,0, 1",), ("2015,2,BB,1,\"t,x\",o,d,1,2,0,1",)], "line string")
    div = sorted(tuple(r) for r in flight_lines.diversions_by_airline(lines, codes).collect())
    # The quoted comma shifts the last BB line, whose field [9] is then "2".
    assert div == [("AA", "Alpha", 1), ("BB", "New", 2), ("ZZ", "ZZ", 0)]
    can = sorted(tuple(r) for r in flight_lines.cancellations_by_period(lines).collect())
    assert can == [("2015-1", 2), ("2015-2", 0)]
    late = sorted(tuple(r) for r in flight_lines.delays_by_airline(lines).collect())
    assert late == [("AA", 1), ("BB", 2), ("ZZ", 0)]
    parsed = flight_lines.flight_lines_parse(lines).count()
    assert parsed == 4


def _numpy_pagerank(edges):
    nodes = sorted({a for e in edges for a in e})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = {a: [d for s, d in edges if s == a] for a in nodes}
    m = np.zeros((n, n))
    for s, ds in out.items():
        for d in ds:
            m[idx[d], idx[s]] += 1.0 / len(ds)
    dangling = np.array([0.0 if out[a] else 1.0 for a in nodes])
    a = np.eye(n) - 0.85 * m - 0.85 * np.outer(np.ones(n), dangling) / n
    return dict(zip(nodes, np.linalg.solve(a, np.full(n, 0.15 / n))))


def test_graph_algorithms_against_brute_force(spark):
    edges = [("A", "B"), ("B", "C"), ("C", "A"), ("C", "D"), ("E", "F"), ("B", "C")]
    df = spark.createDataFrame(edges + [("G", None)], "src string, dst string")
    hops = {r.id: r.hops for r in bfs_hops(df, "A").collect()}
    assert hops == {"A": 0, "B": 1, "C": 2, "D": 3}
    assert {r.id: r.hops for r in bfs_hops(df, "Q").collect()} == {"Q": 0}
    comp = {r.id: r.component for r in connected_components(df).collect()}
    assert comp == {"A": "A", "B": "A", "C": "A", "D": "A", "E": "E", "F": "E"}
    want = _numpy_pagerank(sorted(set(edges)))
    got = {r.id: r.rank for r in pagerank(df).collect()}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-6)


def test_delay_percentiles_rank_error(spark, sf001):
    fl = spark.read.parquet(f"{sf001}/flight_records.parquet")
    pdf = fl.select("AIRLINE", "ARRIVAL_DELAY").toPandas().dropna()
    for r in flights.delay_percentiles_by_airline(fl).collect():
        vals = np.sort(pdf[pdf.AIRLINE == r.airline].ARRIVAL_DELAY.to_numpy())
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert v in vals
            assert (vals <= v).mean() >= q - 0.01 and (vals < v).mean() <= q + 0.01
