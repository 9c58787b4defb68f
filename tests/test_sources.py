"""CSV readers and graph triplets on small hand-written inputs."""

from __future__ import annotations

import os

from ledgerlens.operators.graph import graph_triplets
from ledgerlens.sources.csv import read_csv_inferred, read_csv_quoted, read_csv_typed


def _write(tmp_dir, name, text):
    path = os.path.join(tmp_dir, name)
    with open(path, "w") as fh:
        fh.write(text)
    return path


def test_typed_csv_drops_malformed_rows_whatever_is_read(spark, tmp_dir):
    # Export lines made up for the test: too few fields, too many, and a bad number.
    path = _write(tmp_dir, "tx.csv", "code,qty,price\nA,1,2.5\nB,2\nC,3,1.0,9\nD,x,1.0\n"
                                     "E,5,\"7\"\nF,6,not-a-number\n")
    df = read_csv_typed(spark, path, "code string, qty int, price double")
    assert sorted(tuple(r) for r in df.collect()) == [("A", 1, 2.5), ("E", 5, 7.0)]
    assert df.select("code").count() == 2


def test_inferred_csv_types_columns(spark, tmp_dir):
    path = _write(tmp_dir, "inf.csv", "a,b\n1,x\n2,y\n")
    df = read_csv_inferred(spark, path)
    assert dict(df.dtypes) == {"a": "int", "b": "string"}


def test_quoted_csv_keeps_commas_and_skips_header_lines(spark, tmp_dir):
    # Company export lines made up for the test, with a repeated header line.
    path = _write(tmp_dir, "co.csv", 'name,domain\n"Acme, Inc.",acme.x\nNAME,domain\nBo,b.x\n')
    df = read_csv_quoted(spark, path, "name string, domain string")
    assert sorted(tuple(r) for r in df.collect()) == [("Acme, Inc.", "acme.x"), ("Bo", "b.x")]


def test_graph_triplets_attach_both_ends(spark):
    v = spark.createDataFrame([("A", "Alpha"), ("B", "Beta")], "id string, name string")
    e = spark.createDataFrame([("A", "B", 10), ("B", "C", 5)], "src string, dst string, w int")
    got = sorted(tuple(r) for r in graph_triplets(v, e).collect())
    assert got == [("A", "B", 10, "Alpha", "Beta"), ("B", "C", 5, "Beta", None)]
