"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["retail_tx", "tx_messages", "brand_units_store", "accident_stats", "company_profiles",
          "bus_incidents", "flight_records", "flight_lines", "airline_codes", "film_awards",
          "diamond_prices", "events"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("f", 0.0 if v == 0 else v) if not math.isnan(v) else ("nan",)
    if isinstance(v, decimal.Decimal):
        return ("f", float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("0",)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v)) if abs(v) < 2 ** 53 else ("i", v)
    return ("s", str(v))


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_same(spark_df, con, sql, columns=None):
    got = rows_of_spark(spark_df)
    want = rows_of_duck(con, sql)
    if columns is not None:
        assert spark_df.columns == columns, spark_df.columns
    cols = [d[0] for d in con.execute(sql).description]
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got_s, want_s = sorted(got), sorted(want)
    if got_s != want_s:
        extra = [r for r in got_s if r not in want_s][:5]
        missing = [r for r in want_s if r not in got_s][:5]
        raise AssertionError(f"{len(got_s)} vs {len(want_s)} rows; extra={extra}; missing={missing}")
