"""Order-free comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["call_log", "transit_log", "stops", "radio_codes", "ridership_seed", "ridership_curve"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalize(rows) -> Counter:
    """Rows as a multiset, floats rounded to 9 significant digits."""
    return Counter(tuple(_round(_norm(v)) for v in row) for row in rows)


def _round(v):
    return float(f"{v:.9g}") if isinstance(v, float) else v


def _key(row):
    return tuple((0, f"{v:.4g}") if isinstance(v, float) else (1, repr(v)) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, sql: str, data_dir: str, columns=None):
    """Same rows in any order; floats equal within a relative 1e-9."""
    columns = columns or spark_df.columns
    got = sorted((tuple(_norm(r[c]) for c in columns) for r in spark_df.collect()), key=_key)
    con = duck(data_dir)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want = sorted((tuple(_norm(row[names.index(c)]) for c in columns) for row in res.fetchall()), key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if len(g) != len(w) or not all(map(_close, g, w))]
    assert not bad, f"{len(bad)} rows differ, e.g. got {bad[0][0]} expected {bad[0][1]}"
