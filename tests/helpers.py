"""Comparison helpers: Spark results against DuckDB SQL over the same Parquet tables."""

import math
import os

import duckdb

TABLES = ("employment_raw", "landing_files", "municipalities", "termination_reasons", "employment_corrections")


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def rows_of(values):
    return sorted([tuple(_norm(v) for v in r) for r in values], key=_key)


def assert_same(spark_df, con, sql, rel=1e-9):
    cols = spark_df.columns
    got = rows_of(tuple(r) for r in spark_df.collect())
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want_raw = res.fetchall()
    want = rows_of(tuple(r[names.index(c)] for c in cols) for r in want_raw)
    assert len(got) == len(want), f"{len(got)} rows against {len(want)}"
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None and math.isclose(a, b, rel_tol=rel, abs_tol=1e-6), (g, w)
            else:
                assert a == b, (g, w)
