"""Compare a Spark result with DuckDB running expected-result SQL over the same parquet."""

from __future__ import annotations

import math
import os

import duckdb

from crashlens.model import TABLE_NAMES


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in (*TABLE_NAMES, "rural_persons", "rural_units"):
        path = os.path.join(folder, f"{name}.parquet")
        if name not in TABLE_NAMES and not os.path.exists(path):
            continue  # made-up folders hold the crash tables only
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _key(row):
    return tuple((1, "") if v is None else (0, v) for v in row)


def canonical(rows):
    return sorted((tuple(r) for r in rows), key=_key)


def duck_rows(folder: str, sql: str):
    con = duck_connection(folder)
    try:
        return con.execute(sql).fetchall()
    finally:
        con.close()


def same_rows(a, b, rel: float = 1e-9) -> bool:
    a, b = canonical(a), canonical(b)
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if len(x) != len(y):
            return False
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None or not math.isclose(u, v, rel_tol=rel):
                    return False
            elif u != v:
                return False
    return True


def assert_matches(df, folder: str, sql: str):
    got = [tuple(r) for r in df.collect()]
    want = duck_rows(folder, sql)
    if not same_rows(got, want):
        g, w = canonical(got), canonical(want)
        missing = [r for r in w if r not in g][:5]
        extra = [r for r in g if r not in w][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; missing {missing}; unexpected {extra}"
        )
