"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ("trouble_tickets", "sector_inventory", "cell_kpi_hourly", "cell_kpi_hourly_3g4g", "ticket_exports",
          "city_tickets", "city_sectors", "cell_inventory")


def data_dir(scale: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def multiset(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def _flat(v):
    if isinstance(v, (list, tuple)) or hasattr(v, "asDict"):
        out = []
        for x in v:
            out.extend(_flat(x))
        return out
    return [v]


def _close(a, b, tol: float) -> bool:
    fa, fb = _flat(a), _flat(b)
    if len(fa) != len(fb):
        return False
    for x, y in zip(fa, fb):
        if isinstance(x, float) and isinstance(y, float):
            if math.isnan(x) or math.isnan(y):
                if not (math.isnan(x) and math.isnan(y)):
                    return False
            elif not math.isclose(x, y, rel_tol=tol, abs_tol=tol):
                return False
        elif x != y:
            return False
    return True


def _match_with_tolerance(got_rows, want_rows, digits: int, tol: float = 1e-9) -> bool:
    """Pair the rows that rounding tells apart, if they differ by no more than float noise."""
    got, want = multiset(got_rows, digits), multiset(want_rows, digits)

    def leftovers(rows, extra):
        return [r for r in rows if extra[tuple(_norm(v, digits) for v in r)] > 0]

    buckets = {}
    for r in leftovers(want_rows, want - got):
        buckets.setdefault(tuple(v for v in _flat(r) if not isinstance(v, float)), []).append(r)
    for r in leftovers(got_rows, got - want):
        cands = buckets.get(tuple(v for v in _flat(r) if not isinstance(v, float)), [])
        for i, c in enumerate(cands):
            if _close(r, c, tol):
                cands.pop(i)
                break
        else:
            return False
    return all(not v for v in buckets.values())


def assert_same_rows(spark_df, folder: str, sql: str, digits: int = 6):
    cols, expected = duckdb_rows(folder, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got_rows = spark_rows(spark_df)
    got = multiset(got_rows, digits)
    want = multiset(expected, digits)
    if got != want and not _match_with_tolerance(got_rows, expected, digits):
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"rows differ: {sum(got.values())} vs {sum(want.values())}; "
                             f"unexpected {extra}; missing {missing}")
