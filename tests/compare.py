"""Order-insensitive comparison of query results with a float tolerance."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal

import duckdb

FEEDS = ["title_basics", "name_basics", "title_crew", "title_principals", "title_episode",
         "rating_lines"]


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places: int):
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    return v


def multiset(rows, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in r) for r in rows)


def assert_same_rows(spark_df, sql: str, folder: str, places: int = 6, close: float = 0.0) -> None:
    """Spark result equals the SQL result as a multiset of rows (floats rounded).

    With ``close`` > 0, rows that differ only in floats within ``close`` also match.
    """
    s_cols = spark_df.columns
    s_rows = [tuple(r) for r in spark_df.collect()]
    d_cols, d_rows = duck_rows(sql, folder)
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    a, b = multiset(s_rows, places), multiset(d_rows, places)
    if a == b:
        return
    only_spark = list((a - b).elements())
    only_sql = list((b - a).elements())
    if close > 0:
        unmatched = []
        pool = list(only_sql)
        for r in only_spark:
            hit = next((p for p in pool if _close(r, p, close)), None)
            if hit is None:
                unmatched.append(r)
            else:
                pool.remove(hit)
        if not unmatched and not pool:
            return
        only_spark, only_sql = unmatched, pool
    raise AssertionError(
        f"{len(only_spark)} rows only in Spark, {len(only_sql)} only in SQL; "
        f"e.g. spark={only_spark[:3]} sql={only_sql[:3]}"
    )


def _close(r1, r2, tol: float) -> bool:
    if len(r1) != len(r2):
        return False
    for x, y in zip(r1, r2):
        if isinstance(x, float) and isinstance(y, float):
            if abs(x - y) > tol:
                return False
        elif x != y:
            return False
    return True
