"""Order-free comparison of a Spark result with DuckDB rows."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

VIEWS = ["draws", "series", "winners", "deletion_requests", "draw_lines", "packed_series",
         "refresh_runs", "result_pages", "baskets", "tracked_series"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in VIEWS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if hasattr(v, "__float__") and type(v).__name__ == "Decimal":
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=2e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _pair_close(only_left: Counter, only_right: Counter) -> None:
    """Drop pairs of leftover rows that differ only by float rounding at the 6th decimal."""
    for row in list(only_left):
        for other in list(only_right):
            while only_left[row] and only_right[other] and _close(row, other):
                only_left[row] -= 1
                only_right[other] -= 1
        only_left += Counter()
        only_right += Counter()


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same(spark_df, con, sql: str):
    columns = spark_df.columns
    left = normalized(tuple(r) for r in spark_df.collect())
    res = con.sql(sql)
    assert res.columns == columns, (res.columns, columns)
    right = normalized(res.fetchall())
    only_left = left - right
    only_right = right - left
    _pair_close(only_left, only_right)
    assert not only_left and not only_right, (
        f"{sum(only_left.values())} rows only in Spark, e.g. {list(only_left)[:3]}; "
        f"{sum(only_right.values())} only in DuckDB, e.g. {list(only_right)[:3]}"
    )
