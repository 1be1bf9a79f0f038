"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "behavior_hits", "order_lines", "shop_members", "sale_pages", "page_categories",
    "holiday_calendar", "context_payloads", "model_responses",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def _sort_key(row):
    return repr(tuple(round(x, 4) if isinstance(x, float) else x for x in row))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return float(a) == float(b)
    return a == b


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_sort_key)


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, sorted((tuple(_norm(x) for x in r) for r in cur.fetchall()), key=_sort_key)


def assert_same(df, con, sql: str, min_rows: int = 0) -> int:
    names, expected = rows_of_sql(con, sql)
    assert df.columns == names, (df.columns, names)
    got = rows_of_spark(df)
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    for a, b in zip(got, expected):
        assert _close(a, b), f"\n got      {a}\n expected {b}"
    assert len(got) >= min_rows, f"only {len(got)} rows"
    return len(got)
