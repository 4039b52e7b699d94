"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "feed_responses", "feed_scopes", "snapshot_landings", "raw_posts", "raw_articles", "raw_coins", "coin_history", "news_archive",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, decimal.Decimal):
        return (2, f"{v:.6f}")
    if isinstance(v, float):
        if math.isnan(v):
            return (3, "nan")
        return (3, f"{v:.6e}")
    if isinstance(v, int):
        return (4, f"{v:030d}")
    if isinstance(v, dt.datetime):
        return (5, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (5, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (6, repr([_norm(x) for x in v]))
    return (7, str(v))


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, decimal.Decimal) or isinstance(b, decimal.Decimal):
        return decimal.Decimal(str(a)) == decimal.Decimal(str(b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def _row_key(row) -> list:
    return [_norm(x) for x in row]


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_rows_match(got: list[tuple], want: list[tuple], ordered: bool = False, rel: float = 1e-9):
    assert len(got) == len(want), f"row counts differ: got {len(got)}, want {len(want)}"
    if not ordered:
        got = sorted(got, key=_row_key)
        want = sorted(want, key=_row_key)
    for i, (g, w) in enumerate(zip(got, want)):
        assert len(g) == len(w), f"row {i}: widths differ {g} vs {w}"
        for a, b in zip(g, w):
            assert _close(a, b, rel=rel), f"row {i} differs:\n got  {g}\n want {w}"


def assert_matches_sql(df, sql: str, root: str, ordered: bool = False, rel: float = 1e-9):
    got = rows_of(df)
    want = duck(root).execute(sql).fetchall()
    assert_rows_match(got, want, ordered=ordered, rel=rel)
