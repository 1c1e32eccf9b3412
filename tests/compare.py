"""Compare a Spark result with rows stated by DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb


def duck(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in Path(root).glob("*.parquet"):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def norm(v):
    """A hashable, order-free form of one value."""
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        return tuple((k, norm(x)) for k, x in v.asDict().items())
    if isinstance(v, dict):
        return tuple((k, norm(x)) for k, x in v.items())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, root: str, sql: str) -> None:
    cols, got = spark_rows(df)
    ecols, want = duck(root, sql)
    assert cols == ecols, f"columns differ: {cols} vs {ecols}"
    got_n = sorted((tuple(norm(v) for v in r) for r in got), key=repr)
    want_n = sorted((tuple(norm(v) for v in r) for r in want), key=repr)
    if got_n != want_n:
        extra = [r for r in got_n if r not in set(want_n)][:5]
        missing = [r for r in want_n if r not in set(got_n)][:5]
        raise AssertionError(
            f"{len(got_n)} rows vs {len(want_n)} expected; unexpected {extra}; missing {missing}"
        )
