"""Compare a DataFrame with DuckDB SQL run over the Parquet tables of a folder."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb


def normalise(v, digits: int = 6):
    if v is None or isinstance(v, (bool, str)):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = float(f"{v:.{digits + 3}g}") if abs(v) >= 1e6 else round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x, digits) for x in v)
    return v


def duckdb_result(sql: str, data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for p in Path(data_dir).glob("*.parquet"):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def assert_matches_sql(df, sql: str, data_dir: str) -> None:
    cols, rows = duckdb_result(sql, data_dir)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = Counter(tuple(normalise(x) for x in r) for r in df.collect())
    exp = Counter(tuple(normalise(x) for x in r) for r in rows)
    assert sum(got.values()) == sum(exp.values())
    assert got == exp, (list((got - exp).elements())[:3], list((exp - got).elements())[:3])
