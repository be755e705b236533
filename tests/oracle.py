"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as _dt
import math
import os

import duckdb


def duck_rows(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(source_dir):
        if f.endswith(".parquet"):
            con.execute(
                f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{source_dir}/{f}')"
            )
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())  # as Spark returns a struct
    return v


def _key(row):
    """Floats are rounded first, as they may differ in the last digits; rows alike so far are told apart in full."""
    rounded = tuple((x is None, str(type(x)), f"{x:.4g}" if isinstance(x, float) else str(x)) for x in row)
    return rounded, tuple(map(str, row))


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df) -> list[tuple]:
    import datetime

    out = []
    for r in df.collect():
        vals = []
        for v in r:
            if isinstance(v, datetime.datetime) and v.tzinfo is None:
                # Spark returns instants as naive local times of the Python process
                v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
            vals.append(v)
        out.append(tuple(vals))
    return out


def assert_matches(df, sql: str, source_dir: str, check_names: bool = True) -> int:
    names, expected = duck_rows(sql, source_dir)
    if check_names:
        assert df.columns == names, f"columns {df.columns} != {names}"
    got = normalised(spark_rows(df))
    want = normalised(expected)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert _same(g, w), f"row {g} != expected {w}"
    return len(got)
