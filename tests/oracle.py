"""Compare a Spark result with a DuckDB query over the same stored tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from pathlib import Path

import duckdb

import claimflow.plans

SQL_DIR = Path(claimflow.plans.__file__).parent / "sql"
TABLES = ("claims", "keyed_claims", "reverts", "pharmacies", "landing_files")


def sql_for(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def normalize(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if isinstance(v, dict):
        return tuple(normalize(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(normalize(x) for x in v.asDict(recursive=False).values())
    return v


def coarse(v):
    if isinstance(v, float):
        return float(f"{v:.6g}")
    if isinstance(v, tuple):
        return tuple(coarse(x) for x in v)
    return v


def sort_key(row):
    return tuple((x is None, repr(coarse(x))) for x in row)


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df) -> list[tuple]:
    return [tuple(normalize(x) for x in r) for r in df.collect()]


def assert_same(df, tables_dir: str, sql: str, name: str = "") -> None:
    cols, rows = duckdb_rows(tables_dir, sql)
    assert df.columns == cols, f"{name}: columns {df.columns} != {cols}"
    got = sorted(spark_rows(df), key=sort_key)
    want = sorted((tuple(normalize(x) for x in r) for r in rows), key=sort_key)
    if len(got) != len(want) or not all(close(g, w) for g, w in zip(got, want)):
        missing = [r for r in want if not any(close(r, g) for g in got)][:5]
        extra = [r for r in got if not any(close(r, w) for w in want)][:5]
        raise AssertionError(
            f"{name}: {len(got)} rows vs {len(want)} expected; "
            f"missing e.g. {missing}; unexpected e.g. {extra}"
        )
