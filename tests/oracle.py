"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb
import pandas as pd

from paddock.plans.common import load_sql


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(Path(tables_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).tz_localize(None).isoformat() if pd.Timestamp(v).tzinfo else pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    if v is pd.NA or v is pd.NaT:
        return None
    return v


def rows(records, columns, digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(r[c], digits) for c in columns) for r in records]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def spark_rows(df, digits: int = 6):
    columns = df.columns
    return columns, rows([r.asDict() for r in df.collect()], columns, digits)


def duck_rows(tables_dir: str, sql: str, columns, digits: int = 6):
    res = duck(tables_dir).execute(sql)
    names = [d[0] for d in res.description]
    records = [dict(zip(names, r)) for r in res.fetchall()]
    return rows(records, columns, digits)


def assert_matches_sql(df, tables_dir: str, sql: str, label: str, digits: int = 6) -> None:
    columns, got = spark_rows(df, digits)
    want = duck_rows(tables_dir, sql, columns, digits)
    assert len(got) == len(want), f"{label}: {len(got)} rows from Spark, {len(want)} from the reference SQL"
    for g, w in zip(got, want):
        assert g == w, f"{label}: first difference\n spark {g}\n  want {w}"


def assert_matches(df, tables_dir: str, sql_name: str, digits: int = 6) -> None:
    assert_matches_sql(df, tables_dir, load_sql(sql_name), sql_name, digits)
