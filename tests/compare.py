"""Comparing a Spark result with a DuckDB result as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

RAW_TABLES = ["plays", "schedule_snapshots", "team_seasons", "player_weeks", "players", "rosters", "ingest_runs",
              "source_files", "table_stats", "project_files", "weather", "injury_reports", "player_id_map"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    return con


def norm(v, digits: int = 6):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        vals = list(v.values())
        if all(isinstance(k, str) for k in v) and v and _is_struct_like(v):
            return tuple(norm(x, digits) for x in vals)
        return tuple(sorted((str(k), norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits) + 0.0
    if isinstance(v, (dt.datetime, dt.date, dt.time)):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    return v


_STRUCT_KEYS: set = set()


def _is_struct_like(d: dict) -> bool:
    return not any(k in _STRUCT_KEYS for k in d)


def spark_rows(df, map_cols=()):
    out = []
    for r in df.collect():
        vals = []
        for name, x in zip(df.columns, r):
            vals.append(_map_norm(x) if name in map_cols else norm(x))
        out.append(tuple(vals))
    return out


def duck_rows(con, sql, map_cols=()):
    rel = con.sql(sql)
    cols = rel.columns
    out = []
    for r in rel.fetchall():
        vals = []
        for name, x in zip(cols, r):
            vals.append(_map_norm(x) if name in map_cols else norm(x))
        out.append(tuple(vals))
    return cols, out


def _map_norm(m):
    if m is None:
        return None
    if isinstance(m, dict):
        return tuple(sorted((str(k), norm(v)) for k, v in m.items()))
    return tuple(sorted((str(k), norm(v)) for k, v in m))


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_same(spark_df, con, sql, map_cols=(), check_names=True):
    cols, expected = duck_rows(con, sql, map_cols)
    if check_names:
        assert list(spark_df.columns) == list(cols), f"columns differ: {spark_df.columns} vs {cols}"
    got = spark_rows(spark_df, map_cols)
    got_sorted, exp_sorted = sorted(got, key=_key), sorted(expected, key=_key)
    if got_sorted != exp_sorted:
        missing = [r for r in exp_sorted if r not in got_sorted][:5]
        extra = [r for r in got_sorted if r not in exp_sorted][:5]
        raise AssertionError(f"rows differ: got {len(got)}, expected {len(expected)}\n"
                             f"missing: {missing}\nextra: {extra}")
