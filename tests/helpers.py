"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("geography", "indicators", "time_periods", "facts_legacy", "export_lines",
          "commuter_lines", "wage_sheets", "api_responses", "load_log", "user_questions")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return round(float(v), 4)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 4)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x) if not isinstance(x, tuple) else (False, "t", str(x)) for x in row)


def same_rows(spark_rows: list[tuple], sql_rows: list[tuple]) -> tuple[bool, str]:
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in sql_rows), key=_key)
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} sql {len(b)}"
    for x, y in zip(a, b):
        if x != y:
            for u, v in zip(x, y):
                if isinstance(u, float) and isinstance(v, float) and abs(u - v) <= 1e-6 * max(1.0, abs(u), abs(v)):
                    continue
                if u != v:
                    return False, f"first difference: spark {x} sql {y}"
    return True, ""
