"""Multiset comparison of Spark results with DuckDB expected-result SQL."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["races", "stages", "riders", "stage_results", "delivery_sources", "prize_schedule", "raw_placings", "cells",
          "team_sizes", "category_aliases"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    if isinstance(v, list):
        return ",".join(map(str, v))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of_spark(df) -> tuple[list[str], Counter]:
    cols = df.columns
    return cols, Counter(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_duck(con, sql: str, cols: list[str]) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in cols]
    return Counter(tuple(_norm(r[i]) for i in idx) for r in rel.fetchall())


def assert_same(df, con, sql: str):
    cols, got = rows_of_spark(df)
    want = rows_of_duck(con, sql, cols)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}"
    )
