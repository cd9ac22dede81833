"""Row comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def normalize(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return ("ts", int(value.timestamp() * 1_000_000))
    if isinstance(value, decimal.Decimal):
        return ("num", value.normalize() if value == value else value)
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("num", round(value, 9))
    if isinstance(value, int) and not isinstance(value, bool):
        return ("num", decimal.Decimal(value))
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v)) for k, v in value.items()))
    return value


def rows_of(df, columns=None) -> list[tuple]:
    columns = columns or df.columns
    return [tuple(normalize(r[c]) for c in columns) for r in df.select(*columns).collect()]


def duck_rows(folder: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(f"SELECT {', '.join(columns)} FROM ({sql}) q")
    return [tuple(normalize(v) for v in row) for row in rel.fetchall()]


def same_rows(left: list[tuple], right: list[tuple]) -> bool:
    return sorted(left, key=repr) == sorted(right, key=repr)


def assert_same_rows(left: list[tuple], right: list[tuple]) -> None:
    ls, rs = sorted(left, key=repr), sorted(right, key=repr)
    if ls != rs:
        only_left = [r for r in ls if r not in rs][:5]
        only_right = [r for r in rs if r not in ls][:5]
        raise AssertionError(
            f"{len(ls)} vs {len(rs)} rows; only in first: {only_left}; only in second: {only_right}")
