"""Result comparison helpers for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb

INPUT_TABLES = ("flight_records", "landing_files", "load_ledger", "airport_directory", "airport_zones")


def _norm(v):
    if isinstance(v, Decimal):
        return Decimal(v).quantize(Decimal("0.01")) if v == v else v
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def duckdb_rows(base_dir: str, sql: str, columns: list[str]) -> list:
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    cols = ", ".join(f'"{c}"' for c in columns)
    return con.execute(f"SELECT {cols} FROM ({sql}) q").fetchall()


def spark_rows(df) -> list:
    return [tuple(r) for r in df.collect()]


def diff(a: list, b: list, limit: int = 5) -> str:
    sa, sb = normalise(a), normalise(b)
    only_a = [r for r in sa if r not in set(sb)][:limit]
    only_b = [r for r in sb if r not in set(sa)][:limit]
    return f"{len(sa)} vs {len(sb)} rows; only spark: {only_a}; only oracle: {only_b}"
