"""Comparison helpers shared by the tests: DuckDB views and row normalization."""

from __future__ import annotations

import os

import duckdb


def duck(location: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``location``."""
    con = duckdb.connect()
    for name in sorted(os.listdir(location)):
        if name.endswith(".parquet"):
            table = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{location}/{name}')")
    return con


def normalize(value, digits: int = 6):
    import datetime
    import decimal

    if value is None:
        return None
    if isinstance(value, float):
        if value != value:
            return "nan"
        return float(f"{value:.{digits}g}")
    if isinstance(value, decimal.Decimal):
        return float(f"{float(value):.{digits}g}")
    if isinstance(value, (datetime.datetime, datetime.date)):
        return value.isoformat()[:10]
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, digits) for v in value)
    return value


def rows_of_spark(df) -> list[tuple]:
    return [tuple(normalize(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(normalize(v) for v in r) for r in cur.fetchall()]


def sort_key(row):
    return tuple((v is None, str(type(v)), v if not isinstance(v, bytes) else v.hex()) for v in row)
