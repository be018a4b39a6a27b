"""Helpers of the tests: table folders and comparable rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables(scale: str) -> str:
    """Folder of the Parquet tables at one scale, e.g. 'sf0.01'."""
    return os.path.join(data_root(), scale)


def normalise(value, digits: int = 9):
    """A comparable form of a result value (floats rounded, rows as tuples)."""
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, digits)
    if isinstance(value, decimal.Decimal):
        return round(float(value), digits)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v, digits)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(normalise(v, digits) for v in value)
    if isinstance(value, (dt.datetime, dt.date)):
        return value
    return value


def sort_key(row):
    return tuple((v is None, repr(v)) for v in row)


def rows_of(records, digits: int = 9):
    return sorted((normalise(tuple(r), digits) for r in records), key=sort_key)


def duckdb_rows(folder: str, sql: str, digits: int = 9):
    import duckdb

    con = duckdb.connect()
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            view = name[: -len(".parquet")]
            path = os.path.join(folder, name)
            con.execute(f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, rows_of(cur.fetchall(), digits)
