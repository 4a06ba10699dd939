"""Helpers shared by the tests: data folders, DuckDB reference runs, row comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["invoice_lines", "line_feed", "invoice_csv"]


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1``, ``odd``) under TEST_DATA_DIR."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Runs reference SQL in DuckDB over views named after the tables of ``folder``."""
    con = duckdb.connect()
    for table in TABLES:
        path = os.path.join(folder, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return float(f"{value:.{digits}g}")
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value.to_integral() else value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, digits)) for k, v in value.items()))
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, str(type(v).__name__), v if v is not None else 0) for v in row)


def normalise(rows, digits: int = 9) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in row) for row in rows]
    return sorted(out, key=_key)


def assert_same_rows(spark_df, sql: str, folder: str, digits: int = 9, check_columns: bool = True) -> None:
    """The Spark result and the reference SQL hold the same multiset of rows."""
    cols, expected = duck_rows(sql, folder)
    actual = [tuple(r) for r in spark_df.collect()]
    if check_columns:
        assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    a, e = normalise(actual, digits), normalise(expected, digits)
    assert len(a) == len(e), f"{len(a)} rows from Spark, {len(e)} from the reference SQL"
    if a != e:
        first = next(i for i, (x, y) in enumerate(zip(a, e)) if x != y)
        raise AssertionError(f"row {first} differs: spark={a[first]} reference={e[first]}")
