"""Order-insensitive comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from salesstar.sources.schemas import SOURCE_SCHEMAS


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for table in SOURCE_SCHEMAS:
        path = os.path.join(folder, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, decimal.Decimal):
        return (2, str(v.normalize()) if v != 0 else "0")
    if isinstance(v, float):
        if math.isnan(v):
            return (3, "nan")
        return (2, f"{v:.9g}")
    if isinstance(v, int):
        return (2, str(decimal.Decimal(v).normalize()) if v != 0 else "0")
    if isinstance(v, dt.datetime):
        return (4, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (4, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (5, tuple(_norm(x) for x in v))
    return (6, str(v))


def normalise(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in row) for row in rows)


def assert_same(spark_df, folder: str, sql: str, float_cols: tuple[str, ...] = ()) -> None:
    cols, expected = duckdb_rows(folder, sql)
    actual = [tuple(r[c] for c in cols) for r in spark_df.select(*cols).collect()]
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a, e = normalise(actual), normalise(expected)
    if a != e:
        diffs = [(x, y) for x, y in zip(a, e) if x != y][:5]
        raise AssertionError(f"rows differ, first: {diffs}")
