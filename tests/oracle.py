"""Compare a Spark result with DuckDB running reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(sql: str, table_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(table_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0)
                 for x in row)


def rows_of(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(spark_df, sql: str, table_dir: str, approx_cols: tuple[str, ...] = ()):
    s_cols, s_rows = rows_of(spark_df)
    d_cols, d_rows = duck(sql, table_dir)
    assert s_cols == d_cols, (s_cols, d_cols)
    s = sorted((tuple(norm(v) for v in r) for r in s_rows), key=_key)
    d = sorted((tuple(norm(v) for v in r) for r in d_rows), key=_key)
    assert len(s) == len(d), (len(s), len(d))
    for a, b in zip(s, d):
        assert a == b, (a, b)
