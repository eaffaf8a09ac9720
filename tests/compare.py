"""Comparing a Spark result with the same query run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = (
    "shop_users",
    "shop_products",
    "shop_orders",
    "shop_order_items",
    "shop_payments",
    "upload_lines",
)


def duck_views(source_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tolist"):
        return _norm(value.tolist())
    return value


def normalized_rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql):
    return con.execute(sql).fetchall(), [d[0] for d in con.description]


def assert_same(df, con, sql):
    expected, columns = duck_rows(con, sql)
    assert df.columns == columns, (df.columns, columns)
    got = normalized_rows(spark_rows(df))
    want = normalized_rows(expected)
    assert len(got) == len(want), (len(got), len(want))
    diff = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diff, diff[:5]
