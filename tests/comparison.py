"""Helpers comparing a Spark result with rows from DuckDB as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

TABLES = ("category", "stores", "products", "store_sales", "warranty")


def normalise(value):
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, list):
        return tuple(map(normalise, value))
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, float):
        return float(f"{value:.11g}")  # sums of doubles may differ in their last digits
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return int(value)
    return value


def spark_rows(df) -> Counter:
    return Counter(tuple(normalise(v) for v in row) for row in df.collect())


def duckdb_rows(folder: str, sql: str, columns: list[str]) -> Counter:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    names = rel.columns
    missing = [c for c in columns if c not in names]
    assert not missing, f"oracle lacks columns {missing}"
    order = [names.index(c) for c in columns]
    return Counter(tuple(normalise(row[i]) for i in order) for row in rel.fetchall())


def diff(left: Counter, right: Counter, limit: int = 5) -> str:
    only_left = list((left - right).elements())[:limit]
    only_right = list((right - left).elements())[:limit]
    return f"only in spark: {only_left}\nonly in sql: {only_right}"
