"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("card_ledger", "card_accounts", "card_exports")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral_value() else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when both sides hold the same rows (as multisets); else a short report."""
    cols = spark_df.columns
    got = normalise(tuple(r) for r in spark_df.collect())
    rel = con.sql(sql)
    if list(rel.columns) != cols:
        return f"columns differ: spark {cols} vs sql {list(rel.columns)}"
    want = normalise(rel.fetchall())
    if got == want:
        return None
    only_spark = list((got - want).elements())[:limit]
    only_sql = list((want - got).elements())[:limit]
    return (
        f"rows differ: spark {sum(got.values())} vs sql {sum(want.values())}\n"
        f"  only in spark: {only_spark}\n  only in sql: {only_sql}"
    )
