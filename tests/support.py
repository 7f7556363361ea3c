"""Helpers for comparing a Spark result with the same report computed by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["spot_prices", "spot_pages", "query_runs", "price_files", "price_rows", "on_demand_prices",
          "instance_types", "watchlists", "offer_index_docs", "embeddings"]


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {t} as select * from read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else "nan"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def diff(spark_df, con, sql: str, ordered: bool = False) -> str | None:
    """Describe how the Spark result differs from the SQL result, or None when they agree."""
    names, expected = duck_rows(con, sql)
    if list(spark_df.columns) != names:
        return f"columns differ: spark {spark_df.columns} vs sql {names}"
    got = spark_rows(spark_df)
    if ordered:
        if got != expected:
            for i, (a, b) in enumerate(zip(got, expected)):
                if a != b:
                    return f"first difference at row {i}: spark {a} vs sql {b} ({len(got)} vs {len(expected)} rows)"
            return f"row counts differ: spark {len(got)} vs sql {len(expected)}"
        return None
    cg, ce = Counter(got), Counter(expected)
    if cg == ce:
        return None
    extra = list((cg - ce).elements())[:3]
    missing = list((ce - cg).elements())[:3]
    return (f"spark {len(got)} rows vs sql {len(expected)} rows; only in spark: {extra}; "
            f"only in sql: {missing}")
