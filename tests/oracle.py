"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["watchlist", "substance_links", "lab_codebook", "weight_map", "hazard_profiles",
          "participants", "lab_readings", "lab_weights", "metal_panel"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9) if abs(v) < 1e6 else float(f"{v:.12g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "is_finite"):  # Decimal
        return _norm(float(v))
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), str(x)) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_sql(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = [c for c in rel.columns]
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def diff(spark_rows: list[tuple], sql_rows: list[tuple], limit: int = 5) -> str:
    """Empty when both are the same multiset of rows, else a short report."""
    a = sorted(spark_rows, key=_key)
    b = sorted(sql_rows, key=_key)
    if a == b:
        return ""
    from collections import Counter
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return (f"spark {len(a)} rows, sql {len(b)} rows\n only spark: {only_a}\n"
            f" only sql: {only_b}")
