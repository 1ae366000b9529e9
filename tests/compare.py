"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["readings", "athletes", "topic_messages", "offset_commits", "events"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _canon_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        try:
            ts = pd.Timestamp(v)
            if ts.tzinfo is not None:
                ts = ts.tz_convert("UTC").tz_localize(None)
            return ts.isoformat()
        except (ValueError, TypeError):
            return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "item"):
        return _canon_value(v.item())
    if isinstance(v, dict):
        return tuple(sorted((k, _canon_value(x)) for k, x in v.items()))
    return v


def canonical_rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    pdf = pdf[columns]
    rows = [tuple(_canon_value(v) for v in row) for row in pdf.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def mismatches(spark_df, con, sql: str, float_tol: float = 1e-6) -> list[str]:
    """Differences between the Spark result and the SQL result as a multiset of rows."""
    integral = [f.name for f in spark_df.schema.fields if f.dataType.typeName() in ("integer", "long", "short", "byte")]
    left = spark_df.toPandas()
    for c in integral:
        # Integer columns with nulls arrive as floats with NaN.
        left[c] = left[c].astype(object).where(left[c].notna(), None)
    right = con.sql(sql).df()
    cols = list(left.columns)
    missing = [c for c in cols if c not in right.columns]
    if missing:
        return [f"columns missing in SQL result: {missing}"]
    a, b = canonical_rows(left, cols), canonical_rows(right, cols)
    problems = []
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} sql {len(b)}")
    for x, y in zip(a, b):
        if not _close(x, y, float_tol):
            problems.append(f"spark {x} != sql {y}")
            if len(problems) > 5:
                break
    return problems


def _close(x: tuple, y: tuple, tol: float) -> bool:
    for u, v in zip(x, y):
        if isinstance(u, float) and isinstance(v, float):
            if abs(u - v) > tol * max(1.0, abs(u), abs(v)):
                return False
        elif u != v:
            return False
    return True
