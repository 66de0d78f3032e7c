"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math

import pandas as pd


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x, digits) for x in v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if hasattr(v, "tzinfo") and v.tzinfo is not None and hasattr(v, "astimezone"):
        import datetime as dt
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows_of(records, columns, digits):
    out = []
    for r in records:
        out.append(tuple(_norm(r[c], digits) for c in columns))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same(spark_df, duck_con, sql: str, digits: int = 6):
    columns = spark_df.columns
    got = rows_of([row.asDict() for row in spark_df.collect()], columns, digits)
    rel = duck_con.execute(sql)
    names = [d[0] for d in rel.description]
    assert names == columns, f"columns differ: {names} vs {columns}"
    want = rows_of([dict(zip(names, r)) for r in rel.fetchall()], columns, digits)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs duckdb {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference:\n spark  {g}\n duckdb {w}"
