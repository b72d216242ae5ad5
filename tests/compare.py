"""Comparison of a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import decimal
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v.to_integral_value() else format(v.normalize(), "f")
    if isinstance(v, (pd.Timestamp,)):
        ts = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        if ts == ts.normalize() and not v.tzinfo:
            return ts.date().isoformat()
        return ts.isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, (bool,)):
        return bool(v)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(x, (list, tuple)) and pd.isna(x)) else x) for x in rec))
    return out


def _key(row):
    return tuple((0, "") if x is None else (1, str(round(x, 6)) if isinstance(x, float) else str(x)) for x in row)


def mismatches(spark_rows: list[tuple], sql_rows: list[tuple], rel: float = 1e-9, abs_: float = 1e-12) -> list:
    """Rows that differ after sorting both sides; floats compare with a tolerance."""
    a = sorted(spark_rows, key=_key)
    b = sorted(sql_rows, key=_key)
    bad = []
    if len(a) != len(b):
        return [("row count", len(a), len(b))]
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    if u is not v:
                        bad.append((x, y))
                        break
                elif not math.isclose(float(u), float(v), rel_tol=rel, abs_tol=abs_):
                    bad.append((x, y))
                    break
            elif _norm_num(u) != _norm_num(v):
                bad.append((x, y))
                break
    return bad


def _norm_num(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, int):
        return str(v)
    return str(v)


def compare(spark_df, con, sql: str) -> list:
    """Mismatching rows between a Spark DataFrame and a DuckDB statement (same column names)."""
    cols = spark_df.columns
    got = rows_of(spark_df.toPandas(), cols)
    exp_df = con.execute(sql).df()
    exp = rows_of(exp_df, cols)
    return mismatches(got, exp)
