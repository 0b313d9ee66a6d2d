"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return int(v)
    try:
        import numpy as np

        if isinstance(v, np.generic):
            return _norm(v.item())
    except ImportError:
        pass
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.execute(f"SELECT {', '.join(columns)} FROM ({sql})")
    return [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def _coarse(x):
    if isinstance(x, float):
        return round(x, 3)
    if isinstance(x, tuple):
        return tuple(_coarse(y) for y in x)
    return x


def _key(row):
    return tuple((x is None, repr(_coarse(x))) for x in row)


def _close(x, y) -> bool:
    if isinstance(x, float) or isinstance(y, float):
        return x is not None and y is not None and math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y))
    return x == y


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    """Empty when the two row sets are equal (floats within 1e-9), else a description."""
    a = sorted(spark_rows, key=_key)
    b = sorted(duck_rows, key=_key)
    if len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)):
        return ""
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return f"rows {len(a)} vs {len(b)}; only spark: {only_a}; only duckdb: {only_b}"
