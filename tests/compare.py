"""Order-insensitive comparison of a Spark result with an expected result."""

from __future__ import annotations

import math

import numpy as np


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) and False else v
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat() if not hasattr(v, "to_pydatetime") else v.to_pydatetime().isoformat()
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    if isinstance(v, np.bool_):
        return bool(v)
    return v


def _sort_key(row):
    return tuple((x is None, repr(round(x, 6)) if isinstance(x, float) else repr(x)) for x in row)


def _equal(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_equal(x, y, rel) for x, y in zip(a, b))
    return a == b


def spark_rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql):
    res = con.execute(sql)
    return [tuple(_norm(v) for v in r) for r in res.fetchall()], [d[0] for d in res.description]


def assert_same_rows(actual, expected, rel=1e-9):
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a = sorted(actual, key=_sort_key)
    b = sorted(expected, key=_sort_key)
    for i, (x, y) in enumerate(zip(a, b)):
        assert len(x) == len(y), f"width {len(x)} != {len(y)}"
        assert all(_equal(p, q, rel) for p, q in zip(x, y)), f"row {i}: {x} != {y}"
