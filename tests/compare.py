"""Comparing a Spark result with an expected table as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v))
                 for v in row)


def rows_of(records, columns):
    return sorted([tuple(_norm(r[c]) for c in columns) for r in records], key=_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9,
                     label: str = "") -> None:
    assert len(actual) == len(expected), f"{label}: {len(actual)} rows, expected {len(expected)}"
    for i, (a, e) in enumerate(zip(actual, expected)):
        for j, (x, y) in enumerate(zip(a, e)):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None or x is y, f"{label} row {i} col {j}: {a} != {e}"
                if x is not None:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), \
                        f"{label} row {i} col {j}: {a} != {e}"
            else:
                assert x == y, f"{label} row {i} col {j}: {a} != {e}"
