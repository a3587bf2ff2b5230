"""Comparing a Spark result with an expected pandas frame, row by row."""

from __future__ import annotations

import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        return v.date()
    return v


def rows_of(df: pd.DataFrame, columns, key):
    out = {}
    for rec in df[list(columns)].to_dict("records"):
        k = tuple(_norm(rec[c]) for c in key)
        assert k not in out, f"duplicate key {k}"
        out[k] = {c: _norm(rec[c]) for c in columns}
    return out


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, key, columns=None, tol=1e-9):
    columns = list(columns or expected.columns)
    a = rows_of(actual, columns, key)
    e = rows_of(expected, columns, key)
    missing = sorted(set(e) - set(a), key=str)[:5]
    extra = sorted(set(a) - set(e), key=str)[:5]
    assert not missing and not extra, f"missing {missing} extra {extra} ({len(a)} vs {len(e)} rows)"
    for k, erow in e.items():
        arow = a[k]
        for c in columns:
            x, y = arow[c], erow[c]
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, f"{k} {c}: {x!r} != {y!r}"
                else:
                    assert abs(float(x) - float(y)) <= tol * max(1.0, abs(float(y))), f"{k} {c}: {x!r} != {y!r}"
            else:
                assert x == y, f"{k} {c}: {x!r} != {y!r}"
