"""Multiset comparison of query results with a tolerance for floating point."""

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
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if v is pd.NaT:
        return None
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6)) if isinstance(v, float) else (1, str(v)) for v in row)


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        row = []
        for v in rec:
            v = _norm(v)
            if hasattr(v, "date") and callable(v.date) and not isinstance(v, str) and hasattr(v, "hour"):
                if v.hour == 0 and v.minute == 0 and v.second == 0 and v.microsecond == 0:
                    v = v.date()
            row.append(v)
        out.append(tuple(row))
    return sorted(out, key=_key)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, columns: list[str] | None = None,
                     rel: float = 1e-9, abs_tol: float = 1e-9):
    columns = columns or list(expected.columns)
    assert list(actual.columns)[:len(columns)] == columns or set(columns) <= set(actual.columns)
    a, e = rows_of(actual, columns), rows_of(expected, columns)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        for ca, ce, name in zip(ra, re_, columns):
            if isinstance(ce, float) or isinstance(ca, float):
                if ca is None or ce is None:
                    assert ca is None and ce is None, f"{name}: {ca} != {ce} in {ra} vs {re_}"
                elif math.isinf(ce) or math.isinf(ca):
                    assert ca == ce, f"{name}: {ca} != {ce}"
                else:
                    assert math.isclose(ca, ce, rel_tol=rel, abs_tol=abs_tol), f"{name}: {ca} != {ce} in {ra} vs {re_}"
            else:
                assert ca == ce, f"{name}: {ca!r} != {ce!r} in {ra} vs {re_}"
