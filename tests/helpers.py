"""Comparison helpers for tests."""

import datetime as dt
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, (pd.Timestamp, dt.date, dt.datetime)):
        return str(pd.Timestamp(v))
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(pdf: pd.DataFrame, cols) -> list[tuple]:
    out = []
    for rec in pdf[list(cols)].itertuples(index=False):
        out.append(tuple(_norm(None if (not isinstance(x, (list, dict)) and pd.isna(x)) else x) for x in rec))
    return out


def same_multiset(a: list[tuple], b: list[tuple]) -> bool:
    def key(r):
        return tuple((x is None, str(x)) for x in r)

    return sorted(a, key=key) == sorted(b, key=key)
