"""Comparison helpers for the tests."""

from __future__ import annotations

import math


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def bag(rows) -> list:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def same_rows(a: list, b: list) -> bool:
    """Whether two results hold the same rows, numbers up to the error of summing in another order."""
    close = lambda x, y: math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) if isinstance(x, float) and isinstance(y, float) else x == y
    order = lambda rows: sorted((tuple("NaN" if isinstance(x, float) and math.isnan(x) else x if isinstance(x, float) else norm(x) for x in r) for r in rows), key=lambda r: repr([round(x, 4) if isinstance(x, float) else x for x in r]))
    return len(a) == len(b) and all(len(r) == len(s) and all(map(close, r, s)) for r, s in zip(order(a), order(b), strict=True))
