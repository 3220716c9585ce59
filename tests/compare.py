"""Multiset comparison of a Spark result with rows from another engine."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalized(rows, digits: int = 9) -> list:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def diff(spark_rows, other_rows, digits: int = 9, show: int = 5) -> str:
    """Empty when both are the same multiset; else a short description of the differences."""
    a, b = normalized(spark_rows, digits), normalized(other_rows, digits)
    if a == b:
        return ""
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:show]
    only_b = list((cb - ca).elements())[:show]
    return f"rows {len(a)} vs {len(b)}; only in spark: {only_a}; only in reference: {only_b}"
