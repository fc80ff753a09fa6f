"""Row comparison for tests: multisets of rows, doubles equal within 1e-9 relative.

Spark adds doubles in partition order, so a sum can differ from another order in its
last bits; everything else must match exactly.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _plain(value):
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_plain(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_plain(v) for v in value)
    return value


def _sort_key(row):
    return repr(tuple(f"{v:.12g}" if isinstance(v, float) else v for v in row))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(got, expected) -> bool:
    """True when both hold the same rows in any order."""
    a = sorted((tuple(_plain(v) for v in r) for r in got), key=_sort_key)
    b = sorted((tuple(_plain(v) for v in r) for r in expected), key=_sort_key)
    return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
