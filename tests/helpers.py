"""Comparison helpers for query results."""

from __future__ import annotations

import datetime
import decimal
import math


def normalize(value):
    """A comparable form: decimals to float, lists and rows to tuples, NaN to None."""
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    return value


def _sort_key(row):
    return repr(tuple(round(v, 3) if isinstance(v, float) else v for v in row))


def rows_of(rows) -> list[tuple]:
    """Rows in a canonical order (floats rounded only for ordering)."""
    return sorted((tuple(normalize(v) for v in r) for r in rows), key=_sort_key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(actual, expected) -> bool:
    """Whether two row collections are equal as multisets, floats within a tiny tolerance."""
    left, right = rows_of(actual), rows_of(expected)
    return len(left) == len(right) and all(_close(a, b) for a, b in zip(left, right))
