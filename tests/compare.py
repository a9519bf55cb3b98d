"""Compare query results as multisets of rows."""

from __future__ import annotations

import math
from decimal import Decimal


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        if math.isinf(v):
            return ("inf", v > 0)
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of(result) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in result), key=_key)


def assert_same_rows(actual, expected, what: str = "") -> None:
    a, b = rows_of(actual), rows_of(expected)
    if a == b:
        return
    extra = [r for r in a if r not in b][:5]
    missing = [r for r in b if r not in a][:5]
    raise AssertionError(
        f"{what}: {len(a)} rows vs {len(b)} expected\n  unexpected: {extra}\n  missing: {missing}"
    )
