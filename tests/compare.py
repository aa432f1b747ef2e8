"""Compare a Spark result with expected rows as multisets, doubles within a tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math

REL_TOL = 1e-9
ABS_TOL = 1e-9


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        elif isinstance(v, (dt.date, dt.datetime)):
            out.append((2, v.isoformat()))
        else:
            out.append((3, str(v)))
    return out


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=REL_TOL, abs_tol=ABS_TOL)
    return a == b


def assert_same_rows(actual_rows, expected_rows, columns=None, loose=frozenset()):
    """Both sides as lists of tuples; order ignored, repeats counted.

    Columns whose positions are in ``loose`` may differ by one cent (rounding ties).
    """
    a = sorted((tuple(_norm(v) for v in r) for r in actual_rows), key=_sort_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected_rows), key=_sort_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} != {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y), f"row {i}: widths differ"
        for j, (u, v) in enumerate(zip(x, y)):
            col = columns[j] if columns else j
            ok = _same(u, v) or (
                j in loose and u is not None and v is not None and abs(u - v) <= 0.01 + 1e-9
            )
            assert ok, f"row {i} column {col}: {u!r} != {v!r}\n  actual {x}\n  expected {y}"
