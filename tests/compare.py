"""Row comparison with floating-point tolerance, for engine-to-engine checks."""

from __future__ import annotations

import datetime as dt
import math

REL_TOL = 1e-9
ABS_TOL = 1e-9


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, f"{round(v, 6):.6f}")
    return (3, repr(v))


def same_value(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=REL_TOL, abs_tol=ABS_TOL)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y) for x, y in zip(a, b))
    return a == b


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def assert_same_rows(actual, expected, *, ordered: bool = False) -> None:
    """Equal as multisets (or as sequences), floats within a tight tolerance."""
    got = normalise(actual)
    want = normalise(expected)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if not ordered:
        got = sorted(got, key=lambda r: tuple(_key(v) for v in r))
        want = sorted(want, key=lambda r: tuple(_key(v) for v in r))
    for i, (g, w) in enumerate(zip(got, want)):
        assert len(g) == len(w) and all(same_value(x, y) for x, y in zip(g, w)), (
            f"row {i}: {g!r} != {w!r}"
        )
