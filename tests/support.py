"""Result comparison for tests: Spark rows against DuckDB rows."""

from __future__ import annotations

import datetime as dt
import math


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, f"{round(v, 4):+.4f}")
    if isinstance(v, (dt.date, dt.datetime)):
        return (1, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (1, repr(list(v)))
    return (1, repr(v))


def _same(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_same(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_rows_equal(got, want, ordered: bool = False, rel: float = 1e-9, abs_: float = 1e-6) -> None:
    """Compare two row lists as multisets (or in order), floats with tolerance."""
    got = [tuple(r) for r in got]
    want = [tuple(r) for r in want]
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    if not ordered:
        got = sorted(got, key=lambda r: [_key(v) for v in r])
        want = sorted(want, key=lambda r: [_key(v) for v in r])
    for i, (g, w) in enumerate(zip(got, want)):
        assert len(g) == len(w), f"row {i}: widths differ"
        assert all(_same(a, b, rel, abs_) for a, b in zip(g, w)), f"row {i} differs:\n got  {g}\n want {w}"
