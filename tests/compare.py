"""Row-set comparison with float tolerance, shared by the tests."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):  # numpy scalars
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def diff_rows(got, want, limit: int = 5) -> list[str]:
    """Empty when both row sets agree; otherwise a few mismatching pairs."""
    g, w = normalized(got), normalized(want)
    if len(g) != len(w):
        return [f"row count {len(g)} != {len(w)}"] + [f"got {x}" for x in g[:limit]] + [f"want {x}" for x in w[:limit]]
    bad = [f"got {x}\nwant {y}" for x, y in zip(g, w) if not close(x, y)]
    return bad[:limit]
