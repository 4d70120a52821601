"""Row-set comparison with a tolerance for doubles."""

from __future__ import annotations

import datetime
import math


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, round(v, 4))
    if isinstance(v, (datetime.datetime, datetime.date)):
        return (2, v.isoformat())
    return (3, repr(v))


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(b)))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    return a == b


def diff_rows(left, right, key_len, tol=1e-6):
    """Compare two lists of tuples matched on their first ``key_len`` fields.

    Returns a list of human-readable differences (empty when equal).
    """
    def index(rows):
        out = {}
        for r in rows:
            out.setdefault(tuple(_key(v) for v in r[:key_len]), []).append(r)
        return out

    li, ri = index(left), index(right)
    problems = []
    for k in sorted(set(li) | set(ri)):
        a, b = li.get(k, []), ri.get(k, [])
        if len(a) != len(b):
            problems.append(f"key {k}: {len(a)} vs {len(b)} rows: {a[:1]} / {b[:1]}")
            continue
        a = sorted(a, key=lambda r: tuple(_key(v) for v in r))
        b = sorted(b, key=lambda r: tuple(_key(v) for v in r))
        for x, y in zip(a, b):
            if len(x) != len(y) or not all(_close(p, q, tol) for p, q in zip(x, y)):
                problems.append(f"key {k}: {x} != {y}")
        if len(problems) > 20:
            break
    return problems
