"""Row comparison helpers for tests."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime
from decimal import Decimal


def norm_value(v):
    if isinstance(v, list):
        return tuple(norm_value(x) for x in v)
    if isinstance(v, float):
        if math.isinf(v) or math.isnan(v):
            return v
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime):
        # Naive values are local time (Spark), aware ones carry their zone (DuckDB).
        return round(v.timestamp(), 6)
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if hasattr(v, "item"):
        return norm_value(v.item())
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm_value(x) for x in r) for r in rows)


def assert_same_bag(got, expected, label=""):
    g, e = bag(got), bag(expected)
    extra, missing = g - e, e - g
    assert not extra and not missing, (
        f"{label}: {sum(extra.values())} extra, {sum(missing.values())} missing; "
        f"extra e.g. {list(extra)[:2]}; missing e.g. {list(missing)[:2]}")
