"""Comparable forms of result rows."""

from __future__ import annotations

import math
from collections import Counter


def norm(value):
    """Comparable form of a cell: NaN equals NaN, floats rounded to 9 significant digits."""
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return float(f"{value:.9g}") if value != 0 else 0.0
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


def bag(rows, columns=None) -> Counter:
    """Multiset of rows (Spark Rows or dicts) as tuples of normalised cells."""
    out = Counter()
    for r in rows:
        if isinstance(r, dict) or columns:
            d = r if isinstance(r, dict) else r.asDict()
            out[tuple(norm(d[c]) for c in (columns or list(d.keys())))] += 1
        else:
            out[tuple(norm(v) for v in r)] += 1
    return out


def fetch_rows(spark, folder: str):
    """The feed fetches of a folder as plain dicts (for the Python model)."""
    df = spark.read.parquet(f"{folder}/feed_documents.parquet")
    return [r.asDict() for r in df.collect()]
