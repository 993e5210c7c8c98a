"""Comparing a Spark result with rows from DuckDB, ignoring row order."""

from __future__ import annotations

import datetime
import math


def _norm(v, digits=6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0 or abs(v) < 1e-9:
            return 0.0
        return float(f"{round(v, digits):.9g}")
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def same_rows(spark_rows, duck_rows, digits=6) -> bool:
    a = sorted((tuple(_norm(v, digits) for v in r) for r in spark_rows), key=repr)
    b = sorted((tuple(_norm(v, digits) for v in r) for r in duck_rows), key=repr)
    return a == b


def diff(spark_rows, duck_rows, digits=6, limit=5):
    a = {tuple(_norm(v, digits) for v in r) for r in spark_rows}
    b = {tuple(_norm(v, digits) for v in r) for r in duck_rows}
    return sorted(a - b, key=repr)[:limit], sorted(b - a, key=repr)[:limit], len(spark_rows), len(duck_rows)
