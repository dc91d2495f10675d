"""Order-insensitive comparison of a Spark result with rows from another engine."""

import datetime as dt
import decimal
import math
import re
from collections import Counter

import numpy as np
import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool | np.bool_):
        return bool(v)
    if isinstance(v, float | np.floating | int | np.integer | decimal.Decimal):
        if isinstance(v, float | np.floating) and math.isnan(v):
            return None
        return float(f"{float(v):.12g}")
    if isinstance(v, dt.datetime) and v.hour == v.minute == v.second == v.microsecond == 0:
        return v.date()
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list | tuple | np.ndarray):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(pdf: pd.DataFrame, columns):
    pdf = pdf[list(columns)]
    return Counter(tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None))


def assert_same_rows(spark_df, other, columns=None, tol: float = 1e-6):
    """Compare ``spark_df`` with ``other``: a DuckDB relation/cursor result or a pandas frame."""
    columns = list(columns or spark_df.columns)
    got = Counter(tuple(_norm(r[c]) for c in columns) for r in spark_df.collect())
    if isinstance(other, pd.DataFrame):
        want = rows_of(other, columns)
    else:
        names = [d[0] for d in other.description]
        idx = [names.index(c) for c in columns]
        want = Counter(tuple(_norm(r[i]) for i in idx) for r in other.fetchall())
    if got == want:
        return
    only_got = got - want
    only_want = want - got
    # Float tolerance: pair rows whose non-float parts agree.
    if _close(only_got, only_want, tol):
        return
    raise AssertionError(
        f"row mismatch: {sum(only_got.values())} only in Spark, {sum(only_want.values())} only in reference;\n"
        f"spark-only sample: {list(only_got)[:3]}\nreference-only sample: {list(only_want)[:3]}"
    )


def _close(a: Counter, b: Counter, tol: float) -> bool:
    if sum(a.values()) != sum(b.values()):
        return False
    left = sorted(a.elements(), key=repr)
    right = sorted(b.elements(), key=repr)

    def key(r):
        return tuple(x if not isinstance(x, float) else None for x in r)

    buckets = {}
    for r in right:
        buckets.setdefault(repr(key(r)), []).append(r)
    for r in left:
        cands = buckets.get(repr(key(r)), [])
        hit = None
        for i, c in enumerate(cands):
            if all(
                (x == y) or (isinstance(x, float) and isinstance(y, float) and abs(x - y) <= tol * max(1.0, abs(y)))
                for x, y in zip(r, c)
            ):
                hit = i
                break
        if hit is None:
            return False
        cands.pop(hit)
    return True


def grouping_keys(df) -> list[str]:
    """The grouping keys of every aggregate in the plan of ``df``."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return re.findall(r"Aggregate \[([^\]]*)\]", plan)
