"""Attach global statistics to every row without an unpartitioned window.

A global aggregate is exactly one row, so broadcasting it is bounded no matter how
large the input grows. The statistics come from a partial (map-side) aggregate and
are joined back on a constant key; Catalyst plans that as a broadcast nested-loop
join against the single row, which is linear in the input and keeps every task
working on its own partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_KEY = "__stats_key"


def with_row(df: DataFrame, row: DataFrame) -> DataFrame:
    """Return ``df`` with the columns of ``row``, the result of an aggregate without keys, on every row."""
    return df.withColumn(_KEY, F.lit(0)).join(F.broadcast(row.withColumn(_KEY, F.lit(0))), _KEY, "inner").drop(_KEY)


def with_global_stats(df: DataFrame, *aggs: Column) -> DataFrame:
    """Return ``df`` with the named one-row aggregates ``aggs`` added as columns."""
    return with_row(df, df.agg(*aggs))
