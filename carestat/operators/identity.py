"""Exact identity of child records: integer codes and duplicate flags on (names, birth date)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestat.operators.ranking import dense_rank


def identity_key(first: str = "firstName", middle: str = "middleName", last: str = "lastName",
                 birth: str = "birthdate") -> Column:
    """Lower-cased names (spaces kept) and birth date as one struct; null fields compare equal."""
    return F.struct(
        F.lower(F.col(f"`{first}`")).alias("first"), F.lower(F.col(f"`{middle}`")).alias("middle"),
        F.lower(F.col(f"`{last}`")).alias("last"), F.col(f"`{birth}`").alias("birth"),
    )


def identity_codes(children: DataFrame, id_col: str = "id") -> DataFrame:
    """``child_id`` and ``identity_code``: the 0-based rank of the record's key among distinct keys.

    Keys are ordered field by field, ascending, nulls first, text by code point.
    """
    keyed = children.select(F.col(id_col).alias("child_id"), identity_key().alias("key"))
    codes = dense_rank(keyed.select("key").distinct(), ["key"], out="identity_code")
    return keyed.join(codes, "key").select("child_id", "identity_code")


def exact_duplicate_flag(children: DataFrame, id_col: str = "id") -> DataFrame:
    """``child_id``, ``is_duplicate`` (key occurs in 2+ rows, on every such row) and ``copies``.

    Copies are counted with a partial aggregate per key, then joined back; a very
    common key is split across tasks by adaptive skew-join handling.
    """
    keyed = children.select(F.col(id_col).alias("child_id"), identity_key().alias("key"))
    counts = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("copies"))
    return keyed.join(counts, "key").select("child_id", (F.col("copies") > 1).alias("is_duplicate"), "copies")
