"""Tables kept up to date by key.

Rows are stored in partitions by a hash of their key. An upsert then rewrites only the
partitions that hold its keys, and a lookup of a few keys reads only theirs, however
large the table is. A table keeps one row per key, so its size does not follow the
number of upserts.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carestat.sources.sinks import write_partitions
from carestat.storage import stored

PART = "key_part"
PARTS = 64


def _placed(df: DataFrame, keys: list[str], parts: int) -> DataFrame:
    return df.withColumn(PART, F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int"))


def write_keyed(df: DataFrame, path: str, keys: list[str], parts: int = PARTS) -> None:
    """Write ``df`` in partitions by key; partitions already at ``path`` are replaced where ``df`` has rows."""
    write_partitions(_placed(df, keys, parts).hint("rebalance", PART), path, PART)


def read_keyed(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """All rows of the table at ``path``."""
    return spark.read.schema(schema).parquet(path).drop(PART)


def read_for(path: str, schema: T.StructType, wanted: DataFrame, keys: list[str], parts: int = PARTS) -> DataFrame:
    """The rows of the table at ``path`` in the partitions that hold keys of ``wanted``: those keys' rows and some others.

    ``wanted`` has the columns ``keys`` in the order, and of the types, that the table was written with.
    """
    touched = [r[0] for r in _placed(wanted.select(*keys), keys, parts).select(PART).distinct().collect()]
    table = wanted.sparkSession.read.schema(T.StructType([*schema, T.StructField(PART, T.IntegerType())])).parquet(path)
    return table.where(F.col(PART).isin(touched)).drop(PART)


def upsert(rows: DataFrame, path: str, keys: list[str], newest: list[str], parts: int = PARTS) -> None:
    """Merge ``rows`` into the table at ``path``, one row per key: the one that is largest by ``newest``.

    Ties go to the row with the larger other columns, so repeating an upsert, or running
    it again after a failure, changes nothing. The first upsert makes the table.
    """
    new = stored(rows)
    others = [c for c in new.columns if c not in keys and c not in newest]
    try:
        old = read_for(path, new.schema, new, keys, parts)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        old = new.limit(0)
    order = [c for c in [*newest, *others] if c not in keys] or keys
    best = old.unionByName(new).groupBy(*keys).agg(F.max(F.struct(*order)).alias("best"))
    write_keyed(best.select(*[F.col(c) if c in keys else F.col(f"best.{c}").alias(c) for c in new.columns]), path, keys, parts)
