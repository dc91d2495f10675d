"""Intermediate tables that cut lineage and outlive the executors that wrote them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from carestat.session import require_checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """``df``, written as Parquet under the session's shared checkpoint folder and read again.

    Used where a job reads an expensive result more than once or iterates on it: a
    lost executor then costs one task, not the whole lineage, and Spark knows the
    table's real size when it chooses joins. The folder's owner expires old runs.
    """
    spark = df.sparkSession
    path = f"{require_checkpoint_dir(spark).rstrip('/')}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
