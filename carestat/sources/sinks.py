"""Table sinks: partition-replacing Parquet writes, CSV with header, size-limited batch files."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_partitions(df: DataFrame, path: str, partition_by: str | list[str], fmt: str = "parquet") -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only the partitions it contains.

    Dynamic partition overwrite makes a rerun after a failure idempotent: each
    partition present in ``df`` is swapped in whole at job commit, others are kept.
    """
    cols = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols)
        .format(fmt)
        .save(path)
    )


def write_table(df: DataFrame, path: str, fmt: str = "parquet", header: bool = True) -> None:
    """Replace the table at ``path`` with ``df`` (CSV gets a header row)."""
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = (writer.option("header", str(header).lower()).option("ignoreLeadingWhiteSpace", "false")
                  .option("ignoreTrailingWhiteSpace", "false"))
    writer.save(path)
