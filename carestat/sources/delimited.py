"""Delimited text and JDBC sources, and typed table sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scan_delimited(spark: SparkSession, path: str, schema: T.StructType | str, sep: str = ",",
                   header: bool = True, multiline: bool = True) -> DataFrame:
    """CSV or TSV with a declared schema (never inferred); quoted fields may span lines.

    Read all columns as strings and coerce afterwards when the text is dirty
    (``carestat.functions.text.coerce_number``) so bad values become nulls instead
    of failing the read.
    """
    return (
        spark.read.schema(schema).option("header", str(header).lower()).option("sep", sep)
        .option("multiLine", str(multiline).lower()).option("escape", '"').option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path)
    )


def text_schema(columns: list[str]) -> T.StructType:
    """An all-text schema for a sheet whose columns are cleaned after reading."""
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def scan_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int = 8) -> DataFrame:
    """A table or ``(query) alias`` from a JDBC database, read in parallel ranges of ``partition_column``.

    Parameters of a source query become DataFrame filters on the result, which
    Spark pushes into the database's WHERE clause.
    """
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=props)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast ``df`` to ``schema``: missing columns become typed nulls, extra columns go."""
    present = set(df.columns)
    return df.select(*[
        (F.col(f"`{f.name}`").cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])


def write_typed_table(df: DataFrame, schema: T.StructType, path: str, fmt: str = "parquet") -> None:
    """Conform to a declared schema and replace the table at ``path``."""
    conform(df, schema).write.mode("overwrite").format(fmt).save(path)


def write_jdbc(df: DataFrame, schema: T.StructType, url: str, table: str, column_types: str | None = None,
               properties: dict[str, str] | None = None) -> None:
    """Conform to a declared schema and replace a database table, with explicit column types."""
    writer = conform(df, schema).write.mode("overwrite")
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=dict(properties or {}))


#: Headerless files whose quoted fields may hold quotes, backslashes and outer spaces; reads back as written.
BATCH_FORMAT = {"header": "false", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_batches(df: DataFrame, path: str, max_rows: int) -> None:
    """Write headerless CSV files of at most ``max_rows`` rows each."""
    df.write.mode("overwrite").option("maxRecordsPerFile", max_rows).options(**BATCH_FORMAT).csv(path)
