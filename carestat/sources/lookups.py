"""Stored answers of lookup services: JSON objects keyed by address or coordinate, and
array-of-arrays survey responses.

A stored lookup file is one JSON object ``{key: record, ...}``; each file is read
whole by one task (``wholetext``), and a folder of such files is read in parallel,
then exploded into ``(key, record)`` rows. Large lookups should be kept as many
files, or as JSON lines, which :func:`read_json_lines` reads row-parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

GEOCODER_RESPONSE = T.StructType([
    T.StructField("result", T.StructType([
        T.StructField("addressMatches", T.ArrayType(T.StructType([
            T.StructField("matchedAddress", T.StringType()),
            T.StructField("coordinates", T.StructType([T.StructField("x", T.DoubleType()),
                                                        T.StructField("y", T.DoubleType())])),
            T.StructField("addressComponents", T.StructType([T.StructField("city", T.StringType())])),
        ]))),
    ])),
])


def read_json_lookup(spark: SparkSession, path: str, record_schema: T.DataType) -> DataFrame:
    """``(key, record)`` rows from JSON object files ``{key: record}``."""
    text = spark.read.option("wholetext", "true").text(path)
    parsed = text.select(F.from_json("value", T.MapType(T.StringType(), record_schema)).alias("m"))
    return parsed.select(F.explode("m").alias("key", "record"))


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of JSON-lines files with a declared schema."""
    return spark.read.schema(schema).json(path)


def geocode_match_fields(response: str = "response") -> list:
    """Latitude, longitude and city of the first address match of a geocoder JSON answer, or nulls."""
    parsed = F.from_json(F.col(response), GEOCODER_RESPONSE)
    first = F.try_element_at(parsed["result"]["addressMatches"], F.lit(1))
    return [first["coordinates"]["y"].alias("lat"), first["coordinates"]["x"].alias("lon"),
            first["addressComponents"]["city"].alias("city")]


def census_responses(responses: DataFrame, names: DataFrame, code_pattern: str = r"^[A-Z][0-9]+[A-Z]?_[0-9]+[A-Z]*$"
                     ) -> DataFrame:
    """Long ``(geo_id, geo_name, code, name, value)`` rows from array-of-arrays answers, one per geography and code.

    ``responses`` has ``answer_id``, ``answered_at`` and ``response``, whose first inner
    array is the header. Columns whose header matches ``code_pattern`` are survey codes;
    ``NAME`` is the geography's name, and the remaining ids (state, county, ...) are joined
    to one. A code asked repeatedly keeps its newest value. ``names`` maps ``code`` to ``name``.
    """
    rows = responses.select("answer_id", "answered_at", F.col("response")[0].alias("header"),
                            F.explode(F.slice("response", 2, F.greatest(F.size("response"), F.lit(1)))).alias("row"))
    cells = F.arrays_zip(F.col("header").alias("h"), F.col("row").alias("v"))
    long = rows.select(
        "answer_id", "answered_at",
        F.array_join(F.transform(F.filter(cells, lambda c: ~c["h"].rlike(code_pattern) & (c["h"] != "NAME")),
                                 lambda c: c["v"]), "").alias("geo_id"),
        F.try_element_at(F.filter(cells, lambda c: c["h"] == "NAME"), F.lit(1))["v"].alias("geo_name"),
        F.explode(F.filter(cells, lambda c: c["h"].rlike(code_pattern))).alias("cell"))
    newest = long.groupBy("geo_id", F.col("cell.h").alias("code")).agg(
        F.max_by(F.struct("geo_name", F.col("cell.v").try_cast("double").alias("value")),
                 F.struct("answered_at", "answer_id")).alias("newest"))
    return newest.join(names.select("code", "name"), "code", "left").select(
        "geo_id", "newest.geo_name", "code", "name", "newest.value")
