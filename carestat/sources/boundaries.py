"""Boundary layers from GeoJSON feature collections, with census field names mapped to standard ids.

Each file is parsed with a declared schema; Polygon and MultiPolygon coordinates
become ``array<array<array<struct<x, y>>>>`` (parts, rings, vertices), the layout
every spatial operator here uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Census boundary file fields and the standard id columns they become.
CENSUS_FIELD_NAMES = {
    "GEOID": "geo_id", "NAME": "name", "STATEFP": "state_id", "COUNTYFP": "county_id", "COUSUBFP": "town_id",
    "SLDLST": "house_district_id", "SLDUST": "senate_district_id", "TRACTCE": "tract_id", "BLKGRPCE": "block_id",
}

_FEATURES = T.StructType([T.StructField("features", T.ArrayType(T.StructType([
    T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
    T.StructField("geometry", T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("coordinates", T.StringType()),
    ])),
])))])


def _point(p):
    return F.struct(p[0].alias("x"), p[1].alias("y"))


def read_geojson_layer(spark: SparkSession, path: str, level: str, srid: int = 4269,
                       field_names: dict[str, str] | None = None) -> DataFrame:
    """Areas of one level from GeoJSON files: standard id columns, ``srid`` and the geometry."""
    names = field_names or CENSUS_FIELD_NAMES
    text = spark.read.option("wholetext", "true").text(path)
    feats = text.select(F.explode(F.from_json("value", _FEATURES)["features"]).alias("f"))
    coords = F.col("f.geometry.coordinates")
    poly = F.from_json(coords, "array<array<array<double>>>")
    multi = F.from_json(coords, "array<array<array<array<double>>>>")
    parts = F.when(F.col("f.geometry.type") == "Polygon", F.array(poly)).otherwise(multi)
    geometry = F.transform(parts, lambda part: F.transform(part, lambda ring: F.transform(ring, _point)))
    props = [F.col("f.properties").getItem(k).alias(v) for k, v in names.items()]
    return feats.select(F.lit(level).alias("level"), *props, F.lit(srid).alias("srid"), geometry.alias("geometry"))
