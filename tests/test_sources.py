"""Sources and sinks round-trip through a fresh temporary folder."""

import json

from pyspark.sql import functions as F
from pyspark.sql import types as T

from carestat.operators.estimates import merge_field_batches
from carestat.sources import delimited, lookups
from carestat.sources.sinks import write_partitions


def test_delimited_round_trip_with_multiline_and_quotes(spark, tmp_path):
    # Made-up sheet rows with a quoted newline and commas.
    rows = [("Site, A", "1\n2", "$1,200"), ("B", None, "x")]
    df = spark.createDataFrame(rows, "name string, note string, income string")
    out = str(tmp_path / "csv")
    df.write.option("header", "true").csv(out)
    back = delimited.scan_delimited(spark, out, delimited.text_schema(["name", "note", "income"]))
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_tsv_without_header(spark, tmp_path):
    p = tmp_path / "a.tsv"
    p.write_text("x\t1\ny\t\n")
    df = delimited.scan_delimited(spark, str(p), "k string, v int", sep="\t", header=False)
    assert [tuple(r) for r in df.orderBy("k").collect()] == [("x", 1), ("y", None)]


def test_conform_to_declared_schema(spark, tmp_path):
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType())])
    df = spark.createDataFrame([("7", 1.5)], "a string, c double")
    out = str(tmp_path / "t")
    delimited.write_typed_table(df, schema, out)
    back = spark.read.parquet(out)
    assert back.schema == schema and back.first() == (7, None)


def test_partition_overwrite_replaces_only_written_partitions(spark, tmp_path):
    out = str(tmp_path / "p")
    write_partitions(spark.createDataFrame([(1, "m1"), (2, "m2")], "v int, month string"), out, "month")
    write_partitions(spark.createDataFrame([(3, "m2")], "v int, month string"), out, "month")
    write_partitions(spark.createDataFrame([(3, "m2")], "v int, month string"), out, "month")
    got = sorted((r.v, r.month) for r in spark.read.parquet(out).collect())
    assert got == [(1, "m1"), (3, "m2")]


def test_json_lookup_and_geocoder_fields(spark, tmp_path):
    # Made-up stored answers keyed by address.
    answers = {"1 Main A CT": {"result": {"addressMatches": [
        {"coordinates": {"x": -72.1, "y": 41.2}, "addressComponents": {"city": "A"}}]}},
        "2 Elm B CT": {"result": {"addressMatches": []}}}
    p = tmp_path / "lookup.json"
    p.write_text(json.dumps(answers))
    rows = lookups.read_json_lookup(spark, str(p), lookups.GEOCODER_RESPONSE).select(
        "key", F.to_json("record").alias("response"))
    got = {r.key: (r.lat, r.lon, r.city) for r in rows.select("key", *lookups.geocode_match_fields()).collect()}
    assert got == {"1 Main A CT": (41.2, -72.1, "A"), "2 Elm B CT": (None, None, None)}


def test_census_responses_header_first_and_newest_value(spark):
    # Made-up survey answers: a header row, then one row per geography; the second repeats a code.
    first = [["NAME", "B01003_001E", "B25001_001E", "state", "county"],
             ["Town A, X", "100", "-666666666", "09", "001"], ["Town B, X", "5", "7", "09", "003"]]
    second = [["NAME", "B01003_001E", "state", "county"], ["Town B, X", None, "09", "003"]]
    df = spark.createDataFrame([(1, 10, first), (2, 20, second), (3, 30, [])],
                               "answer_id long, answered_at long, response array<array<string>>")
    names = spark.createDataFrame([("B01003_001E", "total population")], "code string, name string")
    got = {tuple(r) for r in lookups.census_responses(df, names).collect()}
    assert got == {("09001", "Town A, X", "B01003_001E", "total population", 100.0),
                   ("09001", "Town A, X", "B25001_001E", None, -666666666.0),
                   ("09003", "Town B, X", "B01003_001E", "total population", None),
                   ("09003", "Town B, X", "B25001_001E", None, 7.0)}


def test_merge_field_batches(spark):
    a = spark.createDataFrame([("g1", 1.0), ("g2", 2.0)], "geo_id string, x double")
    b = spark.createDataFrame([("g1", 5.0), ("g3", 6.0)], "geo_id string, y double")
    got = {r.geo_id: (r.x, r.y) for r in merge_field_batches([a, b]).collect()}
    assert got == {"g1": (1.0, 5.0), "g2": (2.0, None), "g3": (None, 6.0)}


def test_geojson_layer_polygon_and_multipolygon(spark, tmp_path):
    from carestat.sources.boundaries import read_geojson_layer

    # Made-up layer: one polygon with a hole and one two-part multipolygon.
    fc = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"GEOID": "0900100001", "NAME": "A", "COUNTYFP": "001", "COUSUBFP": "00001"},
         "geometry": {"type": "Polygon", "coordinates": [[[0, 0], [2, 0], [2, 2], [0, 0]], [[0.5, 0.2], [1, 0.2], [1, 0.4], [0.5, 0.2]]]}},
        {"type": "Feature", "properties": {"GEOID": "0900100002", "NAME": "B"},
         "geometry": {"type": "MultiPolygon", "coordinates": [[[[5, 5], [6, 5], [6, 6], [5, 5]]], [[[8, 8], [9, 8], [9, 9], [8, 8]]]]}},
    ]}
    p = tmp_path / "towns.geojson"
    p.write_text(json.dumps(fc))
    rows = {r.geo_id: r for r in read_geojson_layer(spark, str(p), "town").collect()}
    assert [len(part) for part in rows["0900100001"].geometry] == [2]
    assert len(rows["0900100002"].geometry) == 2 and rows["0900100002"].county_id is None
    assert rows["0900100001"].geometry[0][1][0].asDict() == {"x": 0.5, "y": 0.2}
    assert rows["0900100001"].srid == 4269 and rows["0900100001"].level == "town"
