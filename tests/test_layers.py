"""Readers for delimited text and GeoJSON layers, and labelled stacking."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import types as T

from civitas.functions.geometry import geometry_area
from civitas.sources.layers import read_csv, read_geojson_features, stack


def test_geojson_polygons_and_multipolygons(spark):
    folder = tempfile.mkdtemp(prefix="layer-")
    path = os.path.join(folder, "zones.geojson")
    square = [[[0, 0], [2, 0], [2, 2], [0, 2], [0, 0]], [[0.5, 0.5], [1, 0.5], [1, 1], [0.5, 1]]]
    features = [
        {"type": "Feature", "properties": {"code": "A"},
         "geometry": {"type": "Polygon", "coordinates": square}},
        {"type": "Feature", "properties": {"code": "B"},
         "geometry": {"type": "MultiPolygon",
                      "coordinates": [[[[0, 0], [1, 0], [1, 1]]], [[[5, 5], [6, 5], [6, 6], [5, 6]]]]}},
        {"type": "Feature", "properties": {"code": "C"},
         "geometry": {"type": "Point", "coordinates": [1, 2]}},
    ]
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(json.dumps(x) for x in features))
    props = T.StructType([T.StructField("code", T.StringType())])
    df = read_geojson_features(spark, path, props)
    got = {r.code: r.a for r in df.select("code", geometry_area("geometry").alias("a")).collect()}
    assert got["A"] == pytest.approx(4 - 0.25)
    assert got["B"] == pytest.approx(0.5 + 1)
    assert got["C"] is None


def test_csv_with_na_tokens(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "t.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write('county,count\n"Peña, North",12\n\nSouth,NA\n')
    schema = T.StructType([T.StructField("county", T.StringType()),
                           T.StructField("count", T.LongType())])
    rows = sorted(tuple(r) for r in read_csv(spark, path, schema).collect())
    assert rows == [("Peña, North", 12), ("South", None)]


def test_stack_with_labels(spark):
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([(2, "z")], "x int, y string")
    rows = sorted(tuple(r) for r in stack({"2017": a, "2018": b}, "year").collect())
    assert rows == [(1, "2017", None), (2, "2018", "z")] or rows == [(1, None, "2017"), (2, "z", "2018")]
