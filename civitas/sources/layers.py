"""Readers for delimited tables and polygon layers stored as text."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civitas.functions.geometry import bounding_box, curve_position, meets_window

# Stored layers have small row groups, some hundred shapes each: the unit that a reader skips.
ROW_GROUP_BYTES = 256 * 1024
DEGREES = (-180.0, -90.0, 180.0, 90.0)

POLYGON_COORDS = "array<array<array<double>>>"
MULTIPOLYGON_COORDS = "array<array<array<array<double>>>>"


def read_csv(spark: SparkSession, path: str, schema: T.StructType, na_token: str = "NA",
             sep: str = ",") -> DataFrame:
    """Delimited text with a header and quoted fields; ``na_token`` is a missing value and
    blank lines are skipped."""
    return (spark.read.schema(schema).option("header", True).option("sep", sep)
            .option("nullValue", na_token).option("quote", '"').option("escape", '"')
            .csv(path))


def _points(coords: Column) -> Column:
    """Nested [x, y] arrays to the nested struct<x, y> geometry form."""
    return F.transform(coords, lambda poly: F.transform(
        poly, lambda ring: F.transform(
            ring, lambda p: F.struct(p[0].alias("x"), p[1].alias("y")))))


def read_geojson_features(spark: SparkSession, path: str, properties: T.StructType) -> DataFrame:
    """A polygon layer stored as newline-delimited GeoJSON features.

    Returns the ``properties`` columns and ``geometry`` as a list of polygons (each a list of
    rings of struct<x, y>); Polygon and MultiPolygon geometries are both read, other types
    give a null geometry.
    """
    schema = T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("properties", properties),
        T.StructField("geometry", T.StructType([
            T.StructField("type", T.StringType()),
            T.StructField("coordinates", T.StringType())])),
    ])
    raw = spark.read.schema(schema).json(path)
    gtype, coords = F.col("geometry.type"), F.col("geometry.coordinates")
    nested = (F.when(gtype == "Polygon", F.array(F.from_json(coords, POLYGON_COORDS)))
              .when(gtype == "MultiPolygon", F.from_json(coords, MULTIPOLYGON_COORDS)))
    return raw.select("properties.*", _points(nested).alias("geometry"))


def write_layer(layer: DataFrame, path: str, row_group_bytes: int = ROW_GROUP_BYTES) -> None:
    """Store a layer in degrees with neighbouring shapes together and each shape's box beside it, so that
    readers of a window skip most row groups by their statistics."""
    boxed = layer.withColumn("box", bounding_box("geometry")).select(
        *layer.columns, "box.*", curve_position(F.col("box"), DEGREES).alias("curve"))
    boxed.repartitionByRange("curve").sortWithinPartitions("curve").drop("curve").write.option(
        "parquet.block.size", row_group_bytes).parquet(path)


def read_window(spark: SparkSession, path: str, window: tuple[float, float, float, float]) -> DataFrame:
    """The shapes of a stored layer that share a point with the window (min x, min y, max x, max y).

    The filter on the boxes is pushed down to the scan; only shapes that pass it are tested exactly.
    """
    x0, y0, x1, y1 = window
    near = spark.read.parquet(path).filter(
        (F.col("min_x") <= x1) & (F.col("max_x") >= x0) & (F.col("min_y") <= y1) & (F.col("max_y") >= y0))
    return near.filter(meets_window("geometry", *window)).drop("min_x", "min_y", "max_x", "max_y")


def stack(frames: Mapping[str, DataFrame], label_col: str | None = None) -> DataFrame:
    """Append tables by column name, keeping repeats; columns a table lacks are null.  With
    ``label_col`` every row is tagged with its table's label (the mapping key)."""
    out = None
    for label, df in frames.items():
        if label_col:
            df = df.withColumn(label_col, F.lit(label))
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    return out
