"""Reading zone layers stored as one GeoJSON Feature per row.

Rows are ``(file_name, crs, feature)`` with file names
``<region>/hist_<vintage>.geojson``, ``<region>/current.geojson`` and
``<region>/current_west.geojson``. Geometries are Polygon or MultiPolygon and
are held as ``array<array<array<array<double>>>>`` (part, ring, vertex, xy).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boundshift.functions.text import base_name, first_four_digits, region_of

UTM32N = "EPSG:25832"
LONLAT = "EPSG:4326"

_FEATURE_SCHEMA = T.StructType(
    [
        T.StructField(
            "properties",
            T.StructType(
                [
                    T.StructField("id", T.StringType()),
                    T.StructField("wkr_id", T.StringType()),
                    T.StructField("name", T.StringType()),
                    T.StructField("bl", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "geometry",
            T.StructType(
                [
                    T.StructField("type", T.StringType()),
                    T.StructField("coordinates", T.StringType()),
                ]
            ),
        ),
    ]
)

_POLYGON = "array<array<array<double>>>"
_MULTIPOLYGON = "array<array<array<array<double>>>>"


def layer_of(file_name: Column) -> Column:
    """'hist', 'current' or 'current_west' from the file name."""
    base = base_name(file_name)
    return (
        F.when(base.startswith("hist_"), F.lit("hist"))
        .when(base.startswith("current_west"), F.lit("current_west"))
        .when(base.startswith("current"), F.lit("current"))
    )


def distinct_features(boundary_features: DataFrame) -> DataFrame:
    """Exact repeats of a feature in a file count once."""
    return boundary_features.dropDuplicates(["file_name", "feature"])


def parse_features(boundary_features: DataFrame, with_geometry: bool = True) -> DataFrame:
    """One row per distinct feature: layer attributes and (optionally) its rings.

    Columns: file_name, region, layer, vintage, zone_id, name, state, crs,
    string_id, geom_type, and with geometry ``geom`` (null for a null geometry).
    """
    f = distinct_features(boundary_features)
    parsed = F.from_json(F.col("feature"), _FEATURE_SCHEMA)
    layer = layer_of(F.col("file_name"))
    zone_id = F.coalesce(parsed["properties"]["id"], parsed["properties"]["wkr_id"])
    cols = [
        F.col("file_name"),
        region_of(F.col("file_name")).alias("region"),
        layer.alias("layer"),
        F.when(layer == "hist", first_four_digits(F.col("file_name"))).alias("vintage"),
        zone_id.try_cast("double").try_cast("int").alias("zone_id"),
        F.when(layer != "hist", parsed["properties"]["name"]).alias("name"),
        F.when(layer != "hist", parsed["properties"]["bl"]).alias("state"),
        F.col("crs"),
        F.col("feature").rlike('"(id|wkr_id)"\\s*:\\s*"').alias("string_id"),
        parsed["geometry"]["type"].alias("geom_type"),
    ]
    if with_geometry:
        coords = parsed["geometry"]["coordinates"]
        gtype = parsed["geometry"]["type"]
        geom = (
            F.when(gtype == "Polygon", F.array(F.from_json(coords, _POLYGON)))
            .when(gtype == "MultiPolygon", F.from_json(coords, _MULTIPOLYGON))
        )
        cols.append(geom.alias("geom"))
    return f.select(*cols)


def current_zone_attributes(boundary_features: DataFrame) -> DataFrame:
    """Dimension of current zones: one row per region and target_id.

    Columns: region, target_id, name, state, state_number, in_west,
    has_geometry. A zone id repeated with different attributes keeps the
    smallest name and state, so the key stays unique.
    """
    feats = parse_features(boundary_features, with_geometry=False).where(
        F.col("layer").isin("current", "current_west")
    )
    return (
        feats.groupBy("region", F.col("zone_id").alias("target_id"))
        .agg(
            F.min(F.when(F.col("layer") == "current", F.col("name"))).alias("name"),
            F.min(F.when(F.col("layer") == "current", F.col("state"))).alias("state"),
            F.bool_or(F.col("layer") == "current").alias("in_current"),
            F.bool_or(F.col("layer") == "current_west").alias("in_west"),
            F.bool_or((F.col("layer") == "current") & F.col("geom_type").isNotNull()).alias("has_geometry"),
        )
        .where(F.col("in_current") & F.col("target_id").isNotNull())
        .select(
            "region", "target_id", "name", "state",
            F.col("state").try_cast("int").alias("state_number"),
            "in_west", "has_geometry",
        )
    )
