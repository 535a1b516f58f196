"""Parse GeoJSON boundary files into DataFrames of shapes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    exists,
    flatten,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    regexp_replace,
    schema_of_variant,
    size,
    transform,
    when,
)

from hemoline.functions.bands import first_match
from hemoline.functions.records import pushdown_barrier
from hemoline.runtime.sizing import split_and_rebalance
from hemoline.runtime.workspace import materialize
from hemoline.sources.parquet_delivery import DeliveryError
from hemoline.sources.tables import GEOMETRY
from hemoline.sources.text_files import read_text_files

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "end of the boundary file"

# Fields declared as strings keep their raw JSON, so a malformed feature cannot invalidate its file.
_COLLECTIONS_SCHEMA = "array<struct<type: string, features: array<string>>>"
_FEATURE_SCHEMA = "properties struct<name: string>, geometry struct<type: string, coordinates: array<string>>"
_COORDINATES_SCHEMA = "geometry struct<coordinates: string>"
# Matches a point's x and y followed by extra coordinates: numbers, strings, nulls or booleans.
_POINT_3D_PATTERN = (
    r'(\[[\s0-9eE.+-]++,[\s0-9eE.+-]++),(?:[^\[\]{"]++|"(?:[^"\\]++|\\.)*+")++\]'
)
_NUMERIC_ARRAY_PATTERN = r"\A[\[\],\s0-9eE.+-]*+\z"


def read_boundaries(spark: SparkSession, path: str) -> DataFrame:
    """Read the GeoJSON features under ``path``, raising ``DeliveryError`` on any invalid input."""
    features_df = materialize(parse_boundary_files(read_text_files(spark, path)))
    invalid_row = (
        features_df.filter(col("status") != "ok").select("file_path", "reason").first()
    )
    if invalid_row:
        raise DeliveryError(f"{invalid_row['file_path']}: {invalid_row['reason']}")
    return filter_valid_features(features_df)


def filter_valid_features(features_df: DataFrame) -> DataFrame:
    """Return the shape columns of the parsed features that have a valid geometry."""
    valid_df = features_df.filter(col("status") == "ok")
    return valid_df.select("file_id", "feature_pos", "name", "geometry")


def parse_boundary_files(files: DataFrame) -> DataFrame:
    """Parse a DataFrame of FeatureCollection files into one row per feature.

    Polygons and MultiPolygons are normalized to a ``geometry`` array of polygons, with ``status``
    'ok'. Other features are marked 'bad_geometry', and an unreadable file produces one 'bad_file'
    row with ``feature_pos`` -1. Rejected rows include a ``reason`` and their ``raw_text``.
    """
    geometry_type = col("feature.geometry.type")
    # Read the whole array as raw JSON; parsing its elements would strip the quotes from strings.
    coordinates_json = from_json("raw_text", _COORDINATES_SCHEMA)["geometry"][
        "coordinates"
    ]
    is_array = isnotnull("feature.geometry.coordinates")
    coordinates_2d = when(
        is_array, regexp_replace(coordinates_json, _POINT_3D_PATTERN, "$1]")
    )
    polygons_json = when(
        geometry_type == "Polygon", _wrap_in_brackets(col("flat"))
    ).otherwise(col("flat"))
    geometry = when(
        col("flat").rlike(_NUMERIC_ARRAY_PATTERN), from_json(polygons_json, GEOMETRY)
    )
    has_file_error = col("file_fault").isNotNull()
    feature = when(
        ~has_file_error & ~col("is_string"), from_json("raw_text", _FEATURE_SCHEMA)
    )
    parsed_df = (
        split_and_rebalance(files, _features)
        .select("*", pushdown_barrier(feature=feature))
        .select("*", pushdown_barrier(flat=coordinates_2d))
        .select("*", pushdown_barrier(nested=geometry))
    )

    points = flatten(flatten("nested"))
    reason = first_match(
        [
            (has_file_error, col("file_fault")),
            (geometry_type.isNull(), "no geometry"),
            (
                ~geometry_type.isin("Polygon", "MultiPolygon"),
                concat(geometry_type, lit(" is not a polygon")),
            ),
            (points.isNull(), "coordinates do not fit the geometry type"),
            (size(points) == 0, "no points"),
            (exists(points, lambda point: size(point) < 2), "a point lacks x or y"),
        ]
    )
    is_valid = col("reason").isNull()
    return parsed_df.withColumn("reason", reason).select(
        "file_id",
        "file_path",
        when(has_file_error, -1).otherwise(col("feature_pos")).alias("feature_pos"),
        first_match(
            [(has_file_error, "bad_file"), (is_valid, "ok")], "bad_geometry"
        ).alias("status"),
        "feature.properties.name",
        when(is_valid, col("nested")).alias("geometry"),
        "reason",
        when(~is_valid, col("raw_text")).alias("raw_text"),
    )


def _features(files: DataFrame) -> DataFrame:
    """Explode files into raw JSON features. A file with a ``file_fault`` yields all its content."""
    # The parser stops after the first value, so append a sentinel to detect trailing content.
    with_sentinel = concat(
        lit("["), "content", lit(f', {{"type": "{_END_SENTINEL}"}}]')
    )
    documents = col("documents")
    collection = get(documents, 0)
    sentinel = get(documents, 1)
    file_error = first_match(
        [
            (col("content").isNull(), "no content"),
            (~sentinel["type"].eqNullSafe(_END_SENTINEL), "not a valid JSON object"),
            (
                ~collection["type"].eqNullSafe("FeatureCollection"),
                "not a FeatureCollection",
            ),
            (collection["features"].isNull(), "no list of features"),
        ]
    )
    raw_texts = when(isnull("file_fault"), collection["features"]).otherwise(
        array("content")
    )
    # A JSON string can only be mistaken for a feature if it contains quotes, which must be escaped.
    variants = from_json("content", "features array<variant>")["features"]
    feature_types = when(
        col("content").contains("\\"), transform(variants, schema_of_variant)
    )
    return (
        files.withColumn(
            "documents",
            from_json(with_sentinel, _COLLECTIONS_SCHEMA, _STRICT_JSON_OPTIONS),
        )
        .withColumns({"file_fault": file_error, "types": feature_types})
        .select("*", posexplode(raw_texts).alias("feature_pos", "raw_text"))
        .withColumn("is_string", get("types", "feature_pos").eqNullSafe("STRING"))
        .drop("content", "documents", "types")
    )


def _wrap_in_brackets(text: Column) -> Column:
    return concat(lit("["), text, lit("]"))
