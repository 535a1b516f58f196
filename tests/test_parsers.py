"""Fuzz the file parsers with corrupted synthetic files and compare against the standard library."""

import csv
import json
import random
import re
from contextlib import suppress
from datetime import date

from pyspark.sql.functions import col

from hemoline.sources.facility_csv import (
    REQUIRED_HEADERS,
    TYPED_COLUMNS,
    parse_facility_files,
)
from hemoline.sources.geojson import parse_boundary_files
from tests.awkward import feature_collection, feature, square
from tests.support import assert_same_rows, make_df, collect_sorted_rows


def make_corrupted_copies(text, alphabet, num_copies=3000):
    """Yield file rows with up to three characters of ``text`` inserted, replaced or deleted."""
    rng = random.Random(0)
    for file_id in range(num_copies):
        content = text
        for _ in range(rng.randint(0, 3)):
            position = rng.randint(0, len(content))
            suffix = content[position + rng.randrange(2) :]
            content = content[:position] + rng.choice([*alphabet, ""]) + suffix
        yield file_id, f"file {file_id}", content


def reference_parse_csv(content):
    header, *records = csv.reader(line for line in content.split("\n") if line)
    for record in records:
        result = ("bad_line", *[None] * 7)
        if not set(REQUIRED_HEADERS) <= set(header):
            result = ("bad_header", *[None] * 7)
        elif len(record) == len(header):
            date_str, hospital, *counts = (
                record[header.index(name)] for name in REQUIRED_HEADERS
            )
            if re.fullmatch(
                r"(\d{4}-\d\d-\d\d)?(;(-?\d{1,18})?){5}", ";".join([date_str, *counts])
            ):
                with suppress(ValueError):
                    parsed_counts = (int(count) if count else None for count in counts)
                    report_date = date.fromisoformat(date_str) if date_str else None
                    result = ("ok", report_date, hospital or None, *parsed_counts)
        yield result


def extract_xy_coordinates(coordinates, depth):
    """Return each point's x and y; raise ``TypeError`` unless points are nested ``depth`` deep."""
    if not isinstance(coordinates, list):
        raise TypeError
    if depth:
        return [extract_xy_coordinates(child, depth - 1) for child in coordinates]
    if len(coordinates) < 2 or any(
        type(value) not in (int, float) for value in coordinates[:2]
    ):
        raise TypeError
    return coordinates[:2]


def reference_parse_boundaries(content):
    def get_field(value, name):
        return value.get(name) if isinstance(value, dict) else None

    document = None
    with suppress(ValueError):
        document = json.loads(content)
    features = get_field(document, "features")
    if get_field(document, "type") != "FeatureCollection" or not isinstance(
        features, list
    ):
        yield -1, "bad_file", None, None
        return
    for position, entry in enumerate(features):
        raw_geometry, geometry = get_field(entry, "geometry"), []
        coordinates = get_field(raw_geometry, "coordinates")
        polygons_by_type = {"Polygon": [coordinates], "MultiPolygon": coordinates}
        with suppress(TypeError):
            geometry = extract_xy_coordinates(
                polygons_by_type.get(get_field(raw_geometry, "type")), 3
            )
        is_valid = any(ring for polygon in geometry for ring in polygon)
        name = get_field(get_field(entry, "properties"), "name")
        yield position, "ok" if is_valid else "bad_geometry", name, (
            geometry if is_valid else None
        )


def test_csv_parser_matches_reference_on_corrupted_files(spark):
    lines = ["hospital,note,date,daily,blood_a,blood_b,blood_o,blood_ab"]
    lines += [f"Général {n},,2020-02-{n},{n},-1,0,,2" for n in range(24, 30)]
    files = list(make_corrupted_copies("\n".join(lines), ",,\n-039 é."))
    parsed = parse_facility_files(make_df(spark, "facility_files", files))
    actual = parsed.filter(col("status") != "header").select(
        "file_id", "status", *TYPED_COLUMNS
    )
    expected = [
        (file_id, *row)
        for file_id, _, content in files
        for row in reference_parse_csv(content)
    ]
    assert_same_rows(actual.collect(), expected)


def test_geojson_parser_matches_reference_on_corrupted_files(spark):
    text = feature_collection(
        feature("Polygon", [square(10, 20)], name="Première"),
        feature(
            "MultiPolygon", [[square(-15, 30)[:2]], [[[12, 13, 14]]]], name="Second"
        ),
    )
    files = list(make_corrupted_copies(text, '[]{},:"\\-.e05 \n\t'))
    parsed = parse_boundary_files(make_df(spark, "boundary_files", files))
    actual = parsed.select("file_id", "feature_pos", "status", "name", "geometry")
    expected = [
        (file_id, *row)
        for file_id, _, content in files
        for row in reference_parse_boundaries(content)
    ]
    assert_same_rows(actual.collect(), expected)


def test_geojson_parser_rejects_stringified_members_and_ignores_z_coordinates(spark):
    ring = square(0, 0)
    ring_with_z = [
        [*point, z] for point, z in zip(ring, (None, "high]", True, 3, None))
    ]
    features = [
        feature("Polygon", [json.dumps(ring)]),
        feature("Polygon", json.dumps([ring])),
        json.dumps(feature("Polygon", [ring], name="Quoted")),
        feature("Polygon", [[[None, 0, 0]]]),
        feature("Polygon", [ring_with_z], name='"A"'),
    ]
    parsed = parse_boundary_files(
        make_df(spark, "boundary_files", [(1, "a", feature_collection(*features))])
    )
    assert collect_sorted_rows(parsed, "feature_pos", "status", "name", "geometry") == [
        *((position, "bad_geometry", None, None) for position in range(4)),
        (4, "ok", '"A"', [[ring]]),
    ]
