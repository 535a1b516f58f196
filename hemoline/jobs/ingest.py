"""Jobs that ingest landed CSV and GeoJSON files and quarantine invalid records.

Each load parses its files once and writes accepted and quarantined rows to separate partitions
of the same table, so that both outputs are committed together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, lit

from hemoline.functions.bands import map_to_group
from hemoline.functions.geometry import bounding_box, extract_points, extract_rings
from hemoline.runtime.workspace import create_temp_folder
from hemoline.sources.facility_csv import TYPED_COLUMNS, parse_facility_files
from hemoline.sources.geojson import parse_boundary_files, filter_valid_features
from hemoline.sources.parquet_delivery import SchemaGroup, read_schema_groups
from hemoline.sources.store import PARTITION_COLUMN, Table, publish
from hemoline.sources.tables import SCHEMAS, load

_ACCEPTED = "accepted"
_QUARANTINE = "quarantine"
_HEADERS = "headers"


class FacilityIngestor:
    """Ingests facility CSV files into a table of parsed lines in ``output_dir``."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._lines = Table(spark, f"{output_dir}/facility_lines")

    def replace(self, files: DataFrame) -> None:
        """Ingest ``files``, overwriting all previously loaded data."""
        self._lines.replace(_with_status_partition(parse_facility_files(files)))

    def append(self, files: DataFrame, token: str) -> DataFrame:
        """Append ``files`` with ``token`` as the idempotency key, and return their parsed lines."""
        return self._lines.append(
            _with_status_partition(parse_facility_files(files)), token
        )

    def counts(self) -> DataFrame:
        """Return the accepted lines as typed facility counts."""
        return self._lines.read([_ACCEPTED]).select("file_id", *TYPED_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their source location and rejection reason."""
        rejected_df = self._lines.read([_QUARANTINE])
        return rejected_df.select(
            "file_id", "file_path", "line_no", "raw_line", "status", "reason"
        )

    def outcomes(self) -> DataFrame:
        """Return the status of each data line, with its parsed values if it was accepted."""
        data_lines = self._lines.read([_ACCEPTED, _QUARANTINE])
        return data_lines.select("file_id", "status", *TYPED_COLUMNS)


class BoundaryIngestor:
    """Ingests GeoJSON files into a table of boundary features in ``output_dir``."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._features = Table(spark, f"{output_dir}/boundary_features")

    def replace(self, files: DataFrame) -> None:
        """Ingest ``files``, overwriting all previously loaded data."""
        self._features.replace(_with_status_partition(parse_boundary_files(files)))

    def shapes(self) -> DataFrame:
        """Return the accepted features with their names and geometries."""
        return filter_valid_features(self._features.read([_ACCEPTED]))

    def quarantine(self) -> DataFrame:
        """Return the rejected files and features with their raw text and rejection reason."""
        return self._features.read([_QUARANTINE]).drop("geometry")

    def outcomes(self) -> DataFrame:
        """Return the status of each feature, with its size and bounding box if it was accepted."""
        geometry = col("geometry")
        points = col("all_points")
        return (
            self._features.read()
            .withColumn("all_points", extract_points(geometry))
            .select(
                "file_id",
                "feature_pos",
                "status",
                "name",
                array_size(geometry).alias("polygons"),
                array_size(extract_rings(geometry)).alias("rings"),
                array_size(points).alias("points"),
                *(bound.alias(name) for name, bound in bounding_box(points).items()),
            )
        )


def _with_status_partition(df: DataFrame) -> DataFrame:
    statuses_by_partition = {_ACCEPTED: ["ok"], _HEADERS: ["header"]}
    return df.withColumn(
        PARTITION_COLUMN,
        map_to_group(col("status"), statuses_by_partition, _QUARANTINE),
    )


def ingest_facility_csv_query(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest CSV files of facility counts into a typed table, quarantining invalid lines."""
    ingestor = FacilityIngestor(spark, output_dir or create_temp_folder(spark))
    ingestor.replace(load(spark, data_dir, "facility_files"))
    return ingestor.outcomes()


def ingest_boundaries_query(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest GeoJSON files into a table of shapes, quarantining invalid files and features."""
    ingestor = BoundaryIngestor(spark, output_dir or create_temp_folder(spark))
    ingestor.replace(load(spark, data_dir, "boundary_files"))
    return ingestor.outcomes()


def ingest_visit_files(spark: SparkSession, path: str, output_dir: str) -> DataFrame:
    """Overwrite the ``typed_visits`` table with a delivery whose files have differing schemas.

    The ``layout`` column identifies each row's source schema. An invalid file raises
    ``DeliveryError`` before any write.
    """

    def add_layout_column(group: SchemaGroup) -> DataFrame:
        date_layout = {"date": "declared", "string": "text_dates"}.get(
            group.types["visit_date"]
        )
        layout = (
            (date_layout or "timestamps")
            if group.types["donor_id"] == "string"
            else "number_ids"
        )
        return group.rows.withColumn("layout", lit(layout))

    schema_groups = read_schema_groups(spark, path, SCHEMAS["visits"])
    return publish(
        reduce(DataFrame.union, map(add_layout_column, schema_groups)),
        output_dir,
        "typed_visits",
    )
