"""Basic queries that read, project and profile the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if

from hemoline.functions.dates import clock_text, format_day_first, day_text
from hemoline.operators.joins import join_lookup
from hemoline.operators.ordering import ascending, with_row_numbers
from hemoline.operators.summaries import null_counts
from hemoline.plans.geography.shapes import compute_shape_centroids
from hemoline.plans.quality.deliveries import filter_accepted_rows
from hemoline.rules import BLOOD_COLUMNS, DONOR_TYPE_COLUMNS
from hemoline.sources.facility_csv import TYPED_COLUMNS, parse_facility_files
from hemoline.sources.geojson import parse_boundary_files, filter_valid_features
from hemoline.sources.parquet_delivery import read_delivery
from hemoline.sources.tables import SCHEMAS, load, load_all, table_path


def scan_csv_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid counts from the CSV archive without materializing anything."""
    lines = parse_facility_files(load(spark, data_dir, "facility_files"))
    return lines.filter(col("status") == "ok").select(*TYPED_COLUMNS)


def parse_date_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range of accepted lines and the number of malformed dates per CSV file."""
    lines = parse_facility_files(load(spark, data_dir, "facility_files"))
    return lines.groupBy("file_id").agg(
        F.min("report_date").alias("first_date"),
        F.max("report_date").alias("last_date"),
        count_if(col("reason") == "malformed date").alias("malformed_dates"),
    )


def scan_parquet_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered visit log and validate its schema."""
    return read_delivery(spark, table_path(data_dir, "visits"), SCHEMAS["visits"])


def scan_geojson_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid GeoJSON features with their areas and centroids for label placement."""
    shapes = filter_valid_features(
        parse_boundary_files(load(spark, data_dir, "boundary_files"))
    )
    return compute_shape_centroids(shapes, ["file_id", "feature_pos", "name"])


def select_columns_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the date, hospital and blood type counts from the facility reports."""
    return load(spark, data_dir, "facility_daily").select(
        "report_date", "hospital", *BLOOD_COLUMNS
    )


def drop_columns_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the donor type counts, which the daily reports do not use, from the facility reports."""
    return load(spark, data_dir, "facility_daily").drop(*DONOR_TYPE_COLUMNS)


def rename_columns_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the visit log's ``birth_date`` to ``birth_year``, since it holds a year."""
    return load(spark, data_dir, "visits").withColumnsRenamed(
        {"birth_date": "birth_year"}
    )


def union_all_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored visit log with the rows of all successful deliveries."""
    visits, delivered, delivery_log = load_all(
        spark, data_dir, "visits", "visit_deliveries", "deliveries"
    )
    return filter_accepted_rows(delivered, delivery_log).unionByName(
        visits, allowMissingColumns=True
    )


def format_datetime_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each facility update's report date as shown in titles, and its landing day and time."""
    updates, deliveries = load_all(spark, data_dir, "facility_updates", "deliveries")
    return join_lookup(updates, deliveries, "delivery_id").select(
        "update_id",
        format_day_first(col("report_date")).alias("date_label"),
        day_text(col("landed_at")).alias("landed_day"),
        clock_text(col("landed_at")).alias("landed_time"),
    )


def null_profile_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each column of the facility counts."""
    return null_counts(load(spark, data_dir, "facility_daily"))


def count_distinct_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of distinct donor IDs in the visit log."""
    return load(spark, data_dir, "visits").agg(
        count_distinct("donor_id").alias("donors")
    )


def distinct_values_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct hospital names in the facility counts, including null."""
    return load(spark, data_dir, "facility_daily").select("hospital").distinct()


def sort_rows_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the daily counts by hospital and date, nulls last, and add row numbers."""
    keys = ("hospital", "report_date", "daily")
    counts = load(spark, data_dir, "facility_daily").select(*keys)
    return with_row_numbers(counts, ascending(*keys), "row_pos").orderBy("row_pos")
