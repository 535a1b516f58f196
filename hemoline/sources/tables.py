"""Schemas for the blood bank's tables, and Parquet readers that apply them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from hemoline.rules import ALL_COUNTS, NEW_DONOR_COLUMNS
from hemoline.sources.parquet_delivery import read_delivery

CHECK_SETTING = "spark.hemoline.checkTables"
GEOMETRY = "array<array<array<array<double>>>>"


def _counts(column_names: Iterable[str]) -> str:
    return ", ".join(f"{name} bigint" for name in column_names)


_VISIT = "donor_id string, visit_date date, birth_date int"
_REPORT_KEY = "report_date date, hospital string"
_FILE = "file_id bigint, file_path string, content string"

SCHEMAS = {
    "visits": _VISIT,
    "visit_deliveries": f"delivery_id bigint, {_VISIT}",
    "deliveries": "delivery_id bigint, landed_at timestamp_ntz, http_status int",
    "facility_daily": f"{_REPORT_KEY}, {_counts(ALL_COUNTS)}",
    "facility_updates": (
        f"update_id bigint, delivery_id bigint, {_REPORT_KEY}, {_counts(ALL_COUNTS)}"
    ),
    "facility_files": _FILE,
    "facility_state": "hospital string, state string",
    "new_donors": f"{_REPORT_KEY}, {_counts(NEW_DONOR_COLUMNS.values())}",
    "state_population": "state string, census_year int, population bigint",
    "state_shapes": (
        "feature_pos bigint, name string, id string, density string, path string, "
        f"geometry {GEOMETRY}"
    ),
    "district_shapes": f"shape_id bigint, state string, name string, geometry {GEOMETRY}",
    "boundary_files": _FILE,
}

# Visit delivery files may be nested in subfolders.
READ_OPTIONS = {"visit_deliveries": {"recursiveFileLookup": "true"}}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or folder in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` with its declared schema.

    By default no file is opened up front, so missing columns read as null. If the session sets
    ``CHECK_SETTING`` to true, as the CLI does, the table is validated by ``read_delivery``.
    """
    path = table_path(data_dir, name)
    schema = SCHEMAS[name]
    options = READ_OPTIONS.get(name, {})
    if spark.conf.get(CHECK_SETTING, "false") == "true":
        return read_delivery(spark, path, schema)
    return spark.read.schema(schema).options(**options).parquet(path)


def load_all(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read each of the named tables with ``load``."""
    return [load(spark, data_dir, name) for name in names]
