"""Read Parquet deliveries, validating the schema of every file.

Spark infers a folder's schema from a single file and fills columns missing from other files with
null. This module first reads all footers in Spark tasks, then scans each schema group separately.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, when, xxhash64
from pyspark.sql.types import StructType

from hemoline.runtime.files import qualify_path
from hemoline.runtime.kernels import runs_in_tasks

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
# Additional accepted source types, looked up by column name first and then by declared type.
_COMPATIBLE_TYPES = {
    "donor_id": _INTEGER_TYPES,
    "int": _INTEGER_TYPES,
    "bigint": _INTEGER_TYPES,
    "date": ("timestamp", "timestamp_ntz", "string"),
}
_UNSAFE_CASTS = {("string", "date"), ("bigint", "int")}
_DATETIME_PATTERN = r"\A\s*\d{4}-\d\d-\d\d([ T]\d.*)?\s*\z"


class DeliveryError(ValueError):
    """Raised when a delivery is missing or does not match the declared schema."""


class SchemaGroup(NamedTuple):
    """Files sharing source ``types`` for the required columns, with ``rows`` cast to the schema."""

    types: Mapping[str, str]
    rows: DataFrame


def read_delivery(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read all Parquet files at or below ``path``, matching columns to ``schema`` by name.

    Extra columns are dropped. Dates may be stored as timestamps or yyyy-MM-dd strings, and donor
    ids as integers. Raises ``DeliveryError`` if the delivery is missing, or if any file is
    unreadable, lacks a column or has an incompatible column type.
    """
    return reduce(
        DataFrame.union,
        (group.rows for group in read_schema_groups(spark, path, schema)),
    )


def read_schema_groups(
    spark: SparkSession, path: str, schema: str
) -> list[SchemaGroup]:
    """Read a delivery like ``read_delivery``, but return one group per source schema."""
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    files = _list_files(spark, path)
    root = qualify_path(spark, path)
    is_partitioned = any(
        re.search("=[^/]*/", unquote(file)[len(root) :]) for file in files
    )
    options = {"basePath": path} if is_partitioned else {"recursiveFileLookup": "true"}

    files_by_schema = defaultdict(list)
    for group_files in _group_by_footer(spark, files):
        files_by_schema[
            _validate_column_types(spark, group_files[0], expected_types, options)
        ] += group_files
    groups = []
    for source_types, group_files in files_by_schema.items():
        paths = (
            [path]
            if len(files_by_schema) == 1 and not is_partitioned
            else map(_escape_glob, group_files)
        )
        source_schema = ", ".join(f"`{name}` {dtype}" for name, dtype in source_types)
        df = spark.read.schema(source_schema).options(**options).parquet(*paths)
        groups.append(
            SchemaGroup(dict(source_types), _cast_to_schema(df, expected_types, path))
        )
    return groups


def require_columns(path: str, actual: Iterable[str], required: Iterable[str]) -> None:
    """Raise ``DeliveryError`` for ``path`` if ``actual`` is missing any ``required`` column."""
    missing = sorted(set(required) - set(actual))
    if missing:
        raise DeliveryError(f"{path} lacks required columns: {', '.join(missing)}")


def _list_files(spark: SparkSession, path: str) -> list[str]:
    try:
        files = (
            spark.read.schema("unread int")
            .parquet(path, recursiveFileLookup=True)
            .inputFiles()
        )
    except AnalysisException as error:
        raise DeliveryError(f"no Parquet delivery at {path}") from error
    if not files:
        raise DeliveryError(f"no Parquet delivery at {path}")
    return files


def _escape_glob(file: str) -> str:
    """Decode a file URI and escape its glob metacharacters."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file))


def _group_by_footer(spark: SparkSession, files: list[str]) -> list[list[str]]:
    if len(files) == 1:
        return [files]
    files_df = spark.createDataFrame(pa.table({"file": files}))
    footers_df = files_df.mapInArrow(_read_footers, "file string, footer string")
    groups = defaultdict(list)
    for file, footer_hash in footers_df.select("file", xxhash64("footer")).collect():
        groups[footer_hash].append(file)
    return list(groups.values())


@runs_in_tasks
def _read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def read_file_schema(file: str) -> str:
        try:
            file_system, path = pyarrow.fs.FileSystem.from_uri(file)
            return pq.read_schema(path, filesystem=file_system).to_string(
                False, False, False
            )
        except (OSError, pa.ArrowException):
            # If Arrow cannot open the file, put it in its own group for Spark to validate.
            return file

    for batch in batches:
        yield batch.append_column(
            "footer", pa.array(map(read_file_schema, batch["file"].to_pylist()))
        )


def _validate_column_types(
    spark: SparkSession,
    file: str,
    expected_types: Mapping[str, str],
    options: Mapping[str, str],
) -> tuple[tuple[str, str], ...]:
    try:
        source_types = dict(
            spark.read.options(**options).parquet(_escape_glob(file)).dtypes
        )
    except (AnalysisException, Py4JJavaError) as error:
        if isinstance(error, Py4JJavaError) and "CANNOT_READ_FILE_FOOTER" not in str(
            error
        ):
            raise
        raise DeliveryError(f"{file} is not readable as Parquet") from error
    require_columns(file, source_types, expected_types)
    for name, expected_type in expected_types.items():
        compatible_types = _COMPATIBLE_TYPES.get(name) or _COMPATIBLE_TYPES.get(
            expected_type, ()
        )
        if source_types[name] not in (expected_type, *compatible_types):
            raise DeliveryError(
                f"{file} holds {name} as {source_types[name]} instead of {expected_type}"
            )
    return tuple((name, source_types[name]) for name in expected_types)


def _cast_to_schema(
    df: DataFrame, expected_types: Mapping[str, str], path: str
) -> DataFrame:
    def cast_column(name: str, source_type: str) -> Column:
        value = col(name).try_cast(expected_types[name])
        is_date_string = (source_type, expected_types[name]) == ("string", "date")
        return (
            when(col(name).rlike(_DATETIME_PATTERN), value) if is_date_string else value
        )

    for name, source_type in df.dtypes:
        if (source_type, expected_types[name]) in _UNSAFE_CASTS:
            invalid_df = df.filter(
                isnotnull(name) & isnull(cast_column(name, source_type))
            )
            if invalid_row := invalid_df.select(name).first():
                raise DeliveryError(
                    f"{path} holds an unreadable {name}: {invalid_row[0]!r}"
                )
    source_types = dict(df.dtypes)
    return df.select(
        *(cast_column(name, source_types[name]).alias(name) for name in expected_types)
    )
