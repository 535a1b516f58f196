"""Helpers for building test tables and comparing query results."""

import math
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hemoline.sources.tables import SCHEMAS

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}

day = date.fromisoformat


def make_arrow_table(schema, rows):
    """Build an Arrow table, padding short rows with nulls. ``schema`` is a table name or DDL."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark, schema, rows):
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def append_rows(data_dir, table_name, rows, subfolder=""):
    """Append ``rows`` to a table in ``data_dir`` as a new Parquet file."""
    table_dir = Path(data_dir) / f"{table_name}.parquet" / subfolder
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    pq.write_table(
        make_arrow_table(table_name, rows), table_dir / f"{file_index:03d}.parquet"
    )


def write_tables(data_dir, **tables):
    """Write the given tables to ``data_dir``; all other tables are written empty."""
    for name in SCHEMAS:
        append_rows(data_dir, name, tables.get(name, []))
    return str(data_dir)


def run_sql(sql, data_dir):
    """Run ``sql`` in DuckDB against ``data_dir`` and return the Spark-style dtypes and rows."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            if path.stem in sql:
                connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        result = connection.sql(sql)
        types = [SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in result.types]
        return list(zip(result.columns, types)), result.fetchall()


def collect_sorted_rows(df, *columns):
    """Collect the rows of a DataFrame as a sorted list of tuples."""
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=_row_sort_key)


def assert_same_rows(actual, expected):
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df, sql, data_dir):
    expected_dtypes, expected_rows = run_sql(sql, data_dir)
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    assert_same_rows(df.collect(), expected_rows)


def _values_match(found, wanted):
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return found == wanted


def _row_sort_key(row):
    """Return a sort key that compares floats last, since their trailing digits may differ."""
    exact = [
        (0,) if value is None or isinstance(value, float) else (1, value)
        for value in row
    ]
    floats = [
        (1, round(value, 6)) if isinstance(value, float) else (0,) for value in row
    ]
    return exact + floats
