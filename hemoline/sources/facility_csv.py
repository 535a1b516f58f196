"""CSV readers for facility counts: strict for the daily delivery, permissive for archives."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    raise_error,
    regexp_replace,
    size,
    split,
    transform,
    when,
)

from hemoline.functions.bands import first_match
from hemoline.functions.dates import parse_iso_date
from hemoline.functions.records import pushdown_barrier
from hemoline.functions.text import split_csv_line, csv_value, parse_count
from hemoline.rules import CORE_COUNTS, DONOR_TYPE_COLUMNS
from hemoline.runtime.sizing import split_and_rebalance
from hemoline.sources.parquet_delivery import DeliveryError, require_columns

REQUIRED_HEADERS = ("date", "hospital", *CORE_COUNTS)
TYPED_COLUMNS = ("report_date", "hospital", *CORE_COUNTS)

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Using a null marker that never occurs in the data preserves quoted empty fields as empty strings.
_NULL_MARKER = chr(0xFFFF)
_BYTE_ORDER_MARK = chr(0xFEFF)


def read_facility_csv(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read CSV files as typed counts, resolving columns by header name.

    A missing delivery or column raises ``DeliveryError`` immediately. A malformed value, or a
    header mismatch between files, fails the Spark job that reads it. ``multiline`` allows line
    breaks in quoted fields, but limits parallelism to one task per file.
    """
    # Disable column pruning so the parser detects lines with too few or too many fields.
    reader = spark.read.options(**_CSV_OPTIONS, columnPruning=False)
    try:
        raw_df = reader.csv(
            path,
            mode="FAILFAST",
            enforceSchema=False,
            multiLine=multiline,
            nullValue=_NULL_MARKER,
        )
    except AnalysisException as error:
        raise DeliveryError(f"no CSV delivery at {path}") from error
    require_columns(path, raw_df.columns, REQUIRED_HEADERS)

    def parse_or_raise(header: str) -> Column:
        field = col(header)
        parse_error = raise_error(concat(lit(f"malformed {header} in {path}: "), field))
        return coalesce(_parse_field(header, field), when(field != "", parse_error))

    headers = [
        *REQUIRED_HEADERS,
        *(name for name in DONOR_TYPE_COLUMNS if name in raw_df.columns),
    ]
    return raw_df.select(
        *(parse_or_raise(header).alias(_header_to_column(header)) for header in headers)
    )


def write_facility_csv(counts_df: DataFrame, path: str) -> None:
    """Write counts to a new folder as CSV that round-trips through ``read_facility_csv``."""
    counts_df.withColumnRenamed("report_date", "date").write.options(
        **_CSV_OPTIONS
    ).csv(path)


def parse_facility_files(files: DataFrame) -> DataFrame:
    """Parse a DataFrame of CSV files, validating each line against its file's header.

    Returns ``file_id``, ``file_path``, ``line_no``, ``raw_line``, ``status``, ``reason`` and the
    ``TYPED_COLUMNS``. Data lines have status 'ok', 'bad_line' or 'bad_header'. Every file, even an
    empty one, also produces one 'header' row, with a ``reason`` if its header is invalid.
    """
    split_fields = pushdown_barrier(fields=split_csv_line(col("raw_line")))
    lines_df = split_and_rebalance(files, _lines).select("*", split_fields)
    raw_columns = {
        f"{header}_field": get("fields", col("places")[i] - 1)
        for i, header in enumerate(REQUIRED_HEADERS)
    }
    text_columns = {
        f"{header}_text": csv_value(col(f"{header}_field"))
        for header in REQUIRED_HEADERS
    }
    typed_columns = {
        _header_to_column(header): _parse_field(header, col(f"{header}_text"))
        for header in REQUIRED_HEADERS
    }
    parsed_df = (
        lines_df.withColumns(raw_columns)
        .withColumns(text_columns)
        .select("*", pushdown_barrier(**typed_columns))
    )

    reason = col("reason")
    status = first_match(
        [
            (col("is_header"), "header"),
            (col("header_fault").isNotNull(), "bad_header"),
            (reason.isNotNull(), "bad_line"),
        ],
        "ok",
    )
    return parsed_df.withColumn(
        "reason", coalesce("header_fault", _line_rejection_reason())
    ).select(
        "file_id",
        "file_path",
        "line_no",
        "raw_line",
        status.alias("status"),
        "reason",
        *(when(status == "ok", col(name)).alias(name) for name in TYPED_COLUMNS),
    )


def _lines(files: DataFrame) -> DataFrame:
    """Explode each file into its header and non-empty lines, with the header's column positions."""
    content = regexp_replace(coalesce("content", lit("")), rf"\A{_BYTE_ORDER_MARK}", "")
    first_line = coalesce(get(array_remove("lines", ""), 0), lit(""))
    header_names = coalesce(
        transform(split_csv_line(col("header")), csv_value), array()
    )
    missing_headers = array_except(lit(list(REQUIRED_HEADERS)), "names")
    header_error = concat(lit("header lacks "), array_join(missing_headers, ", "))
    positions = [
        array_position("names", header).cast("int") for header in REQUIRED_HEADERS
    ]
    with_header_df = (
        files.select("file_id", "file_path", split(content, r"\r?\n").alias("lines"))
        .withColumn("header", first_line)
        .withColumn("names", header_names)
        .withColumns(
            {
                "header_no": array_position("lines", col("header")),
                "header_fault": when(size(missing_headers) > 0, header_error),
                "places": array(*positions),
                "width": size("names"),
            }
        )
    )
    file_columns = (
        "file_id",
        "file_path",
        "header_no",
        "header_fault",
        "places",
        "width",
    )
    return (
        with_header_df.select(
            *file_columns, posexplode_outer("lines").alias("line_no", "raw_line")
        )
        .withColumn("line_no", col("line_no") + 1)
        .withColumn("is_header", col("line_no") == col("header_no"))
        .filter(col("is_header") | (col("raw_line") != ""))
    )


def _line_rejection_reason() -> Column:
    malformed_checks = [
        (
            isnotnull(f"{header}_text") & isnull(_header_to_column(header)),
            f"malformed {header}",
        )
        for header in REQUIRED_HEADERS
    ]
    return first_match(
        [
            (col("is_header"), None),
            (col("fields").isNull(), "unclosed quote"),
            (size("fields") != col("width"), "field count differs from the header"),
            *malformed_checks,
        ]
    )


def _header_to_column(header: str) -> str:
    return "report_date" if header == "date" else header


def _parse_field(header: str, text: Column) -> Column:
    if header == "hospital":
        return text
    return parse_iso_date(text) if header == "date" else parse_count(text)
