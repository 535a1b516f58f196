"""Export reports as plain Parquet for tools that do not use this library."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from hemoline.runtime.files import copy_atomically
from hemoline.sources.store import StagedWrite, Table, stage_all


def report_path(output_dir: str, name: str) -> str:
    """Return the folder that holds a report's current version as a single Parquet file."""
    return f"{output_dir}/reports/{name}"


def read_report(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read a published report as plain Parquet."""
    return spark.read.parquet(report_path(output_dir, name))


def report_history(spark: SparkSession, output_dir: str, name: str) -> Table:
    """Return a report's versioned table. DataFrames read from it stay valid after republishing."""
    return Table(spark, f"{output_dir}/report_history/{name}")


def stage_reports(
    reports: Mapping[str, DataFrame], output_dir: str
) -> dict[str, StagedWrite]:
    """Stage small, sorted reports. Committing one also publishes it to its ``report_path``.

    Every version is retained in ``<output_dir>/report_history``; the published file is a copy.
    """
    coalesced_reports = {name: df.coalesce(1) for name, df in reports.items()}
    return {
        name: table._replace(
            commit=partial(_publish, table, report_path(output_dir, name))
        )
        for name, table in stage_all(
            coalesced_reports, f"{output_dir}/report_history"
        ).items()
    }


def _publish(table: StagedWrite, folder: str) -> None:
    df = table.read()
    (file,) = df.inputFiles()
    copy_atomically(df.sparkSession, unquote(file), f"{folder}/report.parquet")
    table.commit()
