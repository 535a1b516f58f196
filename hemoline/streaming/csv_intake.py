"""Exactly-once streaming ingestion of facility count CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count_if, isnull

from hemoline.functions.numbers import total
from hemoline.jobs.ingest import FacilityIngestor
from hemoline.operators.joins import drop_existing_keys
from hemoline.runtime.workspace import create_temp_folder
from hemoline.sources.store import Table
from hemoline.streaming.runner import process_available, read_table_stream

_INGESTION_LOG_SCHEMA = "file_id bigint, header_ok boolean, accepted bigint, rejected bigint, total_donation bigint"


def load_arriving_files(files_df: DataFrame, output_dir: str) -> DataFrame:
    """Stream files into ``output_dir`` with ``FacilityIngestor`` and return the ingestion log.

    The log is written last, and files already in it are skipped. If a batch fails between the
    two writes, the retry reuses the stored lines and only writes the log entries.
    """
    spark = files_df.sparkSession
    ingestor = FacilityIngestor(spark, output_dir)
    ingestion_log = Table(spark, f"{output_dir}/load_ledger", _INGESTION_LOG_SCHEMA)

    def process_batch(batch_df: DataFrame, token: str) -> None:
        new_files_df = (
            drop_existing_keys(batch_df, ingestion_log.read(), "file_id")
            if ingestion_log.exists()
            else batch_df
        )
        ingestion_log.append(
            build_ingestion_log_entries(ingestor.append(new_files_df, token)), token
        )

    process_available(files_df, output_dir, "csv_intake", process_batch)
    return ingestion_log.read()


def build_ingestion_log_entries(lines_df: DataFrame) -> DataFrame:
    """Summarize header validity, accepted and rejected line counts and total donations per file."""
    status = col("status")
    return lines_df.groupBy("file_id").agg(
        bool_or((status == "header") & isnull("reason")).alias("header_ok"),
        count_if(status == "ok").alias("accepted"),
        count_if(~status.isin("ok", "header")).alias("rejected"),
        total("daily").alias("total_donation"),
    )


def stream_csv_intake_query(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new facility count CSV files and record them in the ingestion log."""
    files_df = read_table_stream(spark, data_dir, "facility_files")
    return load_arriving_files(files_df, output_dir or create_temp_folder(spark))
