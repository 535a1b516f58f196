"""Helpers for reading landing directories as streams and processing all available data.

Every job processes the files added since its checkpoint and then stops, so it can be scheduled at
any frequency. No job sets a watermark, so late corrections are never dropped. Files must be
written to a landing directory atomically, but may arrive before their delivery is logged.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from hemoline.plans.quality.deliveries import split_by_log
from hemoline.sources.store import Table, stored_schema
from hemoline.sources.tables import READ_OPTIONS, SCHEMAS, table_path
from hemoline.sources.text_files import WATCH_OPTIONS

# Reloads the deliveries table. A DataFrame's file listing is fixed at creation, so it would miss a
# delivery that is logged and arrives between then and the start of a batch.
DeliveryLog = Callable[[], DataFrame]

# Keep state on disk in RocksDB and checkpoint only the changelog.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_settings_lock = threading.Lock()


def read_table_stream(
    spark: SparkSession, data_dir: str, table_name: str, batch_bytes: int | None = 2**38
) -> DataFrame:
    """Read a table's Parquet files as a stream, using its declared schema.

    A backlog is split into batches of about ``batch_bytes`` to limit reprocessing after a restart.
    ``None`` reads all available files in one batch, so multi-file deliveries are not split.
    """
    options = WATCH_OPTIONS | READ_OPTIONS.get(table_name, {})
    reader = spark.readStream.schema(SCHEMAS[table_name]).options(**options)
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    # A glob pattern lets the path match either a single file or a directory.
    return reader.parquet(table_path(data_dir, f"{{{table_name}}}"))


def process_available(
    stream: DataFrame,
    output_dir: str,
    job_name: str,
    process_batch: Callable[[DataFrame, str], None],
) -> None:
    """Call ``process_batch`` on the new or changed rows of ``stream`` until none remain.

    An unfinished batch is replayed on restart, so ``process_batch`` must be idempotent. Its second
    argument is a batch token that is stable across retries.
    """
    spark = stream.sparkSession

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        process_batch(batch_df, f"{query_id}/{batch_id}")

    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(handle_batch)
        .trigger(availableNow=True)
    )
    with _temporary_state_settings(spark):
        query = writer.start(checkpointLocation=f"{output_dir}/checkpoints/{job_name}")
    query.awaitTermination()


def process_available_deliveries(
    stream: DataFrame,
    load_delivery_log: DeliveryLog,
    output_dir: str,
    job_name: str,
    process_batch: Callable[[DataFrame, DataFrame], None],
) -> None:
    """Like ``process_available``, but pass only rows of logged deliveries, along with the log.

    Unlogged rows are buffered in a pending table that is rechecked on every batch and every run.
    """
    pending = Table(
        stream.sparkSession, f"{output_dir}/pending/{job_name}", stored_schema(stream)
    )

    def process_or_buffer(df: DataFrame, **metadata: str) -> None:
        delivery_log = load_delivery_log()
        logged_df, unlogged_df = split_by_log(df, delivery_log)
        process_batch(logged_df, delivery_log)
        has_pending = not unlogged_df.isEmpty()
        if has_pending or pending.note("waiting"):
            pending.replace(unlogged_df, waiting=has_pending, **metadata)

    def handle_batch(batch_df: DataFrame, batch_token: str) -> None:
        # The pending table is written last, so a batch recorded in its metadata has completed.
        if batch_token != pending.note("batch"):
            process_or_buffer(batch_df.union(pending.read()), batch=batch_token)

    process_available(stream, output_dir, job_name, handle_batch)
    if (
        pending.note("waiting")
        and not split_by_log(pending.read(), load_delivery_log())[0].isEmpty()
    ):
        process_or_buffer(pending.read())


@contextmanager
def _temporary_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily set any missing state store configs; a streaming query copies them on start."""
    with _settings_lock:
        missing_keys = [
            key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in missing_keys:
            spark.conf.set(key, _STATE_SETTINGS[key])
        try:
            yield
        finally:
            for key in missing_keys:
                spark.conf.unset(key)
