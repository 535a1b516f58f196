"""Temporary storage on the cluster's shared file system, so data survives executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from hemoline.runtime.files import get_filesystem_and_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a folder in its warehouse."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse_dir.startswith("file:") and not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return f"{warehouse_dir.rstrip('/')}/hemoline-work"


def create_temp_folder(spark: SparkSession, prefix: str = "output") -> str:
    """Create a temporary folder in shared storage that is deleted when the application exits."""
    folder = f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    file_system, hadoop_path = get_filesystem_and_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, to truncate lineage and get an accurate size."""
    return _write(rows, create_temp_folder(rows.sparkSession, "work"))


class ScratchSpace:
    """Manages the intermediate tables of one job. Create one with ``scratch_space``."""

    def __init__(self) -> None:
        self._folders: dict[DataFrame, str] = {}

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as a scratch table. The job's result must not read it after cleanup."""
        folder = create_temp_folder(rows.sparkSession, "scratch")
        table = _write(rows, folder)
        self._folders[table] = folder
        return table

    def discard(self, *tables: DataFrame) -> None:
        """Delete tables returned by ``store``."""
        for table in tables:
            file_system, hadoop_path = get_filesystem_and_path(
                table.sparkSession, self._folders.pop(table)
            )
            file_system.cancelDeleteOnExit(hadoop_path)
            file_system.delete(hadoop_path, True)

    def clear(self) -> None:
        """Delete all remaining tables."""
        self.discard(*self._folders)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[ScratchSpace]:
    """Yield a ``ScratchSpace``, limiting a job's shuffle disk usage to that of its largest step.

    Within the block, each step's shuffle files are deleted as soon as its table is written.
    Intermediate tables are deleted on exit.
    """
    scratch = ScratchSpace()
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield scratch
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
        scratch.clear()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``. Unlike ``materialize``, this preserves partitioning and row order."""
    spark = rows.sparkSession
    folder = get_shared_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return rows.checkpoint()


def _write(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")
