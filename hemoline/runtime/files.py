"""Utilities for small files on the cluster's Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = get_filesystem_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(path)


def copy_atomically(spark: SparkSession, source: str, path: str) -> None:
    """Copy ``source`` to ``path``, overwriting atomically so readers never see a partial file."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    if file_system.getScheme() == "file":
        # Bypass checksums, as the sidecar file cannot be replaced in the same atomic rename.
        file_system = file_system.getRawFileSystem()
    hadoop = spark._jvm.org.apache.hadoop.fs
    conf = file_system.getConf()
    temp_path = hadoop.Path(hadoop_path.getParent(), f"_{uuid.uuid4().hex}.draft")
    hadoop.FileUtil.copy(
        *get_filesystem_and_path(spark, source), file_system, temp_path, False, conf
    )
    if file_system.getUri().getScheme() != "file":
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileContext.getFileContext(file_system.getUri(), conf).rename(
            temp_path, hadoop_path, options
        )
    elif not file_system.rename(temp_path, hadoop_path):
        raise OSError(f"could not write {path}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path, including its scheme."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def get_filesystem_and_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
