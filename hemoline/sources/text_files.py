"""Read a folder of text files into the DataFrame format the CSV and GeoJSON parsers expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

# By default, a file stream ignores files more than a week older than the newest one it has seen.
WATCH_OPTIONS = {"maxFileAge": "36500d"}


def read_text_files(
    spark: SparkSession, path: str, streaming: bool = False
) -> DataFrame:
    """Read each file under ``path`` as one row of ``file_id``, ``file_path`` and ``content``.

    If ``streaming`` is true, return a streaming DataFrame that picks up files as they arrive.
    """
    reader = spark.readStream.options(**WATCH_OPTIONS) if streaming else spark.read
    file_path = col("_metadata.file_path")
    return reader.text(path, wholetext=True, recursiveFileLookup=True).select(
        xxhash64(file_path).alias("file_id"),
        file_path.alias("file_path"),
        col("value").alias("content"),
    )
