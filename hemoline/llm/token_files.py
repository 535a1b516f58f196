"""Read and write a tokenised corpus as ORC files.

``<path>/tokens`` holds one file per range of document ids, in ascending order. ORC stores the ids
with integer run-length encoding, in stripes that can be read in parallel. The row indexes and the
Bloom filters on ``doc_id`` let a reader skip files, stripes and row groups.

``<path>/manifest`` has one row per file, with the file's starting token offset in the corpus. It is
written last, so its presence marks the corpus as complete.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from hemoline.llm import arrays
from hemoline.llm.batches import iter_chunk_slices, with_arrow_columns
from hemoline.llm.corpus import DOC_KEY, doc_key_columns, text_or_empty
from hemoline.llm.tokenization import ENCODER_CHUNK_BYTES, Encoder, load_encoder
from hemoline.operators.joins import join_lookup
from hemoline.runtime.sizing import estimate_num_partitions

_TOKEN_SCHEMA = (
    "doc_id long, file_no int, file_start long, n_tokens long, ids array<int>"
)
_MANIFEST_SCHEMA = "file_no int, first_doc_id long, last_doc_id long, n_docs long, n_tokens long, start long"


@dataclass(frozen=True)
class OrcLayout:
    """ORC settings that control read parallelism and data skipping granularity."""

    stripe_bytes: int = 2**24
    index_rows: int = 1000
    bloom_false_positives: float = 0.01
    compression: str = "zstd"

    def options(self) -> dict[str, str]:
        """Return the layout as options for Spark's ORC writer."""
        return {
            "compression": self.compression,
            "orc.stripe.size": str(self.stripe_bytes),
            "orc.rows.between.memory.checks": "1",
            "orc.create.index": "true",
            "orc.row.index.stride": str(self.index_rows),
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": str(self.bloom_false_positives),
        }


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    layout: OrcLayout = OrcLayout(),
    files: int | None = None,
    special_as_text: bool = False,
) -> None:
    """Encode every ``text``, append ``end_id`` and write the ids in ascending ``doc_id`` order.

    ``path`` must not already contain a corpus. The number of ``files`` defaults to an estimate from
    the input size. Null or empty text produces only the end id. Every row is written, including
    duplicates; rows with a null id come last. Other columns are dropped. Empty input produces an
    empty corpus.
    """
    spark = docs.sparkSession
    encoder = load_encoder(spark, tokenizer_path, special_as_text)
    texts = docs.select(
        col("doc_id").cast("long"),
        text_or_empty().alias("text"),
        *doc_key_columns(),
        spark_partition_id().alias("origin"),
    )
    # Sort before encoding, so that sampling for range partitioning does not run the tokenizer.
    (
        texts.repartitionByRange(
            files or estimate_num_partitions(docs), *DOC_KEY, "origin"
        )
        .sortWithinPartitions(*DOC_KEY)
        .select("doc_id", spark_partition_id().alias("file_no"), "text")
        .mapInArrow(partial(_encode_file, encoder, end_id), _TOKEN_SCHEMA)
        .write.options(**layout.options())
        .orc(f"{path}/tokens")
    )
    _build_manifest(spark.read.schema(_TOKEN_SCHEMA).orc(f"{path}/tokens")).write.orc(
        f"{path}/manifest"
    )


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the document id range, size and ``start`` offset of each file in a corpus."""
    return spark.read.schema(_MANIFEST_SCHEMA).orc(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id``, ``start`` (the token offset in the corpus), ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` are pushed down to the ORC reader, which uses its indexes to skip data.
    """
    tokens = spark.read.schema(_TOKEN_SCHEMA).orc(f"{path}/tokens")
    tokens_with_offsets = join_lookup(
        tokens, read_manifest(spark, path).select("file_no", "start"), "file_no"
    )
    start = (col("start") + col("file_start")).alias("start")
    return tokens_with_offsets.select("doc_id", start, "n_tokens", "ids")


def with_checksums(tokens: DataFrame) -> DataFrame:
    """Add ``ids_crc32``, the CRC-32 of ``ids`` as little-endian unsigned 32-bit integers."""
    return with_arrow_columns(
        tokens, _compute_checksums, [col("ids")], "ids_crc32 long"
    )


def _build_manifest(tokens: DataFrame) -> DataFrame:
    file_stats = tokens.groupBy("file_no").agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        count("*").alias("n_docs"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("file_no"))
    return file_stats.withColumn("start", cumulative_tokens - col("n_tokens"))


def _encode_file(
    encoder: Callable[[], Encoder], end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokens_written = 0
    for batch in batches:
        for chunk_slice in iter_chunk_slices(batch["text"], ENCODER_CHUNK_BYTES):
            ids, offsets = encoder().encode(batch["text"][chunk_slice], end_id)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][chunk_slice],
                    "file_no": batch["file_no"][chunk_slice],
                    "file_start": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": arrays.to_lists(ids, offsets),
                }
            )
            tokens_written += len(ids)


def _compute_checksums(lists: pa.Array) -> dict[str, np.ndarray]:
    ids, offsets = arrays.from_lists(lists)
    ids = ids.to_numpy().astype("<u4")
    return {
        "ids_crc32": np.array(
            [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets.tolist())]
        )
    }
