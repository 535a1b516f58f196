"""Helpers for running NumPy code in Spark tasks on chunks of bounded size."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from hemoline.llm import arrays

CHUNK_BYTES = 2**20

Tool = TypeVar("Tool")


def iter_chunk_slices(
    values: pa.Array, chunk_size: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Split a string or list array into row slices of about ``chunk_size`` bytes or elements."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    offsets = arrays.lengths_to_offsets(length_fn(values).fill_null(0).to_numpy())
    chunk_starts = np.flatnonzero(
        arrays.change_mask(offsets[:-1] // chunk_size)
    ).tolist()
    return (slice(*bounds) for bounds in pairwise([*chunk_starts, len(values)]))


def with_arrow_columns(
    df: DataFrame,
    compute: Callable[..., Mapping[str, np.ndarray | pa.Array]],
    inputs: Iterable[Column],
    output_ddl: str,
    portion: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``output_ddl`` by applying ``compute`` to ``inputs`` as Arrow arrays.

    Only the input columns leave the JVM. They are passed in chunks of about ``portion`` bytes or
    elements, measured on the first input. New columns replace existing ones of the same name.
    """
    schema = StructType.fromDDL(output_ddl)
    arrow_type = to_arrow_type(schema)

    def compute_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch.field(0), portion):
                yield arrays.to_struct_array(**compute(*batch[chunk].flatten())).cast(
                    arrow_type
                )
        pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so that a later filter on its output does not evaluate it twice.
    compute_udf = arrow_udf(compute_in_chunks, schema).asNondeterministic()
    input_struct = struct(
        *(column.alias(f"input_{n}") for n, column in enumerate(inputs))
    )
    result_col = f"result_{uuid.uuid4().hex}"
    return (
        df.withColumn(result_col, compute_udf(input_struct))
        .withColumns({name: col(result_col)[name] for name in schema.names})
        .drop(result_col)
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by ``key`` so that no group is split across batches.

    Unlike ``applyInArrow``, this lets one call handle thousands of small groups.
    """
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = int(
            np.flatnonzero(arrays.change_mask(batch[key].to_numpy()))[-1]
        )
        if last_group_start or pending and pending[-1][key][-1] != batch[key][0]:
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def broadcast_cached_factory(
    spark: SparkSession, definition: str | bytes, build: Callable[[Any], Tool]
) -> Callable[[], Tool]:
    """Broadcast a model ``definition`` and return a function that lazily builds it in a task.

    A Python worker reuses a broadcast value across a job's tasks, so it builds the model only once.
    """
    broadcast = spark.sparkContext.broadcast({"definition": definition})

    def get_or_build() -> Tool:
        if "built" not in broadcast.value:
            broadcast.value["built"] = build(broadcast.value["definition"])
        return broadcast.value["built"]

    return get_or_build
