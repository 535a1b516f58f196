"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard has many virtual nodes on a hash ring. A row is assigned to the first node clockwise from
its key's hash whose shard is not full. The load bound guarantees balance, and the ring keeps most
rows in place when shards or rows are added.

Rows need not be assigned one at a time. All rows between two adjacent nodes (an *arc*) probe the
same sequence of nodes, so overflow is planned from one count per arc and applied by row rank.
"""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    from_json,
    get,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from hemoline.llm.corpus import (
    DOC_KEY,
    deduplicate_documents,
    doc_key_columns,
    join_document_results,
)
from hemoline.operators.ordering import ascending, with_row_numbers
from hemoline.runtime.sizing import estimate_num_partitions
from hemoline.runtime.workspace import scratch_space


@dataclass(frozen=True)
class HashRing:
    """A consistent hash ring of ``shards`` shards, each with ``virtual_nodes`` virtual nodes.

    ``slack`` is the fraction by which a shard may exceed the mean load. With zero slack, row counts
    differ by at most one. Higher slack moves fewer rows when shards or rows are added.
    """

    shards: int = 8
    virtual_nodes: int = 256
    slack: float = 0.0

    def __post_init__(self) -> None:
        if self.shards < 1 or self.virtual_nodes < 1 or self.slack < 0:
            raise ValueError(
                "a ring needs shards and virtual nodes, and no negative slack"
            )

    def nodes(self) -> list[tuple[int, int]]:
        """Return ``(position, shard)`` for each virtual node, in clockwise order."""
        return sorted(
            (_ring_position(f"{shard}/{node_idx}"), shard)
            for shard in range(self.shards)
            for node_idx in range(self.virtual_nodes)
        )

    def capacities(self, num_rows: int) -> list[int]:
        """Return each shard's row capacity for a total of ``num_rows`` rows."""
        if self.slack:
            return [math.ceil((1 + self.slack) * num_rows / self.shards)] * self.shards
        return [
            num_rows // self.shards + (shard < num_rows % self.shards)
            for shard in range(self.shards)
        ]


def assign_shards(df: DataFrame, key: Column, ring: HashRing = HashRing()) -> DataFrame:
    """Assign each row a ``shard`` and a gapless, pseudo-random ``slot`` within that shard.

    ``df`` must have a ``doc_id`` column. Duplicate keys are assigned first, so rows with the same
    key share a shard unless duplicate-key rows alone fill it. The load bound still holds in that
    case: the remaining rows overflow clockwise, in id order. Null is treated as a regular key.
    Every row gets its own slot, including duplicate rows and rows with a null id. The two columns
    replace any with the same name, and empty input returns no rows.
    """
    nodes = ring.nodes()
    row_struct = struct("*").alias("row")
    with scratch_space(df.sparkSession) as scratch:
        hashed = scratch.store(
            df.select("doc_id", xxhash64(key).alias("point"), row_struct)
        )
        duplicate_keys = scratch.store(
            hashed.groupBy("point").count().filter("count > 1")
        )
        arc = _count_below([position for position, _ in nodes], col("point")) % len(
            nodes
        )
        assignment_order = arc + when(isnull("count"), len(nodes)).otherwise(0)
        pending = scratch.store(
            hashed.join(duplicate_keys, "point", "left").withColumn(
                "turn", assignment_order
            )
        )
        end_ranks, shards, loads = _plan_assignments(
            dict(pending.groupBy("turn").count().collect()), ring
        )

        ranked = with_row_numbers(
            pending, ascending("turn", "point", "doc_id"), "rank", start=1
        )
        shard = get(_array_literal(shards), _count_below(end_ranks, col("rank"))).cast(
            "int"
        )
        assigned = ranked.select(
            "row", shard.alias("shard"), xxhash64("doc_id", "point").alias("lot")
        )
        ordered = with_row_numbers(assigned, ascending("shard", "lot"), "place")
    slot = col("place") - get(_array_literal([0, *accumulate(loads)]), col("shard"))
    output_row = col("row").withField("shard", col("shard")).withField("slot", slot)
    return ordered.select(output_row.alias("row")).select("row.*")


def write_shards(
    docs: DataFrame, path: str, key: Column, ring: HashRing = HashRing()
) -> None:
    """Write ``docs`` as Parquet to new ``<path>/shard=<n>`` partitions, sorted by slot.

    Shard assignment uses only ids and hashes. Duplicate rows of a document are all written, each
    taking its remaining columns from one representative row.
    """
    keys = docs.select("doc_id", *doc_key_columns(), xxhash64(key).alias("key"))
    assignments = assign_shards(keys, col("key"), ring).select(
        *DOC_KEY, "shard", "slot"
    )
    (
        join_document_results(deduplicate_documents(docs), assignments)
        .repartitionByRange(estimate_num_partitions(docs), "shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(path)
    )


def _plan_assignments(
    row_counts: Mapping[int, int], ring: HashRing
) -> tuple[list[int], list[int], list[int]]:
    """Allocate ranges of ranked rows to shards without exceeding shard capacities.

    ``row_counts`` is keyed by ``turn``: the arc index for duplicate keys, or the arc index plus
    the node count for unique keys.

    Returns the last rank and the shard of each range, and the load of each shard.
    """
    node_shards = [shard for _, shard in ring.nodes()]
    capacities = ring.capacities(sum(row_counts.values()))
    loads = [0] * ring.shards
    range_sizes, shards = [], []
    for node, remaining in sorted(row_counts.items()):
        while remaining:
            shard = node_shards[node % len(node_shards)]
            if allocated := min(remaining, capacities[shard] - loads[shard]):
                range_sizes.append(allocated)
                shards.append(shard)
                loads[shard] += allocated
            node, remaining = node + 1, remaining - allocated
    return list(accumulate(range_sizes)), shards, loads


def _ring_position(node_name: str) -> int:
    return int.from_bytes(
        hashlib.blake2b(node_name.encode(), digest_size=8).digest(), "big", signed=True
    )


def _array_literal(values: Sequence[int]) -> Column:
    return from_json(lit(json.dumps(values)), "array<long>")


def _count_below(sorted_values: Sequence[int], value: Column) -> Column:
    """Count the ``sorted_values`` that are less than ``value``, using binary search."""
    values_array = _array_literal(sorted_values)
    steps = lit([2**bit for bit in range(len(sorted_values).bit_length(), -1, -1)])

    def advance(count: Column, step: Column) -> Column:
        return when(
            get(values_array, count + step - 1) < value, count + step
        ).otherwise(count)

    return aggregate(steps, lit(0), advance)
