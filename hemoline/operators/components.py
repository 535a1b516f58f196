"""Compute connected components by iterative graph contraction.

The first pass runs union-find within each partition. Later passes use randomised contraction
(Bögeholz, Brand and Todor, 2020): every node merges into the node with the lowest hash among
itself and its neighbours, which shrinks even a long path graph by a constant factor.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from hemoline.functions.records import explode_records, make_struct
from hemoline.runtime.kernels import runs_in_tasks
from hemoline.runtime.sizing import estimate_num_partitions
from hemoline.runtime.workspace import materialize


def connected_components(
    edges: DataFrame, place: Sequence[str] = (), task_edges: int = 1_000_000
) -> DataFrame:
    """Label each ``node`` of the edges (``a``, ``b``) with a ``component``: a member node's id.

    Edges are range-partitioned by the ``place`` columns, so for spatial graphs the first pass does
    nearly all the work. Once at most ``task_edges`` edges remain, a single task merges them. Every
    pass is materialized, so joins read plain tables and adaptive query execution (AQE) can split
    partitions skewed by high-degree nodes.
    """
    edges = edges.filter(col("a") != col("b"))
    num_partitions = max(
        estimate_num_partitions(edges), math.ceil(edges.count() / task_edges)
    )
    local_labels = materialize(
        _label_per_partition(edges.repartitionByRange(num_partitions, *place, "a", "b"))
    )
    passes = [
        materialize(
            local_labels.groupBy("node").agg(F.min("component").alias("leader"))
        )
    ]
    edges = materialize(_contract_edges(local_labels.toDF("a", "b"), passes[-1]))
    while edges.count() > task_edges:
        passes.append(materialize(_select_leaders(edges, seed=len(passes))))
        edges = materialize(_contract_edges(edges, passes[-1]))

    labels = _label_per_partition(edges.coalesce(1))
    for leaders in reversed(passes):
        leader_labels = materialize(labels.withColumnRenamed("node", "leader"))
        component = coalesce("component", "leader").alias("component")
        labels = leaders.join(leader_labels, "leader", "left").select("node", component)
    return labels


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    a, b = col("a"), col("b")
    min_endpoint = least(
        *(make_struct(rank=xxhash64(lit(seed), node), id=node) for node in (a, b))
    )
    candidates = edges.select(
        explode_records(make_struct(node=node, offer=min_endpoint) for node in (a, b))
    )
    return candidates.groupBy("node").agg(
        min_by("offer.id", "offer.rank").alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        joined = edges.join(leaders.withColumnRenamed("node", endpoint), endpoint)
        edges = joined.drop(endpoint).withColumnRenamed("leader", endpoint)
    cross_edges = edges.filter(col("a") != col("b"))
    return cross_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _label_per_partition(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").mapInArrow(
        _union_find, "node bigint, component bigint"
    )


@runs_in_tasks
def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not endpoints:
        return
    nodes, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
    left, right = node_indices.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (parent[left] != parent[right]).any():
        roots = np.stack([parent[left], parent[right]])
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
    yield pa.record_batch({"node": nodes, "component": nodes[parent]})
