"""The latest day's donations as a flow diagram from state to hospital to blood type."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit

from hemoline.functions.numbers import sum_across_columns, column_totals
from hemoline.functions.records import explode_records, make_struct
from hemoline.operators.dictionary import encode_labels
from hemoline.operators.series import filter_latest_date
from hemoline.rules import BLOOD_COLUMNS, BLOOD_TYPES
from hemoline.runtime.workspace import materialize
from hemoline.sources.store import publish_all
from hemoline.sources.tables import load_all

LEVELS = ("state", "hospital", "blood_type")


class FlowGraph(NamedTuple):
    """A graph of ``nodes`` (``id``, ``level``, ``label``) and weighted ``edges``."""

    nodes: DataFrame
    edges: DataFrame


def build_flow_links(counts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Build edges between node labels, with the ``depth`` of each source node.

    Each hospital has one incoming edge from its state and one outgoing edge per blood type.
    """
    latest_totals = (
        filter_latest_date(counts, "report_date")
        .groupBy("hospital")
        .agg(*column_totals(BLOOD_COLUMNS))
    )
    hospital = col("hospital")
    blood_counts = [col(name) for name in BLOOD_COLUMNS]
    links = [(0, col("state"), hospital, sum_across_columns(blood_counts))]
    links += [
        (1, hospital, blood_type, amount)
        for blood_type, amount in zip(BLOOD_TYPES, blood_counts)
    ]
    return latest_totals.join(lookup, "hospital", "left").select(
        explode_records(
            make_struct(
                depth=depth, source_label=source, target_label=target, donations=amount
            )
            for depth, source, target, amount in links
        )
    )


def flow_graph(counts: DataFrame, lookup: DataFrame) -> FlowGraph:
    """Assign zero-based node IDs ordered by level and label, and add them to the edges.

    Hospitals without a state share a single parent node with a null label.
    """
    endpoints = {
        "source_id": (col("depth"), col("source_label")),
        "target_id": (col("depth") + 1, col("target_label")),
    }
    nodes, edges = encode_labels(
        materialize(build_flow_links(counts, lookup)), endpoints
    )
    return FlowGraph(
        nodes.select("id", _level_name().alias("level"), "label"),
        edges.select(
            "source_id",
            "target_id",
            _level_name().alias("source_level"),
            "source_label",
            "target_label",
            "donations",
        ),
    )


def _level_name() -> Column:
    return get(lit(list(LEVELS)), "depth")


def flow_graph_query(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the edges of the latest day's flow from state to hospital to blood type.

    If ``output_dir`` is set, write both the edges and the nodes there.
    """
    nodes, edges = flow_graph(
        *load_all(spark, data_dir, "facility_daily", "facility_state")
    )
    outputs = {"flow_graph": edges, "flow_nodes": nodes}
    return (publish_all(outputs, output_dir) if output_dir else outputs)["flow_graph"]


def flow_nodes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes of the flow diagram with their IDs."""
    return flow_graph(
        *load_all(spark, data_dir, "facility_daily", "facility_state")
    ).nodes
