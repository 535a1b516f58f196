"""The state map: donations per state over a trailing window equal to the shelf life of blood.

Only reports in the window are read, and they are aggregated by state before the join to the shapes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, concat_ws, date_add, lit

from hemoline.functions.bands import first_match, map_to_group
from hemoline.functions.geometry import compute_centroid
from hemoline.functions.numbers import format_percent, min_max_scale
from hemoline.operators.series import trailing_days, trailing_days_start
from hemoline.operators.summaries import sum_by_key
from hemoline.plans.facilities.counts import sum_by_state
from hemoline.plans.geography.shapes import compute_group_bounds
from hemoline.rules import STATE_MAP, WINDOW_DAYS, MapLayout
from hemoline.sources.store import publish_all
from hemoline.sources.tables import load_all

MAP_INPUTS = ("facility_daily", "facility_state", "state_shapes")


def filter_mapped_shapes(shapes: DataFrame, layout: MapLayout = STATE_MAP) -> DataFrame:
    """Drop the boundary features that ``layout`` excludes from the map."""
    return shapes.filter(~col("feature_pos").isin(list(layout.left_out)))


def state_name(layout: MapLayout = STATE_MAP) -> Column:
    """Return a feature's name, applying the layout's overrides to match the hospital lookup."""
    overrides = (
        (col("feature_pos") == pos, name) for pos, name in layout.renamed.items()
    )
    return first_match(overrides, col("name"))


def build_map_regions(shapes: DataFrame, layout: MapLayout = STATE_MAP) -> DataFrame:
    """Return each shape on the map with its ``state`` and ``panel``."""
    state = state_name(layout)
    panel = map_to_group(state, layout.panels, layout.main_panel)
    return filter_mapped_shapes(shapes, layout).select(
        "feature_pos", state.alias("state"), panel.alias("panel"), "geometry"
    )


def state_totals(
    counts: DataFrame, lookup: DataFrame, days: int = WINDOW_DAYS
) -> DataFrame:
    """Sum ``reports`` and ``total_donation`` by state, starting ``days`` before the latest date."""
    measures = {"reports": lit(1), "total_donation": col("daily")}
    recent_counts = trailing_days(counts, "report_date", days).withColumns(measures)
    return sum_by_state(recent_counts, lookup, list(measures))


def regional_totals(
    counts: DataFrame,
    lookup: DataFrame,
    shapes: DataFrame,
    days: int = WINDOW_DAYS,
    layout: MapLayout = STATE_MAP,
) -> DataFrame:
    """Return each map shape's total, share, colour intensity, panel, label and centroid.

    Shares and intensities are computed over the displayed shapes, so states without a shape are
    excluded from both. See ``panel_bounds`` for the bounding box of each panel.
    """
    regions = build_map_regions(shapes, layout).withColumn(
        "centre", compute_centroid(col("geometry"))
    )
    donations = col("total_donation")
    global_window = Window.partitionBy()
    intensity = min_max_scale(
        donations,
        F.min(donations).over(global_window),
        F.max(donations).over(global_window),
    )
    return (
        regions.join(state_totals(counts, lookup, days), "state", "left")
        .withColumns(
            {
                "pct": format_percent(
                    donations, F.sum(donations).over(global_window), 2
                ).cast("double"),
                "intensity": intensity,
                "window_start": trailing_days_start(counts, "report_date", days),
            }
        )
        .select(
            "feature_pos",
            "state",
            "total_donation",
            "pct",
            "intensity",
            "panel",
            col("centre.x").alias("centroid_x"),
            col("centre.y").alias("centroid_y"),
            _format_label().alias("label"),
            "window_start",
            date_add("window_start", days).alias("window_end"),
        )
    )


def panel_bounds(shapes: DataFrame, layout: MapLayout = STATE_MAP) -> DataFrame:
    """Return the bounding box of each map panel."""
    return compute_group_bounds(build_map_regions(shapes, layout), "panel")


def _format_label() -> Column:
    lines = (col("state"), col("total_donation"), concat("pct", lit("%")))
    return concat_ws(
        "\n", *(coalesce(line.cast("string"), lit("n/a")) for line in lines)
    )


def regional_totals_query(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the state map: each state's donations in the last 49 days, ready to plot.

    If ``output_dir`` is set, write both the totals and the panel bounding boxes there.
    """
    counts, lookup, shapes = load_all(spark, data_dir, *MAP_INPUTS)
    outputs = {
        "regional_totals": regional_totals(counts, lookup, shapes),
        "panel_bounds": panel_bounds(shapes),
    }
    return (publish_all(outputs, output_dir) if output_dir else outputs)[
        "regional_totals"
    ]


def map_panels_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounding box and donation total of each state map panel."""
    counts, lookup, shapes = load_all(spark, data_dir, *MAP_INPUTS)
    panel_totals = sum_by_key(
        regional_totals(counts, lookup, shapes), ["panel"], ["total_donation"]
    )
    return panel_bounds(shapes).join(panel_totals, "panel")
