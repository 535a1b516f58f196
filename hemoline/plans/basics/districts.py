"""Apply the state map layout to districts so they can be drawn on the same panels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, min_by

from hemoline.functions.bands import map_to_group
from hemoline.operators.joins import join_lookup
from hemoline.plans.reports.regional import state_name
from hemoline.rules import STATE_MAP, MapLayout
from hemoline.sources.tables import load_all


def apply_state_renames(
    districts: DataFrame, shapes: DataFrame, layout: MapLayout = STATE_MAP
) -> DataFrame:
    """Apply the map layout's state renames to each district's ``state``."""
    renamed = shapes.filter(col("feature_pos").isin(list(layout.renamed)))
    corrections = renamed.groupBy(col("name").alias("state")).agg(
        min_by(state_name(layout), "feature_pos").alias("corrected")
    )
    joined = join_lookup(districts, corrections, "state", how="left")
    return joined.withColumn("state", coalesce("corrected", "state")).select(
        *districts.columns
    )


def filter_mapped_districts(
    districts: DataFrame, shapes: DataFrame, layout: MapLayout = STATE_MAP
) -> DataFrame:
    """Drop districts whose state is excluded from the map."""
    excluded_shapes = shapes.filter(col("feature_pos").isin(list(layout.left_out)))
    excluded_states = excluded_shapes.select(col("name").alias("state"))
    return join_lookup(districts, excluded_states, "state", how="left_anti").select(
        *districts.columns
    )


def _load_districts_and_shapes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    districts, shapes = load_all(spark, data_dir, "district_shapes", "state_shapes")
    return districts.drop("geometry"), shapes


def correct_values_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the districts with state names corrected to match the hospital lookup."""
    return apply_state_renames(*_load_districts_and_shapes(spark, data_dir))


def exclude_rows_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the districts whose state is not excluded from the map."""
    return filter_mapped_districts(*_load_districts_and_shapes(spark, data_dir))


def split_by_membership_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each district to a map panel."""
    panel = map_to_group(col("state"), STATE_MAP.panels, STATE_MAP.main_panel)
    return correct_values_query(spark, data_dir).withColumn("panel", panel)
