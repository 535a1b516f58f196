"""Version history of facility reports, for tracing a published figure to the data known then."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, xxhash64

from hemoline.jobs.facility_store import REPORT_KEY
from hemoline.operators.joins import join_lookup
from hemoline.operators.neighbours import quantile_boundaries, with_lag_lead
from hemoline.operators.summaries import drop_null_keys
from hemoline.rules import ACCEPTED_STATUS, CORE_COUNTS
from hemoline.runtime.sizing import get_shuffle_partitions
from hemoline.runtime.workspace import materialize
from hemoline.sources.store import publish
from hemoline.sources.tables import load_all

_MAX_SLICES = 10_000


def facility_revision_history(
    updates: DataFrame, deliveries: DataFrame, task_rows: int = 20_000
) -> DataFrame:
    """Return one row per accepted update that changed a report, with its validity interval.

    Skewed report keys, those with more than ``task_rows`` updates, are split into ``update_id``
    ranges so that no single task has to sort their entire history.
    """
    accepted_deliveries = deliveries.filter(col("http_status") == ACCEPTED_STATUS)
    accepted_updates = join_lookup(
        drop_null_keys(updates, *REPORT_KEY), accepted_deliveries, "delivery_id"
    ).select(
        *REPORT_KEY, "update_id", "landed_at", struct(*CORE_COUNTS).alias("counts")
    )
    hashed = accepted_updates.withColumn("report", xxhash64(*REPORT_KEY))
    skewed_keys = (
        hashed.groupBy("report")
        .count()
        .filter(col("count") > task_rows)
        .select("report")
    )
    if skewed_keys.isEmpty():
        return _build_version_history(accepted_updates.distinct())

    skewed_keys = materialize(skewed_keys)
    non_skewed, skewed = (
        join_lookup(hashed, skewed_keys, "report", how=how).drop("report").distinct()
        for how in ("left_anti", "left_semi")
    )
    skewed = materialize(skewed)
    boundaries = quantile_boundaries(
        skewed, "update_id", min(4 * get_shuffle_partitions(skewed), _MAX_SLICES)
    )
    return _build_version_history(non_skewed).union(
        _build_version_history(skewed, boundaries)
    )


def _build_version_history(
    updates: DataFrame, boundaries: Sequence[float] = ()
) -> DataFrame:
    changes = (
        with_lag_lead(updates, REPORT_KEY, "update_id", "counts", boundaries)
        .filter(~col("counts").eqNullSafe(col("previous")))
        .select(
            *REPORT_KEY,
            "update_id",
            "counts.daily",
            "landed_at",
            (col("counts.daily") - col("previous.daily")).alias("daily_change"),
        )
    )
    if boundaries:
        changes = materialize(changes)
    return with_lag_lead(
        changes, REPORT_KEY, "update_id", "landed_at", boundaries
    ).select(
        *REPORT_KEY,
        col("position").cast("int").alias("version_no"),
        "update_id",
        "daily",
        col("landed_at").alias("valid_from"),
        col("following").alias("valid_to"),
        "daily_change",
    )


def facility_revision_history_query(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish every version of each facility report with its validity interval."""
    tables = load_all(spark, data_dir, "facility_updates", "deliveries")
    return publish(
        facility_revision_history(*tables), output_dir, "facility_revision_history"
    )
