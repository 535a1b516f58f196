"""Storage for facility counts, with one current report per date and hospital."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from hemoline.functions.bands import first_match
from hemoline.jobs.quarantine import quarantine_by_key
from hemoline.operators.summaries import collect_by_key, sum_by_key, drop_null_keys
from hemoline.plans.quality.deliveries import filter_accepted_rows, filter_rejected_rows
from hemoline.rules import ALL_COUNTS, CORE_COUNTS
from hemoline.runtime.parallel import run_concurrently
from hemoline.runtime.workspace import create_temp_folder
from hemoline.sources.incremental import DEFAULT_PERIOD, DatePartitionedTable, Period
from hemoline.sources.store import Table
from hemoline.sources.tables import load_all

REPORT_KEY = ("report_date", "hospital")


class FacilityStore:
    """Store of current facility reports, each with its last applied ``update_id``, if any."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        period: Period = DEFAULT_PERIOD,
        counts: Sequence[str] = ALL_COUNTS,
    ) -> None:
        numeric_fields = ", ".join(f"{name} bigint" for name in (*counts, "update_id"))
        schema = (
            f"report_date date, hospital string, {numeric_fields}, in_snapshot boolean"
        )
        self.spark = spark
        self.counts = counts
        self.reports = DatePartitionedTable(
            spark, f"{base_dir}/facility_counts", "report_date", period, schema
        )
        self.keyless = Table(spark, f"{base_dir}/keyless_facility_reports")
        self.quarantine = Table(spark, f"{base_dir}/facility_update_quarantine")

    def start(
        self, snapshot: DataFrame, repeats: Literal["greatest", "sum"] = "greatest"
    ) -> None:
        """Initialise the store from ``snapshot``.

        ``repeats`` controls whether duplicate keys keep the greatest row or are summed.
        """
        null_key_df = snapshot.filter(isnull("report_date") | isnull("hospital"))
        valid_df = drop_null_keys(snapshot, *REPORT_KEY)
        if repeats == "sum":
            reports = sum_by_key(valid_df, REPORT_KEY, self.counts)
        else:
            reports = _max_per_report_key(valid_df, self.counts).select(
                *REPORT_KEY, "greatest.*"
            )
        lineage_columns = {
            "update_id": lit(None).cast("bigint"),
            "in_snapshot": lit(True),
        }
        # Commit the reports last, since their presence marks the store as initialised.
        for staged in run_concurrently(
            self.spark,
            lambda: self.keyless.stage(null_key_df),
            lambda: self.reports.stage(reports.withColumns(lineage_columns)),
        ):
            staged.commit()

    def upsert(self, updates: DataFrame, deliveries: DataFrame) -> list[str]:
        """Upsert the accepted update with the highest ID per key and return rewritten partitions.

        Stored rows track their ``update_id``, so replayed and stale updates have no effect.
        """
        accepted_df = filter_accepted_rows(updates, deliveries, *REPORT_KEY)
        rejected_df = filter_rejected_rows(updates, deliveries, *REPORT_KEY)
        partitions, _ = run_concurrently(
            self.spark,
            lambda: self._apply(accepted_df),
            lambda: quarantine_by_key(self.quarantine, rejected_df, "update_id"),
        )
        return partitions

    def read(self) -> DataFrame:
        """Return the current reports with their upsert ``action``: kept, updated or inserted."""
        cases = [(isnull("update_id"), "kept"), (col("in_snapshot"), "updated")]
        action = first_match(cases, "inserted").alias("action")
        return self.reports.read().select(
            *REPORT_KEY, *self.counts, "update_id", action
        )

    def _apply(self, accepted_df: DataFrame) -> list[str]:
        dates = self.reports.days_of(accepted_df)
        partitions = self.reports.parts_on(dates)
        existing_df = self.reports.read(partitions).filter(self.reports.on_days(dates))
        order_columns = ("update_id", *self.counts)
        joined_df = existing_df.join(
            _max_per_report_key(accepted_df, order_columns), list(REPORT_KEY), "full"
        )
        is_newer = col("greatest.update_id") > col("update_id")
        should_upsert = isnotnull("greatest") & (isnull("update_id") | is_newer)
        values = [
            when(should_upsert, col(f"greatest.{name}"))
            .otherwise(col(name))
            .alias(name)
            for name in (*self.counts, "update_id")
        ]
        merged_df = joined_df.select(*REPORT_KEY, *values, "in_snapshot").fillna(
            {"in_snapshot": False}
        )
        self.reports.replace_days(merged_df, dates)
        return partitions


def _max_per_report_key(reports: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the maximum struct of ``columns`` for each report key.

    Uses an aggregate rather than a window so that skewed keys are reduced before the shuffle.
    """
    return collect_by_key(
        reports, REPORT_KEY, F.max(struct(*columns)).alias("greatest")
    )


def upsert_facility_counts_query(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected reports into the stored counts, keyed by date and hospital."""
    snapshot, updates, deliveries = load_all(
        spark, data_dir, "facility_daily", "facility_updates", "deliveries"
    )
    store = FacilityStore(spark, output_dir or create_temp_folder(spark))
    if not store.reports.exists():
        store.start(snapshot)
    store.upsert(updates, deliveries)
    return store.read().select(*REPORT_KEY, *CORE_COUNTS, "update_id", "action")
