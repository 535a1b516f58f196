"""Build the four daily reports with shared settings, sort them for display and publish them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, count, lit, when

from hemoline.functions.numbers import sum_across_columns, total
from hemoline.functions.records import explode_records, make_struct
from hemoline.operators.ordering import ascending
from hemoline.operators.series import latest_value
from hemoline.plans.donors.visit_log import compute_visit_frequency
from hemoline.plans.reports.latest_day import FREQUENCY_COLUMNS, latest_day_crosstab
from hemoline.plans.reports.regional import MAP_INPUTS, regional_totals
from hemoline.plans.reports.retention import (
    INNER_SEGMENTS,
    RING_SEGMENTS,
    retention_mix,
)
from hemoline.plans.reports.trend import TREND_MEASURES, monthly_trend
from hemoline.rules import AGE_BANDS, SHORT_SHELF_LIFE_DAYS, ReportSettings
from hemoline.runtime.workspace import materialize, create_temp_folder
from hemoline.sources.exports import read_report, stage_reports
from hemoline.sources.store import commit_all
from hemoline.sources.tables import load_all

# Maps each report name to its row label column and its measure columns.
_FIGURE_COLUMNS = {
    "regional_totals": ("state", ("total_donation", "pct")),
    "monthly_trend": ("month_end", TREND_MEASURES),
    "retention_mix": ("segment", ("donors", "pct")),
    "latest_day_crosstab": ("donor_age_group", tuple(FREQUENCY_COLUMNS.values())),
}


def build_facility_reports(
    counts: DataFrame,
    state_lookup: DataFrame,
    shapes: DataFrame,
    settings: ReportSettings = ReportSettings(),
) -> dict[str, DataFrame]:
    """Build the two reports based on facility counts, keyed by published name."""
    state_map = regional_totals(
        counts, state_lookup, shapes, settings.window_days, settings.layout
    )
    return {
        "regional_totals": state_map.orderBy(*ascending("state", "feature_pos")),
        "monthly_trend": monthly_trend(counts, settings.trend_months).orderBy(
            "month_end"
        ),
    }


def donor_reports(
    visits: DataFrame,
    frequency: DataFrame,
    settings: ReportSettings = ReportSettings(),
    distribution: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Build the two reports based on the visit log, keyed by published name.

    ``frequency`` is the result of ``compute_visit_frequency`` on the full log, so ``visits`` only
    needs to cover the latest eligible day. Passing a precomputed ``distribution`` of ``donors`` by
    ``donation_count`` saves a scan of ``frequency``.
    """
    segments = settings.frequency_bands.relabel(*RING_SEGMENTS.labels)
    one_time, *repeaters = segments.labels
    retention = retention_mix(
        frequency if distribution is None else distribution, segments
    )
    crosstab = latest_day_crosstab(
        visits,
        settings.age_bands,
        settings.frequency_bands,
        settings.max_age,
        frequency,
    )
    return {
        "retention_mix": _sort_by_labels(
            retention, "segment", [*INNER_SEGMENTS, *repeaters, one_time]
        ),
        "latest_day_crosstab": _sort_by_labels(
            crosstab, "donor_age_group", settings.age_bands.labels
        ),
    }


def export_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    settings: ReportSettings = ReportSettings(),
) -> dict[str, DataFrame]:
    """Build the four reports from ``data_dir`` and publish them to ``<output_dir>/reports/<name>``.

    All reports are staged before any is committed. If interrupted, a rerun completes the set.
    """
    counts, state_lookup, shapes, visits = load_all(
        spark, data_dir, *MAP_INPUTS, "visits"
    )
    frequency = materialize(compute_visit_frequency(visits, settings.max_age))
    reports = build_facility_reports(counts, state_lookup, shapes, settings)
    return commit_all(
        stage_reports(reports | donor_reports(visits, frequency, settings), output_dir)
    )


def read_exported_figures(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the measures of the four published reports in long format, with row position and label."""

    def read_measures(name: str, label_col: str, measures: Sequence[str]) -> DataFrame:
        return read_report(spark, output_dir, name).select(
            lit(name).alias("report"),
            col("_metadata.row_index").cast("int").alias("row_pos"),
            col(label_col).cast("string").alias("row_label"),
            explode_records(
                make_struct(measure=column, value=col(column).cast("double"))
                for column in measures
            ),
        )

    return reduce(
        DataFrame.union,
        (read_measures(name, *columns) for name, columns in _FIGURE_COLUMNS.items()),
    )


def summarise_reports(
    published: Mapping[str, DataFrame], counts: DataFrame
) -> DataFrame:
    """Return the row count, as-of date and control total of each of the four reports."""
    counts_date = latest_value(counts, "report_date")
    visits_date = latest_value(published["latest_day_crosstab"], "visit_date")
    controls = {
        "regional_totals": (counts_date, col("total_donation")),
        "monthly_trend": (counts_date, col("daily")),
        "retention_mix": (visits_date, when(col("ring") == "inner", col("donors"))),
        "latest_day_crosstab": (
            visits_date,
            sum_across_columns(map(col, FREQUENCY_COLUMNS.values())),
        ),
    }
    summaries = [
        _summarise_report(name, published[name], *control)
        for name, control in controls.items()
    ]
    return reduce(DataFrame.unionByName, summaries)


def _sort_by_labels(report: DataFrame, column: str, labels: Sequence[str]) -> DataFrame:
    return report.repartition(1).orderBy(array_position(lit(list(labels)), col(column)))


def _summarise_report(
    name: str, report: DataFrame, as_of: Column, control: Column
) -> DataFrame:
    summary = report.agg(
        count("*").alias("row_count"),
        total(control).cast("double").alias("control_total"),
    )
    return summary.select(
        lit(name).alias("report"), "row_count", as_of.alias("as_of"), "control_total"
    )


def publish_reports_query(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the four daily reports from existing tables and return their summary."""
    published = export_reports(spark, data_dir, output_dir or create_temp_folder(spark))
    return summarise_reports(published, *load_all(spark, data_dir, "facility_daily"))


def export_reports_query(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the default reports, overwrite them using revised settings and return the measures.

    The revised settings use the short shelf life, a 24-month trend, a maximum donor age of 60 and
    band edges that match the band labels.
    """
    revised_settings = ReportSettings(
        window_days=SHORT_SHELF_LIFE_DAYS,
        trend_months=24,
        max_age=60,
        frequency_edges=(1, 2, 4, 8),
        age_edges=(16, *AGE_BANDS.edges[1:]),
    )
    export_dir = output_dir or create_temp_folder(spark)
    for settings in (ReportSettings(), revised_settings):
        export_reports(spark, data_dir, export_dir, settings)
    return read_exported_figures(spark, export_dir)
