"""The daily donor report: the latest day's visits by donor age and donation frequency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from hemoline.functions.bands import Bands
from hemoline.functions.dates import format_day_first
from hemoline.operators.joins import expand_copies, prefilter
from hemoline.operators.series import latest_value, filter_latest_date
from hemoline.operators.summaries import crosstab
from hemoline.plans.donors.visit_log import (
    filter_eligible_visits,
    compute_visit_frequency,
)
from hemoline.rules import AGE_BANDS, FREQUENCY_BANDS, MAX_DONOR_AGE
from hemoline.runtime.workspace import materialize
from hemoline.sources.tables import load

# Maps each published frequency band to its report column. Other bands use their label.
FREQUENCY_COLUMNS = dict(
    zip(
        FREQUENCY_BANDS.labels,
        ("new_donor", "donations_2_3", "donations_4_7", "donations_8_plus"),
    )
)


def get_latest_day_donors(
    visits: DataFrame, max_age: int = MAX_DONOR_AGE, frequency: DataFrame | None = None
) -> DataFrame:
    """Count the latest eligible day's ``visits`` by donor and age, with lifetime ``donations_count``.

    Both sides are aggregated before the join to avoid skew from shared IDs. If the day's data is
    small enough to broadcast, only those donors' history is shuffled. Pass the output of
    ``compute_visit_frequency`` as ``frequency`` to avoid reading the history at all.
    """
    return _with_lifetime_counts(
        _count_latest_day_visits(visits, max_age), visits, max_age, frequency
    )


def _count_latest_day_visits(visits: DataFrame, max_age: int) -> DataFrame:
    latest_visits = filter_latest_date(
        filter_eligible_visits(visits, max_age), "visit_date"
    )
    return materialize(
        latest_visits.groupBy("donor_id", "visit_date", "donor_age").agg(
            count("*").alias("visits")
        )
    )


def _with_lifetime_counts(
    latest_counts: DataFrame,
    visits: DataFrame,
    max_age: int,
    frequency: DataFrame | None,
) -> DataFrame:
    if frequency is None:
        lifetime_counts = compute_visit_frequency(
            prefilter(visits, latest_counts, "donor_id"), max_age
        )
    else:
        lifetime_counts = prefilter(frequency, latest_counts, "donor_id")
    joined = latest_counts.join(lifetime_counts, "donor_id", "left")
    return joined.withColumnRenamed("donation_count", "donations_count")


def get_latest_day_visits(visits: DataFrame, max_age: int = MAX_DONOR_AGE) -> DataFrame:
    """Return the latest day's eligible visits with lifetime count, frequency band and age band."""
    return expand_copies(get_latest_day_donors(visits, max_age), "visits").withColumns(
        {
            "frequency_band": FREQUENCY_BANDS.label(col("donations_count")),
            "age_band": AGE_BANDS.label(col("donor_age")),
        }
    )


def latest_day_crosstab(
    visits: DataFrame,
    age_bands: Bands = AGE_BANDS,
    frequency_bands: Bands = FREQUENCY_BANDS,
    max_age: int = MAX_DONOR_AGE,
    frequency: DataFrame | None = None,
) -> DataFrame:
    """Count the latest day's visits, with a row per age band and a column per frequency band."""
    latest_counts = _count_latest_day_visits(visits, max_age)
    donors = _with_lifetime_counts(latest_counts, visits, max_age, frequency)
    row_axis = ("donor_age", age_bands)
    column_axis = ("donations_count", frequency_bands)
    pivoted = crosstab(donors, row_axis, column_axis, "visits")
    return pivoted.withColumn(
        "visit_date", latest_value(latest_counts, "visit_date")
    ).select(
        col("band").alias("donor_age_group"),
        "visit_date",
        format_day_first(col("visit_date")).alias("date_label"),
        *(
            col(f"`{label}`").alias(FREQUENCY_COLUMNS.get(label, label))
            for label in frequency_bands.labels
        ),
    )


def unpivot_crosstab(report: DataFrame) -> DataFrame:
    """Unpivot a ``latest_day_crosstab`` that uses the published bands into one row per cell."""
    id_columns = [col("donor_age_group").alias("age_band"), col("visit_date")]
    value_columns = [
        col(column).alias(label) for label, column in FREQUENCY_COLUMNS.items()
    ]
    unpivoted = report.unpivot(id_columns, value_columns, "frequency_band", "visits")
    return unpivoted.select("age_band", "frequency_band", "visit_date", "visits")


def latest_day_crosstab_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily donor report: the latest day's visits by age band and frequency band."""
    return latest_day_crosstab(load(spark, data_dir, "visits"))


def latest_day_visits_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the individual visits counted in the daily donor report."""
    return get_latest_day_visits(load(spark, data_dir, "visits"))
