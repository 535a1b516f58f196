"""Point-in-time backfills of the donor reports.

Rerunning a report for each date would scan the visit log hundreds of times. Instead, each donor's
history is reduced to a few deltas, which are accumulated with a running sum over time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    row_number,
)

from hemoline.functions.dates import month_end, months_since_epoch
from hemoline.functions.numbers import sum_across_columns, or_zero, percent
from hemoline.functions.records import explode_records, make_struct
from hemoline.functions.sequences import collect_sorted_periods
from hemoline.operators.series import (
    explode_with_neighbours,
    fill_gaps,
    cumulative_window,
)
from hemoline.operators.summaries import drop_null_keys
from hemoline.plans.donors.visit_log import filter_donor_visits, get_latest_visit_date
from hemoline.rules import AGE_BANDS, FREQUENCY_BANDS
from hemoline.sources.tables import load

_BAND_COLUMNS = ("one_time", "donors_2_3", "donors_4_7", "donors_8_plus")


def active_donor_base(visits: DataFrame, months: int = 12) -> DataFrame:
    """Compute exact monthly, rolling and cumulative distinct donor counts at each month end.

    A donor becomes active on their first visit or on returning after a lapse, and becomes inactive
    after ``months`` months without a visit.
    """
    month = col("month")
    by_donor = filter_donor_visits(visits).groupBy("donor_id")
    histories = by_donor.agg(
        collect_sorted_periods(months_since_epoch("visit_date")).alias("months")
    )
    deltas = (
        explode_with_neighbours(histories, "months", "month")
        .groupBy("month")
        .agg(
            F.count("*").alias("month_donors"),
            count_if(isnull("previous")).alias("first_timers"),
            count_if(month - col("previous") < months).alias("already_active"),
            count_if(col("following") - month < months).alias("back_in_time"),
        )
    )
    running_window = cumulative_window("month")
    expired_window = Window.orderBy("month").rowsBetween(
        Window.unboundedPreceding, -months
    )
    activations = F.sum(col("month_donors") - col("already_active")).over(
        running_window
    )
    lapses = F.sum(col("month_donors") - col("back_in_time")).over(expired_window)
    return fill_gaps(deltas, "month", fill=0).select(
        month_end("month").alias("month_end"),
        "month_donors",
        coalesce(activations - lapses, activations).alias("active_donors"),
        F.sum("first_timers").over(running_window).alias("ever_donors"),
    )


def retention_mix_history(visits: DataFrame) -> DataFrame:
    """Count the donors in each frequency band at each month end."""
    thresholds = dict(zip(_BAND_COLUMNS, FREQUENCY_BANDS.edges))
    band_entries = (
        _get_early_visits(visits)
        .groupBy(months_since_epoch("visit_date").alias("month"))
        .agg(
            *(
                count_if(col("visit_no") == edge).alias(name)
                for name, edge in thresholds.items()
            )
        )
    )
    all_months = fill_gaps(
        band_entries,
        "month",
        fill=0,
        last=months_since_epoch(get_latest_visit_date(visits)),
    )
    entries = [F.sum(name).over(cumulative_window("month")) for name in _BAND_COLUMNS]
    exits = [*entries[1:], lit(0)]
    return all_months.select(
        month_end("month").alias("month_end"),
        *(
            (entered - exited).alias(name)
            for name, entered, exited in zip(_BAND_COLUMNS, entries, exits)
        ),
        percent(entries[1], entries[0]).alias("repeater_pct"),
    )


def build_crosstab_history(visits: DataFrame) -> DataFrame:
    """Count daily visits by age band and the donor's frequency band as of the end of that day.

    Only a donor's first few visits can fall below the top band, so only those are tracked. The
    top band is the daily total minus the lower bands, which needs no shuffle by donor.
    """
    group_keys = ("visit_date", AGE_BANDS.position(col("donor_age")).alias("age"))
    *lower_conditions, _ = FREQUENCY_BANDS.conditions(col("so_far")).values()
    visits_to_date = F.count("*").over(
        Window.partitionBy("donor_id").orderBy("visit_date")
    )
    lower_band_counts = (
        _get_early_visits(visits)
        .withColumn("so_far", visits_to_date)
        .groupBy(*group_keys)
        .agg(array(*map(count_if, lower_conditions)).alias("lower"))
    )
    totals = filter_donor_visits(visits).groupBy(*group_keys).count()
    counts = [or_zero(col("lower")[band]) for band in range(len(lower_conditions))]
    bands = zip(
        FREQUENCY_BANDS.labels, [*counts, col("count") - sum_across_columns(counts)]
    )
    return (
        drop_null_keys(totals, "age")
        .join(lower_band_counts, ["visit_date", "age"], "left")
        .select(
            "visit_date",
            AGE_BANDS.label_at("age").alias("age_band"),
            explode_records(
                make_struct(frequency_band=label, visits=count)
                for label, count in bands
            ),
        )
        .filter(col("visits") > 0)
    )


def _get_early_visits(visits: DataFrame) -> DataFrame:
    """Number each donor's visits and keep them up to the first one in the top frequency band.

    Spark applies this limit in each task before the shuffle, which limits skew from shared IDs.
    """
    visit_no = row_number().over(Window.partitionBy("donor_id").orderBy("visit_date"))
    numbered = filter_donor_visits(visits).withColumn("visit_no", visit_no)
    return numbered.filter(col("visit_no") <= FREQUENCY_BANDS.edges[-2])


def active_donor_base_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count donors active in the trailing twelve months at each month end."""
    return active_donor_base(load(spark, data_dir, "visits"))


def retention_mix_history_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the retention report as of each month end."""
    return retention_mix_history(load(spark, data_dir, "visits"))


def crosstab_history_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the daily donor report as of each day."""
    return build_crosstab_history(load(spark, data_dir, "visits"))
