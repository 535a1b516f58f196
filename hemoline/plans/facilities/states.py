"""State-level donation trends.

Reports are partially aggregated by state and period before the shuffle, so large states do not
skew later stages. Windows run over the aggregated rows, partitioned by state or by date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_max,
    avg,
    col,
    collect_set,
    count,
    desc,
    lag,
    lit,
    median,
    rank,
    struct,
    trunc,
    try_divide,
    when,
    year,
)

from hemoline.functions.dates import iso_weekday, month_end, months_since_epoch
from hemoline.functions.numbers import (
    sum_across_columns,
    or_zero,
    percent,
    column_totals,
)
from hemoline.functions.records import explode_records, make_struct
from hemoline.operators.series import (
    earliest_value,
    fill_gaps,
    latest_value,
    trailing_days,
)
from hemoline.plans.facilities.counts import (
    unpivot_blood_types,
    filter_dated_with_state,
    sum_by_state,
)
from hemoline.rules import BLOOD_COLUMNS, CORE_COUNTS, NEW_DONOR_COLUMNS, WINDOW_DAYS
from hemoline.runtime.workspace import materialize
from hemoline.sources.tables import load_all


def sum_by_state_day(counts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Sum the core count columns by state and report date."""
    return (
        filter_dated_with_state(counts, lookup)
        .groupBy("state", "report_date")
        .agg(*column_totals(CORE_COUNTS))
    )


def compute_state_monthly_trend(counts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Compute each state's gap-filled monthly series with year-over-year change."""
    monthly_totals = (
        sum_by_state_day(counts, lookup)
        .groupBy("state", months_since_epoch("report_date").alias("month"))
        .agg(
            count("*").cast("int").alias("reporting_days"),
            F.sum("daily").alias("total_donation"),
        )
    )
    daily_mean = try_divide("total_donation", "reporting_days")
    prior_year_mean = lag(daily_mean, 12).over(
        Window.partitionBy("state").orderBy("month")
    )
    return fill_gaps(monthly_totals, "month", ["state"], fill=0).select(
        "state",
        month_end("month").alias("month_end"),
        "reporting_days",
        "total_donation",
        daily_mean.alias("mean_daily"),
        prior_year_mean.alias("year_ago_mean"),
        percent(daily_mean - prior_year_mean, prior_year_mean).alias("yoy_pct"),
    )


def month_over_month_change(counts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Compare mean daily totals for the latest and previous months, per state and measure."""
    report_date = col("report_date")
    previous_month_start = counts.agg(
        add_months(trunc(F.max(report_date), "month"), -1)
    ).scalar()
    daily_totals = sum_by_state_day(
        counts.filter(report_date >= previous_month_start), lookup
    )
    means = (
        daily_totals.withColumn(
            "current", report_date >= add_months(previous_month_start, 1)
        )
        .unpivot(["state", "current"], list(CORE_COUNTS), "measure", "value")
        .groupBy("state", "measure")
        .agg(
            avg(when(col("current"), col("value"))).alias("current_mean"),
            avg(when(~col("current"), col("value"))).alias("previous_mean"),
        )
    )
    delta = col("current_mean") - col("previous_mean")
    return means.withColumns(
        {"delta": delta, "delta_pct": percent(delta, "previous_mean")}
    )


def compute_regional_totals_history(
    counts: DataFrame, lookup: DataFrame, days: int = WINDOW_DAYS
) -> DataFrame:
    """Compute each state's rolling total, share and rank as of every calendar day."""
    daily_totals = materialize(
        sum_by_state_day(counts, lookup).select("state", "report_date", "daily")
    )
    start_date = earliest_value(daily_totals, "report_date")
    end_date = latest_value(daily_totals, "report_date")
    gap_filled = fill_gaps(
        daily_totals, "report_date", ["state"], fill=0, first=start_date, last=end_date
    )
    rolling_window = (
        Window.partitionBy("state").orderBy("report_date").rowsBetween(-days, 0)
    )
    date_window = Window.partitionBy("window_end")
    return gap_filled.select(
        "state",
        col("report_date").alias("window_end"),
        F.sum("daily").over(rolling_window).alias("total_donation"),
    ).withColumns(
        {
            "pct": percent("total_donation", F.sum("total_donation").over(date_window)),
            "state_rank": rank().over(date_window.orderBy(desc("total_donation"))),
        }
    )


def donations_per_capita(
    counts: DataFrame, lookup: DataFrame, censuses: DataFrame
) -> DataFrame:
    """Compute yearly donations per 1,000 residents using the latest valid census as of that year."""
    yearly_totals = sum_by_state(
        counts, lookup, ["daily"], report_year=year("report_date")
    )
    census_history = (
        censuses.filter(col("population") > 0)
        .groupBy("state")
        .agg(collect_set(struct("census_year", "population")).alias("censuses"))
    )
    eligible_censuses = F.filter(
        "censuses", lambda census: census["census_year"] <= col("report_year")
    )
    return (
        yearly_totals.join(census_history, "state", "left")
        .withColumn("census", array_max(eligible_censuses))
        .select(
            "state", "report_year", col("daily").alias("total_donation"), "census.*"
        )
        .withColumn("per_thousand", col("total_donation") * 1000.0 / col("population"))
    )


def compute_weekday_pattern(counts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Compute each state's mean and median daily total by day of week.

    ``weekday_index`` is the ratio of the weekday's mean to the state's overall daily mean.
    """
    weekday_stats = (
        sum_by_state_day(counts, lookup)
        .groupBy("state", iso_weekday("report_date").alias("day_no"))
        .agg(
            count("*").alias("dates"),
            F.sum("daily").alias("donations"),
            median("daily").alias("median_total"),
        )
    )
    state_window = Window.partitionBy("state")
    weekday_mean = col("donations") / col("dates")
    overall_mean = F.sum("donations").over(state_window) / F.sum("dates").over(
        state_window
    )
    return fill_gaps(
        weekday_stats, "day_no", ["state"], first=lit(1), last=lit(7)
    ).select(
        "state",
        "day_no",
        or_zero("dates").alias("dates"),
        weekday_mean.alias("mean_total"),
        "median_total",
        try_divide(weekday_mean, overall_mean).alias("weekday_index"),
    )


def blood_type_mix(
    counts: DataFrame, lookup: DataFrame, days: int = WINDOW_DAYS
) -> DataFrame:
    """Compare each state's recent blood type distribution with the overall distribution.

    ``surplus`` is the number of donations above what the overall distribution predicts, which
    the state could redistribute.
    """
    recent_counts = trailing_days(counts, "report_date", days)
    blood_type_totals = unpivot_blood_types(
        sum_by_state(recent_counts, lookup, BLOOD_COLUMNS), "state"
    )

    def sum_over(*keys: str) -> Column:
        return F.sum("donations").over(Window.partitionBy(*keys))

    overall_pct = percent(sum_over("blood_type"), sum_over())
    return blood_type_totals.withColumns(
        {
            "pct": percent("donations", sum_over("state")),
            "overall_pct": overall_pct,
            "surplus": col("donations") - sum_over("state") * overall_pct / 100,
        }
    )


def new_donor_age_trend(new_donors: DataFrame, lookup: DataFrame) -> DataFrame:
    """Compare first-time donors' age distribution per state and quarter with the prior year."""
    age_cols = list(NEW_DONOR_COLUMNS.values())
    quarterly_totals = sum_by_state(
        new_donors, lookup, age_cols, quarter_start=trunc("report_date", "quarter")
    )
    with_all_ages = quarterly_totals.withColumn(
        "all_ages", sum_across_columns(map(col, age_cols))
    )
    age_bands = (
        make_struct(age_band=label, donors=col(column), pct=percent(column, "all_ages"))
        for label, column in NEW_DONOR_COLUMNS.items()
    )
    age_distribution = with_all_ages.select(
        "state", "quarter_start", explode_records(age_bands)
    )
    return age_distribution.withColumn(
        "year_ago_pct", _prior_year_value("pct", "quarter_start", "age_band")
    )


def _prior_year_value(value_col: str, date_col: str, series_col: str) -> Column:
    month_window = Window.partitionBy("state", series_col).orderBy(
        months_since_epoch(date_col)
    )
    return F.max(value_col).over(month_window.rangeBetween(-12, -12))


def state_monthly_trend_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's monthly series with year-over-year change."""
    return compute_state_monthly_trend(
        *load_all(spark, data_dir, "facility_daily", "facility_state")
    )


def month_over_month_change_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest month-over-month change per state and blood type."""
    return month_over_month_change(
        *load_all(spark, data_dir, "facility_daily", "facility_state")
    )


def regional_totals_history_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily history of each state's rolling 49-day total, share and rank."""
    return compute_regional_totals_history(
        *load_all(spark, data_dir, "facility_daily", "facility_state")
    )


def donations_per_capita_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's yearly donations per 1,000 residents."""
    tables = load_all(
        spark, data_dir, "facility_daily", "facility_state", "state_population"
    )
    return donations_per_capita(*tables)


def weekday_pattern_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's donation statistics by day of week."""
    return compute_weekday_pattern(
        *load_all(spark, data_dir, "facility_daily", "facility_state")
    )


def blood_type_mix_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's relative surplus or deficit by blood type over the last 49 days."""
    return blood_type_mix(
        *load_all(spark, data_dir, "facility_daily", "facility_state")
    )


def new_donor_age_trend_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarterly age distribution of first-time donors in each state."""
    return new_donor_age_trend(
        *load_all(spark, data_dir, "new_donors", "facility_state")
    )
