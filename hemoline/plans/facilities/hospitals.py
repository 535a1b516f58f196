"""Hospital-level donation metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    desc,
    lit,
    row_number,
    when,
    year,
)

from hemoline.functions.numbers import sum_across_columns, percent, total, column_totals
from hemoline.functions.records import explode_records, make_struct
from hemoline.operators.joins import join_lookup
from hemoline.operators.series import trailing_days, trailing_days_start
from hemoline.operators.summaries import sum_by_key, drop_null_keys
from hemoline.rules import (
    BLOOD_COLUMNS,
    BLOOD_TYPES,
    DONOR_TYPE_COLUMNS,
    SHORT_SHELF_LIFE_DAYS,
    WINDOW_DAYS,
)
from hemoline.runtime.workspace import materialize
from hemoline.sources.tables import load, load_all

UNMAPPED = "(unmapped)"
ALL = "(all)"

_LOCATION_COLUMNS = ("state", "hospital")


def top_facilities(
    counts: DataFrame, lookup: DataFrame, top_n: int = 3, days: int = WINDOW_DAYS
) -> DataFrame:
    """Return each state's top hospitals by recent donations, with their share of the state total.

    Ranking uses its own window so that each task emits only its ``top_n`` rows per state.
    Summing over the same window would shuffle all of a large state's hospitals to one task.
    """
    hospital_totals = (
        sum_by_key(trailing_days(counts, "report_date", days), ["hospital"], ["daily"])
        .withColumnRenamed("daily", "total_donation")
        .join(drop_null_keys(lookup, "state"), "hospital")
    )
    rank_window = Window.partitionBy("state").orderBy(
        desc("total_donation"), "hospital"
    )
    ranked = hospital_totals.withColumn("place", row_number().over(rank_window))
    state_totals = hospital_totals.groupBy("state").agg(
        F.sum("total_donation").alias("state_total")
    )
    state_pct = percent("total_donation", "state_total")
    return (
        ranked.filter(col("place") <= top_n)
        .join(state_totals, "state")
        .select(
            "state", "place", "hospital", "total_donation", state_pct.alias("state_pct")
        )
    )


def compute_donor_type_subtotals(counts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Roll up yearly donations by donor type at the hospital, state and overall levels.

    ``parent_pct`` is a row's share of its parent level. Hospitals without a state mapping are
    grouped under ``UNMAPPED`` so that totals reconcile across levels.
    """
    counts_with_year = counts.withColumn("report_year", year("report_date"))
    by_hospital = materialize(
        sum_by_key(counts_with_year, ["report_year", "hospital"], DONOR_TYPE_COLUMNS)
        .join(lookup, "hospital", "left")
        .fillna({"state": UNMAPPED})
    )
    by_state = materialize(
        by_hospital.groupBy("report_year", "state").agg(
            *column_totals(DONOR_TYPE_COLUMNS)
        )
    )
    overall = by_state.groupBy("report_year").agg(*column_totals(DONOR_TYPE_COLUMNS))
    donations = sum_across_columns(map(col, DONOR_TYPE_COLUMNS))
    state_totals = by_state.select("report_year", "state", donations.alias("state_sum"))

    def build_rollup_level(
        df: DataFrame, grain: str, parent_total: Column
    ) -> DataFrame:
        location_cols = [
            name if name in df.columns else lit(ALL).alias(name)
            for name in _LOCATION_COLUMNS
        ]
        return df.select(
            "report_year",
            lit(grain).alias("grain"),
            *location_cols,
            *DONOR_TYPE_COLUMNS,
            percent("donations_regular", donations).alias("regular_pct"),
            percent(donations, parent_total).alias("parent_pct"),
        )

    with_state_totals = join_lookup(by_hospital, state_totals, "report_year", "state")
    year_total = F.sum(donations).over(Window.partitionBy("report_year"))
    return (
        build_rollup_level(with_state_totals, "hospital", col("state_sum"))
        .unionByName(build_rollup_level(by_state, "state", year_total))
        .unionByName(build_rollup_level(overall, "all", lit(None).cast("bigint")))
    )


def unexpired_supply(
    counts: DataFrame,
    fresh_days: int = SHORT_SHELF_LIFE_DAYS,
    shelf_life_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Estimate each hospital's unexpired supply by blood type and age.

    This is an upper bound because usage data is unavailable. ``expiring`` is the subset of
    ``ageing`` that expires within a week.
    """
    cutoff_date = trailing_days_start(counts, "report_date", shelf_life_days)
    unexpired = drop_null_keys(counts, "hospital").filter(
        col("report_date") >= cutoff_date
    )
    age_days = datediff("as_of", "report_date")
    age_buckets = {
        "fresh": age_days <= fresh_days,
        "ageing": age_days > fresh_days,
        "expiring": age_days > shelf_life_days - 7,
    }

    def aggregate_supply(blood_type: str, column: str) -> Column:
        sums = {
            bucket: total(when(condition, col(column)))
            for bucket, condition in age_buckets.items()
        }
        return make_struct(blood_type=blood_type, **sums).alias(column)

    return (
        unexpired.withColumn("as_of", date_add(cutoff_date, shelf_life_days))
        .groupBy("hospital", "as_of")
        .agg(*map(aggregate_supply, BLOOD_TYPES, BLOOD_COLUMNS))
        .select("hospital", "as_of", explode_records(map(col, BLOOD_COLUMNS)))
        .select("hospital", "blood_type", "as_of", *age_buckets)
    )


def top_facilities_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's top three hospitals by donations over the last 49 days."""
    return top_facilities(
        *load_all(spark, data_dir, "facility_daily", "facility_state")
    )


def donor_type_subtotals_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly donations by new, regular and irregular donors, with subtotals."""
    return compute_donor_type_subtotals(
        *load_all(spark, data_dir, "facility_daily", "facility_state")
    )


def unexpired_supply_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an upper bound on unexpired supply per hospital and blood type."""
    return unexpired_supply(load(spark, data_dir, "facility_daily"))
