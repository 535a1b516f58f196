"""Validity and completeness checks for the facility counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    transform,
    try_divide,
    when,
)

from hemoline.functions.bands import first_match
from hemoline.functions.numbers import (
    sum_across_columns,
    or_zero,
    percent,
    total,
    column_totals,
)
from hemoline.functions.records import explode_records, make_struct
from hemoline.operators.joins import join_lookup
from hemoline.operators.series import explode_with_neighbours, latest_value
from hemoline.operators.summaries import sum_by_key, drop_null_keys
from hemoline.plans.facilities.counts import reporting_days
from hemoline.rules import (
    ALL_COUNTS,
    BLOOD_COLUMNS,
    BLOOD_TYPES,
    CORE_COUNTS,
    DONOR_TYPE_COLUMNS,
)
from hemoline.runtime.workspace import materialize
from hemoline.sources.store import publish
from hemoline.sources.tables import load, load_all


def find_duplicate_days(counts: DataFrame) -> DataFrame:
    """Return duplicate (hospital, date) keys, with the number of extra rows as ``surplus``."""
    by_day = drop_null_keys(counts, "report_date").groupBy("hospital", "report_date")
    return by_day.agg((count("*") - 1).alias("surplus")).filter(col("surplus") > 0)


def facility_count_audit(counts: DataFrame, duplicate_days: DataFrame) -> DataFrame:
    """Count the reports that fail each check, per hospital name.

    ``duplicate_days`` is the output of ``find_duplicate_days``.
    """
    failure_aggs = {
        name: count_if(condition).alias(name)
        for name, condition in _build_failure_conditions().items()
    }
    failure_counts = counts.groupBy("hospital").agg(
        count("*").alias("reports"), *failure_aggs.values()
    )
    undated_col, *other_check_cols = failure_aggs
    metrics = failure_counts.unionByName(duplicate_days, allowMissingColumns=True)
    return metrics.groupBy("hospital").agg(
        *column_totals(["reports", undated_col, "surplus", *other_check_cols])
    )


def find_invalid_reports(counts: DataFrame, duplicate_days: DataFrame) -> DataFrame:
    """Return the rows that fail any check, with their ``failed_checks``.

    ``duplicate_days`` is the output of ``find_duplicate_days``. All rows with a duplicate key
    fail because there is no way to tell which is correct.
    """
    join_key = struct("hospital", "report_date").alias("day")
    checks = {**_build_failure_conditions(), "repeated_day": isnotnull("surplus")}
    failed_checks = array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    return (
        join_lookup(
            counts.select("*", join_key),
            duplicate_days.select(join_key, "surplus"),
            "day",
            how="left",
        )
        .filter(greatest(*checks.values()))
        .select(*counts.columns, failed_checks.alias("failed_checks"))
    )


def find_facility_reporting_gaps(
    counts: DataFrame, lookup: DataFrame, min_days: int = 14
) -> DataFrame:
    """Find gaps of at least ``min_days`` after the first report of each hospital in ``lookup``."""
    hospital_dates = reporting_days(counts).join(lookup, "hospital", "left_semi")
    intervals = explode_with_neighbours(
        hospital_dates.withColumn("end", latest_value(counts, "report_date")),
        "days",
        "day",
    )
    gap_end = coalesce(date_sub("following", 1), "end")
    return intervals.select(
        "hospital",
        date_add("day", 1).alias("gap_start"),
        gap_end.alias("gap_end"),
        datediff(gap_end, "day").alias("missing_days"),
        isnull("following").alias("ongoing"),
    ).filter(col("missing_days") >= min_days)


def compute_reporting_completeness(counts: DataFrame) -> DataFrame:
    """For each date, count the hospitals that reported a week earlier but not on that date.

    Small sites report on fixed weekdays, so the same day of the previous week is the baseline.
    A drop in donations on a date with many missing hospitals reflects underreporting.
    """
    expected_dates = transform("days", lambda day: date_add(day, 7))
    dates_by_status = {
        "reporting": col("days"),
        "expected": expected_dates,
        "missing": array_except(expected_dates, "days"),
    }
    return (
        reporting_days(counts)
        .select(
            explode_records(
                make_struct(kind=status, dates=dates)
                for status, dates in dates_by_status.items()
            )
        )
        .select("kind", explode("dates").alias("report_date"))
        .groupBy("report_date")
        .agg(
            *(
                count_if(col("kind") == status).alias(status)
                for status in dates_by_status
            )
        )
        .filter(col("report_date") <= latest_value(counts, "report_date"))
        .withColumn("missing_pct", percent("missing", "expected"))
    )


def impute_blood_counts(counts: DataFrame) -> DataFrame:
    """Impute missing blood type counts from the daily total minus the known counts.

    The remainder is allocated to the missing types in proportion to the hospital's distribution
    in its complete reports. Add-one smoothing gives an even split when it has no such reports.
    """
    is_complete = ~_any_missing(BLOOD_COLUMNS) & (least(*BLOOD_COLUMNS) >= 0)
    observed_totals = sum_by_key(
        counts.filter(is_complete), ["hospital"], BLOOD_COLUMNS
    )
    distributions = observed_totals.select(
        "hospital", struct(*BLOOD_COLUMNS).alias("mix")
    )
    incomplete_reports = drop_null_keys(counts, "hospital", "daily").filter(
        _any_missing(BLOOD_COLUMNS)
    )

    weights = [when(isnull(name), 1 + or_zero(f"mix.{name}")) for name in BLOOD_COLUMNS]
    remainder = greatest(
        col("daily") - sum_across_columns(map(or_zero, BLOOD_COLUMNS)), lit(0)
    )
    weighted = join_lookup(
        incomplete_reports, materialize(distributions), "hospital", how="left"
    ).select(
        "report_date",
        "hospital",
        remainder.cast("double").alias("remainder"),
        sum_across_columns(map(or_zero, weights)).alias("all_weights"),
        explode_records(
            make_struct(blood_type=blood_type, weight=w)
            for blood_type, w in zip(BLOOD_TYPES, weights)
        ),
    )
    estimate = (col("remainder") * col("weight") / col("all_weights")).alias("estimate")
    return drop_null_keys(weighted, "weight").select(
        "report_date", "hospital", "blood_type", estimate
    )


def reconcile_sources(counts: DataFrame, visits: DataFrame) -> DataFrame:
    """Reconcile hospital-reported donations with logged visits for each date."""
    counts_by_date = counts.groupBy(col("report_date").alias("activity_date"))
    visits_by_date = visits.groupBy(col("visit_date").alias("activity_date"))
    daily_totals = counts_by_date.agg(total("daily").alias("reported")).join(
        visits_by_date.agg(count("*").alias("logged")), "activity_date", "full"
    )
    unmatched_cases = [
        (isnull("logged"), "counts_only"),
        (isnull("reported"), "log_only"),
    ]
    return drop_null_keys(daily_totals, "activity_date").withColumns(
        {
            "presence": first_match(unmatched_cases, "both"),
            "difference": col("reported") - col("logged"),
            "coverage": try_divide("logged", "reported"),
        }
    )


def _build_failure_conditions() -> dict[str, Column]:
    return {
        "undated": isnull("report_date"),
        "incomplete": _any_missing(CORE_COUNTS),
        "negative": least(*ALL_COUNTS) < 0,
        "blood_mismatch": sum_across_columns(map(col, BLOOD_COLUMNS)) != col("daily"),
        "type_mismatch": sum_across_columns(map(col, DONOR_TYPE_COLUMNS))
        != col("daily"),
    }


def _any_missing(columns: tuple[str, ...]) -> Column:
    return greatest(*map(isnull, columns))


def facility_count_audit_query(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the invalid facility reports and return failure counts per hospital and check."""
    counts = load(spark, data_dir, "facility_daily")
    duplicate_days = materialize(find_duplicate_days(counts))
    publish(
        find_invalid_reports(counts, duplicate_days),
        output_dir,
        "faulty_facility_reports",
    )
    return facility_count_audit(counts, duplicate_days)


def facility_reporting_gaps_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hospital's reporting gaps of two weeks or more."""
    return find_facility_reporting_gaps(
        *load_all(spark, data_dir, "facility_daily", "facility_state")
    )


def reporting_completeness_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily reporting completeness, to identify totals lowered by missing reports."""
    return compute_reporting_completeness(load(spark, data_dir, "facility_daily"))


def impute_blood_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return imputed values for missing blood type counts."""
    return impute_blood_counts(load(spark, data_dir, "facility_daily"))


def source_reconciliation_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a daily reconciliation of the facility counts against the visit log."""
    return reconcile_sources(*load_all(spark, data_dir, "facility_daily", "visits"))
